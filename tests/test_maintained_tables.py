"""Maintained tables after late rows and interrupted batches.  All rows are made up for the test."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from icuspark.plans import urine
from icuspark.sources.schemas import schema_of
from icuspark.streaming import store, streams

FLAGS = "ventilation_classification"


def rows(spark, name, *records):
    schema = schema_of(name)
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in records], schema)


def flag(stay, hour, vent=1, oxygen=0):
    return {"icustay_id": stay, "charttime": datetime(2100, 1, 1, hour), "mechvent": vent,
            "oxygentherapy": oxygen, "extubated": 0}


def add(table, name, df, batch_id):
    table.add_rows(name, table.with_unit(df), batch_id)
    table.refresh(batch_id)


def test_late_row_removes_the_only_episode(spark, tmp_path):
    table = streams.ventilation_table(spark, f"{tmp_path}/out", f"{tmp_path}/work", buckets=2)
    add(table, FLAGS, rows(spark, FLAGS, flag(1, 0), flag(1, 7), flag(2, 0), flag(2, 5)), 0)
    columns = ["icustay_id", "duration_hours"]
    assert sorted(map(tuple, table.read(columns).collect())) == [(1, 7.0), (2, 5.0)]
    add(table, FLAGS, rows(spark, FLAGS, flag(1, 3, vent=0, oxygen=1)), 1)
    assert list(map(tuple, table.read(columns).collect())) == [(2, 5.0)]
    versions = spark.read.parquet(f"{tmp_path}/out").where("batch_id = 1")
    assert versions.count() == 1, "only the touched stay gets a new version"


@pytest.mark.parametrize("fails_at", [0, 1])
def test_interrupted_batch_is_finished_when_played_again(spark, tmp_path, fails_at):
    stays = rows(spark, "icustays", *[{"subject_id": i, "hadm_id": i, "icustay_id": i,
                                       "intime": datetime(2100, 1, 1)} for i in (1, 2, 3)])
    name, batch = "outputevents", {"now": None}

    def compute(some_stays, tables):
        out = urine.urine_output_first_day(some_stays, tables[name])
        if batch["now"] == fails_at:
            stop = F.when(F.col("icustay_id") == 1, F.raise_error(F.lit("stopped")).cast("long"))
            return out.withColumn("icustay_id", F.coalesce(stop, "icustay_id"))
        return out

    table = store.MaintainedTable(spark, {name: schema_of(name)}, "subject_id", compute,
                                  f"{tmp_path}/out", f"{tmp_path}/work", stays, 2)
    for batch_id in (0, 1):
        event = rows(spark, name, {"row_id": batch_id, "subject_id": 1, "hadm_id": 1, "icustay_id": 1, "itemid": 40055,
                                   "charttime": datetime(2100, 1, 1, 1 + batch_id), "value": 100.0})
        batch["now"] = batch_id
        if batch_id == fails_at:
            with pytest.raises(Exception, match="stopped"):
                add(table, name, event, batch_id)
            batch["now"] = None
        add(table, name, event, batch_id)
        add(table, name, event, batch_id)
    found = {r["icustay_id"]: r["urineoutput"] for r in table.read(["icustay_id", "urineoutput"]).collect()}
    assert found == {1: 200.0, 2: None, 3: None}


def test_a_later_batch_looks_up_its_patients_once(spark, tmp_path):
    """Each table is read for its own rows; the touched patients come from one stored list, not from all tables again."""
    names, reads = ["outputevents", "inputevents_cv", "inputevents_mv"], []

    def compute(_, tables):
        reads.append([df._jdf.queryExecution().optimizedPlan().collectLeaves().size() for df in tables.values()])
        return tables["outputevents"].select("subject_id")

    table = store.MaintainedTable(spark, {n: schema_of(n) for n in names}, "subject_id", compute, f"{tmp_path}/out", f"{tmp_path}/work", buckets=2)
    for batch_id in (0, 1):
        for name in names:
            table.add_rows(name, table.with_unit(rows(spark, name, {"row_id": batch_id, "subject_id": batch_id})), batch_id)
        table.refresh(batch_id)
    assert reads == [[1, 1, 1], [2, 2, 2]]
    assert sorted(r[0] for r in table.read(["subject_id"]).collect()) == [0, 1]


def test_only_rows_beyond_the_stored_ones_make_a_batch(spark, tmp_path):
    """Equal rows count one by one, also those without a patient; without new rows nothing is stored."""
    name = "outputevents"
    table = store.MaintainedTable(spark, {name: schema_of(name)}, "subject_id", lambda _, tables: tables[name],
                                  f"{tmp_path}/out", f"{tmp_path}/work", buckets=2)

    def add_unseen(batch_id, *subjects):
        df = table.with_unit(rows(spark, name, *[{"row_id": 1, "subject_id": s} for s in subjects]))
        return table.add_unseen({name: df}, batch_id, also_empty=batch_id == 0)

    assert add_unseen(0, None, 7, 7)
    assert not add_unseen(1, None, 7, 7) and not store.published(spark, f"{tmp_path}/work/{name}", 1)
    assert add_unseen(1, None, None, 7, 7, 7)
    stored = spark.read.parquet(f"{tmp_path}/work/{name}")
    assert sorted((r["batch_id"], r["subject_id"] or 0) for r in stored.collect()) == [(0, 0), (0, 7), (0, 7), (1, 0), (1, 7)]
