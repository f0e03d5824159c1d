"""The first-day SOFA table kept current from event rows that keep arriving.

A patient's score depends only on that patient's rows (labs and notes join by
admission, the rest by stay, and admissions and stays belong to one patient),
so scoring the patients a batch touched from their stored rows gives exactly
the rows the full job would; all other rows stay as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import sofa
from ..sources.schemas import schema_of
from ..sources.sinks import stage_table
from . import store

# Event tables that feed the score; icustays is the static stay table.
SCORE_STREAMS = ("chartevents", "labevents", "outputevents", "inputevents_cv", "inputevents_mv",
                 "noteevents", "blood_gas_first_day", "ventilation_classification")


def _scores(stays: DataFrame, tables: dict[str, DataFrame], stage: str) -> DataFrame:
    """The score from event rows; what several of its parts read is stored under ``stage`` first."""
    chart = sofa.first_day_chart_rows(stays, tables["blood_gas_first_day"], tables["chartevents"])
    inp = sofa.Inputs(stays, **tables | {"chartevents": stage_table(chart, stage)})
    models = sofa.feature_models(inp)
    return sofa.sofa_first_day(inp, written={name: stage_table(models[name](), stage) for name in sofa.READ_TWICE})


def score_table(spark: SparkSession, stays: DataFrame, out_root: str, work_root: str,
                buckets: int = 64) -> store.MaintainedTable:
    """The score of every stay as a table maintained per patient."""
    return store.MaintainedTable(
        spark, {name: schema_of(name) for name in SCORE_STREAMS}, "subject_id",
        lambda some_stays, tables: _scores(some_stays, tables, f"{work_root}/_features"),
        out_root, work_root, stays, buckets)


def score_rows(name: str, rows: DataFrame) -> DataFrame:
    """The rows of an event table that can change a score."""
    return rows.where(F.col("itemid").isin(sofa.score_chart_items())) if name == "chartevents" else rows


def merge_new_rows(table: store.MaintainedTable, tables: dict[str, DataFrame], batch_id: int) -> bool:
    """Merge one batch of new event rows into the score table, at most once per ``batch_id``.

    An interrupted batch is merged when it is given again.  Returns whether the
    batch was merged now.
    """
    if store.published(table.spark, table.out_root, batch_id):
        return False
    for name, rows in sorted(tables.items()):
        table.add_rows(name, table.with_unit(score_rows(name, rows)), batch_id)
    table.refresh(batch_id)
    return True


def merge_unseen_rows(table: store.MaintainedTable, tables: dict[str, DataFrame]) -> int:
    """Merge those rows of the given event tables that no earlier batch held; returns the number of batches merged.

    The rows merged so far are known from the row stores.  A batch that was
    interrupted is completed first.  Equal rows must be given together, as only
    those beyond the stored number of them count as new.
    """
    merged = 0
    while True:
        batch_id = store.last_published(table.spark, table.out_root) + 1
        begun = any(store.published(table.spark, f"{table.work_root}/{name}", batch_id) for name in tables)
        rows = {name: table.with_unit(score_rows(name, rows)) for name, rows in tables.items()}
        if not table.add_unseen(rows, batch_id, also_empty=begun or batch_id == 0):
            return merged
        table.refresh(batch_id)
        merged += 1
        if not begun:
            return merged
