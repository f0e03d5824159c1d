"""The production run end to end, and what stays in place when its score fails the test."""

import os

import pytest
from pyspark.sql import functions as F

from icuspark import jobs, nightly
from icuspark.plans import blood_gas, echo, gcs, labs, sofa, urine, ventilation, vitals
from icuspark.session import output_dir
from icuspark.sources.sinks import read_table
from icuspark.sources.tables import Tables

from .compare import assert_same_frames
from .small_tables import table

PUBLISHED = ["mortality_risk_scores", "dashboard_extract", "models/mortality_logistic"]


@pytest.fixture
def home(spark, tmp_path):
    spark.conf.set("spark.icuspark.output.dir", str(tmp_path))
    yield output_dir(spark)
    spark.conf.unset("spark.icuspark.output.dir")


def current(home):
    return [open(f"{home}/{name}/_CURRENT").read() for name in PUBLISHED]


def test_bad_score_leaves_earlier_results_in_place(spark, home, monkeypatch):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = list(map(tuple, nightly.nightly_run(spark, data_dir).collect()))
    n_stays = spark.read.parquet(f"{data_dir}/icustays.parquet").count()
    scores = read_table(spark, f"{home}/first_day/sofa_first_day")
    assert [r[:3] for r in first] == [(i + 1, step, "done") for i, step in enumerate(
        ["ingest", "features", "test", "train", "score", "extract"])]
    assert [r[3] for r in first][1:] == [scores.count(), 0, 25, n_stays, n_stays]
    assert_same_frames(scores, jobs.sofa_scores(spark, data_dir))

    before, right = current(home), sofa.organ_scores
    stay = scores.groupBy("icustay_id").count().orderBy("icustay_id").first()
    bad = F.when(F.col("icustay_id") == stay["icustay_id"], 30)
    monkeypatch.setattr(sofa, "organ_scores", lambda c: right(c).withColumn("sofa", F.coalesce(bad, "sofa")))
    stopped = list(map(tuple, nightly.nightly_run(spark, data_dir).collect()))
    assert stopped == first[:2] + [(3, "test", "failed", stay["count"]), (4, "train", "skipped", None),
                                   (5, "score", "skipped", None), (6, "extract", "skipped", None)]
    assert current(home) == before


def test_a_step_that_breaks_off_has_no_rows(spark, home, tmp_path):
    rows = nightly.nightly_run(spark, f"{tmp_path}/nothing").collect()
    assert [r["status"] for r in rows] == ["failed"] + ["skipped"] * 5 and {r["n_rows"] for r in rows} == {None}


def test_faults_of_a_score_table(spark):
    """Made-up scores: right, without any organ, too high, not the sum, and a stay without a score."""
    stays = table(spark, "icustays", [{"icustay_id": i} for i in range(1, 6)])
    scores = spark.createDataFrame(
        [(1, 5, 4, 1, None, None, None, None), (2, 0, *[None] * 6), (3, 25, *[4] * 6), (4, 3, 4, 0, 0, 0, 0, 0)],
        "icustay_id long, sofa int, " + ", ".join(f"{o} int" for o in nightly.C.SOFA_ORGANS))
    assert sorted(map(tuple, nightly.score_faults(stays, scores).collect())) == [
        (3, "out of range"), (4, "not the sum"), (5, "no score")]


def test_later_steps_read_the_published_features(spark, home, monkeypatch):
    """After the first-day tables are published, training and the extract compute only the standalone vital signs, once."""
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    expected = sofa.sofa_first_day(jobs.sofa_inputs(t), "original")
    jobs.publish_first_day(t)
    computed = []
    for module, name in [(vitals, "vitals_first_day_original"), (labs, "labs_first_day"), (urine, "urine_output_first_day"),
                         (gcs, "gcs_first_day"), (blood_gas, "blood_gas_first_day_arterial"),
                         (ventilation, "ventilation_durations"), (echo, "echo_data")]:
        def counted(*args, model=getattr(module, name), name=name):
            computed.append(name)
            return model(*args)
        monkeypatch.setattr(module, name, counted)
    features, extract = jobs.risk_features(t), jobs.publish_extract(t)
    assert computed == ["vitals_first_day_original"]
    assert_same_frames(jobs.original_scores(t), expected)
    assert features.count() == extract.count() == t.icustays.count()
