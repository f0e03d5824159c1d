"""Laws of the score history on a folder of tables: each version is the score of the rows known at its midnight."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from icuspark import jobs
from icuspark.plans import score_history, sofa
from icuspark.sources.tables import Tables

from .conftest import data_root
from .small_tables import HOUR, KEYS, T0, inputs

SCORES = ["icustay_id", *score_history.SCORES]


def known_by(t, midnight):
    """The score's inputs as a refresh at ``midnight`` sees them."""
    inp = jobs.weight_inputs(t)
    for name, columns in score_history.KNOWN_AT.items():
        known = F.coalesce(*[F.col(c).cast("timestamp_ntz") for c in columns])
        setattr(inp, name, getattr(inp, name).where(known <= F.lit(midnight)))
    return inp


def rows(df):
    return {r[0]: tuple(r) for r in df.select(*SCORES).collect()}


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.001")


def test_history_in_two_runs(spark, data_dir):
    t = Tables(spark, data_dir)
    starts = sorted(r[0] for r in t.icustays.select("intime").collect())
    middle = dt.datetime.combine(starts[len(starts) // 2].date() + dt.timedelta(days=2), dt.time())
    early = jobs.sofa_score_history(spark, data_dir, upto=middle)
    assert rows(early.where("valid_to is null")) == {
        k: v for k, v in rows(sofa.sofa_first_day(known_by(t, middle), "original")).items()
        if k in {r[0] for r in t.icustays.where(F.col("intime") + F.expr("interval 24 hours") <= F.lit(middle)).select("icustay_id").collect()}}
    before = {tuple(r) for r in early.where("valid_to is not null").collect()}
    full = jobs.sofa_score_history(spark, data_dir).collect()
    assert before <= {tuple(r) for r in full}
    assert rows(spark.createDataFrame(full).where("valid_to is null")) == rows(jobs.sofa_first_day_original(spark, data_dir))
    versions = {}
    for r in sorted(full, key=lambda r: (r.icustay_id, r.version)):
        versions.setdefault(r.icustay_id, []).append(r)
    for own in versions.values():
        assert [r.version for r in own] == list(range(1, len(own) + 1))
        assert all(a.valid_to == b.valid_from and tuple(a)[6:] != tuple(b)[6:] for a, b in zip(own, own[1:]))
    assert any(len(own) > 1 for own in versions.values())
    assert jobs.sofa_score_history(spark, data_dir).count() == len(full)


def test_rows_that_cannot_change_the_score_cause_no_refresh(spark):
    """A made-up stay of 20 days, ventilated throughout and with a nursing note every day."""
    days = [T0 + 24 * d * HOUR for d in range(20)]
    inp = inputs(
        spark, icustays=[{**KEYS, "intime": T0, "outtime": days[-1]}],
        noteevents=[{**KEYS, "row_id": i, "chartdate": d.date(), "category": "Nursing", "text": "made up"} for i, d in enumerate(days)],
        blood_gas_first_day=[{**KEYS, "charttime": T0 + 2 * HOUR, "specimen": "ART", "po2": 90.0}],
        ventilation_classification=[{"icustay_id": 100, "charttime": d + h * HOUR, "mechvent": 1, "oxygentherapy": 0, "extubated": 0,
                                     "selfextubated": 0} for d in days for h in (0, 6, 12, 18)])
    assert score_history.scores_at_refreshes(inp, lambda df: df).count() == 1
