"""Daily vital signs against hand-made rows; feature views against the jobs they publish."""

import datetime as dt

from pyspark.sql import functions as F

from icuspark import jobs
from icuspark.plans.quality import column_completeness
from icuspark.plans.vitals import vitals_per_icu_day

START = dt.datetime(2130, 3, 1, 7, 30)
HEART_RATE = 211


def test_each_observation_counts_on_one_day(spark):
    stays = spark.createDataFrame([(1, 10, 100, START)],
                                  "subject_id long, hadm_id long, icustay_id long, intime timestamp_ntz")
    hour, tick = dt.timedelta(hours=1), dt.timedelta(microseconds=1)
    # row id, time after admission, value: day edges, a row before admission, an implausible value
    rows = [(1, 0 * hour, 60.0), (2, 24 * hour, 80.0), (3, 24 * hour + tick, 90.0), (4, 48 * hour, 100.0),
            (5, 72 * hour + tick, 70.0), (6, -tick, 200.0), (7, 100 * hour, -5.0), (7, 100 * hour, -5.0),
            (4, 48 * hour, 100.0)]
    chart = spark.createDataFrame(
        [(i, 1, 11, 100, HEART_RATE, START + after, value, None) for i, after, value in rows],
        "row_id long, subject_id long, hadm_id long, icustay_id long, itemid int, charttime timestamp_ntz,"
        "valuenum double, error int")
    found = vitals_per_icu_day(stays, chart).orderBy("day").collect()
    assert [(r.hadm_id, r.day, r.heartrate_min, r.heartrate_max, r.heartrate_mean) for r in found] == [
        (10, 0, 60.0, 80.0, 70.0), (10, 1, 90.0, 100.0, 95.0), (10, 3, 70.0, 70.0, 70.0)]
    assert all(r.glucose_min is None for r in found)


def test_completeness_counts_nulls_and_lists_columns_of_empty_views(spark):
    view = spark.createDataFrame([(1, ""), (2, None), (None, None)], "Id int, note string")
    assert [tuple(r) for r in column_completeness(view, "v").orderBy("position").collect()] == [
        ("v", 1, "id", 3, 1), ("v", 2, "note", 3, 2)]
    assert [tuple(r) for r in column_completeness(view.where(F.lit(False)), "v").orderBy("position").collect()] == [
        ("v", 1, "id", 0, 0), ("v", 2, "note", 0, 0)]


def test_every_feature_model_can_be_queried_by_name(spark, sf001):
    report = jobs.feature_views(spark, sf001).collect()
    names = {r.view_name for r in report}
    assert len(names) == 7
    for name in names:
        assert [r.column_name for r in sorted(report, key=lambda r: r.position) if r.view_name == name] == [
            c.lower() for c in spark.table(name).columns]
    assert spark.table("urine_output_first_day").count() == next(
        r.n_rows for r in report if r.view_name == "urine_output_first_day")
