"""Organ scores and scalar helpers against answers worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from icuspark.functions.scalar import hours_between, minutes_between
from icuspark.plans.quality import data_quality_report
from icuspark.plans.sofa import organ_scores
from icuspark.sources.sinks import materialize_table, read_table
from icuspark.sources.tables import Tables

INPUTS = ["meanbp_min", "rate_norepinephrine", "rate_epinephrine", "rate_dopamine", "rate_dobutamine",
          "creatinine_max", "bilirubin_max", "platelet_min", "pao2fio2_novent_min", "pao2fio2_vent_min",
          "urineoutput", "mingcs"]

# organ, inputs, expected score: each band just inside and on its edge
CASES = [
    ("respiration", {"pao2fio2_vent_min": 99.9}, 4), ("respiration", {"pao2fio2_vent_min": 100.0}, 3),
    ("respiration", {"pao2fio2_vent_min": 199.9}, 3), ("respiration", {"pao2fio2_vent_min": 200.0}, 0),
    ("respiration", {"pao2fio2_novent_min": 50.0}, 2), ("respiration", {"pao2fio2_novent_min": 299.9}, 2),
    ("respiration", {"pao2fio2_novent_min": 300.0}, 1), ("respiration", {"pao2fio2_novent_min": 400.0}, 0),
    ("coagulation", {"platelet_min": 19.9}, 4), ("coagulation", {"platelet_min": 20.0}, 3),
    ("coagulation", {"platelet_min": 50.0}, 2), ("coagulation", {"platelet_min": 100.0}, 1),
    ("coagulation", {"platelet_min": 150.0}, 0),
    ("liver", {"bilirubin_max": 12.0}, 4), ("liver", {"bilirubin_max": 11.9}, 3), ("liver", {"bilirubin_max": 6.0}, 3),
    ("liver", {"bilirubin_max": 5.9}, 2), ("liver", {"bilirubin_max": 2.0}, 2), ("liver", {"bilirubin_max": 1.9}, 1),
    ("liver", {"bilirubin_max": 1.2}, 1), ("liver", {"bilirubin_max": 1.1}, 0),
    ("cardiovascular", {"rate_dopamine": 15.1}, 4), ("cardiovascular", {"rate_dopamine": 15.0}, 3),
    ("cardiovascular", {"rate_dopamine": 5.0}, 2), ("cardiovascular", {"rate_dobutamine": 0.1}, 2),
    ("cardiovascular", {"rate_epinephrine": 0.11}, 4), ("cardiovascular", {"rate_epinephrine": 0.1}, 3),
    ("cardiovascular", {"rate_norepinephrine": 0.11}, 4), ("cardiovascular", {"rate_norepinephrine": 0.1}, 3),
    ("cardiovascular", {"meanbp_min": 69.9}, 1), ("cardiovascular", {"meanbp_min": 70.0}, 0),
    ("cns", {"mingcs": 15}, 0), ("cns", {"mingcs": 14}, 1), ("cns", {"mingcs": 13}, 1), ("cns", {"mingcs": 12}, 2),
    ("cns", {"mingcs": 10}, 2), ("cns", {"mingcs": 9}, 3), ("cns", {"mingcs": 6}, 3), ("cns", {"mingcs": 5}, 4),
    ("renal", {"creatinine_max": 5.0}, 4), ("renal", {"creatinine_max": 4.9}, 3), ("renal", {"creatinine_max": 3.5}, 3),
    ("renal", {"creatinine_max": 3.4}, 2), ("renal", {"creatinine_max": 2.0}, 2), ("renal", {"creatinine_max": 1.9}, 1),
    ("renal", {"creatinine_max": 1.2}, 1), ("renal", {"creatinine_max": 1.1}, 0), ("renal", {"urineoutput": 199.9}, 4),
    ("renal", {"urineoutput": 200.0}, 3), ("renal", {"urineoutput": 499.9}, 3), ("renal", {"urineoutput": 500.0}, 0),
]


def test_every_band_edge(spark):
    schema = "case int, " + ", ".join(f"{c} {'int' if c == 'mingcs' else 'double'}" for c in INPUTS)
    rows = [(i, *[given.get(c) for c in INPUTS]) for i, (_, given, _) in enumerate(CASES)]
    rows.append((len(CASES), *[None] * len(INPUTS)))
    scored = {r["case"]: r for r in organ_scores(spark.createDataFrame(rows, schema)).collect()}
    for i, (organ, given, expected) in enumerate(CASES):
        assert scored[i][organ] == expected, (organ, given)
        assert scored[i]["sofa"] == expected
    nothing = scored[len(CASES)]
    assert nothing["sofa"] == 0
    assert all(nothing[o] is None for o in ("respiration", "coagulation", "liver", "cardiovascular", "cns", "renal"))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_durations_ignore_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # The clocks of New York skip an hour between these two times.
        df = spark.createDataFrame([(dt.datetime(2130, 3, 12, 1, 0, 59), dt.datetime(2130, 3, 12, 3, 30, 0))],
                                   "a timestamp_ntz, b timestamp_ntz")
        hours, minutes = df.select(hours_between(F.col("a"), F.col("b")), minutes_between(F.col("a"), F.col("b"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert hours == pytest.approx(2.5 - 59 / 3600) and minutes == 150


def test_repeated_stay_key_does_not_multiply_chart_rows(spark, sf001):
    t = Tables(spark, sf001)
    others = (t.chartevents, t.labevents, t.outputevents, t.inputevents_mv, t.noteevents, t.blood_gas_first_day, t.admissions)
    once = {r["rule"]: r for r in data_quality_report(t.icustays, *others).collect()}
    twice = {r["rule"]: r for r in data_quality_report(t.icustays.union(t.icustays), *others).collect()}
    for rule in (r for r in once if r.startswith("chart_")):
        assert twice[rule] == once[rule]


def test_replaced_table_is_read_back(spark, tmp_path):
    for n in (3, 5):
        materialize_table(spark.range(n).toDF("id"), str(tmp_path / "table"))
        assert read_table(spark, str(tmp_path / "table")).count() == n
