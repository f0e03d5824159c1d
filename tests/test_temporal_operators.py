"""Temporal operators against brute-force Python over small hand-made rows.

The rows include NULL keys and times, ties on time, and repeated keys.
"""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from icuspark.operators import asof_latest, drop_repeats, flag_in_intervals, previous_within, running, sort_output, window_join

H = dt.timedelta(hours=1)
T0 = dt.datetime(2100, 1, 1)

LEFT = [(1, T0), (1, T0 + 3 * H), (1, T0 + 10 * H), (2, T0), (2, T0 + H), (None, T0), (3, T0)]
RIGHT = [(1, T0 - H, 95.0), (1, T0 + 3 * H, None), (1, T0 + 2 * H, 97.0), (2, T0 - 5 * H, 90.0),
         (2, T0 + H, 88.0), (None, T0, 50.0), (3, None, 70.0)]


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def _brute_asof(left, right, lookback):
    out = []
    for k, t in left:
        cands = [(rt, v) for rk, rt, v in right
                 if k is not None and rk == k and rt is not None and t - lookback * H <= rt <= t]
        out.append((k, t, max(cands)[1] if cands else None))
    return sorted(out, key=str)


def test_asof_latest_matches_brute_force(spark):
    left = _df(spark, LEFT, "k long, t timestamp_ntz")
    right = _df(spark, RIGHT, "k long, rt timestamp_ntz, v double")
    got = asof_latest(left, right, "k", "t", "rt", ["v"], 2)
    rows = sorted((tuple(r) for r in got.select("k", "t", "v").collect()), key=str)
    assert rows == _brute_asof(LEFT, RIGHT, 2)


def test_flag_in_intervals_matches_brute_force(spark):
    intervals = [(1, T0 - H, T0), (1, T0 + 9 * H, T0 + 12 * H), (2, T0 + H, T0 + H), (None, T0, T0)]
    pts = _df(spark, LEFT, "k long, t timestamp_ntz")
    iv = _df(spark, intervals, "k long, s timestamp_ntz, e timestamp_ntz")
    got = flag_in_intervals(pts, iv, "k", "t", "s", "e", "inside")
    rows = sorted((tuple(r) for r in got.collect()), key=str)
    expected = sorted(((k, t, any(k is not None and k == ik and s <= t <= e
                                  for ik, s, e in intervals)) for k, t in LEFT), key=str)
    assert rows == expected


def test_previous_within_takes_only_the_preceding_row(spark):
    rows = [(1, T0, 3), (1, T0 + 5 * H, 4), (1, T0 + 12 * H, 5), (2, T0, 1)]
    df = _df(spark, rows, "k long, t timestamp_ntz, v int")
    got = previous_within(df, "k", "t", ["v"], 6)
    out = sorted(tuple(r) for r in got.collect())
    assert out == [(1, T0, 3, None), (1, T0 + 5 * H, 4, 3), (1, T0 + 12 * H, 5, None), (2, T0, 1, None)]


def test_window_join_bounds_are_closed_by_default(spark):
    stays = _df(spark, [(1, T0), (2, T0)], "k long, intime timestamp_ntz")
    events = _df(spark, [(1, T0 - 6 * H), (1, T0 - 7 * H), (1, T0 + 24 * H), (1, T0 + 25 * H),
                         (2, None), (None, T0)], "k long, t timestamp_ntz")
    got = window_join(events, stays, ["k"], "t", "intime", 6, 24)
    assert sorted(r.t for r in got.collect()) == [T0 - 6 * H, T0 + 24 * H]
    open_both = window_join(events, stays, ["k"], "t", "intime", 6, 24, open_lower=True,
                            open_upper=True)
    assert open_both.count() == 0


def test_schemas_are_plain_types(spark):
    left = _df(spark, LEFT, "k long, t timestamp_ntz")
    right = _df(spark, RIGHT, "k long, rt timestamp_ntz, v double")
    got = asof_latest(left, right, "k", "t", "rt", ["v"], 2)
    assert got.schema["v"].dataType == T.DoubleType()


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_rows_are_dealt_out_before_repeats_are_dropped(spark, capsys):
    df = spark.range(10).select(F.col("id").alias("row_id"), F.lit("text").alias("value"))
    above, below = _plan(drop_repeats(df), capsys).split("Exchange hashpartitioning(row_id")
    assert "Aggregate" in above and "Aggregate" not in below and "Sort" not in below


def test_running_totals_in_ranges_are_sorted_without_another_shuffle(spark, capsys):
    times = spark.range(200).select((F.col("id") % 3).alias("k"), F.expr("timestamp_ntz'2130-01-01' + make_dt_interval(0, id)").alias("t"))
    df = sort_output(running(times, "k", "t", {"n": ("sum", F.lit(1))}, ["t"], in_ranges=True), ["k", "n"], in_ranges=True)
    plan = _plan(df, capsys)
    assert plan.count("rangepartitioning") == 1 and "Join" not in plan
    got = [(r.k, r.n) for r in df.collect()]
    assert got == [(k, n) for k in range(3) for n in range(67 if k < 2 else 66)]
