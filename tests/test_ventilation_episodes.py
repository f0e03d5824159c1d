"""Ventilation episodes against a plain walk over each stay, and series that span many days."""

import datetime as dt
import random

from pyspark.sql import functions as F

from icuspark.operators import asof_latest, previous_within, running
from icuspark.plans.ventilation import ventilation_durations

T0 = dt.datetime(2130, 1, 1, 22)
MINUTE = dt.timedelta(minutes=1)


def walk(rows):
    """Episodes of one stay from its (time, mechvent, oxygen, extubated) rows."""
    last_vent, last_extubated, opened, groups = None, {}, 0, {}
    for time, vent, oxygen, extubated in sorted(rows):
        kind = vent == 1 or extubated == 1
        gap = vent == 1 and last_vent is not None and time > last_vent + dt.timedelta(hours=8)
        opened += last_extubated.get(kind) == 1 or (vent == 0 and oxygen == 1) or gap
        last_extubated[kind] = extubated
        if vent == 1:
            last_vent = time
        if kind:
            groups.setdefault(opened, []).append((time, vent))
    kept = [g for _, g in sorted(groups.items()) if g[0][0] < g[-1][0] and any(v == 1 for _, v in g)]
    return [(n, g[0][0], g[-1][0], (g[-1][0] - g[0][0]) / MINUTE / 60) for n, g in enumerate(kept, 1)]


def test_episodes_equal_walk(spark):
    draw = random.Random(6)
    series = {stay: [] for stay in range(40)}
    for stay, rows in series.items():
        time = T0
        for _ in range(draw.choice([1, 5, 60, 400])):
            time += MINUTE * draw.choice([30, 60, 120, 480, 481, 600])
            vent = int(draw.random() < 0.7)
            rows.append((time, vent, int(draw.random() < 0.2), int(draw.random() < 0.1)))
    table = spark.createDataFrame([(s, *r) for s, rows in series.items() for r in rows],
                                  "icustay_id long, charttime timestamp_ntz, mechvent int, oxygentherapy int, extubated int")
    got = sorted(map(tuple, ventilation_durations(table).collect()))
    expected = [(s, *e) for s, rows in series.items() for e in walk(rows)]
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    assert all(abs(g[4] - e[4]) < 1e-9 for g, e in zip(got, expected)) and len(got) > 100


def test_lookups_and_totals_across_days(spark):
    draw = random.Random(8)
    times = sorted({T0 + MINUTE * draw.randrange(0, 60 * 24 * 30) for _ in range(900)})
    rows = [(draw.randrange(2), t, i) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, v int")
    right = df.where("v % 3 = 0").select("k", F.col("t").alias("rt"), F.col("v").alias("found"))
    gap = dt.timedelta(hours=4)
    for k, t, v, found in asof_latest(df, right, "k", "t", "rt", ["found"], 4).collect():
        near = [r[2] for r in rows if r[0] == k and t - gap <= r[1] <= t and r[2] % 3 == 0]
        assert found == (near[-1] if near else None)
    for k, t, v, before in previous_within(df, "k", "t", ["v"], 4).collect():
        earlier = [r for r in rows if r[0] == k and r[1] < t]
        assert before == (earlier[-1][2] if earlier and earlier[-1][1] > t - gap else None)
    totals = running(df, "k", "t", {"n": ("sum", F.col("v")), "top": ("max", F.col("v") % 100)})
    for k, t, v, n, top in totals.collect():
        upto = [r[2] for r in rows if r[0] == k and r[1] <= t]
        assert (n, top) == (sum(upto), max(x % 100 for x in upto))
