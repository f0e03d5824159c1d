"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from icuspark.sources.schemas import RAW_TABLES


def duck_result(data_dir: str, sql: str):
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, data_dir: str, sql: str):
    cols, expected = duck_result(data_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    got = normalized(tuple(r) for r in spark_df.collect())
    exp = normalized(expected)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def assert_same_frames(got, expected):
    """Same columns and the same multiset of rows, floats compared with a tolerance."""
    assert got.columns == expected.columns, (got.columns, expected.columns)
    g = normalized(tuple(r) for r in got.collect())
    e = normalized(tuple(r) for r in expected.collect())
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    bad = [(a, b) for a, b in zip(g, e) if not _close(a, b)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
