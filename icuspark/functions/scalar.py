"""Scalar helpers: time differences and ordered score bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_CMP = {"<": lambda v, t: v < t, "<=": lambda v, t: v <= t,
        ">": lambda v, t: v > t, ">=": lambda v, t: v >= t}


def _seconds(start: Column, end: Column) -> Column:
    """Seconds between two times without a zone, whatever the session's zone."""
    return (end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast("interval second").cast("decimal(20,6)")


def seconds_since_epoch(time: Column) -> Column:
    return _seconds(F.lit("1970-01-01 00:00:00"), time)


def icu_day(intime: Column, time: Column) -> Column:
    """Number of the 24-hour day after ``intime`` (from 0) that ``time`` lies in; a day includes its end."""
    return F.greatest(F.ceil(_seconds(intime, time) / 86400) - 1, F.lit(0)).cast("int")


def minutes_between(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (both truncated to the minute)."""
    epoch = F.lit("1970-01-01 00:00:00")
    return F.floor(_seconds(epoch, end) / 60) - F.floor(_seconds(epoch, start) / 60)


def hours_between(start: Column, end: Column) -> Column:
    """Exact elapsed hours from ``start`` to ``end`` as a double."""
    return _seconds(start, end).cast("double") / 3600


def score_bands(value: Column, rules: Sequence[tuple[int, str, float]]) -> Column:
    """Searched CASE: the first rule whose comparison holds gives the score.

    NULL input gives NULL; a non-NULL value that meets no rule scores 0.
    """
    expr = None
    for score, op, threshold in rules:
        cond = _CMP[op](value, F.lit(threshold))
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return F.when(value.isNull(), F.lit(None).cast("int")).otherwise(expr.otherwise(F.lit(0)))
