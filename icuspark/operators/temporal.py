"""Temporal joins: time-window joins, as-of lookups and interval membership.

Every join keeps an equality key, so Spark plans a hash or sort-merge join
with the time range as a residual condition, never a nested loop.  The as-of
operators avoid joins altogether: both sides are unioned and a window pass
carries the latest right-hand row forward, so no pairs are formed however dense
the series is.  They look back a bounded time, so each series is cut into spans
of that width and a row only meets its own span and the one before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalar import seconds_since_epoch
from .segments import running


def hours(n: int) -> Column:
    """A day-time interval literal of a whole number of hours."""
    if int(n) != n:
        raise ValueError(f"whole hours expected, got {n}")
    return F.make_dt_interval(F.lit(0), F.lit(int(n)), F.lit(0), F.lit(0))


def _span(time: str, width_hours: float) -> Column:
    """Number of the span of ``width_hours`` that a time lies in."""
    return F.floor(seconds_since_epoch(F.col(time)) / F.lit(int(3600 * width_hours)))


def _own_and_next(span: Column) -> Column:
    """A row's own span and the next, where it can still be looked up."""
    return F.explode(F.array(span, span + 1))


def window_join(events: DataFrame, anchors: DataFrame, keys: Sequence[str], event_time: str,
                anchor_time: str, before_hours: float, after_hours: float,
                anchor_cols: Sequence[str] = (), open_lower: bool = False,
                open_upper: bool = False) -> DataFrame:
    """Inner join of events to anchors on ``keys`` and a window around the anchor time.

    The window is ``[anchor - before, anchor + after]``, with either end open
    on request.  Returns the event columns plus ``anchor_time`` and
    ``anchor_cols`` from the anchor side.  The anchor side (stays) is the
    small one; adaptive execution broadcasts it when its measured size allows
    and falls back to a skew-split sort-merge join otherwise.
    """
    a = anchors.select(*[F.col(k).alias(f"_a_{k}") for k in keys],
                       F.col(anchor_time).alias("_a_time"),
                       *[F.col(c).alias(f"_a_{c}") for c in anchor_cols])
    t = F.col(event_time)
    lo = F.col("_a_time") - hours(before_hours)
    hi = F.col("_a_time") + hours(after_hours)
    cond = [F.col(k) == F.col(f"_a_{k}") for k in keys]
    cond.append((t > lo) if open_lower else (t >= lo))
    cond.append((t < hi) if open_upper else (t <= hi))
    joined = events.join(a, on=cond, how="inner")
    out = [F.col(c) for c in events.columns if c != anchor_time and c not in anchor_cols]
    out.append(F.col("_a_time").alias(anchor_time))
    out += [F.col(f"_a_{c}").alias(c) for c in anchor_cols]
    return joined.select(*out)


def asof_latest(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                values: Sequence[str], lookback_hours: float,
                tiebreak: Sequence[str] = ()) -> DataFrame:
    """For each left row, the values of the latest right row at or before it.

    The right row must share ``key`` and lie in ``[t - lookback, t]``; its
    values are taken as they are, even when NULL (the row exists, its value
    was cleaned away).  Left rows without such a right row get NULLs.  Right
    rows with a NULL key are dropped: a join would never match them.

    Implementation: union both sides, order the rows of a key and span by time with
    right rows first on equal times, and carry ``last(struct(time, values))``
    forward.  Right rows stand in two spans, so the shuffle is on key and span
    and a long series is spread over many tasks.
    """
    left_cols = left.columns
    r_struct = F.struct(F.col(right_time).alias("t"), *[F.col(v).alias(v) for v in values])
    r = (right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
         .select(F.col(key).alias("_k"), _own_and_next(_span(right_time, lookback_hours)).alias("_span"),
                 F.col(right_time).alias("_t"), F.lit(0).alias("_side"), r_struct.alias("_r"),
                 F.lit(None).cast(left.select(F.struct(*left_cols)).schema[0].dataType).alias("_l"),
                 *[F.col(c).alias(f"_tb{i}") for i, c in enumerate(tiebreak)]))
    l_struct = F.struct(*[F.col(c) for c in left_cols])
    lft = left.select(F.col(key).alias("_k"), _span(left_time, lookback_hours).alias("_span"),
                      F.col(left_time).alias("_t"), F.lit(1).alias("_side"),
                      F.lit(None).cast(r.schema["_r"].dataType).alias("_r"), l_struct.alias("_l"),
                      *[F.lit(None).cast(right.schema[c].dataType).alias(f"_tb{i}")
                        for i, c in enumerate(tiebreak)])
    order = [F.col("_t"), F.col("_side")] + [F.col(f"_tb{i}").asc_nulls_first()
                                             for i in range(len(tiebreak))]
    w = (Window.partitionBy("_k", "_span").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (r.unionByName(lft)
               .withColumn("_last", F.last("_r", ignorenulls=True).over(w))
               .where(F.col("_side") == 1))
    fresh = F.col("_last.t") >= (F.col("_t") - hours(lookback_hours))
    return carried.select(
        "_l.*", *[F.when(fresh, F.col(f"_last.{v}")).alias(v) for v in values])


def flag_in_intervals(points: DataFrame, intervals: DataFrame, key: str, time: str,
                      start: str, end: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the point lies within a closed interval of its key.

    A point at ``t`` is covered exactly when the largest end among intervals
    starting at or before ``t`` is at or after ``t``; a running maximum over
    the union of starts and points computes that without pairing points with
    intervals.
    """
    cols = points.columns
    iv = (intervals.where(F.col(key).isNotNull())
          .select(F.col(key).alias("_k"), F.col(start).alias("_t"), F.lit(0).alias("_side"),
                  F.col(end).alias("_end"), F.lit(None).cast(points.select(F.struct(*cols)).schema[0].dataType).alias("_p")))
    pt = points.select(F.col(key).alias("_k"), F.col(time).alias("_t"), F.lit(1).alias("_side"),
                       F.lit(None).cast(iv.schema["_end"].dataType).alias("_end"),
                       F.struct(*[F.col(c) for c in cols]).alias("_p"))
    reach = running(iv.unionByName(pt), "_k", "_t", {"_reach": ("max", F.col("_end"))})
    out = reach.where(F.col("_side") == 1)
    return out.select("_p.*", F.coalesce(F.col("_reach") >= F.col("_t"), F.lit(False)).alias(flag))


def previous_within(df: DataFrame, key: str, time: str, cols: Sequence[str], max_gap_hours: float,
                    suffix: str = "_prev") -> DataFrame:
    """Add the columns of the key's preceding row, when it is less than the gap older.

    Only the single preceding row counts (no forward fill): a ``lag`` of a
    struct, discarded when it is too old.  Each row also stands in the next span
    as a possible predecessor, so no task sorts a whole series.
    """
    span = _span(time, max_gap_hours)
    spans = df.select("*", span.alias("_own"), _own_and_next(span).alias("_span"))
    w = Window.partitionBy(key, "_span").orderBy(time)
    prev = F.lag(F.struct(F.col(time).alias("_t"), *[F.col(c) for c in cols]), 1).over(w)
    out = spans.withColumn("_prev", prev).where(F.col("_own").eqNullSafe(F.col("_span")))
    recent = F.col("_prev._t") > (F.col(time) - hours(max_gap_hours))
    return out.select(*df.columns, *[F.when(recent, F.col(f"_prev.{c}")).alias(f"{c}{suffix}")
                                     for c in cols])
