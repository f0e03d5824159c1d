"""Aggregations: conditional pivots, per-timestamp collapse and signed sums.

All of them are single ``groupBy().agg()`` calls, so Spark aggregates
partially on the map side before the shuffle; a stay holding a large share
of the rows sends one partial row per map task, not its rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STATS = {"min": F.min, "max": F.max, "mean": F.avg, "sum": F.sum}


def pivot_stats(df: DataFrame, keys: Sequence[str], concept: str, value: str,
                concepts: Iterable[str], stats: Sequence[str] = ("min", "max", "mean")) -> DataFrame:
    """Long to wide: ``<concept>_<stat>`` columns from conditional aggregates.

    Written as ``min(when(concept == c, value))`` rather than ``.pivot()``:
    the concept list is known, and this form needs one shuffle, not two.
    """
    aggs = []
    for c in concepts:
        v = F.when(F.col(concept) == c, F.col(value))
        aggs += [_STATS[s](v).cast("double").alias(f"{c}_{s}") for s in stats]
    return df.groupBy(*keys).agg(*aggs)


def collapse_simultaneous(df: DataFrame, keys: Sequence[str],
                          measures: Mapping[str, Column]) -> DataFrame:
    """One row per key and timestamp, taking the maximum of each measure."""
    return df.groupBy(*keys).agg(*[F.max(expr).alias(name) for name, expr in measures.items()])


def signed_sum(value: Column, negate: Column) -> Column:
    """Sum in which rows where ``negate`` holds count negatively."""
    return F.sum(F.when(negate, -value).otherwise(value))


def stratified_min(value: Column, flag: Column, flag_value) -> Column:
    """Minimum of ``value`` over rows whose flag equals ``flag_value``."""
    return F.min(F.when(flag == flag_value, value))
