"""Ordering operators: top-1 per group and requested output sorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top1_per_group(df: DataFrame, key: Sequence[str], order: Sequence[str],
                   payload: Sequence[str]) -> DataFrame:
    """The whole row with the smallest ``order`` tuple per ``key``.

    Ties in ``order`` are broken by ``payload`` in the given column order.
    Expressed as ``min(struct(order..., payload...))`` so it aggregates
    partially before the shuffle instead of sorting each group in one task.
    """
    packed = F.struct(*[F.col(c) for c in list(order) + list(payload)])
    best = df.groupBy(*key).agg(F.min(packed).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in list(order) + list(payload)])


def sort_output(df: DataFrame, keys: Sequence[str], in_ranges: bool = False) -> DataFrame:
    """Rows in ascending order across all partitions: ranges of the first keys, each sorted.

    Written as a table, every file covers its own range, so the minima and maxima
    in the file footers let a reader skip all others.  With ``in_ranges``, the
    partitions of ``df`` already follow each other and are only sorted.
    """
    return df.sortWithinPartitions(*keys) if in_ranges else df.orderBy(*keys)
