"""Running totals over long time series, without a task that holds a whole series.

A series is cut into the days of its time column.  Each segment is summed up
alone, the totals of earlier segments are carried into it, and only these few
totals per series are ever brought into one order.  A patient who was charted
for months is spread over as many tasks as days.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGREGATES = {"sum": F.sum, "max": F.max}


def running(df: DataFrame, key: str, time: str, totals: Mapping[str, tuple[str, Column]],
            order: Sequence[str] | None = None, in_ranges: bool = False) -> DataFrame:
    """Adds running totals (``"sum"`` or ``"max"`` of an expression) along each key's series.

    With ``order``, which must begin with ``time``, a row's totals cover the rows
    before it; without, all rows up to and including its time.  A maximum of
    structs that begin with the order columns is the latest row's struct.
    Totals over no rows are NULL for ``max`` and 0 for ``sum``.

    What earlier segments carry over enters a segment as a row before its first,
    so the rows are shuffled once.  With ``in_ranges``, they are dealt out by ranges
    of key and segment, ready for :func:`.ordering.sort_output`.
    """
    earlier = Window.partitionBy(key).orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn("_segment", F.to_date(time))
    segments = rows.groupBy(key, "_segment").agg(*[_AGGREGATES[how](expr).alias(f"_{name}") for name, (how, expr) in totals.items()])
    carried = segments.select(key, "_segment", F.lit(False).alias("_is_row"),
                              *[_AGGREGATES[how](f"_{name}").over(earlier).alias(f"_{name}") for name, (how, _) in totals.items()])
    rows = rows.withColumn("_is_row", F.lit(True)).unionByName(carried, allowMissingColumns=True)
    if in_ranges:
        rows = rows.repartitionByRange(key, "_segment")
    within = Window.partitionBy(key, "_segment").orderBy("_is_row", *(order or [time]))
    within = (within.rowsBetween(Window.unboundedPreceding, -1) if order
              else within.rangeBetween(Window.unboundedPreceding, Window.currentRow))

    def total(name: str, how: str, expr: Column) -> Column:
        value = _AGGREGATES[how](F.when(F.col("_is_row"), expr).otherwise(F.col(f"_{name}"))).over(within)
        return (F.coalesce(value, F.lit(0)) if how == "sum" else value).alias(name)

    return rows.select("*", *[total(name, how, expr) for name, (how, expr) in totals.items()]).where("_is_row").select(
        *df.columns, *totals)
