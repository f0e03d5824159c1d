"""Row filters and value cleaning for long event tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..catalog import Bound


def filter_items(df: DataFrame, codes: Iterable[int], col: str = "itemid") -> DataFrame:
    """Keep rows whose item code is listed (pushed to the scan as an IN filter)."""
    return df.where(F.col(col).isin(sorted(set(codes))))


def exclude_errors(df: DataFrame, col: str = "error") -> DataFrame:
    """Keep rows whose error flag is NULL or 0."""
    return df.where(F.coalesce(F.col(col), F.lit(0)) == 0)


def drop_repeats(df: DataFrame, key: str = "row_id") -> DataFrame:
    """One row per delivery id; copies sharing the id are identical.

    Shuffles on the id, which spreads evenly whatever the stay skew.  Rows are
    dealt out before they are compared, so that no task sorts a whole split of a
    compressed file.
    """
    return df.repartition(key).dropDuplicates([key])


def in_bounds(value: Column, bound: Bound) -> Column:
    """True when ``value`` lies in the bound; NULL stays NULL."""
    cond = F.lit(True)
    if bound.lo is not None:
        cond = cond & ((value >= bound.lo) if bound.lo_closed else (value > bound.lo))
    if bound.hi is not None:
        cond = cond & ((value <= bound.hi) if bound.hi_closed else (value < bound.hi))
    return cond


def harmonize(itemid: Column, concepts: Mapping[str, Iterable[int]]) -> Column:
    """Map many item codes to one concept name; unlisted codes give NULL."""
    expr = None
    for concept, codes in concepts.items():
        cond = itemid.isin(list(codes))
        expr = F.when(cond, F.lit(concept)) if expr is None else expr.when(cond, F.lit(concept))
    return expr
