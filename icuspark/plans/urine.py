"""First-day urine output per ICU stay, net of genitourinary irrigant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import catalog as C
from ..functions.scalar import icu_day
from ..operators import drop_repeats, filter_items, signed_sum, window_join

KEYS = ["subject_id", "hadm_id", "icustay_id"]


def _urine_rows(outputs: DataFrame) -> DataFrame:
    return filter_items(outputs, C.URINE_ITEMS).select("row_id", *KEYS, "itemid", "charttime", "value")


def _net_volume() -> Column:
    negate = (F.col("itemid") == C.IRRIGANT_ITEM) & (F.col("value") > 0)
    return signed_sum(F.col("value"), negate).cast("double").alias("urineoutput")


def _urine_sums(stays: DataFrame, outputs: DataFrame) -> DataFrame:
    rows = window_join(_urine_rows(outputs), stays.select(*KEYS, "intime"), KEYS, "charttime", "intime", 0, 24)
    return drop_repeats(rows).groupBy(*KEYS).agg(_net_volume())


def urine_output_per_icu_day(stays: DataFrame, outputs: DataFrame) -> DataFrame:
    """Urine volume of every day of a stay that has a counted output row."""
    st = stays.select(*[F.col(k).alias(f"_{k}") for k in KEYS], "intime")
    same_stay = [F.col(k) == F.col(f"_{k}") for k in KEYS]
    rows = drop_repeats(_urine_rows(outputs)).join(st, [*same_stay, F.col("charttime") >= F.col("intime")])
    return rows.groupBy("icustay_id", icu_day(F.col("intime"), F.col("charttime")).alias("day")).agg(_net_volume())


def urine_output_first_day(stays: DataFrame, outputs: DataFrame) -> DataFrame:
    """Urine volume over ``[intime, intime + 24h]`` for every stay (NULL when none counted)."""
    sums = _urine_sums(stays, outputs).drop("subject_id", "hadm_id")
    return stays.select(*KEYS).join(sums, "icustay_id", "left").select(*KEYS, "urineoutput")


def urine_output_first_day_original(stays: DataFrame, outputs: DataFrame) -> DataFrame:
    """Standalone variant: only stays with a counted output row."""
    return _urine_sums(stays, outputs).select(*KEYS, "urineoutput")
