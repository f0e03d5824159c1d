"""First-day laboratory values: min and max of 19 analytes per ICU stay.

Labs carry no stay id: a row belongs to every stay of its admission whose
window ``[intime - 6h, intime + 24h]`` contains it.  Minima and maxima do not
change with repeated deliveries, so the wide table needs no de-duplication
shuffle; the long table does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import catalog as C
from ..functions.scalar import hours_between, icu_day
from ..operators import filter_items, harmonize, hours, pivot_stats, window_join

KEYS = ["subject_id", "hadm_id", "icustay_id"]
LAB_ITEMS = sorted({code for codes, _ in C.LABS.values() for code in codes})
LAB_COLUMNS = [f"{c}_{s}" for c in C.LAB_CONCEPTS for s in ("min", "max")]


def _capped_value():
    value = None
    for name, (_, cap) in C.LABS.items():
        cond = (F.col("concept") == name) & (F.col("valuenum") <= cap)
        value = F.when(cond, F.col("valuenum")) if value is None else value.when(cond, F.col("valuenum"))
    return value


def _positive_rows(labs: DataFrame) -> DataFrame:
    return (filter_items(labs, LAB_ITEMS)
            .where(F.col("valuenum") > 0)
            .where(F.col("hadm_id").isNotNull())
            .select("row_id", "subject_id", "hadm_id", "itemid", "charttime", "valuenum"))


def lab_rows_in_window(stays: DataFrame, labs: DataFrame) -> DataFrame:
    """Lab rows with a positive value matched to stays by patient, admission and window."""
    matched = window_join(_positive_rows(labs), stays.select(*KEYS, "intime"), ["subject_id", "hadm_id"],
                          "charttime", "intime", 6, 24, anchor_cols=["icustay_id"])
    return _with_concepts(matched)


def _with_concepts(matched: DataFrame) -> DataFrame:
    concepts = {name: codes for name, (codes, _) in C.LABS.items()}
    matched = matched.withColumn("concept", harmonize(F.col("itemid"), concepts))
    return matched.withColumn("value", _capped_value())


def lab_observations(stays: DataFrame, labs: DataFrame) -> DataFrame:
    """Long table: one row per (stay, lab row) with analyte and capped value."""
    rows = lab_rows_in_window(stays, labs)
    rows = rows.select("icustay_id", "row_id", "subject_id", "hadm_id", "charttime", "concept",
                       "value", hours_between(F.col("intime"), F.col("charttime"))
                       .alias("hours_from_intime"))
    return rows.dropDuplicates(["icustay_id", "row_id"])


def labs_first_day(stays: DataFrame, labs: DataFrame) -> DataFrame:
    """Min and max per analyte; only stays with a counted lab row appear."""
    rows = lab_rows_in_window(stays, labs)
    return pivot_stats(rows, KEYS, "concept", "value", C.LAB_CONCEPTS, ("min", "max"))


def labs_per_icu_day(stays: DataFrame, labs: DataFrame) -> DataFrame:
    """Min and max per analyte for every day of a stay; day 0 begins six hours before ``intime``."""
    admitted = stays.select(F.col("subject_id").alias("_subject"), F.col("hadm_id").alias("_hadm"), "icustay_id", "intime")
    matched = _positive_rows(labs).join(admitted, (F.col("subject_id") == F.col("_subject")) & (F.col("hadm_id") == F.col("_hadm"))
                                        & (F.col("charttime") >= F.col("intime") - hours(6)))
    rows = _with_concepts(matched).withColumn("day", icu_day(F.col("intime"), F.col("charttime")))
    return pivot_stats(rows, ["icustay_id", "day"], "concept", "value", C.LAB_CONCEPTS, ("min", "max"))


def labs_first_day_original(stays: DataFrame, labs: DataFrame) -> DataFrame:
    """Standalone variant: every stay gets a row, NULLs where nothing counted."""
    return for_every_stay(stays, labs_first_day(stays, labs))


def for_every_stay(stays: DataFrame, first_day: DataFrame) -> DataFrame:
    """The table of :func:`labs_first_day` with a row for every stay.

    The aggregate is computed first and then left-joined to the stays, so the
    large lab side is never the preserved side of an outer join.
    """
    out = stays.select(*KEYS).join(first_day.drop("subject_id", "hadm_id"), "icustay_id", "left")
    return out.select(*KEYS, *LAB_COLUMNS)

