"""Vital signs: min, max and mean of eight measures per ICU stay, for its first day or for every day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import catalog as C
from ..functions.scalar import hours_between, icu_day
from ..operators import drop_repeats, exclude_errors, filter_items, in_bounds, pivot_stats, window_join

KEYS = ["subject_id", "hadm_id", "icustay_id"]
VITAL_ITEMS = sorted({code for rules in C.VITALS.values() for codes, _, _ in rules for code in codes})


def _concept_and_value(itemid: Column, raw: Column) -> tuple[Column, Column]:
    """Concept of a chart row when its raw value is plausible, and the converted value."""
    concept = None
    value = None
    for name, rules in C.VITALS.items():
        for codes, bound, fahrenheit in rules:
            cond = itemid.isin(list(codes)) & in_bounds(raw, bound)
            conv = (raw - 32) / 1.8 if fahrenheit else raw
            concept = F.when(cond, F.lit(name)) if concept is None else concept.when(cond, F.lit(name))
            value = F.when(cond, conv) if value is None else value.when(cond, conv)
    return concept, value


def vital_rows(chart: DataFrame) -> DataFrame:
    """Chart rows of the vital-sign codes that are not marked as errors."""
    rows = exclude_errors(filter_items(chart, VITAL_ITEMS))
    return rows.select("row_id", *KEYS, "itemid", "charttime", "valuenum")


def vital_observations(stays: DataFrame, chart: DataFrame) -> DataFrame:
    """Valid, unit-harmonized vital observations of ICU stays, without a time window.

    One row per delivery id; ``hours_from_intime`` is measured from the stay
    named by the row's ``icustay_id``.
    """
    rows = drop_repeats(vital_rows(chart).where(F.col("valuenum").isNotNull()))
    concept, value = _concept_and_value(F.col("itemid"), F.col("valuenum"))
    rows = rows.select("row_id", *KEYS, "charttime", concept.alias("concept"), value.alias("value"))
    rows = rows.where(F.col("concept").isNotNull())
    st = stays.select(F.col("icustay_id").alias("_sid"), "intime")
    joined = rows.join(st, rows.icustay_id == st._sid, "inner")
    return joined.select("row_id", *KEYS, "charttime", "concept", "value",
                         hours_between(F.col("intime"), F.col("charttime")).alias("hours_from_intime"))


def vitals_first_day(stays: DataFrame, chart: DataFrame) -> DataFrame:
    """Min, max and mean of each vital sign over ``[intime, intime + 24h]``.

    Grouped by the keys written on the chart rows, so a stay charted under two
    admission ids yields two rows; only stays with a valid value appear.
    """
    rows = vital_rows(chart).where(F.col("valuenum").isNotNull())
    rows = window_join(rows, stays.select("icustay_id", "intime"), ["icustay_id"],
                       "charttime", "intime", 0, 24)
    # Copies are identical, so they are dropped while every column is fixed-width
    # (a hash aggregate), before the concept names are attached.
    rows = drop_repeats(rows.select("row_id", *KEYS, "itemid", "valuenum"))
    concept, value = _concept_and_value(F.col("itemid"), F.col("valuenum"))
    valid = (rows.select("row_id", *KEYS, concept.alias("concept"), value.alias("value"))
             .where(F.col("concept").isNotNull()))
    return pivot_stats(valid, KEYS, "concept", "value", C.VITAL_CONCEPTS)


def vitals_first_day_original(stays: DataFrame, chart: DataFrame) -> DataFrame:
    """Standalone-script variant: window ``(intime, intime + 24h]``, keys from the stay.

    Every stay with a charted row of the listed codes gets a row, with NULL
    statistics when none of its values is plausible.
    """
    rows = window_join(vital_rows(chart).drop("subject_id", "hadm_id"),
                       stays.select(*KEYS, "intime"), ["icustay_id"], "charttime", "intime",
                       0, 24, anchor_cols=["subject_id", "hadm_id"], open_lower=True)
    rows = drop_repeats(rows.select("row_id", *KEYS, "itemid", "valuenum"))
    concept, value = _concept_and_value(F.col("itemid"), F.col("valuenum"))
    counted = rows.select("row_id", *KEYS, concept.alias("concept"), value.alias("value"))
    out = pivot_stats(counted, KEYS, "concept", "value", C.VITAL_CONCEPTS)
    return out.select(*KEYS, *[c for c in out.columns if c not in KEYS])


def vitals_per_icu_day(stays: DataFrame, chart: DataFrame) -> DataFrame:
    """Min, max and mean of each vital sign for every 24-hour day of a stay.

    Day 0 is ``[intime, intime + 24h]``, each later day excludes its start and
    includes its end, so an observation counts on exactly one day.  Keys come
    from the stay, days without a valid observation have no row.
    """
    rows = drop_repeats(vital_rows(chart).where(F.col("valuenum").isNotNull()))
    concept, value = _concept_and_value(F.col("itemid"), F.col("valuenum"))
    rows = rows.select(F.col("icustay_id").alias("charted_stay"), "charttime",
                       concept.alias("concept"), value.alias("value")).where(F.col("concept").isNotNull())
    joined = rows.join(stays.select(*KEYS, "intime"),
                       (F.col("charted_stay") == F.col("icustay_id")) & (F.col("charttime") >= F.col("intime")))
    daily = joined.select(*KEYS, icu_day(F.col("intime"), F.col("charttime")).alias("day"), "concept", "value")
    return pivot_stats(daily, [*KEYS, "day"], "concept", "value", C.VITAL_CONCEPTS)
