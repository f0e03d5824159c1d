"""Peak first-day vasopressor rates per ICU stay from both infusion systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import catalog as C
from ..functions.scalar import icu_day
from ..operators import filter_items, window_join

CV_ITEMS = sorted({c for codes in list(C.PRESSORS_CV_PER_KG.values())
                   + list(C.PRESSORS_CV_AS_IS.values()) for c in codes})
MV_ITEMS = sorted(C.PRESSORS_MV.values())
CV_COLUMNS = ["rate_norepinephrine", "rate_norepinephrine_alt", "rate_epinephrine",
              "rate_epinephrine_alt", "rate_dopamine", "rate_dobutamine"]
MV_COLUMNS = [f"rate_{d}" for d in C.PRESSOR_DRUGS]


def vasopressors_cv(stays: DataFrame, inputs_cv: DataFrame, weight: DataFrame) -> DataFrame:
    """Peak rates per drug over ``[intime, intime + 24h]``, per kg where the code needs it.

    ``weight`` is the dosing weight per stay; a NULL or zero weight makes the
    per-kg rate NULL.  ``_alt`` columns hold the codes charted without weight.
    """
    rows = window_join(_cv_rows(inputs_cv), stays.select("icustay_id", "intime"), ["icustay_id"],
                       "charttime", "intime", 0, 24)
    return _cv_peaks(rows, weight, ["icustay_id"])


def _cv_rows(inputs_cv: DataFrame) -> DataFrame:
    return (filter_items(inputs_cv, CV_ITEMS).where(F.col("rate").isNotNull())
            .select("icustay_id", "itemid", "charttime", "rate"))


def _cv_peaks(rows: DataFrame, weight: DataFrame, by: list[str]) -> DataFrame:
    w = weight.select("icustay_id", F.col("weight_kg").alias("_w"))
    rows = rows.join(w, "icustay_id", "left")
    per_kg = F.try_divide(F.col("rate"), F.col("_w"))
    itemid = F.col("itemid")

    def peak(expr, codes):
        return F.max(F.when(itemid.isin(list(codes)), expr))

    return rows.groupBy(*by).agg(
        peak(per_kg, C.PRESSORS_CV_PER_KG["norepinephrine"]).alias("rate_norepinephrine"),
        peak(F.col("rate"), C.PRESSORS_CV_AS_IS["norepinephrine"]).alias("rate_norepinephrine_alt"),
        peak(per_kg, C.PRESSORS_CV_PER_KG["epinephrine"]).alias("rate_epinephrine"),
        peak(F.col("rate"), C.PRESSORS_CV_AS_IS["epinephrine"]).alias("rate_epinephrine_alt"),
        peak(F.col("rate"), C.PRESSORS_CV_AS_IS["dopamine"]).alias("rate_dopamine"),
        peak(F.col("rate"), C.PRESSORS_CV_AS_IS["dobutamine"]).alias("rate_dobutamine"),
    )


def vasopressors_mv(stays: DataFrame, inputs_mv: DataFrame) -> DataFrame:
    """Peak rates of orders started in ``[intime, intime + 24h]``, rewritten orders excluded."""
    rows = window_join(_mv_orders(inputs_mv).drop("endtime"), stays.select("icustay_id", "intime"), ["icustay_id"],
                       "starttime", "intime", 0, 24)
    return _mv_peaks(rows, ["icustay_id"])


def _mv_orders(inputs_mv: DataFrame) -> DataFrame:
    return (filter_items(inputs_mv, MV_ITEMS)
            .where(F.col("statusdescription").isNotNull()
                   & (F.col("statusdescription") != C.MV_EXCLUDED_STATUS))
            .select("icustay_id", "itemid", "starttime", "endtime", "rate"))


def _mv_peaks(rows: DataFrame, by: list[str]) -> DataFrame:
    return rows.groupBy(*by).agg(*[
        F.max(F.when(F.col("itemid") == C.PRESSORS_MV[d], F.col("rate"))).alias(f"rate_{d}")
        for d in C.PRESSOR_DRUGS])


def vasopressors_cv_per_icu_day(stays: DataFrame, inputs_cv: DataFrame, weight: DataFrame) -> DataFrame:
    """Peak rates of every day of a stay, per kg of its dosing weight where the code needs it."""
    st = stays.select(F.col("icustay_id").alias("_stay"), "intime")
    rows = _cv_rows(inputs_cv).join(st, (F.col("icustay_id") == F.col("_stay")) & (F.col("charttime") >= F.col("intime")))
    return _cv_peaks(rows.withColumn("day", icu_day(F.col("intime"), F.col("charttime"))), weight, ["icustay_id", "day"])


def vasopressors_mv_per_icu_day(stays: DataFrame, inputs_mv: DataFrame) -> DataFrame:
    """Peak rates of every day of a stay.

    ``stays`` also holds ``last_day``.  An order counts on each day it runs, from
    the day of its start; orders started before the stay count on none.
    """
    st = stays.select(F.col("icustay_id").alias("_stay"), "intime", "last_day")
    orders = _mv_orders(inputs_mv).join(st, (F.col("icustay_id") == F.col("_stay")) & (F.col("starttime") >= F.col("intime")))
    first, last = (icu_day(F.col("intime"), F.col(t)) for t in ("starttime", "endtime"))
    running = F.sequence(first, F.greatest(first, F.least(last, "last_day")))
    return _mv_peaks(orders.withColumn("day", F.explode(running)), ["icustay_id", "day"])
