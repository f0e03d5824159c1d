"""First-day Glasgow Coma Scale with carry-over and intubation rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import catalog as C
from ..functions.scalar import icu_day
from ..operators import (collapse_simultaneous, exclude_errors, filter_items, previous_within,
                         top1_per_group, window_join)

KEYS = ["subject_id", "hadm_id", "icustay_id"]
GCS_ITEMS = sorted(code for codes in C.GCS_ITEMS.values() for code in codes)
COMPONENTS = ["gcsmotor", "gcsverbal", "gcseyes"]


def _component_values():
    itemid, text, valuenum = F.col("itemid"), F.col("value"), F.col("valuenum")
    intubated = None
    for code, marker in C.GCS_INTUBATED_TEXT:
        cond = (itemid == code) & (text == marker)
        intubated = cond if intubated is None else (intubated | cond)
    verbal = F.when(itemid.isin(list(C.GCS_ITEMS["verbal"])),
                    F.when(intubated, F.lit(0.0)).otherwise(valuenum))
    motor = F.when(itemid.isin(list(C.GCS_ITEMS["motor"])), valuenum)
    eyes = F.when(itemid.isin(list(C.GCS_ITEMS["eyes"])), valuenum)
    return {"gcsmotor": motor, "gcsverbal": verbal, "gcseyes": eyes}


def gcs_observations(stays: DataFrame, chart: DataFrame) -> DataFrame:
    """GCS per stay and chart time over ``[intime, intime + 24h]``.

    Components are the maximum at each time; the previous observation is the
    single preceding time of the stay if it is less than 6 hours older.
    """
    return _observations(window_join(_gcs_rows(chart), stays.select("icustay_id", "intime"), ["icustay_id"],
                                     "charttime", "intime", 0, 24))


def _gcs_rows(chart: DataFrame) -> DataFrame:
    return exclude_errors(filter_items(chart, GCS_ITEMS)).select("icustay_id", "itemid", "charttime", "value", "valuenum")


def _observations(rows: DataFrame) -> DataFrame:
    per_time = collapse_simultaneous(rows, ["icustay_id", "charttime"], _component_values())
    per_time = per_time.select(
        "icustay_id", "charttime", *[F.col(c).cast("int").alias(c) for c in COMPONENTS])
    per_time = per_time.withColumn(
        "endotrachflag", F.when(F.col("gcsverbal") == 0, 1).otherwise(0).cast("int"))
    with_prev = previous_within(per_time, "icustay_id", "charttime", COMPONENTS,
                                C.GCS_PREVIOUS_HOURS)
    d = C.GCS_DEFAULTS
    m, v, e = F.col("gcsmotor"), F.col("gcsverbal"), F.col("gcseyes")
    mp, vp, ep = F.col("gcsmotor_prev"), F.col("gcsverbal_prev"), F.col("gcseyes_prev")
    gcs = (F.when(v == 0, F.lit(15))
           .when(v.isNull() & (vp == 0), F.lit(15))
           .when(vp == 0, F.coalesce(m, F.lit(d["motor"])) + F.coalesce(v, F.lit(d["verbal"]))
                 + F.coalesce(e, F.lit(d["eyes"])))
           .otherwise(F.coalesce(m, mp, F.lit(d["motor"])) + F.coalesce(v, vp, F.lit(d["verbal"]))
                      + F.coalesce(e, ep, F.lit(d["eyes"]))))
    return with_prev.select("icustay_id", "charttime", *COMPONENTS, "endotrachflag",
                            "gcsmotor_prev", "gcsverbal_prev", "gcseyes_prev",
                            gcs.cast("int").alias("gcs"))


def gcs_per_icu_day(stays: DataFrame, chart: DataFrame) -> DataFrame:
    """Lowest GCS of every day of a stay; an observation also carries over from the day before."""
    st = stays.select(F.col("icustay_id").alias("_stay"), "intime")
    since_start = (F.col("icustay_id") == F.col("_stay")) & (F.col("charttime") >= F.col("intime"))
    obs = _observations(_gcs_rows(chart).join(st, since_start)).join(st, F.col("icustay_id") == F.col("_stay"))
    return obs.groupBy("icustay_id", icu_day(F.col("intime"), F.col("charttime")).alias("day")).agg(F.min("gcs").alias("mingcs"))


def gcs_first_day(stays: DataFrame, chart: DataFrame) -> DataFrame:
    """Lowest GCS per stay (earliest on ties) with its components, for every stay."""
    obs = gcs_observations(stays, chart).select(
        "icustay_id", "gcs", "charttime",
        *[F.coalesce(F.col(c), F.col(f"{c}_prev")).alias(c) for c in COMPONENTS],
        "endotrachflag")
    lowest = top1_per_group(obs, ["icustay_id"], ["gcs", "charttime"],
                            COMPONENTS + ["endotrachflag"])
    out = stays.select(*KEYS).join(lowest, "icustay_id", "left")
    return out.select(*KEYS, F.col("gcs").alias("mingcs"), *COMPONENTS, "endotrachflag")
