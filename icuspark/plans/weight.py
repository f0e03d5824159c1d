"""Body weight per ICU stay: charted weight, echo-note fallback, and the dosing weight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import catalog as C
from ..operators import drop_repeats, exclude_errors, filter_items, window_join

WEIGHT_ITEMS = sorted(C.WEIGHT_KG_ITEMS + (C.WEIGHT_LB_ITEM, C.WEIGHT_OZ_ITEM))


def charted_weight(stays: DataFrame, chart: DataFrame) -> DataFrame:
    """Mean charted weight in kg over ``[intime - 24h, intime + 24h]``; negatives kept."""
    rows = (exclude_errors(filter_items(chart, WEIGHT_ITEMS))
            .where(F.col("valuenum").isNotNull() & (F.col("valuenum") != 0))
            .select("row_id", "icustay_id", "itemid", "charttime", "valuenum"))
    rows = drop_repeats(window_join(rows, stays.select("icustay_id", "intime"), ["icustay_id"],
                                    "charttime", "intime", 24, 24))
    itemid, v = F.col("itemid"), F.col("valuenum")
    kg = (F.when(itemid == C.WEIGHT_LB_ITEM, v * C.LB_TO_KG)
          .when(itemid == C.WEIGHT_OZ_ITEM, v * C.OZ_TO_KG)
          .otherwise(v))
    return rows.groupBy("icustay_id").agg(F.avg(kg).alias("weight_kg"))


def echo_weight(stays: DataFrame, echo: DataFrame) -> DataFrame:
    """Mean echo-note weight (lb to kg) of notes strictly within ``(intime - 7d, intime + 24h)``.

    ``echo`` is the parsed echo table.  Every stay gets a row.
    """
    notes = (echo.where(F.col("charttime").isNotNull() & F.col("weight_lb").isNotNull()
                        & F.col("hadm_id").isNotNull())
             .select("hadm_id", "charttime", F.col("weight_lb").cast("double").alias("weight_lb")))
    matched = window_join(notes, stays.select("hadm_id", "icustay_id", "intime"), ["hadm_id"],
                          "charttime", "intime", 7 * 24, 24, anchor_cols=["icustay_id"],
                          open_lower=True, open_upper=True)
    means = matched.groupBy("icustay_id").agg(F.avg(F.col("weight_lb") * C.LB_TO_KG).alias("weight_kg"))
    return stays.select("icustay_id").join(means, "icustay_id", "left")


def stay_weight(stays: DataFrame, charted: DataFrame, echo_w: DataFrame) -> DataFrame:
    """Charted weight when present, else echo weight; ``source`` names which."""
    ch = charted.select("icustay_id", F.col("weight_kg").alias("_chart"))
    ec = echo_w.select("icustay_id", F.col("weight_kg").alias("_echo"))
    out = stays.select("icustay_id").join(ch, "icustay_id", "left").join(ec, "icustay_id", "left")
    return out.select(
        "icustay_id", F.coalesce("_chart", "_echo").alias("weight_kg"),
        F.when(F.col("_chart").isNotNull(), F.lit("chart"))
        .when(F.col("_echo").isNotNull(), F.lit("echo")).alias("source"))
