"""Arterial blood gases of the first day with recent SpO2/FiO2 and oxygenation indices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import catalog as C
from ..operators import asof_latest, collapse_simultaneous, exclude_errors, filter_items, hours

KEYS = ["subject_id", "hadm_id", "icustay_id"]
SAMPLE_COLUMNS = list(C.GAS_MEASURES) + list(C.GAS_TAIL)


def _near_samples(chart: DataFrame, samples: DataFrame, lookback_hours: int) -> DataFrame:
    """Chart rows of sampled stays between the stay's first sample minus the lookback
    and its last sample: the only rows an as-of lookup can reach."""
    bounds = samples.groupBy("icustay_id").agg(F.min("charttime").alias("_first"),
                                               F.max("charttime").alias("_last"))
    b = bounds.select(F.col("icustay_id").alias("_bid"), "_first", "_last")
    joined = chart.join(b, (F.col("icustay_id") == F.col("_bid"))
                        & (F.col("charttime") >= F.col("_first") - hours(lookback_hours))
                        & (F.col("charttime") <= F.col("_last")), "inner")
    return joined.select(*chart.columns)


def spo2_by_time(chart: DataFrame) -> DataFrame:
    """Max plausible SpO2 per keys and chart time; error flags are not applied."""
    rows = filter_items(chart, C.SPO2_ITEMS).select(*KEYS, "charttime", "valuenum")
    v = F.col("valuenum")
    return collapse_simultaneous(rows, KEYS + ["charttime"],
                                 {"spo2": F.when((v > 0) & (v <= 100), v)})


def _fio2_percent():
    itemid, v = F.col("itemid"), F.col("valuenum")
    return (F.when(itemid == C.FIO2_FRACTION_OR_PERCENT_ITEM,
                   F.when((v > 0) & (v <= 1), v * 100).when((v >= 21) & (v <= 100), v))
            .when(itemid.isin(list(C.FIO2_UNCHECKED_ITEMS)), v)
            .when(itemid == C.FIO2_FRACTION_ITEM, F.when((v > 0.20) & (v < 1), v * 100)))


def fio2_by_time(chart: DataFrame) -> DataFrame:
    """Max charted FiO2 in percent per keys and chart time, error rows excluded."""
    rows = exclude_errors(filter_items(chart, C.FIO2_ITEMS)).select(
        *KEYS, "itemid", "charttime", "valuenum")
    return collapse_simultaneous(rows, KEYS + ["charttime"], {"fio2_chartevents": _fio2_percent()})


def one_sample_per_time(gas: DataFrame) -> DataFrame:
    """Samples with a PaO2, one per (stay, time).

    Several samples sharing stay and time collapse to the one with the largest
    remaining columns, compared in column order: an aggregate, not a sort per
    stay, so it combines on the map side.
    """
    rest = [c for c in gas.columns if c not in ("icustay_id", "charttime")]
    samples = gas.where(F.col("po2").isNotNull())
    best = samples.groupBy("icustay_id", "charttime").agg(
        F.max(F.struct(*[F.col(c) for c in rest])).alias("_s"))
    return best.select("icustay_id", "charttime", *[F.col(f"_s.{c}").alias(c) for c in rest])


def specimen_probability():
    """Fixed logistic model: probability that a sample is arterial."""
    z = F.lit(C.SPECIMEN_INTERCEPT) + F.lit(C.SPECIMEN_PO2_COEF) * F.col("po2")
    for feature, coef, mean, offset in C.SPECIMEN_TERMS:
        z = z + F.coalesce(F.lit(coef) * F.col(feature), F.lit(coef) * F.lit(mean) + F.lit(offset))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def gas_with_recent_oxygen(gas: DataFrame, chart: DataFrame) -> DataFrame:
    """Samples with the latest SpO2 (2 h) and FiO2 (4 h) and the specimen model."""
    samples = one_sample_per_time(gas)
    spo2 = spo2_by_time(_near_samples(chart, samples, C.SPO2_LOOKBACK_HOURS))
    fio2 = fio2_by_time(_near_samples(chart, samples, C.FIO2_LOOKBACK_HOURS))
    with_spo2 = asof_latest(samples, spo2, "icustay_id", "charttime", "charttime", ["spo2"],
                            C.SPO2_LOOKBACK_HOURS, tiebreak=["spo2"])
    with_fio2 = asof_latest(with_spo2, fio2, "icustay_id", "charttime", "charttime",
                            ["fio2_chartevents"], C.FIO2_LOOKBACK_HOURS,
                            tiebreak=["fio2_chartevents"])
    prob = specimen_probability()
    return (with_fio2.withColumn("specimen_prob", prob)
            .withColumn("specimen_pred", F.when(F.col("specimen").isNotNull(), F.col("specimen"))
                        .when(F.col("specimen_prob") > C.SPECIMEN_THRESHOLD, F.lit("ART"))))


def gas_specimen_prediction(gas: DataFrame, chart: DataFrame) -> DataFrame:
    df = gas_with_recent_oxygen(gas, chart)
    return df.select("icustay_id", "charttime", "specimen", "po2", "spo2", "fio2_chartevents",
                     "specimen_prob", "specimen_pred")


def blood_gas_first_day_arterial(gas: DataFrame, chart: DataFrame) -> DataFrame:
    """Arterial samples (labelled, or predicted above 0.75) with derived indices."""
    df = gas_with_recent_oxygen(gas, chart).where(
        (F.col("specimen") == "ART") | (F.col("specimen_prob") > C.SPECIMEN_THRESHOLD))
    f = F.coalesce(F.col("fio2"), F.col("fio2_chartevents"))
    po2, pco2 = F.col("po2"), F.col("pco2")
    aado2_calc = F.when(po2.isNotNull() & pco2.isNotNull() & f.isNotNull() & (f != 0),
                        (f / 100) * (760 - 47) - (pco2 / 0.8) - po2)
    pao2fio2 = F.when(po2.isNotNull() & f.isNotNull(), F.try_divide(100 * po2, f))
    df = df.withColumn("aado2_calc", aado2_calc).withColumn("pao2fio2", pao2fio2)
    return df.select(*KEYS, "charttime", "specimen", "specimen_pred", "specimen_prob", "so2",
                     "spo2", "po2", "pco2", "fio2_chartevents", "fio2", "aado2", "aado2_calc",
                     "pao2fio2", *C.GAS_TAIL)

