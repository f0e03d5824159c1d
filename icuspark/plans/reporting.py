"""Cohort reporting on top of the score: demographics, selection, KPIs and distributions.

All reports are grouped aggregates over one-row-per-stay tables; groups
(care units, score values 0-24) are few, so partial aggregation leaves
almost nothing to shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import catalog as C

KEYS = ["subject_id", "hadm_id", "icustay_id"]


def stay_demographics(stays: DataFrame, admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Age, sex, unit, charting system, stay order and hospital outcome per stay.

    Ages above 150 years are masked birth dates: ``age_years`` is then NULL
    and ``age_masked`` true.
    """
    pat = patients.select("subject_id", "gender", "dob")
    adm = admissions.select("hadm_id", F.col("hospital_expire_flag").alias("died"))
    j = (stays.select(*KEYS, "intime", "first_careunit", "dbsource", "los")
         .join(pat, "subject_id", "left").join(adm, "hadm_id", "left"))
    age = F.timestamp_diff("MICROSECOND", F.col("dob"), F.col("intime")).cast("double") / 8.64e10 / 365.25
    seq = F.row_number().over(Window.partitionBy("subject_id").orderBy("intime", "icustay_id"))
    j = j.withColumn("_age", age).withColumn("stay_seq", seq.cast("int"))
    masked = F.col("_age") > C.MASKED_AGE_YEARS
    return j.select(
        *KEYS, F.when(masked, F.lit(None).cast("double")).otherwise(F.col("_age")).alias("age_years"),
        F.coalesce(masked, F.lit(False)).alias("age_masked"), "gender", "first_careunit", "dbsource",
        "los", "stay_seq", (F.col("stay_seq") == 1).alias("first_stay"),
        F.col("died").cast("int").alias("died"))


def cohort_selection(demographics: DataFrame, sofa: DataFrame, units: Sequence[str] | None = None,
                     min_age: float = 18, first_stay_only: bool = True,
                     min_sofa: int = 0) -> DataFrame:
    """Stays by care unit, age (a masked age passes), first-stay status and minimum SOFA."""
    d = demographics.join(sofa.select("icustay_id", "sofa"), "icustay_id", "inner")
    cond = F.col("first_careunit").isNotNull()
    if units is not None:
        cond = cond & F.col("first_careunit").isin(list(units))
    cond = cond & (F.col("age_masked") | (F.col("age_years") >= min_age))
    if first_stay_only:
        cond = cond & F.col("first_stay")
    cond = cond & (F.col("sofa") >= min_sofa)
    return d.where(F.coalesce(cond, F.lit(False))).select(
        *KEYS, "age_years", "first_careunit", "sofa", "died")


def cohort_kpis(cohort: DataFrame, vent_first_day: DataFrame, stays: DataFrame) -> DataFrame:
    """Indicators per (care unit, charting system)."""
    j = (cohort.join(vent_first_day.select("icustay_id", "ventilated"), "icustay_id", "left")
         .join(stays.select("icustay_id", "dbsource", "los"), "icustay_id", "left"))
    labelled = F.col("died").isNotNull()
    return j.groupBy("first_careunit", "dbsource").agg(
        F.count("*").alias("n_stays"),
        F.countDistinct("subject_id").alias("n_patients"),
        F.avg("sofa").alias("mean_sofa"),
        (F.sum(F.when(F.col("died") == 1, 1).otherwise(0))
         / F.nullif(F.sum(F.when(labelled, 1).otherwise(0)), F.lit(0))).cast("double").alias("mortality"),
        F.avg(F.when(F.coalesce(F.col("ventilated"), F.lit(False)), 1.0).otherwise(0.0)).alias("vent_share"),
        F.avg("los").alias("mean_los"))


def mortality_by_sofa(sofa: DataFrame, demographics: DataFrame) -> DataFrame:
    """Hospital mortality per SOFA total."""
    j = sofa.select("icustay_id", "sofa").join(demographics.select("icustay_id", "died"),
                                               "icustay_id", "left")
    out = j.groupBy("sofa").agg(
        F.count("*").alias("n_stays"),
        F.count("died").alias("n_labelled"),
        F.sum(F.when(F.col("died") == 1, 1).otherwise(0)).cast("long").alias("n_died"))
    return out.withColumn("mortality", F.when(F.col("n_labelled") > 0,
                                              F.col("n_died") / F.col("n_labelled")))


def score_auc(scored: DataFrame, score: str, label: str) -> DataFrame:
    """AUC of an integer-valued score for a 0/1 label, ties counting one half.

    Counts positives and negatives per distinct score (a handful of values),
    then sums over score pairs: P(score_pos > score_neg) + P(equal) / 2.
    """
    s = scored.where(F.col(label).isNotNull()).groupBy(score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("double").alias("pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("double").alias("neg"))
    below = Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0.0)))
    agg = s.agg(F.sum(F.col("pos") + F.col("neg")).cast("long").alias("n_stays"),
                F.sum("pos").cast("long").alias("n_died"),
                F.sum("neg").alias("_neg"),
                F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2)).alias("_wins"))
    n_stays = F.coalesce(F.col("n_stays"), F.lit(0)).cast("long")
    n_died = F.coalesce(F.col("n_died"), F.lit(0)).cast("long")
    return agg.select(n_stays.alias("n_stays"), n_died.alias("n_died"),
                      F.when((F.col("n_died") > 0) & (F.col("_neg") > 0),
                             F.col("_wins") / (F.col("n_died") * F.col("_neg"))).alias("auc"))


def sofa_mortality_auc(sofa: DataFrame, demographics: DataFrame) -> DataFrame:
    j = sofa.select("icustay_id", "sofa").join(demographics.select("icustay_id", "died"),
                                               "icustay_id", "left")
    return score_auc(j, "sofa", "died")


def ventilation_kpis(stays: DataFrame, vent_first_day: DataFrame, episodes: DataFrame) -> DataFrame:
    """Ventilator use per care unit."""
    per_unit = (stays.select("icustay_id", "first_careunit")
                .join(vent_first_day.select("icustay_id", "ventilated"), "icustay_id", "left")
                .groupBy("first_careunit")
                .agg(F.count("*").alias("n_stays"),
                     F.avg(F.when(F.col("ventilated"), 1.0).otherwise(0.0)).alias("vent_share")))
    eps = (episodes.select("icustay_id", "duration_hours")
           .join(stays.select("icustay_id", "first_careunit"), "icustay_id", "inner")
           .groupBy("first_careunit")
           .agg(F.count("*").alias("n_episodes"), F.avg("duration_hours").alias("mean_duration_hours")))
    out = per_unit.join(eps, "first_careunit", "left")
    return out.select("first_careunit", "n_stays", "vent_share",
                      F.coalesce(F.col("n_episodes"), F.lit(0)).cast("long").alias("n_episodes"),
                      "mean_duration_hours")


def weight_source_summary(stay_weight: DataFrame) -> DataFrame:
    """Stays per dosing-weight source ('chart', 'echo', 'none') and their share."""
    src = F.coalesce(F.col("source"), F.lit("none"))
    counts = stay_weight.groupBy(src.alias("source")).agg(F.count("*").alias("n_stays"))
    total = Window.partitionBy()
    return counts.withColumn("share", F.col("n_stays") / F.sum("n_stays").over(total))


def sofa_score_distribution(sofa: DataFrame) -> DataFrame:
    """Stays per (organ, score), NULL scores included, with their share of all rows."""
    organs = list(C.SOFA_ORGANS) + ["sofa"]
    stacked = sofa.select(F.explode(F.array(*[
        F.struct(F.lit(o).alias("organ"), F.col(o).cast("int").alias("score")) for o in organs]))
        .alias("s")).select("s.organ", "s.score")
    counts = stacked.groupBy("organ", "score").agg(F.count("*").alias("n_rows"))
    # Every row appears once per organ, so an organ's counts add up to all rows.
    per_organ = Window.partitionBy("organ")
    return counts.select("organ", "score", "n_rows",
                         (F.col("n_rows") / F.sum("n_rows").over(per_organ)).alias("share"))


def feature_coverage(stays: DataFrame, vitals: DataFrame, labs: DataFrame, urine: DataFrame,
                     gcs: DataFrame, gas: DataFrame, weight: DataFrame, pressors_cv: DataFrame,
                     pressors_mv: DataFrame) -> DataFrame:
    """Which first-day feature tables hold a row for each stay."""
    def has(df: DataFrame, name: str, cond=None) -> DataFrame:
        d = df if cond is None else df.where(cond)
        return d.select("icustay_id").distinct().withColumn(name, F.lit(True))

    pressor_ids = pressors_cv.select("icustay_id").unionByName(pressors_mv.select("icustay_id"))
    parts = [has(vitals, "has_vitals"), has(labs, "has_labs"),
             has(urine, "has_urine", F.col("urineoutput").isNotNull()),
             has(gcs, "has_gcs", F.col("mingcs").isNotNull()), has(gas, "has_gas"),
             has(weight, "has_weight", F.col("weight_kg").isNotNull()),
             has(pressor_ids, "has_pressor")]
    out = stays.select("icustay_id")
    for p in parts:
        out = out.join(p, "icustay_id", "left")
    flags = ["has_vitals", "has_labs", "has_urine", "has_gcs", "has_gas", "has_weight", "has_pressor"]
    out = out.select("icustay_id", *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags])
    missing = sum((F.when(F.col(f), 0).otherwise(1) for f in flags), F.lit(0))
    return out.withColumn("n_missing", missing.cast("int"))


def dashboard_extract(demographics: DataFrame, sofa_original: DataFrame,
                      vent_first_day: DataFrame) -> DataFrame:
    """Per-stay dashboard rows: demographics, first-day scores, ventilation, outcome."""
    d = demographics.select(*KEYS, "age_years", "gender", "first_careunit", "dbsource", "died")
    s = sofa_original.select("icustay_id", "sofa", *C.SOFA_ORGANS)
    v = vent_first_day.select("icustay_id", "ventilated")
    out = d.join(s, "icustay_id", "left").join(v, "icustay_id", "left")
    return out.select(*KEYS, "age_years", "gender", "first_careunit", "dbsource", "died", "sofa",
                      *C.SOFA_ORGANS, "ventilated")
