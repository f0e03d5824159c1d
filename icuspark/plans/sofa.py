"""Sequential Organ Failure Assessment (SOFA) over each ICU stay's first day.

The score is assembled from the first-day feature tables.  Every feature is
aggregated to one row per stay before it meets the stay table, so the joins
here are stay-to-stay joins of small tables, never event-sized outer joins.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import catalog as C
from ..functions.scalar import score_bands
from ..operators import flag_in_intervals, hours, stratified_min
from . import blood_gas, echo, gcs, labs, urine, vasopressors, ventilation, vitals, weight

KEYS = ["subject_id", "hadm_id", "icustay_id"]
COMPONENT_COLUMNS = ["icustay_id", "meanbp_min", "rate_norepinephrine", "rate_epinephrine",
                     "rate_dopamine", "rate_dobutamine", "creatinine_max", "bilirubin_max",
                     "platelet_min", "pao2fio2_novent_min", "pao2fio2_vent_min", "urineoutput",
                     "mingcs"]
SCORE_COLUMNS = KEYS + ["sofa", *C.SOFA_ORGANS]
# Feature models that the score reads more than once, to flag the gases taken on a ventilator.
READ_TWICE = ("blood_gas_first_day_arterial", "ventilation_durations")


@dataclass
class Inputs:
    """The nine raw inputs of the score."""

    icustays: DataFrame
    chartevents: DataFrame
    labevents: DataFrame
    outputevents: DataFrame
    inputevents_cv: DataFrame
    inputevents_mv: DataFrame
    noteevents: DataFrame
    blood_gas_first_day: DataFrame
    ventilation_classification: DataFrame


def score_chart_items() -> list[int]:
    """Every chart item code any score feature reads (vitals, GCS, weight, SpO2, FiO2)."""
    return sorted(set(vitals.VITAL_ITEMS) | set(gcs.GCS_ITEMS) | set(weight.WEIGHT_ITEMS)
                  | set(C.SPO2_ITEMS) | set(C.FIO2_ITEMS))


def score_chart_rows(chart: DataFrame) -> DataFrame:
    """The chart rows and columns the score needs: one filter, pushed into a single scan of the table."""
    return chart.where(F.col("itemid").isin(score_chart_items())).drop("storetime", "valueuom", "warning")


def first_day_chart_rows(stays: DataFrame, gas: DataFrame, chart: DataFrame) -> DataFrame:
    """The score's chart rows that a first-day feature can look at.

    These lie within a day of the stay's ``intime``, or between its first and last
    blood gas and the hours before, in which their oxygen settings are looked up.
    """
    lookback = max(C.SPO2_LOOKBACK_HOURS, C.FIO2_LOOKBACK_HOURS)
    day = stays.select("icustay_id", (F.col("intime") - hours(24)).alias("_from"), (F.col("intime") + hours(24)).alias("_to"))
    gases = gas.select("icustay_id", (F.col("charttime") - hours(lookback)).alias("_from"), F.col("charttime").alias("_to"))
    reach = day.unionByName(gases).groupBy(F.col("icustay_id").alias("_stay")).agg(
        F.min("_from").alias("_from"), F.max("_to").alias("_to"))
    rows = score_chart_rows(chart)
    near = (F.col("icustay_id") == F.col("_stay")) & F.col("charttime").between(F.col("_from"), F.col("_to"))
    return rows.join(reach, near).select(*rows.columns)


def pao2fio2_by_ventilation(arterial: DataFrame, episodes: DataFrame, by: Sequence[str] = ("icustay_id",)) -> DataFrame:
    """Lowest PaO2/FiO2 per stay (or stay and day), for samples off and on the ventilator."""
    points = arterial.select(*by, "charttime", "pao2fio2")
    flagged = flag_in_intervals(points, episodes, "icustay_id", "charttime", "starttime",
                                "endtime", "isvent")
    return flagged.groupBy(*by).agg(
        stratified_min(F.col("pao2fio2"), F.col("isvent"), False).alias("pao2fio2_novent_min"),
        stratified_min(F.col("pao2fio2"), F.col("isvent"), True).alias("pao2fio2_vent_min"))


def stay_weight_of(inp: Inputs, echo_fields: DataFrame | None = None) -> DataFrame:
    charted = weight.charted_weight(inp.icustays, inp.chartevents)
    echo_w = weight.echo_weight(inp.icustays, echo_fields or echo.echo_data(inp.noteevents))
    return weight.stay_weight(inp.icustays, charted, echo_w)


def first_day_models(inp: Inputs) -> dict[str, Callable[[], DataFrame]]:
    """The seven first-day feature models that the default score is made of."""
    return {
        "vitals_first_day": lambda: vitals.vitals_first_day(inp.icustays, inp.chartevents),
        "labs_first_day": lambda: labs.labs_first_day(inp.icustays, inp.labevents),
        "urine_output_first_day": lambda: urine.urine_output_first_day(inp.icustays, inp.outputevents),
        "gcs_first_day": lambda: gcs.gcs_first_day(inp.icustays, inp.chartevents),
        "blood_gas_first_day_arterial": lambda: blood_gas.blood_gas_first_day_arterial(
            inp.blood_gas_first_day, inp.chartevents),
        "ventilation_durations": lambda: ventilation.ventilation_durations(inp.ventilation_classification),
        "echo_data": lambda: echo.echo_data(inp.noteevents),
    }


def feature_models(inp: Inputs) -> dict[str, Callable[[], DataFrame]]:
    """Every feature model that a variant of the score can take from a stored table."""
    return first_day_models(inp) | {
        "vitals_first_day_original": lambda: vitals.vitals_first_day_original(inp.icustays, inp.chartevents)}


def sofa_components(inp: Inputs, variant: str = "default", written: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The twelve scoring inputs per stay, with source priority.

    ``variant="default"`` takes vitals grouped by the chart rows' keys (a stay
    charted under two admissions gets two rows) and prefers the weight-divided
    older-system code; ``"original"`` uses the standalone feature variants
    (one row per stay) and the larger of both older-system units.  Feature
    models found in ``written`` are taken from there instead of the events.
    """
    stays = inp.icustays
    written = written or {}

    def feature(name: str) -> DataFrame:
        return written[name] if name in written else feature_models(inp)[name]()

    if variant == "original":
        vit = feature("vitals_first_day_original")
        lab = labs.for_every_stay(stays, feature("labs_first_day"))
        uo = urine.urine_output_first_day_original(stays, inp.outputevents)
    else:
        vit, lab, uo = feature("vitals_first_day"), feature("labs_first_day"), feature("urine_output_first_day")
    cv = vasopressors.vasopressors_cv(stays, inp.inputevents_cv, stay_weight_of(inp, feature("echo_data")))
    mv = vasopressors.vasopressors_mv(stays, inp.inputevents_mv)
    pf = pao2fio2_by_ventilation(feature("blood_gas_first_day_arterial"), feature("ventilation_durations"))
    return assemble(stays, ["icustay_id"], vit, cv, mv, lab, pf, uo, feature("gcs_first_day"), variant)


def assemble(base: DataFrame, by: list[str], vit: DataFrame, cv: DataFrame, mv: DataFrame, lab: DataFrame,
             pf: DataFrame, uo: DataFrame, g: DataFrame, variant: str = "default") -> DataFrame:
    """The scoring inputs of each row of ``base``, from feature tables keyed by ``by``."""
    cv = cv.select(*by, *[F.col(c).alias(f"cv_{c}") for c in vasopressors.CV_COLUMNS])
    mv = mv.select(*by, *[F.col(c).alias(f"mv_{c}") for c in vasopressors.MV_COLUMNS])
    out = (base.select(*by)
           .join(vit.select(*by, "meanbp_min"), by, "left")
           .join(cv, by, "left")
           .join(mv, by, "left")
           .join(lab.select(*by, "creatinine_max", "bilirubin_max", "platelet_min"), by, "left")
           .join(pf, by, "left")
           .join(uo.select(*by, "urineoutput"), by, "left")
           .join(g.select(*by, "mingcs"), by, "left"))

    def cv_col(name: str) -> Column:
        return F.col(f"cv_{name}")

    if variant == "original":
        nor = F.coalesce(F.greatest(cv_col("rate_norepinephrine"), cv_col("rate_norepinephrine_alt")),
                         F.col("mv_rate_norepinephrine"))
        epi = F.coalesce(F.greatest(cv_col("rate_epinephrine"), cv_col("rate_epinephrine_alt")),
                         F.col("mv_rate_epinephrine"))
    else:
        nor = F.coalesce(cv_col("rate_norepinephrine"), cv_col("rate_norepinephrine_alt"),
                         F.col("mv_rate_norepinephrine"))
        epi = F.coalesce(cv_col("rate_epinephrine"), cv_col("rate_epinephrine_alt"),
                         F.col("mv_rate_epinephrine"))
    return out.select(
        *by, "meanbp_min", nor.alias("rate_norepinephrine"),
        epi.alias("rate_epinephrine"),
        F.coalesce(cv_col("rate_dopamine"), F.col("mv_rate_dopamine")).alias("rate_dopamine"),
        F.coalesce(cv_col("rate_dobutamine"), F.col("mv_rate_dobutamine")).alias("rate_dobutamine"),
        "creatinine_max", "bilirubin_max", "platelet_min", "pao2fio2_novent_min",
        "pao2fio2_vent_min", "urineoutput", F.col("mingcs").cast("int").alias("mingcs"))


def organ_scores(components: DataFrame) -> DataFrame:
    """Six organ scores and their total from the scoring inputs.

    The first matching rule wins; an organ is NULL only when all its inputs
    are NULL; the total counts NULL as 0 and is never NULL.
    """
    c = F.col
    vent, novent = c("pao2fio2_vent_min"), c("pao2fio2_novent_min")
    respiration = (F.when(vent < 100, 4).when(vent < 200, 3)
                   .when(novent < 300, 2).when(novent < 400, 1)
                   .when(vent.isNull() & novent.isNull(), F.lit(None))
                   .otherwise(0))
    coagulation = score_bands(c("platelet_min"), C.SOFA_COAGULATION)
    liver = score_bands(c("bilirubin_max"), C.SOFA_LIVER)
    dop, dob = c("rate_dopamine"), c("rate_dobutamine")
    epi, nor, mbp = c("rate_epinephrine"), c("rate_norepinephrine"), c("meanbp_min")
    cardiovascular = (F.when((dop > 15) | (epi > 0.1) | (nor > 0.1), 4)
                      .when((dop > 5) | (epi <= 0.1) | (nor <= 0.1), 3)
                      .when((dop > 0) | (dob > 0), 2)
                      .when(mbp < 70, 1)
                      .when(dop.isNull() & dob.isNull() & epi.isNull() & nor.isNull()
                            & mbp.isNull(), F.lit(None))
                      .otherwise(0))
    g = c("mingcs")
    cns = F.when(g.isNull(), F.lit(None))
    for score, lo, hi in C.SOFA_CNS_RANGES:
        cns = cns.when(g.between(lo, hi), score)
    cns = cns.when(g < 6, 4).otherwise(0)
    cr, uo = c("creatinine_max"), c("urineoutput")
    renal = (F.when(cr >= 5, 4).when(uo < 200, 4)
             .when(cr >= 3.5, 3).when(uo < 500, 3)
             .when(cr >= 2, 2).when(cr >= 1.2, 1)
             .when(cr.isNull() & uo.isNull(), F.lit(None))
             .otherwise(0))
    organs = {"respiration": respiration, "coagulation": coagulation, "liver": liver,
              "cardiovascular": cardiovascular, "cns": cns, "renal": renal}
    scored = components.select("*", *[e.cast("int").alias(n) for n, e in organs.items()])
    total = sum((F.coalesce(F.col(n), F.lit(0)) for n in C.SOFA_ORGANS), F.lit(0))
    return scored.withColumn("sofa", total.cast("int"))


def sofa_first_day(inp: Inputs, variant: str = "default", written: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """SOFA for every stay; keys from the stay table."""
    scored = organ_scores(sofa_components(inp, variant, written))
    out = inp.icustays.select(*KEYS).join(scored, "icustay_id", "inner")
    return out.select(*SCORE_COLUMNS)


def sofa_variant_diff(default: DataFrame, original: DataFrame) -> DataFrame:
    """Rows whose total or any organ differs between the two variants (NULL-safe)."""
    d = default.select("icustay_id", F.col("sofa").alias("sofa_default"),
                       *[F.col(o).alias(f"d_{o}") for o in C.SOFA_ORGANS])
    o = original.select("icustay_id", F.col("sofa").alias("sofa_original"),
                        *[F.col(x).alias(f"o_{x}") for x in C.SOFA_ORGANS])
    j = d.join(o, "icustay_id", "inner")
    differs = {x: ~F.col(f"d_{x}").eqNullSafe(F.col(f"o_{x}")) for x in C.SOFA_ORGANS}
    changed = F.concat_ws(",", *[F.when(cond, F.lit(x)) for x, cond in differs.items()])
    any_diff = ~F.col("sofa_default").eqNullSafe(F.col("sofa_original"))
    for cond in differs.values():
        any_diff = any_diff | cond
    return j.where(any_diff).select("icustay_id", "sofa_default", "sofa_original",
                                    changed.alias("changed"))
