"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet table per raw input (``icustays.parquet``,
``chartevents.parquet``, ...).  Jobs that publish results write them under
:func:`icuspark.session.output_dir` and return the written table.
"""

from __future__ import annotations

import datetime as dt
import zlib
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import ingest, models, refresh
from .operators import sort_output
from .plans import (blood_gas, daily_score, echo, gcs, labs, quality, reporting, risk, score_history, sofa,
                    timeline, urine, vasopressors, ventilation, vitals, weight)
from .session import checkpoint_dir, output_dir
from .sources.schemas import RAW_TABLES
from .sources.sinks import materialize_table, materialize_view, read_if_present, stage_table
from .sources.tables import Tables, read_stored


def sofa_inputs(t: Tables) -> sofa.Inputs:
    """The nine score inputs; the chart rows the score needs are staged once.

    Five features read the chart table (vitals, GCS, weight, SpO2, FiO2).
    Staging their rows costs one filtered scan of the largest table; every
    feature then reads the small staged copy instead of scanning it again.
    """
    chart = t.derived("score_chart", lambda tt: stage_table(
        sofa.score_chart_rows(tt.chartevents), f"{checkpoint_dir(tt.spark)}/icuspark-stage"))
    return sofa.Inputs(t.icustays, chart, t.labevents, t.outputevents,
                       t.inputevents_cv, t.inputevents_mv, t.noteevents, t.blood_gas_first_day,
                       t.ventilation_classification)


def weight_inputs(t: Tables) -> sofa.Inputs:
    """The same inputs with the chart table itself: its filter on a few weight codes reaches the scan."""
    return sofa.Inputs(t.icustays, t.chartevents, t.labevents, t.outputevents,
                       t.inputevents_cv, t.inputevents_mv, t.noteevents, t.blood_gas_first_day,
                       t.ventilation_classification)


# First-day feature tables ------------------------------------------------------------

def vitals_first_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min/max/mean of eight vital signs per stay; published as view ``vitals_first_day``."""
    t = Tables(spark, data_dir)
    return materialize_view(vitals.vitals_first_day(t.icustays, t.chartevents), "vitals_first_day")


def vitals_first_day_original(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return vitals.vitals_first_day_original(t.icustays, t.chartevents)


def vitals_per_icu_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min/max/mean of eight vital signs for every 24-hour day of each stay."""
    t = Tables(spark, data_dir)
    return vitals.vitals_per_icu_day(t.icustays, t.chartevents)


def vital_observations_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return vitals.vital_observations(t.icustays, t.chartevents)


def labs_first_day(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return labs.labs_first_day(t.icustays, t.labevents)


def labs_first_day_original(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return labs.labs_first_day_original(t.icustays, t.labevents)


def lab_observations_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return labs.lab_observations(t.icustays, t.labevents)


def urine_output_first_day(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return urine.urine_output_first_day(t.icustays, t.outputevents)


def urine_output_first_day_original(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return urine.urine_output_first_day_original(t.icustays, t.outputevents)


def gcs_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return gcs.gcs_observations(t.icustays, t.chartevents)


def gcs_first_day(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return gcs.gcs_first_day(t.icustays, t.chartevents)


def ventilation_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ventilation.ventilation_durations(t.ventilation_classification)


def ventilation_first_day(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    episodes = ventilation.ventilation_durations(t.ventilation_classification)
    return ventilation.ventilation_first_day(t.icustays, episodes)


def echo_data(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return echo.echo_data(t.noteevents)


def echo_data_original(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return echo.echo_data_original(t.noteevents)


def charted_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return weight.charted_weight(t.icustays, t.chartevents)


def echo_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return weight.echo_weight(t.icustays, echo.echo_data(t.noteevents))


def stay_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sofa.stay_weight_of(weight_inputs(t))


def vasopressors_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return vasopressors.vasopressors_cv(t.icustays, t.inputevents_cv,
                                        sofa.stay_weight_of(weight_inputs(t)))


def vasopressors_mv(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return vasopressors.vasopressors_mv(t.icustays, t.inputevents_mv)


def spo2_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return blood_gas.spo2_by_time(t.chartevents)


def fio2_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return blood_gas.fio2_by_time(t.chartevents)


def gas_specimen_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return blood_gas.gas_specimen_prediction(t.blood_gas_first_day, t.chartevents)


def blood_gas_first_day_arterial(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return blood_gas.blood_gas_first_day_arterial(t.blood_gas_first_day, t.chartevents)


def pao2fio2_by_ventilation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    arterial = blood_gas.blood_gas_first_day_arterial(t.blood_gas_first_day, t.chartevents)
    episodes = ventilation.ventilation_durations(t.ventilation_classification)
    return sofa.pao2fio2_by_ventilation(arterial, episodes)


def feature_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the seven feature models as views named like their jobs; counts the NULLs of every column."""
    features = [vitals_first_day, labs_first_day, urine_output_first_day, gcs_first_day,
                blood_gas_first_day_arterial, ventilation_durations, echo_data]
    return reduce(DataFrame.unionByName, [
        quality.column_completeness(materialize_view(model(spark, data_dir), model.__name__), model.__name__)
        for model in features])


# Score --------------------------------------------------------------------------------

def sofa_components(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sofa.sofa_components(sofa_inputs(t))


def sofa_scores(spark: SparkSession, data_dir: str, variant: str = "default") -> DataFrame:
    """The SOFA table as a lazy DataFrame, without writing it."""
    return sofa.sofa_first_day(sofa_inputs(Tables(spark, data_dir)), variant)


def sofa_first_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the score from the nine inputs and replace the ``sofa_first_day`` table."""
    scores = sofa_scores(spark, data_dir)
    return materialize_table(scores, f"{output_dir(spark)}/sofa_first_day")


def sofa_first_day_original(spark: SparkSession, data_dir: str) -> DataFrame:
    return sofa_scores(spark, data_dir, "original")


def stored_feature(t: Tables, name: str) -> DataFrame:
    """A feature table computed once for all that share ``t``: as published, else staged on first use."""
    return t.derived(name, lambda tt: stage_table(
        sofa.feature_models(sofa_inputs(tt))[name](), f"{checkpoint_dir(tt.spark)}/icuspark-stage"))


def original_scores(t: Tables) -> DataFrame:
    """The standalone-variant score, computed once for all reports and features that share ``t``."""
    features = ["vitals_first_day_original", "labs_first_day", "gcs_first_day", "blood_gas_first_day_arterial",
                "ventilation_durations", "echo_data"]
    return t.derived("original_scores", lambda tt: stage_table(
        sofa.sofa_first_day(sofa_inputs(tt), "original", {name: stored_feature(tt, name) for name in features}),
        f"{checkpoint_dir(tt.spark)}/icuspark-stage"))


def sofa_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = sofa_inputs(Tables(spark, data_dir))
    return sofa.sofa_variant_diff(sofa.sofa_first_day(inp), sofa.sofa_first_day(inp, "original"))


def sofa_per_icu_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score of every 24-hour day of each stay: the course of organ failure."""
    t = Tables(spark, data_dir)
    return daily_score.sofa_per_icu_day(sofa_inputs(t), t.get("blood_gas_later_days"))


def sofa_score_history(spark: SparkSession, data_dir: str, upto: dt.datetime | None = None) -> DataFrame:
    """Every version of each first-day score with the midnights at which it held.

    A run adds the versions that began since the last one, up to the midnight
    ``upto`` if given, to the stored history of this data folder.
    """
    t = Tables(spark, data_dir)
    inp = weight_inputs(t)
    path = f"{output_dir(spark)}/sofa_score_history/{zlib.crc32(data_dir.rstrip('/').encode())}"
    stored = read_if_present(spark, path)
    latest = after = None
    if stored is not None:
        latest = stored.groupBy("icustay_id").agg(F.max_by(F.struct(*stored.columns), "valid_from").alias("v")).select("v.*")
        after = latest.agg(F.max("valid_from")).first()[0]
    scores = score_history.scores_at_refreshes(
        inp, lambda df: stage_table(df, f"{checkpoint_dir(spark)}/icuspark-stage"), after, upto)
    score_history.new_versions(scores, latest).write.mode("append").parquet(path)
    return score_history.with_validity(spark.read.parquet(path))


def deterioration_risk(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The risk after each day that the next has a higher score; saves a model for new days."""
    days = daily_score.risk_days(stage_table(sofa_per_icu_day(spark, data_dir), f"{checkpoint_dir(spark)}/icuspark-stage"))
    return daily_score.deterioration_risk(stage_table(days, f"{checkpoint_dir(spark)}/icuspark-stage"),
                                          patient_folds(spark, data_dir, k), k, f"{output_dir(spark)}/models/deterioration")


def sofa_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.sofa_score_distribution(sofa_scores(spark, data_dir))


# Demographics, cohorts and reports -----------------------------------------------------

def _demographics(t: Tables) -> DataFrame:
    return reporting.stay_demographics(t.icustays, t.admissions, t.patients)


def _vent_first_day(t: Tables) -> DataFrame:
    return ventilation.ventilation_first_day(
        t.icustays, ventilation.ventilation_durations(t.ventilation_classification))


def stay_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _demographics(Tables(spark, data_dir))


def cohort_selection(spark: SparkSession, data_dir: str, units=None, min_age: float = 18,
                     first_stay_only: bool = True, min_sofa: int = 0) -> DataFrame:
    """Stays by care unit, age, first-stay status and minimum SOFA (standalone-variant score)."""
    t = Tables(spark, data_dir)
    scores = sofa.sofa_first_day(sofa_inputs(t), "original")
    return reporting.cohort_selection(_demographics(t), scores, units, min_age, first_stay_only,
                                      min_sofa)


def cohort_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reporting.cohort_kpis(cohort_selection(spark, data_dir), _vent_first_day(t), t.icustays)


def mortality_by_sofa(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reporting.mortality_by_sofa(sofa.sofa_first_day(sofa_inputs(t), "original"),
                                       _demographics(t))


def sofa_mortality_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reporting.sofa_mortality_auc(sofa.sofa_first_day(sofa_inputs(t), "original"),
                                        _demographics(t))


def ventilation_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    episodes = ventilation.ventilation_durations(t.ventilation_classification)
    return reporting.ventilation_kpis(t.icustays, ventilation.ventilation_first_day(t.icustays, episodes),
                                      episodes)


def weight_source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.weight_source_summary(stay_weight(spark, data_dir))


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    inp = sofa_inputs(t)
    arterial = blood_gas.blood_gas_first_day_arterial(t.blood_gas_first_day, inp.chartevents)
    pf = sofa.pao2fio2_by_ventilation(arterial, ventilation.ventilation_durations(
        t.ventilation_classification))
    w = sofa.stay_weight_of(inp)
    return reporting.feature_coverage(
        t.icustays, vitals.vitals_first_day(t.icustays, inp.chartevents),
        labs.labs_first_day(t.icustays, t.labevents),
        urine.urine_output_first_day(t.icustays, t.outputevents),
        gcs.gcs_first_day(t.icustays, inp.chartevents), pf, w,
        vasopressors.vasopressors_cv(t.icustays, t.inputevents_cv, w),
        vasopressors.vasopressors_mv(t.icustays, t.inputevents_mv))


def publish_extract(t: Tables) -> DataFrame:
    ventilated = ventilation.ventilation_first_day(t.icustays, stored_feature(t, "ventilation_durations"))
    out = reporting.dashboard_extract(_demographics(t), original_scores(t), ventilated)
    written = materialize_table(out, f"{output_dir(t.spark)}/dashboard_extract",
                                partition_by=["first_careunit"])
    return written.select(*out.columns)


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-stay dashboard rows, written as a folder partitioned by care unit."""
    return publish_extract(Tables(spark, data_dir))


# Data quality and catalog audits --------------------------------------------------------

def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations per rule; written with a ``flagged`` column for rules above zero."""
    t = Tables(spark, data_dir)
    report = quality.data_quality_report(t.icustays, t.chartevents, t.labevents, t.outputevents,
                                         t.inputevents_mv, t.noteevents, t.blood_gas_first_day,
                                         t.admissions)
    written = materialize_table(report.withColumn("flagged", F.col("n_rows") > 0),
                                f"{output_dir(spark)}/data_quality_report")
    return written.select("rule", "n_rows", "n_checked")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the twelve raw tables, rows as stored."""
    parts = [quality.profile_table(read_stored(spark, data_dir, name), name) for name in RAW_TABLES]
    return materialize_table(reduce(DataFrame.unionByName, parts), f"{output_dir(spark)}/column_profile")


def item_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    events = {n: t.get(n) for n in ("chartevents", "labevents", "outputevents", "inputevents_cv",
                                     "inputevents_mv")}
    return quality.item_frequency(events, t.d_items)


def item_stay_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.item_stay_reach_approx(Tables(spark, data_dir).chartevents)


def stay_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    tables = {"n_chart": t.chartevents, "n_output": t.outputevents, "n_input_cv": t.inputevents_cv,
              "n_input_mv": t.inputevents_mv, "n_gas": t.blood_gas_first_day,
              "n_vent": t.ventilation_classification}
    return quality.stay_event_volume(t.icustays, tables)


def chart_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.chart_arrival_lateness(Tables(spark, data_dir).chartevents)


def vital_sign_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = vital_observations_clean(spark, data_dir)
    return quality.value_quantiles(obs.where(F.col("hours_from_intime").between(0, 24)))


def lab_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.value_quantiles(lab_observations_clean(spark, data_dir))


def chartevents_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart events with repeated deliveries removed, written as the cleaned base table."""
    cleaned = quality.chartevents_dedup(Tables(spark, data_dir).chartevents)
    return materialize_table(cleaned, f"{output_dir(spark)}/chartevents_dedup")


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient's history in order, written so that a reader of one patient opens few files."""
    rows = timeline.patient_timeline(Tables(spark, data_dir))
    return materialize_table(sort_output(rows, ["subject_id", "seq"], in_ranges=True), f"{output_dir(spark)}/patient_timeline")


def lookup_join_items(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.lookup_join_items(quality.chartevents_dedup(t.chartevents), t.d_items)


def ingest_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the twelve tables against their schemas, drop repeats, quarantine key breakers."""
    return ingest.ingest_raw_tables(spark, data_dir, f"{output_dir(spark)}/ingest")


def publish_first_day(t: Tables) -> dict[str, DataFrame]:
    """Replaces the first-day tables; later jobs that share ``t`` read them instead of the events."""
    written = refresh.refresh_first_day_tables(sofa_inputs(t), f"{output_dir(t.spark)}/first_day")
    for name, table in written.items():
        t.derived(name, lambda _, table=table: table)
    return written


def first_day_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the seven first-day feature tables and the score table; rows written per table."""
    rows = [(name, table.count()) for name, table in publish_first_day(Tables(spark, data_dir)).items()]
    return spark.createDataFrame(rows, "name string, n_rows long")


# Risk models ------------------------------------------------------------------------------

def _risk_raw(t: Tables) -> DataFrame:
    """Features before imputation, stored: the means and the imputed rows are both made from them."""
    stays = t.icustays
    return stage_table(risk.risk_features_raw(
        stays, original_scores(t),
        stored_feature(t, "vitals_first_day_original"),
        labs.for_every_stay(stays, stored_feature(t, "labs_first_day")),
        stored_feature(t, "urine_output_first_day"),
        stored_feature(t, "gcs_first_day"), _demographics(t),
        ventilation.ventilation_first_day(stays, stored_feature(t, "ventilation_durations"))),
        f"{checkpoint_dir(t.spark)}/icuspark-stage")


def risk_features(t: Tables) -> DataFrame:
    return t.derived("risk_features", lambda tt: materialize_table(
        risk.risk_feature_table(_risk_raw(tt)), f"{output_dir(tt.spark)}/risk_feature_table"))


def risk_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready feature rows, written as a table (also the input of training and scoring)."""
    return risk_features(Tables(spark, data_dir))


def patient_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 7) -> DataFrame:
    return risk.patient_folds(Tables(spark, data_dir).icustays, k, seed)


def train_death_model(t: Tables) -> DataFrame:
    return models.train_logistic(t.spark, risk_features(t), f"{output_dir(t.spark)}/models/mortality_logistic")


def mortality_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the logistic death model; coefficients with the training AUC."""
    return train_death_model(Tables(spark, data_dir))


def mortality_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.train_boosted_trees(spark, risk_feature_table(spark, data_dir),
                                      f"{output_dir(spark)}/models/mortality_boosted_trees")


def mortality_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.cross_validate(spark, _risk_raw(Tables(spark, data_dir)), patient_folds(spark, data_dir))


def logistic_feature_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    features = risk_feature_table(spark, data_dir)
    model_dir = models.ensure_logistic(spark, features, f"{output_dir(spark)}/models/mortality_logistic")
    return models.attribution_from_saved(spark, model_dir, features)


def publish_risk_scores(t: Tables) -> DataFrame:
    features, home = risk_features(t), output_dir(t.spark)
    model_dir = models.ensure_logistic(t.spark, features, f"{home}/models/mortality_logistic")
    scores = risk.risk_scores(PipelineModel.load(f"{model_dir}/pipeline"), features)
    return materialize_table(scores, f"{home}/mortality_risk_scores")


def mortality_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stay with the saved logistic model and write the risk table."""
    return publish_risk_scores(Tables(spark, data_dir))
