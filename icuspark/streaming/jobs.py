"""Runnable streaming jobs: ``(spark, data_dir)`` in, the maintained table out.

Each job streams the raw tables of ``data_dir`` until every file present has
been consumed (``availableNow``), then returns the table it maintains.  Its
checkpoint and tables live under the session's output folder, in a folder
named after the job and the data folder, so running it again resumes from the
checkpoint instead of starting over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..plans import sofa
from ..session import output_dir
from ..sources.tables import read_raw, table_path
from . import store, streams


# Version of the on-disk layout of stream state; a new layout starts fresh state.
STATE_LAYOUT = 3


def _home(spark: SparkSession, job: str, data_dir: str) -> str:
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_dir(spark)}/streams/layout-{STATE_LAYOUT}/{job}-{tag}"


VITAL_COLUMNS = ["subject_id", "hadm_id", "icustay_id"] + [
    f"{v}_{s}" for v in ("heartrate", "sysbp", "diasbp", "meanbp", "resprate", "tempc", "spo2",
                         "glucose") for s in ("min", "max", "mean")]


def chartevents_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    home = _home(spark, "chartevents_dedup_stream", data_dir)
    streams.chartevents_dedup_stream(spark, table_path(data_dir, "chartevents"), f"{home}/table",
                                     f"{home}/checkpoint")
    return spark.read.parquet(f"{home}/table")


def echo_data_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    home = _home(spark, "echo_data_stream", data_dir)
    streams.echo_data_stream(spark, table_path(data_dir, "noteevents"), f"{home}/table",
                             f"{home}/checkpoint")
    return spark.read.parquet(f"{home}/table")


def vitals_first_day_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    home = _home(spark, "vitals_first_day_stream", data_dir)
    streams.vitals_first_day_stream(spark, table_path(data_dir, "chartevents"),
                                    read_raw(spark, data_dir, "icustays"), f"{home}/table",
                                    f"{home}/work", f"{home}/checkpoint")
    return store.read_result(spark, f"{home}/table", VITAL_COLUMNS)


def urine_output_first_day_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    home = _home(spark, "urine_output_first_day_stream", data_dir)
    streams.urine_output_first_day_stream(spark, table_path(data_dir, "outputevents"),
                                          read_raw(spark, data_dir, "icustays"), f"{home}/table",
                                          f"{home}/work", f"{home}/checkpoint")
    return store.read_result(spark, f"{home}/table",
                             ["subject_id", "hadm_id", "icustay_id", "urineoutput"])


def ventilation_durations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    home = _home(spark, "ventilation_durations_stream", data_dir)
    streams.ventilation_durations_stream(spark, table_path(data_dir, "ventilation_classification"),
                                         f"{home}/table", f"{home}/work", f"{home}/checkpoint")
    return store.read_result(spark, f"{home}/table",
                             ["icustay_id", "ventnum", "starttime", "endtime", "duration_hours"])


def sofa_first_day_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    home = _home(spark, "sofa_first_day_stream", data_dir)
    sources = {name: table_path(data_dir, name) for name in streams.SCORE_STREAMS}
    streams.sofa_first_day_stream(spark, sources, read_raw(spark, data_dir, "icustays"),
                                  f"{home}/table", f"{home}/work", f"{home}/checkpoint")
    return store.read_result(spark, f"{home}/table", list(sofa.SCORE_COLUMNS))
