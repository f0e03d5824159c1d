"""Structured Streaming versions of the feature, score and parsing jobs.

* De-duplication and note parsing are plain streaming queries: a keyed
  ``dropDuplicates`` (state in the checkpoint) or a stateless parse, written
  by the exactly-once Parquet file sink.
* Features and the score must take late rows at any delay, so they use no
  watermark.  Their micro-batches are handled by :mod:`.store`: rows are kept,
  and the patients they touch are computed again by the same batch plans.  The
  checkpoint keeps the consumed offsets; a restart resumes after the last
  committed micro-batch, and a replayed one finishes what was left undone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import filter_items
from ..plans import echo, urine, ventilation, vitals
from ..sources.schemas import schema_of
from ..sources.sinks import stage_table
from . import store
from .score import SCORE_STREAMS, score_rows, score_table
from .sources import stream_table

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

AVAILABLE_NOW = {"availableNow": True}


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large keyed state on disk (RocksDB) unless a provider was chosen explicitly."""
    current = spark.conf.get(STATE_STORE_CONF, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def _run(writer, checkpoint: str, trigger: dict | None, wait: bool):
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(**(trigger or AVAILABLE_NOW)).start())
    if wait:
        query.awaitTermination()
    return query


def _maintain(table: store.MaintainedTable, name: str, rows: DataFrame, checkpoint: str,
              trigger: dict | None, wait: bool):
    """Stream the rows of one event table into a maintained table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.add_rows(name, batch, batch_id)
        table.refresh(batch_id)

    return _run(table.with_unit(rows).writeStream.foreachBatch(handle), checkpoint, trigger, wait)


def chartevents_dedup_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                             trigger: dict | None = None, max_files_per_trigger: int | None = None,
                             wait: bool = True):
    """Append every chart ``row_id`` once to the Parquet table at ``out_root``.

    Copies may arrive at any delay, so the seen ids are kept as keyed state
    without a watermark (RocksDB, spread over the shuffle partitions).
    """
    _use_rocksdb(spark)
    rows = stream_table(spark, source, "chartevents", max_files_per_trigger).dropDuplicates(["row_id"])
    writer = rows.writeStream.format("parquet").option("path", out_root).outputMode("append")
    return _run(writer, checkpoint, trigger, wait)


def echo_data_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                     trigger: dict | None = None, max_files_per_trigger: int | None = None,
                     wait: bool = True):
    """Parse echo notes as they arrive and append their fields to ``out_root``."""
    notes = stream_table(spark, source, "noteevents", max_files_per_trigger)
    writer = (echo.echo_data(notes).writeStream.format("parquet").option("path", out_root)
              .outputMode("append"))
    return _run(writer, checkpoint, trigger, wait)


def vitals_first_day_stream(spark: SparkSession, source: str, stays: DataFrame, out_root: str,
                            work_root: str, checkpoint: str, buckets: int = 64,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None,
                            wait: bool = True):
    """Keep first-day vital statistics per stay current at ``out_root`` as chart rows stream in."""
    table = store.MaintainedTable(
        spark, {"chartevents": schema_of("chartevents")}, "subject_id",
        lambda some_stays, tables: vitals.vitals_first_day(some_stays, tables["chartevents"]),
        out_root, work_root, stays, buckets)
    chart = filter_items(stream_table(spark, source, "chartevents", max_files_per_trigger),
                         vitals.VITAL_ITEMS)
    return _maintain(table, "chartevents", chart, checkpoint, trigger, wait)


def urine_output_first_day_stream(spark: SparkSession, source: str, stays: DataFrame,
                                  out_root: str, work_root: str, checkpoint: str,
                                  buckets: int = 64, trigger: dict | None = None,
                                  max_files_per_trigger: int | None = None, wait: bool = True):
    """Keep first-day urine output per stay current at ``out_root`` as output rows stream in."""
    table = store.MaintainedTable(
        spark, {"outputevents": schema_of("outputevents")}, "subject_id",
        lambda some_stays, tables: urine.urine_output_first_day(some_stays, tables["outputevents"]),
        out_root, work_root, stays, buckets)
    outputs = stream_table(spark, source, "outputevents", max_files_per_trigger)
    return _maintain(table, "outputevents", outputs, checkpoint, trigger, wait)


def ventilation_table(spark: SparkSession, out_root: str, work_root: str,
                      buckets: int = 64) -> store.MaintainedTable:
    """Ventilation episodes as a table maintained per stay; episodes may be revised or vanish."""
    name = "ventilation_classification"
    return store.MaintainedTable(
        spark, {name: schema_of(name)}, "icustay_id",
        lambda _, tables: ventilation.ventilation_durations(tables[name]),
        out_root, work_root, buckets=buckets)


def ventilation_durations_stream(spark: SparkSession, source: str, out_root: str, work_root: str,
                                 checkpoint: str, buckets: int = 64, trigger: dict | None = None,
                                 max_files_per_trigger: int | None = None, wait: bool = True):
    """Keep ventilation episodes per stay current at ``out_root``."""
    flags = stream_table(spark, source, "ventilation_classification", max_files_per_trigger)
    return _maintain(ventilation_table(spark, out_root, work_root, buckets), "ventilation_classification",
                     flags, checkpoint, trigger, wait)


def sofa_first_day_stream(spark: SparkSession, sources: dict[str, str], stays: DataFrame,
                          out_root: str, work_root: str, checkpoint: str, buckets: int = 64,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None,
                          wait: bool = True):
    """Keep the first-day SOFA table at ``out_root`` current while all event tables stream in.

    The eight event streams are unioned into one query, with one struct column
    per table, so one checkpoint orders them and each micro-batch rescores the
    patients it touched once.
    """
    table = score_table(spark, stays, out_root, work_root, buckets)
    events = None
    for name in SCORE_STREAMS:
        rows = table.with_unit(score_rows(name, stream_table(spark, sources[name], name, max_files_per_trigger)))
        rows = rows.select(store.UNIT, F.struct(*schema_of(name).fieldNames()).alias(name))
        events = rows if events is None else events.unionByName(rows, allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Stored by column, so that a table's task reads that table's columns alone.
        batch = stage_table(batch, f"{work_root}/_batches")
        for name in SCORE_STREAMS:
            table.add_rows(name, batch.where(F.col(name).isNotNull()).select(f"{name}.*", store.UNIT), batch_id)
        table.refresh(batch_id)

    return _run(events.writeStream.foreachBatch(handle), checkpoint, trigger, wait)
