"""Ingest the raw tables: schema check, repeated deliveries, key rules, quarantine.

Per table the job writes the kept rows and the quarantined rows (with a
reason) as fully replaced tables, and reports how many rows went where.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .operators import drop_repeats
from .sources.schemas import KEYED_TABLES, RAW_TABLES, ROW_ID_TABLES
from .sources.sinks import materialize_table
from .sources.tables import conform, read_stored


def split_table(raw: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Kept rows and quarantined rows (with ``reason``) of one raw table."""
    clean = conform(raw, name)
    empty = clean.limit(0).withColumn("reason", F.lit(None).cast("string"))
    if name in ROW_ID_TABLES:
        return drop_repeats(clean), empty
    if name in KEYED_TABLES:
        key = KEYED_TABLES[name]
        n = F.count(F.lit(1)).over(Window.partitionBy(key))
        marked = clean.withColumn(
            "reason", F.when(F.col(key).isNull(), F.lit(f"{key} is NULL"))
            .when(n > 1, F.lit(f"{key} occurs more than once")))
        kept = marked.where(F.col("reason").isNull()).drop("reason")
        return kept, marked.where(F.col("reason").isNotNull())
    return clean, empty


def ingest_raw_tables(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Load and clean the twelve raw tables; one count row per table."""
    rows = []
    for name in RAW_TABLES:
        raw = read_stored(spark, data_dir, name)
        kept, quarantined = split_table(raw, name)
        n_kept = materialize_table(kept, f"{out_root}/{name}").count()
        n_quarantined = materialize_table(quarantined, f"{out_root}/_quarantine/{name}").count()
        n_read = raw.count()
        rows.append((name, n_read, n_kept, n_read - n_kept - n_quarantined, n_quarantined))
    return spark.createDataFrame(rows, "table_name string, rows_read long, rows_kept long, "
                                       "rows_repeated long, rows_quarantined long")
