"""Tables that a stream keeps current by recomputing only what it touched.

A *unit* is a patient (or stay) whose results depend on its own rows alone.
Every micro-batch adds its rows to an append-only *row store*, one folder per
batch and table.  The results of the units it touched are then computed again
from all their stored rows and written as that batch's version; readers take
the latest version of each unit.  A later version also holds one marker row per
unit, so a unit that has no results any more is known to have none.

The table therefore equals the batch job over the same rows, whatever their
order, lateness or repetition.

Each attempt at a folder writes to a name of its own and is renamed when it is
complete.  An interrupted batch leaves nothing that readers see, and a batch
that is played again skips the folders it had finished.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.sinks import stage_table

UNIT = "unit"
BUCKET = "bucket"
BATCH = "batch_id"
IS_RESULT = "is_result"


def unit_of(key: Column) -> Column:
    """Number of the unit a key belongs to; NULL keys share one."""
    return F.xxhash64(key)


def _fs(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def published(spark: SparkSession, root: str, batch_id: int | str = "*") -> bool:
    """Whether a complete folder of this batch (or of any) exists."""
    fs, pattern = _fs(spark, f"{root}/{BATCH}={batch_id}")
    return len(fs.globStatus(pattern) or []) > 0


def last_published(spark: SparkSession, root: str) -> int:
    """Largest id of a complete batch folder, or -1."""
    fs, pattern = _fs(spark, f"{root}/{BATCH}=*")
    return max((int(f.getPath().getName().split("=")[1]) for f in fs.globStatus(pattern) or []), default=-1)


def write_attempt(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write rows to a folder of their own under ``root``, which readers do not see yet."""
    attempt = f"{root}/_attempts/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(attempt)
    return attempt


def publish_attempt(spark: SparkSession, attempt: str, root: str, batch_id: int) -> None:
    """Make a written folder the one of its batch."""
    fs, done = _fs(spark, attempt)
    if not fs.rename(done, _fs(spark, f"{root}/{BATCH}={batch_id}")[1]):
        raise OSError(f"could not publish batch {batch_id} of {root}")


def publish(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write a batch's folder under ``root``, once."""
    if not published(df.sparkSession, root, batch_id):
        publish_attempt(df.sparkSession, write_attempt(df, root, partition_by), root, batch_id)


def read_result(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Current rows of a result table: the latest version of every unit."""
    df = spark.read.parquet(root)
    latest = df.groupBy(UNIT).agg(F.max(BATCH).alias(BATCH))
    return df.join(latest, [UNIT, BATCH], "left_semi").where(IS_RESULT).select(*columns)


class MaintainedTable:
    """Result table at ``out_root`` with its row stores under ``work_root``.

    ``compute(stays, tables)`` returns the results of the stays and event rows
    it is given; ``key`` is the column of its result that tells units apart.
    With ``stays``, every stay is in the result from the first version on, also
    if it has no events.  Stored rows are split into ``buckets`` folders by
    unit, so that a small batch reads few of them again.
    """

    def __init__(self, spark: SparkSession, schemas: dict[str, T.StructType], key: str,
                 compute: Callable[[DataFrame | None, dict[str, DataFrame]], DataFrame],
                 out_root: str, work_root: str, stays: DataFrame | None = None, buckets: int = 64):
        self.spark = spark
        self.schemas = schemas
        self.key = key
        self.compute = compute
        self.out_root = out_root
        self.work_root = work_root
        self.stays = stays
        self.buckets = buckets

    def with_unit(self, rows: DataFrame) -> DataFrame:
        """Add each row's unit; rows keyed only by stay take their patient from the stay table."""
        if self.key not in rows.columns:
            rows = rows.join(self.stays.select("icustay_id", self.key).distinct(), "icustay_id", "left")
        return rows.withColumn(UNIT, unit_of(F.col(self.key)))

    def _with_bucket(self, name: str, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schemas[name].fieldNames(), UNIT,
                           F.pmod(UNIT, F.lit(self.buckets)).cast("int").alias(BUCKET))

    def add_rows(self, name: str, rows: DataFrame, batch_id: int) -> None:
        """Store a batch's rows of one table; they carry their ``unit``."""
        publish(self._with_bucket(name, rows), f"{self.work_root}/{name}", batch_id, [BUCKET])

    def add_unseen(self, tables: dict[str, DataFrame], batch_id: int, also_empty: bool) -> bool:
        """Store those rows of the tables that no batch has stored; returns whether the batch was stored.

        All rows are written before the first table is published, so a batch
        without any row is known from its files.  It is stored only if ``also_empty``.
        """
        written = {name: write_attempt(self._with_bucket(name, self.unseen(name, rows)), f"{self.work_root}/{name}", [BUCKET])
                   for name, rows in sorted(tables.items())
                   if not published(self.spark, f"{self.work_root}/{name}", batch_id)}
        if not also_empty and not any(self._has_rows(attempt) for attempt in written.values()):
            return False
        for name, attempt in written.items():
            publish_attempt(self.spark, attempt, f"{self.work_root}/{name}", batch_id)
        return True

    def _has_rows(self, attempt: str) -> bool:
        fs, buckets = _fs(self.spark, f"{attempt}/{BUCKET}=*")
        return len(fs.globStatus(buckets) or []) > 0

    def _stored(self, name: str) -> DataFrame:
        extra = [T.StructField(UNIT, T.LongType()), T.StructField(BUCKET, T.IntegerType()),
                 T.StructField(BATCH, T.LongType())]
        schema = T.StructType(self.schemas[name].fields + extra)
        root = f"{self.work_root}/{name}"
        if not published(self.spark, root):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(root)

    def unseen(self, name: str, rows: DataFrame) -> DataFrame:
        """Those of a table's rows, with their ``unit``, that no batch has stored; of equal rows, the surplus."""
        columns = [*self.schemas[name].fieldNames(), UNIT]
        if not published(self.spark, f"{self.work_root}/{name}"):
            return rows.select(*columns)
        return rows.select(*columns).exceptAll(self._stored(name).select(*columns))

    def refresh(self, batch_id: int) -> None:
        """Write a new version of every unit the batch touched; the first version holds all units."""
        if published(self.spark, self.out_root, batch_id):
            return
        stored = {name: self._stored(name) for name in self.schemas}
        if not published(self.spark, self.out_root):
            results = self.compute(self.stays, {n: r.select(*self.schemas[n].fieldNames()) for n, r in stored.items()})
            publish(self._marked(results), self.out_root, batch_id)
            return
        units = [rows.where(F.col(BATCH) == batch_id).select(UNIT, BUCKET) for rows in stored.values()]
        # Every table is filtered by these units, so they are looked up once.
        touched = stage_table(reduce(DataFrame.unionByName, units).distinct(), f"{self.work_root}/_touched")
        # At most as many numbers as there are buckets.
        used = [r[0] for r in touched.select(BUCKET).distinct().collect()]
        again = {n: r.where(F.col(BUCKET).isin(used)).join(touched.select(UNIT), UNIT, "left_semi")
                 .select(*self.schemas[n].fieldNames()) for n, r in stored.items()}
        stays = self.stays
        if stays is not None:
            stays = (stays.withColumn(UNIT, unit_of(F.col(self.key)))
                     .join(touched.select(UNIT), UNIT, "left_semi").select(*stays.columns))
        markers = touched.select(UNIT, F.lit(False).alias(IS_RESULT))
        publish(self._marked(self.compute(stays, again)).unionByName(markers, allowMissingColumns=True), self.out_root, batch_id)

    def _marked(self, results: DataFrame) -> DataFrame:
        return results.withColumns({UNIT: unit_of(F.col(self.key)), IS_RESULT: F.lit(True)})

    def read(self, columns: list[str]) -> DataFrame:
        return read_result(self.spark, self.out_root, columns)
