"""Publishing results: temporary views and fully replaced tables.

Tables are written as Parquet folders.  A replacement is written to a fresh
folder first and only then published, so a failed run leaves the earlier
table readable; the published location is a small pointer file naming the
current version.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a temporary view, recomputed on each read."""
    df.createOrReplaceTempView(name)
    return df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _read_pointer(spark: SparkSession, root: str) -> str | None:
    fs, pointer = _fs(spark, f"{root}/_CURRENT")
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def _write_pointer(spark: SparkSession, root: str, version: str) -> None:
    """Writes the pointer beside the current one and renames it over that in one step."""
    fs, new = _fs(spark, f"{root}/_CURRENT.{version}")
    out = fs.create(new, False)
    out.write(bytearray(version.encode("utf-8")))
    out.close()
    jvm = spark.sparkContext._jvm
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(new, jvm.org.apache.hadoop.fs.Path(f"{root}/_CURRENT"), options)


def materialize_table(df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Fully replace the table at ``root`` with ``df`` and return the new table.

    The rows go to a new folder ``root/v-<id>``; the ``_CURRENT`` pointer
    switches to it only after the write succeeded, so readers never see a
    half-written table and a failed run leaves the earlier version current.
    Superseded versions are left in place for the operator's retention policy.
    """
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/{version}")
    _write_pointer(spark, root, version)
    return spark.read.parquet(f"{root}/{version}")


def read_table(spark: SparkSession, root: str) -> DataFrame | None:
    """Current version of a table written by :func:`materialize_table`."""
    version = _read_pointer(spark, root)
    if version is None:
        return None
    return spark.read.parquet(f"{root}/{version}")


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A table that Spark's own writer keeps at ``path``; None before the first run."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stage_table(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` once as Parquet under a fresh folder of ``root`` and read it back.

    Cuts the lineage: plans that read the staged rows several times scan the
    small columnar copy instead of recomputing it from the large source, and
    a lost executor is recovered from the files, not from the source scan.
    """
    path = f"{root}/stage-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
