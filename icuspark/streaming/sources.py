"""Raw tables read as streams of Parquet files, in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.schemas import schema_of
from ..sources.tables import check_schema, conform


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet file(s) at ``path`` as raw table ``name``, conformed like a batch read.

    The stream schema is the declared one; the first file's footer is checked
    against it so that a drifted delivery fails before any state is written.
    """
    check_schema(spark.read.parquet(path), name)
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, pattern = _folder_and_pattern(spark, path)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return conform(reader.parquet(folder), name)


def _folder_and_pattern(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream watches a folder: a single-file table becomes its folder plus a name filter."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None
