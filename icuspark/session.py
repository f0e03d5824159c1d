"""Spark session settings and shared storage locations.

Jobs never pick machine-local folders on a cluster: checkpoints and written
tables live under the shared folder named by ``spark.checkpoint.dir``.  Only a
local-mode session without that setting gets a private scratch folder, which
is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.icuspark.output.dir"

# Settings the jobs are written for: adaptive execution re-plans joins at
# runtime (broadcast when a side proves small, skew splitting otherwise), and
# timestamps carry no zone, so the session zone is pinned to UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "icuspark", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# The private folder of a local session that names no checkpoint folder.
_local_folder: str | None = None


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``.  When it is unset and the session runs
    in local mode, a fresh private folder is created and registered; on a
    cluster an unset value is an error, because executors cannot share a
    machine-local folder.
    """
    value = _conf(spark, "spark.checkpoint.dir")
    if value:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(value)
        return value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    global _local_folder
    if _local_folder is None:
        _local_folder = tempfile.mkdtemp(prefix="icuspark-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_local_folder)
    return _local_folder


def output_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write (``spark.icuspark.output.dir``)."""
    value = _conf(spark, OUTPUT_DIR_CONF)
    if value:
        return value.rstrip("/")
    return checkpoint_dir(spark) + "/icuspark-output"


def cut_lineage(df):
    """Reliable checkpoint of ``df`` in the shared checkpoint folder.

    Used before iterative work (model fitting per fold) so each pass reads
    the stored rows instead of recomputing, and lost executors are recovered
    from the checkpoint rather than the whole lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def let_workers_import(spark: SparkSession) -> None:
    """Adds the folder that holds this package to the Python path of the workers.

    Needed where the package is used from a source folder instead of being
    installed; where that folder does not exist on a worker, it changes nothing.
    """
    folder = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if folder not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([folder, *filter(None, paths)])
