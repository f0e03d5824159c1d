"""Reading raw tables against their declared schemas.

A table is read lazily from ``<data_dir>/<name>.parquet``, or from the current
version of ``<data_dir>/<name>`` where an ingest wrote it; Catalyst then prunes
columns and pushes the plans' filters into the Parquet scan.  The
declared schema is checked on the file footer only, so no data is read here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import RAW_TABLES, schema_of
from .sinks import read_if_present, read_table


class SchemaMismatch(ValueError):
    """A declared column is missing or has another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str) -> None:
    """Fail when a declared column of ``name`` is missing or of another type."""
    actual = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = []
    for field in schema_of(name).fields:
        found = actual.get(field.name)
        if found is None:
            problems.append(f"{field.name} missing")
        elif found != field.dataType:
            problems.append(f"{field.name} is {found.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns in declared order; NaN doubles become NULL."""
    cols = []
    for field in schema_of(name).fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DoubleType):
            c = F.nanvl(c, F.lit(None).cast("double"))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = read_if_present(spark, table_path(data_dir, name))
    if df is None:
        df = read_table(spark, f"{data_dir.rstrip('/')}/{name}")
    if df is None:
        raise FileNotFoundError(f"no table {name} in {data_dir}")
    df = df.toDF(*[c.lower() for c in df.columns])
    check_schema(df, name)
    return df


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table, checked against its declared schema."""
    return conform(_open_table(spark, data_dir, name), name)


class Tables:
    """Lazy accessor for the raw tables of one data folder.

    ``tables.chartevents`` returns the conformed DataFrame; repeated access
    returns the same object, so plans built from it share one scan subtree
    and Spark can reuse its exchanges.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.data_dir, name)
        return self._cache[name]

    def derived(self, key: str, build) -> DataFrame:
        """``build(self)`` computed once per accessor and then shared, like a table."""
        if key not in self._cache:
            self._cache[key] = build(self)
        return self._cache[key]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.get(name)
        raise AttributeError(name)


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table as stored (NaN kept), checked against its declared schema."""
    return _open_table(spark, data_dir, name).select(*[f.name for f in schema_of(name).fields])
