"""Data quality, profiling and catalog audits of the raw tables.

Each report scans a table once: all rules or columns of a table are
conditional aggregates of one ``agg`` call, unpivoted to rows afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import drop_repeats

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
QUANTILE_ACCURACY = 10000  # rank error at most 1/10000 of the values


def _rule_rows(table_counts: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Unpivot one aggregate row holding ``n_checked`` and one column per rule."""
    return table_counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"_{name}").cast("long").alias("n_rows"),
                 F.col("n_checked").cast("long").alias("n_checked")) for name, _ in rules]))
        .alias("r")).select("r.*")


def _table_rules(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    counts = df.agg(F.count("*").alias("n_checked"),
                    *[F.sum(F.when(cond, 1).otherwise(0)).alias(f"_{name}") for name, cond in rules])
    return _rule_rows(counts, rules)


def data_quality_report(stays: DataFrame, chart: DataFrame, labs: DataFrame, outputs: DataFrame,
                        inputs_mv: DataFrame, notes: DataFrame, gas: DataFrame,
                        admissions: DataFrame) -> DataFrame:
    """Counts of key, range, unit and clinical-logic violations, one row per rule."""
    key_counts = stays.groupBy("icustay_id").agg(F.count("*").alias("_n"))
    stay_rules = [("stay_key_repeated", F.col("_n") > 1)]
    stay_part = _rule_rows(
        key_counts.agg(F.sum("_n").alias("n_checked"),
                       F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("_stay_key_repeated")),
        stay_rules)

    # A repeated stay key must not multiply the chart rows.
    st = stays.groupBy(F.col("icustay_id").alias("_sid")).agg(F.min("hadm_id").alias("_stay_hadm"))
    ch = chart.select("row_id", "icustay_id", "hadm_id", "error").join(
        st, F.col("icustay_id") == F.col("_sid"), "left")
    chart_rules = [
        ("chart_no_stay", F.col("icustay_id").isNull()),
        ("chart_stay_unknown", F.col("icustay_id").isNotNull() & F.col("_sid").isNull()),
        ("chart_hadm_mismatch", F.col("_sid").isNotNull()
         & ~F.col("hadm_id").eqNullSafe(F.col("_stay_hadm"))),
        ("chart_error", F.col("error") == 1),
    ]
    chart_counts = ch.agg(F.count("*").alias("n_checked"),
                          (F.count("*") - F.countDistinct("row_id")).alias("_chart_repeated_row"),
                          *[F.sum(F.when(c, 1).otherwise(0)).alias(f"_{n}") for n, c in chart_rules])
    chart_part = _rule_rows(chart_counts, [("chart_repeated_row", None)] + chart_rules)

    parts = [
        stay_part, chart_part,
        _table_rules(labs, [("lab_nonpositive", F.col("valuenum") <= 0),
                            ("lab_text_only", F.col("valuenum").isNull())]),
        _table_rules(outputs, [("urine_negative", F.col("value") < 0)]),
        _table_rules(inputs_mv, [("mv_rewritten", F.col("statusdescription") == "Rewritten")]),
        _table_rules(notes, [("note_no_admission", F.col("hadm_id").isNull())]),
        _table_rules(gas, [("gas_unlabelled", F.col("specimen").isNull()),
                           ("gas_no_po2", F.col("po2").isNull())]),
        _table_rules(admissions, [("death_outside_stay",
                                   (F.col("deathtime") < F.col("admittime"))
                                   | (F.col("deathtime") > F.col("dischtime")))]),
    ]
    return reduce(DataFrame.unionByName, parts)


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)
_TIME = (T.DateType, T.TimestampType, T.TimestampNTZType)


def profile_table(df: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """Per column: type, row and NULL counts, approximate distinct count, numeric or time range.

    Each row is unpivoted into one entry per column (NULL flag, numeric value,
    time value, value hash), then grouped by column: partial aggregation
    leaves one small buffer per column per task, whatever the row count.
    NaN is not NULL here: the profile describes rows as stored.
    """
    entries = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        num = F.lit(None).cast("double")
        tim = F.lit(None).cast("timestamp_ntz")
        if isinstance(field.dataType, _NUMERIC):
            v = c.cast("double")
            num = F.when(~F.isnan(v), v)
        elif isinstance(field.dataType, _TIME):
            tim = c.cast("timestamp_ntz")
        entries.append(F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            c.isNull().alias("is_null"), num.alias("num"), tim.alias("tim"),
            F.when(c.isNotNull(), F.xxhash64(c)).alias("h")))
    long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    prof = long.groupBy("column_name", "data_type").agg(
        F.count("*").alias("n_rows"),
        F.sum(F.when(F.col("is_null"), 1).otherwise(0)).cast("long").alias("n_null"),
        F.approx_count_distinct("h", rsd).alias("n_distinct"),
        F.min("num").alias("min_num"), F.max("num").alias("max_num"), F.avg("num").alias("mean_num"),
        F.min("tim").alias("min_time"), F.max("tim").alias("max_time"))
    return prof.select(F.lit(table_name).alias("table_name"), "column_name", "data_type", "n_rows",
                       "n_null", "n_distinct", "min_num", "max_num", "mean_num", "min_time",
                       "max_time")


def item_frequency(events: dict[str, DataFrame], items: DataFrame) -> DataFrame:
    """Distinct rows and subjects per (table, item code), with the dictionary label."""
    parts = [df.select(F.lit(name).alias("table_name"), "itemid", "row_id", "subject_id")
             for name, df in events.items()]
    counts = (reduce(DataFrame.unionByName, parts)
              .groupBy("table_name", "itemid")
              .agg(F.countDistinct("row_id").alias("n_rows"),
                   F.countDistinct("subject_id").alias("n_subjects")))
    d = items.select("itemid", "label", "linksto")
    out = counts.join(d, "itemid", "left")
    return out.select("table_name", "itemid", "n_rows", "n_subjects", "label",
                      F.coalesce(F.col("linksto") == F.col("table_name"), F.lit(False)).alias("known"))


def item_stay_reach_approx(chart: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows (exact) and distinct stays (approximate, HyperLogLog++) per chart item code."""
    return chart.groupBy("itemid").agg(
        F.count("*").alias("n_rows"),
        F.approx_count_distinct("icustay_id", rsd).alias("n_stays"))


def stay_event_volume(stays: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows per stay id in each stay-keyed table; one partial-aggregated shuffle."""
    parts = [stays.select("icustay_id", F.lit("stay").alias("_src"))]
    parts += [df.select("icustay_id", F.lit(name).alias("_src")) for name, df in tables.items()]
    ids = reduce(DataFrame.unionByName, parts).where(F.col("icustay_id").isNotNull())
    counts = ids.groupBy("icustay_id").agg(
        *[F.sum(F.when(F.col("_src") == name, 1).otherwise(0)).cast("long").alias(name)
          for name in tables],
        F.max(F.col("_src") == "stay").alias("in_icustays"))
    total = sum((F.col(n) for n in tables), F.lit(0)).cast("long")
    return counts.select("icustay_id", *tables, total.alias("n_total"), "in_icustays")


_LATENESS = (("0-1h", 0, 1), ("1-6h", 1, 6), ("6-24h", 6, 24), ("1-3d", 24, 72))


def chart_arrival_lateness(chart: DataFrame) -> DataFrame:
    """Rows per delay bucket between charting and storing, with the largest delay."""
    delay_h = F.timestamp_diff("MICROSECOND", F.col("charttime"), F.col("storetime")).cast("double") / 3.6e9
    bucket = F.when(delay_h.isNull(), F.lit("unknown")).when(delay_h < 0, F.lit("<0"))
    for name, lo, hi in _LATENESS:
        bucket = bucket.when((delay_h >= lo) & (delay_h < hi), F.lit(name))
    bucket = bucket.otherwise(F.lit(">=3d"))
    counts = chart.select(bucket.alias("bucket"), delay_h.alias("_d")).groupBy("bucket").agg(
        F.count("*").alias("n_rows"), F.max("_d").alias("max_delay_hours"))
    return counts.select("bucket", "n_rows",
                         (F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())).alias("share"),
                         "max_delay_hours")


def value_quantiles(values: DataFrame, concept: str = "concept", value: str = "value") -> DataFrame:
    """Exact count and approximate 5/25/50/75/95th percentiles per concept."""
    q = F.percentile_approx(F.col(value), list(QUANTILES), QUANTILE_ACCURACY)
    out = values.where(F.col(value).isNotNull()).groupBy(concept).agg(
        F.count("*").alias("n_values"), q.alias("_q"))
    names = ["p05", "p25", "p50", "p75", "p95"]
    return out.select(concept, "n_values", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def chartevents_dedup(chart: DataFrame) -> DataFrame:
    """One row per delivery id; NaN values already NULL from the reader."""
    return drop_repeats(chart)


def lookup_join_items(chart_dedup: DataFrame, items: DataFrame) -> DataFrame:
    """Every chart row with its dictionary label, category and unit (NULL when unknown)."""
    d = items.select("itemid", "label", "category", "unitname")
    return chart_dedup.select("row_id", "icustay_id", "itemid", "charttime", "valuenum").join(
        d, "itemid", "left").select("row_id", "icustay_id", "itemid", "charttime", "valuenum",
                                    "label", "category", "unitname")


def column_completeness(view: DataFrame, name: str) -> DataFrame:
    """One row per column of ``view``: its position, name, the view's rows and those where it is NULL.

    All columns are counted in one aggregate, whose single row is then turned
    into rows; a view without rows lists its columns with zeros.
    """
    counts = view.toDF(*[f"c{i}" for i in range(len(view.columns))]).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(f"c{i}").alias(f"n{i}") for i in range(len(view.columns))])
    columns = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c.lower()).alias("column_name"),
                                 (F.col("n_rows") - F.col(f"n{i}")).alias("n_null"))
                        for i, c in enumerate(view.columns)])
    return (counts.select("n_rows", F.explode(columns).alias("c"))
            .select(F.lit(name).alias("view_name"), "c.position", "c.column_name", "n_rows", "c.n_null"))
