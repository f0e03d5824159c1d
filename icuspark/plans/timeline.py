"""One time-ordered record of everything that happened to each patient."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import catalog as C
from ..operators import drop_repeats, exclude_errors, running
from ..sources.tables import Tables

COLUMNS = ["subject_id", "seq", "event_time", "source", "event_id", "hadm_id", "icustay_id", "event", "value_num", "value_text"]
# Time, number and text of each table whose rows carry an item code.
CODED = {"chartevents": ("charttime", "valuenum", "value"), "labevents": ("charttime", "valuenum", "value"),
         "outputevents": ("charttime", "value", None), "inputevents_cv": ("charttime", "rate", None),
         "inputevents_mv": ("starttime", "rate", None)}
STAY_TIMES = {"icustays": ("icustay_id", ["intime", "outtime"]), "admissions": ("hadm_id", ["admittime", "dischtime", "deathtime"])}


def _events(rows: DataFrame, source: str, time: Column, event_id: str, event: Column, number: Column, text: Column) -> DataFrame:
    stay = F.col("icustay_id") if "icustay_id" in rows.columns else F.lit(None).cast("long")
    return rows.select("subject_id", time.alias("event_time"), F.lit(source).alias("source"), F.col(event_id).alias("event_id"),
                       "hadm_id", stay.alias("icustay_id"), event.alias("event"), number.cast("double").alias("value_num"),
                       text.cast("string").alias("value_text"))


def patient_timeline(t: Tables) -> DataFrame:
    """Rows of all event tables, admissions and stays, numbered by time within each patient.

    Repeated deliveries count once; chart rows marked as errors and rewritten
    infusion orders are left out.  Each table is labelled from the item
    dictionary, a table of fixed size.  A patient's rows are numbered day by day,
    so one with a long history is spread over many tasks.  The partitions of the
    result follow each other by patient and day.
    """
    none = F.lit(None)
    items = t.d_items.select(F.col("itemid").alias("_item"), "label")
    parts = []
    for name, (time, number, text) in CODED.items():
        rows = t.get(name)
        if name == "chartevents":
            rows = exclude_errors(rows)
        if name == "inputevents_mv":
            rows = rows.where(F.col("statusdescription") != C.MV_EXCLUDED_STATUS)
        rows = drop_repeats(rows).join(items, F.col("itemid") == F.col("_item"), "left")
        parts.append(_events(rows, name, F.col(time), "row_id", F.col("label"), F.col(number), F.col(text) if text else none))
    written = F.coalesce("charttime", F.col("chartdate").cast("timestamp_ntz"))
    parts.append(_events(drop_repeats(t.noteevents), "noteevents", written, "row_id", F.col("category"), none, F.col("text")))
    for name, (key, times) in STAY_TIMES.items():
        moments = F.explode(F.array(*[F.struct(F.lit(c).alias("moment"), F.col(c).alias("at")) for c in times])).alias("m")
        keys = list(dict.fromkeys(["subject_id", "hadm_id", key]))
        rows = t.get(name).select(*keys, moments).where("m.at is not null")
        parts.append(_events(rows, name, F.col("m.at"), key, F.col("m.moment"), none, none))
    rows = reduce(DataFrame.unionByName, parts)
    numbered = running(rows, "subject_id", "event_time", {"_before": ("sum", F.lit(1))}, ["event_time", "source", "event_id", "event"],
                       in_ranges=True)
    return numbered.withColumn("seq", (F.col("_before") + 1).cast("long")).select(*COLUMNS)
