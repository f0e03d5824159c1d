"""Echocardiography notes: typed fields from `Label: value` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import catalog as C
from ..functions.text import clock_on_date, first_capture, to_decimal

NOTE_COLUMNS = ["row_id", "subject_id", "hadm_id", "chartdate", "category", "text"]


def parse_echo_notes(notes: DataFrame) -> DataFrame:
    """Parse notes of category exactly 'Echo' (any rows with the note columns)."""
    text = F.col("text")
    fields = []
    for name, pattern, kind in C.ECHO_FIELDS:
        raw = first_capture(text, pattern)
        fields.append((to_decimal(raw) if kind == "number" else raw).alias(name))
    charttime = clock_on_date(F.col("chartdate"), first_capture(text, C.ECHO_CLOCK_PATTERN))
    return notes.select("row_id", "subject_id", "hadm_id", "chartdate",
                        charttime.alias("charttime"), *fields)


def echo_data(notes: DataFrame) -> DataFrame:
    """One row per echo note with its typed fields."""
    echo = notes.where(F.col("category") == C.ECHO_CATEGORY).select(*NOTE_COLUMNS)
    return parse_echo_notes(echo)


def echo_data_original(notes: DataFrame) -> DataFrame:
    """Same rows and values with the standalone script's column names."""
    df = echo_data(notes)
    return df.select(*[F.col(c).alias(C.ECHO_ORIGINAL_NAMES.get(c, c)) for c in df.columns])
