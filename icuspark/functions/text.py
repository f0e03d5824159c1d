"""Text functions for `Label: value` notes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_capture(text: Column, pattern: str) -> Column:
    """Group 1 of the first match of ``pattern``; NULL when nothing matches.

    ``regexp_extract`` alone returns '' on no match, which would hide the
    difference between an empty field and a missing one.
    """
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))


def to_decimal(s: Column, precision: int = 38, scale: int = 9) -> Column:
    """Parse a number; text that is not one gives NULL instead of failing."""
    return s.try_cast(f"decimal({precision},{scale})")


def clock_on_date(day: Column, clock: Column) -> Column:
    """``day`` at clock time ``H:MM`` with seconds 0; NULL for an impossible time."""
    parts = F.split(clock, ":")
    hh = parts.getItem(0).try_cast("int")
    mm = parts.getItem(1).try_cast("int")
    ok = hh.between(0, 23) & mm.between(0, 59)
    return F.when(ok, day.cast("timestamp_ntz")
                  + F.make_dt_interval(F.lit(0), hh, mm, F.lit(0).cast("decimal(18,6)")))
