"""Column expressions on text that several operators share.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]"
NOT_SPACE = r"[^ \t-\r]"


def words(text: Column) -> Column:
    """All words of a text in order; a NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def lines(text: Column) -> Column:
    """The line-feed separated lines of a text, blank ones included; NULL has none."""
    return F.when(text.isNull(), F.array().cast("array<string>")).otherwise(F.split(text, "\n"))


def has_word(line: Column) -> Column:
    return line.rlike(NOT_SPACE)
