"""Column expressions: text extraction, time arithmetic and score bands."""

from .scalar import minutes_between, score_bands
from .text import clock_on_date, first_capture, to_decimal

__all__ = ["clock_on_date", "first_capture", "minutes_between", "score_bands", "to_decimal"]
