"""Generic DataFrame operators; they know nothing about medicine."""

from .aggregate import collapse_simultaneous, pivot_stats, signed_sum, stratified_min
from .cleaning import drop_repeats, exclude_errors, filter_items, harmonize, in_bounds
from .ordering import sort_output, top1_per_group
from .segments import running
from .temporal import asof_latest, flag_in_intervals, hours, previous_within, window_join

__all__ = ["asof_latest", "collapse_simultaneous", "drop_repeats", "exclude_errors",
           "filter_items", "flag_in_intervals", "harmonize", "hours", "in_bounds",
           "pivot_stats", "previous_within", "running", "signed_sum", "sort_output",
           "stratified_min", "top1_per_group", "window_join"]
