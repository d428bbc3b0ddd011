"""Column expressions shared by the operators: time arithmetic, text checks and hashing."""

from eventide.functions.hashing import visitor_offset
from eventide.functions.time import floor_div, local_day, seconds_to_ts, window_index_range

__all__ = [
    "floor_div",
    "local_day",
    "seconds_to_ts",
    "visitor_offset",
    "window_index_range",
]
