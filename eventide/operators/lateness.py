"""Late data in arrival order: a high-water mark, windows that still accept a row, late rows.

A row's high-water mark ``M`` is the largest event time among rows that arrived before it (smaller
``seq``). The watermark is ``M - delay``; a window ending at ``E`` accepts rows until the watermark
reaches ``E + lateness``, that is while ``M < E + delay + lateness`` (integer seconds). A row whose
windows have all closed is late and goes to a side output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import floor_div, window_index_range
from eventide.operators.scan import blocked_scan


def with_high_water_mark(df: DataFrame, t: str = "t", order: str = "seq", out: str = "hwm", block_size: int = 1 << 20) -> DataFrame:
    """Add ``out``: the largest ``t`` among rows with a smaller ``order`` (null for the first row).

    ``order`` must be unique. The running maximum is a blocked scan, so no step gathers the log in
    one task.
    """
    return blocked_scan(
        df,
        t,
        [order],
        floor_div(F.col(order), block_size),
        out,
        kind="max",
        inclusive=False,
    )


def accepted_window_range(
    t: str,
    hwm: str,
    size: int,
    slide: int,
    delay: int,
    lateness: int,
) -> tuple[Column, Column]:
    """First and last index of the windows that accept a row, given its high-water mark.

    Window ``e`` ends at ``e * slide``; it accepts the row when ``M < e*slide + delay + lateness``.
    The range is empty (first > last) when the row is late for all its windows.
    """
    lo, hi = window_index_range(F.col(t), size, slide)
    open_from = floor_div(F.col(hwm) - F.lit(delay + lateness), slide) + 1
    first = F.when(F.col(hwm).isNull(), lo).otherwise(F.greatest(lo, open_from))
    return first, hi
