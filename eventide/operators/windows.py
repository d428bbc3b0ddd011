"""Tumbling and sliding event-time window counts.

Windows are half-open ``[end - size, end)`` and aligned to the epoch; a window with no rows emits
nothing. Window ``e`` ends at ``e * slide``. Counting works on index ranges: each row (or group of
rows with the same ranges) adds its weight to every index in ``[lo, hi]``.

Two strategies give identical results:

* ``expand`` explodes each pre-aggregated range into its indexes and sums. Cost grows with
  ``size / slide``; right for small ratios (12 windows per event).
* ``deltas`` emits ``+n`` at ``lo`` and ``-n`` at ``hi + 1``, takes a running sum per key and expands
  each constant run only to its own length. Cost grows with the number of change points plus the
  output, so a 1-day window sliding by 5 s (17,280 windows per event) costs little more than a
  tumbling one. This is the pane technique of Li et al., "No Pane, No Gain" (SIGMOD Record 2005).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_div, window_index_range

EXPAND_MAX_RATIO = 16


def count_index_ranges(
    df: DataFrame,
    keys: Sequence[str],
    lo: Column,
    hi: Column,
    out: str = "cnt",
    index: str = "e",
    method: str = "auto",
    weight: Column | None = None,
    max_ratio: int | None = None,
) -> DataFrame:
    """Sum ``weight`` (default 1 per row) over every index in ``[lo, hi]`` per key.

    Returns ``keys, index, out`` with one row per key and index whose sum is not zero. Rows
    with ``lo > hi`` contribute nothing.
    """
    k = list(keys)
    w = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    ranges = (
        df.select(*[F.col(c) for c in k], lo.alias("_lo"), hi.alias("_hi"), w.alias("_w"))
        .filter(F.col("_lo") <= F.col("_hi"))
        .groupBy(*k, "_lo", "_hi")
        .agg(F.sum("_w").alias("_n"))
    )
    if method == "auto":
        method = "expand" if (max_ratio or EXPAND_MAX_RATIO + 1) <= EXPAND_MAX_RATIO else "deltas"
    if method == "expand":
        exploded = ranges.select(*k, F.explode(F.sequence("_lo", "_hi")).alias(index), "_n")
        return exploded.groupBy(*k, index).agg(F.sum("_n").alias(out)).filter(F.col(out) != 0)
    if method != "deltas":
        raise ValueError("method must be 'auto', 'expand' or 'deltas'")
    deltas = ranges.select(
        *k,
        F.explode(
            F.array(
                F.struct(F.col("_lo").alias("i"), F.col("_n").alias("d")),
                F.struct((F.col("_hi") + 1).alias("i"), (-F.col("_n")).alias("d")),
            )
        ).alias("_x"),
    ).select(*k, F.col("_x.i").alias("_i"), F.col("_x.d").alias("_d"))
    points = deltas.groupBy(*k, "_i").agg(F.sum("_d").alias("_d")).filter(F.col("_d") != 0)
    wk = Window.partitionBy(*k).orderBy("_i")
    runs = (
        points.withColumn("_s", F.sum("_d").over(wk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_next", F.lead("_i").over(wk))
        .filter((F.col("_s") != 0) & F.col("_next").isNotNull())
    )
    return runs.select(*k, F.explode(F.sequence("_i", F.col("_next") - 1)).alias(index), F.col("_s").alias(out))


def sliding_counts(
    df: DataFrame,
    keys: Sequence[str],
    t: str,
    size: int,
    slide: int,
    method: str = "auto",
    out: str = "cnt",
) -> DataFrame:
    """Rows per key in every window of ``size`` sliding by ``slide`` (units of the integer ``t``).

    Returns ``keys, e, out`` where the window is ``[e*slide - size, e*slide)``.
    """
    lo, hi = window_index_range(F.col(t), size, slide)
    ratio = -(-size // slide)
    return count_index_ranges(df, keys, lo, hi, out=out, method=method, max_ratio=ratio)


def tumbling_counts(df: DataFrame, keys: Sequence[str], t: str, size: int, out: str = "cnt") -> DataFrame:
    """Rows per key in tumbling windows ``[e*size - size, e*size)``; returns ``keys, e, out``."""
    return (
        df.groupBy(*[F.col(c) for c in keys], (floor_div(F.col(t), size) + 1).alias("e"))
        .agg(F.count(F.lit(1)).alias(out))
    )
