"""Page-view and visitor counts per tumbling hour: exact, hashed bitmap, running and sketched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.hashing import visitor_offset
from eventide.functions.time import floor_div, seconds_to_ts
from eventide.operators.scan import blocked_scan

HOUR = 3600


def hour_end(t: str = "t", size: int = HOUR):
    """End of the tumbling window holding epoch-second ``t``, as a TIMESTAMP."""
    return seconds_to_ts((floor_div(F.col(t), size) + 1) * F.lit(size))


def hourly_views(views: DataFrame, size: int = HOUR) -> DataFrame:
    """Views per tumbling hour: ``window_end, cnt``. Partial aggregation absorbs hot keys."""
    return views.groupBy(hour_end("t", size).alias("window_end")).agg(F.count(F.lit(1)).alias("cnt"))


def hourly_unique_visitors(views: DataFrame, size: int = HOUR) -> DataFrame:
    """Exact distinct users per tumbling hour: ``window_end, uv``.

    Spark plans this as a partial aggregate on ``(hour, user)`` before any shuffle, so a user with
    many views costs one row per map task and hour.
    """
    return views.groupBy(hour_end("t", size).alias("window_end")).agg(F.count_distinct("user_id").alias("uv"))


def hourly_visitors_sketch(views: DataFrame, size: int = HOUR, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per hour: ``window_end, uv_estimate``.

    Sketches merge across partitions, so the result does not depend on partitioning, and a repeated
    user never raises it. ``rsd`` is the relative standard deviation of the estimate.
    """
    return views.groupBy(hour_end("t", size).alias("window_end")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("uv_estimate")
    )


def with_visitor_offset(df: DataFrame, seed: int = 61, bits: int = 29) -> DataFrame:
    return df.withColumn("offset", visitor_offset(F.col("user_id"), seed, bits))


def hourly_bitmaps(views: DataFrame, size: int = HOUR, seed: int = 61, bits: int = 29) -> DataFrame:
    """Per hour and bitmap chunk, the set bits of the one-hash visitor bitmap.

    Returns ``window_end, chunk, bitmap`` (Spark bitmaps of 32,768 bits). Chunks split an hour's
    2**bits-bit bitmap over many tasks, and bitmaps of later data merge in with ``bitmap_or_agg``.
    """
    off = visitor_offset(F.col("user_id"), seed, bits)
    return views.groupBy(
        hour_end("t", size).alias("window_end"), F.bitmap_bucket_number(off).alias("chunk")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position(off)).alias("bitmap"))


def bitmap_counts(bitmaps: DataFrame) -> DataFrame:
    """Set bits per hour from chunk bitmaps: ``window_end, uv``."""
    return bitmaps.groupBy("window_end").agg(F.sum(F.bitmap_count("bitmap")).cast("bigint").alias("uv"))


def hourly_unique_visitors_hashed(views: DataFrame, size: int = HOUR, seed: int = 61, bits: int = 29) -> DataFrame:
    """Distinct bitmap offsets per hour (never above the exact count): ``window_end, uv``."""
    return bitmap_counts(hourly_bitmaps(views, size, seed, bits))


def running_unique_visitors(
    views: DataFrame,
    size: int = HOUR,
    seed: int = 61,
    bits: int = 29,
    block_size: int = 1 << 20,
) -> DataFrame:
    """After each view (in ``seq`` order), the hashed distinct count of its hour so far.

    Returns ``seq, window_end, uv``. The first view of each (hour, offset) is found by an aggregate;
    the running count is a blocked scan over the hour's views, so a busy hour is not one task.
    """
    v = views.select("seq", hour_end("t", size).alias("window_end"), visitor_offset(F.col("user_id"), seed, bits).alias("offset"))
    firsts = v.groupBy("window_end", "offset").agg(F.min("seq").alias("seq")).select(
        "window_end", "seq", F.lit(1).cast("bigint").alias("_w"), F.lit(0).alias("_is_view")
    )
    marks = v.select("window_end", "seq", F.lit(0).cast("bigint").alias("_w"), F.lit(1).alias("_is_view"))
    both = firsts.unionByName(marks).withColumn("_ord", F.col("seq") * 2 + F.col("_is_view"))
    scanned = blocked_scan(
        both,
        "_w",
        ["_ord"],
        floor_div(F.col("seq"), block_size),
        "uv",
        kind="sum",
        partition=["window_end"],
    )
    return scanned.filter(F.col("_is_view") == 1).select("seq", "window_end", F.col("uv").cast("bigint").alias("uv"))
