"""App-marketing job: events per channel and behaviour in 1-day windows sliding by 5 seconds.

Each event lies in 17,280 windows. Counting with range deltas keeps the work proportional to the
number of 5-second panes with events plus the output, instead of 17,280 copies of every event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import windows
from eventide.sources.tables import read_table

DAY_MS, SLIDE_MS = 86_400_000, 5_000


def channel_counts(app_events: DataFrame, size_ms: int = DAY_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Non-uninstall events per (channel, behavior) and window: ``window_start, window_end, channel, behavior, cnt``."""
    kept = app_events.filter(~F.coalesce(F.col("behavior") == F.lit("uninstall"), F.lit(False)))
    counted = windows.sliding_counts(kept, ["channel", "behavior"], "ts_ms", size_ms, slide_ms)
    end_ms = F.col("e") * F.lit(slide_ms)
    return counted.select(
        F.timestamp_millis(end_ms - F.lit(size_ms)).alias("window_start"),
        F.timestamp_millis(end_ms).alias("window_end"),
        "channel",
        "behavior",
        "cnt",
    )


def app_channel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketing events per channel and behaviour in 1-day windows every 5 s, uninstalls excluded."""
    return channel_counts(read_table(spark, tables_dir, "app_events"))


# Reference query (DuckDB): every event expanded into its 17,280 windows.
APP_CHANNEL_COUNTS_SQL = """
SELECT make_timestamp(((ts_ms // 5000 + k) * 5000 - 86400000) * 1000) AS window_start,
       make_timestamp((ts_ms // 5000 + k) * 5000 * 1000) AS window_end,
       channel, behavior, count(*) AS cnt
FROM app_events, range(1, 17281) w(k)
WHERE behavior IS DISTINCT FROM 'uninstall'
GROUP BY ALL
"""
