"""Advertising jobs: click-fraud cap, blacklist warnings and capped clicks per province."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import seconds_to_ts
from eventide.operators import events, fraud, windows
from eventide.sources.tables import read_table

CAP = 100
SIZE, SLIDE = 3600, 5


def clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad clicks, one per ``seq``, with epoch ``t`` and local ``day`` (UTC+08:00)."""
    raw = read_table(spark, tables_dir, "ad_clicks").withColumnRenamed("ts", "t")
    return fraud.with_day(events.distinct_deliveries(raw))


def cap_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks that pass the daily cap of 100 per user and ad: ``seq, user_id, ad_id, province, city, ts, day``."""
    passed = fraud.cap_clicks(clicks(spark, tables_dir), CAP)
    return passed.select("seq", "user_id", "ad_id", "province", "city", seconds_to_ts("t").alias("ts"), "day")


def _warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.click_blacklist(clicks(spark, tables_dir), CAP)


def click_blacklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One warning per user, ad and day past 100 clicks: ``user_id, ad_id, day, warn_ts, warn_seq, clicks``."""
    return _warnings(spark, tables_dir).select("user_id", "ad_id", "day", "warn_ts", "warn_seq", "clicks")


def click_blacklist_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the first day's warning per user and ad: ``user_id, ad_id, day, warn_ts, warn_seq``."""
    return fraud.click_blacklist_once(_warnings(spark, tables_dir)).select("user_id", "ad_id", "day", "warn_ts", "warn_seq")


@dataclass(frozen=True)
class AdClickResult:
    """Province counts (main output) and blacklist warnings (side output)."""

    counts: DataFrame
    warnings: DataFrame


def province_counts(passed: DataFrame, size: int = SIZE, slide: int = SLIDE) -> DataFrame:
    """Passing clicks per province in sliding windows: ``window_end, province, cnt``."""
    counted = windows.sliding_counts(passed, ["province"], "t", size, slide)
    return counted.select(seconds_to_ts(F.col("e") * F.lit(slide)).alias("window_end"), "province", "cnt")


def ad_click_job(spark: SparkSession, tables_dir: str) -> AdClickResult:
    """Cap clicks, warn on abusers and count passing clicks per province (1 h windows every 5 s)."""
    c = clicks(spark, tables_dir)
    warnings = fraud.click_blacklist(c, CAP).select("user_id", "ad_id", "day", "message")
    return AdClickResult(province_counts(fraud.cap_clicks(c, CAP)), warnings)


def ad_click_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warnings side output of :func:`ad_click_job`: ``user_id, ad_id, day, message``."""
    return ad_click_job(spark, tables_dir).warnings


def ad_click_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passing clicks per province and sliding window: ``window_end, province, cnt``."""
    return ad_click_job(spark, tables_dir).counts


# Reference queries (DuckDB) over views named after the raw tables.
_NUMBERED = """(SELECT *, DATE '1970-01-01' + CAST((ts + 28800) // 86400 AS INTEGER) AS day,
  row_number() OVER (PARTITION BY user_id, ad_id, DATE '1970-01-01' + CAST((ts + 28800) // 86400 AS INTEGER) ORDER BY ts, seq) AS rn
  FROM (SELECT DISTINCT * FROM ad_clicks))"""

CAP_CLICKS_SQL = f"""
SELECT seq, user_id, ad_id, province, city, make_timestamp(ts * 1000000) AS ts, day FROM {_NUMBERED} WHERE rn <= 100
"""

CLICK_BLACKLIST_SQL = f"""
SELECT n.user_id, n.ad_id, n.day, make_timestamp(n.ts * 1000000) AS warn_ts, n.seq AS warn_seq, c.clicks
FROM {_NUMBERED} n JOIN (SELECT user_id, ad_id, day, count(*) AS clicks FROM {_NUMBERED} GROUP BY ALL) c
  USING (user_id, ad_id, day)
WHERE n.rn = 101
"""

CLICK_BLACKLIST_ONCE_SQL = f"""
SELECT user_id, ad_id, day, warn_ts, warn_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id ORDER BY day) AS k FROM ({CLICK_BLACKLIST_SQL})) WHERE k = 1
"""

AD_CLICK_ANALYSIS_SQL = f"""
SELECT make_timestamp((ts // 5 + k) * 5 * 1000000) AS window_end, province, count(*) AS cnt
FROM {_NUMBERED} n, range(1, 721) w(k) WHERE rn <= 100 GROUP BY ALL
"""

AD_CLICK_WARNINGS_SQL = f"""
SELECT user_id, ad_id, day, format('user {{}} clicked ad {{}} more than 100 times on {{}}', user_id, ad_id, strftime(day, '%Y-%m-%d')) AS message
FROM {_NUMBERED} WHERE rn = 101
"""
