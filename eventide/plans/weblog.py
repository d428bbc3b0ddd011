"""Web-log jobs: GET counts per URL in sliding windows, late-data handling and hot-page rankings.

Windows last 10 minutes and end every 5 seconds, so each request lies in 120 windows. Counting
uses range deltas (see :mod:`eventide.operators.windows`), whose cost follows the number of
distinct windows per URL rather than 120 copies of every request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import seconds_to_ts, window_index_range
from eventide.operators import events, lateness, ranking, windows
from eventide.plans.ingest import ACCESS_LOG_PARSED_SQL
from eventide.sources.access_log import parse_access_log
from eventide.sources.tables import read_table

SIZE, SLIDE = 600, 5
DELAY, LATENESS = 1, 60
TOP_PAGES = 3


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid log lines, one per ``seq``, with integer epoch ``t``: ``seq, ip, user_id, t, method, url``."""
    parsed = parse_access_log(read_table(spark, tables_dir, "access_log")).rows
    return events.distinct_deliveries(parsed.withColumn("t", F.unix_seconds("ts")).drop("ts"))


def _windowed(counts: DataFrame) -> DataFrame:
    return counts.select(seconds_to_ts(F.col("e") * F.lit(SLIDE)).alias("window_end"), "url", "cnt")


def page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GET requests per URL in every 10-minute window sliding by 5 s, however late: ``window_end, url, cnt``."""
    gets = events.filter_equals(requests(spark, tables_dir), "method", "GET")
    return _windowed(windows.sliding_counts(gets, ["url"], "t", SIZE, SLIDE))


def accepted_requests(reqs: DataFrame, delay: int = DELAY, allowed_lateness: int = LATENESS) -> DataFrame:
    """GET requests with the index range of windows that accept them, given arrival order.

    Adds ``hwm`` (largest earlier event time), ``lo`` and ``hi``; ``lo > hi`` means late for all.
    """
    marked = lateness.with_high_water_mark(reqs, "t", "seq", "hwm")
    gets = events.filter_equals(marked, "method", "GET")
    lo, hi = lateness.accepted_window_range("t", "hwm", SIZE, SLIDE, delay, allowed_lateness)
    return gets.withColumn("lo", lo).withColumn("hi", hi)


def counts_with_lateness(accepted: DataFrame) -> DataFrame:
    return _windowed(windows.count_index_ranges(accepted, ["url"], F.col("lo"), F.col("hi"), method="deltas"))


def page_counts_with_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final GET counts per URL and window after late rows are admitted for one more minute."""
    return counts_with_lateness(accepted_requests(requests(spark, tables_dir)))


def late_page_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GET requests too late for every window they belong to: ``seq, ip, user_id, ts, method, url``."""
    acc = accepted_requests(requests(spark, tables_dir))
    late = acc.filter(F.col("lo") > F.col("hi"))
    return late.select("seq", "ip", "user_id", seconds_to_ts("t").alias("ts"), "method", "url")


def rank_pages(counts: DataFrame, n: int = TOP_PAGES) -> DataFrame:
    return ranking.top_n_by_count(counts, "window_end", "url", n).select("window_end", "rank", "url", "cnt")


def hot_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 URLs per sliding 10-minute window, late rows admitted for a minute: ``window_end, rank, url, cnt``."""
    return rank_pages(page_counts_with_lateness(spark, tables_dir))


def hot_pages_no_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`hot_pages` without ``.css`` and ``.js`` requests (the high-water mark still sees them)."""
    acc = events.exclude_static_assets(accepted_requests(requests(spark, tables_dir)))
    return rank_pages(counts_with_lateness(acc))


def hot_pages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text report per window of the final top-3 pages: ``window_end, report``."""
    return ranking.ranking_report(hot_pages(spark, tables_dir), "url")


# Reference queries (DuckDB) over views named after the raw tables.
_REQ = f"(SELECT DISTINCT seq, ip, user_id, epoch(ts)::BIGINT AS t, method, url FROM ({ACCESS_LOG_PARSED_SQL}))"

PAGE_COUNTS_SQL = f"""
SELECT make_timestamp((t // 5 + k) * 5 * 1000000) AS window_end, url, count(*) AS cnt
FROM {_REQ} r, range(1, 121) w(k) WHERE method = 'GET' GROUP BY ALL
"""

_MARKED = f"""(SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM {_REQ})"""

_ACCEPTED = f"""(SELECT url, (t // 5 + k) * 5 AS e FROM {_MARKED}, range(1, 121) w(k)
   WHERE method = 'GET' AND (m IS NULL OR m <= (t // 5 + k) * 5 + 60))"""

PAGE_COUNTS_WITH_LATENESS_SQL = f"""
SELECT make_timestamp(e * 1000000) AS window_end, url, count(*) AS cnt FROM {_ACCEPTED} GROUP BY ALL
"""

LATE_PAGE_REQUESTS_SQL = f"""
SELECT seq, ip, user_id, make_timestamp(t * 1000000) AS ts, method, url FROM {_MARKED}
WHERE method = 'GET' AND m IS NOT NULL AND m > (t // 5) * 5 + 660
"""

HOT_PAGES_SQL = f"""
SELECT window_end, CAST(rn AS INTEGER) AS rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rn
  FROM ({PAGE_COUNTS_WITH_LATENESS_SQL})) WHERE rn <= 3
"""

HOT_PAGES_NO_ASSETS_SQL = f"""
WITH a AS (SELECT url, (t // 5 + k) * 5 AS e FROM {_MARKED}, range(1, 121) w(k)
   WHERE method = 'GET' AND NOT ends_with(url, '.css') AND NOT ends_with(url, '.js')
     AND (m IS NULL OR m <= (t // 5 + k) * 5 + 60)),
c AS (SELECT make_timestamp(e * 1000000) AS window_end, url, count(*) AS cnt FROM a GROUP BY ALL)
SELECT window_end, CAST(rn AS INTEGER) AS rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rn FROM c) WHERE rn <= 3
"""

HOT_PAGES_REPORT_SQL = f"""
SELECT window_end,
  'time: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
  || string_agg('NO' || rank || ': url = ' || url || ' views = ' || cnt, chr(10) ORDER BY rank)
  || chr(10) || '==========' AS report
FROM ({HOT_PAGES_SQL}) GROUP BY window_end
"""
