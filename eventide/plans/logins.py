"""Login-security jobs: failed-login pairs, sequences and bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import events, logins
from eventide.sources.tables import read_table


def login_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login attempts, one per ``seq``, with epoch ``t``."""
    return events.distinct_deliveries(read_table(spark, tables_dir, "login_events").withColumnRenamed("ts", "t"))


def login_fail_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures directly after another failure under 2 s earlier, in event-time order."""
    return logins.login_fail_pairs(login_events(spark, tables_dir))


def login_fail_pairs_arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed-login pairs judged in arrival order."""
    return logins.login_fail_pairs_arrival_order(login_events(spark, tables_dir))


def login_fail_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three consecutive failures of a user spanning under 5 s."""
    return logins.login_fail_sequence(login_events(spark, tables_dir))


def login_fail_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of two or more failures within 2 s of a first failure, unless another event intervenes."""
    return logins.login_fail_bursts(login_events(spark, tables_dir))


# Reference queries (DuckDB) over views named after the raw tables.
_ORDERED = """(SELECT *, coalesce(event_type = 'fail', false) AS f,
  lag(coalesce(event_type = 'fail', false)) OVER w AS f1, lag(ts) OVER w AS t1,
  lag(coalesce(event_type = 'fail', false), 2) OVER w AS f2, lag(ts, 2) OVER w AS t2, lag(seq, 2) OVER w AS s2
  FROM (SELECT DISTINCT * FROM login_events) WINDOW w AS (PARTITION BY user_id ORDER BY {order}))"""

LOGIN_FAIL_PAIRS_SQL = f"""
SELECT user_id, make_timestamp(t1 * 1000000) AS first_fail_ts, make_timestamp(ts * 1000000) AS last_fail_ts, seq AS last_seq
FROM {_ORDERED.format(order="ts, seq")} WHERE f AND f1 AND ts < t1 + 2
"""

LOGIN_FAIL_PAIRS_ARRIVAL_ORDER_SQL = f"""
SELECT user_id, make_timestamp(t1 * 1000000) AS first_fail_ts, make_timestamp(ts * 1000000) AS last_fail_ts, seq AS last_seq
FROM {_ORDERED.format(order="seq")} WHERE f AND f1 AND ts < t1 + 2
"""

LOGIN_FAIL_SEQUENCE_SQL = f"""
SELECT user_id, make_timestamp(t2 * 1000000) AS first_fail_ts, make_timestamp(ts * 1000000) AS last_fail_ts, s2 AS first_seq
FROM {_ORDERED.format(order="ts, seq")} WHERE f AND f1 AND f2 AND ts - t2 < 5
"""
