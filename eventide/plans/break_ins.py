"""Logins that succeed right after a quick run of failures, the sign of a guessed password."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_div, seconds_to_ts
from eventide.operators.scan import blocked_scan, with_time_buckets
from eventide.plans.logins import login_events

FAILURES, WITHIN_SECONDS = 3, 5
BUCKET_SECONDS = 600


def find_break_ins(logins: DataFrame, failures: int = FAILURES, within: int = WITHIN_SECONDS) -> DataFrame:
    """Successes right after ``failures`` failures of the user, the first less than ``within`` seconds earlier.

    Returns ``success_seq, user_id, ip, first_fail_ts, success_ts, fail_cnt``. The last two describe the
    whole unbroken run of failures before the success, which may be much longer. An account under attack
    is spread over blocks of time, and its runs are counted before they meet.
    """
    kind = lambda name: F.coalesce(F.col("event_type") == F.lit(name), F.lit(False))
    rows = logins.withColumns({"_fail": kind("fail"), "_other": F.when(~kind("fail"), F.col("seq"))})
    block = floor_div("t", BUCKET_SECONDS)
    # The last event that is no failure tells the runs of a user apart.
    rows = blocked_scan(rows, "_other", ["t", "seq"], block, "_run", kind="last", partition=["user_id"], inclusive=False, store_blocks=True)
    runs = rows.where("_fail").groupBy("user_id", "_run").agg(F.count(F.lit(1)).alias("fail_cnt"), F.min("t").alias("_first"))

    near = with_time_buckets(rows, "t", BUCKET_SECONDS, before=within)
    order = Window.partitionBy("user_id", "_bucket").orderBy("t", "seq")
    failed = F.lit(True)
    for back in range(1, failures + 1):
        failed = failed & F.coalesce(F.lag("_fail", back).over(order), F.lit(False))
    near = near.withColumns({"_failed": failed, "_from": F.lag("t", failures).over(order)})
    hits = near.where(F.col("_own") & kind("success") & F.col("_failed") & (F.col("t") - F.col("_from") < F.lit(within)))
    hits = hits.select(F.col("user_id").alias("_user"), F.col("_run").alias("_hit"), "seq", "ip", "t")
    found = hits.join(runs, (F.col("_user") == F.col("user_id")) & F.col("_hit").eqNullSafe(F.col("_run")))
    return found.select(
        F.col("seq").alias("success_seq"), "user_id", "ip", seconds_to_ts("_first").alias("first_fail_ts"), seconds_to_ts("t").alias("success_ts"), "fail_cnt"
    )


def login_break_ins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successes after three failures in a row within 5 s, with the length of the whole run."""
    return find_break_ins(login_events(spark, tables_dir))


# Reference query (DuckDB) over views named after the raw tables.
LOGIN_BREAK_INS_SQL = """
WITH e AS (SELECT *, coalesce(event_type = 'fail', false) AS f FROM (SELECT DISTINCT * FROM login_events)),
r AS (SELECT *, count(*) FILTER (NOT f) OVER (PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run,
        lag(f) OVER w AND lag(f, 2) OVER w AND lag(f, 3) OVER w AS failed, lag(ts, 3) OVER w AS t3
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
n AS (SELECT user_id, run, count(*) AS fail_cnt, min(ts) AS t FROM r WHERE f GROUP BY ALL)
SELECT r.seq AS success_seq, r.user_id, r.ip, make_timestamp(n.t * 1000000) AS first_fail_ts, make_timestamp(r.ts * 1000000) AS success_ts, n.fail_cnt
FROM r JOIN n ON n.user_id = r.user_id AND n.run = r.run
WHERE r.event_type = 'success' AND r.failed AND r.ts - r.t3 < 5
"""
