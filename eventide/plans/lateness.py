"""How late events arrive in each log, for choosing the watermark of a stream."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import events, lateness
from eventide.plans import weblog
from eventide.plans.ingest import ACCESS_LOG_PARSED_SQL
from eventide.sources.tables import read_table

LOGS = ("user_behavior", "ad_clicks", "login_events", "order_events", "receipts")


def event_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per log and lateness: ``log, late_s, cnt``.

    An event is late by the seconds that the latest event before it in the log is ahead of it. A stream
    with a watermark of ``d`` seconds would lose the events with ``late_s`` above ``d``.
    """
    logs = {name: events.distinct_deliveries(read_table(spark, tables_dir, name).select("seq", F.col("ts").alias("t"))) for name in LOGS}
    logs["access_log"] = weblog.requests(spark, tables_dir).select("seq", "t")
    late = F.greatest(F.coalesce(F.col("hwm") - F.col("t"), F.lit(0)), F.lit(0)).cast("bigint")
    counts = [
        lateness.with_high_water_mark(rows, "t", "seq", "hwm").groupBy(F.lit(name).alias("log"), late.alias("late_s")).agg(F.count(F.lit(1)).alias("cnt"))
        for name, rows in logs.items()
    ]
    return reduce(DataFrame.unionByName, counts)


# Reference query (DuckDB) over views named after the raw tables.
_TIMES = " UNION ALL ".join(
    [f"SELECT DISTINCT '{name}' AS log, seq, ts AS t FROM {name}" for name in LOGS]
    + [f"SELECT DISTINCT 'access_log', seq, epoch(ts)::BIGINT FROM ({ACCESS_LOG_PARSED_SQL})"]
)
EVENT_LATENESS_SQL = f"""
WITH m AS (SELECT log, t, max(t) OVER (PARTITION BY log ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM ({_TIMES}))
SELECT log, greatest(coalesce(m - t, 0), 0) AS late_s, count(*) AS cnt FROM m GROUP BY ALL
"""
