"""Order jobs: create-to-pay matching with a 15-minute limit and a four-way order status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import events, orders
from eventide.sources.tables import read_table
from eventide.streaming.tables import new_job_dir


def order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates and pays, one per ``seq``, with epoch ``t``."""
    rows = orders.order_events_only(read_table(spark, tables_dir, "order_events"))
    return events.distinct_deliveries(rows.withColumnRenamed("ts", "t"))


def order_timeout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every create matched to the order's next pay: ``create_seq, order_id, status, create_ts, result_ts``."""
    return orders.order_timeout(order_events(spark, tables_dir))


def orders_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates paid within 15 minutes (main output): ``create_seq, order_id, create_ts, pay_ts``."""
    r = order_timeout(spark, tables_dir).filter(F.col("status") == orders.PAID)
    return r.select("create_seq", "order_id", "create_ts", F.col("result_ts").alias("pay_ts"))


def orders_timed_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates not paid within 15 minutes (side output): ``create_seq, order_id, create_ts, deadline_ts``."""
    r = order_timeout(spark, tables_dir).filter(F.col("status") == orders.TIMEOUT)
    return r.select("create_seq", "order_id", "create_ts", F.col("result_ts").alias("deadline_ts"))


def order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per order, in an output for each status: ``order_id, status, create_ts, pay_ts``."""
    tagged = orders.order_status(read_table(spark, tables_dir, "order_events").withColumnRenamed("ts", "t"))
    return orders.write_outputs(tagged, new_job_dir(spark, "order-status"))


# Reference queries (DuckDB) over views named after the raw tables.
ORDER_TIMEOUT_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_events WHERE event_type IN ('create', 'pay')),
m AS (SELECT c.seq AS create_seq, c.order_id, c.ts AS cts, min(p.ts) AS pts
      FROM (SELECT * FROM e WHERE event_type = 'create') c
      LEFT JOIN (SELECT * FROM e WHERE event_type = 'pay') p
        ON p.order_id = c.order_id AND (p.ts > c.ts OR (p.ts = c.ts AND p.seq > c.seq))
      GROUP BY ALL)
SELECT create_seq, order_id,
       CASE WHEN pts IS NOT NULL AND pts < cts + 900 THEN 'paid' ELSE 'timeout' END AS status,
       make_timestamp(cts * 1000000) AS create_ts,
       make_timestamp(CASE WHEN pts IS NOT NULL AND pts < cts + 900 THEN pts ELSE cts + 900 END * 1000000) AS result_ts
FROM m
"""

ORDERS_PAID_SQL = f"SELECT create_seq, order_id, create_ts, result_ts AS pay_ts FROM ({ORDER_TIMEOUT_SQL}) WHERE status = 'paid'"
ORDERS_TIMED_OUT_SQL = (
    f"SELECT create_seq, order_id, create_ts, result_ts AS deadline_ts FROM ({ORDER_TIMEOUT_SQL}) WHERE status = 'timeout'"
)

ORDER_STATUS_SQL = """
WITH o AS (SELECT order_id, min(CASE WHEN event_type = 'create' THEN ts END) AS c,
                  min(CASE WHEN event_type = 'pay' THEN ts END) AS p
           FROM order_events WHERE event_type IN ('create', 'pay') GROUP BY order_id)
SELECT order_id,
       CASE WHEN c IS NOT NULL AND p IS NOT NULL AND p < c + 900 THEN 'paid'
            WHEN c IS NOT NULL AND p IS NOT NULL THEN 'paid_late'
            WHEN c IS NOT NULL THEN 'timeout' ELSE 'pay_without_create' END AS status,
       make_timestamp(c * 1000000) AS create_ts, make_timestamp(p * 1000000) AS pay_ts
FROM o
"""
