"""Orders followed to the provider's receipts, to find paid orders whose money was never booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import orders, reconcile
from eventide.plans import payments
from eventide.plans.orders import ORDER_STATUS_SQL, order_status


def order_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of each order and the receipts booked 3 s before to 5 s after any of its payments.

    Returns ``order_id, status, create_ts, pay_ts, receipt_cnt, receipt_ts``. A receipt counts once for an
    order, even if several of its payments match, and may settle several orders.
    """
    pairs = reconcile.interval_join(*payments.pays_and_receipts(spark, tables_dir), payments.LOWER, payments.UPPER)
    once = pairs.groupBy("order_id", "receipt_seq").agg(F.min("receipt_t").alias("t"))
    settled = once.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.timestamp_seconds(F.min("t")).alias("receipt_ts"))
    found = order_status(spark, tables_dir).join(settled, "order_id", "left")
    count = F.coalesce("n", F.lit(0).cast("bigint")).alias("receipt_cnt")
    return found.select("order_id", "status", "create_ts", "pay_ts", count, "receipt_ts")


def unsettled_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders paid in time or late for which no receipt was booked: the rows to ask the provider about."""
    paid = F.col("status").isin(orders.PAID, orders.PAID_LATE)
    return order_settlement(spark, tables_dir).where(paid & (F.col("receipt_cnt") == 0)).drop("receipt_cnt", "receipt_ts")


# Reference query (DuckDB) over views named after the raw tables.
ORDER_SETTLEMENT_SQL = f"""
WITH s AS (
  SELECT p.order_id, count(DISTINCT r.seq) AS n, min(r.ts) AS t
  FROM order_events p JOIN receipts r ON p.tx_id = r.tx_id AND r.ts BETWEEN p.ts - 3 AND p.ts + 5
  WHERE p.event_type = 'pay' GROUP BY p.order_id)
SELECT o.order_id, o.status, o.create_ts, o.pay_ts, coalesce(s.n, 0) AS receipt_cnt, make_timestamp(s.t * 1000000) AS receipt_ts
FROM ({ORDER_STATUS_SQL}) o LEFT JOIN s ON s.order_id = o.order_id
"""
