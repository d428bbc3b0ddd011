"""Streaming payment jobs: order outcomes, and reconciliation of payments with receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import orders, reconcile
from eventide.operators.events import distinct_deliveries
from eventide.plans.payments import LOWER, UPPER
from eventide.sources.tables import read_table_stream
from eventide.streaming.clickstream import StreamPaths
from eventide.streaming.tables import AppendLog, land_events, new_job_dir, run_until_caught_up


def tx_reconcile_stream(
    spark: SparkSession,
    tables_dir: str,
    paths: StreamPaths | None = None,
    max_files_per_trigger: int | None = None,
    lower: int = LOWER,
    upper: int = UPPER,
) -> DataFrame:
    """Reconcile all payments and receipts that have arrived so far.

    Every row is stored, however late. One without a partner is unmatched until its partner comes.
    Returns the same columns and statuses as :func:`eventide.operators.reconcile.reconcile`.
    """
    paths = paths or StreamPaths.fresh(spark, "tx_reconcile")
    landed = {}
    for table in ("order_events", "receipts"):
        stream = read_table_stream(spark, tables_dir, table, max_files_per_trigger).withColumnRenamed("ts", "t")
        rows = land_events(stream, paths.table(table), f"{paths.checkpoint}/{table}")
        landed[table] = distinct_deliveries(rows)
    pays, receipts = reconcile.payments(landed["order_events"]), reconcile.receipts_of(landed["receipts"])
    return reconcile.reconcile(pays, receipts, lower, upper)


def order_status_stream(
    spark: SparkSession,
    tables_dir: str,
    paths: StreamPaths | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Four-way outcome of each order, revised when its counterpart arrives late.

    Each micro-batch stores the first create and the first pay per order. Minima merge in any
    order and ignore copies, so the job keeps no state and no event is too late.
    """
    paths = paths or StreamPaths.fresh(spark, "order_status")
    log = AppendLog(paths.table("first_events"), "order_id bigint, event_type string, t bigint")
    stream = read_table_stream(spark, tables_dir, "order_events", max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.groupBy("order_id", "event_type").agg(F.min("ts").alias("t")), batch_id)

    run_until_caught_up(orders.order_events_only(stream).writeStream.foreachBatch(store), paths.checkpoint)
    return orders.write_outputs(orders.order_status(log.read(spark)), new_job_dir(spark, "order-status"))


def order_timeout_stream(
    spark: SparkSession,
    tables_dir: str,
    paths: StreamPaths | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Creates matched to their next pay: paid at once, and timed out when event time passes the limit.

    A create without a pay is left out while the latest event is less than the limit after it.
    """
    paths = paths or StreamPaths.fresh(spark, "order_timeout")
    stream = read_table_stream(spark, tables_dir, "order_events", max_files_per_trigger).withColumnRenamed("ts", "t")
    stored = land_events(stream, paths.table("events"), paths.checkpoint)
    latest = stored.agg(F.timestamp_seconds(F.max("t"))).first()[0]
    found = orders.order_timeout(distinct_deliveries(stored))
    return found.where((F.col("status") == orders.PAID) | (F.col("result_ts") <= F.lit(latest)))
