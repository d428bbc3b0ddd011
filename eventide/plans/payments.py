"""Payment jobs: interval join of payments to provider receipts and their reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import events, reconcile
from eventide.sources.tables import read_table

LOWER, UPPER = -3, 5


def pays_and_receipts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Payments and receipts, one row per ``seq`` each."""
    pays = events.filter_equals(read_table(spark, tables_dir, "order_events"), "event_type", "pay")
    oe = events.distinct_deliveries(pays.withColumnRenamed("ts", "t"))
    rc = events.distinct_deliveries(read_table(spark, tables_dir, "receipts").withColumnRenamed("ts", "t"))
    return reconcile.payments(oe), reconcile.receipts_of(rc)


def tx_interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment joined to every receipt of its transaction booked 3 s before to 5 s after it."""
    p, r = pays_and_receipts(spark, tables_dir)
    return reconcile.interval_pairs(p, r, LOWER, UPPER)


def tx_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched pairs, unmatched payments and unmatched receipts, tagged by ``status``."""
    p, r = pays_and_receipts(spark, tables_dir)
    return reconcile.reconcile(p, r, LOWER, UPPER)


def tx_reconcile_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciliation on transaction id alone, with no time bounds."""
    p, r = pays_and_receipts(spark, tables_dir)
    return reconcile.reconcile(p, r, None, None)


def unmatched_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with no receipt in their interval: ``pay_seq, order_id, tx_id, pay_ts``."""
    r = tx_reconcile(spark, tables_dir).filter(F.col("status") == reconcile.UNMATCHED_PAY)
    return r.select("pay_seq", "order_id", "tx_id", "pay_ts")


def unmatched_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts with no payment in their interval: ``receipt_seq, tx_id, pay_channel, receipt_ts``."""
    r = tx_reconcile(spark, tables_dir).filter(F.col("status") == reconcile.UNMATCHED_RECEIPT)
    return r.select("receipt_seq", "tx_id", "pay_channel", "receipt_ts")


# Reference queries (DuckDB) over views named after the raw tables.
_P = "(SELECT DISTINCT seq AS pay_seq, order_id, tx_id, ts AS pt FROM order_events WHERE event_type = 'pay')"
_R = "(SELECT DISTINCT seq AS receipt_seq, tx_id, pay_channel, ts AS rt FROM receipts)"

TX_INTERVAL_JOIN_SQL = f"""
SELECT p.tx_id, pay_seq, order_id, make_timestamp(pt * 1000000) AS pay_ts,
       receipt_seq, pay_channel, make_timestamp(rt * 1000000) AS receipt_ts
FROM {_P} p JOIN {_R} r ON p.tx_id = r.tx_id AND r.rt BETWEEN p.pt - 3 AND p.pt + 5
"""

_RECONCILE = """
SELECT 'matched' AS status, tx_id, pay_seq, order_id, pay_ts, receipt_seq, pay_channel, receipt_ts FROM ({pairs})
UNION ALL
SELECT 'unmatched_pay', tx_id, pay_seq, order_id, make_timestamp(pt * 1000000), NULL, NULL, NULL
FROM {p} p WHERE NOT EXISTS (SELECT 1 FROM ({pairs}) m WHERE m.pay_seq = p.pay_seq)
UNION ALL
SELECT 'unmatched_receipt', tx_id, NULL, NULL, NULL, receipt_seq, pay_channel, make_timestamp(rt * 1000000)
FROM {r} r WHERE NOT EXISTS (SELECT 1 FROM ({pairs}) m WHERE m.receipt_seq = r.receipt_seq)
"""

TX_RECONCILE_SQL = _RECONCILE.format(pairs=TX_INTERVAL_JOIN_SQL, p=_P, r=_R)

_KEY_PAIRS = f"""
SELECT p.tx_id, pay_seq, order_id, make_timestamp(pt * 1000000) AS pay_ts,
       receipt_seq, pay_channel, make_timestamp(rt * 1000000) AS receipt_ts
FROM {_P} p JOIN {_R} r ON p.tx_id = r.tx_id
"""

TX_RECONCILE_BY_KEY_SQL = _RECONCILE.format(pairs=_KEY_PAIRS, p=_P, r=_R)

UNMATCHED_PAYMENTS_SQL = f"""
SELECT pay_seq, order_id, tx_id, make_timestamp(pt * 1000000) AS pay_ts FROM {_P} p
WHERE NOT EXISTS (SELECT 1 FROM ({TX_INTERVAL_JOIN_SQL}) m WHERE m.pay_seq = p.pay_seq)
"""

UNMATCHED_RECEIPTS_SQL = f"""
SELECT receipt_seq, tx_id, pay_channel, make_timestamp(rt * 1000000) AS receipt_ts FROM {_R} r
WHERE NOT EXISTS (SELECT 1 FROM ({TX_INTERVAL_JOIN_SQL}) m WHERE m.receipt_seq = r.receipt_seq)
"""
