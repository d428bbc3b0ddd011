"""Payment reconciliation: interval join of payments to receipts, matched and unmatched sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_div, seconds_to_ts

BUCKET_SECONDS = 60
MATCHED, UNMATCHED_PAY, UNMATCHED_RECEIPT = "matched", "unmatched_pay", "unmatched_receipt"


def payments(order_events: DataFrame) -> DataFrame:
    """Pays (event type exactly ``pay``): ``pay_seq, order_id, tx_id, pay_t``."""
    return order_events.filter(F.col("event_type") == F.lit("pay")).select(
        F.col("seq").alias("pay_seq"), "order_id", "tx_id", F.col("t").alias("pay_t")
    )


def receipts_of(receipts: DataFrame) -> DataFrame:
    """Receipts: ``receipt_seq, tx_id, pay_channel, receipt_t``."""
    return receipts.select(F.col("seq").alias("receipt_seq"), "tx_id", "pay_channel", F.col("t").alias("receipt_t"))


def interval_join(
    pays: DataFrame,
    receipts: DataFrame,
    lower: int = -3,
    upper: int = 5,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Every (pay, receipt) with equal ``tx_id`` and ``pay_t + lower <= receipt_t <= pay_t + upper``.

    The join key is ``(tx_id, time bucket)``: each receipt has one bucket and each pay is copied
    to the buckets its interval touches, so a transaction id shared by many rows is still spread
    by time, and each pair is found exactly once. Null ids match nothing.
    """
    r = receipts.filter(F.col("tx_id").isNotNull()).withColumn("_b", floor_div(F.col("receipt_t"), bucket_seconds))
    p = pays.filter(F.col("tx_id").isNotNull()).withColumn(
        "_b",
        F.explode(
            F.sequence(
                floor_div(F.col("pay_t") + F.lit(lower), bucket_seconds),
                floor_div(F.col("pay_t") + F.lit(upper), bucket_seconds),
            )
        ),
    )
    cond = (
        (p["tx_id"] == r["tx_id"])
        & (p["_b"] == r["_b"])
        & (r["receipt_t"] >= p["pay_t"] + F.lit(lower))
        & (r["receipt_t"] <= p["pay_t"] + F.lit(upper))
    )
    return p.join(r, cond, "inner").select(
        p["tx_id"], "pay_seq", "order_id", "pay_t", "receipt_seq", "pay_channel", "receipt_t"
    )


def _flat(pairs: DataFrame, *more: str) -> DataFrame:
    return pairs.select(
        *more,
        "tx_id",
        "pay_seq",
        "order_id",
        seconds_to_ts("pay_t").alias("pay_ts"),
        "receipt_seq",
        "pay_channel",
        seconds_to_ts("receipt_t").alias("receipt_ts"),
    )


def interval_pairs(pays: DataFrame, receipts: DataFrame, lower: int = -3, upper: int = 5) -> DataFrame:
    """:func:`interval_join` with TIMESTAMP columns ``pay_ts`` and ``receipt_ts``."""
    return _flat(interval_join(pays, receipts, lower, upper))


def _matches(pays: DataFrame, receipts: DataFrame, bounds: tuple[int, int] | None, bucket_seconds: int) -> DataFrame:
    """Full outer join of payments with receipts, in which each side is read once.

    The key is ``(tx_id, time bucket)``. A payment near the edge of a bucket is copied to the next one; ``_copy``
    numbers its copies. Rows without an id match nothing and are dealt out by ``seq``.
    """
    if bounds:
        first, last = (floor_div(F.col("pay_t") + F.lit(bound), bucket_seconds) for bound in bounds)
        bucket = floor_div("receipt_t", bucket_seconds)
    else:
        first = last = bucket = F.lit(0).cast("bigint")
    known = F.col("tx_id").isNotNull()
    buckets = F.when(known, F.sequence(first, last)).otherwise(F.array("pay_seq"))
    p = pays.select("*", F.posexplode(buckets).alias("_copy", "_b")).withColumnRenamed("tx_id", "pay_tx_id")
    r = receipts.withColumn("_bucket", F.when(known, bucket).otherwise(F.col("receipt_seq")))
    same = (F.col("pay_tx_id") == F.col("tx_id")) & (F.col("_b") == F.col("_bucket"))
    if bounds:
        same &= (F.col("receipt_t") - F.col("pay_t")).between(*bounds)
    return p.join(r, same, "full").withColumn("tx_id", F.coalesce("pay_tx_id", "tx_id"))


def reconcile(
    pays: DataFrame,
    receipts: DataFrame,
    lower: int | None = -3,
    upper: int | None = 5,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Matched pairs, unmatched pays and unmatched receipts in one tagged result.

    With ``lower`` and ``upper`` of ``None`` the match is on ``tx_id`` alone. Returns ``status,
    tx_id, pay_seq, order_id, pay_ts, receipt_seq, pay_channel, receipt_ts``; the other side's
    columns are null on unmatched rows. ``pay_seq`` and ``receipt_seq`` are never null in the input.
    """
    bounds = None if lower is None or upper is None else (lower, upper)
    rows = _matches(pays, receipts, bounds, bucket_seconds)
    paid, booked = F.col("pay_seq").isNotNull(), F.col("receipt_seq").isNotNull()
    if bounds:
        # A copied payment is unmatched only if none of its copies has a receipt; its first copy then stands for it.
        event = Window.partitionBy(paid, F.coalesce("pay_seq", "receipt_seq"))
        rows = rows.withColumn("_found", F.max(booked).over(event)).where(~paid | booked | (~F.col("_found") & (F.col("_copy") == 0)))
    status = F.when(paid & booked, MATCHED).when(paid, UNMATCHED_PAY).otherwise(UNMATCHED_RECEIPT)
    return _flat(rows.withColumn("status", status), "status")
