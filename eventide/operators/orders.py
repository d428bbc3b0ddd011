"""Order payment tracking: create-to-pay matching with a time limit, and a four-way order status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import seconds_to_ts
from eventide.operators.scan import with_time_buckets

CREATE, PAY = "create", "pay"
TIMEOUT_SECONDS = 900
BUCKET_SECONDS = 3600

# Order outcomes, as stable status codes.
PAID, PAID_LATE, PAY_WITHOUT_CREATE, TIMEOUT = "paid", "paid_late", "pay_without_create", "timeout"


def order_events_only(events: DataFrame) -> DataFrame:
    """Keep event types exactly ``create`` or ``pay``; other spellings are not order events."""
    return events.filter(F.col("event_type").isin(CREATE, PAY))


def order_timeout(
    events: DataFrame,
    timeout: int = TIMEOUT_SECONDS,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Match every create with the order's next pay in ``(t, seq)`` order.

    Paid when that pay is less than ``timeout`` seconds after the create, else timed out at
    ``create + timeout``. Only pays inside the limit can decide, so each create looks ahead
    ``timeout - 1`` seconds inside a time bucket with a copied margin.

    Returns ``create_seq, order_id, status, create_ts, result_ts``.
    """
    ev = order_events_only(events)
    b = with_time_buckets(ev, "t", bucket_seconds, after=timeout - 1)
    ahead = Window.partitionBy("order_id", "_bucket").orderBy(F.col("t").desc(), F.col("seq").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_pay = F.last(F.when(F.col("event_type") == F.lit(PAY), F.col("t")), ignorenulls=True).over(ahead)
    creates = (
        b.withColumn("_pay_t", next_pay)
        .filter(F.col("_own") & (F.col("event_type") == F.lit(CREATE)))
    )
    paid = F.col("_pay_t").isNotNull() & (F.col("_pay_t") < F.col("t") + F.lit(timeout))
    return creates.select(
        F.col("seq").alias("create_seq"),
        "order_id",
        F.when(paid, F.lit(PAID)).otherwise(F.lit(TIMEOUT)).alias("status"),
        seconds_to_ts("t").alias("create_ts"),
        seconds_to_ts(F.when(paid, F.col("_pay_t")).otherwise(F.col("t") + F.lit(timeout))).alias("result_ts"),
    )


def order_status(events: DataFrame, timeout: int = TIMEOUT_SECONDS) -> DataFrame:
    """One outcome per order from its first create and first pay.

    ``paid`` when the pay is under ``timeout`` seconds after the create (a pay before the create is
    paid), ``paid_late`` otherwise, ``timeout`` with no pay and ``pay_without_create`` with no create.
    Returns ``order_id, status, create_ts, pay_ts``; one partial aggregate, no ordering needed.
    """
    per_order = order_events_only(events).groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == F.lit(CREATE), F.col("t"))).alias("_c"),
        F.min(F.when(F.col("event_type") == F.lit(PAY), F.col("t"))).alias("_p"),
    )
    c, p = F.col("_c"), F.col("_p")
    status = (
        F.when(c.isNotNull() & p.isNotNull() & (p < c + F.lit(timeout)), F.lit(PAID))
        .when(c.isNotNull() & p.isNotNull(), F.lit(PAID_LATE))
        .when(c.isNotNull(), F.lit(TIMEOUT))
        .otherwise(F.lit(PAY_WITHOUT_CREATE))
    )
    return per_order.select("order_id", status.alias("status"), seconds_to_ts(c).alias("create_ts"), seconds_to_ts(p).alias("pay_ts"))


def write_outputs(tagged: DataFrame, path: str) -> DataFrame:
    """Write every output in one pass, to a folder ``status=...`` each, and return all rows from there.

    A reader of one output, such as the paid orders, opens only its folder.
    """
    tagged.write.partitionBy("status").parquet(path)
    return tagged.sparkSession.read.schema(tagged.schema).parquet(path).select(tagged.columns)
