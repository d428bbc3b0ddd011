"""Ordered scans that stay partitioned when one key holds much of the data.

A running aggregate over a key's rows in order would put all of a key's rows in one window
partition. Here the order is cut into blocks: each block is scanned on its own, block totals are
scanned in turn (recursively, so no level is gathered in one task), and the two are combined.
Neighbour lookups with a bounded time horizon use time buckets with a copied margin instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_div
from eventide.streaming.tables import store

TASK_ROWS = 125_000
_AGGS = ("max", "sum", "last")


def _frame_agg(kind: str, col: Column) -> Column:
    if kind == "max":
        return F.max(col)
    if kind == "sum":
        return F.sum(col)
    return F.last(col, ignorenulls=True)


def _combine(kind: str, local: Column, prior: Column) -> Column:
    if kind == "max":
        return F.greatest(local, prior)
    if kind == "sum":
        return F.coalesce(local, F.lit(0)) + F.coalesce(prior, F.lit(0))
    return F.coalesce(local, prior)


def tasks_for(spark: SparkSession, size: int) -> int:
    """Number of tasks for a shuffle of ``size`` rows: a larger table has more tasks, not tasks with more memory."""
    return max(spark.sparkContext.defaultParallelism, -(-size // TASK_ROWS))


def blocked_scan(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    block: Column,
    out: str,
    kind: str = "max",
    partition: Sequence[str] = (),
    inclusive: bool = True,
    fanout: int = 4096,
    levels: int = 3,
    store_blocks: bool = False,
) -> DataFrame:
    """Running ``max``, ``sum`` or ``last`` non-null of ``value`` over rows in ``order``.

    Rows are scanned per ``partition`` (none means one global order). ``block`` must be
    non-decreasing along ``order`` within a partition (for example ``seq div 2**20`` or a time
    bucket). ``inclusive=False`` leaves the current row out. Block summaries are scanned by the same
    method with blocks of ``fanout`` blocks, ``levels`` deep; only the last, tiny level is scanned
    in one window. The result equals a plain window function over the whole partition.

    Each level reads ``df`` again, or the shuffles in it that Spark can reuse. With ``store_blocks`` the first
    summaries are written once below the checkpoint folder, so ``df`` is computed twice however many levels
    there are. That pays if ``df`` is itself the result of such a scan or of windows.
    """
    if kind not in _AGGS:
        raise ValueError(f"kind must be one of {_AGGS}")
    part = list(partition)
    # Column names carry the level so that nested scans do not collide.
    b, local, bv, prior_c = (f"_blk{levels}", f"_local{levels}", f"_bv{levels}", f"_prior{levels}")
    rows = df.withColumn(b, block)
    frame_end = Window.currentRow if inclusive else -1
    w_local = Window.partitionBy(*part, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    rows = rows.withColumn(local, _frame_agg(kind, F.col(value)).over(w_local))

    # One summary row per block: the block's own aggregate.
    # Every block with rows gets a summary row, even when all its values are null, so that later
    # blocks can always find the blocks before them.
    if kind == "last":
        position = F.when(F.col(value).isNotNull(), F.struct(*[F.col(c) for c in order]))
        summary_val = F.max_by(F.col(value), position).alias(bv)
    else:
        summary_val = (F.max(value) if kind == "max" else F.sum(value)).alias(bv)
    if store_blocks:
        summary = store(df.withColumn(b, block).groupBy(*part, b).agg(summary_val), "blocks")
    else:
        summary = rows.groupBy(*part, b).agg(summary_val)

    # Aggregate of all earlier blocks of the same partition.
    if levels > 1:
        prior = blocked_scan(
            summary,
            bv,
            [b],
            floor_div(F.col(b), fanout),
            prior_c,
            kind=kind,
            partition=part,
            inclusive=False,
            fanout=fanout,
            levels=levels - 1,
        ).select(*part, b, prior_c)
    else:
        w_blocks = Window.partitionBy(*part).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
        if not part:
            w_blocks = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
        prior = summary.select(*part, b, _frame_agg(kind, F.col(bv)).over(w_blocks).alias(prior_c))

    joined = rows.join(prior, on=[*part, b], how="left")
    return joined.withColumn(out, _combine(kind, F.col(local), F.col(prior_c))).drop(b, local, prior_c)


def with_time_buckets(
    df: DataFrame,
    ts: str,
    bucket_seconds: int,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Give each row a time bucket, and copy rows near a bucket edge into the neighbour bucket.

    A row at ``t`` belongs to bucket ``t div bucket_seconds`` (``_own`` true). When it lies within
    ``before`` seconds before the start of the next bucket it is copied into it, and when it lies
    within ``after`` seconds after the start of its bucket it is copied into the previous one
    (``_own`` false). A window over ``(key, _bucket)`` then sees every row within ``before``
    seconds before, or ``after`` seconds after, any of the bucket's own rows, and those rows are
    contiguous in time order, so lags and leads inside that horizon are exact. Partitions stay
    bounded by the bucket length however many rows a key has.
    """
    if before >= bucket_seconds or after >= bucket_seconds:
        raise ValueError("the margins must be shorter than the bucket")
    t = F.col(ts)
    own = floor_div(t, bucket_seconds)
    start = own * F.lit(bucket_seconds)
    buckets = F.array(own)
    if before > 0:
        buckets = F.when(t >= start + F.lit(bucket_seconds - before), F.array_append(buckets, own + 1)).otherwise(buckets)
    if after > 0:
        buckets = F.when(t < start + F.lit(after), F.array_append(buckets, own - 1)).otherwise(buckets)
    return (
        df.withColumn("_own_bucket", own)
        .withColumn("_bucket", F.explode(buckets))
        .withColumn("_own", F.col("_bucket") == F.col("_own_bucket"))
        .drop("_own_bucket")
    )


def previous_in_order(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    fields: Sequence[str],
    block_size: int = 1 << 20,
    prefix: str = "prev_",
) -> DataFrame:
    """For each row, ``fields`` of the previous row of the same key in ``order`` (a unique bigint).

    The previous row may be arbitrarily far back. Rows are lagged inside blocks of ``block_size``
    order values; the first row of a block takes the last row of the nearest earlier block that
    holds the key, found by a scan over the per-block summaries.
    """
    k = list(key)
    blk = "_pblk"
    rows = df.withColumn(blk, floor_div(F.col(order), block_size))
    w = Window.partitionBy(*k, blk).orderBy(order)
    packed = F.struct(*[F.col(f).alias(f) for f in fields])
    rows = rows.withColumn("_lag", F.lag(packed).over(w))
    last = rows.groupBy(*k, blk).agg(F.max_by(packed, F.col(order)).alias("_last"))
    earlier = blocked_scan(
        last,
        "_last",
        [blk],
        floor_div(F.col(blk), 4096),
        "_before",
        kind="last",
        partition=k,
        inclusive=False,
        levels=2,
    ).select(*k, blk, "_before")
    out = rows.join(earlier, on=[*k, blk], how="left").withColumn("_p", F.coalesce("_lag", "_before"))
    for f in fields:
        out = out.withColumn(prefix + f, F.col("_p")[f])
    return out.drop(blk, "_lag", "_before", "_p")
