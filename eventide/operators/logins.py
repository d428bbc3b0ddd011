"""Failed-login detection: back-to-back pairs, three-in-a-row sequences and timed bursts.

Each user's events are ordered by ``(t, seq)``. Neighbour lookups with a time horizon run in time
buckets with a copied margin (see :func:`eventide.operators.scan.with_time_buckets`), so an account
under attack is spread over many window partitions instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_div, seconds_to_ts
from eventide.operators.scan import blocked_scan, previous_in_order, with_time_buckets

FAIL = "fail"
BUCKET_SECONDS = 600


def _is_fail(col: str = "event_type"):
    return F.coalesce(F.col(col) == F.lit(FAIL), F.lit(False))


def login_fail_pairs(
    logins: DataFrame,
    max_gap: int = 2,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """A failure directly after another failure of the user less than ``max_gap`` seconds earlier.

    Returns ``user_id, first_fail_ts, last_fail_ts, last_seq``. Pairs overlap.
    """
    b = with_time_buckets(logins, "t", bucket_seconds, before=max_gap)
    w = Window.partitionBy("user_id", "_bucket").orderBy("t", "seq")
    prev_fail = F.lag(_is_fail()).over(w)
    prev_t = F.lag("t").over(w)
    hit = b.withColumn("_pf", prev_fail).withColumn("_pt", prev_t).filter(
        F.col("_own") & _is_fail() & F.col("_pf") & (F.col("t") < F.col("_pt") + F.lit(max_gap))
    )
    return hit.select(
        "user_id",
        seconds_to_ts("_pt").alias("first_fail_ts"),
        seconds_to_ts("t").alias("last_fail_ts"),
        F.col("seq").alias("last_seq"),
    )


def login_fail_pairs_arrival_order(logins: DataFrame, max_gap: int = 2, block_size: int = 1 << 20) -> DataFrame:
    """Pairs judged in arrival (``seq``) order: the previous arrival of the user may be any age.

    Only an upper bound applies: ``t < previous t + max_gap``, so an older failure that arrives
    later still warns. Returns ``user_id, first_fail_ts, last_fail_ts, last_seq``.
    """
    src = logins.withColumn("_f", _is_fail())
    prev = previous_in_order(src, ["user_id"], "seq", ["_f", "t"], block_size=block_size)
    hit = prev.filter(F.col("_f") & F.col("prev__f") & (F.col("t") < F.col("prev_t") + F.lit(max_gap)))
    return hit.select(
        "user_id",
        seconds_to_ts("prev_t").alias("first_fail_ts"),
        seconds_to_ts("t").alias("last_fail_ts"),
        F.col("seq").alias("last_seq"),
    )


def login_fail_sequence(
    logins: DataFrame,
    length: int = 3,
    within: int = 5,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """``length`` consecutive failures of a user, last minus first under ``within`` seconds.

    Returns ``user_id, first_fail_ts, last_fail_ts, first_seq``; matches overlap.
    """
    b = with_time_buckets(logins, "t", bucket_seconds, before=within)
    w = Window.partitionBy("user_id", "_bucket").orderBy("t", "seq")
    b = b.withColumn("_f", _is_fail())
    all_fail = F.col("_f")
    for i in range(1, length):
        all_fail = all_fail & F.coalesce(F.lag("_f", i).over(w), F.lit(False))
    first_t = F.lag("t", length - 1).over(w)
    first_seq = F.lag("seq", length - 1).over(w)
    hit = (
        b.withColumn("_all", all_fail)
        .withColumn("_t0", first_t)
        .withColumn("_s0", first_seq)
        .filter(F.col("_own") & F.col("_all") & (F.col("t") - F.col("_t0") < F.lit(within)))
    )
    return hit.select(
        "user_id",
        seconds_to_ts("_t0").alias("first_fail_ts"),
        seconds_to_ts("t").alias("last_fail_ts"),
        F.col("_s0").alias("first_seq"),
    )


def login_fail_bursts(
    logins: DataFrame,
    min_fails: int = 2,
    within: int = 2,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Bursts of at least ``min_fails`` failures within ``within`` seconds of the first one.

    A failure at ``f`` not in an earlier burst opens a burst over ``[f, f + within]``; a
    non-failure inside it cancels the burst. Failures are cut into segments at non-failures and
    at gaps over ``within`` (neither can lie inside a burst). Failures are counted per second, and the
    burst of each second is found block by block (see :func:`_burst_ages`). Only a segment's last burst
    can be cancelled, by the event after it.

    Returns ``user_id, first_fail_ts, last_fail_ts, fail_count``.
    """
    b = with_time_buckets(logins, "t", bucket_seconds, before=within, after=within)
    w = Window.partitionBy("user_id", "_bucket").orderBy("t", "seq")
    b = b.withColumn("_f", _is_fail())
    marked = (
        b.withColumn("_pf", F.lag("_f").over(w))
        .withColumn("_pt", F.lag("t").over(w))
        .withColumn("_nf", F.lead("_f").over(w))
        .withColumn("_nt", F.lead("t").over(w))
        .filter(F.col("_own") & F.col("_f"))
    )
    # A failure starts a segment unless the event right before it is a failure within the horizon.
    starts = ~F.coalesce(F.col("_pf") & (F.col("t") - F.col("_pt") <= F.lit(within)), F.lit(False))
    marked = marked.withColumn("_start", F.when(starts, F.col("seq")))
    seg = blocked_scan(
        marked,
        "_start",
        ["t", "seq"],
        floor_div(F.col("t"), bucket_seconds),
        "_seg",
        kind="last",
        partition=["user_id"],
        store_blocks=True,
    )
    # The event after a failure cancels its burst when it is a non-failure within the horizon.
    cancel_at = F.when(F.col("_nf") == F.lit(False), F.col("_nt"))
    gap = F.when(F.max(F.col("_start").isNotNull()), F.lit(within + 1)).otherwise(F.col("t") - F.min("_pt"))
    seconds = seg.groupBy("user_id", "_seg", "t").agg(
        F.count(F.lit(1)).alias("n"), gap.cast("int").alias("gap"), F.max(cancel_at).alias("cancel")
    )
    aged = _burst_ages(seconds, within, bucket_seconds)
    bursts = aged.groupBy("user_id", "_seg", (F.col("t") - F.col("age")).alias("first")).agg(
        F.max("t").alias("last"), F.sum("n").alias("n"), F.max("cancel").alias("cancel")
    )
    cancelled = F.coalesce(F.col("cancel") <= F.col("first") + F.lit(within), F.lit(False))
    return bursts.filter((F.col("n") >= F.lit(min_fails)) & ~cancelled).select(
        "user_id",
        seconds_to_ts("first").alias("first_fail_ts"),
        seconds_to_ts("last").alias("last_fail_ts"),
        F.col("n").alias("fail_count"),
    )


def _burst_ages(seconds: DataFrame, within: int, block_seconds: int) -> DataFrame:
    """Add ``age``: how many seconds ago the burst that holds a failure was opened.

    The age follows from that of the failure before it and the ``gap`` between them, so the failures of
    a block of time turn each possible age at its start into one at its end. These maps are chained over
    blocks, and over blocks of blocks, before the ages inside a block are worked out. No array is longer
    than a block, or than a run of failures has blocks of ``block_seconds ** 2`` seconds.
    """
    key = ["user_id", "_seg"]
    following = lambda age, gap: F.when(age + gap <= F.lit(within), age + gap).otherwise(F.lit(0))
    ages = F.sequence(F.lit(0), F.lit(within))
    after_all = lambda steps, step: F.transform(ages, lambda age: F.aggregate(steps, age, step))

    def through(maps: str):
        return after_all(F.col(maps), lambda age, block: F.get(block["ends"], age))

    def before_each(steps: str, entry: Column, step) -> Column:
        """The age before and after each step, from the age at the start."""
        begin = F.array(entry)
        return F.aggregate(steps, begin, lambda held, s: F.array_append(held, step(F.element_at(held, -1), s)))

    inside = seconds.groupBy(*key, floor_div("t", block_seconds).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("t", "gap", "n", "cancel"))).alias("steps")
    )
    blocks = inside.select(*key, "block", after_all(F.col("steps"), lambda age, s: following(age, s["gap"])).alias("ends"))
    wide = blocks.groupBy(*key, floor_div("block", block_seconds).alias("wide")).agg(
        F.array_sort(F.collect_list(F.struct("block", "ends"))).alias("maps")
    )
    wider = wide.select(*key, F.struct("wide", through("maps").alias("ends")).alias("map")).groupBy(*key)
    wider = wider.agg(F.array_sort(F.collect_list("map")).alias("maps"))
    go = lambda age, block: F.get(block["ends"], age)
    entry = wider.select(*key, F.explode(F.arrays_zip(F.col("maps.wide").alias("wide"), before_each("maps", F.lit(0), go).alias("age"))).alias("e"))
    entry = entry.where("e.wide is not null").select(*key, "e.wide", F.col("e.age").alias("entry"))
    entry = wide.join(entry, [*key, "wide"])
    entry = entry.select(*key, F.explode(F.arrays_zip(F.col("maps.block").alias("block"), before_each("maps", F.col("entry"), go).alias("age"))).alias("e"))
    entry = entry.where("e.block is not null").select(*key, "e.block", F.col("e.age").alias("entry"))
    held = before_each("steps", F.col("entry"), lambda age, s: following(age, s["gap"]))
    aged = inside.join(entry, [*key, "block"]).withColumn("ages", F.slice(held, 2, F.size("steps")))
    return aged.select(*key, F.explode(F.arrays_zip("steps", "ages")).alias("s")).select(*key, "s.steps.*", F.col("s.ages").alias("age"))
