"""Streaming jobs over app, ad, login and payment events.

Order-dependent jobs store what arrives, cut by time where a result depends on near events only, and
derive their results from the stored events of the parts that a micro-batch touches. So results are the
same for any micro-batch sizes, file order and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import floor_div, seconds_to_ts
from eventide.operators import fraud, logins, reconcile, windows
from eventide.operators.events import distinct_deliveries
from eventide.plans import ads
from eventide.sources.tables import read_table_stream
from eventide.streaming.clickstream import DAY, HOUR, StreamPaths
from eventide.streaming.part_tables import PART, PartTable
from eventide.streaming.tables import AppendLog, land_events, run_until_caught_up


def app_channel_counts_stream(
    spark: SparkSession,
    tables_dir: str,
    paths: StreamPaths | None = None,
    max_files_per_trigger: int | None = None,
    size_ms: int = 86_400_000,
    slide_ms: int = 5_000,
) -> DataFrame:
    """Marketing counts per channel and behaviour in 1-day windows every 5 s, kept current by a stream.

    The table holds one count for each 5-second pane, cut by day, and a micro-batch rewrites the days
    that it touches. An event lies in 17,280 windows, so windows are made when the table is read.
    """
    if size_ms % slide_ms:
        raise ValueError("the window size must be a multiple of the slide")
    paths = paths or StreamPaths.fresh(spark, "app_channel_counts")
    keys = ["channel", "behavior"]
    table = PartTable(spark, paths.table("panes"), "channel string, behavior string, pane bigint, cnt bigint")
    stream = read_table_stream(spark, tables_dir, "app_events", max_files_per_trigger)
    kept = stream.filter(~F.coalesce(F.col("behavior") == F.lit("uninstall"), F.lit(False)))
    panes = kept.select(*keys, floor_div("ts_ms", slide_ms).alias("pane"), floor_div("ts_ms", 1000 * DAY).alias(PART))

    def publish(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy(PART, *keys, "pane").agg(F.count(F.lit(1)).alias("cnt"))
        table.merge(counted, lambda rows: rows.groupBy(PART, *keys, "pane").agg(F.sum("cnt").alias("cnt")), batch_id)

    run_until_caught_up(panes.writeStream.foreachBatch(publish), paths.checkpoint)
    last = F.col("pane") + F.lit(size_ms // slide_ms)
    counts = windows.count_index_ranges(table.read(), keys, F.col("pane") + 1, last, weight=F.col("cnt"), method="deltas")
    end = F.col("e") * F.lit(slide_ms)
    start = F.timestamp_millis(end - F.lit(size_ms))
    return counts.select(start.alias("window_start"), F.timestamp_millis(end).alias("window_end"), *keys, "cnt")


CLICKS = "seq bigint, user_id bigint, ad_id bigint, day date, province string, t bigint"


def first_clicks(clicks: DataFrame, count: int) -> DataFrame:
    """The first ``count`` clicks per user, ad and day in arrival order, one per ``seq``."""
    return fraud.cap_clicks(clicks.dropDuplicates(["seq"]), count, order=("seq",))


def ad_click_stream(
    spark: SparkSession,
    tables_dir: str,
    paths: StreamPaths | None = None,
    max_files_per_trigger: int | None = None,
    max_clicks: int = ads.CAP,
) -> DataFrame:
    """Click cap in arrival order, and passing clicks per province in sliding windows.

    The job keeps the first ``max_clicks + 1`` clicks per user, ad and day, cut by day. A click that
    arrives late takes its place by ``seq`` and may push out another one, so each micro-batch counts the
    passing clicks of the days that it touches again, in 5-second panes. Returns
    ``window_end, province, cnt`` from these; :func:`ad_click_warnings` reads the warnings.
    """
    paths = paths or StreamPaths.fresh(spark, "ad_click_stream")
    clicks = PartTable(spark, paths.table("clicks"), CLICKS)
    panes = PartTable(spark, paths.table("panes"), "province string, pane bigint, cnt bigint")
    stream = read_table_stream(spark, tables_dir, "ad_clicks", max_files_per_trigger).withColumnRenamed("ts", "t")
    columns = [field.split()[0] for field in CLICKS.split(", ")]
    stream = fraud.with_day(stream).select(*columns, F.unix_date("day").cast("bigint").alias(PART))

    def publish(batch: DataFrame, batch_id: int) -> None:
        keep = lambda rows: first_clicks(rows, max_clicks + 1)
        days = clicks.merge(keep(batch), keep, batch_id)
        passed = first_clicks(clicks.read(days), max_clicks)
        counts = passed.groupBy(PART, "province", floor_div("t", ads.SLIDE).alias("pane")).agg(F.count(F.lit(1)).alias("cnt"))
        panes.replace(counts, days, batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(publish), paths.checkpoint)
    last = F.col("pane") + F.lit(ads.SIZE // ads.SLIDE)
    counts = windows.count_index_ranges(panes.read(), ["province"], F.col("pane") + 1, last, weight=F.col("cnt"), method="deltas")
    return counts.select(seconds_to_ts(F.col("e") * F.lit(ads.SLIDE)).alias("window_end"), "province", "cnt")


def ad_click_warnings(spark: SparkSession, paths: StreamPaths, max_clicks: int = ads.CAP) -> DataFrame:
    """The click past the cap per user, ad and day: ``user_id, ad_id, day, warn_ts, warn_seq``."""
    clicks = PartTable(spark, paths.table("clicks"), CLICKS).read()
    warned = fraud.click_blacklist(clicks, max_clicks, order=("seq",))
    return warned.select("user_id", "ad_id", "day", "warn_ts", "warn_seq")


def _login_events(
    spark: SparkSession, tables_dir: str, paths: StreamPaths | None, max_files_per_trigger: int | None
) -> DataFrame:
    paths = paths or StreamPaths.fresh(spark, "login_events")
    stream = read_table_stream(spark, tables_dir, "login_events", max_files_per_trigger).withColumnRenamed("ts", "t")
    return distinct_deliveries(land_events(stream, paths.table("events"), paths.checkpoint))


def login_fail_pairs_stream(
    spark: SparkSession,
    tables_dir: str,
    paths: StreamPaths | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Failed-login pairs in arrival order: ``user_id, first_fail_ts, last_fail_ts, last_seq``."""
    return logins.login_fail_pairs_arrival_order(_login_events(spark, tables_dir, paths, max_files_per_trigger))


ATTEMPT = "user_id bigint, ip string, event_type string, t bigint, seq bigint"
MATCH = "user_id bigint, first_fail_ts timestamp, last_fail_ts timestamp, first_seq bigint"


def _run_login_fail_sequence(
    spark: SparkSession, tables_dir: str, paths: StreamPaths | None, max_files_per_trigger: int | None
) -> tuple[PartTable, AppendLog]:
    """Keep attempts and matches in parts of an hour.

    A match spans under 5 s, so new attempts can complete or break matches of their own hour and of the
    next one. Only these are judged again, with the attempts of the hour before them.
    """
    paths = paths or StreamPaths.fresh(spark, "login_fail_sequence")
    attempts = PartTable(spark, paths.table("attempts"), ATTEMPT)
    matches = PartTable(spark, paths.table("matches"), MATCH)
    changes = AppendLog(paths.table("changes"), f"batch_id bigint, is_add boolean, {MATCH}")
    stream = read_table_stream(spark, tables_dir, "login_events", max_files_per_trigger).withColumnRenamed("ts", "t")

    def publish(batch: DataFrame, batch_id: int) -> None:
        touched = attempts.merge(batch.withColumn(PART, floor_div("t", HOUR)), distinct_deliveries, batch_id)
        again = {hour + after for hour in touched for after in (0, 1)}
        near = attempts.read(again | {hour - 1 for hour in again}).drop(PART)
        found = logins.login_fail_sequence(near).withColumn(PART, floor_div(F.unix_seconds("last_fail_ts"), HOUR))
        matches.replace(found.where(F.col(PART).isin(list(again))), again, batch_id)
        old, new = matches.read(again, before=batch_id), matches.read(again)
        added = new.exceptAll(old).withColumn("is_add", F.lit(True))
        diff = added.unionByName(old.exceptAll(new).withColumn("is_add", F.lit(False)))
        changes.write(diff.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(publish), paths.checkpoint)
    return matches, changes


def login_fail_sequence_stream(
    spark: SparkSession,
    tables_dir: str,
    paths: StreamPaths | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Three failures in a row within 5 s: the matches that stand after all attempts so far."""
    return _run_login_fail_sequence(spark, tables_dir, paths, max_files_per_trigger)[0].read().drop(PART)


def login_fail_sequence_changes(
    spark: SparkSession,
    tables_dir: str,
    paths: StreamPaths | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each match as its third failure arrives (``is_add``), and each one that a late event breaks, by ``batch_id``."""
    return _run_login_fail_sequence(spark, tables_dir, paths, max_files_per_trigger)[1].read(spark)


def login_fail_bursts_stream(
    spark: SparkSession,
    tables_dir: str,
    paths: StreamPaths | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bursts of failures within 2 s, from all events that have arrived so far."""
    return logins.login_fail_bursts(_login_events(spark, tables_dir, paths, max_files_per_trigger))


PAIRS = "tx_id string, pay_seq bigint, order_id bigint, pay_ts timestamp, receipt_seq bigint, pay_channel string, receipt_ts timestamp"


def tx_interval_join_stream(
    spark: SparkSession,
    tables_dir: str,
    paths: StreamPaths | None = None,
    max_files_per_trigger: int | None = None,
    lower: int = -3,
    upper: int = 5,
) -> DataFrame:
    """Payments joined to receipts over two streams, every matching pair appended exactly once.

    Both sides are kept in the join state with no watermark, so late rows still find their
    partners. Returns the pairs as :func:`eventide.operators.reconcile.interval_pairs` does.
    """
    paths = paths or StreamPaths.fresh(spark, "tx_interval_join")
    out = AppendLog(paths.table("pairs"), PAIRS)
    oe = read_table_stream(spark, tables_dir, "order_events", max_files_per_trigger).withColumnRenamed("ts", "t")
    rc = read_table_stream(spark, tables_dir, "receipts", max_files_per_trigger).withColumnRenamed("ts", "t")
    pays = reconcile.payments(oe.dropDuplicates(["seq"]))
    receipts = reconcile.receipts_of(rc.dropDuplicates(["seq"]))
    pairs = reconcile.interval_pairs(pays, receipts, lower, upper)
    run_until_caught_up(pairs.writeStream.outputMode("append").foreachBatch(out.write), paths.checkpoint)
    return out.read(spark)


# Reference query (DuckDB): clicks numbered per user, ad and UTC+8 day in arrival (seq) order.
AD_CLICK_STREAM_SQL = """
WITH c AS (SELECT DISTINCT * FROM ad_clicks),
n AS (SELECT *, row_number() OVER (
        PARTITION BY user_id, ad_id, DATE '1970-01-01' + CAST((ts + 28800) // 86400 AS INTEGER) ORDER BY seq) AS rn
      FROM c)
SELECT make_timestamp((ts // 5 + k) * 5 * 1000000) AS window_end, province, count(*) AS cnt
FROM n, range(1, 721) w(k) WHERE rn <= 100 GROUP BY ALL
"""
