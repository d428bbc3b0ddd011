"""Streaming clickstream jobs: hourly views and visitors, per-item window counts and hot items.

Each job reads ``user_behavior`` as a stream and keeps a result table current, which is cut by time (see
:mod:`eventide.streaming.part_tables`). No watermark is set: late rows always count, as in the batch jobs.

Hourly aggregates run in Spark's state store with update output, so every micro-batch emits the new totals
of the keys it touched. The de-duplication state grows with the number of distinct ``seq``. Item counts and
rankings would need state for every item in every window. They keep the views by hour instead, and a
micro-batch counts the hours that it touches again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import floor_div, seconds_to_ts
from eventide.operators import ranking, visitors
from eventide.operators.scan import tasks_for
from eventide.plans.clickstream import item_counts, leading_item_counts
from eventide.sources.console import print_streams
from eventide.sources.tables import read_table, read_table_stream
from eventide.streaming.part_tables import PART, PartLog, PartTable
from eventide.streaming.tables import AppendLog, new_job_dir, run_until_caught_up

DAY, HOUR = 86400, 3600


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and result tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @staticmethod
    def fresh(spark: SparkSession, job: str) -> StreamPaths:
        return StreamPaths(new_job_dir(spark, job))


def stream_views(stream: DataFrame) -> DataFrame:
    """Page views (behaviour exactly ``pv``) of a ``user_behavior`` stream, one per ``seq``."""
    views = stream.filter(F.col("behavior") == F.lit("pv"))
    return views.select("seq", "user_id", "item_id", F.col("ts").alias("t")).dropDuplicates(["seq"])


def _part_of_window(seconds: int) -> Column:
    return floor_div(F.unix_seconds("window_end"), seconds)


def _keep_current(totals: DataFrame, table: PartTable, keys: list[str], checkpoint: str, seconds: int) -> DataFrame:
    """Upsert the new totals of each micro-batch into a table cut by ``seconds``, and return the table."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.withColumn(PART, _part_of_window(seconds)), keys, batch_id)

    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    return table.read().drop(PART)


def hourly_page_views_stream(
    spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Hourly page views kept current by a stream: ``window_end, cnt``."""
    paths = paths or StreamPaths.fresh(spark, "hourly_page_views")
    table = PartTable(spark, paths.table("result"), "window_end timestamp, cnt bigint")
    views = stream_views(read_table_stream(spark, tables_dir, "user_behavior", max_files_per_trigger))
    counts = views.groupBy(visitors.hour_end("t").alias("window_end")).agg(F.count(F.lit(1)).alias("cnt"))
    return _keep_current(counts, table, ["window_end"], paths.checkpoint, DAY)


def hourly_unique_visitors_stream(
    spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Exact hourly distinct viewers kept current by a stream: ``window_end, uv``.

    A (hour, user) pair is kept once in the state store, so a user seen again in a later
    micro-batch is not counted twice.
    """
    paths = paths or StreamPaths.fresh(spark, "hourly_unique_visitors")
    table = PartTable(spark, paths.table("result"), "window_end timestamp, uv bigint")
    stream = read_table_stream(spark, tables_dir, "user_behavior", max_files_per_trigger)
    pairs = (
        stream.filter(F.col("behavior") == F.lit("pv"))
        .select(visitors.hour_end("ts").alias("window_end"), "user_id")
        .dropDuplicates(["window_end", "user_id"])
    )
    counts = pairs.groupBy("window_end").agg(F.count(F.lit(1)).alias("uv"))
    return _keep_current(counts, table, ["window_end"], paths.checkpoint, DAY)


VIEWS = "seq bigint, item_id bigint, t bigint"
ITEM_COUNTS = "window_end timestamp, item_id bigint, cnt bigint"
RANKS = "window_end timestamp, rank int, item_id bigint, cnt bigint"


def _stored_views(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    stream = read_table_stream(spark, tables_dir, "user_behavior", max_files_per_trigger)
    return stream.filter(F.col("behavior") == F.lit("pv")).select("seq", "item_id", F.col("ts").alias("t"))


def _recount(
    views: PartLog, batch: DataFrame, batch_id: int, count: Callable[[DataFrame], DataFrame] = item_counts
) -> tuple[list[int], DataFrame]:
    """Store a micro-batch's views by hour, and ``count`` the items of all windows that end in the hours it touches.

    A view counts in windows that end in its own hour or the next. So windows need the views of two hours.
    """
    views.write(batch.withColumn(PART, floor_div("t", HOUR)), batch_id)
    hours = views.parts(batch_id)
    ends = sorted({end for hour in hours for end in (hour, hour + 1)})
    needed = views.read({hour for end in ends for hour in (end - 1, end)}, upto=batch_id)
    tasks = tasks_for(views.spark, needed.count())
    dealt = needed.repartition(tasks, "seq").dropDuplicates(["seq"]).repartition(tasks, "item_id")
    counts = count(dealt.select("item_id", "t")).withColumn(PART, _part_of_window(HOUR))
    return ends, counts.where(F.col(PART).isin(ends))


def item_view_counts_upsert(
    spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-item sliding-window view counts upserted by ``(window_end, item_id)``, in parts of an hour."""
    paths = paths or StreamPaths.fresh(spark, "item_view_counts")
    table = PartTable(spark, paths.table("counts"), ITEM_COUNTS)
    views = PartLog(spark, paths.table("views"), VIEWS)

    def publish(batch: DataFrame, batch_id: int) -> None:
        hours, counts = _recount(views, batch, batch_id)
        table.upsert(counts, ["window_end", "item_id"], batch_id, hours)

    stream = _stored_views(spark, tables_dir, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(publish), paths.checkpoint)
    return table.read().drop(PART)


CHANGES = "batch_id bigint, is_add boolean, window_end timestamp, rank int, item_id bigint, cnt bigint"


def _run_hot_items(
    spark: SparkSession,
    tables_dir: str,
    paths: StreamPaths,
    max_files_per_trigger: int | None,
    n: int,
    changes: AppendLog | None = None,
) -> PartTable:
    """Keep views and rankings in parts of an hour; a micro-batch ranks the hours that it touches again."""
    views = PartLog(spark, paths.table("views"), VIEWS)
    ranks = PartTable(spark, paths.table("rankings"), RANKS)

    def publish(batch: DataFrame, batch_id: int) -> None:
        hours, counts = _recount(views, batch, batch_id, lambda rows: leading_item_counts(rows, n))
        ranks.replace(ranking.top_n_by_count(counts, "window_end", "item_id", n), hours, batch_id)
        if changes:
            old, new = ranks.read(hours, before=batch_id), ranks.read(hours)
            added = new.exceptAll(old).withColumn("is_add", F.lit(True))
            diff = added.unionByName(old.exceptAll(new).withColumn("is_add", F.lit(False)))
            changes.write(diff.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)

    stream = _stored_views(spark, tables_dir, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(publish), paths.checkpoint)
    return ranks


def ranking_changelog(
    spark: SparkSession,
    tables_dir: str,
    paths: StreamPaths | None = None,
    max_files_per_trigger: int | None = None,
    n: int = 5,
) -> DataFrame:
    """Additions and retractions of ranking rows as the streamed top-``n`` ranking changes.

    Each micro-batch compares the new rankings of the hours it touched with their previous
    rankings: rows only in the new one are added (``is_add`` true), rows only in the old one are
    retracted. Applying the changes in ``batch_id`` order rebuilds the current ranking. Returns
    ``batch_id, is_add, item_id, window_end, cnt, row_num``.
    """
    paths = paths or StreamPaths.fresh(spark, "ranking_changelog")
    changes = AppendLog(paths.table("changelog"), CHANGES)
    _run_hot_items(spark, tables_dir, paths, max_files_per_trigger, n, changes)
    return changes.read(spark).select("batch_id", "is_add", "item_id", "window_end", "cnt", F.col("rank").alias("row_num"))


def hot_items_stream(
    spark: SparkSession,
    tables_dir: str,
    paths: StreamPaths | None = None,
    max_files_per_trigger: int | None = None,
    n: int = 5,
) -> DataFrame:
    """Top ``n`` items per sliding window from the clickstream read as a stream.

    Late rows revise their windows, so the final table equals the batch ranking.
    """
    paths = paths or StreamPaths.fresh(spark, "hot_items")
    ranks = _run_hot_items(spark, tables_dir, paths, max_files_per_trigger, n)
    return ranks.read().select("window_end", "rank", "item_id", "cnt")


def hourly_unique_visitors_bloom(
    spark: SparkSession,
    tables_dir: str,
    paths: StreamPaths | None = None,
    max_files_per_trigger: int | None = None,
    seed: int = 61,
    bits: int = 29,
) -> DataFrame:
    """Hashed hourly visitor counts from one-hash bitmaps, upserted per window end.

    Each micro-batch ORs its views' bits into the stored bitmaps of the hours it touches (kept as
    32,768-bit chunks) and upserts the hours' set-bit counts. OR is idempotent, so a replay changes
    nothing. Returns ``window_end, uv``.
    """
    paths = paths or StreamPaths.fresh(spark, "hourly_unique_visitors_bloom")
    bitmaps = PartTable(spark, paths.table("bitmaps"), "window_end timestamp, chunk bigint, bitmap binary")
    result = PartTable(spark, paths.table("result"), "window_end timestamp, uv bigint")
    stream = read_table_stream(spark, tables_dir, "user_behavior", max_files_per_trigger)
    views = stream.filter(F.col("behavior") == F.lit("pv")).select("user_id", F.col("ts").alias("t"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        fresh = visitors.hourly_bitmaps(batch, seed=seed, bits=bits).withColumn(PART, _part_of_window(HOUR))
        hours = bitmaps.merge(
            fresh, lambda rows: rows.groupBy(PART, "window_end", "chunk").agg(F.bitmap_or_agg("bitmap").alias("bitmap")), batch_id
        )
        counts = visitors.bitmap_counts(bitmaps.read(hours))
        result.upsert(counts.withColumn(PART, _part_of_window(DAY)), ["window_end"], batch_id)

    run_until_caught_up(views.writeStream.foreachBatch(publish), paths.checkpoint)
    return result.read().drop(PART)


def console_report(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, rows: int = 20) -> DataFrame:
    """Watch the clickstream: print its page views and its purchases as they arrive, as two labelled streams.

    Each micro-batch prints its first ``rows`` rows. Returns how many events each output has: ``label, events``.
    """
    kinds = {"views": "pv", "purchases": "buy"}
    stream = read_table_stream(spark, tables_dir, "user_behavior", max_files_per_trigger)
    chosen = {
        label: stream.where(F.col("behavior") == kind).select("seq", "user_id", "item_id", seconds_to_ts("ts").alias("ts"))
        for label, kind in kinds.items()
    }
    print_streams(chosen, rows=rows)
    label = F.create_map(*(F.lit(x) for label, kind in kinds.items() for x in (kind, label)))[F.col("behavior")]
    events = read_table(spark, tables_dir, "user_behavior").where(F.col("behavior").isin(*kinds.values()))
    return events.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("events"))
