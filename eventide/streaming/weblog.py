"""The hot-pages ranking over a stream of access-log lines, revised as late lines arrive.

Whether a window still takes a line depends on the lines before it in the log, by ``seq``, and files may
arrive in any order. So the lines are stored in blocks of consecutive ``seq``, and each block knows its
largest time. When lines are added to a block, the running maximum tells which later blocks see another
one than before, and only these are judged again. A block's accepted lines are counted by window in parts
of an hour, so a changed block touches the rankings of its own hours and no others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_div, seconds_to_ts
from eventide.operators import events, lateness, windows
from eventide.plans.weblog import DELAY, LATENESS, SIZE, SLIDE, TOP_PAGES, rank_pages
from eventide.sources.access_log import parse_access_log
from eventide.sources.tables import read_table_stream
from eventide.streaming.clickstream import StreamPaths
from eventide.streaming.part_tables import PART, PartTable, part_numbers
from eventide.streaming.tables import AppendLog, run_until_caught_up

WINDOWS_PER_PART = 3600 // SLIDE
REQUEST = "seq bigint, ip string, user_id string, t bigint, method string, url string"
RANKS = "window_end timestamp, rank int, url string, cnt bigint"


@dataclass(frozen=True)
class HotPagesTables:
    """What the job keeps. ``requests`` and ``late`` are cut by block, ``counts`` and ``ranks`` by hour."""

    requests: PartTable
    blocks: PartTable
    counts: PartTable
    ranks: PartTable
    late: PartTable
    revisions: AppendLog
    rejects: AppendLog

    @staticmethod
    def at(spark: SparkSession, paths: StreamPaths) -> HotPagesTables:
        table = lambda name, schema: PartTable(spark, paths.table(name), schema)
        return HotPagesTables(
            requests=table("requests", REQUEST),
            blocks=table("blocks", "block bigint, most bigint, hours array<bigint>"),
            counts=table("counts", "block bigint, url string, lo bigint, hi bigint, n bigint"),
            ranks=table("ranks", RANKS),
            late=table("late", REQUEST),
            revisions=AppendLog(paths.table("revisions"), f"batch_id bigint, is_add boolean, {RANKS}"),
            rejects=AppendLog(paths.table("rejects"), "seq bigint, value string"),
        )


def _with_earlier_most(blocks: DataFrame, out: str) -> DataFrame:
    """Largest time of all earlier blocks. There is one row for a million log lines."""
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.withColumn(out, F.max("most").over(earlier))


def _judge(requests: DataFrame, earlier: DataFrame) -> DataFrame:
    """GET requests with the range of windows that take them; it is empty if the request is late."""
    before = Window.partitionBy(PART).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    marked = requests.withColumn("_inside", F.max("t").over(before)).join(earlier, PART)
    marked = events.filter_equals(marked.withColumn("hwm", F.greatest("_inside", "earlier")), "method", "GET")
    lo, hi = lateness.accepted_window_range("t", "hwm", SIZE, SLIDE, DELAY, LATENESS)
    return marked.withColumns({"lo": lo, "hi": hi}).drop("_inside", "earlier", "hwm")


def _count_by_hour(accepted: DataFrame) -> DataFrame:
    """Count requests with the same range of windows, cut where an hour of windows ends."""
    hours = F.sequence(floor_div("lo", WINDOWS_PER_PART), floor_div("hi", WINDOWS_PER_PART))
    cut = accepted.withColumnRenamed(PART, "block").withColumn(PART, F.explode(hours))
    first = F.col(PART) * WINDOWS_PER_PART
    lo, hi = F.greatest("lo", first), F.least("hi", first + (WINDOWS_PER_PART - 1))
    return cut.groupBy(PART, "block", "url", lo.alias("lo"), hi.alias("hi")).agg(F.count(F.lit(1)).alias("n"))


def _rank_by_hour(counts: DataFrame, n: int) -> DataFrame:
    per_window = windows.count_index_ranges(counts, [PART, "url"], F.col("lo"), F.col("hi"), weight=F.col("n"), method="deltas")
    ranked = rank_pages(per_window.select(seconds_to_ts(F.col("e") * SLIDE).alias("window_end"), "url", "cnt"), n)
    return ranked.withColumn(PART, floor_div(floor_div(F.unix_seconds("window_end"), SLIDE), WINDOWS_PER_PART))


def run_hot_pages(
    spark: SparkSession,
    tables_dir: str,
    paths: StreamPaths | None = None,
    max_files_per_trigger: int | None = None,
    n: int = TOP_PAGES,
    block_size: int = 1 << 20,
) -> HotPagesTables:
    """Read all log lines that have arrived, and bring every table of the job up to date.

    After each micro-batch the rankings are those of the batch job over the lines read so far.
    """
    paths = paths or StreamPaths.fresh(spark, "hot_pages")
    tables = HotPagesTables.at(spark, paths)

    def publish(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_access_log(batch)
        tables.rejects.write(parsed.rejects, batch_id)
        fresh = parsed.rows.withColumns({"t": F.unix_seconds("ts"), PART: floor_div("seq", block_size)}).drop("ts")
        touched = part_numbers(fresh)
        stored = tables.requests.read(touched, before=batch_id).unionByName(fresh)
        tables.requests.replace(events.distinct_deliveries(stored), touched, batch_id)

        old = tables.blocks.read(before=batch_id).drop(PART)
        most = tables.requests.read(touched).groupBy(F.col(PART).alias("block")).agg(F.max("t").alias("most"))
        new = old.select("block", "most").join(most, "block", "left_anti").unionByName(most)
        seen = _with_earlier_most(old, "before").select("block", "before", "hours")
        seen = _with_earlier_most(new, "earlier").join(seen, "block", "left").persist()
        changed = seen.where(F.col("block").isin(touched) | ~F.col("before").eqNullSafe(F.col("earlier"))).persist()
        again = part_numbers(changed, "block")

        judged = _judge(tables.requests.read(again), changed.select(F.col("block").alias(PART), "earlier")).persist()
        late = F.col("lo") > F.col("hi")
        tables.late.replace(judged.where(late).drop("lo", "hi"), again, batch_id)
        counts = _count_by_hour(judged.where(~late)).persist()
        hours = {*part_numbers(counts), *part_numbers(changed.select(F.explode("hours").alias("hour")), "hour")}
        kept = tables.counts.read(hours, before=batch_id).where(~F.col("block").isin(again))
        tables.counts.replace(kept.unionByName(counts), hours, batch_id)
        of_block = counts.groupBy("block").agg(F.collect_set(PART).alias("now"))
        blocks = seen.join(of_block, "block", "left").select(
            "block", "most", F.when(F.col("block").isin(again), F.col("now")).otherwise(F.col("hours")).alias("hours"), F.lit(0).cast("bigint").alias(PART)
        )
        tables.blocks.replace(blocks, [0], batch_id)

        tables.ranks.replace(_rank_by_hour(tables.counts.read(hours), n), hours, batch_id)
        was, now = tables.ranks.read(hours, before=batch_id), tables.ranks.read(hours)
        revised = now.exceptAll(was).withColumn("is_add", F.lit(True))
        revised = revised.unionByName(was.exceptAll(now).withColumn("is_add", F.lit(False)))
        tables.revisions.write(revised.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)
        for kept_rows in (counts, judged, changed, seen):
            kept_rows.unpersist()

    lines = read_table_stream(spark, tables_dir, "access_log", max_files_per_trigger)
    run_until_caught_up(lines.writeStream.foreachBatch(publish), paths.checkpoint)
    return tables


def hot_pages_stream(
    spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The current top-3 URLs of each window after the log has been read as a stream: ``window_end, rank, url, cnt``."""
    return run_hot_pages(spark, tables_dir, paths, max_files_per_trigger).ranks.read().drop(PART)


def hot_pages_revisions(
    spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Every change to the rankings, in the order of ``batch_id``: rows added (``is_add``) and rows withdrawn."""
    return run_hot_pages(spark, tables_dir, paths, max_files_per_trigger).revisions.read(spark)
