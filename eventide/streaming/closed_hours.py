"""Hourly page views that are written once, when the hour closes, for systems that can't take corrections.

An hour closes when the latest event read so far lies a given wait past its end. Views that come later are
set aside. The job keeps only the latest event time and the list of open hours between micro-batches; its
tables are cut by hour, so a micro-batch reads the hours that it closes or is late for, and no others.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import floor_div, seconds_to_ts
from eventide.sources.tables import read_table_stream
from eventide.streaming.clickstream import HOUR, StreamPaths
from eventide.streaming.part_tables import PART, PartLog, part_numbers
from eventide.streaming.tables import run_until_caught_up

VIEW = "seq bigint, user_id bigint, item_id bigint, t bigint"


class ClosedHours:
    """Tables of the job: views counted in time, the count of each closed hour, and late views."""

    def __init__(self, spark: SparkSession, paths: StreamPaths, wait_seconds: int = 0):
        self.spark, self.wait = spark, wait_seconds
        self.in_time = PartLog(spark, paths.table("in_time"), VIEW)
        self.counts = PartLog(spark, paths.table("counts"), "hour bigint, cnt bigint")
        self.late = PartLog(spark, paths.table("late"), VIEW)
        self.progress = PartLog(spark, paths.table("progress"), "latest bigint, open array<bigint>")

    def _state(self, batch_id: int) -> tuple[int | None, set[int]]:
        """The latest event time and the open hours as a micro-batch left them."""
        row = self.progress.read([batch_id]).first()
        return (row.latest, set(row.open)) if row else (None, set())

    def _close(self, hours: Iterable[int], batch_id: int, part: int) -> None:
        """Write the number of views of each hour as one part; copies of a view share ``seq`` and count once."""
        counted = self.in_time.read(hours, upto=batch_id).dropDuplicates([PART, "seq"])
        counts = counted.groupBy(F.col(PART).alias("hour")).agg(F.count(F.lit(1)).alias("cnt"))
        self.counts.write(counts.withColumn(PART, F.lit(part).cast("bigint")), batch_id)

    def _save(self, latest: int | None, still_open: set[int], batch_id: int) -> None:
        state = self.spark.createDataFrame([(latest, sorted(still_open), batch_id)], self.progress.schema)
        self.progress.write(state, batch_id)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch. A replay writes the same again."""
        latest, still_open = self._state(batch_id - 1)
        batch = batch.persist()
        views = batch.where(F.col("behavior") == F.lit("pv")).select("seq", "user_id", "item_id", F.col("ts").alias("t"))
        views = views.dropDuplicates(["seq"]).withColumn(PART, floor_div("t", HOUR))
        closed = F.lit(False) if latest is None else (F.col(PART) + 1) * HOUR + self.wait <= latest
        self.in_time.write(views.where(~closed), batch_id)
        late_hours = part_numbers(views.where(closed))
        if late_hours:
            known = self.in_time.read(late_hours, upto=batch_id - 1).unionByName(self.late.read(late_hours, upto=batch_id - 1))
            self.late.write(views.where(closed).join(known.select(PART, "seq"), [PART, "seq"], "left_anti"), batch_id)
        still_open |= set(part_numbers(views.where(~closed)))
        newest = batch.agg(F.max("ts")).first()[0]
        latest = max((t for t in (latest, newest) if t is not None), default=None)
        batch.unpersist()
        done = {hour for hour in still_open if (hour + 1) * HOUR + self.wait <= latest}
        if done:
            self._close(done, batch_id, part=batch_id)
        self._save(latest, still_open - done, batch_id)

    def finish(self) -> None:
        """Close all hours that are still open, as no more events will come."""
        batch_id = max(self.progress.parts(), default=-1)
        latest, still_open = self._state(batch_id)
        if still_open:
            self._close(still_open, batch_id, part=-1 - batch_id)
            self._save(max(latest, (max(still_open) + 1) * HOUR + self.wait), set(), batch_id)

    def result(self) -> DataFrame:
        """``window_end, cnt, late_cnt`` of every closed hour with a view."""
        late = self.late.read().groupBy(F.col(PART).alias("hour")).agg(F.count(F.lit(1)).alias("late_cnt"))
        return self.counts.read().join(late, "hour", "full").select(
            seconds_to_ts((F.col("hour") + 1) * HOUR).alias("window_end"),
            F.coalesce("cnt", F.lit(0).cast("bigint")).alias("cnt"),
            F.coalesce("late_cnt", F.lit(0).cast("bigint")).alias("late_cnt"),
        )


def hourly_page_views_closed(
    spark: SparkSession,
    tables_dir: str,
    paths: StreamPaths | None = None,
    max_files_per_trigger: int | None = None,
    wait_seconds: int = 0,
    ended: bool = True,
) -> DataFrame:
    """Page views of each hour as counted when it closed, and how many came later.

    With ``ended`` the table is complete, and its end closes every hour. Without it, hours that no later
    event has closed stay open for the next run on the same ``paths``. Late views are in the table ``late``.
    """
    paths = paths or StreamPaths.fresh(spark, "closed_hours")
    hours = ClosedHours(spark, paths, wait_seconds)
    stream = read_table_stream(spark, tables_dir, "user_behavior", max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(hours.add), paths.checkpoint)
    if ended:
        hours.finish()
    return hours.result()
