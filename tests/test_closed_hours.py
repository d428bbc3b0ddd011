"""Hours that are written once when they close, against a plain walk over the same micro-batches."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from eventide.plans import clickstream
from eventide.streaming.clickstream import StreamPaths
from eventide.streaming.closed_hours import ClosedHours, hourly_page_views_closed
from tests.support import assert_same, duck

FILES = 6


def expected(batches, wait):
    """Views in time and late views per hour; made of plain rows, batch by batch."""
    seen, in_time, late, latest = set(), Counter(), Counter(), None
    for batch in batches:
        for row in batch:
            if row["behavior"] == "pv" and row["seq"] not in seen:
                seen.add(row["seq"])
                end = row["ts"] // 3600 * 3600 + 3600
                (late if latest is not None and latest >= end + wait else in_time)[end] += 1
        latest = max([row["ts"] for row in batch] + ([latest] if latest is not None else []))
    return {end: (in_time[end], late[end]) for end in in_time | late}


@pytest.mark.parametrize("wait", [0, 600])
def test_hours_close_once_and_later_views_are_set_aside(spark, data_root, tmp_path, wait):
    """Some files come in two runs; the second also holds a copy of the first file, which changes nothing."""
    rows = pq.read_table(f"{data_root}/odd/user_behavior.parquet").sort_by("seq")
    step = -(-rows.num_rows // FILES)
    files = [rows.slice(i * step, step) for i in range(FILES)]
    files.append(files[0])
    paths, folder = StreamPaths(str(tmp_path / "job")), tmp_path / "tables" / "user_behavior.parquet"
    folder.mkdir(parents=True)
    written = {}
    for run in (range(3), range(3, len(files))):
        for i in run:
            pq.write_table(files[i], folder / f"part-{i}.parquet")
            os.utime(folder / f"part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
        ended = run.stop == len(files)
        found = hourly_page_views_closed(spark, str(tmp_path / "tables"), paths, 1, wait, ended).collect()
        counts = {int(row.window_end.timestamp()): (row.cnt, row.late_cnt) for row in found}
        assert all(counts[end][0] == cnt for end, (cnt, _) in written.items())
        written = counts
    want = expected([f.to_pylist() for f in files], wait)
    assert written == want
    assert sum(late for _, late in want.values()) > 0
    assert ClosedHours(spark, paths).late.read().count() == sum(late for _, late in want.values())


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    hours = ClosedHours(spark, StreamPaths(str(tmp_path)))
    schema = "user_id long, item_id long, behavior string, ts long, seq long"
    first = spark.createDataFrame([(1, 1, "pv", 10, 1), (1, 1, "pv", 10, 1), (1, 2, "buy", 4000, 2)], schema)
    second = spark.createDataFrame([(2, 1, "pv", 20, 3), (2, 1, "pv", 5000, 4), (1, 1, "pv", 10, 1)], schema)
    for batch_id, batch in ((0, first), (0, first), (1, second), (1, second)):
        hours.add(batch, batch_id)
    assert [(r.cnt, r.late_cnt) for r in hours.result().collect()] == [(1, 1)]
    hours.finish()
    assert sorted((r.cnt, r.late_cnt) for r in hours.result().collect()) == [(1, 0), (1, 1)]


def test_one_batch_equals_the_batch_job(spark, data_root):
    tables = f"{data_root}/sf0.001"
    found = hourly_page_views_closed(spark, tables)
    assert found.where("late_cnt > 0").count() == 0
    assert_same(found.drop("late_cnt").toPandas(), duck(tables).execute(clickstream.HOURLY_PAGE_VIEWS_SQL).df())


def test_an_empty_table_has_no_hours(spark, tmp_path):
    schema = "user_id long, item_id long, category_id int, behavior string, ts long, seq long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/user_behavior.parquet")
    assert hourly_page_views_closed(spark, str(tmp_path)).count() == 0
