"""Jobs over the clickstream have more tasks for more events, and keep no state for each item and window."""

from __future__ import annotations

import os
import random
import re

import duckdb
import pytest

from eventide.operators import scan
from eventide.plans import clickstream, visits
from eventide.streaming import clickstream as streams
from eventide.streaming.clickstream import StreamPaths
from tests.support import assert_same

COLUMNS = "user_id bigint, item_id bigint, category_id int, behavior string, ts bigint, seq bigint"


def expected(folder: str, sql: str):
    """The reference result over the table's files."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW user_behavior AS SELECT * FROM read_parquet('{folder}/user_behavior.parquet/*.parquet')")
    return con.execute(sql).df()


@pytest.fixture
def table(spark, tmp_path):
    """Two files of events; the second repeats the last ones of the first and has late views."""
    events = [(i % 7, i % 11 % 5, 1, "buy" if i % 13 == 0 else "pv", 1_700_000_000 + 97 * i, i) for i in range(400)]
    late = [(3, 2, 1, "pv", 1_700_000_000 + 3 * i, 1000 + i) for i in range(40)]
    for i, rows in enumerate((events, events[-50:] + late)):
        spark.createDataFrame(rows, COLUMNS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/user_behavior.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    "job, sql",
    [
        (clickstream.item_view_counts, clickstream.ITEM_VIEW_COUNTS_SQL),
        (clickstream.item_view_counts_sql, clickstream.ITEM_VIEW_COUNTS_SQL),
    ],
)
def test_window_counts_have_more_tasks_for_more_events(spark, table, monkeypatch, job, sql):
    monkeypatch.setattr(scan, "TASK_ROWS", 20)
    found = job(spark, table)
    assert found.rdd.getNumPartitions() >= 20
    assert_same(found.toPandas(), expected(table, sql))


@pytest.mark.parametrize(
    "job, sql", [(clickstream.hot_items_sql, clickstream.HOT_ITEMS_SQL_SQL), (visits.shopper_visits, visits.SHOPPER_VISITS_SQL)]
)
def test_shuffles_have_more_tasks_for_more_events(spark, table, monkeypatch, job, sql):
    monkeypatch.setattr(scan, "TASK_ROWS", 20)
    found = job(spark, table)
    assert ", 25), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert_same(found.toPandas(), expected(table, sql))


def test_copies_are_dropped_by_more_tasks_for_more_events(spark, table, monkeypatch):
    monkeypatch.setattr(scan, "TASK_ROWS", 20)
    plan = clickstream.hot_items_sql(spark, table)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(seq#\d+L, 25\)", plan)


@pytest.mark.parametrize("n", [1, 3])
def test_rankings_count_few_of_the_rare_items(spark, n):
    """Made-up views: a few items have most of them, at changing times, and after a day without views all are rare."""
    source = random.Random(n)
    views = [(int(source.paretovariate(0.6)) % 5000, source.randrange(30_000)) for _ in range(20_000)]
    views += [(source.randrange(40), 120_000 + source.randrange(9000)) for _ in range(60)]
    rows = spark.createDataFrame(views, "item_id long, t long")
    every, leading = clickstream.item_counts(rows), clickstream.leading_item_counts(rows, n)
    assert leading.count() * 4 < every.count()
    assert_same(clickstream.rank_items(leading, n).toPandas(), clickstream.rank_items(every, n).toPandas())


@pytest.mark.parametrize(
    "job, sql",
    [
        (streams.item_view_counts_upsert, clickstream.ITEM_VIEW_COUNTS_SQL),
        (streams.hot_items_stream, clickstream.HOT_ITEMS_SQL),
    ],
)
def test_streamed_counts_need_no_state(spark, table, tmp_path, job, sql):
    paths = StreamPaths(str(tmp_path / "job"))
    found = job(spark, table, paths=paths, max_files_per_trigger=1)
    assert not os.path.exists(f"{paths.checkpoint}/state")
    assert_same(found.toPandas(), expected(table, sql))


def test_changelog_rebuilds_the_ranking_without_state(spark, table, tmp_path):
    paths = StreamPaths(str(tmp_path / "job"))
    current = set()
    changes = streams.ranking_changelog(spark, table, paths=paths, max_files_per_trigger=1).collect()
    for row in sorted(changes, key=lambda r: (r.batch_id, r.is_add)):
        (current.add if row.is_add else current.remove)((row.item_id, row.window_end, row.cnt, row.row_num))
    assert not os.path.exists(f"{paths.checkpoint}/state")
    assert current == {tuple(row) for row in clickstream.hot_items_sql(spark, table).collect()}
