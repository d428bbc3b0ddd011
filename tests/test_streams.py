"""Streaming jobs equal their batch definitions across micro-batches and a restart.

Each table is cut into files in arrival order. The stream first reads part of them one file per
micro-batch and stops; more files then arrive and the job resumes from its checkpoint.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from eventide.plans import clickstream, logins, marketing, payments
from eventide.streaming import clickstream as streams
from eventide.streaming import events as event_streams
from eventide.streaming.clickstream import StreamPaths
from tests.support import assert_same, duck

PARTS = 4


def stage_tables(src: str, dst: str, names: list[str], upto: int) -> None:
    """Write the first ``upto`` of ``PARTS`` arrival-ordered slices of each table into ``dst``."""
    for name in names:
        table = pq.read_table(f"{src}/{name}.parquet")
        if "seq" in table.column_names:
            table = table.sort_by("seq")
        folder = f"{dst}/{name}.parquet"
        os.makedirs(folder, exist_ok=True)
        step = -(-table.num_rows // PARTS)
        for i in range(upto):
            path = f"{folder}/part-{i:03d}.parquet"
            if not os.path.exists(path):
                pq.write_table(table.slice(i * step, step), path)
                os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


CASES = {
    "hourly_page_views_stream": (streams.hourly_page_views_stream, clickstream.HOURLY_PAGE_VIEWS_SQL, ["user_behavior"]),
    "hourly_unique_visitors_stream": (
        streams.hourly_unique_visitors_stream,
        clickstream.HOURLY_UNIQUE_VISITORS_SQL,
        ["user_behavior"],
    ),
    "item_view_counts_upsert": (streams.item_view_counts_upsert, clickstream.ITEM_VIEW_COUNTS_SQL, ["user_behavior"]),
    "hot_items": (streams.hot_items_stream, clickstream.HOT_ITEMS_SQL, ["user_behavior"]),
    "hourly_unique_visitors_bloom": (
        streams.hourly_unique_visitors_bloom,
        clickstream.HOURLY_UNIQUE_VISITORS_BLOOM_SQL,
        ["user_behavior"],
    ),
    "ad_click_stream": (event_streams.ad_click_stream, event_streams.AD_CLICK_STREAM_SQL, ["ad_clicks"]),
    "login_fail_pairs_stream": (
        event_streams.login_fail_pairs_stream,
        logins.LOGIN_FAIL_PAIRS_ARRIVAL_ORDER_SQL,
        ["login_events"],
    ),
    "tx_interval_join_stream": (
        event_streams.tx_interval_join_stream,
        payments.TX_INTERVAL_JOIN_SQL,
        ["order_events", "receipts"],
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_survives_restart(spark, data_root, tmp_path, name):
    job, sql, tables = CASES[name]
    src = f"{data_root}/sf0.001"
    staged = str(tmp_path / "tables")
    paths = StreamPaths(str(tmp_path / "job"))
    stage_tables(src, staged, tables, upto=2)
    job(spark, staged, paths=paths, max_files_per_trigger=1)
    stage_tables(src, staged, tables, upto=PARTS)
    got = job(spark, staged, paths=paths, max_files_per_trigger=1).toPandas()
    assert_same(got, duck(src).execute(sql).df())


def test_replayed_batch_changes_nothing(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.001"
    staged = str(tmp_path / "tables")
    paths = StreamPaths(str(tmp_path / "job"))
    stage_tables(src, staged, ["user_behavior"], upto=PARTS)
    streams.hourly_page_views_stream(spark, staged, paths=paths, max_files_per_trigger=1)
    # Forget that the last micro-batch was committed, as after a crash just before the commit.
    commits = sorted(os.listdir(f"{paths.checkpoint}/commits"), key=lambda n: int(n) if n.isdigit() else -1)
    last = [c for c in commits if c.isdigit()][-1]
    os.remove(f"{paths.checkpoint}/commits/{last}")
    crc = f"{paths.checkpoint}/commits/.{last}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    got = streams.hourly_page_views_stream(spark, staged, paths=paths, max_files_per_trigger=1).toPandas()
    assert_same(got, duck(src).execute(clickstream.HOURLY_PAGE_VIEWS_SQL).df())


def test_app_channel_counts_stream(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.001"
    staged = str(tmp_path / "tables")
    paths = StreamPaths(str(tmp_path / "job"))
    stage_tables(src, staged, ["app_events"], upto=2)
    event_streams.app_channel_counts_stream(spark, staged, paths=paths, max_files_per_trigger=1)
    stage_tables(src, staged, ["app_events"], upto=PARTS)
    got = event_streams.app_channel_counts_stream(spark, staged, paths=paths, max_files_per_trigger=1).toPandas()
    assert_same(got, duck(src).execute(marketing.APP_CHANNEL_COUNTS_SQL).df())

