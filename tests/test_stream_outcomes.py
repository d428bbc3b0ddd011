"""Streaming jobs whose output depends on timing: checked against the batch jobs they follow."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.plans import clickstream, logins, orders, payments
from eventide.sources.tables import read_table_stream
from eventide.streaming import clickstream as streams
from eventide.streaming import events
from eventide.streaming import payments as payment_streams
from eventide.streaming.clickstream import StreamPaths
from tests.support import assert_same, duck, rows
from tests.test_streams import PARTS, stage_tables


def test_changelog_replays_to_final_ranking(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.001"
    staged = str(tmp_path / "tables")
    paths = StreamPaths(str(tmp_path / "job"))
    stage_tables(src, staged, ["user_behavior"], upto=PARTS)
    changes = streams.ranking_changelog(spark, staged, paths=paths, max_files_per_trigger=1)
    assert changes.select("batch_id").distinct().count() == PARTS
    assert changes.filter(~F.col("is_add")).count() > 0
    net = (
        changes.groupBy("item_id", "window_end", "cnt", "row_num")
        .agg(F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("n"))
        .filter(F.col("n") != 0)
    )
    assert net.filter(F.col("n") != 1).count() == 0
    want = duck(src).execute(clickstream.HOT_ITEMS_SQL_SQL).df()
    assert rows(net.drop("n").toPandas()) == rows(want)


JOBS = {
    "order status": (payment_streams.order_status_stream, orders.ORDER_STATUS_SQL, ["order_events"]),
    "reconciliation": (payment_streams.tx_reconcile_stream, payments.TX_RECONCILE_SQL, ["order_events", "receipts"]),
    "login pairs": (events.login_fail_pairs_stream, logins.LOGIN_FAIL_PAIRS_ARRIVAL_ORDER_SQL, ["login_events"]),
    "login sequences": (events.login_fail_sequence_stream, logins.LOGIN_FAIL_SEQUENCE_SQL, ["login_events"]),
    "ad clicks": (events.ad_click_stream, events.AD_CLICK_STREAM_SQL, ["ad_clicks"]),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_late_files_and_restarts_change_nothing(spark, data_root, tmp_path, name):
    """20 micro-batches with the latest arrivals first, and a stop after half of them."""
    job, sql, tables = JOBS[name]
    src, staged = f"{data_root}/odd", str(tmp_path / "tables")
    paths = StreamPaths(str(tmp_path / "job"))
    for half in (range(10), range(10, 20)):
        for table in tables:
            rows = pq.read_table(f"{src}/{table}.parquet").sort_by([("seq", "descending")])
            os.makedirs(f"{staged}/{table}.parquet", exist_ok=True)
            step = -(-rows.num_rows // 20)
            for i in half:
                path = f"{staged}/{table}.parquet/part-{i:03d}.parquet"
                pq.write_table(rows.slice(i * step, step), path)
                os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        found = job(spark, staged, paths=paths, max_files_per_trigger=1)
    assert_same(found.toPandas(), duck(src).execute(sql).df())
    if name == "ad clicks":
        numbered = "SELECT user_id, ad_id, seq, row_number() OVER (PARTITION BY user_id, ad_id, (ts + 28800) // 86400 ORDER BY seq) n"
        wanted = duck(src).execute(f"SELECT seq FROM ({numbered} FROM (SELECT DISTINCT * FROM ad_clicks)) WHERE n = 101").fetchall()
        warned = events.ad_click_warnings(spark, paths).select("warn_seq").collect()
        assert sorted(map(tuple, warned)) == sorted(wanted) != []


def test_orders_wait_until_their_limit_has_passed(spark, tmp_path):
    rows = [(1, "create", None, 0, 1), (2, "create", None, 600, 2), (3, "create", None, 700, 3), (3, "pay", "x", 1000, 4)]
    schema = "order_id long, event_type string, tx_id string, ts long, seq long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/order_events.parquet")
    found = payment_streams.order_timeout_stream(spark, str(tmp_path), paths=StreamPaths(f"{tmp_path}/job"))
    assert sorted((row.order_id, row.status) for row in found.collect()) == [(1, "timeout"), (3, "paid")]


def test_missing_tables_fail(spark, tmp_path):
    with pytest.raises(Exception, match="(?i)exist"):
        read_table_stream(spark, str(tmp_path), "login_events")
