"""The streamed hot-pages ranking equals the batch ranking for any order of files, cut into many micro-batches, with a restart."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.plans import weblog
from eventide.streaming.clickstream import StreamPaths
from eventide.streaming.part_tables import PART, PartTable
from eventide.streaming.weblog import run_hot_pages
from tests.support import assert_same, duck

FILES = 5


def write_files(source: str, folder: str, order: list[int], numbers: range) -> None:
    """Slices of the log in arrival order; the i-th file that the stream reads is slice order[i]."""
    lines = pq.read_table(f"{source}/access_log.parquet").sort_by("seq")
    step = -(-lines.num_rows // FILES)
    os.makedirs(f"{folder}/access_log.parquet", exist_ok=True)
    for i in numbers:
        path = f"{folder}/access_log.parquet/{i:03d}.parquet"
        pq.write_table(lines.slice(order[i] * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.mark.parametrize(("source", "order"), [("sf0.001", "backwards"), ("odd", "shuffled")])
def test_rankings_and_late_lines_equal_batch(spark, data_root, tmp_path, source, order):
    source, folder = f"{data_root}/{source}", str(tmp_path / "tables")
    slices = {"backwards": range(FILES)[::-1], "shuffled": np.random.default_rng(2).permutation(FILES)}
    slices, paths = [int(i) for i in slices[order]], StreamPaths(str(tmp_path / "job"))
    run = lambda: run_hot_pages(spark, folder, paths, max_files_per_trigger=1, block_size=1000)
    write_files(source, folder, slices, range(FILES // 2))
    run()
    write_files(source, folder, slices, range(FILES // 2, FILES))
    tables = run()
    ranks = tables.ranks.read().drop(PART).toPandas()
    assert_same(ranks, duck(source).execute(weblog.HOT_PAGES_SQL).df())
    late = tables.late.read().select("seq", "ip", "user_id", F.timestamp_seconds("t").alias("ts"), "method", "url")
    assert_same(late.toPandas(), duck(source).execute(weblog.LATE_PAGE_REQUESTS_SQL).df())
    signed = tables.revisions.read(spark).groupBy("window_end", "rank", "url", "cnt").agg(F.sum(F.expr("if(is_add, 1, -1)")).alias("n"))
    assert signed.where("n not in (0, 1)").count() == 0
    assert_same(signed.where("n = 1").drop("n").toPandas(), ranks)


def test_a_part_table_reads_only_what_a_batch_touches(spark, tmp_path):
    table = PartTable(spark, str(tmp_path / "table"), "key string, value int")
    rows = lambda *values: spark.createDataFrame(list(values), "key string, value int, part bigint")
    for batch in range(12):
        table.upsert(rows(("a", batch, batch), ("b", batch, batch), ("old", batch, 0)), ["key"], batch)
        assert len(table.read([batch, 0], before=batch + 1).inputFiles()) <= 2
    before = sorted(table.read().collect())
    table.upsert(rows(("a", 11, 11), ("b", 11, 11), ("old", 11, 0)), ["key"], 11)
    assert sorted(table.read().collect()) == before
    assert table.read([0]).where("key = 'old'").first().value == 11
    table.replace(rows(), [3], 12)
    assert table.read([3]).count() == 0 and table.read().count() == len(before) - 2
    folders = [name for name in os.listdir(tmp_path / "table/data/batch=5") if name.startswith("part=")]
    assert folders == ["part=5"]
