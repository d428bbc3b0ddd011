"""Near copies found by DataFrame operations, against the exact join on shingles."""

from __future__ import annotations

import corpus_pipeline
from eventide.llm import near_copies, shingle_join
from tests.llm.conftest import document_rows, near, prose


def test_groups_are_those_of_the_join(spark, tmp_path):
    """Made-up texts: odd rows, and edited copies whose first row isn't similar to all others."""
    texts = [row[1] for row in document_rows()]
    for seed in range(12):
        base = prose(500 + seed, 12 + 17 * seed)
        texts += [near(base, k, k % (2 + seed // 3)) for k in range(6)]
    spark.createDataFrame(list(enumerate(texts)), "row long, text string").write.parquet(f"{tmp_path}/texts")
    rows = spark.read.parquet(f"{tmp_path}/texts")
    linked = shingle_join.link_similar_documents(rows.selectExpr("row own", "row", "text"), key="own", number="row")
    expected = {(row.row, row.component) for row in linked.where("component < row").collect()}
    assert len(expected) > 40
    assert {(row.row, row.group) for row in near_copies.group_near_copies(rows).collect()} == expected


def test_line_deduplication_runs_no_python_in_tasks(spark, corpus, monkeypatch):
    def refuse(*_):
        raise AssertionError("a Python function was given to Spark")

    for name in ("mapInArrow", "mapInPandas"):
        monkeypatch.setattr(type(spark.range(1)), name, refuse)
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    assert corpus_pipeline.cut_repeated_lines(spark, docs, corpus).count()
