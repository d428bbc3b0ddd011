"""The corpus pipeline: what each stage keeps of the small corpus."""

from __future__ import annotations

import os

import numpy as np

import corpus_pipeline
from eventide.llm import byte_pair, queries
from tests.llm.conftest import BENCHMARK, document_rows, near, prose


def test_stages_keep_columns_and_take_effect(spark, corpus, tmp_path):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").withColumnRenamed("n_chars", "n_words")
    docs = docs.selectExpr("*", "length(text) n_chars")
    docs.write.parquet(f"{tmp_path}/start")
    docs = spark.read.parquet(f"{tmp_path}/start")
    seen = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        found = stage(spark, docs, corpus)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert found.schema.simpleString() == docs.schema.simpleString()
        found.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        seen[name] = sorted((row.doc_id for row in docs.collect()), key=repr)
    counts = [len(keys) for keys in seen.values()]
    assert len(document_rows()) > counts[0] == counts[1] > counts[2] > counts[3] == counts[4]
    base = document_rows()[5][1]
    copies = {row[0] for row in document_rows() if row[1] == base}
    assert len(copies & set(seen["quality rules"])) == 4
    assert len(copies & set(seen["near-duplicates"])) <= 1
    hit = {row[0] for row in document_rows() if BENCHMARK[0][1].upper() in (row[1] or "")}
    assert hit and not hit & set(seen["benchmark decontamination"])


def test_pages_of_mostly_boilerplate_are_cut(spark):
    """Made-up pages with the same three lines; the fourth is a copy of the third, the last has no line of its own."""
    banner = [prose(50 + i, 12).replace("\n", " ").strip() for i in range(3)]
    own = [prose(60 + i, 20).replace("\n", " ").strip() for i in range(3)]
    texts = ["\n".join([*banner, line]) for line in own]
    texts += [texts[-1], f"{own[0]}\n{own[1]}\n{own[2]}"]
    rows = [(i, text, -i, f"row {i}", "number") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _number int, row string, left string").coalesce(1)
    cut = corpus_pipeline.cut_repeated_lines(spark, docs, "")
    expected = {0: texts[0], 1: own[1], 2: own[2], 3: own[2]}
    assert {tuple(row) for row in cut.collect()} == {(i, t, -i, f"row {i}", "number") for i, t in expected.items()}
    kept = corpus_pipeline.drop_near_duplicates(spark, cut.coalesce(1).sortWithinPartitions("doc_id"), "")
    assert {row.doc_id: row.text for row in kept.collect()} == {0: texts[0], 1: own[1], 2: own[2]}
    assert kept.columns == docs.columns


def test_row_numbers_do_not_depend_on_file_splits(spark, tmp_path):
    """The files of made-up texts are split otherwise between the call and the reading of its result."""
    base = prose(1, 120)
    texts = [prose(10 + i, 120) if i % 4 else near(base, i, 1) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.repartition(8).write.parquet(f"{tmp_path}/docs")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        found = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{tmp_path}/docs"), "")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
        kept = [row.doc_id for row in found.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(kept) == 31
    assert sum(key % 4 == 0 for key in kept) == 1


def test_result_decodes_to_text(spark, corpus):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS)
    rows = corpus_pipeline.run(spark, corpus).collect()
    texts = {row[0]: row[1] for row in document_rows()}
    decoded = {row.doc_id: byte_pair.decode_ids(np.array(row.ids), ranks)[0].tobytes().decode() for row in rows}
    assert decoded[2] == texts[2]
    assert all(len(text) == row.n_chars for text, row in zip(decoded.values(), rows, strict=True))


def test_empty_table(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
