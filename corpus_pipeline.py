"""From raw documents to token ids: filter, de-duplicate, decontaminate and encode.

Each stage takes all documents that the one before it kept. Its result is written below the
session's checkpoint folder and read again, so a failure repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import byte_pair, decontamination, line_dedup, near_copies, quality, shingle_join
from eventide.llm.queries import RANKS
from eventide.streaming.tables import new_job_dir, store, store_numbered


def _counted(docs: DataFrame) -> DataFrame:
    """Bring `n_chars` in line with the text, if the table has it."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop short, repetitive and garbled documents; rows without text are too short."""
    rows = docs.select(F.struct("*").alias("document"), "text", "source")
    judged = quality.judge_documents(quality.measure_texts(rows).drop("text"))
    return judged.where("kept").select("document.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents stored with their number in `row`."""
    return store_numbered(docs.select(F.struct("*").alias("document")), "row", "documents")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut lines that earlier documents have, and drop documents that have no other lines.

    Near-duplicates count as one document here: they lose the same lines, and keep those that only
    they share, so that the next stage still finds them.
    """
    numbered = _numbered(docs)
    texts = numbered.select("row", "document.text")
    groups = near_copies.group_near_copies(texts)
    places = store(line_dedup.find_repeated_lines(texts, line_dedup.LEAST_CHARACTERS, groups), "repeated-lines")
    marked = numbered.join(places, "row", "left")
    left = line_dedup.without_lines(F.col("document.text"), F.col("repeated"))
    cut = marked.withColumn("left", left).where("repeated is null or left is not null")
    return _counted(cut.select(F.col("document").withField("text", F.col("left")).alias("document")).select("document.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    numbered = _numbered(docs)
    texts = numbered.select(F.col("row").alias("own"), "row", "document.text")
    linked = shingle_join.link_similar_documents(texts, key="own", number="row")
    path = new_job_dir(spark, "copies")
    linked.where("not first").select("row").write.parquet(path)
    return numbered.join(spark.read.parquet(path), "row", "left_anti").select("document.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are largely benchmark text, and cut shorter passages out of others."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return _counted(decontamination.remove_benchmark_passages(docs, benchmark))


def encode_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace texts by token ids, and keep the other columns."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    others = F.struct(*[c for c in docs.columns if c not in ("text", "ids", "characters")])
    encoded = byte_pair.encode_texts(docs.select(others.alias("document"), "text"), ranks, key="document")
    return encoded.select("document.*", "ids", "characters")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line de-duplication", cut_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    path = new_job_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
