"""Corpus jobs over a folder of tables: each reads whole tables and returns one row per record."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import byte_pair, decontamination, language_id, licences, line_dedup, passages, phrases, quality, shingle_join, token_files, warc
from eventide.streaming.tables import new_job_dir

RANKS = "byte_bpe_multi_50k.tiktoken"
TOKENIZER, END_OF_DOCUMENT = "byte_bpe_50k.json", 2


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _joined(values: Column) -> Column:
    return F.array_join(values.cast("array<string>"), ",")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit_languages(docs.where(~F.coalesce(held_out, F.lit(True))))
    return language_id.identify_language(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("probability").alias("score"),
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text measures of every document, and whether its own rules and its host's record keep it."""
    docs = _table(spark, tables, "documents").select("doc_id", "source", "text")
    judged = quality.judge_documents(quality.measure_texts(docs).drop("text"))
    return judged.drop("source", "n_lines")


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """For each document, the lines that repeat an earlier line of the corpus, exactly or nearly."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return line_dedup.mark_repeated_lines(docs).select(
        "doc_id", "n_lines", F.size("repeated").cast("long").alias("n_repeated"), "repeated"
    )


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Shingle count of every document, and the group of near-duplicates that it belongs to."""
    linked = shingle_join.link_similar_documents(_table(spark, tables, "documents"))
    return linked.select("doc_id", F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, and list the records that the archives hold."""
    folder = new_job_dir(spark, "archives")
    warc.write_archives(_table(spark, tables, "pages"), folder)
    records = warc.read_archives(spark, folder)
    same = F.sha1("payload") == F.col("payload_digest")
    broken = F.raise_error(F.lit("a payload differs from its digest")).cast("string")
    digest = F.when(F.col("payload").isNull() | same, F.col("payload_digest")).otherwise(broken)
    return records.select(
        "page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages that documents have in common with earlier ones, word by word or nearly."""
    found = passages.find_repeated_passages(_table(spark, tables, "documents"))
    return found.withColumnRenamed("other", "other_doc_id")


def benchmark_hits(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = decontamination.find_benchmark_passages(
        _table(spark, tables, "documents"), _table(spark, tables, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        decontamination.hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(_joined(F.col("items")), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of each document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    encoded = byte_pair.encode_texts(_table(spark, tables, "documents"), ranks)
    named = encoded.select(
        F.struct(
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            F.sha2(_joined(F.col("ids")), 256).alias("ids_sha256"),
        ).alias("document"),
        "ids",
    )
    decoded = byte_pair.decode_texts(named, ranks, key="document")
    return decoded.select("document.*", F.sha2("bytes", 256).alias("decoded_sha256"))


def licence_wording(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and notices of each document, and the share of its words in them."""
    phrases = {f"phrase/{label}": wording for label, wording in licences.PHRASES.items()}
    docs = _table(spark, tables, "documents")
    found = licences.find_licences(docs, phrases | licences.TEMPLATES)
    is_phrase = F.filter("matches", lambda m: m["template"].startswith("phrase/"))
    base = F.col("base")

    def labels(matches: Column) -> Column:
        name = lambda m: F.regexp_replace(m["template"], "^phrase/|/.*$", "")
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, name))), ",")

    return found.withColumn("base", is_phrase).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["first"]).alias("first_word"),
        F.array_max(base["first"]).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.try_divide(licences.covered_words(), "n_words"), F.lit(0.0)).alias("score"),
    )


def stored_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents to files, and look every document up in them."""
    docs, folder = _table(spark, tables, "documents"), new_job_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_files.write_token_files(docs, folder, tokenizer, END_OF_DOCUMENT)
    found = token_files.read_token_files(spark, folder, docs)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def firm_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stick together most firmly."""
    return phrases.find_phrases(_table(spark, tables, "documents"))
