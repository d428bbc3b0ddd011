"""Benchmark decontamination: find benchmark passages in documents, and cut them out."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    byte_codes,
    slices,
    split_words,
    text_of,
    windows,
)

WINDOW = 13
BLOCK_BYTES = 32 << 20
HITS = "key {}, n_words long, spans array<struct<first:long,last:long>>, items array<string>"


class WindowSet(NamedTuple):
    """Windows of benchmark items: sorted hashes by window size, and the items of each window."""

    hashes: dict[int, np.ndarray]
    items: dict[bytes, tuple[str, ...]]


def window_set(items: list[tuple[str, str]], size: int = WINDOW) -> WindowSet:
    """All windows of `size` words; an item with fewer words is one window, without words none."""
    texts = split_words(pa.array([text for _, text in items], pa.string()), byte_codes(NOT_ALPHANUMERIC))
    counts = np.diff(texts.first)
    hashes: dict[int, np.ndarray] = {}
    found: dict[bytes, set[str]] = {}
    for length in sorted({min(int(n), size) for n in counts if n}):
        values, at = windows(texts, length)
        owner = np.searchsorted(texts.first, at, side="right") - 1
        own = (counts[owner] == length) | (length == size)
        hashes[length] = np.unique(values[own])
        for word, item in zip(at[own], owner[own], strict=True):
            window = text_of(texts, int(word), int(word) + length, NOT_ALPHANUMERIC)
            found.setdefault(window, set()).add(items[item][0])
    return WindowSet(hashes, {window: tuple(sorted(names)) for window, names in found.items()})


def _benchmark_blocks(spark: SparkSession, benchmark: DataFrame, item: str, text: str, size: int):
    """Broadcast window sets. Each covers about BLOCK_BYTES of benchmark text, however many."""
    named = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    named = named.where(F.col("item").isNotNull() & F.col("text").isNotNull())
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    for block in range(blocks):
        part = named.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        yield spark.sparkContext.broadcast(window_set([tuple(row) for row in part.collect()], size))


def _hits(words: Words, known: WindowSet) -> Iterator[tuple[int, int, tuple[str, ...]]]:
    """First word, length and items of each window of the set, compared word by word."""
    for length, hashes in known.hashes.items():
        values, at = windows(words, length)
        place = np.minimum(np.searchsorted(hashes, values), len(hashes) - 1)
        for word in at[hashes[place] == values].tolist():
            items = known.items.get(text_of(words, word, word + length, NOT_ALPHANUMERIC))
            if items:
                yield word, length, items


class Found(NamedTuple):
    """Words of a slice of texts, whether each word is hit, and the items found in each text."""

    words: Words
    hit: np.ndarray
    items: dict[int, set[str]]


def _scan(texts: pa.Array, blocks: list[Broadcast]) -> Found:
    words = split_words(texts, byte_codes(NOT_ALPHANUMERIC))
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    items: dict[int, set[str]] = {}
    for block in blocks:
        for word, length, names in _hits(words, block.value):
            change[word] += 1
            change[word + length] -= 1
            owner = int(np.searchsorted(words.first, word, side="right")) - 1
            items.setdefault(owner, set()).update(names)
    return Found(words, np.cumsum(change[:-1]) > 0, items)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Find every window of benchmark words in every whole text.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case. Returns,
    for each row of `docs`, the key, `n_words`, `spans` (first and last word of each stretch of
    hit words) and `items` (sorted ids of the items found). Null and empty texts have no words.
    Benchmark rows without id, text or words match nothing, and repeated ones count once. The
    benchmark is broadcast in blocks of bounded size.
    """
    blocks = list(_benchmark_blocks(docs.sparkSession, benchmark, item, item_text, window))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, hit, items = _scan(part.column("text"), blocks)
                rows = range(part.num_rows)
                spans = [_runs(hit[words.first[i] : words.first[i + 1]]) if i in items else [] for i in rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key"),
                        pa.array(np.diff(words.first)),
                        pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                        pa.array([sorted(items.get(i, ())) for i in rows], pa.list_(pa.string())),
                    ],
                    ["key", "n_words", "spans", "items"],
                )

    return rows.mapInArrow(scan, HITS.format(kind)).withColumnRenamed("key", key)


def remove_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    share: float = 0.05,
) -> DataFrame:
    """Drop contaminated documents, and cut benchmark passages out of the others.

    A document goes if at least `share` of its words are hit, as `find_benchmark_passages` finds
    them. A smaller passage is cut from its first word up to the word after it. All
    columns of `docs` stay as they are, and rows without text are kept.
    """
    blocks = list(_benchmark_blocks(docs.sparkSession, benchmark, item, item_text, window))
    place = docs.columns.index(text)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, place):
                words, hit, items = _scan(part.column(place), blocks)
                keep = np.ones(part.num_rows, dtype=bool)
                texts = part.column(place).to_pylist() if items else []
                for i in items:
                    own = hit[words.first[i] : words.first[i + 1]]
                    keep[i] = own.sum() < share * len(own)
                    if keep[i]:
                        texts[i] = _without(words, i, _runs(own))
                if items:
                    columns = part.columns
                    columns[place] = pa.array(texts, part.schema.field(place).type)
                    part = pa.RecordBatch.from_arrays(columns, schema=part.schema)
                yield part.filter(pa.array(keep))

    return docs.mapInArrow(clean, docs.schema)


def _without(words: Words, text: int, spans: list[dict[str, int]]) -> str:
    begin = np.append(words.begin[words.first[text] : words.first[text + 1]], words.text_first[text + 1])
    kept, low = [], words.text_first[text]
    for span in spans:
        kept.append(words.data[low : begin[span["first"]]].tobytes())
        low = begin[span["last"] + 1]
    kept.append(words.data[low : words.text_first[text + 1]].tobytes())
    return b"".join(kept).decode()


def _runs(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def hit_words() -> Column:
    """Number of words in the `spans` of a row."""
    return F.aggregate(
        "spans", F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"] + 1
    )


def is_contaminated() -> Column:
    """Whether hit words are at least a twentieth of the text."""
    return (F.size("spans") > 0) & (hit_words() * 20 >= F.col("n_words"))
