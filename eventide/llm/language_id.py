"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import slices

UNDETERMINED = "und"
SIZES = (1, 2, 3)
BLOCK_CHARACTERS = 1 << 19


class LanguageModel(NamedTuple):
    """log_prior[l] and log_likelihood[n-gram bucket, l] of each language."""

    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def _features(texts: list[str | None], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of n-grams in the order of the texts: text number and hash bucket of each.

    Anything but a letter counts as a space, and n-grams that begin with two spaces are left out.
    """
    lowered = [(text or "").lower() for text in texts]
    sizes = np.fromiter(map(len, lowered), dtype=np.int64, count=len(lowered))
    joined = "  ".join(["", *lowered, ""])
    ends = np.cumsum(sizes + 2) + 1
    shift = np.uint64(64 - int(buckets).bit_length() + 1)
    factors = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
    for low in range(0, len(joined) - 2, BLOCK_CHARACTERS):
        part = joined[low : low + BLOCK_CHARACTERS + 2].encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(part, dtype=np.uint32).astype(np.uint64)
        letter = _letters()[codes]
        codes[~letter] = 32
        count = len(codes) - 2
        keep = np.flatnonzero(letter[:count] | letter[1 : count + 1])
        owner = np.searchsorted(ends, keep + low, side="right")
        total = np.zeros(len(keep), dtype=np.uint64)
        found = []
        for size in SIZES:
            total = total + codes[keep + size - 1] * factors[size - 1]
            mixed = (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            found.append((mixed >> shift).astype(np.int64))
        yield owner, np.stack(found, axis=1)


def sample_per_language(
    labelled: DataFrame, most: int, languages: int, text: str = "text", language: str = "lang", key: str = "doc_id"
) -> DataFrame:
    """About `most` documents of each of the largest `languages`, chosen by a hash of their key."""
    named = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    sizes = named.groupBy(F.col(language).alias("_language")).agg(F.count("*").alias("_size"))
    sizes = F.broadcast(sizes.orderBy(F.desc("_size"), "_language").limit(languages))
    chance = F.pmod(F.xxhash64(F.col(key), F.lit(7)), F.lit(1_000_003)) / F.lit(1_000_003)
    return named.join(
        sizes, (F.col(language) == F.col("_language")) & (chance * F.col("_size") < most)
    ).select(F.col(text).alias("text"), F.col(language).alias("language"))


def fit_languages(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    key: str = "doc_id",
    documents_per_language: int = 4000,
    buckets: int = 1 << 15,
    languages: int = 256,
    smoothing: float = 0.5,
) -> LanguageModel:
    """Count n-grams of a bounded sample of labelled documents and smooth them.

    `documents_per_language` bounds the sample, and `languages` and `buckets` (a power of 2) the
    size of the model, which the driver holds: beyond `languages` labels, the most frequent stay.
    Rows without text or label are left out. Without any labelled row the model knows no language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                names, owner_name = np.unique(part.column("language").to_pylist(), return_inverse=True)
                totals = np.zeros((len(names), buckets), dtype=np.int64)
                for owner, found in _features(part.column("text").to_pylist(), buckets):
                    cell = owner_name[owner][:, None] * buckets + found
                    totals += np.bincount(cell.ravel(), minlength=totals.size).reshape(totals.shape)
                name, bucket = np.nonzero(totals)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[name].tolist(), pa.string()), pa.array(bucket), pa.array(totals[name, bucket])],
                    ["language", "bucket", "n"],
                )

    sample = sample_per_language(labelled, documents_per_language, languages, text, language, key)
    counts = sample.mapInArrow(count, "language string, bucket long, n long")
    counts = counts.groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    names = sorted(found["language"].unique())
    table = np.full((buckets, len(names)), smoothing)
    table[found["bucket"], np.searchsorted(names, found["language"])] += found["n"]
    return LanguageModel(
        names, np.full(len(names), -np.log(max(len(names), 1))), np.log(table / table.sum(axis=0))
    )


def _posterior(model: LanguageModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Most probable language of each text and its probability; -1 for texts without letters."""
    scores = np.tile(model.log_prior, (len(texts), 1))
    seen = np.zeros(len(texts), dtype=bool)
    for owner, found in _features(texts, len(model.log_likelihood)):
        if not len(owner):
            continue
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        rows = owner[starts]
        seen[rows] = True
        for column in found.T:
            scores[rows] += np.add.reduceat(model.log_likelihood[column], starts, axis=0)
    best = scores.argmax(axis=1)
    chance = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    return np.where(seen, best, -1), np.where(seen, chance, 0.0)


def identify_language(
    docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Predict the language of every whole text.

    Returns the key, `language` and `probability`, a row for each row of `docs`, whatever other
    columns it has. Texts that are null or have no letters are `und` with probability 0, and so is
    every text if the model knows no language. The first of equally probable languages wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            for part in slices(batch, "text"):
                best = np.full(part.num_rows, -1)
                chance = np.zeros(part.num_rows)
                if len(names) > 1:
                    best, chance = _posterior(shared.value, part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(names[best], pa.string()), pa.array(chance)],
                    ["key", "language", "probability"],
                )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"key {kind}, language string, probability double")
    return scored.withColumnRenamed("key", key)
