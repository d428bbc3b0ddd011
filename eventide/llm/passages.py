"""Repeated passages: shared seeds, chained in order and aligned, find text that documents share.

Every run of SEED_WORDS words is a seed, as edited passages may have only one that is unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import WHITE_SPACE, byte_codes, slices, split_words, windows
from eventide.streaming.tables import store, store_numbered

SEED_WORDS = 8
GAP_COST = 0.1
LONGEST_GAP = 40
LONGEST_DROP = 5
#: Text whose seeds are packed together, and text for each group of seeds that one task compares.
PACK_BYTES = 4 << 20
GROUP_BYTES = 12 << 20
PLACES = "row long, source long, x int, y int"
PASSAGE = "first long, last long, other_first long, other_last long, matched long"


def _packed(columns: dict[str, np.ndarray]) -> bytes:
    """Columns in Arrow's compressed file format, which takes far less room in a shuffle than a row for each entry."""
    batch = pa.RecordBatch.from_arrays([pa.array(values) for values in columns.values()], list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _seeds(rows: DataFrame, groups: int) -> DataFrame:
    """Every run of SEED_WORDS words, packed by slice of the table and by group of hashes.

    A seed takes 40 bits of its hash next to its group, and the steps from the seed before it in the same pack.
    """

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", PACK_BYTES):
                words = split_words(part.column("text"), byte_codes(WHITE_SPACE))
                values, at = windows(words, SEED_WORDS)
                owner = np.searchsorted(words.first, at, side="right") - 1
                row, place = part.column("row").to_numpy()[owner], at - words.first[owner]
                group = ((values >> np.uint64(40)) % np.uint64(groups)).astype(np.int32)
                order = np.argsort(group, kind="stable")
                found, first = np.unique(group[order], return_index=True)
                packs = []
                for own in np.split(order, first[1:]) if len(found) else []:
                    packs.append(
                        _packed(
                            {
                                "row": np.diff(row[own], prepend=0),
                                "at": np.diff(place[own], prepend=0).astype(np.int32),
                                "low": values[own].astype(np.uint32),
                                "high": (values[own] >> np.uint64(32)).astype(np.uint8),
                            }
                        )
                    )
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(packs, pa.binary())], ["group", "pack"])

    return rows.select("row", "text").mapInArrow(seed, "group int, pack binary")


def _first_places(table: pa.Table) -> pa.Table:
    """For each seed that an earlier row has, its place and the first place that has it."""
    packs = [pa.ipc.open_stream(pack.as_buffer()).read_all() for pack in table.column("pack").combine_chunks()]
    row, at = (np.concatenate([np.cumsum(pack.column(name).to_numpy()) for pack in packs]) for name in ("row", "at"))
    low, high = (np.concatenate([pack.column(name).to_numpy() for pack in packs]) for name in ("low", "high"))
    seed = low.astype(np.uint64) | (high.astype(np.uint64) << np.uint64(32))
    order = np.lexsort((at, row)) if (np.diff(row) < 0).any() else np.arange(len(row))
    order = order[np.argsort(seed[order], kind="stable")]
    seed, row, at = seed[order], row[order], at[order]
    start = np.flatnonzero(np.append(True, seed[1:] != seed[:-1]))
    first = np.repeat(start, np.diff(np.append(start, len(seed))))
    later = np.flatnonzero(row != row[first])
    later = later[np.lexsort((row[later], row[first[later]]))]
    first = first[later]
    return pa.table({"row": row[later], "source": row[first], "x": at[later].astype(np.int32), "y": at[first].astype(np.int32)})


def best_chains(anchors: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Split anchors (word, other word) into chains that rise in both texts.

    A chain gains a point for each new seed word and pays GAP_COST for each word that it passes over
    in either text. Only anchors up to LONGEST_GAP words back in both texts can come before another.
    """
    anchors = sorted(set(anchors))
    scores, before = [], []
    low = 0
    for i, (x, y) in enumerate(anchors):
        while anchors[low][0] < x - LONGEST_GAP:
            low += 1
        best, last = float(SEED_WORDS), -1
        for j in range(low, i):
            across, down = x - anchors[j][0], y - anchors[j][1]
            if across > 0 and 0 < down <= LONGEST_GAP:
                score = scores[j] + min(SEED_WORDS, across, down) - GAP_COST * (across + down)
                if score > best:
                    best, last = score, j
        scores.append(best)
        before.append(last)
    used, chains = [False] * len(anchors), []
    for end in sorted(range(len(anchors)), key=lambda i: -scores[i]):
        chain, i = [], end
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(anchors[i])
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Number of equal words at the start of both."""
    size = min(len(a), len(b))
    if not size:
        return 0
    unlike = a[:size] != b[:size]
    first = int(unlike.argmax())
    return first if unlike[first] else size


def _stretch(a: np.ndarray, b: np.ndarray, share: float) -> tuple[int, int]:
    """How far a passage goes on at the start of both, with the share `share` equal, and its equal words.

    The search ends where changes outweigh the equal words by LONGEST_DROP changes.
    """
    cost = share / max(1 - share, 1e-9)
    size, whole = 64, min(len(a), len(b))
    if not whole:
        return 0, 0
    while True:
        like = a[: min(size, whole)] == b[: min(size, whole)]
        score = np.where(like, 1.0, -cost).cumsum()
        dropped = np.maximum.accumulate(np.maximum(score, 0)) - score > LONGEST_DROP * cost
        end = int(dropped.argmax())
        if dropped[end] or size >= whole:
            break
        size *= 4
    score = score[:end] if dropped[end] else score
    best = int(score.argmax()) if len(score) else 0
    if not len(score) or score[best] <= 0:
        return 0, 0
    return best + 1, int(np.count_nonzero(like[: best + 1]))


def align_chain(
    chain: list[tuple[int, int]], own: np.ndarray, other: np.ndarray, share: float = 0.8
) -> tuple[int, int, int, int, int]:
    """First and last word in both texts and the number of equal words along a chain.

    Equally long gaps are compared word by word, others from both sides. Beyond both ends the
    passage goes on over changed words, as long as the share `share` is equal.
    """
    x, y = end = chain[0]
    back, matched = _stretch(own[:x][::-1], other[:y][::-1], share)
    first = (x - back, y - back)
    for x, y in chain:
        a, b = own[end[0] : x], other[end[1] : y]
        if len(a) == len(b):
            matched += int(np.count_nonzero(a == b)) if len(a) else 0
        else:
            ahead = _common(a, b)
            matched += ahead + _common(a[ahead:][::-1], b[ahead:][::-1])
        matched += min(SEED_WORDS, x + SEED_WORDS - end[0], y + SEED_WORDS - end[1])
        end = (x + SEED_WORDS, y + SEED_WORDS)
    ahead, equal = _stretch(own[end[0] :], other[end[1] :], share)
    return first[0], end[0] + ahead - 1, first[1], end[1] + ahead - 1, matched + equal


def widen(
    passage: tuple[int, int, int, int, int], own: np.ndarray, other: np.ndarray, words: int, share: float
) -> tuple[int, int, int, int, int]:
    """A short passage with the words around it that bring it to `words` words at the least changes.

    Both ends are equal words. The passage is returned as it is if the texts are too short for that.
    """
    first, last, other_first, other_last, matched = passage
    missing = words - max(last - first, other_last - other_first) - 1
    cost, sides = share / max(1 - share, 1e-9), []
    for a, b in ((own[:first][::-1], other[:other_first][::-1]), (own[last + 1 :], other[other_last + 1 :])):
        size = min(len(a), len(b), 2 * words)
        like = np.append(True, a[:size] == b[:size])
        equal = np.cumsum(like) - 1
        ends = np.flatnonzero(like)
        sides.append((ends, equal[ends], equal[ends] - cost * (ends - equal[ends])))
    (before, before_equal, before_score), (after, after_equal, after_score) = sides
    long = before[:, None] + after >= missing
    if not long.any():
        return passage
    i, j = np.unravel_index(np.where(long, before_score[:, None] + after_score, -np.inf).argmax(), long.shape)
    back, ahead = int(before[i]), int(after[j])
    matched += int(before_equal[i] + after_equal[j])
    return first - back, last + ahead, other_first - back, other_last + ahead, matched


def thin_runs(pair: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Places of anchors that cover the same words: of those that follow each other, each SEED_WORDS-th and the last.

    Returns them by pair, which is the number of the two texts that an anchor is of.
    """
    order = np.lexsort((x, x.astype(np.int64) - y, pair))
    start = np.ones(len(x), dtype=bool)
    start[1:] = (np.diff(x[order]) != 1) | (np.diff(y[order]) != 1) | (np.diff(pair[order]) != 0)
    first = np.flatnonzero(start)
    place = np.arange(len(x)) - np.repeat(first, np.diff(np.append(first, len(x))))
    return order[(place % SEED_WORDS == 0) | np.append(start[1:], True)]


def passages_between(
    anchors: list[tuple[int, int]], own: np.ndarray, other: np.ndarray, words: int, share: float
) -> Iterator[tuple[int, int, int, int, int]]:
    """Passages of at least `words` words along the chains of anchors, with the share `share` equal.

    A chain with too many changes is split at its widest gap, as its pieces may still be passages.
    """
    found = []
    wait = best_chains(anchors)[::-1]
    while wait:
        chain = wait.pop()
        passage = align_chain(chain, own, other, share)
        if max(passage[1] - passage[0], passage[3] - passage[2]) + 1 < words:
            passage = widen(passage, own, other, words, share)
        size = max(passage[1] - passage[0], passage[3] - passage[2]) + 1
        if size >= words and passage[4] >= share * size:
            if not any(p[0] <= passage[0] and passage[1] <= p[1] and p[2] <= passage[2] and passage[3] <= p[3] for p in found):
                found.append(passage)
                yield passage
        elif len(chain) > 1:
            places = np.array(chain)
            at = int(np.diff(places, axis=0).max(axis=1).argmax()) + 1
            wait += [chain[at:], chain[:at]]


def _pairs(places: DataFrame) -> DataFrame:
    """Pairs of rows with the number of their common `seeds`, and as `anchors` those that cover the same words."""

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = batch.column("anchors")
            seeds = anchors.value_lengths().to_numpy()
            pair = np.repeat(np.arange(len(seeds)), seeds)
            entries = anchors.flatten()
            kept = thin_runs(pair, *(column.to_numpy() for column in entries.flatten()))
            ends = np.append(0, np.cumsum(np.bincount(pair[kept], minlength=len(seeds)))).astype(np.int32)
            thinned = pa.ListArray.from_arrays(pa.array(ends), entries.take(pa.array(kept)))
            columns = [batch.column("row"), batch.column("source"), pa.array(seeds, pa.int32()), thinned]
            yield pa.RecordBatch.from_arrays(columns, ["row", "source", "seeds", "anchors"])

    pairs = places.groupBy("row", "source").agg(F.collect_list(F.struct("x", "y")).alias("anchors"))
    return pairs.mapInArrow(thin, "row long, source long, seeds int, anchors array<struct<x: int, y: int>>")


def _short_codes(rows: DataFrame) -> DataFrame:
    """One byte of each word's hash: equal words have equal bytes."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), byte_codes(WHITE_SPACE))
                codes = (words.hashes >> np.uint64(56)).astype(np.uint8).tobytes()
                ends = pa.py_buffer(words.first.astype(np.int32))
                packed = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, ends, pa.py_buffer(codes)])
                yield pa.RecordBatch.from_arrays([part.column("row"), packed], ["row", "words"])

    return rows.select("row", "text").mapInArrow(shorten, "row long, words binary")


def _hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words of texts or of packed bytes, and where each row begins."""
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        column = column.cast(pa.large_binary())
        ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        return np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8), ends
    words = split_words(column, byte_codes(WHITE_SPACE))
    return words.hashes, words.first


def _aligned(part: pa.RecordBatch, words: int, share: float) -> Iterator[Iterator[tuple[int, int, int, int, int]]]:
    """Passages of each pair of rows, from its `anchors` and the words of `own` and `other`."""
    (own, own_first), (other, other_first) = (_hashes(part.column(name)) for name in ("own", "other"))
    anchors = part.column("anchors")
    xs, ys = (column.to_numpy() for column in anchors.flatten().flatten())
    ends = np.append(0, np.cumsum(anchors.value_lengths().to_numpy()))
    for i, (low, high) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
        a, b = own[own_first[i] : own_first[i + 1]], other[other_first[i] : other_first[i + 1]]
        yield passages_between(list(zip(xs[low:high].tolist(), ys[low:high].tolist(), strict=True)), a, b, words, share)


def _with_words(pairs: DataFrame, rows: DataFrame, words: str) -> DataFrame:
    """Pairs with the column `words` of both rows, as `own` and `other`.

    Both sides have the same plan, so Spark shuffles the column once.
    """
    for number, side in (("row", "own"), ("source", "other")):
        texts = rows.select(F.col("row").alias(f"{side}_row"), F.col(words).alias(side))
        pairs = pairs.join(texts, F.col(number) == F.col(f"{side}_row")).drop(f"{side}_row")
    return pairs


def _likely_pairs(pairs: DataFrame, rows: DataFrame, words: int, share: float) -> DataFrame:
    """Pairs of rows that have a passage in common if words count as equal whose short codes are.

    More equal words never make a passage worse, so no passage is lost, and most pairs that share
    only a few words by chance are dropped before whole texts are sent. Pairs with as many seeds as
    an unchanged passage are kept without a look.
    """

    names = pairs.columns

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            many = batch.column("seeds").to_numpy() > words - SEED_WORDS
            found = zip(many.tolist(), _aligned(batch, words, share), strict=True)
            kept = pa.array([sure or any(True for _ in passages) for sure, passages in found], pa.bool_())
            yield batch.select(names).filter(kept)

    found = _with_words(pairs, _short_codes(rows), "words")
    return found.mapInArrow(choose, pairs.schema)


def find_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 40, share: float = 0.8
) -> DataFrame:
    """Find passages that a document has in common with an earlier one, up to small changes.

    A passage has at least `words` words, of which the share `share` is equal. Each seed points
    to the first row of the table that has it, so the result grows with the text and not with the
    number of pairs. So a passage is missed if it has no SEED_WORDS unchanged words in a row, or if
    all its seeds stand in still earlier rows. Returns for each passage the key, `other` (the earlier document's key), the
    first and last word in both, from 0, and `matched` words. Texts without repeated passages, null
    and short texts have no rows.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = store_numbered(rows, "row", "passages")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packs = _seeds(rows, size // GROUP_BYTES + 1)
    places = store(packs.groupBy("group").applyInArrow(_first_places, PLACES), "passage-seeds")
    pairs = store(_likely_pairs(_pairs(places), rows, words, share), "passage-pairs")
    pairs = _with_words(pairs, rows, "text")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "own"):
                found = [list(passages) for passages in _aligned(part, words, share)]
                kept = pa.array(np.repeat(np.arange(len(found)), [len(passages) for passages in found]))
                numbers = np.array([passage for passages in found for passage in passages], dtype=np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays(
                    [part.column("row").take(kept), part.column("source").take(kept), *map(pa.array, numbers)],
                    ["row", "source", "first", "last", "other_first", "other_last", "matched"],
                )

    found = pairs.mapInArrow(align, f"row long, source long, {PASSAGE}")
    keys = rows.select("row", "key")
    found = found.join(keys, "row").join(keys.select(F.col("row").alias("source"), F.col("key").alias("other")), "source")
    return found.select(F.col("key").alias(key), "other", *[name.split()[0] for name in PASSAGE.split(", ")]).distinct()
