"""Stretches of a text that repeat themselves: a phrase said again and again, or a looping passage.

Words are appended to a `SquareCatcher`, which keeps a catcher over each completed block of 2, 4, 8,
... words. A catcher watches the words that follow its block. When the last words appended equal the
block, a comparison starts: words are compared with those the same distance earlier, back from the
block and on with each word appended. Once it spans twice the distance it has caught a square, and
overlapping squares with the same distance are one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import WHITE_SPACE, mix, slices, split_words

#: Shorter repetitions are ordinary language, such as "very, very good".
LEAST_LENGTH = 12
#: Words whose comparisons advance together.
STRETCH = 1 << 18
RUN = "struct<start: long, length: long, period: long>"

_STEP = np.uint64(0x9E3779B97F4A7C15)


class SquareCatcher:
    """Finds the runs of a sequence of word codes that is appended piece by piece.

    A run is a stretch with smallest period p, of at least LEAST_LENGTH and 2 * p words, that can't be
    extended. The pieces may have any size, down to single words, and don't change the result. No
    period above `longest` is looked for. Memory follows the number of words.
    """

    def __init__(self, longest: int):
        self.longest = longest
        self.words = np.empty(0, dtype=np.uint64)
        self.runs: list[tuple[int, int, int]] = []
        self.open: dict[tuple[int, int], int] = {}
        self.reach = np.empty(0, dtype=np.int64)
        self.period = np.empty(0, dtype=np.int64)
        self.blocks: list[np.ndarray] = []
        self.tails: list[np.ndarray] = []

    def append(self, words: np.ndarray) -> None:
        before = len(self.words)
        self.words = np.concatenate([self.words, words])
        self.reach = np.concatenate([self.reach, np.zeros(len(words), dtype=np.int64)])
        self.period = np.concatenate([self.period, np.ones(len(words), dtype=np.int64)])
        waiting, self.open = self.open, {}
        for (start, distance), end in waiting.items():
            self._compared(start, self._forward(end, distance), distance)
        level, size, windows = 0, 1, words
        while 4 * size <= max(2 * self.longest, 4):
            if level == len(self.tails):
                self.tails.append(np.empty(0, dtype=np.uint64))
                self.blocks.append(np.empty(0, dtype=np.uint64))
            known = np.concatenate([self.tails[level], windows])
            self.tails[level] = known[max(len(known) - 2 * size + 1, 0) :]
            if len(known) <= size:
                break
            windows = mix(known[:-size] * _STEP + known[size:])
            size, level = 2 * size, level + 1
            first = len(self.words) - size + 1 - len(windows)
            fresh = max(before - size + 1, 0) - first
            windows, first = windows[fresh:], first + fresh
            self._watch(level, size, windows, first)

    def _watch(self, level: int, size: int, windows: np.ndarray, first: int) -> None:
        """Compare the windows that were just completed with the blocks that watch for them."""
        complete = windows[-first % size :: size]
        self.blocks[level - 1] = blocks = np.concatenate([self.blocks[level - 1], complete])
        at = np.arange(first, first + len(windows))
        nearest, steps = (1, 4) if size == 2 else (2 * size, 2)
        found = []
        for step in range(steps):
            block = (at - nearest) // size - step
            known = max(int(np.searchsorted(block, 0)), 0)
            equal = known + np.flatnonzero(blocks[block[known:]] == windows[known:])
            found.append(np.stack([at[equal] - block[equal] * size, block[equal] * size]))
        distance, begin = np.concatenate(found, axis=1)
        caught = (self.reach[begin] >= begin + distance + size) & (distance % self.period[begin] == 0)
        distance, begin = distance[~caught], begin[~caught]
        order = np.lexsort((begin, distance))
        distance, begin = distance[order], begin[order]
        follows = (np.diff(distance, prepend=-1) == 0) & (np.diff(begin, prepend=-1) == size)
        for d, b in zip(distance[~follows].tolist(), begin[~follows].tolist(), strict=True):
            if self.reach[b] >= b + d + size and d % self.period[b] == 0:
                continue
            start = self._backward(b, d)
            if (start, d) not in self.open:
                self._compared(start, self._forward(b, d), d)

    def _forward(self, at: int, distance: int) -> int:
        """The first word from `at` on that differs from the word `distance` later."""
        step, last = 32, len(self.words) - distance
        while at < last:
            end = min(at + step, last)
            differs = self.words[at:end] != self.words[at + distance : end + distance]
            if differs.any():
                return at + int(differs.argmax())
            at, step = end, 2 * step
        return at

    def _backward(self, at: int, distance: int) -> int:
        """The first word of the stretch before `at` that equals the words `distance` later."""
        step = 32
        while at > 0:
            low = max(at - step, 0)
            differs = self.words[low:at] != self.words[low + distance : at + distance]
            if differs.any():
                return at - int(differs[::-1].argmax())
            at, step = low, 2 * step
        return at

    def _compared(self, start: int, end: int, distance: int) -> None:
        """Words start to end - 1 equal those `distance` later: note a run, or go on when words follow."""
        stop = end + distance
        if stop == len(self.words):
            self.open[start, distance] = end
        if stop - start < max(2 * distance, LEAST_LENGTH):
            return
        if self.reach[start] >= stop and distance % self.period[start] == 0 and distance > self.period[start]:
            return
        if stop < len(self.words):
            self.runs.append((start, stop - start, distance))
        further = self.reach[start:stop] < stop
        self.reach[start:stop][further] = stop
        self.period[start:stop][further] = distance

    def finish(self) -> np.ndarray:
        """All runs as rows of start, length and period, by start and then period."""
        ended = [(s, e + d - s, d) for (s, d), e in self.open.items() if e + d - s >= max(2 * d, LEAST_LENGTH)]
        runs = np.array(self.runs + ended, dtype=np.int64).reshape(-1, 3)
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        same = (np.diff(runs[:, 0], prepend=-1) == 0) & (np.diff(runs[:, 1], prepend=-1) == 0)
        return runs[~same]


def _codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    codes[list(WHITE_SPACE)] = 0
    return codes


def _runs_of_texts(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Runs of several texts, one after another; words first[i] to first[i + 1] - 1 are text i."""
    texts = len(first) - 1
    ends = mix(np.arange(texts, dtype=np.uint64) + np.uint64(1 << 63))
    words = np.insert(hashes, first[1:], ends)
    catcher = SquareCatcher(int(np.diff(first).max(initial=0)) // 2)
    for low in range(0, len(words), STRETCH):
        catcher.append(words[low : low + STRETCH])
    runs = catcher.finish()
    runs[:, 0] -= np.searchsorted(first[1:] + np.arange(texts), runs[:, 0])
    return runs


def _without(repeated: np.ndarray, inside: np.ndarray, begin: np.ndarray, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts without the repeated words, one space between words, and where each begins."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.view(np.int8), [0]])) == -1)
    end = np.minimum(edges[np.searchsorted(edges, begin, side="right")], borders[np.searchsorted(borders, begin, side="right")])
    begin, end = begin[~repeated], end[~repeated]
    text = np.searchsorted(borders, begin, side="right")
    followed = end[:-1][text[:-1] == text[1:]]
    change = np.zeros(len(data) + 1, dtype=np.int8)
    change[begin] += 1
    np.subtract.at(change, end, 1)
    kept = np.cumsum(change, dtype=np.int8)[:-1].astype(bool)
    kept[followed] = True
    data = data.copy()
    data[followed] = 0x20
    return data[kept], np.concatenate([[0], np.cumsum(kept)])[borders]


def find_periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find all runs of each whole text, and the text that remains when each run is said once.

    Words are separated by ASCII white space and equal if their bytes are. Returns the key, `n_words`,
    `runs` (structs of start, length and period in words, by start and then period) and `collapsed`:
    the words joined by one space, without those that a run contains after its first period. A row for
    each row of `docs`; null and empty texts have no words, no runs and an empty `collapsed`. Other
    columns of `docs` are not read.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _codes()
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                words = split_words(part.column("text"), codes)
                runs = _runs_of_texts(words.hashes, words.first)
                depth = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
                np.subtract.at(depth, runs[:, 0] + runs[:, 1], 1)
                repeated = np.cumsum(depth)[:-1] > 0
                inside = (codes != 0)[words.data]
                data, begin = _without(repeated, inside, words.begin, words.data, words.text_first)
                document = np.searchsorted(words.first, runs[:, 0], side="right") - 1
                runs[:, 0] -= words.first[document]
                offsets = np.searchsorted(document, np.arange(part.num_rows + 1)).astype(np.int32)
                columns = [pa.array(np.ascontiguousarray(column)) for column in runs.T]
                found = pa.StructArray.from_arrays(columns, ["start", "length", "period"])
                collapsed = pa.Array.from_buffers(
                    pa.string(), part.num_rows, [None, pa.py_buffer(begin.astype(np.int32)), pa.py_buffer(data)]
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(offsets), found), collapsed],
                    ["key", "n_words", "runs", "collapsed"],
                )

    found = rows.mapInArrow(find, f"key {kind}, n_words long, runs array<{RUN}>, collapsed string")
    return found.withColumnRenamed("key", key)
