"""Vectorised word hashing over Arrow string columns.

Texts are read as the UTF-8 bytes that Arrow already holds, so a batch of documents becomes a
few numpy passes instead of a Python loop over words. Every separator class used here is made
of ASCII characters, hence a byte that continues a character never splits a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    values = np.asarray(values, dtype=np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_codes(separators: bytes) -> np.ndarray:
    """A 64-bit code for each byte: 0 for separators, and A-Z coded as a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    codes[list(separators)] = 0
    codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


@cache
def _power_table(base: int) -> np.ndarray:
    table = np.full(BLOCK_BYTES + 1, base, dtype=np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


class Words(NamedTuple):
    """Words of several texts, one after another. Those of text i are first[i]:first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    data: np.ndarray
    text_first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and the offset where each row begins; null rows are empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.empty(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice hold `most` bytes at most, or are a single row."""
    _, first = text_bytes(batch.column(text))
    row = 0
    while row < batch.num_rows:
        last = int(np.searchsorted(first, first[row] + most, side="right")) - 1
        last = min(max(last, row + 1), batch.num_rows)
        yield batch.slice(row, last - row)
        row = last


def split_words(column: pa.Array, codes: np.ndarray) -> Words:
    """Hash every maximal run of bytes that `codes` doesn't mark as separators."""
    data, text_first = text_bytes(column)
    inside = (codes != 0)[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    borders = text_first[:-1][np.diff(text_first) > 0]
    starts[borders] = inside[borders]
    begin = np.flatnonzero(starts)
    hashes = np.empty(len(begin), dtype=np.uint64)
    ends = np.append(begin[1:], len(data))
    word = 0
    while word < len(begin):
        last = int(np.searchsorted(ends, begin[word] + BLOCK_BYTES, side="right"))
        if last <= word:
            hashes[word] = _long_word(data[begin[word] : ends[word]], codes)
            word += 1
            continue
        low = begin[word]
        part = codes[data[low : ends[last - 1]]]
        part *= _power_table(_BASE)[: len(part)]
        at = begin[word:last] - low
        hashes[word:last] = np.add.reduceat(part, at) * _power_table(_BASE_INVERSE)[at]
        word = last
    return Words(mix(hashes), np.searchsorted(begin, text_first), begin, data, text_first)


def _long_word(data: np.ndarray, codes: np.ndarray) -> int:
    total = 0
    for low in range(0, len(data), BLOCK_BYTES):
        part = codes[data[low : low + BLOCK_BYTES]]
        part *= _power_table(_BASE)[: len(part)]
        total += int(part.sum(dtype=np.uint64)) * pow(_BASE, low, 1 << 64)
    return total % (1 << 64)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all `size` consecutive words within a text, and the word where each begins."""
    count = len(words.hashes) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total *= np.uint64(_BASE)
        total += words.hashes[k : k + count]
    whole = np.ones(count, dtype=bool)
    for k in range(1, size):
        cut = words.first[1:-1] - k
        whole[cut[(cut >= 0) & (cut < count)]] = False
    at = np.flatnonzero(whole)
    return mix(total[at]), at


def text_of(words: Words, low: int, high: int, separators: bytes) -> bytes:
    """Words low to high - 1 in lower case, joined by single spaces, as the text has them."""
    end = words.begin[high] if high < len(words.begin) else len(words.data)
    text = np.searchsorted(words.text_first, words.begin[low], side="right")
    raw = words.data[words.begin[low] : min(end, words.text_first[text])].tobytes().lower()
    return b" ".join(part for part in raw.translate(_spaces(separators)).split(b" ") if part)


@cache
def _spaces(separators: bytes) -> bytes:
    return bytes(0x20 if b in separators else b for b in range(256))
