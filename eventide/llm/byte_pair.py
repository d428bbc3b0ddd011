"""Byte-level byte-pair encoding of texts to token ids, and back to the same bytes."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from eventide.llm.piece_encoder import PieceEncoder
from eventide.llm.words import slices

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and rank of each line of a rank file."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens that become `token` when its bytes are merged by rank."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:], strict=False)]
        at = pairs.index(min(pairs))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def build_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A byte-level tokenizer whose merges are those that the ranks imply."""
    characters = byte_characters()
    spell = lambda token: "".join(characters[b] for b in token)
    longer = sorted((t for t in ranks if len(t) > 1), key=ranks.__getitem__)
    merges = [tuple(map(spell, _last_merge(token, ranks))) for token in longer]
    vocabulary = {spell(token): rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


@cache
def _encoder(path: str) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(build_tokenizer(read_ranks(path)))


@cache
def _token_bytes(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all tokens by id, and the offset where those of each id begin."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    first = np.cumsum([0, *map(len, tokens)])
    return np.frombuffer(b"".join(tokens), dtype=np.uint8), first


def decode_ids(ids: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the tokens, one after another, and the offset where those of each token begin."""
    table, first = _token_bytes(path)
    sizes = first[ids + 1] - first[ids]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return table[np.arange(ends[-1]) + np.repeat(first[ids] - ends[:-1], sizes)], ends


def encode_texts(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, without special tokens.

    `ranks` is the path of a rank file that every machine has. Returns the key, `ids` and
    `characters` (for each token, the character of the text where its first byte lies; tokens
    that split a character share it), a row for each row of `docs`. Null and empty texts have no
    tokens. Other columns of `docs` are not read.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                ids, first = encoder.encode(part.column("text"))
                data, begin = decode_ids(ids, ranks)
                character = np.cumsum((data & 0xC0) != 0x80) - 1
                character = character[begin[:-1]]
                character -= np.repeat(_at(character, first), np.diff(first))
                offsets = pa.array(first.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key"),
                        pa.ListArray.from_arrays(offsets, pa.array(ids)),
                        pa.ListArray.from_arrays(offsets, pa.array(character.astype(np.int32))),
                    ],
                    ["key", "ids", "characters"],
                )

    encoded = rows.mapInArrow(encode, f"key {kind}, ids array<int>, characters array<int>")
    return encoded.withColumnRenamed("key", key)


def _at(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.append(values, 0)[first[:-1]]


def decode_texts(encoded: DataFrame, ranks: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Turn arrays of ids back into the bytes that they stand for.

    Returns the key and `bytes`. Ids that begin or end inside a character give its bytes as they
    are, so that neighbouring arrays can be joined again. Null arrays give no bytes.
    """
    rows = encoded.select(F.col(key).alias("key"), F.col(ids).cast("array<int>").alias("ids"))
    kind = rows.schema["key"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                lists = part.column("ids")
                data, begin = decode_ids(lists.flatten().to_numpy(zero_copy_only=False), ranks)
                sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                first = begin[np.concatenate([[0], np.cumsum(sizes)])].astype(np.int32)
                texts = pa.Array.from_buffers(
                    pa.binary(), len(lists), [None, pa.py_buffer(first), pa.py_buffer(data)]
                )
                yield pa.RecordBatch.from_arrays([part.column("key"), texts], ["key", "bytes"])

    return rows.mapInArrow(decode, f"key {kind}, bytes binary").withColumnRenamed("key", key)
