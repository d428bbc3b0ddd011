"""Token ids of documents in raw binary files, with an index that finds a document by its key.

A store is a folder. `ids` has the payloads: the ids of one document after another, in ascending order
of their keys, as little-endian unsigned integers of 2 bytes, or 4 where the vocabulary needs them.
Beside each payload lies its index, a minimal perfect hash of the keys: a few bit arrays give every key
a slot of its own, without gaps, and the slot has a fingerprint of the key and its place in the payload.
`shards` is a small table that lists the files which belong to the store, in order.
"""

from __future__ import annotations

import io
import os
import re
import uuid
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.piece_encoder import PieceEncoder
from eventide.llm.words import mix, slices

#: A payload ends when it has so many ids or documents, so that an index stays small.
SHARD_IDS, SHARD_DOCUMENTS = 1 << 25, 1 << 19
#: Ids that are read from a payload at a time.
READ_IDS = 1 << 21
SHARD = "task int, part int, name string, ids long, least long, most long"


@cache
def _encoder(path: str) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(Tokenizer.from_file(path))


def _hashes(keys: np.ndarray, missing: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key for each seed; null keys have one of their own."""
    salt = mix(np.array([2 * seed + 1, 2 * seed + 2], dtype=np.uint64))
    return mix(mix(keys.view(np.uint64)) ^ salt[missing.astype(np.int8)])


def build_slots(keys: np.ndarray, missing: np.ndarray) -> list[np.ndarray]:
    """Bit arrays that give each of the distinct keys a slot.

    In each round the keys that are alone at their place get it, and the others go on to the next
    bit array, which has two places for each of them.
    """
    rounds = []
    while len(keys):
        size = 2 * len(keys)
        place = (_hashes(keys, missing, len(rounds)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(place, minlength=size) == 1
        rounds.append(alone)
        left = ~alone[place]
        keys, missing = keys[left], missing[left]
    return rounds


def find_slots(rounds: list[np.ndarray], keys: np.ndarray, missing: np.ndarray) -> np.ndarray:
    """The slot of each key. Keys that the bit arrays weren't built from get -1 or any slot."""
    slots = np.full(len(keys), -1, dtype=np.int64)
    before = 0
    for seed, alone in enumerate(rounds):
        rank = np.cumsum(alone)
        open_ = np.flatnonzero(slots < 0)
        place = (_hashes(keys[open_], missing[open_], seed) % np.uint64(len(alone))).astype(np.int64)
        hit = alone[place]
        slots[open_[hit]] = before + rank[place[hit]] - 1
        before += int(rank[-1])
    return slots


def _fingerprints(keys: np.ndarray, missing: np.ndarray) -> np.ndarray:
    return (_hashes(keys, missing, 1 << 20) >> np.uint64(32)).astype(np.uint32)


class ShardIndex:
    """Finds the documents of a payload by key. Documents with equal keys lie side by side."""

    def __init__(self, rounds: list[np.ndarray], fingerprints: np.ndarray, places: np.ndarray, begin: np.ndarray):
        self.rounds, self.fingerprints, self.places, self.begin = rounds, fingerprints, places, begin

    @classmethod
    def build(cls, keys: np.ndarray, missing: np.ndarray, sizes: np.ndarray) -> ShardIndex:
        """`keys`, ascending with nulls first, and the number of ids of each document."""
        changes = np.ones(len(keys), dtype=bool)
        changes[1:] = (keys[1:] != keys[:-1]) | (missing[1:] != missing[:-1])
        first = np.flatnonzero(changes)
        rounds = build_slots(keys[first], missing[first])
        slots = find_slots(rounds, keys[first], missing[first])
        fingerprints, places = np.empty(len(first), dtype=np.uint32), np.empty((len(first), 2), dtype=np.int64)
        fingerprints[slots] = _fingerprints(keys[first], missing[first])
        places[slots] = np.stack([first, np.append(first, len(keys))[1:]], axis=1)
        return cls(rounds, fingerprints, places, np.concatenate([[0], np.cumsum(sizes)]))

    def find(self, keys: np.ndarray, missing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last + 1 document of each key; both are 0 if there is none.

        One in four billion keys that aren't there is taken for another.
        """
        if not len(self.places):
            return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=np.int64)
        slots = find_slots(self.rounds, keys, missing)
        there = (slots >= 0) & (self.fingerprints[slots] == _fingerprints(keys, missing))
        first, end = np.where(there[:, None], self.places[slots], 0).T
        return first, end

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        bits = np.packbits(np.concatenate([*self.rounds, np.empty(0, dtype=bool)]))
        rounds = np.array([len(alone) for alone in self.rounds], dtype=np.int64)
        np.savez(out, bits=bits, rounds=rounds, fingerprints=self.fingerprints, places=self.places, begin=self.begin)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> ShardIndex:
        held = np.load(io.BytesIO(data))
        sizes = np.cumsum(held["rounds"])
        bits = np.unpackbits(held["bits"], count=int(sizes[-1]) if len(sizes) else 0).astype(bool)
        return cls(np.split(bits, sizes[:-1]) if len(sizes) else [], held["fingerprints"], held["places"], held["begin"])


def _files(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def _keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    missing = column.is_null().to_numpy(zero_copy_only=False)
    return column.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False).copy(), missing


class _ShardWriter:
    """Writes a payload and its index. Names are new each time, so a repeated task harms nothing."""

    def __init__(self, folder: str, task: int, part: int, width: str):
        self.files, path = _files(folder)
        self.files.create_dir(f"{path}/ids", recursive=True)
        self.task, self.part, self.width = task, part, width
        self.name = f"{task:06d}-{part:04d}-{uuid.uuid4().hex[:12]}"
        self.path = f"{path}/ids/{self.name}"
        self.payload = self.files.open_output_stream(f"{self.path}.ids")
        self.held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.ids = self.documents = 0

    def add(self, keys: np.ndarray, missing: np.ndarray, ids: np.ndarray, first: np.ndarray) -> None:
        self.payload.write(ids.astype(self.width).tobytes())
        self.held.append((keys, missing, np.diff(first)))
        self.ids += len(ids)
        self.documents += len(keys)

    def close(self) -> pa.RecordBatch:
        self.payload.close()
        keys, missing, sizes = map(np.concatenate, zip(*self.held, strict=True))
        with self.files.open_output_stream(f"{self.path}.index") as out:
            out.write(ShardIndex.build(keys, missing, sizes).to_bytes())
        ends = [None if missing[i] else int(keys[i]) for i in (0, -1)]
        row = [self.task, self.part, self.name, self.ids, *ends]
        kinds = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        names = [field.split()[0] for field in SHARD.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text and write the ids to a new store in `folder`, in ascending order of the keys.

    `tokenizer` is the path of a tokenizer file that every machine has. The id `end` follows each
    document; null and empty texts have no other. Keys are integers. Documents with equal keys stand
    side by side, ordered by a hash of their text, and those without a key come first. `folder` must be
    a path or address that Arrow can open, such as a shared mount, `hdfs://` or `s3://`. Files of a task
    that was lost and repeated stay in the folder, but the table `shards` doesn't list them. Other
    columns of `docs` are not read.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    rows = rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        width = "<u2" if max(end, len(encoder.token_bytes) - 1) < 1 << 16 else "<u4"
        task, part, shard = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            for piece in slices(batch, "text"):
                ids, first = encoder.encode(piece.column("text"))
                ids = np.insert(ids, first[1:], end)
                shard = shard or _ShardWriter(folder, task, part, width)
                shard.add(*_keys(piece.column("key")), ids, first + np.arange(len(first)))
                if shard.ids >= SHARD_IDS or shard.documents >= SHARD_DOCUMENTS:
                    yield shard.close()
                    part, shard = part + 1, None
        if shard:
            yield shard.close()

    rows.mapInArrow(write, SHARD).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """Look up documents in a store by their keys, through its indexes.

    Returns the key, `start` (the number of ids of all documents before it), `n_tokens` and `ids`
    (little-endian unsigned integers of 4 bytes): a row for each stored document whose key occurs in
    `keys`. Each task gets a range of keys and the list of shards, one short row for up to 33 million
    ids, and reads no payload but that of its documents.
    """
    listed = spark.read.parquet(f"{folder}/shards").orderBy("task", "part").collect()
    lowest = np.iinfo(np.int64).min
    least, most = (np.array([lowest if v is None else v for v in (r[side] for r in listed)], dtype=np.int64) for side in ("least", "most"))
    start = np.cumsum([0, *(r["ids"] for r in listed)])
    names = [r["name"] for r in listed]
    asked = keys.select(F.col(key).cast("long").alias("key")).distinct()
    asked = asked.repartitionByRange("key").sortWithinPartitions("key")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _files(folder)

        @lru_cache(maxsize=2)
        def index(name: str) -> ShardIndex:
            with files.open_input_stream(f"{path}/ids/{name}.index") as held:
                return ShardIndex.from_bytes(held.read())

        for batch in batches:
            wanted, missing = _keys(batch.column("key"))
            wanted[missing] = lowest
            first = np.searchsorted(most, wanted, side="left")
            end = np.searchsorted(least, wanted, side="right")
            for shard in range(int(first.min(initial=0)), int(end.max(initial=0))):
                inside = np.flatnonzero((first <= shard) & (shard < end))
                if len(inside):
                    found = index(names[shard])
                    keys_here = np.where(missing[inside], 0, wanted[inside])
                    low, high = found.find(keys_here, missing[inside])
                    count = high - low
                    row = np.repeat(inside, count)
                    document = np.arange(len(row)) + np.repeat(low - (np.cumsum(count) - count), count)
                    with files.open_input_file(f"{path}/ids/{names[shard]}.ids") as payload:
                        yield from _documents(payload, found.begin, document, batch.column("key").take(pa.array(row)), int(start[shard]))

    found = asked.mapInArrow(read, "key long, start long, n_tokens long, ids binary")
    return found.withColumnRenamed("key", key)


def _documents(payload: pa.NativeFile, begin: np.ndarray, document: np.ndarray, keys: pa.Array, start: int) -> Iterator[pa.RecordBatch]:
    """Read documents in ascending order; neighbours share a read."""
    width = payload.size() // max(int(begin[-1]), 1)
    at = 0
    while at < len(document):
        last = at + 1
        while last < len(document) and document[last] == document[last - 1] + 1 and begin[document[last] + 1] - begin[document[at]] <= READ_IDS:
            last += 1
        low, high = begin[document[at]], begin[document[last - 1] + 1]
        ids = np.frombuffer(payload.read_at(int(high - low) * width, int(low) * width), dtype=f"<u{width}").astype("<u4")
        first = begin[document[at:last]]
        offsets = (4 * (np.append(first, high) - low)).astype(np.int32)
        texts = pa.Array.from_buffers(pa.binary(), last - at, [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
        columns = [keys.slice(at, last - at), pa.array(first + start), pa.array(np.diff(offsets).astype(np.int64) // 4), texts]
        yield pa.RecordBatch.from_arrays(columns, ["key", "start", "n_tokens", "ids"])
        at = last
