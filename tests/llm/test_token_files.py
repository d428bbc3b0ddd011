"""Token files against the tokenizer itself, and their index against a dictionary. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventide.llm import piece_encoder, token_files
from eventide.llm.byte_pair import build_tokenizer, read_ranks

PARTS = [*"abZ.,;'!-_ \n\t\r7é漢🎉\x00\x1c\x85  　", "  ", "\n\n", " the", "'s", "'ll", "'S", " <|endoftext|>", "word", "ß", "٣"]


def odd_texts(seed: int, count: int) -> list[str | None]:
    source = random.Random(seed)
    texts = ["".join(source.choices(PARTS, k=source.randrange(40))) for _ in range(count)]
    return [None, "", *texts, "x" * 5000, "some words again and again, " * 3000]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("kept", [piece_encoder.KEPT_PIECES, 20])
def test_pieces_give_the_ids_of_whole_texts(path, kept, monkeypatch):
    monkeypatch.setattr(piece_encoder, "KEPT_PIECES", kept)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    for tokenizer in (Tokenizer.from_file(path), build_tokenizer(read_ranks(ranks))):
        encoder = piece_encoder.PieceEncoder(tokenizer)
        for seed in range(8):
            texts = odd_texts(seed, 1500)
            ids, first = encoder.encode(pa.array(texts).slice(1))
            want = [e.ids for e in tokenizer.encode_batch([t or "" for t in texts[1:]], add_special_tokens=False)]
            for i, expected in enumerate(want):
                assert ids[first[i] : first[i + 1]].tolist() == expected, repr(texts[1 + i])


def test_every_key_has_a_slot_of_its_own():
    source = np.random.default_rng(1)
    for size in (0, 1, 2, 3000):
        keys = np.unique(source.integers(-(1 << 62), 1 << 62, size))
        missing = np.zeros(len(keys), dtype=bool)
        if len(keys):
            missing[0], keys[0] = True, 0
        rounds = token_files.build_slots(keys, missing)
        assert sorted(token_files.find_slots(rounds, keys, missing)) == list(range(len(keys)))
        sizes = source.integers(1, 9, len(keys))
        index = token_files.ShardIndex.from_bytes(token_files.ShardIndex.build(keys, missing, sizes).to_bytes())
        first, end = index.find(np.append(keys, 5), np.append(missing, False))
        assert first.tolist() == [*range(len(keys)), 0] and end.tolist() == [*range(1, len(keys) + 1), 0]


@pytest.mark.parametrize("shard_ids", [token_files.SHARD_IDS, 500])
def test_documents_come_back_by_key(spark, path, tmp_path, monkeypatch, shard_ids):
    texts = odd_texts(9, 300)
    source = random.Random(3)
    keys = [source.choice([None, 7, -5, -(1 << 63), *range(1000, 2000)]) for _ in texts]
    docs = spark.createDataFrame(list(zip(keys, texts, [0] * len(keys), strict=True)), "id long, body string, start int").repartition(5)
    # The limit reaches the tasks with the function that they run.
    monkeypatch.setitem(token_files.write_token_files.__globals__, "SHARD_IDS", shard_ids)
    token_files.write_token_files(docs, f"{tmp_path}/store", path, end=2, key="id", text="body")
    asked = docs.select("id").union(spark.createDataFrame([(3,), (None,)], "id long"))
    rows = token_files.read_token_files(spark, f"{tmp_path}/store", asked, key="id").collect()
    rows.sort(key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(path)
    order = lambda key: (key is not None, key or 0)
    assert [r.id for r in rows] == sorted(keys, key=order)
    at = 0
    for row in rows:
        assert (row.start, row.n_tokens) == (at, len(row.ids) // 4)
        at += row.n_tokens
    found = sorted((order(r.id), np.frombuffer(r.ids, "<u4").tolist()) for r in rows)
    want = [(order(k), [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for k, t in zip(keys, texts, strict=True)]
    assert found == sorted(want)


def test_an_empty_store(spark, path, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, f"{tmp_path}/store", path, end=2)
    assert token_files.read_token_files(spark, f"{tmp_path}/store", docs).count() == 0
