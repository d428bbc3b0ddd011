"""Near-duplicate groups against comparing every pair of documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from eventide.llm import queries, shingle_join
from eventide.llm.components import connected_components
from tests.llm.conftest import document_rows, near, prose


def shingles(text: str | None) -> set:
    own = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(own[i : i + 5]) for i in range(len(own) - 4)} or ({tuple(own)} if own else set())


def groups(rows: list[tuple]) -> list[tuple]:
    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    least: dict[int, int] = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            least[find(i)] = min(key, least.get(find(i), key))
    return sorted(((key, len(s), least.get(find(i))) for i, ((key, _), s) in enumerate(zip(rows, sets, strict=True))), key=repr)


def test_groups_of_the_corpus(spark, corpus):
    found = sorted((tuple(row) for row in queries.similar_documents(spark, corpus).collect()), key=repr)
    assert found == groups([(row[0], row[1]) for row in document_rows()])


@pytest.mark.parametrize("block", [1000, 7])
def test_groups_on_the_threshold(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    source, texts = random.Random(block), []
    for seed in range(60):
        base = prose(1000 + seed, source.choice([8, 9, 13, 20, 36, 60, 130, 260, 700]))
        texts += [near(base, k, source.randrange(1 + len(base.split()) // 40 + 1)) for k in range(source.randrange(1, 9))]
        texts.append(" ".join(base.split()[source.randrange(3) :]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(3)
    linked = shingle_join.link_similar_documents(docs)
    expected = groups(list(enumerate(texts)))
    found = linked.select("doc_id", "size", "component").collect()
    assert sorted(map(tuple, found), key=repr) == expected
    assert linked.where("first").count() == len({component for *_, component in expected})


def test_links_are_exact():
    source = np.random.default_rng(3)
    sets = [np.unique(source.integers(0, 60, 40)) for _ in range(30)]
    found = shingle_join.links_between(sets[:12], sets[12:], 50)
    for i, a in enumerate(sets[:12]):
        for j, b in enumerate(sets[12:]):
            assert found[i, j] == (100 * len(np.intersect1d(a, b)) >= 50 * len(np.union1d(a, b)))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 199), (199, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 150)} | {200: 199}
    assert dict(tuple(row) for row in found.collect()) == expected


def test_empty_tables(spark, empty_corpus):
    assert queries.similar_documents(spark, empty_corpus).count() == 0
