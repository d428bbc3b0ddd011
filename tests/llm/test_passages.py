"""Repeated passages that the tests plant in made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from eventide.llm import passages, queries
from tests.llm.conftest import near, prose


def test_planted_passages_are_found(spark):
    planted = prose(500, 60).replace("\n", " ").strip()
    rows = [(i, f"{prose(i, 30 + i)} {near(planted, i, i % 4)} {prose(900 + i, 40)}") for i in range(12)]
    rows += [(20 + i, prose(300 + i, 200)) for i in range(12)] + [(40, None), (41, ""), (42, planted[:90])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    found = passages.find_repeated_passages(docs).collect()
    assert {row.doc_id for row in found} | {row.other for row in found} == set(range(12))
    texts = dict(rows)
    for row in found:
        own, other = texts[row.doc_id].split(), texts[row.other].split()
        a, b = own[row.first : row.last + 1], other[row.other_first : row.other_last + 1]
        assert a[0] == b[0] and a[-1] == b[-1]
        assert row.matched <= min(len(a), len(b)) and 40 <= max(len(a), len(b)) <= 62


@pytest.mark.parametrize("changed", [5, 10, 15])
def test_edited_passages_are_found(spark, changed):
    """Passages of 60 words in made-up texts, of which some percent of the words are replaced.

    All that have a seed's length of unchanged words must be found.
    """
    source, rows, expected = random.Random(changed), [], set()
    for i in range(100):
        words = prose(2000 + i, 60).split()
        edited = list(words)
        places = sorted(source.sample(range(60), 60 * changed // 100))
        for at in places:
            edited[at] = f"edit{at}"
        if max(np.diff([-1, *places, 60])) > passages.SEED_WORDS:
            expected.add((1000 + i, i))
        for key, passage in ((i, words), (1000 + i, edited)):
            rows.append((key, " ".join([prose(5000 + key, 50), *passage, prose(9000 + key, 50)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).sortWithinPartitions("doc_id")
    found = {(row.doc_id, row.other) for row in passages.find_repeated_passages(docs).collect()}
    assert expected <= found <= {(1000 + i, i) for i in range(100)}
    assert len(expected) > 75


def test_chains_rise_and_pay_for_gaps():
    line = [(10 * i, 10 * i + 3) for i in range(6)]
    chains = passages.best_chains([*line, (25, 900), (300, 303), (5, 50)])
    assert chains[0] == line
    assert [(300, 303)] in chains
    assert sorted(a for chain in chains for a in chain) == sorted([*line, (25, 900), (300, 303), (5, 50)])


def test_a_long_match_does_not_hide_later_ones():
    long = [(i, i) for i in range(0, 293, 8)]
    later = [(i, i) for i in range(350, 490, 20)]
    assert sorted(passages.best_chains([*long, *later])) == [long, later]


def test_alignment_counts_equal_words():
    own, other = np.arange(60), np.arange(100, 170)
    other[5:65] = own
    other[25] = -1
    assert passages.align_chain([(4, 9), (30, 35)], own, other) == (0, 59, 5, 64, 59)


def test_seeds_take_little_room_in_a_shuffle(spark):
    """Every seed of made-up texts is sent, with its place, in less than 10 bytes."""
    rows = [(i, prose(7000 + i, 2000)) for i in range(20)]
    packs = passages._seeds(spark.createDataFrame(rows, "row long, text string").coalesce(1), 2).collect()
    assert {pack.group for pack in packs} == {0, 1}
    assert sum(len(pack.pack) for pack in packs) < 10 * 20 * (2000 - passages.SEED_WORDS + 1)


def test_texts_that_share_a_few_words_are_not_sent(spark):
    """Made-up texts: one repeats 8 words of the first, another 36 of 40."""
    first = prose(1, 120).split()
    edited = [f"edit{i}" if i % 10 == 9 else word for i, word in enumerate(first[40:80])]
    texts = [first, [*prose(2, 60).split(), *first[50:58], *prose(3, 60).split()], [*prose(4, 60).split(), *edited, *prose(5, 60).split()]]
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "row long, text string").coalesce(1)
    places = passages._seeds(rows, 1).groupBy("group").applyInArrow(passages._first_places, passages.PLACES)
    pairs = passages._pairs(places)
    assert {(pair.row, pair.source, pair.seeds) for pair in pairs.collect()} == {(1, 0, 1), (2, 0, 8)}
    assert [pair.row for pair in passages._likely_pairs(pairs, rows, 40, 0.8).collect()] == [2]


def test_tables(spark, corpus, empty_corpus):
    assert queries.repeated_passages(spark, corpus).count() > 10
    assert queries.repeated_passages(spark, empty_corpus).count() == 0
