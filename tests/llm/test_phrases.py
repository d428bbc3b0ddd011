"""Phrases against counts of all word places. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from eventide.llm import phrases


def all_phrases(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, sizes = defaultdict(Counter), Counter()
    for group, text in rows:
        group = "und" if group is None else group
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[group] += len(words)
            for size in (1, 2, 3):
                counts[group].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for group, f in counts.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = Counter()
        for p, a in common.items():
            for inner in {p[:2], p[1:]} if len(p) == 3 else ():
                held[inner] = max(held[inner], a)
        ranked = []
        for p, a in common.items():
            if len(p) == 3 or 100 * held[p] < 50 * a:
                score, cut = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((group, rank, phrase.decode(), -a, left, right, sizes[group], -score))
    return sorted(found)


def prose(source: random.Random, size: int) -> str:
    words = ["the", "The", "of", "new", "york", "city", "é", "漢字", "en", "a\x00b", "\U0001f600", "｡", "so"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "!?", ";\r\n"]
    loved = ["new york city", "of the", "en  so"]
    return "".join((source.choice(loved) if source.random() < 0.2 else source.choice(words)) + source.choice(gaps) for _ in range(size))


@pytest.mark.parametrize(("text_bytes", "most_ranges"), [(phrases.TEXT_BYTES, 256), (2000, 256), (1000, 3)])
def test_phrases_of_each_group(spark, monkeypatch, text_bytes, most_ranges):
    monkeypatch.setattr(phrases, "TEXT_BYTES", text_bytes)
    monkeypatch.setattr(phrases, "MOST_RANGES", most_ranges)
    source = random.Random(4)
    rows = [(source.choice(["en", "und", None, "", "é"]), prose(source, source.randrange(120))) for _ in range(80)]
    rows += [("en", None), ("en", ""), ("x", " . "), (None, "of the"), *[("copy", "so it goes. On and on")] * 12]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, phrase int").repartition(3)
    found = phrases.find_phrases(docs, least=10, top=60)
    assert sorted(map(tuple, found.collect())) == all_phrases(rows, 10, 60)


def test_counts_beyond_64_bits_are_exact(spark):
    a, left, right = 3 * 10**13 + 7, 9 * 10**13 + 1, 8 * 10**13 + 3
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    [[score]] = row.select(phrases._score(row.a, row.l, row.r)).collect()
    assert score == 1_000_000 * a * a // (left * right)


def test_no_rows_give_no_phrases(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
