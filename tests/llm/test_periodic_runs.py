"""Runs of repeated words against a search of all periods. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from eventide.llm.periodic_runs import SquareCatcher, find_periodic_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal repetition of at least 12 words and two periods, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                continue
            if i + period - start >= max(12, 2 * period):
                found.setdefault((start, i + period - start), period)
            start = i + 1
    return sorted((*place, period) for place, period in found.items())


def collapsed(words: list[str]) -> str:
    repeated = {i for s, n, p in all_runs(words) for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def looping_words(source: random.Random) -> list[int]:
    size, letters = source.randrange(100), source.choice([1, 2, 3, 6])
    words = [source.randrange(letters) for _ in range(size)]
    if size > 3:
        start, period = source.randrange(size), source.randrange(1, size // 2 + 1)
        words = [words[i if i < start else start + (i - start) % period] for i in range(size)]
        words[source.randrange(size)] = source.randrange(letters)
    return words


def test_runs_do_not_depend_on_how_words_arrive():
    source = random.Random(5)
    for _ in range(250):
        words = looping_words(source)
        for piece in (1, 7, 200):
            catcher = SquareCatcher(len(words) // 2)
            for low in range(0, len(words), piece):
                catcher.append(np.array(words[low : low + piece], dtype=np.uint64))
            assert [tuple(run) for run in catcher.finish().tolist()] == all_runs(words)


def test_texts_lose_what_they_repeat(spark):
    source = random.Random(6)
    texts = [" ".join(f"é{w}" for w in looping_words(source)) for _ in range(200)]
    texts += [None, "", " \n\t ", "spam " * 700, "Spam spam " * 6, "one", "a b\x00 \x1c " * 20, texts[3], texts[3], "x y\n" * 40 + "x"]
    rows = [(i if i % 50 else None, text, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(1)
    for row, (key, text, _) in zip(find_periodic_runs(docs).collect(), rows, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert (row.doc_id, row.n_words, row.collapsed) == (key, len(words), collapsed(words))
        assert [tuple(run) for run in row.runs] == all_runs(words)


def test_no_rows_give_no_runs(spark):
    assert find_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
