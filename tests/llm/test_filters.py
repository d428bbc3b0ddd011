"""Quality rules and line de-duplication against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from eventide.llm import line_dedup, quality, queries
from tests.llm.conftest import document_rows, prose


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    own = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    found = Counter(tuple(own[i : i + 5]) for i in range(len(own) - 4))
    repeated = {i + k for i in range(len(own) - 4) if found[tuple(own[i : i + 5])] > 1 for k in range(5)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures(spark, corpus):
    expected = []
    for key, text, *_ in document_rows():
        found = measures(text)
        expected.append((key, *found, found[0] < 10 or 100 * found[-1] > 20 * found[0]))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    rows = queries.document_quality(spark, corpus)
    assert sorted(map(tuple, rows.select(columns).collect()), key=repr) == sorted(expected, key=repr)
    assert all(not row.kept for row in rows.collect() if row.base_failed)


def test_doubtful_documents_depend_on_their_host(spark):
    junk = prose(1, 40).replace(" ", " # ")
    rows = [(i, "bad", junk if i % 2 else prose(i, 40)) for i in range(200)]
    rows += [(200 + i, "good", junk if i == 7 else prose(i, 40)) for i in range(400)]
    rows += [(601, None, junk), (602, "tiny", prose(2, 40))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    judged = quality.judge_documents(quality.measure_texts(docs))
    kept = {row.doc_id: row.kept for row in judged.collect()}
    assert len(kept) == len(rows)
    assert all(kept[key] == (host != "bad" or text != junk) for key, host, text in rows)
    rates = {row.host: row.failure_rate for row in quality.host_failure_rates(judged).collect()}
    assert rates["good"] < 0.05 < rates["bad"]
    assert 0 < rates["tiny"] < 1


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


LINE = "a made-up line of text number 0123456789"


@pytest.mark.parametrize("length", [20, 21, 22, 23, 24, 25, 40])
def test_every_line_within_two_edits_is_found(spark, length):
    line = (LINE * 2)[:length]
    variants = {line}
    for i in range(0, length, 3):
        for j in range(i, length, 4):
            variants |= {
                line[:i] + line[i + 1 : j] + line[j + 1 :],
                line[:i] + "é" + line[i:j] + "#" + line[j:],
                line[:i] + "é" + line[i + 1 : j] + "#" + line[j + 1 :],
                line[:i] + line[i + 1 : j] + "#" + line[j:],
            }
    variants = sorted(v for v in variants if len(v) >= line_dedup.LEAST_CHARACTERS)
    docs = spark.createDataFrame([(i, v) for i, v in enumerate(variants)], "doc_id long, text string")
    found = line_dedup.mark_repeated_lines(docs.coalesce(1)).collect()
    assert len(found) == len(variants)
    for row in found:
        earlier = any(edits(row.text, variants[i]) <= 2 for i in range(row.doc_id))
        assert row.repeated == ([0] if earlier else [])


@pytest.mark.parametrize("letter", ["?", "_", "ß", "п"])
def test_lines_that_differ_by_any_letter_are_found(spark, letter):
    docs = spark.createDataFrame([(0, LINE), (1, LINE + letter)], "doc_id long, text string")
    found = line_dedup.mark_repeated_lines(docs.coalesce(1)).collect()
    assert {row.doc_id: row.repeated for row in found} == {0: [], 1: [0]}


def test_short_lines_repeat_only_exactly(spark):
    rows = [(0, "Read more\n\n \t\nHome"), (1, "Read more\n\n \t\nHose\nHome")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = line_dedup.mark_repeated_lines(docs).collect()
    assert {row.doc_id: row.repeated for row in found} == {0: [], 1: [0, 4]}


def test_only_lines_with_wanted_codes_are_shuffled(spark):
    """All rows with a wanted code pass the filter before a join, and next to no others."""
    rows = spark.range(20_000).selectExpr("id", "xxhash64(id) code")
    wanted = rows.where("id % 50 = 0").select("code")
    passed = {row.id for row in line_dedup._filtered(rows, wanted).collect()}
    assert set(range(0, 20_000, 50)) <= passed
    assert len(passed) < 410


def test_lines_are_cut_and_copies_stay_whole(spark):
    banner = "Accept all cookies to read on, dear reader."
    own = [prose(i, 12).replace("\n", " ").strip() for i in range(12)]
    texts = [
        f"{own[0]}\n{banner}\n{own[1]}",
        f"{own[2]}\n{banner}\n\n{own[3]}\n\nshort\nshort",
        f"{own[4]}\n{banner.replace('dear', 'deer')}\n{own[5]}\n{own[4]}",
        f"{own[0]}\n{banner}\n{own[6]}",
        None,
        "",
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, repeated int")
    cut = line_dedup.remove_repeated_lines(docs.coalesce(1))
    assert cut.schema == docs.schema
    assert {row.doc_id: row.text for row in cut.collect()} == {
        0: texts[0],
        1: f"{own[2]}\n\n{own[3]}\n\nshort\nshort",
        2: f"{own[4]}\n{own[5]}",
        3: texts[3],
        4: None,
        5: "",
    }


def test_repeated_lines_of_the_corpus(spark, corpus):
    rows = queries.repeated_lines(spark, corpus).collect()
    assert len(rows) == len(document_rows())
    assert sum(row.n_repeated for row in rows) > 100


@pytest.mark.parametrize("job", ["document_quality", "repeated_lines"])
def test_empty_tables(spark, empty_corpus, job):
    assert getattr(queries, job)(spark, empty_corpus).count() == 0
