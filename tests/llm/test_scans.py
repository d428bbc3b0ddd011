"""Per-document scans against plain Python: words, benchmark hits, licences, tokens, languages."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from eventide.llm import byte_pair, decontamination, language_id, licences, queries, words
from tests.llm.conftest import BENCHMARK, MIT, document_rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def by_row(frame, columns: int) -> list[tuple]:
    return sorted((tuple(row)[:columns] for row in frame.collect()), key=repr)


def test_word_hashes_tell_words_apart():
    texts = [row[1] for row in document_rows()] + ["y" * (2 * words.BLOCK_BYTES + 5) + " z", "a", "b"]
    for separators, pattern in ((words.NOT_ALPHANUMERIC, WORD), (words.WHITE_SPACE, re.compile(r"[^ \t-\r]+"))):
        found = words.split_words(pa.array(texts), words.byte_codes(separators))
        expected = [pattern.findall(lower(text)) for text in texts]
        assert found.first.tolist() == [sum(map(len, expected[:i])) for i in range(len(texts) + 1)]
        codes: dict[str, int] = {}
        flat = [word for text in expected for word in text]
        assert all(codes.setdefault(w, h) == h for w, h in zip(flat, found.hashes.tolist(), strict=True))
        assert len(set(codes.values())) == len(codes)


def hits(text: str | None) -> tuple:
    own = WORD.findall(lower(text))
    hit, items = set(), set()
    for item, passage in BENCHMARK:
        other = WORD.findall(lower(passage))
        if item is None or not other:
            continue
        size = min(13, len(other))
        known = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)}
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in known:
                hit |= set(range(i, i + size))
                items.add(item)
    found = len(hit) > 0 and 20 * len(hit) >= len(own)
    return len(own), len(hit), len(items), sha(",".join(sorted(items))), found


def test_benchmark_hits(spark, corpus):
    expected = sorted(((row[0], *hits(row[1])) for row in document_rows()), key=repr)
    assert by_row(queries.benchmark_hits(spark, corpus), 6) == expected
    assert sum(row[-1] for row in expected) >= 2


def test_benchmark_passages_are_cut_or_dropped(spark, corpus):
    docs, benchmark = (spark.read.parquet(f"{corpus}/{t}.parquet") for t in ("documents", "benchmark"))
    cleaned = decontamination.remove_benchmark_passages(docs, benchmark)
    assert cleaned.schema == docs.schema
    texts = {row.doc_id: row.text for row in cleaned.collect()}
    for key, text, *_ in document_rows():
        _, hit, _, _, contaminated = hits(text)
        assert (key not in texts) == contaminated
        if not hit:
            assert texts[key] == text
        elif not contaminated:
            assert texts[key] == text.replace(BENCHMARK[0][1] + " ", "")


def test_benchmark_in_blocks(spark, corpus, monkeypatch):
    whole = by_row(queries.benchmark_hits(spark, corpus), 6)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 40)
    assert by_row(queries.benchmark_hits(spark, corpus), 6) == whole


def test_token_round_trip_equals_tiktoken(spark, corpus):
    ranks = byte_pair.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS))
    plain = tiktoken.Encoding("plain", pat_str=byte_pair.PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for key, text, *_ in document_rows():
        ids = plain.encode_ordinary(text or "")
        expected.append((key, len(ids), sha(",".join(map(str, ids))), sha((text or "").encode())))
    assert by_row(queries.token_round_trip(spark, corpus), 4) == sorted(expected, key=repr)


def test_token_offsets_and_split_characters(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS)
    texts = ["a 🎉𓀀 é b", "plain text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = byte_pair.encode_texts(docs, path).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        data, begin = byte_pair.decode_ids(np.array(row.ids), path)
        raw = data.tobytes()
        assert raw.decode() == text
        starts = [len(raw[:b].decode(errors="ignore")) for b in begin[:-1]]
        assert row.characters == starts
    halves = spark.createDataFrame([(0, rows[0].ids[:3]), (1, rows[0].ids[3:]), (2, None)], "doc_id long, ids array<int>")
    parts = [bytes(row.bytes) for row in byte_pair.decode_texts(halves, path).orderBy("doc_id").collect()]
    assert b"".join(parts).decode() == texts[0]
    assert parts[2] == b""


def test_licence_phrases(spark, corpus):
    expected = []
    for key, text, *_ in document_rows():
        own = WORD.findall(lower(text))
        places = [
            (i, label)
            for label, phrase in licences.PHRASES.items()
            for i in range(len(own))
            if own[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        expected.append((key, len(own), len(places), min(starts, default=None), max(starts, default=None), labels))
    found = queries.licence_wording(spark, corpus)
    assert by_row(found, 6) == sorted(expected, key=repr)
    assert all(0 <= row.score <= 1 for row in found.collect())
    assert "mit" in {row.labels for row in found.collect()}


@pytest.mark.parametrize(
    ("template", "text", "words_matched"),
    [
        ("a b <<beginOptional>>c d <<endOptional>>e", "A b, C d e f", 5),
        ("a b <<beginOptional>>c d <<endOptional>>e", "a b e c", 3),
        ("a b <<beginOptional>>c d <<endOptional>>e", "a b c e", 0),
        ("by <<var;name=who;most=2>> only", "by x y only", 4),
        ("by <<var;name=who;most=2>> only", "by only only", 3),
        ("by <<var;name=who;most=2>> only", "by x y z only", 0),
        ("a <<beginOptional>>b <<beginOptional>>c <<endOptional>>d<<endOptional>>", "a b d", 3),
        (licences.TEMPLATES["mit/notice"], MIT, 5),
    ],
)
def test_template_markup(template, text, words_matched):
    hashes = words.split_words(pa.array([text]), words.byte_codes(words.NOT_ALPHANUMERIC)).hashes.tolist()
    assert licences.longest_match(licences.compile_template(template), hashes) == words_matched


def test_templates_without_a_fixed_beginning_are_refused():
    for template in ("", "<<beginOptional>>a<<endOptional>>", "<<var;name=x>> a"):
        with pytest.raises(ValueError, match="template"):
            licences.compile_template(template)


def test_languages_on_held_out_documents(spark, data_root):
    found = queries.document_languages(spark, f"{data_root}/sf0.01")
    known = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = found.join(known, "doc_id").where("held_out and lang_pred != 'und'").collect()
    assert len(rows) > 200
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows)


def test_odd_texts_have_no_language(spark, corpus):
    rows = queries.document_languages(spark, corpus).collect()
    assert len(rows) == len(document_rows())
    for row in rows:
        text = next(r[1] for r in document_rows() if r[0] == row.doc_id)
        assert (row.lang_pred == "und") == (not re.search(r"[^\W\d_]", text or ""))
        assert 0 <= row.score <= 1


def test_predictions_do_not_depend_on_neighbouring_texts():
    texts = ["der Hund", "", "le chat est là", None, "x"]
    together = list(language_id._features(texts, 1024))
    cells = sorted((int(o), *map(int, f)) for owner, found in together for o, f in zip(owner, found, strict=True))
    alone = [
        (i, *map(int, f)) for i, text in enumerate(texts) for _, found in language_id._features([text], 1024) for f in found
    ]
    assert cells == sorted(alone)


@pytest.mark.parametrize("job", ["document_languages", "benchmark_hits", "token_round_trip", "licence_wording"])
def test_empty_tables(spark, empty_corpus, job):
    assert getattr(queries, job)(spark, empty_corpus).count() == 0
