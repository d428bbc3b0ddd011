"""A small folder of tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = "sun moon river stone bread cloud winter garden letter candle market silver harbour".split()
MIT = "Released under the MIT License."
BENCHMARK = [
    ("b1", "The quick brown fox jumps over the lazy dog while nine old owls watch quietly from trees"),
    ("b2", "Seven short words are in this item"),
    ("b3", "Seven short words are in this item"),
    ("b4", None),
    ("b5", " ... "),
    (None, "sun moon river"),
]


def prose(seed: int, words: int) -> str:
    """Made-up text: unlike texts for unlike seeds, with sentences and lines."""
    source = random.Random(seed)
    out = [source.choice(WORDS) + str(source.randrange(200)) for _ in range(words)]
    return "".join(w + ("\n" if i % 23 == 22 else ". " if i % 9 == 8 else " ") for i, w in enumerate(out))


def near(text: str, seed: int, edits: int) -> str:
    """The text with some words replaced."""
    source = random.Random(seed)
    words = text.split(" ")
    for _ in range(edits):
        words[source.randrange(len(words))] = f"edit{source.randrange(10**6)}"
    return " ".join(words)


def document_rows() -> list[tuple]:
    base = prose(1, 220)
    texts = [
        *(prose(seed, size) for seed, size in ((2, 40), (3, 90), (4, 300), (5, 9), (6, 5))),
        *[base] * 4,
        *(near(base, seed, 1 + seed % 9) for seed in range(30)),
        None,
        "",
        "   \n\t ",
        "...\n!!!",
        "one",
        "One two THREE",
        "one two three",
        "Ünï çødé — ñandú 漢字 🎉 é \x00 \x1c",
        "tab\tand  double  spaces \n and trailing ",
        f"{prose(7, 60)}\n{MIT}",
        f"CC BY-NC 4.0. All rights reserved. cc by, general public license {prose(8, 30)}",
        f"{prose(9, 50)} {BENCHMARK[0][1].upper()} {prose(10, 20)}",
        f"{prose(11, 900)} {BENCHMARK[0][1]} {prose(12, 20)}",
        "so it is: seven SHORT words -- are in this item, yes",
        "spam spam spam spam spam spam " * 20,
        "x" * 3000,
        prose(13, 30_000),
    ]
    rows = [
        (i, text, ["en", "de", None][i % 3], "hot" if i % 3 else f"host{i % 5}", len(text or ""))
        for i, text in enumerate(texts)
    ]
    return [*rows, (None, prose(14, 30), "en", None, 1), (3, prose(5, 9), "en", "hot", 2), rows[7]]


def page_rows() -> list[tuple]:
    shared = f"<p>{prose(20, 200)}</p>"
    bodies = [shared, shared, "<p>short</p>", "<p>short</p>", None, "", f"é{prose(21, 400)}", shared]
    rows = [(i, f"http://a.example/{i}", body) for i, body in enumerate(bodies)]
    odd = [(8, None, prose(22, 300)), (9, "http://b.example/x\r\ny z", "é"), (7, "http://a.example/7", shared)]
    return [*rows, *odd]


TABLES = {
    "documents": (document_rows, "doc_id long, text string, lang string, source string, n_chars long"),
    "benchmark": (lambda: BENCHMARK, "item_id string, text string"),
    "pages": (page_rows, "page_id long, url string, html string"),
}


def write_tables(spark, folder: str, empty: bool = False) -> str:
    for name, (rows, schema) in TABLES.items():
        table = spark.createDataFrame([] if empty else rows(), schema)
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="session")
def corpus(spark, tmp_path_factory) -> str:
    return write_tables(spark, f"{tmp_path_factory.mktemp('corpus')}/tables")


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_tables(spark, f"{tmp_path_factory.mktemp('corpus')}/empty", empty=True)
