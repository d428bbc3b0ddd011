"""Licence scans: templates with optional and replaceable regions, matched word by word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import NOT_ALPHANUMERIC, byte_codes, slices, split_words

MARKUP = re.compile(r"<<(beginOptional|endOptional|var)([^>]*)>>")
REPLACED_WORDS = 12

#: Single phrases, by the kind of rights that they speak of.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

#: Notices and licence texts. Text between beginOptional and endOptional may be missing, and a var
#: stands for up to the given number of any words (12 unless `most` says otherwise).
TEMPLATES = {
    "mit/notice": "<<beginOptional>>Released <<endOptional>>under the MIT License",
    "apache-2.0/notice": "Licensed under the Apache License, Version 2.0",
    "gpl-3.0/notice": "under the <<beginOptional>>terms of the <<endOptional>>GNU General Public License"
    "<<beginOptional>> as published by the Free Software Foundation<<endOptional>>"
    "<<beginOptional>>, either<<endOptional>> version 3",
    "cc-by-nc-4.0/notice": "under <<beginOptional>>a <<endOptional>>CC BY-NC 4.0",
    "mit/text": """Permission is hereby granted, free of charge, to any person obtaining a copy of
        this software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice
        <<beginOptional>>(including the next paragraph) <<endOptional>>shall be included in all
        copies or substantial portions of the Software.""",
    "isc/text": """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute
        this software for any purpose with or without fee is hereby granted, provided that the
        above copyright notice and this permission notice appear in all copies.""",
    "bsd-2-clause/text": """Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:
        <<beginOptional>>1. <<endOptional>>Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer.
        <<beginOptional>>2. <<endOptional>>Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution.""",
    "bsd-3-clause/endorsement": """Neither the name of <<var;name="organisation">> nor the names of
        its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""",
}


class Automaton(NamedTuple):
    """steps[state] lists (word hash, or None for any word, and the next state); state -1 accepts.

    starts holds the first two words that a match can begin with, the second None if it may be any.
    """

    steps: list[list[tuple[int | None, int]]]
    starts: set[tuple[int, int | None]]


def _word_hashes(text: str) -> list[int]:
    return split_words(pa.array([text]), byte_codes(NOT_ALPHANUMERIC)).hashes.tolist()


def compile_template(template: str) -> Automaton:
    """Turn template markup into an automaton over words, without empty steps."""
    words: list[int | None] = []
    skips: list[tuple[int, int]] = []
    opened: list[int] = []
    at = 0
    for mark in [*MARKUP.finditer(template), None]:
        words.extend(_word_hashes(template[at : mark.start() if mark else None]))
        if not mark:
            break
        at = mark.end()
        if mark[1] == "beginOptional":
            opened.append(len(words))
        elif mark[1] == "endOptional":
            skips.append((opened.pop(), len(words)))
        else:
            most = re.search(r"most=(\d+)", mark[2])
            for _ in range(int(most[1]) if most else REPLACED_WORDS):
                skips.append((len(words), len(words) + 1))
                words.append(None)

    def reached(state: int) -> list[int]:
        found, wait = {state}, [state]
        while wait:
            now = wait.pop()
            for high in (high for low, high in skips if low == now and high not in found):
                found.add(high)
                wait.append(high)
        return sorted(found)

    steps = [
        [(words[now], now + 1) if now < len(words) else (None, -1) for now in reached(state)]
        for state in range(len(words) + 1)
    ]
    ends = {(None, -1)}
    if not words or ends & set(steps[0]):
        raise ValueError("a template needs at least one mandatory word")
    starts = set()
    for first, after in steps[0]:
        if first is None:
            raise ValueError("a template must begin with a word, not with a replaceable region")
        starts |= {(first, None if ends & {(word, state)} else word) for word, state in steps[after]}
    return Automaton(steps, starts)


def longest_match(automaton: Automaton, words: list[int]) -> int:
    """Number of leading words that the automaton accepts at most; 0 if it accepts none."""
    states, best = {0}, 0
    for place, word in enumerate([*words, None]):
        after = set()
        for state in states:
            for wanted, then in automaton.steps[state]:
                if then == -1:
                    best = place
                elif word is not None and wanted in (word, None):
                    after.add(then)
        if not after:
            break
        states = after
    return best


def _longest(automaton: Automaton) -> int:
    return len(automaton.steps)


def find_licences(
    docs: DataFrame, templates: dict[str, str], key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Find every place in every whole text where a template's mandatory wording stands exactly.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case, so
    punctuation, case and line breaks don't matter. Returns, for each row of `docs`, the key,
    `n_words` and `matches`: template name, first and last word (from 0) of the longest match at
    each place where one begins, ordered by place and name. Null and empty texts have no words.
    """
    automata = {name: compile_template(template) for name, template in templates.items()}
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    match = pa.struct([("template", pa.string()), ("first", pa.int64()), ("last", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = byte_codes(NOT_ALPHANUMERIC)
        firsts = np.array(sorted({a for one in automata.values() for a, _ in one.starts}), np.uint64)
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), codes)
                found: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for at in np.flatnonzero(np.isin(words.hashes, firsts)).tolist():
                    owner = int(np.searchsorted(words.first, at, side="right")) - 1
                    end = int(words.first[owner + 1])
                    two = [*words.hashes[at : min(at + 2, end)].tolist(), None][:2]
                    for name, automaton in sorted(automata.items()):
                        if not {(two[0], two[1]), (two[0], None)} & automaton.starts:
                            continue
                        ahead = words.hashes[at : min(at + _longest(automaton), end)].tolist()
                        if size := longest_match(automaton, ahead):
                            first = at - int(words.first[owner])
                            found[owner].append({"template": name, "first": first, "last": first + size - 1})
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(np.diff(words.first)), pa.array(found, pa.list_(match))],
                    ["key", "n_words", "matches"],
                )

    schema = f"key {kind}, n_words long, matches array<struct<template:string,first:long,last:long>>"
    return rows.mapInArrow(scan, schema).withColumnRenamed("key", key)


def covered_words() -> Column:
    """Number of words that lie in at least one of the `matches` of a row."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("last"))
    total = F.aggregate(
        F.array_sort(F.transform("matches", lambda m: F.struct(m["first"], m["last"]))),
        start,
        lambda so_far, m: F.struct(
            (so_far["n"] + F.greatest(F.lit(0), m["last"] - F.greatest(so_far["last"], m["first"] - 1))).alias("n"),
            F.greatest(so_far["last"], m["last"]).alias("last"),
        ),
    )
    return total["n"]
