"""Phrases whose words occur together far more often than apart, for each language.

Slices of the corpus become automata of phrase counts. These are cut by ranges of a hash of the phrase's
first two words, and automata of the same range are united, so that no task holds more than a slice. The
parts of a phrase are looked up by composing them with the automaton of their range.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.count_automata import Automaton, Phrases, build_automata, compose, from_bytes, list_phrases, to_bytes, union
from eventide.llm.words import mix, slices, split_words, text_bytes
from eventide.streaming.tables import new_job_dir

#: Bytes of text that a task counts at a time, and the most ranges that an automaton is cut into at once.
TEXT_BYTES, MOST_RANGES = 4 << 20, 512

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STOPS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_GAPS = _STOPS | np.isin(np.arange(256), list(b" \t"))
_LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


def count_words(texts: pa.Array, groups: pa.Array) -> tuple[pa.Array, list[Phrases]]:
    """All places of one, two and three consecutive words within a piece of a text, each with a count of 1."""
    data, first = text_bytes(texts)
    inside = ~_GAPS[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    borders = first[:-1][np.diff(first) > 0]
    starts[borders] = inside[borders]
    begin = np.flatnonzero(starts)
    stops = np.cumsum(_STOPS[data])[begin]
    text = np.searchsorted(first, begin, side="right") - 1
    offsets = np.append((np.cumsum(inside) - inside)[begin], np.count_nonzero(inside)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]])])
    words, groups = words.dictionary_encode(), groups.cast(pa.large_string()).dictionary_encode()
    word = words.indices.to_numpy()
    group = groups.indices.to_numpy()[text] + np.int32(len(words.dictionary))
    joined = (stops[1:] == stops[:-1]) & (text[1:] == text[:-1])
    two = np.flatnonzero(joined)
    three = np.flatnonzero(joined[1:] & joined[:-1])
    ones = np.ones(len(word), dtype=np.int8)
    found = [Phrases(group[at], tuple(word[at + k] for k in range(n + 1)), ones[at]) for n, at in enumerate((np.arange(len(word)), two, three))]
    return pa.concat_arrays([words.dictionary, groups.dictionary]), found


def _ranges(labels: pa.Array, words: tuple[np.ndarray, ...], ranges: int) -> np.ndarray:
    """The range that a phrase belongs to by its first two words. Finer ranges divide coarser ones."""
    hashes = np.zeros(len(labels), dtype=np.uint64)
    spelt = split_words(labels, mix(np.arange(1, 257, dtype=np.uint64)))
    hashes[np.diff(spelt.first) > 0] = spelt.hashes
    prefix = hashes[words[0]] * _STEP
    if len(words) > 1:
        prefix = mix(prefix) + hashes[words[1]]
    return ((mix(prefix) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _cut(labels: pa.Array, phrases: list[Phrases], ranges: int, batch: int) -> Iterator[pa.RecordBatch]:
    parts = np.concatenate([_ranges(labels, p.words, ranges) for p in phrases])
    for part, automaton in build_automata(labels, phrases, parts).items():
        yield pa.RecordBatch.from_pydict({"range": [part], "batch": [batch], "automaton": [to_bytes(automaton)]})


def _uniting(fan: int, ranges: int) -> Callable[[pa.Table], pa.Table]:
    """Unite a batch of automata of one range, and cut the result into finer ones."""

    def unite(table: pa.Table) -> pa.Table:
        found = union([from_bytes(a.as_py()) for a in table.column("automaton")])
        return pa.Table.from_batches(_cut(*found, ranges, table.column("batch")[0].as_py() // fan))

    return unite


def unite_counts(docs: DataFrame, text: str, group: str, least: int) -> tuple[DataFrame, int]:
    """One automaton for each range, without phrases that occur fewer than `least` times.

    Returns the columns range, automaton, group and n_words (all words of each group whose own range it
    is), and the number of ranges. With many ranges, automata are united in several rounds: each unites
    a batch of automata and cuts it finer, so that a task's share stays the same at any size.
    """
    rows = docs.select(F.col(text).alias("text"), F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pieces = max(1, math.ceil(size / TEXT_BYTES))
    rounds = max(1, math.ceil(math.log(pieces, MOST_RANGES)))
    fan = math.ceil(pieces ** (1 / rounds))
    schema = "range long, batch long, automaton binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held = TaskContext.get().partitionId(), []

        def cut() -> Iterator[pa.RecordBatch]:
            whole = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            found = count_words(whole.column("text"), whole.column("group"))
            yield from _cut(*found, fan, (task * 31 + number) % fan ** (rounds - 1))

        number = bytes_held = 0
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES // 4):
                held.append(part)
                bytes_held += part.column("text").nbytes
                if bytes_held >= TEXT_BYTES * 3 // 4:
                    yield from cut()
                    held, bytes_held, number = [], 0, number + 1
        if held:
            yield from cut()

    automata = rows.mapInArrow(count, schema)
    for depth in range(2, rounds + 1):
        automata = automata.groupBy("range", "batch").applyInArrow(_uniting(fan, fan**depth), schema)

    def finish(table: pa.Table) -> pa.Table:
        labels, phrases = union([from_bytes(a.as_py()) for a in table.column("automaton")])
        [whole] = build_automata(labels, phrases, np.zeros(sum(len(p.group) for p in phrases))).values()
        common = [Phrases(p.group[p.count >= least], tuple(w[p.count >= least] for w in p.words), p.count[p.count >= least]) for p in list_phrases(whole)]
        kept = build_automata(whole.labels, common, np.zeros(sum(len(p.group) for p in common)))
        columns = {
            "range": [table.column("range")[0].as_py()],
            "automaton": [to_bytes(kept[0]) if kept else None],
            "group": [whole.labels.take(pa.array(whole.label[0])).to_pylist()],
            "n_words": [whole.weight[0].tolist()],
        }
        return pa.Table.from_pydict(columns)

    united = automata.groupBy("range").applyInArrow(finish, "range long, automaton binary, group array<string>, n_words array<long>")
    return united, fan**rounds


def _cuts(automaton: Automaton, ranges: int) -> Iterator[pa.RecordBatch]:
    """Each way to cut each phrase of two or three words into two parts, and the ranges of the parts."""
    labels = automaton.labels.cast(pa.string())

    def spell(words: tuple[np.ndarray, ...]) -> pa.Array:
        return pc.binary_join_element_wise(*(labels.take(pa.array(w)) for w in words), " ") if len(words) > 1 else labels.take(pa.array(words[0]))

    for phrases in list_phrases(automaton)[1:]:
        for cut in range(1, len(phrases.words)):
            first, rest = phrases.words[:cut], phrases.words[cut:]
            columns = {
                "group": labels.take(pa.array(phrases.group)),
                "phrase": spell(phrases.words),
                "size": pa.array(np.full(len(phrases.group), len(phrases.words), dtype=np.int32)),
                "a": pa.array(phrases.count.astype(np.int64)),
                "cut": pa.array(np.full(len(phrases.group), cut, dtype=np.int32)),
                "first": spell(first),
                "first_range": pa.array(_ranges(labels, first, ranges)),
                "rest": spell(rest),
                "rest_range": pa.array(_ranges(labels, rest, ranges)),
            }
            yield pa.RecordBatch.from_pydict(columns)


def _look_up(asked: pa.Table, automata: pa.Table) -> pa.Table:
    """Compose parts of phrases with the automaton of their range."""
    part = asked.column("part").combine_chunks()
    spelt = pc.split_pattern(part, " ")
    labels = pa.concat_arrays([spelt.flatten(), asked.column("group").combine_chunks()]).cast(pa.large_string()).dictionary_encode()
    number = labels.indices.to_numpy().astype(np.int64)
    sizes = spelt.value_lengths().to_numpy()
    words = np.full((len(part), int(sizes.max(initial=1))), -1, dtype=np.int64)
    words[np.arange(words.shape[1]) < sizes[:, None]] = number[: sizes.sum()]
    count = np.zeros(len(part), dtype=np.int64)
    for automaton in automata.column("automaton").drop_null():
        count += compose(from_bytes(automaton.as_py()), labels.dictionary, number[sizes.sum() :], words)
    return pa.table({"group": asked.column("group"), "part": part, "count": count})


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * a * a / (left * right)), exactly, for counts below 10^15."""
    wide = [c.cast("decimal(15,0)") for c in (a, left, right)]
    above = (wide[0] * wide[0]).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)")
    return F.floor(F.call_function("div", above, wide[1] * wide[2]))


def find_phrases(docs: DataFrame, least: int = 10, top: int = 2000, text: str = "text", group: str = "lang") -> DataFrame:
    """The `top` phrases of two and three words of each group by how firmly they stick together.

    Words are separated by spaces, tabs and punctuation `.,;:!?` or line ends, A-Z count as a-z, and no
    phrase goes beyond punctuation or a line end. `a` is the number of times that a phrase occurs. It must
    be `least` or more. Each cut of the phrase into two parts that occur `l` and `r` times scores
    floor(1,000,000 * a * a / (l * r)); the lowest score counts, and of equal ones the first cut. A phrase
    is dropped if a longer one of `least` or more contains it and occurs at least half as often.

    Returns the group, `rank` from 1, `phrase`, `a`, `l`, `r`, `n` (words of the group) and `score`; equal
    scores are ordered by `a`, the largest first, and then by the bytes of the phrase. A null group is
    called `und`. Null texts have no words. Other columns of `docs` are not read.
    """
    spark, path = docs.sparkSession, new_job_dir(docs.sparkSession, "phrases")
    united, ranges = unite_counts(docs, text, group, least)
    united.write.parquet(path)
    united = spark.read.parquet(path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for automaton in batch.column("automaton").drop_null():
                yield from _cuts(from_bytes(automaton.as_py()), ranges)

    schema = "group string, phrase string, size int, a long, cut int, first string, first_range long, rest string, rest_range long"
    cuts = united.select("automaton").mapInArrow(cut, schema)
    parts = [cuts.select("group", F.col(side).alias("part"), F.col(f"{side}_range").alias("range")) for side in ("first", "rest")]
    counts = parts[0].union(parts[1]).distinct().groupBy("range").cogroup(united.select("range", "automaton").groupBy("range"))
    counts = counts.applyInArrow(_look_up, "group string, part string, count long")
    scored = cuts.join(counts.toDF("group", "first", "l"), ["group", "first"]).join(counts.toDF("group", "rest", "r"), ["group", "rest"])
    lowest = F.min(F.struct(_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "cut", "l", "r"))
    scored = scored.groupBy("group", "phrase", "a").agg(lowest.alias("lowest"))
    longer = cuts.where("size = 3").select("group", F.expr("if(cut = 1, rest, first)").alias("phrase"), "a")
    longer = longer.groupBy("group", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["group", "phrase"], "left").where("longer is null or 2 * longer < a")
    words = united.select(F.explode(F.arrays_zip("group", "n_words")).alias("w")).groupBy(F.col("w.group").alias("group"))
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("group", "phrase", "a", "lowest.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    found = ranked.join(words.agg(F.sum("w.n_words").alias("n")), "group")
    return found.select(F.col("group").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
