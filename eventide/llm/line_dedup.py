"""Line de-duplication: find lines that are equal to an earlier line up to a few edits.

Of three separate segments of a line, two edits leave one unchanged. In a line within two edits it
stands at the start, at the end, or in the middle, moved by one character at most. Segments are
index keys, and the substrings that can match them are probes, so that only lines with a common key
are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.streaming.tables import new_job_dir, store_numbered

EDITS = 2
LENGTHS = 4
LEAST_CHARACTERS = 20
#: Places for codes in a filter. Its 64-bit words are broadcast, so they bound what that takes.
FILTER_BITS = 1 << 27


def _least_length(length: Column) -> Column:
    """Least length of the class of lengths that share their segment size."""
    return length - length % LENGTHS


def segment_keys(line: Column) -> Column:
    """Structs of `key` and `size`: the segments of a line, then the places where it may hold others'.

    `size` is the length of the line, and negative for keys that only probe. A line probes those that
    are as long or up to EDITS shorter. Equally long lines probe each other, so it is enough to look
    for a middle segment at its own place and one character further on.
    """
    length = F.char_length(line)

    def keys(least: Column, size: Column, shifts: tuple[int, ...]) -> list[Column]:
        width = F.floor(least / 3).cast("int")
        starts = [(1, width + 1 + shift) for shift in shifts]
        if 0 in shifts:
            starts += [(0, F.lit(1)), (2, length - width + 1)]
        return [
            F.struct(F.xxhash64(least, F.lit(i), F.substring(line, start, width)).alias("key"), size.alias("size"))
            for i, start in starts
        ]

    own, shorter = _least_length(length), _least_length(length - EDITS)
    probes = F.array(*keys(own, -length, (1,)))
    others = F.when(shorter < own, F.array(*keys(shorter, -length, (0, 1)))).otherwise(F.array())
    return F.concat(F.array(*keys(own, length, (0,))), probes, others)


def letter_parities(line: Column) -> Column:
    """32 bits that tell which characters, by their code modulo 32, occur an odd number of times.

    An insertion or deletion changes one bit, and a substitution two at most. The bits stand in a
    bigint, as the last one would be the sign of an int, which counts as 33 bits.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    bit = lambda letter: F.call_function("shiftleft", one, F.ascii(letter) % 32)
    return F.aggregate(F.split(line, ""), none, lambda bits, letter: bits.bitwiseXOR(bit(letter)))


def _lines(texts: DataFrame, groups: DataFrame | None, least: int) -> DataFrame:
    """Lines of `least` characters or more that are not blank, with a `number` that rises in their order.

    Numbers start with the group of the row, or the row itself.
    """
    rows = texts.withColumn("group", F.col("row"))
    if groups is not None:
        rows = texts.join(groups.select("row", "group"), "row", "left")
        rows = rows.withColumn("group", F.coalesce("group", "row"))
    lines = rows.select("group", "row", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.where((F.char_length("line") >= least) & F.col("line").rlike(r"[^ \t-\r]"))
    return lines.select(F.struct("group", "row", "at").alias("number"), "line", F.xxhash64("line").alias("code"))


def _stored(rows: DataFrame, job: str) -> DataFrame:
    """Write a small table once, so that its steps aren't repeated and Spark knows its size."""
    path = new_job_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _filtered(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows whose `code` may be one of `codes`; a join must follow, as others can share a place in the filter.

    Only these rows are shuffled for the join then, and not the whole table.
    """
    place = F.pmod("code", F.lit(FILTER_BITS))
    word, bit = F.floor(place / 64).alias("word"), (place % 64).cast("int")
    words = codes.groupBy(word).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    return rows.withColumn("word", word).join(F.broadcast(words), "word").where(F.getbit("bits", bit) == 1).drop("word", "bits")


def _earlier(a: str, b: str) -> Column:
    """Whether line `a` stands in an earlier group than `b`, or earlier in the same row."""
    same = (F.col(f"{a}.row") == F.col(f"{b}.row")) & (F.col(f"{a}.at") < F.col(f"{b}.at"))
    return (F.col(f"{a}.group") < F.col(f"{b}.group")) | same


def _near_an_earlier_line(lines: DataFrame) -> DataFrame:
    """Codes of lines that are within EDITS edits of an earlier line.

    Most keys belong to one line only. These are dropped where the keys are brought together, and only
    texts of lines with other keys move. A line is done at its first match, so a crowded key gives no
    more rows than it has lines.
    """
    keys = lines.select("code", F.inline(segment_keys(F.col("line")))).repartition("key").distinct()
    same = Window.partitionBy("key")
    keys = keys.withColumn("least", F.min("code").over(same)).withColumn("most", F.max("code").over(same))
    keys = _stored(keys.where("least != most").select("key", "code", "size"), "line-keys")
    wanted = _stored(keys.select("code").distinct(), "line-codes")
    texts = _filtered(lines, wanted).join(wanted, "code").groupBy("code").agg(F.min(F.struct("number", "line")).alias("own"))
    texts = texts.select("code", "own.*", letter_parities(F.col("own.line")).alias("parities"))
    # The same columns on both sides, so that Spark shuffles them once.
    sides = keys.join(texts, "code")
    late, early = sides.alias("late"), sides.alias("early")

    def fits(segment: str, probe: str) -> Column:
        size = F.col(f"{segment}.size")
        return (size > 0) & (F.abs(f"{probe}.size") - size).between(0, EDITS)

    changed = F.bit_count(F.col("late.parities").bitwiseXOR(F.col("early.parities")))
    near = (
        (F.col("late.key") == F.col("early.key"))
        & _earlier("early.number", "late.number")
        & (fits("late", "early") | fits("early", "late"))
        & (changed <= 2 * EDITS)
        & (F.levenshtein("late.line", "early.line", EDITS) >= 0)
    )
    return late.join(early, near, "left_semi").select("code").distinct()


def find_repeated_lines(texts: DataFrame, least: int = 1, groups: DataFrame | None = None) -> DataFrame:
    """For each row with repeated lines of `least` characters or more, their places in ascending order.

    `texts` has stored numbers in `row`, and `text`. `groups` may give some rows a `group`, the lowest
    number of the rows that belong together. Lines repeat those of earlier groups and of their own
    text, but not those of other rows of their group. Returns `row` and `repeated`.
    """
    lines = _lines(texts, groups, least)
    first = lines.groupBy("code").agg(F.min("number").alias("first"), F.count("*").alias("n"))
    near = _near_an_earlier_line(lines.where(F.char_length("line") >= LEAST_CHARACTERS)).withColumn("near", F.lit(True))
    wanted = _stored(first.join(near, "code", "left").where("n > 1 or near"), "line-codes")
    found = _filtered(lines.select("number", "code"), wanted).join(wanted, "code")
    found = found.where(F.col("near").isNotNull() | _earlier("first", "number"))
    return found.groupBy("number.row").agg(F.sort_array(F.collect_list("number.at")).alias("repeated"))


def without_lines(text: Column, places: Column) -> Column:
    """The text without the lines at these places; null if no word is left of a text that had some."""
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
    left = F.transform(F.array(lines), lambda own: F.array_join(F.transform(kept, lambda at: F.get(own, at)), "\n"))[0]
    return F.when(F.coalesce(F.size(places), F.lit(0)) < 1, text).when(left.rlike(r"[^ \t-\r]"), left)


def _marked(docs: DataFrame, text: str, least: int = 1) -> DataFrame:
    """Rows in `document`, with `n_lines` and `repeated`, the places of repeated lines."""
    numbered = store_numbered(docs.select(F.struct("*").alias("document")), "row", "lines")
    own = F.col("document").getField(text)
    places = find_repeated_lines(numbered.select("row", own.alias("text")), least)
    size = F.when(own.isNull(), 0).otherwise(F.size(F.split(own, "\n"))).cast("long")
    joined = numbered.withColumn("n_lines", size).join(places, "row", "left")
    return joined.withColumn("repeated", F.coalesce("repeated", F.array().cast("array<int>")))


def mark_repeated_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `n_lines` and `repeated`, the places (from 0) of lines that repeat an earlier one.

    Lines end at line breaks, and whole texts are read. A line is repeated if an earlier line of the
    table, in the same text or another, is at most EDITS characters away by insertions, deletions
    and substitutions. Lines of fewer than LEAST_CHARACTERS characters must be equal, as a few edits
    make another word of them. Blank lines never count.
    Null texts have no lines. Columns named like the new ones are replaced.
    """
    return _marked(docs.drop("n_lines", "repeated"), text).select("document.*", "n_lines", "repeated")


def remove_repeated_lines(docs: DataFrame, text: str = "text", copied: float = 0.5) -> DataFrame:
    """Cut repeated lines out of texts, and keep all rows and columns.

    Lines of fewer than LEAST_CHARACTERS characters stay, as they often repeat in good text.

    A text whose lines are repeated by more than the share `copied` is a copy of other documents
    rather than a text with boilerplate. It stays whole, for document-level de-duplication to judge.
    So do texts that would have no words left.
    """
    marked = _marked(docs, text, LEAST_CHARACTERS)
    own = F.col("document").getField(text)
    left = F.when(F.size("repeated") <= copied * F.col("n_lines"), without_lines(own, F.col("repeated")))
    return marked.select(F.col("document").withField(f"`{text}`", F.coalesce(left, own)).alias("document")).select("document.*")
