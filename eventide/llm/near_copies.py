"""Near copies among documents, found by DataFrame operations alone.

The distinct 5-word shingles of a text are dealt into parts by hash, so many that two similar sets
agree on a part. The hash of a part is a signature. Documents that share one are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.streaming.tables import store

SHINGLE = 5
PERCENT = 80
#: Signatures of a text for each size band. A pair exactly on the threshold shares about a third of them.
SIGNATURES = 32
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def shingle_set(text: Column) -> Column:
    """Hashes of the distinct shingles of a text; a text of fewer words has one, its whole sequence."""
    spaced = F.translate(text, UPPER + "\t\n\x0b\x0c\r", LOWER + " " * 5)
    codes = F.transform(F.array_remove(F.split(spaced, " "), ""), lambda word: F.xxhash64(word))

    def shingles(codes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(codes) - SHINGLE, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(codes, i + k) for k in range(SHINGLE)]))

    return F.array_distinct(_let(codes, lambda codes: F.when(F.size(codes) > 0, shingles(codes)).otherwise(F.array())))


def _signatures(shingles: Column, band: Column) -> Column:
    """Signatures of a set among those of 2**band to 2**(band + 1) - 1 shingles.

    Similar sets of these sizes differ in fewer shingles than there are parts. Where that takes few
    parts, the set is dealt out several times. Parts of one shingle only count in small sets, as
    common phrases would bring unlike texts together.
    """

    def of_parts(parts: Column) -> Column:
        def of_deal(deal: Column) -> Column:
            dealt = F.transform(shingles, lambda code: F.xxhash64(code, band, deal))
            dealt = F.filter(dealt, lambda code: F.pmod(code, parts) < SIGNATURES)
            dealt = F.sort_array(F.transform(dealt, lambda code: F.struct(F.pmod(code, parts).alias("part"), code.alias("code"))))

            def ends(codes: Column, step: int) -> Column:
                other = lambda entry, i: F.coalesce(F.get(codes, i + step)["part"] != entry["part"], F.lit(True))
                return F.filter(codes, other)

            sign = lambda least, most: F.when((least != most) | (F.size(shingles) < 8), F.xxhash64(least, most))
            return _let(dealt, lambda codes: F.zip_with(ends(codes, -1), ends(codes, 1), sign))

        deals = F.when(parts > 1, F.ceil(SIGNATURES / parts)).otherwise(1).cast("int")
        return F.flatten(F.transform(F.sequence(F.lit(1), deals), of_deal))

    return _let(F.floor(2 * (F.pow(F.lit(2), band + 1) - 1) / 9) + 1, of_parts)


def _signed(texts: DataFrame) -> DataFrame:
    """`row` and `signature`. Sets near the end of their size band also sign for the next one."""

    def sign(shingles: Column) -> Column:
        size = F.size(shingles)
        band = F.floor(F.log2(size.cast("double"))).cast("int")
        near_end = 100 * size >= PERCENT * F.pow(F.lit(2), band + 1)
        bands = F.when(near_end, F.array(band, band + 1)).otherwise(F.array(band))
        return F.when(size > 0, F.flatten(F.transform(bands, lambda band: _signatures(shingles, band))))

    signed = texts.select("row", F.explode(_let(shingle_set(F.col("text")), sign)).alias("signature"))
    return signed.where("signature is not null")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (`a`, `b`) of rows whose `shingles` have a Jaccard similarity of PERCENT or more."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("row").alias(side), F.col("shingles").alias(f"of_{side}")), side)
    common = F.size(F.array_intersect("of_a", "of_b"))
    total = F.size("of_a") + F.size("of_b")
    return pairs.where((100 + PERCENT) * common >= PERCENT * total).select("a", "b")


def group_near_copies(texts: DataFrame) -> DataFrame:
    """Group rows whose texts are nearly the same, directly or through others.

    `texts` has stored numbers in `row`, and `text`. Each turn compares the rows of a signature with
    one of them, chosen at random, unless both are in one group already. So the work of a turn grows
    with the text and not with the number of pairs. It ends when a turn links nothing, so a few rows of
    a large group may stay out of it. Returns `row` and `group`, the lowest number that it is linked
    with, for all but the lowest rows of each group.
    """
    same = Window.partitionBy("signature")
    shared = _signed(texts).withColumn("least", F.min("row").over(same)).withColumn("most", F.max("row").over(same))
    shared = store(shared.where("least != most").select("row", "signature").distinct(), "signatures")
    sets = texts.join(shared.select("row").distinct(), "row").select("row", shingle_set(F.col("text")).alias("shingles"))
    sets = store(sets, "shingles")
    groups = texts.select("row", F.col("row").alias("group")).limit(0)
    for turn in count():
        members = shared.join(groups, "row", "left").withColumn("group", F.coalesce("group", "row"))
        chosen = F.min(F.struct(F.xxhash64("row", F.lit(turn)), "row", "group")).over(same)
        pairs = members.withColumn("chosen", chosen).where("group != chosen.group")
        pairs = pairs.select(F.greatest("row", "chosen.row").alias("a"), F.least("row", "chosen.row").alias("b"))
        links = store(_similar(store(pairs.distinct(), "copy-pairs"), sets), "copy-links")
        if links.isEmpty():
            break
        groups = connected_components(links.union(groups)).toDF("row", "group")
    return groups
