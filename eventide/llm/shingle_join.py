"""Set-similarity join of documents on word shingles, by partition-and-enumerate signatures.

The shingles of a document are dealt into parts by hash. Sets of similar size whose Jaccard
similarity reaches the threshold differ in at most as many shingles as there are parts less one, so
they agree on all shingles of some part. The hash of a part's shingles is a signature, and only
documents that share signatures are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.words import WHITE_SPACE, Words, byte_codes, mix, slices, split_words, windows
from eventide.streaming.tables import new_job_dir, store_numbered

SHINGLE = 5
#: Signatures of a document for each size band, as far as its number of parts allows. Of these, a
#: linked pair shares a third or more on average, and fewer than SHARED in one of 100,000 pairs
#: that lie exactly on the threshold; far fewer above it.
SIGNATURES = 48
SHARED = 3
BLOCK = 1000
COLUMNS = 8192


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and the text that each is of.

    A text of fewer words than a shingle has one shingle, its whole sequence of words.
    """
    hashes, at = windows(words, SHINGLE)
    owner = np.searchsorted(words.first, at, side="right") - 1
    counts = np.diff(words.first)
    for size in range(1, SHINGLE):
        texts = np.flatnonzero(counts == size)
        if len(texts):
            total = np.zeros(len(texts), dtype=np.uint64)
            for k in range(size):
                total = mix(total + words.hashes[words.first[texts] + k])
            hashes = np.concatenate([hashes, mix(total + np.uint64(size))])
            owner = np.concatenate([owner, texts])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], owner[fresh]


def set_codes(hashes: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set, and a hash that equal sets share."""
    sizes = np.bincount(owner, minlength=texts)
    total = np.zeros(texts, dtype=np.uint64)
    np.add.at(total, owner, mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))
    return sizes, mix(total + mix(sizes.astype(np.uint64)))


def signatures(hashes: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all texts, and the text that each is of.

    Band b holds the sizes from 2**b to 2**(b+1) - 1. A set also signs for the next band if that
    can hold a similar set. Where a band needs few parts, the set is dealt out several times.
    Sets of under 4 shingles are similar only to equal ones, and have no signatures.
    """
    values, texts = [], []
    own = np.log2(np.maximum(sizes, 1)).astype(int)
    for band in range(2, int(own.max(initial=0)) + 2):
        signs = (sizes >= 4) & ((own == band) | ((own == band - 1) & (sizes * 5 >= 4 << band)))
        rows = np.flatnonzero(signs)
        if not len(rows):
            continue
        place = np.full(len(sizes), -1)
        place[rows] = np.arange(len(rows))
        inside = signs[owner]
        shingles, row = hashes[inside], place[owner[inside]]
        parts = 2 * ((2 << band) - 1) // 9 + 1
        used = min(parts, SIGNATURES)
        for deal in range(-(-SIGNATURES // used)):
            mixed = mix(shingles + np.uint64((band << 20) + deal + 1))
            part = ((mixed >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            kept = part < used
            cell = row[kept] * used + part[kept]
            total = np.zeros(len(rows) * used, dtype=np.uint64)
            np.add.at(total, cell, mix(mixed[kept]))
            count = np.bincount(cell, minlength=len(total))
            least = np.where(sizes[rows] < 8, 1, 2)
            found = np.flatnonzero(count >= np.repeat(least, used))
            values.append(mix(total[found] + mix(found % used + (band << 40) + (deal << 20))))
            texts.append(rows[found // used])
    if not values:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    values, texts = np.concatenate(values), np.concatenate(texts)
    order = np.argsort(texts, kind="stable")
    return values[order], texts[order]


def _signed(rows: DataFrame) -> DataFrame:
    """`row`, `key`, `size`, `code` and `signatures` of each text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, owner = shingle_sets(split_words(part.column("text"), byte_codes(WHITE_SPACE)))
                sizes, codes = set_codes(hashes, owner, part.num_rows)
                values, texts = signatures(hashes, owner, sizes)
                first = np.searchsorted(texts, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("row"),
                        part.column("key"),
                        pa.array(sizes),
                        pa.array(codes.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(first), pa.array(values.view(np.int64))),
                    ],
                    ["row", "key", "size", "code", "signatures"],
                )

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(sign, f"row long, key {kind}, size long, code long, signatures array<long>")


def _candidate_groups(signed: DataFrame) -> DataFrame:
    """Sets that may be linked, by `code`, with the `root` of their group."""
    pairs = signed.select("code", F.explode("signatures").alias("signature")).distinct()
    shared = pairs.groupBy("signature").agg(F.min("code").alias("least"), F.max("code").alias("most"))
    shared = shared.where("least != most").select("signature", "least")
    found = pairs.join(shared, "signature")
    enough = found.groupBy("code").agg(F.count("*").alias("n")).where(F.col("n") >= SHARED).select("code")
    path = new_job_dir(signed.sparkSession, "signatures")
    found.join(enough, "code").write.parquet(path)
    found = signed.sparkSession.read.parquet(path)
    least = found.groupBy("signature").agg(F.min("code").alias("b"))
    edges = found.join(least, "signature").select(F.col("code").alias("a"), "b")
    groups = connected_components(edges)
    roots = groups.select(F.col("root").alias("node"), "root").distinct()
    return groups.union(roots).withColumnRenamed("node", "code")


def links_between(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of `left` and `right` have a Jaccard similarity of at least `percent` percent."""
    shingles, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    sizes = np.array([*map(len, left), *map(len, right)])
    row = np.repeat(np.arange(len(sizes)), sizes)
    common = np.bincount(column, minlength=len(shingles)) > 1
    number = np.cumsum(common) - 1
    kept = common[column]
    row, column = row[kept], number[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(left), len(right)), dtype=np.float32)
    for low in range(0, int(common.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        cells = np.zeros((len(sizes), COLUMNS), dtype=np.float32)
        cells[row[part], column[part] - low] = 1
        both += cells[: len(left)] @ cells[len(left) :].T
    total = sizes[: len(left), None] + sizes[None, len(left) :]
    return (100 + percent) * both.astype(np.int64) >= percent * total


def _spanning_edges(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Edges that connect all that the matrix connects, one for each node but the first of a tree."""
    rows, columns = linked.shape
    seen_rows, seen_columns = np.zeros(rows, dtype=bool), np.zeros(columns, dtype=bool)
    for start in range(rows):
        wait = [] if seen_rows[start] else [start]
        seen_rows[start] = True
        while wait:
            row = wait.pop()
            for column in np.flatnonzero(linked[row] & ~seen_columns).tolist():
                seen_columns[column] = True
                yield row, column
                for other in np.flatnonzero(linked[:, column] & ~seen_rows).tolist():
                    seen_rows[other] = True
                    wait.append(other)
                    yield other, column


def _verified_links(rows: DataFrame, signed: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (`a`, `b`) between codes that connect all similar sets of each group.

    A group is cut into blocks of about BLOCK sets. A task compares two blocks, and returns no more
    links than they have sets.
    """
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    chosen = signed.groupBy("code").agg(F.min("row").alias("row")).join(groups, "code").join(blocks, "root")
    chosen = chosen.select("row", "root", F.pmod(F.xxhash64("code"), F.col("blocks")).cast("int").alias("block"), "blocks")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, owner = shingle_sets(split_words(part.column("text"), byte_codes(WHITE_SPACE)))
                _, codes = set_codes(hashes, owner, part.num_rows)
                first = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(first), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(n) for n in ("root", "block", "blocks")), pa.array(codes.view(np.int64)), lists],
                    ["root", "block", "blocks", "code", "shingles"],
                )

    def compare(table: pa.Table) -> pa.Table:
        own = table.column("block").to_numpy()
        codes = table.column("code").to_numpy()
        shingles = [np.asarray(s) for s in table.column("shingles").to_numpy()]
        low, high = own == table.column("low")[0].as_py(), own == table.column("high")[0].as_py()
        left, right = np.flatnonzero(low), np.flatnonzero(high)
        linked = links_between([shingles[i] for i in left], [shingles[i] for i in right], percent)
        edges = [(codes[left[a]], codes[right[b]]) for a, b in _spanning_edges(linked)]
        return pa.table({"a": pa.array([a for a, _ in edges], pa.int64()), "b": pa.array([b for _, b in edges], pa.int64())})

    found = rows.select("row", "text").join(chosen, "row").select("text", "root", "block", "blocks")
    found = found.mapInArrow(sets, "root long, block int, blocks int, code long, shingles array<long>")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    found = found.withColumn("other", other).withColumn("low", F.least("block", "other"))
    found = found.withColumn("high", F.greatest("block", "other")).drop("other", "blocks")
    return found.groupBy("root", "low", "high").applyInArrow(compare, "a long, b long")


def link_similar_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80, number: str | None = None
) -> DataFrame:
    """Group documents whose sets of 5-word shingles are similar, directly or through others.

    Words stand between ASCII white space, A-Z in lower case; whole texts are read. Two documents
    are linked if their Jaccard similarity is at least `percent` percent (80 or more). Returns, for
    each row of `docs`, `row` (its number in the table), the key, `size` (of its set), `component`
    (the smallest key that it is linked with, itself included) and `first` (whether the row has the
    lowest number of its component). Documents without words are linked with nothing. `number`
    names a stored column of unique row numbers; without it, the rows are numbered and stored first.
    """
    if percent < 80:
        raise ValueError("signatures are laid out for a similarity of 80 percent or more")
    spark, path = docs.sparkSession, new_job_dir(docs.sparkSession, "shingles")
    columns = [F.col(key).alias("key"), F.col(text).alias("text")]
    if number is None:
        rows = store_numbered(docs.select(columns), "row", "documents")
    else:
        rows = docs.select(*columns, F.col(number).alias("row"))
    _signed(rows).write.parquet(path)
    signed = spark.read.parquet(path)
    links = _verified_links(rows, signed, _candidate_groups(signed), percent)
    roots = connected_components(links)
    classes = signed.where("size > 0").groupBy("code").agg(F.min("key").alias("key"), F.min("row").alias("row"))
    classes = classes.join(roots, F.col("code") == F.col("node"), "left").withColumn("root", F.coalesce("root", "code"))
    least = classes.groupBy("root").agg(F.min("key").alias("component"), F.min("row").alias("lowest"))
    classes = classes.select("code", "root").join(least, "root").select("code", "component", "lowest")
    joined = signed.drop("signatures").join(classes, "code", "left")
    alone = F.col("size") == 0
    return joined.select(
        "row",
        F.col("key").alias(key),
        "size",
        F.when(alone, F.col("key")).otherwise(F.col("component")).alias("component"),
        (alone | (F.col("row") == F.col("lowest"))).alias("first"),
    )
