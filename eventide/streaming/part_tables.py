"""Result tables of streams that are cut into parts, such as hours, and rewritten part by part.

A micro-batch writes the new content of the parts it touches to a folder of its own, ``data/batch=<n>``,
and then a list ``parts/<n>`` that names, for every part, the batch that wrote it last. It starts from
the list of the batch before it. So a replay gives the same table, a stop at any point loses nothing, and
a batch reads the parts that it touches and no others, however old the table is.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "part"


def part_numbers(rows: DataFrame, column: str = PART) -> list[int]:
    """The distinct parts of some rows: as many numbers as parts, never rows."""
    return [r[0] for r in rows.select(column).distinct().collect()]


class PartTable:
    """A table with a bigint column ``part`` besides those of ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = f"{schema}, {PART} bigint"
        self._written: set[tuple[int, int]] = set()

    def _file(self, path: str):
        where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), where

    def _names(self, folder: str) -> list[str]:
        files, where = self._file(folder)
        return [f.getPath().getName() for f in files.listStatus(where)] if files.exists(where) else []

    def _parts(self, batch_id: int) -> dict[int, int]:
        """Which batch wrote each part last, as of the end of a batch."""
        files, where = self._file(f"{self.path}/parts/{batch_id}")
        if not files.exists(where):
            return {}
        source = files.open(where)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()
        return {int(part): batch for part, batch in json.loads(text).items()}

    def read(self, parts: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
        """The current rows, or those before a batch; of all parts or only of some."""
        if before is None:
            before = max((int(name) for name in self._names(f"{self.path}/parts") if name.isdigit()), default=-1) + 1
        listed = self._parts(before - 1)
        chosen = listed if parts is None else [p for p in dict.fromkeys(parts) if p in listed]
        folders = [f"{self.path}/data/batch={listed[p]}/{PART}={p}" for p in chosen]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, batch bigint").option("basePath", f"{self.path}/data")
        return reader.parquet(*folders).drop("batch")

    def replace(self, rows: DataFrame, parts: Iterable[int], batch_id: int) -> None:
        """Make ``rows`` the whole content of ``parts``. Parts without rows are gone afterwards.

        Every batch must call this once, with no parts if it changes nothing.
        """
        before, parts = self._parts(batch_id - 1), set(parts)
        after = {part: batch for part, batch in before.items() if part not in parts}
        if parts:
            folder = f"{self.path}/data/batch={batch_id}"
            rows.hint("rebalance", PART).write.mode("overwrite").partitionBy(PART).parquet(folder)
            written = [int(name.split("=")[1]) for name in self._names(folder) if name.startswith(f"{PART}=")]
            after |= dict.fromkeys(written, batch_id)
            self._written.update((part, batch_id) for part in written)
        files, where = self._file(f"{self.path}/parts/{batch_id}")
        out = files.create(where, True)
        out.write(bytearray(json.dumps(after).encode()))
        out.close()
        self._remove_outdated(before, after)

    def _remove_outdated(self, before: dict[int, int], after: dict[int, int]) -> None:
        """Delete what this object wrote and neither the last batch nor its replay can need."""
        needed = {*before.items(), *after.items()}
        for part, batch in self._written - needed:
            files, where = self._file(f"{self.path}/data/batch={batch}/{PART}={part}")
            files.delete(where, True)
        self._written &= needed

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], batch_id: int) -> list[int]:
        """Add rows to those of their parts and make ``combine`` of both the new content. Returns the parts."""
        rows = rows.persist()
        parts = part_numbers(rows)
        self.replace(combine(self.read(parts, before=batch_id).unionByName(rows)), parts, batch_id)
        rows.unpersist()
        return parts

    def upsert(self, rows: DataFrame, keys: Sequence[str], batch_id: int, parts: list[int] | None = None) -> list[int]:
        """Replace the stored rows that share their keys with new ones, and add the others. Returns the parts.

        If ``parts`` names those of the rows and none of them is stored yet, the rows are only written.
        """
        if parts is not None and not self._parts(batch_id - 1).keys() & set(parts):
            self.replace(rows, parts, batch_id)
            return parts
        rows = rows.persist()
        parts = part_numbers(rows)
        kept = self.read(parts, before=batch_id).join(rows.select(PART, *keys), [PART, *keys], "left_anti")
        self.replace(kept.unionByName(rows), parts, batch_id)
        rows.unpersist()
        return parts


class PartLog:
    """An append-only table in parts: each micro-batch adds rows to the parts it touches, in folders of its own.

    A replayed micro-batch replaces the rows that it wrote. Has a bigint column ``part`` besides those of ``schema``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = f"{schema}, {PART} bigint"

    def parts(self, batch_id: int | None = None) -> list[int]:
        """All parts that have rows, or those with rows of one micro-batch."""
        where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        files = where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if batch_id is None:
            names = [f.getPath().getName() for f in files.listStatus(where)] if files.exists(where) else []
        else:
            found = files.globStatus(where.suffix(f"/{PART}=*/batch={batch_id}"))
            names = [f.getPath().getParent().getName() for f in found or []]
        return sorted(int(name.split("=")[1]) for name in names if name.startswith(f"{PART}="))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.withColumn("batch", F.lit(batch_id).cast("bigint")).hint("rebalance", PART)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(PART, "batch").parquet(self.path)

    def read(self, parts: Iterable[int] | None = None, upto: int | None = None) -> DataFrame:
        """Rows of all parts or only of some, as they were after the micro-batch ``upto`` or are now."""
        stored = self.parts()
        chosen = stored if parts is None else sorted(set(parts) & set(stored))
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, batch bigint").option("basePath", self.path)
        rows = reader.parquet(*([self.path] if chosen == stored else (f"{self.path}/{PART}={part}" for part in chosen)))
        return (rows if upto is None else rows.where(F.col("batch") <= upto)).drop("batch")
