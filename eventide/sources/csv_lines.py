"""Headerless comma-separated event lines: typed parsing with a quarantine of bad lines.

A line is split at every comma with no quoting and no trimming. Empty fields at the end of a line
are discarded, inner ones kept. A line is valid when enough fields remain and each integer field is
a base-10 integer within its type; further fields are ignored. Parsing runs as column expressions,
so it stays inside whole-stage code generation and needs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import is_integer_text

# Epoch seconds that fit a microsecond TIMESTAMP.
MAX_EPOCH_SECONDS = 9223372036854


@dataclass(frozen=True)
class CsvKind:
    """Field layout of one kind of line: names in order, integer fields and the time field."""

    fields: tuple[str, ...]
    integers: dict[str, str]
    time_field: str

    @property
    def required(self) -> int:
        return len(self.fields)


# Field order per line kind; ``epoch_s`` is the event time in epoch seconds.
CSV_KINDS: dict[str, CsvKind] = {
    "behavior": CsvKind(
        ("user_id", "item_id", "category_id", "behavior", "epoch_s"),
        {"user_id": "bigint", "item_id": "bigint", "category_id": "int", "epoch_s": "bigint"},
        "epoch_s",
    ),
    "ad_click": CsvKind(
        ("user_id", "ad_id", "province", "city", "epoch_s"),
        {"user_id": "bigint", "ad_id": "bigint", "epoch_s": "bigint"},
        "epoch_s",
    ),
    "login": CsvKind(
        ("user_id", "ip", "event_type", "epoch_s"),
        {"user_id": "bigint", "epoch_s": "bigint"},
        "epoch_s",
    ),
    "order": CsvKind(
        ("order_id", "event_type", "tx_id", "epoch_s"),
        {"order_id": "bigint", "epoch_s": "bigint"},
        "epoch_s",
    ),
    "receipt": CsvKind(
        ("tx_id", "pay_channel", "epoch_s"),
        {"epoch_s": "bigint"},
        "epoch_s",
    ),
}


@dataclass(frozen=True)
class Parsed:
    """A parse result: typed rows and the quarantined input rows."""

    rows: DataFrame
    rejects: DataFrame


def split_fields(value: Column) -> Column:
    """Split at every comma and drop the empty fields at the end of the line."""
    return F.split(F.regexp_replace(value, r",+\z", ""), ",", -1)


def _valid(fields: Column, kind: CsvKind) -> Column:
    ok = F.size(fields) >= kind.required
    for i, name in enumerate(kind.fields):
        if name in kind.integers:
            ok = ok & is_integer_text(F.get(fields, i), kind.integers[name])
    t = F.get(fields, kind.fields.index(kind.time_field)).try_cast("bigint")
    return ok & t.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def _typed(fields: Column, kind: CsvKind) -> list[Column]:
    cols = []
    for i, name in enumerate(kind.fields):
        f = F.get(fields, i)
        if name == kind.time_field:
            cols.append(F.timestamp_seconds(f.cast("bigint")).alias("ts"))
        elif name in kind.integers:
            cols.append(f.cast(kind.integers[name]).alias(name))
        else:
            cols.append(f.alias(name))
    return cols


def parse_csv_lines(lines: DataFrame, kind: str, source_col: str | None = "source") -> Parsed:
    """Parse lines of one kind into typed rows, one per valid input row, keeping ``seq``.

    ``lines`` has ``seq`` and ``value`` columns, and optionally a ``source`` column naming the
    kind of each line; only rows of ``kind`` are read when it is present.
    """
    spec = CSV_KINDS[kind]
    df = lines
    if source_col and source_col in lines.columns:
        df = lines.filter(F.col(source_col) == F.lit(kind))
    df = df.withColumn("_fields", split_fields(F.col("value")))
    valid = _valid(F.col("_fields"), spec)
    rows = df.filter(valid).select(F.col("seq"), *_typed(F.col("_fields"), spec))
    rejects = df.filter(~valid).select("seq", "value")
    return Parsed(rows, rejects)


def reject_csv_lines(lines: DataFrame) -> DataFrame:
    """All lines of any kind that fail their kind's parse, and lines of unknown kinds.

    One pass over the input: the validity rule is chosen per row by its ``source``.
    """
    fields = split_fields(F.col("value"))
    rule = None
    for name, spec in CSV_KINDS.items():
        cond = F.col("source") == F.lit(name)
        rule = F.when(cond, _valid(fields, spec)) if rule is None else rule.when(cond, _valid(fields, spec))
    valid = F.coalesce(rule.otherwise(F.lit(False)), F.lit(False))
    return lines.filter(~valid).select("source", "seq", "value")
