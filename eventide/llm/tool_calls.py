"""Tool calls in chats: join calls with results, order them, check arguments, write canonical JSON."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.streaming.tables import new_job_dir

KINDS = {
    "string": str,
    "integer": int,
    "number": (int, float),
    "boolean": bool,
    "object": dict,
    "array": list,
    "null": type(None),
}


def read_json(text: str) -> Any:
    """Parse strict JSON. Whole numbers are integers however they are written, so that 1.0 equals 1."""

    def number(digits: str) -> float | int:
        value = float(digits)
        if math.isinf(value):
            raise ValueError(f"{digits} is out of range")
        return int(value) if value.is_integer() and abs(value) < 1 << 53 else value

    def constant(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    return json.loads(text, parse_float=number, parse_constant=constant)


def storable(text: str) -> str:
    """Escape halves of surrogate pairs, which JSON texts may spell but UTF-8 can't hold."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical(value: Any) -> str:
    """JSON with sorted keys and without spaces, the same for equal values that `read_json` gave."""
    return storable(json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":")))


def schema_error(value: Any, schema: dict, place: str = "arguments") -> str | None:
    """The first way in which a value breaks a JSON schema.

    Knows type (a name or a list of them), enum, required, properties, additionalProperties (as a
    boolean) and items.
    """
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    fits = (isinstance(value, KINDS[kind]) and (kind == "boolean" or not isinstance(value, bool)) for kind in kinds)
    if kinds and not any(fits):
        return f"{place} is not of type {' or '.join(kinds)}"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        return f"{place} is not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{place}.{name} is missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{place}.{name} is not expected"
            if found := schema_error(value[name], known.get(name, {}), f"{place}.{name}"):
                return found
    for number, item in enumerate(value if isinstance(value, list) else []):
        if found := schema_error(item, schema.get("items", {}), f"{place}[{number}]"):
            return found
    return None


def call_depths(calls: DataFrame) -> DataFrame:
    """Number of calls (`id`) that must run before each one, following `after` to its start.

    `after` names the call whose result a call builds on; names of no call count as none. Each round
    doubles the steps that a call has looked back, so long chats need few. Calls that wait for
    each other in a circle have a null depth. Returns `id` and `depth`.
    """
    spark, path = calls.sparkSession, new_job_dir(calls.sparkSession, "calls")
    known = calls.select(F.col("id").alias("after"), F.lit(1).alias("step"))
    steps = calls.select("id", "after").join(known, "after", "left")
    steps = steps.select("id", F.when(F.col("step") == 1, F.col("after")).alias("back"), F.coalesce("step", F.lit(0)).alias("depth"))
    number = 0
    while True:
        steps.write.parquet(f"{path}/{number}")
        steps = spark.read.parquet(f"{path}/{number}")
        total, waiting = steps.agg(F.count("*"), F.count("back")).first()
        if not waiting or 1 << number > total:
            return steps.select("id", F.when(F.col("back").isNull(), F.col("depth")).alias("depth"))
        further = steps.select(F.col("id").alias("back"), F.col("back").alias("next"), F.col("depth").alias("more"))
        done = steps.where("back is null")
        steps = steps.where("back is not null").join(further, "back").select(
            "id", F.col("next").alias("back"), (F.col("depth") + F.col("more")).alias("depth")
        )
        steps, number = steps.union(done), number + 1


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each call id, with its result, place in the order and canonical JSON.

    `calls` has chat, turn, id, after, tool and arguments (JSON text); `results` has turn, id and
    content. Other columns are ignored. Of repeated ids the earliest turn counts, ties by content;
    rows without id can't be linked and are left out, and results without call are unused.
    Returns chat, turn, id, `depth` (see `call_depths`: sorting by it puts every call after those
    it builds on), `error` (null if the arguments fit the tool's schema, a circle or a missing
    result being errors too) and `message` (the call and its result as canonical JSON). Arguments that
    can't be read stay in the message as text.
    """
    first = F.min(F.struct("turn", "chat", "after", "tool", "arguments")).alias("call")
    calls = calls.where("id is not null").groupBy("id").agg(first).select("id", "call.*")
    answer = F.min(F.struct("turn", "content")).alias("answer")
    results = results.where("id is not null").groupBy("id").agg(answer)
    linked = calls.join(results, "id", "left").join(call_depths(calls), "id")
    linked = linked.select(
        "chat", "turn", "id", "depth", "tool", "arguments", F.col("answer").isNotNull().alias("answered"), F.col("answer.content").alias("content")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors, messages = [], []
            for row in batch.to_pylist():
                message = lambda arguments: canonical({"call": {"id": row["id"], "name": row["tool"], "arguments": arguments}, "result": row["content"]})
                try:
                    arguments = read_json(row["arguments"] or "")
                    error = schema_error(arguments, schemas[row["tool"]]) if row["tool"] in schemas else "unknown tool"
                    messages.append(message(arguments))
                except (ValueError, RecursionError) as failed:
                    error = "arguments are not JSON" if isinstance(failed, ValueError) else "arguments are nested too deeply"
                    messages.append(message(row["arguments"]))
                if row["depth"] is None:
                    error = error or "calls wait for each other"
                error = error or (None if row["answered"] else "no result")
                errors.append(error and storable(error))
            kept = [batch.column(name) for name in ("chat", "turn", "id", "depth")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(errors, pa.string()), pa.array(messages, pa.string())],
                ["chat", "turn", "id", "depth", "error", "message"],
            )

    kinds = {field.name: field.dataType.simpleString() for field in linked.schema}
    columns = ", ".join(f"{name} {kinds[name]}" for name in ("chat", "turn", "id", "depth"))
    return linked.mapInArrow(write, f"{columns}, error string, message string")
