"""Tool calls of made-up chats: links, order, argument checks and canonical JSON."""

from __future__ import annotations

import json

import pytest

from eventide.llm.tool_calls import canonical, link_tool_calls, schema_error

SCHEMAS = {"add": {"type": "object", "properties": {"a": {"type": "integer"}}, "required": ["a"], "additionalProperties": False}}
CALLS = "chat long, turn int, id string, after string, tool string, arguments string, depth string"
RESULTS = "turn int, id string, content string"


def test_calls_are_linked_and_ordered(spark):
    chain = [(1, i, f"c{i}", f"c{i - 1}", "add", '{"a": 1}', "x") for i in range(70)]
    odd = [
        (2, 1, "x", "y", "add", '{"a": 1}', None),
        (2, 2, "y", "x", "add", '{"a": 1}', None),
        (2, 3, "z", "x", "add", '{"a": 1}', None),
        (3, 5, "twice", None, "add", '{"a": 5}', None),
        (3, 4, "twice", "gone", "add", '{ "a" : 4 }', None),
        (3, 6, "text", None, "add", "{a", None),
        (3, 7, "null", None, "add", None, None),
        (3, 8, "tool", None, None, "{}", None),
        (3, 9, "wrong", None, "add", '{"a": true}', None),
        (3, 10, None, None, "add", "{}", None),
    ]
    results = [(i, f"c{i}", f"é {i}") for i in range(1, 70)] + [(9, "twice", "b"), (8, "twice", "a"), (1, None, "n"), (1, "other", "o")]
    found = link_tool_calls(spark.createDataFrame(chain + odd, CALLS), spark.createDataFrame(results, RESULTS), SCHEMAS)
    rows = {row.id: row for row in found.collect()}
    assert len(rows) == found.count() == 70 + 8
    assert [rows[f"c{i}"].depth for i in range(70)] == list(range(70))
    assert (rows["c0"].error, rows["c1"].error) == ("no result", None)
    assert rows["c1"].message == '{"call":{"arguments":{"a":1},"id":"c1","name":"add"},"result":"é 1"}'
    assert {rows[i].error for i in "xyz"} == {"calls wait for each other"}
    assert (rows["twice"].turn, rows["twice"].depth, rows["twice"].error) == (4, 0, None)
    assert json.loads(rows["twice"].message)["result"] == "a"
    assert [rows[i].error for i in ("text", "null", "tool", "wrong")] == [
        "arguments are not JSON",
        "arguments are not JSON",
        "unknown tool",
        "arguments.a is not of type integer",
    ]


def test_no_calls(spark):
    assert link_tool_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), SCHEMAS).count() == 0


@pytest.mark.parametrize(
    ("value", "schema", "error"),
    [
        ({"b": 1}, {"required": ["a"]}, "arguments.a is missing"),
        ({"b": 1}, {"additionalProperties": False}, "arguments.b is not expected"),
        ([1, "x"], {"items": {"type": "integer"}}, "arguments[1] is not of type integer"),
        ("x", {"enum": ["y"]}, "arguments is not an allowed value"),
        (1.5, {"type": "number"}, None),
    ],
)
def test_schema_errors(value, schema, error):
    assert schema_error(value, schema) == error


def test_equal_values_have_equal_json():
    assert canonical({"b": [1, {"d": 1, "c": "é"}], "a": None}) == '{"a":null,"b":[1,{"c":"é","d":1}]}'


def test_odd_arguments_give_errors_and_no_failure(spark):
    # The calls are made up for the test.
    deep = "[" * 100_000 + "]" * 100_000
    cases = {
        '{"n": 1.0}': None,
        '{"n": null}': None,
        '{"n": "\\ud800"}': "arguments.n is not of type integer or null",
        '{"\\udc00": 1, "n": 1}': "arguments.\\udc00 is not expected",
        '{"n": true}': "arguments.n is not of type integer or null",
        '{"n": NaN}': "arguments are not JSON",
        '{"n": 1e999}': "arguments are not JSON",
        deep: "arguments are nested too deeply",
    }
    schema = {"type": "object", "properties": {"n": {"type": ["integer", "null"]}}, "additionalProperties": False}
    rows = [("c", i, str(i), None, "count", text) for i, text in enumerate(cases)]
    calls = spark.createDataFrame(rows, "chat string, turn int, id string, after string, tool string, arguments string")
    results = spark.createDataFrame([(9, str(i), "done") for i in range(len(rows))], "turn int, id string, content string")
    found = {r.turn: r for r in link_tool_calls(calls, results, {"count": schema}).collect()}
    assert [found[i].error for i in range(len(rows))] == list(cases.values())
    assert found[0].message == '{"call":{"arguments":{"n":1},"id":"0","name":"count"},"result":"done"}'
