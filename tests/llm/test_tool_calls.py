"""Tests for tool call formatting and JSON Schema validation, using synthetic chats, tools and results."""

import json

from pyspark.sql import functions as F

from swipewatch.llm.json_schema import schema_violations
from swipewatch.llm.tool_calls import MESSAGE_SCHEMA, TOOL_SCHEMA, format_tool_chats
from tests.compare import assert_same_rows, collect_rows, collect_column
from tests.llm.made_up import EDGE_CASE_TEXTS, table, with_extra_columns

WEATHER_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string"},
        "days": {"type": "integer", "maximum": 7},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = [
    ("weather", json.dumps(WEATHER_SCHEMA)),
    ("any", "{}"),
    ("any", "{ }"),
    ("broken", "{"),
    (None, None),
]
TOOLS += [("twice", "{}"), ("twice", '{"type": "array"}')]


def call(call_id, *depends_on, name="any", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def make_tool_call_message(turn, *calls, conv_id=1):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_result_message(turn, call_id, text="ok", conv_id=1):
    return conv_id, turn, "tool", text, None, call_id


def format_messages(spark, *messages, tools=TOOLS):
    messages_df = with_extra_columns(
        table(spark, MESSAGE_SCHEMA, messages), "step call_id problems name ids"
    )
    return format_tool_chats(messages_df, table(spark, TOOL_SCHEMA, tools))


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    unnormalized_json = '{ "z": 1.50, "a": {"y": [2.0], "x": null} }'
    formatted_df = format_messages(
        spark,
        (1, 0, "user", 'Say "é"\n', None, None),
        make_tool_call_message(
            1,
            call("c", "b", "a", "b"),
            call("b", "a"),
            call("a", arguments=unnormalized_json),
        ),
        make_tool_result_message(2, "c", "plain text"),
        make_tool_result_message(3, "a", '{"b": 1, "a": 2}'),
        make_tool_result_message(4, "b", None),
    )
    assert collect_column(formatted_df.orderBy("turn", "step"), "json") == [
        '{"content":"Say \\"é\\"\\n","role":"user"}',
        '{"role":"assistant"}',
        '{"role":"assistant","tool_call":{"arguments":{"a":{"x":null,"y":[2]},"z":1.5},"id":"a","name":"any"}}',
        '{"content":{"a":2,"b":1},"role":"tool","tool_call_id":"a"}',
        '{"role":"assistant","tool_call":{"arguments":{},"depends_on":["a"],"id":"b","name":"any"}}',
        '{"role":"tool","tool_call_id":"b"}',
        '{"role":"assistant","tool_call":{"arguments":{},"depends_on":["a","b"],"id":"c","name":"any"}}',
        '{"content":"plain text","role":"tool","tool_call_id":"c"}',
    ]
    assert not any(collect_column(formatted_df, "problems"))


def test_reports_all_validation_errors_without_dropping_rows(spark):
    cases = {
        "circle": (call("circle", "square"), ["dependency_cycle"]),
        "square": (call("square", "circle"), ["dependency_cycle"]),
        "behind": (call("behind", "circle"), ["dependency_cycle"]),
        "own": (call("own", "own"), ["dependency_cycle"]),
        "fine": (call("fine", "first", None, arguments=None), []),
        "early": (call("early", "last"), ["unmet_dependency"]),
        "lost": (call("lost", "never"), ["unmet_dependency"]),
        "who": (call("who", name=None), ["unknown_tool"]),
        "broken": (call("broken", name="broken"), ["bad_schema"]),
        "twice": (call("twice", name="twice"), ["bad_schema"]),
        "cut": (call("cut", arguments='{"a":'), ["malformed_arguments"]),
        "far": (
            call("far", name="weather", arguments='{"days": 9}'),
            ["$.days: maximum", "$: required city"],
        ),
    }
    formatted_df = format_messages(
        spark,
        make_tool_call_message(0, call("first"), call(None), None),
        make_tool_call_message(1, *(tool_call for tool_call, _ in cases.values())),
        *(
            make_tool_result_message(2, call_id)
            for call_id in [*cases, "last", "last", None]
        ),
        make_tool_result_message(2, "first", conv_id=2),
        make_tool_call_message(3, call("last"), call("last")),
    )
    expected = [
        *(("call", call_id, problems) for call_id, (_, problems) in cases.items()),
        *(("result", call_id, []) for call_id in cases),
        ("call", "first", ["missing_result"]),
        ("result", "first", ["missing_call"]),
        ("result", None, ["missing_id"]),
        ("call", None, ["missing_id"]),
        ("call", None, ["missing_id", "unknown_tool"]),
        *[("call", "last", ["repeated_call"])] * 2,
        *[("result", "last", ["repeated_result", "result_before_call"])] * 2,
    ]
    assert_same_rows(
        formatted_df.where("kind != 'message'").select("kind", "call_id", "problems"),
        expected,
    )


def test_handles_long_dependency_chain_and_duplicate_call_ids(spark):
    chain = make_tool_call_message(
        0, *(call(str(i), str(i + 1)) for i in range(150)), call("150"), conv_id=2
    )
    duplicates = [
        message
        for turn in range(400)
        for message in (
            make_tool_call_message(turn, call("same")),
            make_tool_result_message(turn, "same"),
        )
    ]
    formatted_df = format_messages(spark, chain, *duplicates)
    ordered_ids = collect_column(
        formatted_df.where("conv_id = 2 AND kind = 'call'").orderBy("step"), "call_id"
    )
    assert ordered_ids == [str(i) for i in range(150, -1, -1)]
    assert formatted_df.where("call_id = 'same'").count() == 800


def test_handles_nulls_edge_case_texts_and_empty_tables(spark):
    text_messages = [(None, None, None, text, [], None) for text in EDGE_CASE_TEXTS]
    formatted_df = format_messages(
        spark,
        *text_messages,
        make_tool_call_message(None, call("a"), conv_id=None),
        make_tool_result_message(None, "a", conv_id=None),
        tools=[],
    )
    contents = [
        json.loads(line).get("content")
        for line in collect_column(formatted_df.where("kind = 'message'"), "json")
    ]
    assert sorted(contents, key=str) == sorted([*EDGE_CASE_TEXTS, None], key=str)
    assert_same_rows(
        formatted_df.where("step > 0").select("step", "problems"),
        [(1, ["unknown_tool"]), (2, [])],
    )
    assert format_messages(spark).isEmpty()


def test_plan_uses_shuffled_hash_join_and_no_python_udfs(spark, capsys):
    format_messages(
        spark, make_tool_call_message(0, call("a")), make_tool_result_message(1, "a")
    ).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan
    assert not any(marker in plan for marker in ("Python", "Pandas", "InArrow"))


def test_validates_schema_keywords(spark):
    nested_schema = {
        "items": {"properties": {"a": {"items": {"type": ["null", "boolean"]}}}}
    }
    cases = [
        (WEATHER_SCHEMA, {"city": "X", "days": 7.0}, []),
        (
            WEATHER_SCHEMA,
            {"city": None, "days": "3", "x": 1},
            ["$.city: type", "$.days: type", "$.x: not allowed"],
        ),
        (WEATHER_SCHEMA, [], ["$: type"]),
        ({"type": "integer", "minimum": 2}, 1.5, ["$: minimum", "$: type"]),
        ({"exclusiveMaximum": 1.5}, 1.5, ["$: exclusiveMaximum"]),
        ({"type": "number", "exclusiveMinimum": 0, "minLength": 9}, 1e300, []),
        ({"enum": ["1", None, {"b": 1, "a": 2}]}, {"a": 2, "b": 1}, []),
        ({"enum": ["1", None]}, 1, ["$: enum"]),
        ({"const": None}, False, ["$: const"]),
        ({"maxLength": 1, "minLength": 1, "minimum": 9}, "🙂", []),
        (
            {"maxLength": 1, "pattern": "a", "description": "d"},
            "12",
            ["$: maxLength", "$: pattern"],
        ),
        (
            {"maxItems": 0, "contains": {}},
            [1],
            ["$: maxItems", "$: unchecked contains"],
        ),
        ({"minItems": 1, "required": ["a"]}, [], ["$: minItems"]),
        ({"additionalProperties": {"maxItems": 1}}, {"a": [1, 2]}, ["$.a: maxItems"]),
        (nested_schema, [{}, {"a": [None, True, 0]}], ["$[1].a[2]: type"]),
    ]
    assert_violations(spark, cases)


def test_validates_patterns_refs_and_schema_composition(spark):
    nullable_schema = {
        "anyOf": [
            {"type": "null"},
            {"type": "object", "properties": {"a": {"minimum": 1}}},
        ]
    }
    one_of_schema = {"oneOf": [{"multipleOf": 2}, {"multipleOf": 3}]}
    recursive_schema = {
        "anyOf": [{"type": "integer"}, {"type": "array", "items": {"$ref": "#"}}]
    }
    ref_schema = {
        "$defs": {"a/b c+": {"allOf": [{"minimum": 1}]}},
        "items": {"$ref": "#/$defs/a~1b%20c+/allOf/0"},
    }
    cases = [
        ({"items": {"pattern": "b+$"}}, ["abb", "ba", 1], ["$[1]: pattern"]),
        ({"pattern": "("}, "a", ["$: unchecked pattern"]),
        (
            {"items": {"multipleOf": 0.1}},
            [0.3, 0.35, 1e-30, "0.35", -7],
            ["$[1]: multipleOf", "$[2]: multipleOf"],
        ),
        (
            {"items": {"multipleOf": 2}},
            [10**30, 10**30 + 1, 1e300],
            ["$[1]: multipleOf"],
        ),
        ({"uniqueItems": True}, [1, "1", True, None, [1]], []),
        (
            {"uniqueItems": True},
            [{"a": 1, "b": None}, {"b": None, "a": 1.0}],
            ["$: uniqueItems"],
        ),
        ({"uniqueItems": False}, [1, 1], []),
        (
            {"allOf": [{"minimum": 2}, {"type": "integer"}, True]},
            1.5,
            ["$: minimum", "$: type"],
        ),
        (
            {"items": nullable_schema},
            [None, {"a": 1}, {"a": 0}, 3],
            ["$[2]: anyOf", "$[3]: anyOf"],
        ),
        ({"items": one_of_schema}, [2, 3, 5, 6], ["$[2]: oneOf", "$[3]: oneOf"]),
        ({"items": {"not": one_of_schema}}, [2, 5, 6], ["$[0]: not"]),
        ({"not": {"not": False}}, 1, ["$: not"]),
        (recursive_schema, json.loads(f"{'[' * 30}1{']' * 30}"), []),
        (recursive_schema, json.loads(f"{'[' * 30}1.5{']' * 30}"), ["$: anyOf"]),
        (ref_schema, [1, 0], ["$[1]: minimum"]),
        ({"anyOf": [{"contains": {}}, True]}, [], ["$: unchecked contains"]),
        *(
            ({"$ref": ref}, 1, ["$: unchecked $ref"])
            for ref in ("#", "#/absent", "#anchor", "other.json#")
        ),
    ]
    assert_violations(spark, cases)


def assert_violations(spark, cases):
    cases_df = table(
        spark,
        {"rule": "string", "value": "string"},
        [map(json.dumps, case[:2]) for case in cases],
    )
    actual = collect_rows(
        cases_df.select(schema_violations(F.parse_json("value"), F.parse_json("rule")))
    )
    assert [violations for (violations,) in actual] == [
        expected for *_, expected in cases
    ]
