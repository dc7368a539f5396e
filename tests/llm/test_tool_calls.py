"""Tests for tool call validation, linking and serialisation. All chat turns, tools and results are synthetic."""

import json
import random

from pyspark.sql import functions as F

from snapsync.llm import tool_calls
from snapsync.llm.json_schema import schema_depth, find_violations
from snapsync.llm.tool_calls import link_tool_calls, serialise_conversations
from snapsync.session import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted

LOG_SCHEMA = """conv_id bigint, turn bigint, role string, text string,
    tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"""
WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": ["string", "null"]},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "stops": {
            "type": "array",
            "items": {"properties": {"unit": {"enum": ["C", 1]}}, "required": ["unit"]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}


def say(conv_id, turn, text, role="user"):
    return conv_id, turn, role, text, None, None


def call(conv_id, turn, *calls, text=None):
    return conv_id, turn, "assistant", text, list(calls), None


def make_tool_result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def make_dependent_call(call_id, *dependency_ids):
    return (
        call_id,
        "any",
        json.dumps({"inputs": [f"${{{dep_id}}}" for dep_id in dependency_ids]}),
    )


def link(spark, log):
    tools_df = create_local_df(
        spark,
        [("weather", json.dumps(WEATHER_TOOL_SCHEMA)), ("any", None)],
        "name string, parameters string",
    )
    return link_tool_calls(
        with_conflicting_columns(create_local_df(spark, log, LOG_SCHEMA).coalesce(2)),
        tools_df,
    )


def test_validates_arguments_at_every_nesting_level(spark):
    cases = {
        '{"city": null, "days": 2.0, "stops": [{"unit": "C"}, {"unit": 1, "more": 0}, 5]}': [],
        "{}": ["missing:$.city"],
        "[]": ["wrong_type:$"],
        '{"city": 5, "days": "3", "a.b": 1}': [
            "not_allowed:$.a.b",
            "wrong_type:$.city",
            "wrong_type:$.days",
        ],
        '{"city": "", "days": 7.5}': ["out_of_range:$.days", "wrong_type:$.days"],
        '{"city": "", "days": true}': ["wrong_type:$.days"],
        '{"city": "", "stops": [{}, {"unit": "1"}]}': [
            "missing:$.stops[0].unit",
            "not_in_enum:$.stops[1].unit",
        ],
    }
    schema = F.lit(json.dumps(WEATHER_TOOL_SCHEMA))
    violations = find_violations(
        F.parse_json("value"), F.parse_json(schema), schema_depth(schema)
    )
    assert (
        dict(
            create_local_df(spark, zip(cases), "value string")
            .select("value", violations)
            .collect()
        )
        == cases
    )


def test_conversation_is_ordered_and_serialised_as_canonical_json(spark, assert_native):
    weather_call = (
        "w",
        "weather",
        '{ "stops": [{"unit": "C", "at": 1.50}],\n "city": "Z\\u00fcrich" }',
    )
    log = [
        say(1, 0, 'Say "hi"\n'),
        call(1, 1, make_dependent_call("s", "w"), weather_call, text="Looking."),
        make_tool_result(1, 2, "s", "sunny"),
    ]
    linked_df = link(
        spark, [say(1, 4, None, "assistant"), make_tool_result(1, 3, "w", "21"), *log]
    )
    arguments = {"city": "Zürich", "stops": [{"at": 1.5, "unit": "C"}]}
    messages = [
        {"role": "user", "content": 'Say "hi"\n'},
        {"role": "assistant", "content": "Looking."},
        {
            "role": "assistant",
            "tool_call": {"id": "w", "name": "weather", "arguments": arguments},
        },
        {"role": "tool", "tool_call_id": "w", "content": "21"},
        {
            "role": "assistant",
            "tool_call": {"id": "s", "name": "any", "arguments": {"inputs": ["${w}"]}},
        },
        {"role": "tool", "tool_call_id": "s", "content": "sunny"},
        {"role": "assistant", "content": ""},
    ]
    canonical_json = json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert collect_sorted(serialise_conversations(linked_df)) == [
        (1, 0, 7, 2, [], canonical_json)
    ]
    parts = collect_sorted(
        serialise_conversations(linked_df, messages_per_part=3), "part", "json"
    )
    assert [json.loads(text)["messages"] for _, text in parts] == [
        messages[:3],
        messages[3:6],
        messages[6:],
    ]
    assert_native(serialise_conversations(linked_df))


def test_acyclic_dependencies_are_topologically_sorted(spark):
    rng, log, dependencies = random.Random(7), [], {}
    for conv_id in range(40):
        for call_index, turn in enumerate(rng.choices(range(4), k=5)):
            dependencies[conv_id, f"c{call_index}"] = [
                f"c{dep_index}" for dep_index in range(call_index) if rng.random() < 0.4
            ]
            log += [
                call(
                    conv_id,
                    turn,
                    make_dependent_call(
                        f"c{call_index}", *dependencies[conv_id, f"c{call_index}"]
                    ),
                )
            ]
            log += [make_tool_result(conv_id, rng.randrange(4), f"c{call_index}")]
    rows = link(spark, log).collect()
    positions = {(row.conv_id, row.call_id, row.kind): row.position for row in rows}
    assert sorted(positions.values()) == sorted([*range(10)] * 40) and not any(
        row.problems for row in rows
    )
    for (conv_id, call_id), dependency_ids in dependencies.items():
        assert (
            positions[conv_id, call_id, "result"]
            == positions[conv_id, call_id, "call"] + 1
        )
        assert all(
            positions[conv_id, dep_id, "result"] < positions[conv_id, call_id, "call"]
            for dep_id in dependency_ids
        )


def test_invalid_and_edge_case_rows_are_preserved_and_flagged_in_short_and_long_conversations(
    spark, monkeypatch
):
    monkeypatch.setattr(tool_calls, "_MAX_MESSAGES_IN_TASK", 4)
    long_text = "word " * 400_000
    log = [
        *(
            call(1, 0, make_dependent_call("a", "b"), make_dependent_call("b", "a")),
            make_tool_result(1, 1, "a"),
            make_tool_result(1, 2, "b"),
        ),
        *[call(2, 0, make_dependent_call("a")), make_tool_result(2, 1, "a")] * 2,
        *(
            call(
                3,
                0,
                make_dependent_call("a", "gone"),
                ("b", "unheard", "{broken"),
                (None, "weather", None),
            ),
            make_tool_result(3, 1, "x"),
        ),
        *(
            make_tool_result(3, 2, "b"),
            make_tool_result(3, 3, "b"),
            make_tool_result(3, 4, None),
        ),
        *(say(None, None, long_text), say(None, 5, "b", None), say(None, 5, "a")),
    ]
    rows = collect_sorted(
        link(spark, log), "conv_id", "position", "call_id", "problems", "message"
    )
    assert [(row[0], *row[2:4]) for row in rows] == [
        *((None, None, []), (None, None, ["missing_role"]), (None, None, [])),
        *((1, "b", ["cyclic_dependency"]), (1, "b", []), (1, "a", []), (1, "a", [])),
        *[(2, "a", ["ambiguous_id"])] * 4,
        (3, "a", ["missing_result", "unknown_dependency"]),
        (3, "b", ["unknown_tool", "malformed_arguments"]),
        *[(3, "b", ["repeated_result"])] * 2,
        *(
            (3, None, ["missing_id", "missing:$.city"]),
            (3, "x", ["orphan_result"]),
            (3, None, ["missing_id"]),
        ),
    ]
    assert [json.loads(row[4])["content"] for row in rows[:3]] == ["a", "b", long_text]
    assert json.loads(rows[12][4])["tool_call"] == {
        "id": "b",
        "name": "unheard",
        "raw": "{broken",
    }


def test_handles_missing_tool_columns_and_empty_logs(spark):
    tools_df = create_local_df(spark, [], "name string, parameters string")
    text_only_df = create_local_df(spark, [say(1, 0, "hello")], LOG_SCHEMA).drop(
        "tool_calls", "tool_call_id"
    )
    assert collect_sorted(link_tool_calls(text_only_df, tools_df), "message") == [
        ('{"content":"hello","role":"user"}',)
    ]
    assert serialise_conversations(link(spark, [])).isEmpty()
