import json
import random

import pytest

from pricelab.llm.chat_format import format_chats, ordered

MESSAGES = "conv_id long, turn long, role string, text string"
CALLS = "conv_id long, turn long, call_id string, tool string, arguments string, needs array<string>"
RESULTS = "conv_id long, call_id string, content string"
PARAMETERS = "tool string, name string, type string, required boolean"
TOOLS = [("find", "q", "string", True), ("find", "n", "integer", False), ("find", "x", "number", False), ("find", "o", "object", False), ("stop", "why", "string", False)]


@pytest.fixture
def formatted(spark):
    def run(messages, calls, results, tools=TOOLS):
        tables = [spark.createDataFrame(rows, ddl) for rows, ddl in ((messages, MESSAGES), (calls, CALLS), (results, RESULTS), (tools, PARAMETERS))]
        return sorted(format_chats(*tables).collect(), key=lambda r: (r.conv_id or -1, r.turn or -1, r.step, r.call_id or ""))

    return run


def test_calls_follow_what_they_need(formatted):
    # Made up for the test, as are all chats below.
    calls = [(1, 1, "c", "find", '{"q":"z"}', ["a", "b"]), (1, 1, "b", "find", '{"q":"y"}', ["a"]), (1, 1, "a", "find", '{ "q" : "x" }', []), (1, 1, "loop", "find", '{"q":"w"}', ["loop"]), (1, 1, "lost", "find", '{"q":"w"}', ["nobody"])]
    rows = formatted([(1, 0, "user", "Hi"), (1, 1, "assistant", None)], calls, [(1, c[2], f"r-{c[2]}") for c in calls] + [(1, "stray", "x"), (2, "a", "other chat")])
    order = [(r.call_id, r.role, r.problem) for r in rows if r.turn == 1]
    assert order[:7] == [(None, "assistant", None), *[(c, role, None) for c in "abc" for role in ("assistant", "tool")]]
    assert [(o[0], o[2]) for o in order[7:]] == [("loop", "needs"), ("lost", "needs"), ("loop", None), ("lost", None)]


@pytest.mark.parametrize("tool, arguments, problem", [
    ("find", '{"x":1.5,"q":"a","n":3,"o":{"b":1,"a":[true,null]}}', None), ("find", '{"q":"a","x":2}', None), ("stop", "{}", None),
    ("find", '{"n":3}', "missing"), ("find", '{"q":null}', "missing"), ("find", '{"q":1}', "type"), ("find", '{"q":"a","n":1.5}', "type"),
    ("find", '{"q":"a","z":1}', "unexpected"), ("find", '{"q":"a","q":"b"}', "arguments"), ("find", "[1]", "arguments"), ("find", "{", "arguments"),
    ("find", None, "arguments"), ("gone", '{"q":"a"}', "tool"),
])
def test_arguments_are_checked_and_canonical(formatted, tool, arguments, problem):
    call, result = formatted([], [(1, 1, "a", tool, arguments, None)], [(1, "a", 'say "x"\n{"v":1}')])
    assert call.problem == problem
    message = json.loads(call.message or "null")
    if problem not in ("arguments",):
        assert message["arguments"] == json.loads(arguments)
        assert call.message == json.dumps(message, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    assert json.loads(result.message)["content"] == 'say "x"\n{"v":1}'


def test_odd_rows(formatted):
    assert formatted([], [], []) == []
    rows = formatted([(None, None, None, None), (1, 0, "user", "é\t"), (1, 0, "user", "é\t")], [(1, 1, "a", None, None, None), (None, 1, "a", "find", "{}", [])], [])
    assert [r.message for r in (rows[0], *rows[2:4])] == ['{"content":"","role":"user"}', *['{"content":"é\\t","role":"user"}'] * 2]
    assert rows[1].problem == "id" and rows[4].problem == "arguments" and len(rows) == 5


def test_calls_without_ids_are_kept(formatted):
    # Made up for the test: equal calls without an id, and one without a conversation.
    calls = [(1, 1, None, "find", '{"q":"x"}', None)] * 2 + [(None, 1, "a", "find", '{"q":"y"}', []), (1, 1, "b", "find", '{"q":"z"}', [])]
    rows = formatted([], calls, [(1, None, "r"), (None, "a", "r"), (1, "b", "r")])
    assert [(r.conv_id, r.call_id, r.role, r.problem) for r in rows] == [
        (None, "a", "assistant", "id"), (1, "b", "assistant", None), (1, "b", "tool", None), *[(1, None, "assistant", "id")] * 2]
    assert json.loads(rows[-1].message) == {"arguments": {"q": "x"}, "id": None, "name": "find", "role": "assistant", "type": "tool_call"}


def depths_by_hand(calls):
    """Longest chain of needs within the turn, or nothing for calls that wait for ever."""
    known = {(c[0], c[2]): c for c in calls}
    depths = {}

    def depth(key, above=()):
        if key in above:
            return None
        conv, turn, _, _, _, needs = known[key]
        below = [0]
        for need in needs:
            other = known.get((conv, need))
            if other is None or other[1] > turn:
                return None
            if other[1] == turn:
                below.append(depth((conv, need), (*above, key)))
        return None if None in below else max(below) + 1

    for key in known:
        depths[key] = depth(key)
    return {key: d for key, d in depths.items() if d}


def test_random_chats_equal_a_plain_version(spark):
    # Made up for the test: calls that need others of any turn, unknown ones and themselves.
    draw = random.Random(4)
    calls = [(c, draw.randrange(4), f"c{k}", "find", "{}", [f"c{draw.randrange(max(k, 1) + draw.randrange(12) // 11)}" for _ in range(draw.randrange(3))]) for c in range(6) for k in range(25)]
    got = {(r.conv_id, r.call_id): r.depth for r in ordered(spark.createDataFrame(calls, CALLS)).collect()}
    expected = depths_by_hand(calls)
    assert got == expected and max(got.values()) > 2 and len(got) < len(calls)


def test_hundreds_of_turns_in_a_chain_take_one_step(spark):
    calls = [(1, k, f"c{k}", "find", "{}", [f"c{k - 1}"] if k else []) for k in range(600)]
    assert {r.depth for r in ordered(spark.createDataFrame(calls, CALLS)).collect()} == {1}
