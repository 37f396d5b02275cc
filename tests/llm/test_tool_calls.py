"""Tool calls of a few chats made up for the test."""

from __future__ import annotations

import json

from activitylake.llm import tool_calls

TOOLS = [
    ("search", [("query", "string", True), ("limit", "integer", False), ("boost", "number", False)]),
    ("find", [("filter", "object", False), ("filter.year", "integer", True), ("filter.by.name", "string", False), ("sort", "string", False)]),
    ("sum", [("values", "array", True), ("exact", "boolean", False), ("options", "object", False)]),
]
TOOL_SCHEMA = "name string, parameters array<struct<name:string,type:string,required:boolean>>"
TURN_SCHEMA = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string, level string"


def call(call_id: str, name: str, **arguments) -> dict:
    return {"id": call_id, "name": name, "arguments": arguments}


def run(spark, turns: list[tuple]) -> dict:
    """Rows by conversation and call id; those of an id that occurs again have their number as a third part."""
    rows = [(c, t, "any", text, calls if calls is None or isinstance(calls, str) else json.dumps(calls), answers, "x") for c, t, text, calls, answers in turns]
    got = tool_calls.linked_calls(spark.createDataFrame(rows, TURN_SCHEMA).repartition(3), spark.createDataFrame(TOOLS, TOOL_SCHEMA)).collect()
    found: dict = {}
    for r in sorted(got, key=lambda r: (r.turn is None, r.turn or 0, r.place or 0, r.result_turn or 0)):
        key = (r.conv_id, r.call_id)
        n = sum(k[:2] == key for k in found)
        found[(*key, n + 1) if n else key] = r
    assert len(found) == len(got)
    return found


def test_links_levels_and_messages(spark):
    after = lambda other: {"$result_of": other}
    turns = [
        (1, 1, "hm", [call("b", "sum", values=after("a"), exact=True), call("a", "search", query='é "x"\n', limit=3, boost=1)], None),
        (1, 2, 'found\t"1"', None, "a"), (1, 3, "later", None, "a"), (1, 4, "", None, "b"),
        (1, 5, None, [call("c", "sum", values=[3, {"z": 1, "a": [None, 2.5]}], options=after("b")), call("a", "sum", values=[])], None),
        (2, 0, "no call", None, "a"), (2, 1, None, [call("x", "sum", values=after("y")), call("y", "sum", values=after("x")), call("z", "sum", values=after("y"))], None),
        (2, 2, "ok", None, "x"), (3, 4, None, [call("late", "search", query="q")], None), (3, 1, "early", None, "late"),
    ]
    got = run(spark, turns)
    assert {k: (r.level, r.status, r.problems) for k, r in got.items()} == {
        (1, "a"): (0, "linked", []), (1, "a", 2): (0, "unanswered", []), (1, "a", 3): (None, "repeated", []), (1, "b"): (1, "linked", []), (1, "c"): (2, "unanswered", []), (2, "a"): (None, "uncalled", []),
        (2, "x"): (None, "linked", []), (2, "y"): (None, "unanswered", []), (2, "z"): (None, "unanswered", []), (3, "late"): (0, "early", []),
    }
    first = {"arguments": {"boost": 1, "limit": 3, "query": 'é "x"\n'}, "id": "a", "name": "search", "result": 'found\t"1"'}
    assert got[1, "a"].message == json.dumps(first, ensure_ascii=False, separators=(",", ":"))
    assert got[1, "c"].arguments == '{"options":{"$result_of":"b"},"values":[3,{"a":[null,2.5],"z":1}]}'
    assert all(json.loads(r.message)["id"] == i for (_, i, *_), r in got.items())


def test_ids_that_start_again_in_each_turn(spark):
    after = {"$result_of": "call_0"}
    turns = []
    for turn in (10, 20, 30):
        turns.append((1, turn, None, [call("call_0", "search", query=f"q{turn}"), call("call_1", "sum", values=after)], None))
        turns += [(1, turn + 1, f"first {turn}", None, "call_0"), (1, turn + 2, f"second {turn}", None, "call_1")]
    turns += [(1, 13, "once more", None, "call_0"), (2, 1, "a", None, "x"), (2, 2, "b", None, "x")]
    turns += [(3, 1, None, [call("y", "search", query="1"), call("y", "search", query="2")], None), (3, 2, "one", None, "y"), (3, 3, "two", None, "y")]
    turns += [(4, 1, None, [call("z", "search", query="1")], None), (4, 2, None, [call("z", "sum", values={"$result_of": "z"})], None)]
    got = run(spark, turns).values()
    linked = {(r.conv_id, r.turn, r.place): (r.level, r.status, r.result) for r in got if r.turn is not None}
    assert linked == {
        **{(1, t, p): (p, "linked", f"{w} {t}") for t in (10, 20, 30) for p, w in enumerate(["first", "second"])},
        (3, 1, 0): (0, "linked", "one"), (3, 1, 1): (0, "linked", "two"), (4, 1, 0): (0, "unanswered", None), (4, 2, 0): (1, "unanswered", None),
    }
    rest = sorted((r.conv_id, r.status, r.result) for r in got if r.turn is None)
    assert rest == [(1, "repeated", "once more"), (2, "uncalled", "a"), (2, "uncalled", "b")]


def test_long_chains_need_few_rounds(spark, monkeypatch):
    after = lambda *others: [{"$result_of": other} for other in others]
    chain = [call(f"c{i}", "sum", values=after(f"c{i - 1}") if i else []) for i in range(1000)]
    chain += [call("both", "sum", values=after("c7", "c999", "c3")), call("last", "sum", values=after("both", "c0"))]
    loop = [call("x", "sum", values=after("y")), call("y", "sum", values=after("x", "c5")), call("behind", "sum", values=after("x"))]
    rounds, store = [], tool_calls.files.materialize
    monkeypatch.setattr(tool_calls.files, "materialize", lambda spark, df, name: rounds.append(name) or store(spark, df, name))
    got = run(spark, [(1, 1, None, chain + loop, None)])
    assert {k[1]: r.level for k, r in got.items()} == {
        **{f"c{i}": i for i in range(1000)}, "both": 1000, "last": 1001, "x": None, "y": None, "behind": None
    }
    assert rounds.count("tool_call_levels") <= 14


def test_very_long_arguments_and_results(spark):
    query, answer = 'long "é"\n' * 200_000, "and longer " * 300_000
    got = run(spark, [(1, 1, None, [call("1", "search", query=query)], None), (1, 2, answer, None, "1")])[1, "1"]
    assert json.loads(got.message) == {"arguments": {"query": query}, "id": "1", "name": "search", "result": answer}


def test_fields_of_objects_are_checked(spark):
    calls = [
        call("1", "find", sort="x"), call("2", "find", filter={"by": {"name": 3, "x": 1}}), call("3", "find", filter={"year": 5, "month": 1}),
        call("4", "find", filter={"$result_of": "1"}), call("5", "find", filter=7, year=1), call("6", "find", filter={"year": 1, "by": {"name": "n"}}),
    ]
    assert {k[1]: r.problems for k, r in run(spark, [(1, 1, None, calls, None)]).items()} == {
        "1": [], "2": ["missing filter.year", "not string: filter.by.name", "unknown filter.by.x"], "3": ["unknown filter.month"],
        "4": [], "5": ["not object: filter", "unknown year"], "6": [],
    }


def test_arguments_that_name_a_field_twice(spark):
    twice = '[{"id":"1","name":"search","arguments":{"query":"a","limit":1,"query":"b"}}]'
    assert run(spark, [(1, 1, None, twice, None)])[1, "1"].problems == ["repeated query"]


def test_arguments_are_checked(spark):
    bad = [
        call("1", "search", limit="3", other=1), call("2", "search", query=5, boost="x"), call("3", "nothing", a=1), {"id": "4", "name": "sum", "arguments": [1]},
        {"id": "5", "name": "sum"}, {"name": "sum"}, call("6", "sum", values=[1], exact=None),
    ]
    got = run(spark, [(1, 1, None, bad, None), (1, 2, None, "not json", None), (1, 3, None, "[]", None), (None, 1, None, bad, None), (1, 1, None, bad, None)])
    assert len(got) == 12  # the first turn stands twice
    assert all(r.problems == got[k[:2]].problems for k, r in got.items())
    assert {k[1]: r.problems for k, r in got.items()} == {
        "1": ["missing query", "not integer: limit", "unknown other"], "2": ["not number: boost", "not string: query"], "3": ["unknown tool"],
        "4": ["arguments are no object"], "5": ["arguments are no object"], "6": ["not boolean: exact"],
    }


def test_empty_tables_and_no_python(spark):
    turns, tools = spark.createDataFrame([], TURN_SCHEMA), spark.createDataFrame([], TOOL_SCHEMA)
    linked = tool_calls.linked_calls(turns, tools)
    assert linked.count() == 0
    assert "Python" not in linked._jdf.queryExecution().toString() and "Arrow" not in linked._jdf.queryExecution().toString()
