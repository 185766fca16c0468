"""Vector search against brute force, and tool calls made up for the test."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from matwise.llm import nearest, tool_calls


def test_top_k_equals_brute_force_with_ties():
    rng = np.random.default_rng(4)
    data, ids = np.repeat(rng.integers(-5, 6, (700, 6)), 2, axis=0).astype(float), rng.permutation(1400)
    queries, asked = data[::40], ids[::40]
    scores, found = nearest.search(queries, asked, data, ids, 20)
    for q, own, s, f in zip(queries, asked, scores, found):
        products = data @ q
        order = [i for i in np.lexsort((ids, -products)) if ids[i] != own][:20]
        assert f.tolist() == ids[order].tolist() and s.tolist() == products[order].tolist()


@pytest.mark.parametrize("size", [1, 2**20, 2**28])
def test_top_k_keeps_ties_below_zero_and_exact_scores(spark, size):
    """All scores are negative and tied in groups; the largest exceed 53 bits."""
    rows = [(i, [size, size + i % 2]) if i == 77 else (i, [-size, -size - i % 3]) for i in range(600)]
    found = nearest.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") == 77, 20).collect()
    own = dict(rows)[77]
    scores = sorted((-(own[0] * v[0] + own[1] * v[1]), i) for i, v in rows if i != 77)[:20]
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]


def test_arguments_against_schemas():
    schema = {
        "properties": {
            "id": {"type": ["integer", "null"]}, "any": {}, "unit": {"enum": ["kg", "g"]},
            "who": {"type": "object", "properties": {"name": {"type": "string"}}, "required": ["name"]}, "sizes": {"type": "array", "items": {"type": "number"}},
        }, "required": ["id"],
    }
    errors = lambda **arguments: tool_calls.argument_errors(arguments, schema)
    assert errors(id=None, any=[1], unit="kg", who={"name": "x"}, sizes=[1, 2.5]) == []
    assert errors(id="1", unit="lb", who={}, sizes=[1, "2", True], more=1) == [
        "id is no integer or null", "unexpected more", "sizes[1] is no number", "sizes[2] is no number", "unit is none of the allowed values", "missing who.name",
    ]
    assert tool_calls.canonical({"a": "\ud800é"}) == '{"a":"\\ud800é"}'


def test_few_and_missing_vectors(spark):
    rows = [(0, [1, 2]), (1, [3, 4]), (2, None), (None, [1, 1]), (3, [5]), (1, [3, 4])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert [tuple(r) for r in nearest.top_k(table, F.col("vec_id") == 0, 20).collect()] == [(0, 1, 1, 11)]
    assert nearest.top_k(table.limit(0), F.col("vec_id") == 0, 20).count() == 0


def test_calls_meet_results_in_order(spark):
    calls = [
        (1, 0, "a", "sum", '{"y": 2, "x": 1}', None), (1, 1, "b", "sum", '{"x": "1"}', "a"), (1, 2, "c", "none", "{", "b"),
        (2, 0, "d", "sum", "{}", "e"), (2, 1, "e", "sum", None, "d"), (2, 1, None, "sum", None, None), (1, 0, "a", "sum", '{"y": 2, "x": 1}', None),
    ]
    table = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([(1, "a", "3"), (1, "a", "3"), (1, "z", "lost")], "conv_id long, call_id string, content string")
    schema = {"sum": {"properties": {"x": {"type": "integer"}, "y": {"type": "integer"}}, "required": ["x", "y"]}}
    rows = {r.call_id: r for r in tool_calls.link(table, results, schema).collect()}
    assert {k: r.depth for k, r in rows.items()} == {"a": 0, "b": 1, "c": 2, "d": None, "e": None, "z": None}
    assert rows["a"].exchange == '{"arguments":{"x":1,"y":2},"id":"a","name":"sum","result":"3"}' and rows["a"].errors == []
    assert rows["b"].errors == ["missing y", "x is no integer"] and rows["c"].errors == ["arguments are no JSON"]
    assert not rows["b"].answered and json.loads(rows["b"].exchange)["result"] is None
    assert rows["z"].errors == ["result without its call"] and json.loads(rows["z"].exchange)["result"] == "lost"


def test_ids_count_within_their_conversation_and_differing_rows_stay(spark):
    calls = [(c, 0, "call_1", "f", f'{{"x": {c}}}', None) for c in (1, 2)] + [(None, 0, "call_1", "f", "{}", None), (2, 1, "call_2", "f", "{}", "call_1")]
    calls += [(3, 0, "call_1", "f", "{}", None), (3, 5, "call_1", "f", "{}", "call_2"), (3, 6, "call_2", "f", "{}", None), (3, 7, "call_3", "f", "{}", "call_1")]
    table = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, after string")
    told = [(1, "call_1", "one"), (2, "call_1", "two"), (None, "call_1", "none"), (3, "call_1", "three"), (2, "call_2", "x"), (2, "call_2", "y"), (1, None, "p"), (1, None, "q")]
    results = spark.createDataFrame(told, "conv_id long, call_id string, content string")
    rows = [(r.conv_id, r.call_id, r.turn, r.depth, r.answered, r.conflict, json.loads(r.exchange)["result"]) for r in tool_calls.link(table, results, {}).collect()]
    assert sorted(rows, key=str) == sorted([
        (1, "call_1", 0, 0, True, False, "one"), (2, "call_1", 0, 0, True, False, "two"), (None, "call_1", 0, 0, True, False, "none"),
        (2, "call_2", 1, 1, True, True, None), (2, "call_2", None, None, True, True, "x"), (2, "call_2", None, None, True, True, "y"),
        (3, "call_1", 0, None, True, True, None), (3, "call_1", 5, None, True, True, None), (3, "call_1", None, None, True, True, "three"),
        (3, "call_2", 6, 0, False, False, None), (3, "call_3", 7, None, False, False, None),
        (1, None, None, None, True, False, "p"), (1, None, None, None, True, False, "q"),
    ], key=str)
