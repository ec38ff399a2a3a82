import json

import numpy as np
import pytest

from eventide.llm import impact, permutation, tool_calls
from eventide.llm.vectors import finite_vectors


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    data = [(i, rng.normal(size=16).tolist()) for i in range(400)] + [(400, None), (401, [float("nan")] * 16), (402, [None] * 16), (403, [0.0] * 16)]
    data += [(500 + i, data[i][1]) for i in range(5)]
    return spark.createDataFrame(data, "vec_id long, embedding array<double>"), {i: np.array(v) for i, v in data if i < 400 or i >= 500}


def best(found, query):
    return [(r["vec_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query]


def test_impact_search_is_exact(vectors):
    frame, known = vectors
    rows = finite_vectors(frame).selectExpr("vec_id", "transform(v, x -> cast(floor(x * 256) as double)) v").where("vec_id <> 403")
    found = impact.top_by_product(rows, rows.where("vec_id % 50 = 0")).collect()
    whole = {i: np.floor(v * 256) for i, v in known.items()}
    for query in range(0, 400, 50):
        expected = sorted(((i, float(v @ whole[query])) for i, v in whole.items() if i != query), key=lambda x: (-x[1], x[0]))[:5]
        assert best(found, query) == expected


def test_permutation_search_recall(vectors):
    frame, known = vectors
    rows = finite_vectors(frame).where("exists(v, x -> x <> 0)")
    found = permutation.nearest_by_cosine(rows, rows.where("vec_id % 50 = 0")).collect()
    hits = 0
    for query in range(0, 400, 50):
        q = known[query]
        near = sorted((-(v @ q) / np.sqrt((v @ v) * (q @ q)), i) for i, v in known.items() if i != query)[:5]
        hits += len({i for _, i in near} & {i for i, _ in best(found, query)})
    assert hits >= 0.9 * 40


def test_copies_of_a_vector_are_found_by_smallest_id(spark):
    rng = np.random.default_rng(6)
    copied, beside = rng.normal(size=16), rng.normal(size=16) * 0.01
    # Every third of 1200 rows is the same vector, and row 1 is close to it.
    data = {i: copied if i % 3 == 0 else rng.normal(size=16) for i in range(1200)} | {1: copied + beside}
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in data.items()], "vec_id long, v array<double>")
    found = permutation.nearest_by_cosine(rows, rows.where("vec_id IN (0, 1, 6, 900)")).collect()
    for query in (0, 1, 6, 900):
        assert [i for i, _ in best(found, query)] == [i for i in range(0, 21, 3) if i != query][:5]


def test_empty_searches(vectors):
    none = finite_vectors(vectors[0]).limit(0)
    assert impact.top_by_product(none, none).count() == 0 and permutation.nearest_by_cosine(none, none).count() == 0


def test_tool_calls_link_and_order(spark):
    # Made-up calls of one chat: c needs b, b needs a; p and q need each other.
    calls = spark.createDataFrame(
        [(1, 5, "a", "add", '{"y": 2, "x": 1}', None), (1, 3, "b", "add", '{"x": "one"}', ["a"]), (1, 1, "c", "add", "[1]", ["b", "gone"]),
         (1, 7, "p", "sub", "{}", ["q"]), (1, 8, "q", "add", None, ["p"]), (None, 1, None, "add", '{"x":1}', None)],
        "conv_id long, turn long, call_id string, name string, arguments string, after array<string>")
    results = spark.createDataFrame([(1, 6, "a", "3"), (1, 9, "a", "late"), (1, 2, "z", "?")], "conv_id long, turn long, call_id string, content string")
    tools = {"add": {"properties": {"x": {"type": "integer"}, "y": {"type": "integer"}}, "required": ["x"]}}
    got = {r["call_id"]: r for r in tool_calls.linked_calls(calls, results, tools).collect()}
    assert [got[k]["level"] for k in "abcpq"] == [0, 1, 2, None, None]
    assert (got["a"]["status"], got["a"]["n_results"], got["b"]["status"], got["z"]["status"]) == ("linked", 2, "unanswered", "orphan")
    assert got["a"]["line"] == json.dumps({"arguments": {"x": 1, "y": 2}, "id": "a", "name": "add", "result": "3"}, separators=(",", ":"))
    assert [got[k]["errors"] for k in "abcpz"] == [[], ["x is not of type integer"], ["arguments are not an object"], ["unknown tool"], None]
    assert tool_calls.linked_calls(calls.limit(0), results.limit(0), tools).count() == 0


def test_levels_of_long_chains_and_branches(spark):
    # Made-up needs: a chain of 100, a call that needs both ends of it, and a circle of three with a follower.
    needs = {f"c{i}": [f"c{i - 1}"] if i else [] for i in range(100)}
    needs |= {"both": ["c0", "c99"], "after": ["both", "c3"], "x": ["y"], "y": ["z"], "z": ["x"], "w": ["x", "c1"], "self": ["self"]}
    calls = spark.createDataFrame([(7, k, v) for k, v in needs.items()], "conv_id long, call_id string, after array<string>")
    got = {r["call_id"]: r["level"] for r in tool_calls.call_levels(calls).collect()}
    assert got == {f"c{i}": i for i in range(100)} | {"both": 100, "after": 101}
