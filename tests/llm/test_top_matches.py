"""Top-k search against the inner products of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cardrisk.llm import top_matches


def slow_matches(queries, items, k):
    found = {}
    for query, terms in queries.items():
        scored = [(-sum(w * weights.get(t, 0) for t, w in terms.items()), i) for i, weights in items if i != query]
        found[query] = [(i, -s) for s, i in sorted(scored)[:k]]
    return found


def as_lists(rows, query, item):
    found = {}
    for row in sorted(rows, key=lambda r: (r[query], r["rank"])):
        found.setdefault(row[query], []).append((row[item], row["score"]))
        assert row["rank"] == len(found[row[query]])
    return found


@pytest.mark.parametrize("blocks", [(2048, 8192), (7, 30)])
def test_matches_equal_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(top_matches, "QUERY_ROWS", blocks[0])
    monkeypatch.setattr(top_matches, "ITEM_ROWS", blocks[1])
    rng = np.random.default_rng(3)
    vectors = [(i - 20, rng.integers(-2, 3, 12).astype(float).tolist()) for i in range(300)]
    vectors += [(1000, []), (1001, [0.0] * 12), (1002, [1e6] * 5)]
    odd = [(1003, None), (1004, [None, 1.0]), (1005, [float("inf")]), (1006, [float("nan")]), (None, [1.0])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in vectors + odd], "vec_id long, embedding array<double>, score string, rank int")
    sparse = top_matches.sparse_vectors(table, scale=3)
    found = top_matches.top_matches(sparse.where("vec_id % 9 = 0 or vec_id > 999").withColumnRenamed("vec_id", "query_id"), sparse, k=20)
    whole = [(i, {t: math.floor(3 * x) for t, x in enumerate(v)}) for i, v in vectors]
    queries = {i: w for i, w in whole if i % 9 == 0 or i > 999}
    assert as_lists(found.collect(), "query_id", "vec_id") == slow_matches(queries, whole, 20)


def test_few_repeated_and_no_rows(spark):
    items = spark.createDataFrame([(1, {5: 2}), (1, {5: 2}), (2, {5: 3, 6: None}), (3, None)], "item long, weights map<long,long>")
    queries = spark.createDataFrame([(2, {5: 1}), (9, {5: 1}), (9, {5: 4}), (7, None)], "query long, weights map<long,long>")
    found = as_lists(top_matches.top_matches(queries, items, k=5).collect(), "query_id", "item")
    assert found == {2: [(1, 2), (1, 2)], 9: [(2, 3), (1, 2), (1, 2)]}
    assert top_matches.top_matches(queries, items.limit(0)).count() == 0
    assert top_matches.top_matches(queries.limit(0), items).count() == 0
