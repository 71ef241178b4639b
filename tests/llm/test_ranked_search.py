"""Ranked search against scoring every text for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from cardrisk.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def slow_ranking(queries, docs, k):
    counted = [(i, Counter(terms_of(t))) for i, t in docs if i is not None]
    counted = [(i, c) for i, c in counted if c]
    n, words = len(counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    rows = []
    for query, text in queries:
        scored = []
        for i, c in counted:
            m = 25 + 75 * sum(c.values()) * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms_of(text) if t in c)
            if score > 0:
                scored.append((-score, i))
        rows += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("sizes", [(256, 65536, 4_000_000, 32), (4, 64, 900, 3)])
def test_ranking_equals_scoring_all_texts(spark, monkeypatch, sizes):
    for name, size in zip(("BLOCK", "SHARD_TEXTS", "SHARD_WORDS", "STEP_BLOCKS"), sizes):
        monkeypatch.setattr(ranked_search, name, size)
    monkeypatch.setattr(ranked_search, "PASS_TERMS", 300)
    rng = random.Random(4)
    word = lambda: f"{rng.choice(['Ab', 'é', 'c9', 'İ'])}{int(rng.paretovariate(0.5)) % 300}"
    text = lambda n: "".join(word() + rng.choice([" ", "-", "\n", "_", "'"]) for _ in range(n))
    docs = [(i, text(rng.choice([0, 1, 5, 40, 200]))) for i in range(700)]
    docs += [(1000, None), (1001, "common " * 40 + docs[9][1]), (1002, "a " * 3000), (1003, docs[9][1]), (1003, docs[9][1]), (None, docs[9][1]), (1004, " .-")]
    queries = [(i, text(rng.choice([1, 4, 30]))) for i in range(40)]
    queries += [(90, "unknownword"), (91, None), (92, ""), (93, "a A a"), (94, docs[9][1])]
    found = ranked_search.ranked_texts(
        spark.createDataFrame([(*q, 1) for q in [*queries, queries[0]]], "query_id long, text string, rank int"),
        spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, term string").repartition(3, "doc_id"), k=10)
    assert sorted(map(tuple, found.collect())) == slow_ranking(queries, docs, 10)


def test_empty_tables(spark):
    rows = spark.createDataFrame([(1, "some words")], "query_id long, text string")
    docs = rows.withColumnRenamed("query_id", "doc_id")
    assert [r.score > 0 for r in ranked_search.ranked_texts(rows, docs).collect()] == [True]
    assert ranked_search.ranked_texts(rows, docs.limit(0)).collect() == []
    assert ranked_search.ranked_texts(rows.limit(0), docs).collect() == []
