"""Embedding links against the cosine of all pairs."""

from __future__ import annotations

import numpy as np

from cardrisk.llm import embedding_dedup, tiles


def slow_groups(rows, least):
    ids = [i for i, _, _ in rows]
    links, group = {i: 0 for i in ids}, {i: i for i in ids}
    pairs = []
    for n, (i, v, a) in enumerate(rows):
        for j, w, b in rows[:n]:
            if a is None or a != b or not v or not w or len(v) != len(w) or None in v or None in w:
                continue
            x, y = np.array(v, float), np.array(w, float)
            if np.isfinite(x).all() and np.isfinite(y).all() and x.any() and y.any() and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                pairs.append((i, j))
    for i, j in pairs:
        links[i] += 1
        links[j] += 1
    for _ in rows:
        for i, j in pairs:
            group[i] = group[j] = min(group[i], group[j])
    return {i: (links[i], group[i], group[i] == i) for i in ids}


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "tiled", lambda *a, details: tiles.tiled(*a, details=details, tile_rows=16))
    rng = np.random.default_rng(1)
    rows = []
    for group in range(60):
        middle = rng.normal(size=48)
        for _ in range(rng.choice([1, 3, 40], p=[0.6, 0.3, 0.1])):
            vector = middle + rng.normal(size=48) * rng.choice([0, 0.05, 0.12, 0.2])
            rows.append((len(rows) + 5, vector.astype(np.float32).tolist(), group % 2))
    rows += [(1000, None, 1), (1001, [], 1), (1002, [0.0] * 48, 1), (1003, [None, *rows[0][1][1:]], 0), (1004, rows[0][1], None),
             (1005, [float("nan"), *rows[0][1][1:]], 0), (1006, [1.0], 1), (1007, [2.0], 1), (1008, [-1.0], 1), (1, rows[0][1], 0)]
    table = spark.createDataFrame([*rows, rows[0]], "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.embedding_groups(table).collect()}
    assert found == slow_groups(rows, 0.98)
    assert embedding_dedup.embedding_groups(table.limit(0)).count() == 0
