"""Synthetic fraud rows: neighbours against all distances, rows on the line between two frauds."""

from __future__ import annotations

import numpy as np
import pytest

from cardrisk.operators import neighbours
from cardrisk.plans.evaluation import training_rows
from cardrisk.plans.fraud import oversample_minority_frauds
from cardrisk.schemas import FEATURE_COLUMNS
from cardrisk.session import fresh_path


@pytest.mark.parametrize("cell_rows", [2048, 40])
def test_neighbours_equal_all_distances(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(neighbours, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(6)
    spread = rng.normal(size=(900, 3)) * rng.choice([0.01, 1, 30], (900, 1)) + rng.choice([0, 5, 1e5], (900, 1))
    points = np.concatenate([spread, np.tile(spread[:1], (300, 1)), [[1e7, 0, 0]], rng.integers(0, 3, (100, 3))])
    table = spark.createDataFrame([(i, p) for i, p in enumerate(points.tolist())], "row_id long, features array<double>")
    found = {}
    for row in neighbours.nearest_neighbours(table, k=4).collect():
        found.setdefault(row.row_id, {})[row.rank] = (row.neighbour, row.distance)
    apart = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    np.fill_diagonal(apart, np.inf)
    assert len(found) == len(points)
    for i, ranks in found.items():
        assert sorted(ranks) == [1, 2, 3, 4] and len({n for n, _ in ranks.values()}) == 4
        assert np.allclose([ranks[r][1] for r in (1, 2, 3, 4)], np.sort(apart[i])[:4], rtol=1e-12, atol=0)
        assert all(np.isclose(apart[i, n], d, rtol=1e-12, atol=0) for n, d in ranks.values())


def test_few_rows_have_fewer_neighbours(spark):
    table = spark.createDataFrame([(1, [0.0]), (2, [3.0]), (3, [3.0])], "row_id long, features array<double>")
    found = sorted((r.row_id, r.rank, r.distance) for r in neighbours.nearest_neighbours(table).collect())
    assert found == [(1, 1, 3.0), (1, 2, 3.0), (2, 1, 0.0), (2, 2, 3.0), (3, 1, 0.0), (3, 2, 3.0)]
    assert neighbours.nearest_neighbours(table.limit(1)).count() == neighbours.nearest_neighbours(table.limit(0)).count() == 0


def test_synthetic_frauds_lie_between_their_neighbours(spark, medium):
    report = fresh_path(spark, "gain")
    rows = oversample_minority_frauds(spark, medium, report_path=report).collect()
    frauds = {(r.trans_id, r.card_id): np.array([float(r[f]) for f in FEATURE_COLUMNS]) for r in training_rows(spark, medium).where("label").collect()}
    assert len(rows) == 5 * len(frauds) > 0
    for row in rows:
        own, other = frauds[row.trans_id, row.card_id], frauds[row.neighbour_trans_id, row.neighbour_card_id]
        assert np.isclose(np.linalg.norm(own - other), row.distance) and 0 <= row.gap < 1
        assert np.allclose([row[f] for f in FEATURE_COLUMNS], own + row.gap * (other - own))
    assert len({r.gap for r in rows}) > len(rows) / 2
    gain = {r.oversampled: r for r in spark.read.parquet(report).collect()}
    assert set(gain) == {True, False} and all(0.5 < r.auc <= 1 for r in gain.values())
