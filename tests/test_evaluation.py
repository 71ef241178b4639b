"""Evaluation operators against brute-force versions on rows the tests build."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.operators import evaluation, models


def _brute_auc(rows):
    pos = [s for s, y in rows if y]
    neg = [s for s, y in rows if not y]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_matches_all_pairs(spark):
    rnd = random.Random(7)
    rows = []
    # Made-up scores: a hot group spread over many range partitions, a small tied group,
    # a group with one class only, and null scores and labels that must be ignored.
    for _ in range(3000):
        y = rnd.random() < 0.2
        rows.append(("hot", round(min(1.0, max(0.0, rnd.gauss(0.6 if y else 0.4, 0.2))), 2), y))
    rows += [("tied", s, y) for s, y in [(0.5, True), (0.5, False), (0.5, True), (0.1, False), (0.9, True)]]
    rows += [("one_class", 0.3, True), ("one_class", 0.7, True)]
    rows += [("hot", None, True), ("tied", 0.4, None)]
    df = spark.createDataFrame(rows, "g string, score double, label boolean").repartition(5)
    got = {r.g: r.auc for r in evaluation.exact_auc(df, ["g"]).collect()}
    for g in ("hot", "tied", "one_class"):
        want = _brute_auc([(s, y) for gg, s, y in rows if gg == g and s is not None and y is not None])
        assert (got[g] is None and want is None) or math.isclose(got[g], want, rel_tol=1e-12)


def test_threshold_sweep_and_calibration_match_counts(spark):
    rnd = random.Random(3)
    rows = [(rnd.random(), rnd.random() < 0.3) for _ in range(500)] + [(1.0, True), (0.0, False), (0.05, True)]
    df = spark.createDataFrame(rows, "score double, label boolean")

    sweep = {round(r.threshold, 2): r for r in evaluation.threshold_sweep(df).collect()}
    assert len(sweep) == 19
    for i in range(1, 20):
        t = round(0.05 * i, 2)
        tp = sum(1 for s, y in rows if s >= t and y)
        fp = sum(1 for s, y in rows if s >= t and not y)
        fn = sum(1 for s, y in rows if s < t and y)
        r = sweep[t]
        assert (r.tp, r.fp, r.fn, r.tn) == (tp, fp, fn, len(rows) - tp - fp - fn)
        assert r.precision == (tp / (tp + fp) if tp + fp else None)
        assert r.recall == pytest.approx(tp / (tp + fn))

    bins = {r.bin: r for r in evaluation.calibration_bins(df).collect()}
    for b in range(10):
        members = [(s, y) for s, y in rows if min(math.floor(s * 10), 9) == b]
        if not members:
            assert b not in bins
            continue
        assert bins[b].rows == len(members)
        assert bins[b].mean_prediction == pytest.approx(sum(s for s, _ in members) / len(members))
        assert bins[b].observed_rate == pytest.approx(sum(y for _, y in members) / len(members))


def test_latest_label_per_transaction(spark):
    t = dt.datetime(2025, 3, 1)
    # Made-up reports: a redelivered report, a later correction, and a tie on time.
    reports = [
        (1, 10, 100, t, True, "phone"),
        (1, 10, 100, t, True, "phone"),
        (2, 10, 100, t + dt.timedelta(days=1), False, "web"),
        (3, 20, 200, t, True, "web"),
        (4, 20, 200, t, False, "branch"),
    ]
    df = spark.createDataFrame(reports, "report_id bigint, trans_id bigint, card_id bigint, reported_at timestamp, "
                                        "is_fraud boolean, channel string")
    got = {r.trans_id: (r.report_id, r.is_fraud, r.reports) for r in evaluation.latest_labels(df).collect()}
    assert got == {10: (2, False, 2), 20: (4, False, 2)}


def _log_loss(X, y, b, w):
    z = b + X @ w
    p = 1.0 / (1.0 + np.exp(-z))
    return float(np.mean(-(y * np.log(p) + (1 - y) * np.log(1 - p))))


def test_trained_model_reaches_the_least_log_loss(spark):
    rng = np.random.default_rng(11)
    # Made-up features with a known logistic relation, plus label noise.
    X = rng.normal(size=(2000, 7)) * np.array([1, 2, 0.5, 1, 3, 1, 0.2])
    true_w = np.array([0.8, -0.3, 1.5, 0.0, 0.2, -1.0, 2.0])
    y = (rng.random(2000) < 1 / (1 + np.exp(-(-1.0 + X @ true_w)))).astype(float)
    cols = [f"f{i}" for i in range(7)]
    df = spark.createDataFrame([tuple(map(float, x)) + (bool(t),) for x, t in zip(X, y)],
                               ", ".join(f"{c} double" for c in cols) + ", label boolean")
    b, w = models.train_logistic(df, features=cols)

    # Newton's method on the same rows gives the least log loss.
    A = np.hstack([np.ones((len(X), 1)), X])
    theta = np.zeros(8)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(A @ theta)))
        grad = A.T @ (p - y)
        hess = A.T @ (A * (p * (1 - p))[:, None])
        theta -= np.linalg.solve(hess, grad)
    best = _log_loss(X, y, theta[0], theta[1:])
    assert _log_loss(X, y, b, np.array(w)) <= best + 1e-3


def test_auc_and_log_loss_match_per_row_sums(spark):
    rnd = random.Random(9)
    # Made-up scores with ties, a positive scored exactly 1 and a null label.
    rows = [("r1", round(rnd.uniform(0.01, 0.99), 2), rnd.random() < 0.4) for _ in range(400)]
    rows += [("r1", 1.0, True), ("r2", 0.2, False), ("r2", 0.7, True), ("r2", 0.7, False), ("r2", 0.5, None)]
    df = spark.createDataFrame(rows, "g string, score double, label boolean").repartition(3)
    got = {r.g: r for r in evaluation.auc_and_log_loss(df, ["g"]).collect()}
    for g in ("r1", "r2"):
        kept = [(s, y) for gg, s, y in rows if gg == g and y is not None]
        loss = sum(-math.log(s) if y else -math.log(1 - s) for s, y in kept) / len(kept)
        assert got[g].rows == len(kept) and got[g].positives == sum(1 for _, y in kept if y)
        assert got[g].log_loss == pytest.approx(loss, rel=1e-12)
        assert got[g].auc == pytest.approx(_brute_auc(kept), rel=1e-12)
