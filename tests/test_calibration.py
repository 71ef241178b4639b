"""Calibration against pooling a single sorted list by its definition."""

from __future__ import annotations

import random
from fractions import Fraction

from cardrisk.operators.calibration import calibrate, fit_calibration
from cardrisk.plans.evaluation import evaluate_auc_by_release, labels
from cardrisk.plans.fraud import calibrated_scores
from cardrisk.session import fresh_path


def slow_isotonic(rows):
    """By score, the greatest of all means that begin at or before it, each taken to its least end at or after it."""
    scores = sorted({p for p, _ in rows})
    tally = [(sum(q == p for q, _ in rows), sum(y for q, y in rows if q == p)) for p in scores]
    mean = lambda part: Fraction(sum(y for _, y in part), sum(n for n, _ in part))
    return {p: float(max(min(mean(tally[a:b + 1]) for b in range(i, len(scores))) for a in range(i + 1))) for i, p in enumerate(scores)}


def test_fit_equals_the_definition(spark):
    rng = random.Random(3)
    rows = [(p := rng.randrange(1, 40) / 41, rng.random() < p ** 2 + 0.2) for _ in range(400)]
    table = spark.createDataFrame([*rows, (None, True), (0.5, None)], "score double, label boolean").repartition(7)
    expected = slow_isotonic(rows)
    steps = fit_calibration(table)
    found = {r.score: r.calibrated for r in calibrate(table, steps, "score").distinct().collect()}
    assert found.pop(None) is None and set(found) >= set(expected)
    assert all(abs(found[p] - value) < 1e-12 for p, value in expected.items())
    others = spark.createDataFrame([(0.0,), (1.0,), (10.5 / 41,)], "score double")
    found = {r.score: r.calibrated for r in calibrate(others, steps, "score").collect()}
    assert abs(found[0.0] - expected[min(expected)]) < 1e-12 and abs(found[1.0] - expected[max(expected)]) < 1e-12
    assert abs(found[10.5 / 41] - expected[max(p for p in expected if p < 10.5 / 41)]) < 1e-12


def test_one_step_and_no_rows(spark):
    table = spark.createDataFrame([(0.9, False), (0.1, True), (None, None)], "score double, label boolean")
    assert {r.calibrated for r in calibrate(table, fit_calibration(table), "score").collect()} == {0.5, None}
    assert {r.calibrated for r in calibrate(table, fit_calibration(table.limit(0)), "score").collect()} == {None}


def test_every_message_is_calibrated_and_the_function_kept(spark, small):
    store = fresh_path(spark, "calibration")
    rows = calibrated_scores(spark, small, store=store).collect()
    assert len(rows) == len({r.message_id for r in rows}) > 0
    ordered = sorted((r.is_fraud_prediction, r.calibrated) for r in rows if r.is_fraud_prediction is not None)
    assert all(a[1] <= b[1] for a, b in zip(ordered, ordered[1:])) and 0 <= ordered[0][1] and ordered[-1][1] <= 1
    again = calibrate(spark.createDataFrame(rows).drop("calibrated"), spark.read.parquet(store))
    assert {tuple(r) for r in again.select("message_id", "trans_id", "is_fraud_prediction", "calibrated").collect()} == {tuple(r) for r in rows}
    judged = evaluate_auc_by_release(spark, small).where("release_id = 1").first()
    known = {r.trans_id for r in labels(spark, small).where("is_fraud is not null").collect()}
    fitted = [r.calibrated for r in rows if r.trans_id in known and r.is_fraud_prediction is not None]
    assert len(fitted) == judged.rows and abs(sum(fitted) - judged.positives) < 1e-6
