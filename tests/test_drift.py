"""Numeric feature drift against a brute-force population stability index."""

from __future__ import annotations

import bisect
import math
import os
from collections import defaultdict

import pytest

from cardrisk.functions.features import make_features
from cardrisk.operators import monitoring
from cardrisk.plans import evaluation
from cardrisk.plans.records import records

FLOOR = 0.0001


def _psi(values, edges, expected):
    counts = [0] * (len(edges) + 1)
    for v in values:
        counts[bisect.bisect_right(edges, v)] += 1
    total = 0.0
    for i, c in enumerate(counts):
        q = max(c / len(values), FLOOR)
        p = max(expected[i], FLOOR) if i < len(expected) else FLOOR
        total += (q - p) * math.log(q / p)
    return total


def test_numeric_drift_on_made_up_days(spark):
    import datetime as dt

    edges = {"f_amount": [0.0, 1.0]}
    expected = {"f_amount": [0.25, 0.5, 0.25]}
    # Made-up days: one matching the baseline shares, one shifted to the top bin.
    day1 = [-1.0, 0.5, 0.2, 2.0]
    day2 = [3.0, 4.0, 5.0, 0.5, None]
    rows = [(dt.datetime(2025, 3, 1, 10), v) for v in day1] + [(dt.datetime(2025, 3, 2, 10), v) for v in day2]
    df = spark.createDataFrame(rows, "publish_time timestamp, f_amount double")
    got = {r.day.isoformat(): r for r in monitoring.numeric_drift(df, edges, expected).collect()}
    assert got["2025-03-01"].n == 4 and got["2025-03-01"].psi == pytest.approx(0.0, abs=1e-12)
    assert got["2025-03-02"].n == 4
    assert got["2025-03-02"].psi == pytest.approx(_psi([3.0, 4.0, 5.0, 0.5], [0.0, 1.0], [0.25, 0.5, 0.25]))
    assert got["2025-03-02"].drifted


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_numeric_feature_drift_matches_brute_force(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    baseline = make_features(records(spark, folder)).select(*monitoring.DRIFT_FEATURES).collect()
    edges = monitoring.bin_edges(make_features(records(spark, folder)))
    expected = {}
    for f, cuts in edges.items():
        vals = [float(r[f]) for r in baseline if r[f] is not None]
        counts = [0] * (len(cuts) + 1)
        for v in vals:
            counts[bisect.bisect_right(cuts, v)] += 1
        expected[f] = [c / len(vals) for c in counts]

    days = defaultdict(lambda: defaultdict(list))
    for r in evaluation.featured_messages(spark, folder).collect():
        for f in monitoring.DRIFT_FEATURES:
            if r[f] is not None:
                days[r.publish_time.date()][f].append(float(r[f]))
    got = {(r.day, r.feature): r for r in evaluation.numeric_feature_drift(spark, folder).collect()}
    assert set(got) == {(d, f) for d, fs in days.items() for f in fs}
    for d, fs in days.items():
        for f, vals in fs.items():
            assert got[(d, f)].n == len(vals)
            assert got[(d, f)].psi == pytest.approx(_psi(vals, edges[f], expected[f]), rel=1e-9, abs=1e-12)
