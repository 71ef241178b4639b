"""Monitoring reports against their definitions, recomputed in Python from the scored rows."""

from __future__ import annotations

import math
import os
import statistics
from collections import defaultdict

import pytest

from cardrisk.operators import monitoring
from cardrisk.plans import evaluation
from cardrisk.plans.scoring import score_messages_job
from cardrisk.schemas import FEATURE_COLUMNS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scored(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    df = score_messages_job(spark, folder)
    return folder, df, df.collect()


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_experiment_group_summary(scored):
    _, df, rows = scored
    groups = defaultdict(list)
    for r in rows:
        groups["A" if r.experiment_group_hash < 0.3 else "B"].append(r)
    got = {r.group_name: r for r in monitoring.experiment_group_summary(df).collect()}
    assert set(got) == set(groups)
    for g, rs in groups.items():
        scores = [r.is_fraud_prediction for r in rs if r.is_fraud_prediction is not None]
        assert got[g].messages == len(rs)
        assert got[g].transactions == len({r.trans_id for r in rs})
        assert got[g].blacklisted == sum(1 for r in rs if r.blacklist_is_fraud)
        assert _close(got[g].mean_score, sum(scores) / len(scores) if scores else None)


def test_blacklist_hit_summary(scored):
    _, df, rows = scored
    groups = defaultdict(list)
    for r in rows:
        if r.blacklist_is_fraud:
            kind = "card" if (r.blacklist_reason or "").startswith("card id") else "district"
            groups[(r.publish_time.date(), kind)].append(r)
    got = {(r.day, r.reason_kind): r for r in monitoring.blacklist_hit_summary(df).collect()}
    assert set(got) == set(groups)
    for key, rs in groups.items():
        assert got[key].hits == len(rs)
        assert got[key].accounts == len({r.account_id for r in rs if r.account_id is not None})
        assert got[key].cards == len({r.card_id for r in rs if r.card_id is not None})


def test_daily_feature_stats(scored):
    _, df, rows = scored
    days = defaultdict(list)
    for r in rows:
        days[r.publish_time.date()].append(r)
    got = {(r.day, r.feature): r for r in monitoring.daily_feature_stats(df).collect()}
    assert set(got) == {(d, f) for d in days for f in FEATURE_COLUMNS}
    for d, rs in days.items():
        for f in FEATURE_COLUMNS:
            xs = [float(r[f]) for r in rs if r[f] is not None]
            g = got[(d, f)]
            assert g.n == len(xs)
            assert _close(g.mean, statistics.fmean(xs) if xs else None)
            assert _close(g.std, statistics.stdev(xs) if len(xs) >= 2 else float("nan"))


def test_district_risk_profile(spark, scored):
    folder, _, rows = scored
    truth = {r.message_id: r.is_fraud for r in evaluation.fill_ground_truth(spark, folder).collect()}
    groups = defaultdict(list)
    for r in rows:
        groups[r.district_id].append(r)
    got = {r.district_id: r for r in evaluation.district_risk_profile(spark, folder).collect()}
    assert set(got) == set(groups)
    for d, rs in groups.items():
        labels = [truth[r.message_id] for r in rs]
        labelled = sum(1 for v in labels if v is not None)
        frauds = sum(1 for v in labels if v)
        g = got[d]
        assert (g.messages, g.blacklisted, g.labelled, g.frauds) == (
            len(rs), sum(1 for r in rs if r.blacklist_is_fraud), labelled, frauds)
        assert _close(g.fraud_rate, frauds / labelled if labelled else None)
        assert g.district_name in {r.a2 for r in rs}


def test_online_metrics_match_counts_and_reach_the_metric_log(spark, scored):
    import struct

    from cardrisk.plans.messages import metric_rows
    from cardrisk.session import fresh_path
    from test_evaluation import _brute_auc

    folder, _, _ = scored
    truth = {r.message_id: r.is_fraud for r in evaluation.fill_ground_truth(spark, folder).collect()}
    groups = defaultdict(list)
    for r in evaluation.score_by_experiment_group(spark, folder).collect():
        y = truth.get(r.message_id)
        if y is not None and r.is_fraud_prediction is not None:
            groups[(r.group_name, r.release_id)].append((r.is_fraud_prediction, y))

    log = fresh_path(spark, "metric-log")
    got = {(r.group_name, r.release_id, r.metric): r.metric_value
           for r in evaluation.online_evaluation_metrics(spark, folder, log_path=log).collect()}
    assert {k[:2] for k in got} == set(groups)
    for key, rows in groups.items():
        tp = sum(1 for p, y in rows if p >= 0.5 and y)
        fp = sum(1 for p, y in rows if p >= 0.5 and not y)
        fn = sum(1 for p, y in rows if p < 0.5 and y)
        tn = len(rows) - tp - fp - fn
        want = {"precision": tp / (tp + fp) if tp + fp else None, "recall": tp / (tp + fn) if tp + fn else None,
                "accuracy": (tp + tn) / len(rows), "auc": _brute_auc(rows),
                "positives": float(tp + fn), "rows": float(len(rows))}
        for metric, value in want.items():
            assert _close(got[(*key, metric)], value), (key, metric)

    published = metric_rows(spark.read.parquet(log)).collect()
    assert len(published) == len(got) and all(r._error is None for r in published)
    for r in published:
        group, release = r.test_id.split("-")[1], int(r.test_id.split("-")[2])
        value = got[(group, release, r.metric)]
        if value is None:
            assert math.isnan(r.metric_value)
        else:
            assert r.metric_value == struct.unpack("f", struct.pack("f", value))[0]


def test_each_group_is_scored_by_its_own_release(spark, scored):
    from pyspark.sql import functions as F

    from cardrisk.functions.scoring import load_release, model_score
    from cardrisk.sources.tables import read_table

    folder, _, _ = scored
    releases = read_table(spark, folder, "model_releases")
    featured = evaluation.featured_messages(spark, folder)
    want = {}
    for group, rid in (("A", 1), ("B", 2)):
        part = featured.filter((F.col("experiment_group_hash") < 0.3) == (group == "A"))
        for r in part.select("message_id", model_score(load_release(releases, rid)).alias("p")).collect():
            want[r.message_id] = (group, rid, r.p)
    got = {r.message_id: (r.group_name, r.release_id, r.is_fraud_prediction)
           for r in evaluation.score_by_experiment_group(spark, folder).collect()}
    assert got.keys() == want.keys()
    for mid, (g, rid, p) in want.items():
        assert got[mid][:2] == (g, rid) and _close(got[mid][2], p)


def test_blacklist_effectiveness(spark, scored):
    folder, _, rows = scored
    truth = {r.message_id: r.is_fraud for r in evaluation.fill_ground_truth(spark, folder).collect()}
    groups = defaultdict(list)
    for r in rows:
        reason = r.blacklist_reason or ""
        kind = "card" if reason.startswith("card id") else "district" if reason.startswith("district id") else "none"
        groups[kind].append(r)
    got = {r.reason_kind: r for r in evaluation.blacklist_effectiveness(spark, folder).collect()}
    assert set(got) == set(groups)
    for kind, rs in groups.items():
        labels = [truth[r.message_id] for r in rs]
        labelled = sum(1 for v in labels if v is not None)
        frauds = sum(1 for v in labels if v)
        scores = [r.is_fraud_prediction for r in rs if r.is_fraud_prediction is not None]
        g = got[kind]
        assert (g.messages, g.labelled, g.frauds) == (len(rs), labelled, frauds)
        assert _close(g.fraud_rate, frauds / labelled if labelled else None)
        assert _close(g.mean_score, sum(scores) / len(scores) if scores else None)
