"""Label delays, group differences, retraining and log reconciliation on small made-up or given tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from cardrisk.operators import evaluation, significance
from cardrisk.plans import records, streams

T0 = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def test_label_delay_counts_the_first_decided_report(spark):
    hours = dt.timedelta(hours=1)
    messages = spark.createDataFrame([(1, t, T0) for t in (1, 2, 3, 4)] + [(2, 9, T0)],
                                     "release_id bigint, trans_id bigint, publish_time timestamp")
    # Made-up reports: undecided first, exactly seven days late, before the message, and none for 4 and 9.
    reports = spark.createDataFrame([
        (1, T0 + hours, None), (1, T0 + 200 * hours, True), (1, T0 + 300 * hours, False),
        (2, T0 + 168 * hours, False), (3, T0 - 5 * hours, True)],
        "trans_id bigint, reported_at timestamp, is_fraud boolean")
    got = {r.release_id: r for r in evaluation.label_delay(messages, reports, ["release_id"]).collect()}
    assert (got[1].messages, got[1].labelled, got[1].p50_hours) == (4, 3, 168.0)
    assert (got[1].unlabelled_7d, got[1].unlabelled_30d) == (0.5, 0.25)
    assert (got[2].labelled, got[2].p50_hours, got[2].p95_hours, got[2].unlabelled_7d) == (0, None, None, 1.0)


def _by_hand(rows, metric):
    def terms(p, y):
        flag = float(p >= 0.5)
        return {"precision": (flag * y, flag), "recall": (flag * y, y), "brier": ((p - y) ** 2, 1.0)}[metric]

    values, variances = [], []
    for group in "AB":
        per = defaultdict(lambda: [0.0, 0.0])
        for g, account, p, y in rows:
            if g == group:
                s, n = terms(p, y)
                per[account][0] += s
                per[account][1] += n
        total = sum(n for _, n in per.values())
        m = sum(s for s, _ in per.values()) / total
        values.append(m)
        variances.append(len(per) / (len(per) - 1) * sum((s - m * n) ** 2 for s, n in per.values()) / total ** 2)
    return values[0] - values[1], math.sqrt(sum(variances))


def test_group_difference_uses_accounts_as_units(spark):
    rows = [("A" if i % 3 else "B", i % 7 or None, (i * 37 % 100) / 100, int(i * i % 5 == 1)) for i in range(120)]
    df = spark.createDataFrame([(g, a, p, bool(y)) for g, a, p, y in rows],
                               "group_name string, account_id bigint, is_fraud_prediction double, label boolean")
    got = {r.metric: r for r in significance.group_difference(df).collect()}
    for metric in ("precision", "recall", "brier"):
        difference, error = _by_hand(rows, metric)
        assert math.isclose(got[metric].difference, difference, abs_tol=1e-12)
        assert math.isclose(got[metric].std_error, error, rel_tol=1e-9)
        assert got[metric].significant == (abs(difference) > 1.96 * error)
    only_a = {r.metric: r for r in significance.group_difference(df.filter("group_name = 'A'")).collect()}
    assert only_a["brier"].value_a is not None and only_a["brier"].accounts_b == 0
    assert only_a["brier"].difference is None and only_a["brier"].significant is None


def test_second_reconciliation_finds_every_record(spark, small):
    from cardrisk.session import fresh_path

    log = fresh_path(spark, "log")
    first = records.reconcile_message_log(spark, small, log).collect()
    assert sum(r.records for r in first) == records.records(spark, small).count()
    assert any(r.records > r.matched for r in first) and any(r.matched for r in first)
    again = {r.trans_id: r for r in records.reconcile_message_log(spark, small, log).collect()}
    assert all(r.records == r.matched for r in again.values())
    assert {r.trans_id for r in first} == set(again)


@pytest.mark.parametrize("job", [streams.retrain_and_promote])
def test_only_a_winning_model_is_released(spark, medium, job, monkeypatch):
    tables = []
    made = streams._registry
    monkeypatch.setattr(streams, "_registry", lambda *a: tables.append(made(*a)) or tables[-1])
    rows = job(spark, medium).collect()
    new = [r for r in rows if r.candidate]
    assert len(new) == 1 and new[0].release_id == max(r.release_id for r in rows)
    best = max((r.auc for r in rows if not r.candidate and r.auc is not None), default=None)
    assert new[0].promoted == (new[0].auc is not None and (best is None or new[0].auc > best))
    spark.catalog.refreshTable(tables[0])
    assert spark.table(tables[0]).count() == len(rows) - (not new[0].promoted)
    assert not any(r.promoted for r in rows if not r.candidate)
