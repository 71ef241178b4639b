"""Approximate reports within their stated error of the exact answers."""

from __future__ import annotations

import bisect
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardrisk.operators.flatten import distinct_transactions
from cardrisk.plans import bank, messages, records
from cardrisk.sources.tables import read_table


def _rank_ok(sorted_values, value, q, slack=0.01):
    """Some rank (1-based) of ``value`` lies within slack x n of q x n."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    if lo > hi:
        return False
    target = q * n
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= slack * n + 1


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_amount_quantiles(spark, folder):
    groups = defaultdict(list)
    for r in distinct_transactions(read_table(spark, folder, "bank_txns")).filter(F.col("amount").isNotNull()).collect():
        groups[r.type].append(float(r.amount))
    got = bank.approx_amount_quantiles(spark, folder).collect()
    assert {(r.type, r.q) for r in got} == {(t, q) for t in groups for q in (0.25, 0.5, 0.75, 0.99)}
    for r in got:
        values = sorted(groups[r.type])
        assert r.rows == len(values) and _rank_ok(values, r.amount, r.q), (r.type, r.q)


def test_distinct_cards_and_accounts_per_district(spark, folder):
    cards, accounts = defaultdict(set), defaultdict(set)
    for r in records.flatten_transactions(spark, folder).select("district_id", "card_id", "account_id").collect():
        if r.card_id is not None:
            cards[r.district_id].add(r.card_id)
        if r.account_id is not None:
            accounts[r.district_id].add(r.account_id)
    got = {r.district_id: r for r in records.approx_distinct_cards_by_district(spark, folder).collect()}
    assert set(got) == set(cards) | set(accounts)
    for d, r in got.items():
        assert abs(r.cards - len(cards[d])) <= 0.05 * len(cards[d])
        assert abs(r.accounts - len(accounts[d])) <= 0.05 * len(accounts[d])


def test_report_delay_quantiles(spark, folder):
    first = {}
    for r in messages.decode_transaction_messages(spark, folder).select("trans_id", "publish_time").collect():
        if r.trans_id not in first or r.publish_time < first[r.trans_id]:
            first[r.trans_id] = r.publish_time
    delays = defaultdict(list)
    seen = set()
    for r in read_table(spark, folder, "fraud_reports").collect():
        if r.report_id in seen or r.trans_id not in first:
            continue
        seen.add(r.report_id)
        delays[r.channel].append((r.reported_at - first[r.trans_id]).total_seconds() / 3600.0)
    got = {r.channel: r for r in messages.approx_report_delay_quantiles(spark, folder).collect()}
    assert set(got) == set(delays)
    for channel, values in delays.items():
        values.sort()
        r = got[channel]
        assert r.reports == len(values)
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p95, 0.95), channel
