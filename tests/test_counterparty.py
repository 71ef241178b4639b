"""Risk through partner accounts, against a dense solution of the same equations."""

from __future__ import annotations

import numpy as np

from cardrisk.operators.counterparty import counterparty_risk


def dense_risk(links, confirmed):
    accounts, partners = sorted(confirmed), sorted({p for _, p in links})
    held = np.zeros((len(accounts), len(partners)))
    for account, partner in links:
        held[accounts.index(account), partners.index(partner)] = 1
    degree = held.sum(axis=1)
    to_partner = held / np.maximum(degree, 1)[:, None]
    to_account = held.T / np.maximum(held.sum(axis=0), 1)[:, None]
    own = np.array([confirmed[a] for a in accounts]) * np.where(degree > 0, 0.5, 1.0)
    return dict(zip(accounts, np.linalg.solve(np.eye(len(accounts)) - 0.5 * to_partner @ to_account, own))), dict(zip(accounts, degree))


def test_risk_equals_the_dense_solution(spark):
    rng = np.random.default_rng(8)
    links = {(int(a), ("ab", int(p))) for a, p in zip(rng.integers(0, 60, 90), rng.integers(0, 50, 90))}
    links |= {(100 + i, ("cd", i + j)) for i in range(12) for j in (0, 1)}       # a chain: risk falls with each step
    links |= {(200 + i, ("ef", 1)) for i in range(40)} | {(300, ("gh", i)) for i in range(5)}
    accounts = sorted({a for a, _ in links} | {400, 401})
    confirmed = {a: a in (3, 7, 100, 205, 300, 401) for a in accounts}
    rows = [(n, a, bank if n % 2 else f" {bank.upper()}\t", p) for n, (a, (bank, p)) in enumerate(sorted(links) * 2)]
    rows += [(1000 + a, a, "ab" if a % 2 else None, None if a % 2 else 5) for a in accounts]
    txns = spark.createDataFrame(rows, "trans_id long, account_id long, bank string, account long")
    frauds = spark.createDataFrame([(1000 + a,) for a, s in confirmed.items() if s] + [(99999,)], "trans_id long")
    expected, degree = dense_risk(links, confirmed)
    found = counterparty_risk(txns, frauds).collect()
    assert sorted(r.account_id for r in found) == accounts
    for row in found:
        assert (row.confirmed, row.partners) == (confirmed[row.account_id], degree[row.account_id])
        assert abs(row.risk - expected[row.account_id]) <= 1e-4 * expected[row.account_id] + 1e-15


def test_no_shared_partner_and_no_rows(spark):
    txns = spark.createDataFrame([(1, 5, "ab", 1), (2, 6, "ab", 2), (3, 7, None, None)], "trans_id long, account_id long, bank string, account long")
    frauds = spark.createDataFrame([(1,)], "trans_id long")
    assert sorted(map(tuple, counterparty_risk(txns, frauds).collect())) == [(5, True, 1, 1.0), (6, False, 1, 0.0), (7, False, 0, 0.0)]
    assert counterparty_risk(txns.limit(0), frauds).collect() == []
