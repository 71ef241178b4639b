"""Periods of steady spending against every possible division."""

from __future__ import annotations

import itertools
import math
import random
from decimal import Decimal

import numpy as np

from cardrisk.operators.changepoints import best_cuts, spend_changepoints
from test_sketches import _txns


def slow_cuts(x):
    n, mean = len(x), sum(x) / len(x)
    charge = 2 * sum((v - mean) ** 2 for v in x) / n * math.log(n)
    found = []
    for count in range(n // 5 + 1):
        for cuts in itertools.combinations(range(1, n), count):
            parts = [x[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            if not cuts or min(map(len, parts)) >= 5:
                found.append((sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) + charge * count, cuts))
    least = min(cost for cost, _ in found)
    return min((len(cuts), cuts) for cost, cuts in found if cost <= least + 1e-9)[1]


def test_cuts_equal_the_best_of_all_divisions():
    rng = random.Random(6)
    for _ in range(120):
        n = rng.randrange(1, 18)
        level = [rng.choice([0, 0, 3, 6]) for _ in range(4)]
        x = [level[i * 4 // n] + rng.choice([0, rng.random()]) for i in range(n)]
        assert best_cuts(np.array(x, float)) == slow_cuts(x), x


def test_a_lasting_change_is_found_whatever_the_currency(spark):
    rows = [(100 * a + i, a, 970101 + i, Decimal((20 + i % 3) * (1 if i < 14 else 40) * a)) for a in (1, 7) for i in range(28)]
    rows += [(900, 3, 970105, Decimal(8)), (901, 4, 970105, None)]
    got = {(r.account_id, r.period): r for r in spend_changepoints(_txns(spark, rows)).collect()}
    assert set(got) == {(1, 1), (1, 2), (7, 1), (7, 2), (3, 1)}
    for a in (1, 7):
        assert (got[a, 1].last_day.day, got[a, 2].first_day.day, got[a, 2].days) == (14, 15, 14)
        assert math.isclose(got[a, 2].typical_spend, a * got[1, 2].typical_spend, rel_tol=1e-9)
    assert got[3, 1].days == 1 and math.isclose(got[3, 1].typical_spend, 8)
