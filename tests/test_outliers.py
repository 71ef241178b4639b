"""Running medians and outliers against lists sorted anew for each day."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal

import pytest

from cardrisk.operators import outliers
from test_sketches import _txns


def _by_hand(rows):
    found = {}
    for i, account, date, amount in set(rows):
        earlier = [x for _, a, d, x in set(rows) if a == account and d < date and x is not None]
        if amount is not None and len(earlier) >= 10:
            median = Decimal(statistics.median(earlier))
            if median > 0 and amount > 10 * median:
                found[i] = (account, amount, median, len(earlier))
    return found


@pytest.mark.parametrize("range_rows", [100_000, 60])
def test_outliers_equal_sorted_histories(spark, monkeypatch, range_rows):
    monkeypatch.setattr(outliers, "RANGE_ROWS", range_rows)
    rng = random.Random(4)
    rows = []
    for i in range(900):
        account = rng.choice([1, 1, 1, 2, 3, 4 + i % 90])
        amount = rng.choice([Decimal(5), Decimal(rng.randrange(1, 99_999)).scaleb(-4), Decimal(rng.randrange(1, 200)), None])
        rows.append((i, account, 970101 + rng.randrange(28), -amount if account == 3 and amount else amount))
    rows += [(1000 + i, 200, 970101 + i, Decimal(7)) for i in range(11)]  # all alike
    rows += [(1100, 200, 970120, Decimal(70)), (1101, 200, 970120, Decimal("70.0001")), rows[0]]
    got = {r.trans_id: (r.account_id, r.amount, r.median, r.earlier) for r in outliers.amount_outliers(_txns(spark, rows)).collect()}
    assert got == _by_hand(rows) and 1101 in got and 1100 not in got and len(got) > 20


def test_no_rows_have_no_outliers(spark):
    assert outliers.amount_outliers(_txns(spark, [(1, 1, 970101, None)])).count() == 0
