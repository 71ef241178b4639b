"""Ranges combined from daily summaries against exact figures."""

from __future__ import annotations

import bisect
import datetime as dt
import random
from decimal import Decimal

from cardrisk.operators.sketches import combined_ranges, covering, daily_sketches, read_store, store_days
from cardrisk.schemas import DECIMAL
from cardrisk.session import fresh_path

SCHEMA = f"""trans_id long, account_id long, date long, type string, operation string, amount {DECIMAL.simpleString()},
balance {DECIMAL.simpleString()}, k_symbol string, bank string, account long"""


def _txns(spark, rows):
    return spark.createDataFrame([(i, account, date, "VYBER", None, amount, None, None, None, None)
                                  for i, account, date, amount in rows], SCHEMA)


def _check(ranges, rows):
    by_day = {}
    for _, account, date, amount in set(rows):
        by_day.setdefault(dt.datetime.strptime(str(date), "%y%m%d").date(), []).append((account, amount))
    assert {(r.day, r.length) for r in ranges} == {(day, length) for day in by_day for length in (1, 7, 30, 365)}
    for r in ranges:
        held = [t for day, txns in by_day.items() if 0 <= (r.day - day).days < r.length for t in txns]
        accounts, amounts = len({a for a, _ in held}), sorted(float(x) for _, x in held if x is not None)
        assert r.txns == len(held) and abs(r.accounts - accounts) <= max(2, 0.05 * accounts)
        for share, value in ((0.5, r.p50), (0.99, r.p99)):
            if not amounts:
                assert value is None
                continue
            low, high = bisect.bisect_left(amounts, value) + 1, bisect.bisect_right(amounts, value)
            slack = 0.01 * len(amounts) + 1
            assert value in amounts and low <= share * len(amounts) + slack and high >= share * len(amounts) - slack


def test_ranges_are_close_to_exact_and_days_can_be_replaced(spark):
    rng = random.Random(4)
    days = [970101, 970102, 970107, 970108, 970131, 970301, 971231, 980101]
    rows = [(i, rng.randrange(6000), rng.choice(days), Decimal(rng.randrange(1, 900000)) / 100) for i in range(20000)]
    rows += [(20001, 5, 990601, None), rows[0]]
    path = fresh_path(spark, "sketches")
    store_days(daily_sketches(_txns(spark, [*rows, (20002, 1, 990231, Decimal(1))])), path)
    _check(combined_ranges(read_store(spark, path)).collect(), rows)
    changed = [(30000 + i, i, 970107, Decimal(i)) for i in range(1, 400)] + [(31000, 7, 990602, Decimal(3))]
    store_days(daily_sketches(_txns(spark, changed)), path)
    _check(combined_ranges(read_store(spark, path)).collect(), [r for r in rows if r[2] != 970107] + changed)


def test_ranges_are_covered_without_gaps():
    for length in (7, 30, 365):
        parts = covering(length, [n for n in (1, 7, 30) if n < length])
        assert sorted(offset + i for size, offsets in parts.items() for offset in offsets for i in range(size)) == list(range(length))
