"""When an account's level of spending changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.stats import account_daily_spend

MIN_PERIOD_ROWS = 5
EQUAL_COST = 1e-9


def best_cuts(x: np.ndarray, least: int = MIN_PERIOD_ROWS) -> tuple[int, ...]:
    """Where to cut a series so that squared distances to the periods' means, plus a charge per cut, are least.

    The charge is twice the variance times the logarithm of the length. Every period has ``least``
    values or more. Of equally good divisions the one with fewer, then earlier cuts is taken. The
    best division up to each place extends the best one up to some earlier place.
    """
    n = len(x)
    x = x - x.mean()
    charge = 2 * float(np.mean(x ** 2)) * np.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x ** 2))
    cost = np.full(n + 1, np.inf)
    cuts: list[tuple[int, ...]] = [()] * (n + 1)
    cost[0] = -charge  # the first period needs no cut
    for end in range(1, n + 1):
        starts = np.arange(0, max(end - least, 0) + 1)
        total = cost[starts] + charge + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        if end < least:
            if end < n:
                continue
            total = total[:1]  # a series too short to cut
        best = total.min()
        near = [cuts[s] + ((int(s),) if s else ()) for s in np.flatnonzero(total <= best + EQUAL_COST)]
        cuts[end] = min(near, key=lambda c: (len(c), c))
        cost[end] = best
    return cuts[n]


def spend_changepoints(bank_txns: DataFrame) -> DataFrame:
    """Periods of steady spending: ``account_id, period, first_day, last_day, days, typical_spend``.

    They divide the account's days with spending by the logarithm of the day's total. An account has at
    most one value per calendar day when it is divided, however many transactions it made.
    """
    @F.pandas_udf("array<int>")
    def period_ends(series: pd.Series) -> pd.Series:
        return pd.Series([[*best_cuts(x), len(x)] for x in series])

    daily = account_daily_spend(bank_txns).where(F.col("spend") > 0)
    series = daily.groupBy("account_id").agg(
        F.array_sort(F.collect_list(F.struct("day", F.ln(F.col("spend").cast("double")).alias("x")))).alias("series"))

    def part(end, i):
        start = F.when(i == 0, F.lit(0)).otherwise(F.get("ends", i - 1))
        return F.slice("series", start + 1, end - start)

    rows = (series.withColumn("ends", period_ends("series.x"))
            .select("account_id", F.posexplode(F.transform("ends", part)).alias("period", "part")))
    days = F.size("part")
    return rows.select(
        "account_id", (F.col("period") + 1).alias("period"), F.col("part")[0]["day"].alias("first_day"),
        F.element_at("part", -1)["day"].alias("last_day"), days.cast("long").alias("days"),
        F.exp(F.aggregate("part.x", F.lit(0.0), lambda total, x: total + x) / days).alias("typical_spend"))
