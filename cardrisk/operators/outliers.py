"""Payments far above what their account had usually spent until then.

The usual amount is the exact median of all earlier spending. No task holds a whole account: amounts
are put into ranges of bounded size, counts per range and day tell in which range each day's median
lies and how far up, and only that range is searched.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.operators.stats import spending_rows
from cardrisk.session import stored

# About how many different (account, amount, day) one range holds, and so the most that a task searches at once.
RANGE_ROWS = 100_000
MIN_HISTORY = 10
OUTLIER_FACTOR = 10


def earlier_ranks(days, amounts, counts, ask_days, ask_ranks) -> list[int]:
    """For each question the amount that stands at its rank, from 1, among those dated before its day.

    ``counts`` says how often each amount occurs on its day. A tree of partial counts over the
    different amounts takes in one day after the other.
    """
    values, places = np.unique(amounts, return_inverse=True)
    size = len(values)
    tree = [0] * (size + 1)
    by_day = np.argsort(days, kind="stable")
    arrivals = list(zip(np.asarray(days)[by_day].tolist(), (places[by_day] + 1).tolist(), np.asarray(counts)[by_day].tolist()))
    found, taken = [0] * len(ask_days), 0
    for i in np.argsort(ask_days, kind="stable").tolist():
        while taken < len(arrivals) and arrivals[taken][0] < ask_days[i]:
            _, place, count = arrivals[taken]
            while place <= size:
                tree[place] += count
                place += place & -place
            taken += 1
        place, rest = 0, int(ask_ranks[i])
        for bit in reversed(range(size.bit_length())):
            step = place + (1 << bit)
            if step <= size and tree[step] < rest:
                place, rest = step, rest - tree[step]
        found[i] = int(values[place])
    return found


def running_medians(spending: DataFrame, min_history: int = MIN_HISTORY) -> DataFrame:
    """Per account and day with spending: ``median`` and number (``earlier``) of all amounts of earlier days.

    Days with fewer than ``min_history`` (at least 1) earlier amounts are left out. Rows without an account
    have no history. Equal amounts of a day are counted, not kept, and those of one account share a range,
    so a range outgrows :data:`RANGE_ROWS` by at most the days of the calendar.
    """
    amounts = stored(spending.where(F.col("account_id").isNotNull())
                     .groupBy("account_id", (F.col("amount") * 10_000).cast("long").alias("units"), F.unix_date("day").alias("day"))
                     .agg(F.count(F.lit(1)).alias("n")), "account-amounts")
    ranges = amounts.count() // RANGE_ROWS + 1
    placed = stored(amounts.repartitionByRange(ranges, "account_id", "units").withColumn("part", F.spark_partition_id()),
                    "amount-ranges")

    cells = placed.groupBy("account_id", "part", "day").agg(F.sum("n").alias("n"))
    extent = placed.groupBy("account_id").agg(F.min("part").alias("first"), F.max("part").alias("last"))
    grid = (placed.select("account_id", "day").distinct().join(extent, "account_id")
            .select("account_id", "day", F.explode(F.sequence("first", "last")).alias("part"))
            .join(cells, ["account_id", "part", "day"], "left"))
    before = Window.partitionBy("account_id", "part").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    lower = Window.partitionBy("account_id", "day").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("account_id", "day")
    middle = F.array_distinct(F.array(F.expr("(earlier + 1) div 2"), F.expr("earlier div 2 + 1")))
    asked = (grid.withColumn("held", F.coalesce(F.sum("n").over(before), F.lit(0)))
             .withColumn("below", F.coalesce(F.sum("held").over(lower), F.lit(0)))
             .withColumn("earlier", F.sum("held").over(whole))
             .where(F.col("earlier") >= max(min_history, 1))
             .select("account_id", "part", "day", "earlier", "held", F.explode(middle).alias("rank"), "below")
             .where((F.col("rank") > F.col("below")) & (F.col("rank") <= F.col("below") + F.col("held")))
             .groupBy("account_id", "part")
             .agg(F.collect_list(F.struct("day", (F.col("rank") - F.col("below")).alias("rank"), "earlier")).alias("asked")))

    @F.pandas_udf("array<long>")
    def search(days: pd.Series, units: pd.Series, counts: pd.Series, ask_days: pd.Series, ask_ranks: pd.Series) -> pd.Series:
        return pd.Series([earlier_ranks(*row) for row in zip(days, units, counts, ask_days, ask_ranks)], dtype=object)

    held = placed.groupBy("account_id", "part").agg(F.collect_list(F.struct("day", "units", "n")).alias("held"))
    answers = (held.join(asked, ["account_id", "part"])
               .withColumn("found", search("held.day", "held.units", "held.n", "asked.day", "asked.rank"))
               .select("account_id", F.explode(F.arrays_zip("asked", "found")).alias("answer")))
    amount = F.col("answer.found").cast("decimal(19,0)")
    return answers.groupBy("account_id", F.date_from_unix_date("answer.asked.day").alias("day")).agg(
        ((F.min(amount) + F.max(amount)) * F.lit(Decimal("0.00005"))).cast("decimal(20,5)").alias("median"),
        F.first("answer.asked.earlier").alias("earlier"))


def amount_outliers(bank_txns: DataFrame, factor: int = OUTLIER_FACTOR, min_history: int = MIN_HISTORY) -> DataFrame:
    """Spending of more than ``factor`` times the median of its account's earlier days.

    Returns ``trans_id, account_id, day, amount, median, earlier``. Later transactions never change a row.
    Accounts whose median is zero or less have no outliers.
    """
    spending = stored(spending_rows(bank_txns).select("trans_id", "account_id", "day", "amount"), "spending")
    usual = running_medians(spending, min_history).where(F.col("median") > 0)
    return (spending.join(usual, ["account_id", "day"])
            .where(F.col("amount") > F.col("median") * F.lit(Decimal(factor)))
            .select("trans_id", "account_id", "day", "amount", "median", "earlier"))
