"""How busy an account was in the days before each of its transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.dates import compact_date
from cardrisk.operators.stats import fit_transactions
from cardrisk.session import shared_dir, stored

VELOCITY_DAYS = (1, 7, 30)


def account_velocity(bank_txns: DataFrame, days: Sequence[int] = VELOCITY_DAYS) -> DataFrame:
    """Per transaction, count and amount of its account's transactions on the preceding days.

    ``txns_nd`` and ``amount_nd`` cover the n days before the transaction's own day, 0
    when there are none and null when its date does not parse. The windows run over one
    row per account and day, so a busy account has at most as many rows as the calendar
    has days, and its transactions are joined by account and day.
    """
    shared_dir(bank_txns.sparkSession)
    txns = (fit_transactions(bank_txns)
            .select("trans_id", "account_id", F.unix_date(compact_date(F.col("date"))).alias("day"), "amount")
            .checkpoint())
    daily = txns.filter(F.col("day").isNotNull()).groupBy("account_id", "day").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount"))
    features = {}
    for n in days:
        before = Window.partitionBy("account_id").orderBy("day").rangeBetween(-n, -1)
        features[f"txns_{n}d"] = F.coalesce(F.sum("_n").over(before), F.lit(0))
        features[f"amount_{n}d"] = F.coalesce(F.sum("_amount").over(before), F.lit(0)).cast("decimal(28,4)")
    per_day = stored(daily.select(F.col("account_id").alias("_account"), F.col("day").alias("_day"),
                                  *[c.alias(name) for name, c in features.items()]), "account-velocity")
    same_day = F.col("account_id").eqNullSafe(F.col("_account")) & (F.col("day") == F.col("_day"))
    return txns.join(per_day, same_day, "left").select("trans_id", "account_id", *features)
