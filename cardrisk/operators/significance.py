"""Whether two treatment groups differ in model quality, with whole accounts as the sampling unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.session import shared_dir

# Half the width of a 95% confidence interval, in standard errors.
Z_95 = 1.96


def quality_terms(p: Column, y: Column, cut: float = 0.5) -> dict[str, tuple[Column, Column]]:
    """Per metric the numerator and denominator terms of a row; the metric is the ratio of their sums."""
    flagged = (p >= F.lit(cut)).cast("double")
    return {"precision": (flagged * y, flagged), "recall": (flagged * y, y), "brier": ((p - y) * (p - y), F.lit(1.0))}


def group_difference(rows: DataFrame, groups: tuple[str, str] = ("A", "B"), cut: float = 0.5) -> DataFrame:
    """One row per metric: both groups' values, their difference, its standard error and 95% interval.

    ``rows`` has ``group_name``, ``account_id``, ``is_fraud_prediction`` and ``label``.
    Rows of one account are not independent, so they are summed per account first and
    the error comes from the spread between accounts. A zero denominator gives null.
    """
    shared_dir(rows.sparkSession)
    terms = quality_terms(F.col("is_fraud_prediction"), F.col("label").cast("double"), cut)
    sums = [F.sum(c).alias(f"{kind}_{m}") for m, pair in terms.items() for kind, c in zip("sn", pair)]
    accounts = rows.groupBy("group_name", "account_id").agg(*sums).checkpoint()
    totals = {r.group_name: r for r in accounts.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("accounts"), *[F.sum(f"{k}_{m}").alias(f"{k}_{m}") for m in terms for k in "sn"]
    ).collect()}  # one row per treatment group

    def ratio(group: str, metric: str) -> float | None:
        t = totals.get(group)
        return t[f"s_{metric}"] / t[f"n_{metric}"] if t and t[f"n_{metric}"] else None

    spread = accounts.agg(*[
        F.sum(F.when(F.col("group_name") == g,
                     F.pow(F.col(f"s_{m}") - F.lit(ratio(g, m)).cast("double") * F.col(f"n_{m}"), F.lit(2.0)))
              ).alias(f"{m}_{i}") for m in terms for i, g in enumerate(groups)]).first()

    def variance(i: int, group: str, metric: str) -> float | None:
        t = totals.get(group)
        if ratio(group, metric) is None or t.accounts < 2:
            return None
        return t.accounts / (t.accounts - 1) * spread[f"{metric}_{i}"] / t[f"n_{metric}"] ** 2

    summary = []
    for m in terms:
        values = [ratio(g, m) for g in groups]
        variances = [variance(i, g, m) for i, g in enumerate(groups)]
        counts = [totals[g].accounts if g in totals else 0 for g in groups]
        summary.append((m, *values, *counts, None if None in variances else sum(variances) ** 0.5))
    out = rows.sparkSession.createDataFrame(
        summary, "metric string, value_a double, value_b double, accounts_a bigint, accounts_b bigint, std_error double")
    difference = F.col("value_a") - F.col("value_b")
    low, high = difference - Z_95 * F.col("std_error"), difference + Z_95 * F.col("std_error")
    return out.select("metric", "value_a", "value_b", "accounts_a", "accounts_b", difference.alias("difference"),
                      "std_error", low.alias("low"), high.alias("high"), ((low > 0) | (high < 0)).alias("significant"))
