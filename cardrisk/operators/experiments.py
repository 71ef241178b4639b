"""Experiment assignment: a repeatable hash per key and a split into treatment groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.hashing import unit_interval_hash

DEFAULT_GROUPS: tuple[tuple[str, float], ...] = (("A", 0.3), ("B", 0.7))


def assign_hash(df: DataFrame, key: str = "account_id", out: str = "experiment_group_hash") -> DataFrame:
    """Add the experiment hash of ``key`` in [0, 1)."""
    return df.withColumn(out, unit_interval_hash(F.col(key)))


def group_of(h: Column, groups: Sequence[tuple[str, float]] = DEFAULT_GROUPS) -> Column:
    """The first group whose cumulative share exceeds the hash; the last group takes the rest."""
    if not groups:
        raise ValueError("at least one group is needed")
    total = 0.0
    expr = None
    for name, share in groups[:-1]:
        total += float(share)
        expr = (F.when(h < F.lit(total), F.lit(name)) if expr is None
                else expr.when(h < F.lit(total), F.lit(name)))
    last = F.lit(groups[-1][0])
    return last if expr is None else expr.otherwise(last)


def split_groups(df: DataFrame, groups: Sequence[tuple[str, float]] = DEFAULT_GROUPS,
                 hash_col: str = "experiment_group_hash", out: str = "group_name") -> DataFrame:
    return df.withColumn(out, group_of(F.col(hash_col), groups))


def experiment_accounts(bank_txns: DataFrame, key: str = "account_id",
                        groups: Sequence[tuple[str, float]] = DEFAULT_GROUPS) -> DataFrame:
    """One row per distinct key of the transactions, with hash and group."""
    keys = bank_txns.select(key).distinct()
    return split_groups(assign_hash(keys, key), groups)


def balance_check(assigned: DataFrame, groups: Sequence[tuple[str, float]] = DEFAULT_GROUPS,
                  bins: int = 10) -> DataFrame:
    """Observed shares of each group and of ten equal hash bins against their targets.

    One aggregate pass counts every group and bin; the small result is unpivoted.
    """
    h = F.col("experiment_group_hash")
    aggs = [F.count(F.lit(1)).alias("_all")]
    targets: list[tuple[str, float]] = []
    for name, share in groups:
        aggs.append(F.count(F.when(F.col("group_name") == F.lit(name), 1)).alias(name))
        targets.append((name, float(share)))
    for k in range(bins):
        label = f"bin_{k}"
        aggs.append(F.count(F.when(F.floor(h * bins) == F.lit(k), 1)).alias(label))
        targets.append((label, 1.0 / bins))
    wide = assigned.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}`, cast({t!r} as double)" for n, t in targets)
    long = wide.selectExpr("_all", f"stack({len(targets)}, {stack}) as (group_name, accounts, target)")
    share = F.col("accounts") / F.col("_all")
    return long.select("group_name", F.col("accounts").cast("bigint"), share.alias("share"), "target",
                       (share - F.col("target")).alias("deviation"))
