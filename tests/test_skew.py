"""The partition of an account that holds a large share of all transactions is split in every account join."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from cardrisk.operators import flatten, quality, stats
from cardrisk.session import fresh_path

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
}


@contextmanager
def settings(spark, values):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up bank tables of 50 accounts; account 1 has half of all transactions, spread over 16 files."""
    n = F.col("id")
    path = fresh_path(spark, "skewed-transactions")
    spark.range(0, 40_000, numPartitions=16).select(
        n.alias("trans_id"), F.when(n % 2 == 0, 1).otherwise(n % 50 + 1).cast("bigint").alias("account_id"),
        (F.lit(970100) + n % 28 + 1).alias("date"), F.lit("VYDAJ").alias("type"),
        F.sha2(n.cast("string"), 256).alias("operation"), (n % 900 + 1).cast("decimal(18,4)").alias("amount"),
        F.lit(5).cast("decimal(18,4)").alias("balance"), F.lit("").alias("k_symbol"),
        F.lit(None).cast("string").alias("bank"), F.lit(None).cast("bigint").alias("account")).write.parquet(path)
    ids = spark.range(1, 51)
    figures = [F.lit(i).alias(f"a{i}") for i in range(2, 17)]
    return {
        "bank_txns": spark.read.parquet(path),
        "accounts": ids.select(n.alias("account_id"), F.lit(1).alias("district_id"), F.lit("MONTHLY").alias("frequency")),
        "districts": spark.range(1, 2).select(n.alias("a1"), *figures),
        "dispositions": ids.select(n.alias("disp_id"), n.alias("account_id"), F.lit("OWNER").alias("type")),
        "cards": ids.filter("id < 50").select(n.alias("card_id"), n.alias("disp_id"), F.lit("gold").alias("type"),
                                              F.lit("960101 00:00:00").alias("issued")),
        "loans": ids.filter("id = 3").select(
            n.alias("account_id"), F.lit(970101).alias("date"), F.lit(10).alias("amount"),
            F.lit(12).alias("duration"), F.lit(1).alias("payments"), F.lit("A").alias("status")),
    }


BANK = ("bank_txns", "accounts", "districts", "dispositions", "cards")
JOINS = {
    "flatten": lambda t: flatten.flatten_tables(t),
    "spend_ratio": lambda t: stats.per_account_spend_ratio(t["bank_txns"]),
    "checks": lambda t: quality.checked_bank_txns(t["bank_txns"], t["accounts"]),
    "orphans": lambda t: quality.orphan_transactions(*[t[n] for n in BANK]),
    "fanout": lambda t: quality.flatten_fanout_counts(*[t[n] for n in BANK], t["loans"]),
    "scalers": lambda t: stats.feature_scalers(*[t[n] for n in BANK]),
}


@pytest.mark.parametrize("name", sorted(JOINS))
def test_hot_account_is_split(spark, tables, name):
    with settings(spark, SETTINGS):
        df = JOINS[name](tables)
        assert df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
