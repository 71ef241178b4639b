"""Daily summaries of the transactions that combine into any range of days.

A day's summary holds its exact number of transactions, a HyperLogLog sketch of its accounts and
a KLL sketch of its amounts: some tens of kilobytes, however many transactions the day had.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.dates import compact_date
from cardrisk.operators.flatten import distinct_transactions
from cardrisk.session import stored

# Sizes at which six standard errors stay below 5% of the accounts and 1% of the amounts' ranks.
ACCOUNT_SKETCH_BITS = 14
AMOUNT_SKETCH_SIZE = 600
RANGE_LENGTHS = (1, 7, 30, 365)
SUMMARY_SCHEMA = "day date, txns long, accounts binary, amounts binary, stored_at timestamp"


def daily_sketches(bank_txns: DataFrame) -> DataFrame:
    """One summary per day with transactions; repeated rows count once, rows without a real date don't."""
    days = distinct_transactions(bank_txns).withColumn("day", compact_date(F.col("date"))).where(F.col("day").isNotNull())
    return days.groupBy("day").agg(
        F.count(F.lit(1)).alias("txns"), F.hll_sketch_agg("account_id", ACCOUNT_SKETCH_BITS).alias("accounts"),
        F.kll_sketch_agg_double(F.col("amount").cast("double"), AMOUNT_SKETCH_SIZE).alias("amounts"))


def store_days(sketches: DataFrame, path: str) -> None:
    """Add the summaries to the store at ``path``; they take the place of earlier ones of the same days."""
    sketches.withColumn("stored_at", F.current_timestamp()).write.mode("append").parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The latest summary of each stored day."""
    latest = F.max_by(F.struct("txns", "accounts", "amounts"), "stored_at").alias("summary")
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path).groupBy("day").agg(latest).select("day", "summary.*")


def covering(length: int, known: Sequence[int]) -> dict[int, list[int]]:
    """Fewest ranges of known lengths that make up ``length`` days: for each length, how many days earlier they end."""
    parts, covered = {}, 0
    for size in sorted(known, reverse=True):
        count = (length - covered) // size
        if count:
            parts[size] = [covered + i * size for i in range(count)]
            covered += count * size
    return parts


def combined_ranges(store: DataFrame, lengths: Sequence[int] = RANGE_LENGTHS) -> DataFrame:
    """``day, length, txns, accounts, p50, p99`` of the ``length`` days up to each stored day, from summaries only.

    Long ranges are put together from shorter ones, so a year takes 17 summaries instead of 365.
    """
    ranges = {1: stored(store, "day-summaries")}
    for length in sorted({*lengths} - {1}):
        parts = None
        for size, offsets in covering(length, list(ranges)).items():
            part = ranges[size].withColumn("day", F.explode(F.array(*[F.date_add("day", offset) for offset in offsets])))
            parts = part if parts is None else parts.unionByName(part)
        ranges[length] = stored(parts.groupBy("day").agg(
            F.sum("txns").alias("txns"), F.hll_union_agg("accounts").alias("accounts"),
            F.kll_merge_agg_double("amounts").alias("amounts")), f"summaries-of-{length}-days")
    active = ranges[1].select("day")
    result = None
    for length in lengths:
        rows = ranges[length].join(active, "day", "left_semi").withColumn("length", F.lit(length))
        result = rows if result is None else result.unionByName(rows)

    def amount_at(share: float):
        return F.when(F.kll_sketch_get_n_double("amounts") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(share)))

    return result.select("day", "length", "txns", F.hll_sketch_estimate("accounts").alias("accounts"),
                         amount_at(0.5).alias("p50"), amount_at(0.99).alias("p99"))
