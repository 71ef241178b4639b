"""Cards used many times in quick succession, as stolen cards are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BURST_GAP_SECONDS = 3600
MIN_USES = 3


def card_uses(messages: DataFrame) -> DataFrame:
    """``card_id, trans_id, used_at``: each transaction of a card once, at the earliest time it was published."""
    return (messages.where(F.col("card_id").isNotNull())
            .groupBy("card_id", "trans_id").agg(F.min("publish_time").alias("used_at")))


def card_bursts(uses: DataFrame, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """``card_id, started_at, ended_at, uses``: longest series of a card's uses at most ``gap_seconds`` apart.

    A transaction that was recorded more than once counts once, at its earliest time. Uses are first
    summed up per card and clock interval of one gap, whose uses always belong together, so the series
    of a card that is used all the time is as long as the calendar and not as its history.
    """
    gap = int(gap_seconds) * 1_000_000
    at = F.unix_micros("used_at")
    once = uses.groupBy("card_id", "trans_id").agg(F.min("used_at").alias("used_at"))
    intervals = once.groupBy("card_id", (at - F.pmod(at, F.lit(gap))).alias("interval")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("uses"))
    in_order = Window.partitionBy("card_id").orderBy("interval")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    return (intervals.withColumn("begins", begins.cast("int"))
            .withColumn("burst", F.sum("begins").over(in_order))
            .groupBy("card_id", "burst")
            .agg(F.timestamp_micros(F.min("first")).alias("started_at"), F.timestamp_micros(F.max("last")).alias("ended_at"),
                 F.sum("uses").alias("uses"))
            .drop("burst"))


def alerts_and_latest(bursts: DataFrame, min_uses: int = MIN_USES) -> DataFrame:
    """Bursts of ``min_uses`` or more, and the latest burst of every card, which may still grow."""
    latest = F.max("started_at").over(Window.partitionBy("card_id"))
    return (bursts.withColumn("latest", latest)
            .where((F.col("uses") >= min_uses) | (F.col("started_at") == F.col("latest"))).drop("latest"))
