"""Compare two tables of transaction records as multisets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.schemas import RECORD_COLUMNS


# Rows that one task groups; whole records of this number take a few hundred MB.
ROWS_PER_TASK = 250_000


def paired_records(records: DataFrame, messages: DataFrame, rows: int) -> DataFrame:
    """Each distinct record with how often it occurs in ``records`` and in ``messages``.

    Records are equal when all 36 columns are, null equal to null only. The union is dealt
    by transaction and grouped there, with one shuffle and no join. ``rows``, about the
    number on both sides, sets the number of tasks, so that the memory of one stays the same.
    """
    sides = (records.select(*RECORD_COLUMNS, F.lit(1).alias("_r"), F.lit(0).alias("_m"))
             .unionByName(messages.select(*RECORD_COLUMNS, F.lit(0).alias("_r"), F.lit(1).alias("_m"))))
    tasks = max(sides.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return sides.repartition(tasks, "trans_id").groupBy(*RECORD_COLUMNS).agg(F.sum("_r").alias("_records"), F.sum("_m").alias("_messages"))


def match_counts(paired: DataFrame) -> DataFrame:
    """Per trans_id: its records, its messages and how many of them pair up."""
    return paired.groupBy("trans_id").agg(
        F.sum("_records").alias("records"), F.sum("_messages").alias("messages"),
        F.sum(F.least("_records", "_messages")).alias("matched"))


def unpaired_records(paired: DataFrame) -> DataFrame:
    """The records that no message equals, one row per missing copy."""
    return changed_records(paired).where("change = 'insert'").select(*RECORD_COLUMNS)


def changed_records(paired: DataFrame) -> DataFrame:
    """What turns the second table into the first: ``change``, 'insert' or 'delete', and the record, once per copy."""
    missing = F.col("_records") - F.col("_messages")
    return (paired.where(missing != 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs(missing).cast("int"))))
            .select(F.when(missing > 0, "insert").otherwise("delete").alias("change"), *RECORD_COLUMNS))
