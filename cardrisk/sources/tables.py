"""Parquet tables by name below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BANK_TABLES = ("bank_txns", "accounts", "districts", "dispositions", "cards", "loans")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """The path by which a stream reads the table ``name``, be it one Parquet file or a folder of them.

    The braces make it a pattern: the file stream source takes no plain path of a single file.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_bank_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six bank tables that flattening joins."""
    return {name: read_table(spark, folder, name) for name in BANK_TABLES}
