"""Reshaping: records to key-value rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_records(df: DataFrame, id_column: str = "trans_id", key_column: str = "key",
                    value_column: str = "value") -> DataFrame:
    """One ``(id, key, value)`` row per non-id column of every row, nulls included.

    Values become text, the one type every column shares: integers in decimal digits,
    decimals in plain form with their full scale, text unchanged. Repeated rows give
    repeated output. A row with only an id gives no rows.
    """
    others = [c for c in df.columns if c != id_column]
    if not others:
        return df.select(id_column, F.lit(None).cast("string").alias(key_column),
                         F.lit(None).cast("string").alias(value_column)).filter(F.lit(False))
    as_text = df.select(id_column, *[F.col(c).cast("string").alias(c) for c in others])
    return as_text.unpivot([id_column], others, key_column, value_column)
