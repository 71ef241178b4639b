"""Consecutive row numbers in partition order, without a global window or a pass through Python.

``monotonically_increasing_id`` keeps the partition index in its upper bits and the row's
position within the partition in its lower 33 bits. Counting rows per partition (one
row per partition reaches the driver) gives each partition its offset, and the number
of a row is its partition's offset plus its position. The numbered rows are
checkpointed first, so the count and the numbering see the same rows in the same order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW_BITS = 33


def number_rows(df: DataFrame, name: str = "row_no", start: int = 1) -> DataFrame:
    """``df`` with ``name``: consecutive numbers from ``start`` in partition order.

    For an ordered ``df`` (a sort, or one file read split by split) that is the row's rank.
    """
    from cardrisk.session import shared_dir

    shared_dir(df.sparkSession)
    columns = df.columns
    tagged = (df.withColumn("_row_id", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_row_id", _ROW_BITS))
              .checkpoint())
    counts = sorted((r["_part"], r["count"]) for r in tagged.groupBy("_part").count().collect())
    offsets, total = [], start
    for part, count in counts:
        offsets.append((part, total))
        total += count
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets or [(0, start)], "_part bigint, _offset bigint")
    in_part = F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (tagged.join(F.broadcast(offset_df), "_part")
            .select(*columns, (F.col("_offset") + in_part).alias(name)))
