"""Join helpers that broadcast only a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sides within both bounds are broadcast; larger ones take a shuffle join, which
# AQE may still turn into a broadcast once it has measured the side.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 << 20


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when it is within ``max_rows`` and ``max_bytes`` (as JSON text), else ``df`` unchanged.

    Measuring stops early: at most ``max_rows + 1`` rows are read.
    """
    if df.isStreaming:
        return df
    row_bytes = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    size = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes).alias("bytes")).first()
    return F.broadcast(df) if size.rows <= max_rows and (size.bytes or 0) <= max_bytes else df
