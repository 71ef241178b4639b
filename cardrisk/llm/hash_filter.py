"""A filter of fixed size that tells which 64-bit hashes a table can't contain."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 25


def hash_filter(rows: DataFrame, column: str) -> np.ndarray:
    """A bitmap (4 MB) that marks two places for every hash in ``column``: its upper and its lower bits."""
    value = F.col(column)
    places = F.array(F.shiftrightunsigned(value, 64 - FILTER_BITS) + 1, value.bitwiseAND((1 << FILTER_BITS) - 1) + 1)
    parts = (rows.select(F.explode(places).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    marked = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part in parts:
        start = (part["part"] - 1) * len(part["bits"])
        marked[start:start + len(part["bits"])] = np.frombuffer(part["bits"], np.uint8)
    return marked


def may_contain(marked: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash, whether both of its places are marked; false means it is surely absent."""
    hit = np.ones(len(hashes), bool)
    for place in (hashes >> np.uint64(64 - FILTER_BITS), hashes & np.uint64((1 << FILTER_BITS) - 1)):
        at = place.astype(np.int64)
        hit &= (marked[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
    return hit
