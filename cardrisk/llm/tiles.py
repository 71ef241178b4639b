"""Pairwise work inside hash buckets, tiled so that no task meets a whole large bucket.

Rows that share a bucket are candidates for a link. A bucket of at most ``TILE_ROWS``
rows is one tile. A larger one is dealt into chunks, and each pair of chunks is a tile
of its own: every pair of rows still meets exactly once, spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 1024


def dealt(rows: DataFrame, bucket: str, row_id: str, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Deal rows with partners to tiles, adding ``tile_a``, ``tile_b`` and ``chunk``.

    Buckets with a single row are dropped: nothing in them can form a pair.
    """
    sizes = rows.groupBy(bucket).agg(F.count("*").alias("bucket_rows")).where("bucket_rows > 1")
    return (rows.join(sizes, bucket)
            .withColumn("chunks", F.ceil(F.col("bucket_rows") / tile_rows).cast("int"))
            .withColumn("chunk", F.pmod(F.xxhash64(row_id), "chunks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .withColumn("tile_a", F.least("chunk", "other"))
            .withColumn("tile_b", F.greatest("chunk", "other"))
            .drop("bucket_rows", "chunks", "other"))


def gathered(rows: DataFrame, bucket: str) -> DataFrame:
    """Bring the rows of each tile together, in order."""
    tile = [bucket, "tile_a", "tile_b"]
    return rows.repartition(*tile).sortWithinPartitions(*tile)


def tiled(rows: DataFrame, bucket: str, row_id: str, details: DataFrame | None = None,
          tile_rows: int = TILE_ROWS) -> DataFrame:
    """Tiles ready for ``map_tiles``. ``details`` are wide columns by ``row_id``, joined only to rows with partners."""
    found = dealt(rows, bucket, row_id, tile_rows)
    return gathered(found if details is None else found.join(details, row_id), bucket)


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Split a sorted stream of Arrow batches into one table per distinct key."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changed = np.zeros(batch.num_rows - 1, bool)
        for values in columns:
            changed |= values[1:] != values[:-1]
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
        first = tuple(values[0] for values in columns)
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        for start, stop in zip(cuts[:-2], cuts[1:-1]):
            yield pa.Table.from_batches([*held, batch.slice(start, stop - start)])
            held = []
        held.append(batch.slice(cuts[-2]))
        last = tuple(values[-1] for values in columns)
    if held:
        yield pa.Table.from_batches(held)


def crossing(chunk: np.ndarray, tile_a: int, tile_b: int) -> np.ndarray | None:
    """Which pairs a tile owns: all of them on the diagonal, else those between its two chunks."""
    return None if tile_a == tile_b else chunk[:, None] != chunk[None, :]


def forest(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row of its connected component."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        if root[start] >= 0:
            continue
        root[start] = start
        frontier = np.array([start])
        while len(frontier):
            reached = linked[frontier].any(axis=0) & (root < 0)
            frontier = np.flatnonzero(reached)
            root[frontier] = start
    return root


def map_tiles(rows: DataFrame, bucket: str, work: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Run ``work`` on each tile of a table made by ``tiled`` and return all its rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in groups(batches, [bucket, "tile_a", "tile_b"]):
            found = work(tile)
            if found is not None and found.num_rows:
                yield found
    return rows.mapInArrow(run, schema)
