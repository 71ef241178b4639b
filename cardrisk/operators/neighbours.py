"""Exact nearest neighbours between the rows of one table, without pairing them all.

Some rows serve as pivots, and every row belongs to the cell of its nearest pivot. A row first
searches its own cell. The distances found there limit how far its neighbours can be, and the
distances to the pivots show which other cells reach that far. Only those are searched too.
Cells are small; one that is not is searched in chunks, so no task holds a whole dense region.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.session import stored

CELL_ROWS = 2048
MAX_PIVOTS = 4096
SLACK = 1e-9  # relative room for rounding wherever distances exclude a row or a cell
_BLOCK = 256


def _points(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distance of every point from every other one, summed feature by feature."""
    total = np.zeros((len(points), len(others)))
    for mine, theirs in zip(points.T, others.T):
        total += (mine[:, None] - theirs[None]) ** 2
    return np.sqrt(total)


def _search(k: int, size: int):
    """For each visiting row of a chunk, its ``k`` nearest members within its radius."""
    def work(visits: pa.Table, members: pa.Table) -> pa.Table:
        members, visits = members.sort_by("reach"), visits.sort_by("reach")
        member_reach, member_ids, there = members.column("reach").to_numpy(), members.column("row_id").to_numpy(), _points(members.column("features"), size)
        reach, ids, here = visits.column("reach").to_numpy(), visits.column("row_id").to_numpy(), _points(visits.column("features"), size)
        radius = visits.column("radius").to_numpy()
        found = [[np.zeros(0, np.int64)] * 2 + [np.zeros(0)]]
        for start in range(0, len(ids), _BLOCK):
            part = slice(start, start + _BLOCK)
            low = np.searchsorted(member_reach, (reach[part] - radius[part]).min())
            high = np.searchsorted(member_reach, (reach[part] + radius[part]).max(), "right")
            if low == high:
                continue
            apart = distances(here[part], there[low:high])
            apart[(ids[part][:, None] == member_ids[None, low:high]) | (apart > radius[part][:, None])] = np.inf
            nearest = np.argpartition(apart, min(k, high - low) - 1, axis=1)[:, :k]
            apart = np.take_along_axis(apart, nearest, axis=1)
            row, column = np.nonzero(np.isfinite(apart))
            found.append([ids[part][row], member_ids[low:high][nearest[row, column]], apart[row, column]])
        return pa.table([np.concatenate(column) for column in zip(*found)], names=["row_id", "neighbour", "distance"])
    return work


def _chunked(rows: DataFrame, sizes: DataFrame, own: str, other: str) -> DataFrame:
    """Each row in one chunk of its own kind, once for every chunk of the other kind in its cell."""
    return (rows.join(F.broadcast(sizes), "cell")  # one row per pivot
            .withColumn(f"{own}_chunk", F.pmod(F.xxhash64("row_id"), F.col(f"{own}_chunks")).cast("int"))
            .withColumn(f"{other}_chunk", F.explode(F.sequence(F.lit(0), F.col(f"{other}_chunks") - 1)))
            .select("cell", "visit_chunk", "member_chunk", *rows.drop("cell").columns))


def _found(visits: DataFrame, members: DataFrame, k: int, size: int) -> DataFrame:
    chunks = lambda rows, name: rows.groupBy("cell").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias(name))
    sizes = chunks(visits, "visit_chunks").join(chunks(members, "member_chunks"), "cell")
    keys = ["cell", "visit_chunk", "member_chunk"]
    return (_chunked(visits, sizes, "visit", "member").groupBy(*keys)
            .cogroup(_chunked(members, sizes, "member", "visit").groupBy(*keys))
            .applyInArrow(_search(k, size), "row_id long, neighbour long, distance double"))


def nearest_neighbours(points: DataFrame, k: int = 5) -> DataFrame:
    """``row_id, rank, neighbour, distance``: the ``k`` nearest other rows of each row, exactly.

    Takes ``row_id`` (unique) and ``features``, an array of equally many finite numbers. A table
    with fewer other rows gives fewer ranks. Equally near rows take their ranks in any order,
    so of rows with equal features only ``k + 1`` need to be offered as neighbours.
    """
    twins = Window.partitionBy("features").orderBy("row_id")
    points = stored(points.select("row_id", F.col("features").cast("array<double>").alias("features")), "points")
    offered = stored(points.withColumn("twin", F.row_number().over(twins)).where(F.col("twin") <= k + 1).drop("twin"), "offered-points")
    pivots = (offered.select("features").distinct().orderBy(F.xxhash64("features"), "features")
              .limit(min(MAX_PIVOTS, offered.count() // CELL_ROWS + 1)).collect())
    pivots = np.array([row["features"] for row in pivots], float)
    size = pivots.shape[1] if len(pivots) else 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _BLOCK):
                batch = whole.slice(at, _BLOCK)
                apart = distances(_points(batch.column(1), size), pivots)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(apart.argmin(axis=1).astype(np.int32)), pa.array(apart.min(axis=1))],
                                                 ["row_id", "features", "cell", "reach"])

    schema = "row_id long, features array<double>, cell int, reach double"
    members = stored(offered.mapInArrow(place, schema), "cells")
    rows = stored(points.mapInArrow(place, schema), "placed-points")

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("row_id").orderBy("distance", "neighbour")
        return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("row_id", "rank", "neighbour", "distance"))

    own = stored(ranked(_found(rows.withColumn("radius", F.lit(float("inf"))), members, k, size)), "neighbours-in-cell")
    if len(pivots) < 2:
        return own

    counts, closest, farthest = np.zeros(len(pivots), np.int64), np.zeros(len(pivots)), np.full(len(pivots), -np.inf)
    for cell in members.groupBy("cell").agg(F.count("*").alias("rows"), F.min("reach").alias("low"), F.max("reach").alias("high")).collect():
        counts[cell["cell"]], closest[cell["cell"]], farthest[cell["cell"]] = cell["rows"], cell["low"], cell["high"]
    between = distances(pivots, pivots)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _BLOCK):
                batch = whole.slice(at, _BLOCK)
                cell, limit = batch.column(2).to_numpy(), batch.column(3).to_numpy(zero_copy_only=False)
                reach = distances(_points(batch.column(1), size), pivots)
                # Whole cells that hold more than k rows also limit the distance, where the own cell holds too few.
                order = np.argsort(reach + farthest, axis=1)
                enough = np.cumsum(counts[order], axis=1) > k
                last = np.take_along_axis(order, enough.argmax(axis=1)[:, None], axis=1)
                whole_cells = np.where(enough.any(axis=1), np.take_along_axis(reach + farthest, last, axis=1)[:, 0], np.inf)
                radius = np.fmin(limit, whole_cells) * (1 + SLACK) + SLACK
                mine = np.take_along_axis(reach, cell[:, None].astype(np.int64), axis=1)
                with np.errstate(divide="ignore", invalid="ignore"):
                    border = np.nan_to_num((reach ** 2 * (1 - SLACK) - mine ** 2 * (1 + SLACK)) / (2 * between[cell]), nan=0.0)
                least = np.maximum(np.maximum(reach - farthest, closest - reach), border)
                row, other = np.nonzero((least <= radius[:, None]) & (np.arange(len(pivots)) != cell[:, None]) & (counts > 0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(other.astype(np.int32)),
                     pa.array(reach[row, other]), pa.array(radius[row])], ["row_id", "features", "cell", "reach", "radius"])

    limited = rows.join(own.where(F.col("rank") == k).select("row_id", F.col("distance").alias("limit")), "row_id", "left")
    visits = stored(limited.select("row_id", "features", "cell", "limit").mapInArrow(visit, schema + ", radius double"), "cell-visits")
    return ranked(own.drop("rank").union(_found(visits, members, k, size)))
