"""Near-duplicate embeddings: cross-polytope hashing after fast Hadamard rotations.

A rotated unit vector is hashed to its nearest signed axis. Three such hashes name a
bucket of one table. A vector is filed under its own bucket and the next most likely ones
(multiprobe), in several tables, so that close vectors share a bucket with near certainty:
at cosine 0.98 and 64 dimensions, fewer than one pair in a million is missed. The cosine of
every pair that meets is then computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.components import connected_components
from cardrisk.llm.tiles import crossing, forest, map_tiles, tiled
from cardrisk.llm.words import mixed
from cardrisk.session import stored

TABLES = 6
HASHES = 3
PROBES = 4
CHOICES = 3  # nearest axes of each hash that probes may combine


def rotated(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random sign flips and a fast Hadamard transform, in place of a dense rotation."""
    size = vectors.shape[1]
    for flip in signs:
        vectors = vectors * flip
        step = 1
        while step < size:
            pairs = vectors.reshape(len(vectors), -1, 2, step)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(-1, size)
            step *= 2
        vectors = vectors / np.sqrt(size)
    return vectors


def bucket_codes(units: np.ndarray, seed: int = 11) -> np.ndarray:
    """``TABLES * PROBES`` bucket codes for each unit vector."""
    size = max(CHOICES, 1 << (units.shape[1] - 1).bit_length())
    size = 1 << (size - 1).bit_length()
    padded = np.zeros((len(units), size))
    padded[:, :units.shape[1]] = units
    rng = np.random.default_rng(seed)
    combos = np.array(list(product(range(CHOICES), repeat=HASHES)))
    codes = []
    for table in range(TABLES):
        total, cost = np.full((len(units), len(combos)), table + 1, np.uint64), np.zeros((len(units), len(combos)))
        for place in range(HASHES):
            turned = rotated(padded, rng.choice([-1.0, 1.0], (3, size)))
            sides = np.concatenate([turned, -turned], axis=1)
            axes = np.argsort(-sides, axis=1, kind="stable")[:, :CHOICES]
            reach = np.take_along_axis(sides, axes, axis=1)
            total = total * np.uint64(2 * size + 1) + axes[:, combos[:, place]].astype(np.uint64)
            cost += ((reach[:, :1] - reach) ** 2)[:, combos[:, place]]
        best = np.argsort(cost, axis=1, kind="stable")[:, :PROBES]
        codes.append(np.take_along_axis(total, best, axis=1))
    return np.concatenate(codes, axis=1)


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors and bucket keys; a key also depends on the label and the number of dimensions."""
    for batch in batches:
        lengths = np.diff(batch.column(2).offsets.to_numpy())
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            vectors = _matrix(part.column(2), part.num_rows).astype(np.float64)
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            label = part.column(1).to_numpy(zero_copy_only=False).astype(np.uint64)[:, None]
            keys = mixed(mixed(bucket_codes(units) + np.uint64(length)) + label).view(np.int64)
            lists = [pa.ListArray.from_arrays(np.arange(0, m.size + 1, m.shape[1]).astype(np.int32), m.ravel()) for m in (units, keys)]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(3), *lists], ["node", "copies", "unit", "keys"])


def _linked_in_tile(least: float):
    def work(tile: pa.Table) -> pa.RecordBatch | None:
        rows, here = tile.num_rows, tile.column("bucket")[0].as_py()
        units = _matrix(tile.column("unit"), rows)
        linked = units @ units.T >= least
        np.fill_diagonal(linked, False)
        own = crossing(tile.column("chunk").to_numpy(), tile.column("tile_a")[0].as_py(), tile.column("tile_b")[0].as_py())
        if own is not None:
            linked &= own
        if not linked.any():
            return None
        # A pair that also meets in a bucket with a smaller key is counted there.
        keys = _matrix(tile.column("keys"), rows)
        owner, slot = np.nonzero(keys < here)
        values, column, count = np.unique(keys[owner, slot], return_inverse=True, return_counts=True)
        shared = count[column] > 1
        if shared.any():
            member = np.zeros((rows, len(values)), np.float32)
            member[owner[shared], column[shared]] = 1
            member = member[:, count > 1]
            linked &= member @ member.T == 0
        nodes = tile.column("node").to_numpy()
        links = linked @ tile.column("copies").to_numpy()
        found = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays([pa.array(nodes[found]), pa.array(links[found].astype(np.int64)),
                                           pa.array(nodes[forest(linked)][found])], ["node", "links", "root"])
    return work


def embedding_groups(embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``.

    Takes ``vec_id, embedding, label`` and returns one row per vector: ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (the smallest vec_id that links reach)
    and ``kept`` (whether that is its own). Vectors that are null, empty or zero, hold null or
    non-finite components, or lack a label or an id link with nothing. Vectors of different
    lengths never link. Rows repeated in full are one vector; equal vectors are compared
    once. Other columns are ignored.
    """
    rows = embeddings.select("vec_id", "embedding", "label").distinct()
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False))
    keyed = stored(rows.select("vec_id", "embedding", F.col("label").cast("long").alias("label"),
                               F.when(usable, F.xxhash64("label", "embedding")).alias("same")), "vectors")
    distinct = (keyed.where("same IS NOT NULL").groupBy("same")
                .agg(F.min("vec_id").alias("node"), F.first("label").alias("label"), F.first("embedding").alias("embedding"),
                     F.count("*").alias("copies")))
    hashed = stored(distinct.select("node", "label", "embedding", "copies")
                    .mapInArrow(_hashed, "node long, copies long, unit array<double>, keys array<long>"), "hashed-vectors")
    filed = hashed.select("node", F.explode(F.array_distinct("keys")).alias("bucket"))
    found = stored(map_tiles(tiled(filed, "bucket", "node", details=hashed), "bucket", _linked_in_tile(least),
                             "node long, links long, root long"), "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = stored(keyed.where("same IS NOT NULL").groupBy("same").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
                   .join(links, "node", "left").join(groups, "node", "left")
                   .select(F.col("same").alias("group"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("component", "node").alias("component_id")), "vector-groups")
    return (keyed.join(named, keyed["same"] == named["group"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"),
                    (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept")))
