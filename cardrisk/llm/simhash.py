"""SimHash near-duplicates: 64-bit fingerprints, pigeonhole blocks, exact bit distance.

Two fingerprints that differ in at most ``d`` bits agree on at least ``blocks - d`` of
``blocks`` bit blocks. Each fingerprint is therefore filed once under every choice of
that many blocks; close pairs must meet in one of these buckets, where their bit
distance is checked. No close pair can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.components import connected_components
from cardrisk.llm.tiles import crossing, forest, map_tiles, tiled
from cardrisk.session import stored

HASH_SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """The signed 64-bit SimHash of one UTF-8 text; zero if it has no words."""
    words = text.lower().split()  # bytes: folds A-Z only, splits at ASCII blanks only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    width = min(shingle, len(words))
    starts = [0, *(end + 1 for end in ends[:-width])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[width - 1:])], np.uint64)
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[part:part + 65_536].view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``doc_id, text_key, fp`` for every row of ``docs``; a null text counts as empty.

    ``text_key`` is the xxhash64 of the text, to find the row again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"", shingle) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints, pa.int64())],
                                             ["doc_id", "text_key", "fp"])

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                         F.col(text_col).cast("binary").alias("text"))
    return narrow.mapInArrow(run, "doc_id long, text_key long, fp long")


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """One signed 64-bit mask for each choice of ``blocks - max_bits`` of the bit blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _close_in_tile(max_bits: int):
    def work(tile: pa.Table) -> pa.RecordBatch | None:
        fps = tile.column("fp").to_numpy()
        close = np.bitwise_count((fps[:, None] ^ fps[None, :]).view(np.uint64)) <= max_bits
        own = crossing(tile.column("chunk").to_numpy(), tile.column("tile_a")[0].as_py(), tile.column("tile_b")[0].as_py())
        if own is not None:
            close &= own
        root = forest(close)
        other = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(fps[other]), pa.array(fps[root[other]])], ["a", "b"])
    return work


def link_fingerprints(prints: DataFrame, max_bits: int = 3, blocks: int = 6) -> DataFrame:
    """``fp, component``: distinct fingerprints that chains of close pairs connect.

    Only fingerprints with a close partner appear. Equal fingerprints are one node, so
    thousands of exact copies add nothing here.
    """
    masks = F.array(*[F.lit(m) for m in block_masks(max_bits, blocks)])
    filed = (prints.select("fp").distinct()
             .select("fp", F.posexplode(masks).alias("choice", "mask"))
             .select("fp", F.struct("choice", F.col("fp").bitwiseAND(F.col("mask")).alias("bits")).alias("key")))
    filed = filed.select("fp", F.xxhash64("key").alias("bucket"))
    links = map_tiles(tiled(filed, "bucket", "fp"), "bucket", _close_in_tile(max_bits), "a long, b long")
    return connected_components(links).select(F.col("node").alias("fp"), "component")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                   max_bits: int = 3, blocks: int = 6) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most ``max_bits`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lowercase hex digits),
    ``component_id`` (the smallest doc_id of the group) and ``kept`` (whether this is it).
    Words are runs without ASCII blanks, with A-Z folded; a text of fewer words than a
    shingle is one shingle. Null and empty texts have fingerprint zero and are linked like
    any other. Repeated rows stay and share their group; rows without an id never name a
    group. Other columns of ``docs`` are ignored.
    """
    prints = stored(with_fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    grouped = link_fingerprints(prints, max_bits, blocks)
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    named = firsts.join(grouped, "fp", "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = stored(named.join(names, "component").select("fp", "component_id"), "groups")
    return (prints.join(labels, "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id",
                    (F.col("doc_id") == F.col("component_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, blocks: int = 6) -> DataFrame:
    """One document of each SimHash group, columns unchanged: the one with the smallest doc_id.

    Groups are those of ``simhash_groups``. Rows without an id are kept only from groups in
    which no row has one; of rows repeated in full, one stays.
    """
    prints = stored(with_fingerprints(docs, "doc_id", "text", shingle), "fingerprints")
    grouped = link_fingerprints(prints, max_bits, blocks)
    copies = (prints.join(grouped, "fp", "left")
              .groupBy(F.coalesce("component", "fp").alias("component"), "doc_id", "text_key").agg(F.count("*").alias("copies")))
    first = F.min(F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_key", "copies")).alias("first")
    kept = stored(copies.groupBy("component").agg(first)
                  .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key"), "first.copies"), "survivors")

    def rows(chosen: DataFrame) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(chosen["kept_id"]) & (F.xxhash64(docs["text"]) == chosen["kept_key"])
        return docs.join(chosen, same, "left_semi")

    return rows(kept.where("copies = 1")).union(rows(kept.where("copies > 1")).dropDuplicates(["doc_id", "text"]))
