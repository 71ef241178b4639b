"""Remove byte strings that occur more than once in a corpus, exactly, by suffix sorting.

Every string of ``LENGTH`` bytes contains a mark: its 32-byte piece with the smallest hash.
Equal strings have equal marks at the same place, so only pieces of text around marks that
occur twice need comparing. Pieces that are equal as a whole are counted, not sorted. The
different pieces around one mark meet in tiles of bounded size. There a suffix array over
their 32-byte blocks, aligned at the mark, puts equal strings side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.suffix_array import suffix_array
from cardrisk.llm.tiles import dealt, gathered, groups
from cardrisk.llm.words import BASE, INVERSE, powers, mixed
from cardrisk.session import stored
from cardrisk.operators.joins import bounded_broadcast

LENGTH = 400
MARK = 32
BLOCK = 32
SORT_BYTES = 4 << 20  # text sorted at once
_PLACE_BITS = np.uint64(28)


class Prefixes:
    """Hashes of any substrings of one byte string, from one pass over it."""

    def __init__(self, data: np.ndarray):
        self.inverse = powers(INVERSE, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=self.sums[1:])

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stops] - self.sums[starts]) * self.inverse[starts] + (stops - starts).astype(np.uint64))


def marked_pieces(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces of a text: rows ``first, last, mark``, with each piece's mark hash and content hash.

    A piece holds the strings that start from ``first`` to ``last``, which share one mark.
    """
    count = len(data) - MARK + 1
    prefixes = Prefixes(data)
    at = np.arange(count)
    hashes = prefixes.hashes(at, at + MARK)
    low = (hashes >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64)
    width, span = 1, LENGTH - MARK + 1
    while width < span:
        step = min(width, span - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    first = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
    last = np.concatenate([first[1:] - 1, [len(low) - 1]])
    mark = (low[first] & np.uint64((1 << 28) - 1)).astype(np.int64)
    content = mixed(prefixes.hashes(first, last + LENGTH) + (mark - first).astype(np.uint64))
    return np.stack([first, last, mark], axis=1), hashes[mark], content


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, spots, marks, contents = [np.zeros(0, np.int64)], [np.zeros((0, 3), np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for key, text in zip(batch.column(0).to_numpy(), batch.column(1)):
            data = np.frombuffer(text.as_py() or b"", np.uint8)
            if len(data) >= LENGTH:
                spot, mark, content = marked_pieces(data)
                keys.append(np.full(len(spot), key))
                spots.append(spot)
                marks.append(mark)
                contents.append(content)
        every = np.concatenate(spots).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(keys)), pa.array(np.concatenate(marks).view(np.int64)),
             pa.array(np.concatenate(contents).view(np.int64)), *(pa.array(every[:, i]) for i in range(3))],
            ["text_key", "mark_hash", "content", "first", "last", "mark"])


def repeated_starts(pieces: list[tuple[bytes, int, int]]) -> list[np.ndarray]:
    """For pieces ``(bytes, mark, tile)``, the starts whose ``LENGTH`` bytes occur in another piece of the tile too."""
    offsets, size = [], 0
    for data, mark, _ in pieces:
        size += -(size + mark) % BLOCK  # marks fall on block borders
        offsets.append(size)
        size += len(data)
    buffer = np.zeros(size + 2 * BLOCK - size % BLOCK, np.uint8)
    starts, tiles, places = [], [], []
    for (data, mark, tile), offset in zip(pieces, offsets):
        buffer[offset:offset + len(data)] = np.frombuffer(data, np.uint8)
        count = len(data) - LENGTH + 1
        starts.append(np.arange(offset, offset + count))
        tiles.append(np.full(count, tile, np.uint64))
        places.append(np.arange(count) - mark)
    blocks = buffer.view(">u8").reshape(-1, BLOCK // 8).astype(np.uint64)
    order = np.lexsort(blocks.T[::-1])
    fresh = np.concatenate([[0], np.any(blocks[order[1:]] != blocks[order[:-1]], axis=1)])
    symbols = np.empty(len(blocks), np.int64)
    symbols[order] = np.cumsum(fresh)
    rank = np.empty(len(blocks), np.int64)
    rank[suffix_array(symbols)] = np.arange(len(blocks))

    start = np.concatenate(starts)
    border = -(-start // BLOCK)
    prefixes = Prefixes(buffer)
    group = mixed(mixed(np.concatenate(tiles) + np.concatenate(places).view(np.uint64)) + prefixes.hashes(start, border * BLOCK))
    line = np.lexsort((rank[border], group))  # equal up to the next border, then in suffix order
    whole = prefixes.hashes(start, start + LENGTH)[line]
    same = (group[line][1:] == group[line][:-1]) & (whole[1:] == whole[:-1])
    found = np.zeros(len(start), bool)
    found[line[1:][same]] = True
    found[line[:-1][same]] = True
    return np.split(found, np.cumsum([len(s) for s in starts])[:-1])


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


def _sorted_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated starts, relative to the piece, of every piece in every tile."""
    def answer() -> pa.RecordBatch:
        rows = [(content, a, b) for content, flags in zip(names, repeated_starts(pieces)) for a, b in _runs(flags)]
        columns = list(zip(*rows)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()),
                                           pa.array(columns[2], pa.int32())], ["content", "from", "to"])

    names, pieces, held, number = [], [], 0, 0
    for tile in groups(batches, ["mark_hash", "tile_a", "tile_b"]):
        number += 1
        for content, mark, data in zip(*(tile.column(c).to_pylist() for c in ("content", "mark", "data"))):
            names.append(content)
            pieces.append((data, mark, number << 40))
            held += len(data)
        if held >= SORT_BYTES:
            yield answer()
            names, pieces, held = [], [], 0
    if pieces:
        yield answer()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the pieces that each text is asked for."""
    kept = ["mark_hash", "content", "tile_a", "tile_b"]
    for batch in batches:
        for text, spots in zip(batch.column(0), batch.column(1)):
            text, spots = text.as_py(), spots.as_py()
            data = [text[s["first"]:s["last"] + LENGTH] for s in spots]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([s[name] for s in spots], kind) for name, kind in zip(kept, types)),
                 pa.array([s["mark"] - s["first"] for s in spots], pa.int32()), pa.array(data, pa.binary())], [*kept, "mark", "data"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    for batch in batches:
        rows = []
        for text, runs in zip(batch.column(1), batch.column(2)):
            text, spans = text.as_py() or b"", []
            for start, stop in sorted((r["from"], r["to"] + LENGTH) for r in runs.as_py() or []):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], stop)
                else:
                    spans.append([start, stop])
            at, parts = 0, []
            for start, stop in spans:
                parts.append(text[at:start])
                at = stop
            kept = b"".join([*parts, text[at:]])
            rows.append((len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*rows)) or [[]] * 5
        types = [pa.int64()] * 3 + [pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], names)


def repeated_runs(texts: DataFrame) -> DataFrame:
    """``text_key, runs``: where strings start in each text that also start elsewhere in ``texts``."""
    pieces = stored(texts.mapInArrow(_pieces, "text_key long, mark_hash long, content long, first int, last int, mark int"), "pieces")
    contents = stored(pieces.groupBy("mark_hash", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_key", "first", "last", "mark")).alias("spot")), "contents")
    asked = (dealt(contents.select("mark_hash", "content", "spot.*"), "mark_hash", "content")
             .groupBy("text_key")
             .agg(F.collect_list(F.struct("mark_hash", "content", "tile_a", "tile_b", "first", "last", "mark")).alias("spots")))
    asked = stored(asked, "asked-pieces")
    needed = bounded_broadcast(asked.select("text_key"))
    sources = texts.join(needed, "text_key").dropDuplicates(["text_key"])
    data = (sources.join(asked, "text_key").select("text", "spots")
            .mapInArrow(_cut, "mark_hash long, content long, tile_a int, tile_b int, mark int, data binary"))
    sorted_runs = gathered(data, "mark_hash").mapInArrow(_sorted_tiles, "content long, from int, to int")
    copied = contents.where("copies > 1").select(
        "content", F.lit(0).alias("from"), (F.col("spot.last") - F.col("spot.first")).alias("to"))
    found = stored(sorted_runs.union(copied).distinct(), "repeated-starts")
    return stored(pieces.select("text_key", "content", "first").join(found, "content")
                  .groupBy("text_key")
                  .agg(F.collect_set(F.struct((F.col("first") + F.col("from")).alias("from"), (F.col("first") + F.col("to")).alias("to")))
                       .alias("runs")), "repeated-runs")


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Cut every byte that lies in a ``LENGTH``-byte string which also starts anywhere else.

    Takes ``doc_id, text`` and returns one row per row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs), ``kept_sha256`` and ``kept`` (the remaining bytes, which may end
    inside a character). Texts are UTF-8 bytes; null counts as empty. All strings are judged
    on the input, occurrences in one text and in repeated rows included, so all copies of a
    long text go. Other columns are ignored.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    runs = repeated_runs(keyed.select("text_key", "text"))
    return (keyed.join(runs, "text_key", "left").select("doc_id", "text", "runs")
            .mapInArrow(_removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
