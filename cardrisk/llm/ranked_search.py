"""Ranked search for the best texts of each query, by Block-Max MaxScore over an inverted index.

The texts are indexed in shards. A shard lists, for every term, the texts that hold it and how
often, in blocks of 256 neighbouring texts. A block's highest count and shortest text bound what
it can add to any score, and the highest of these bounds limits the whole list. Once ``k`` texts
are found, lists whose limits together stay below the lowest of their scores are not essential:
texts found only there can't win. The other lists name the candidates. The block bounds of the
non-essential lists then reject most candidates before those blocks are decoded. Each task
carries its winners from shard to shard, and the tasks' winners are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.hash_filter import hash_filter, may_contain
from cardrisk.llm.words import word_hashes
from cardrisk.session import stored

BLOCK = 256                 # texts whose bounds are kept together
SHARD_TEXTS = 256 * BLOCK
SHARD_WORDS = 4_000_000     # a shard ends with the text that reaches either number
STEP_BLOCKS = 32            # blocks searched before the threshold is raised
PASS_TERMS = 2_000_000      # terms of queries that are searched for together
LENGTH_SHARE = 75           # percent of a text's score that its length decides

SHARD_SCHEMA = ("n_texts long, n_words long, ids array<long>, lengths array<long>, terms array<long>, texts array<long>, "
                "term_blocks array<int>, blocks array<int>, block_texts array<int>, block_top array<long>, block_least array<long>, "
                "places binary, counts binary, many array<long>")


def _shard(ids: list[int], words: list[np.ndarray], lengths: list[int]) -> pa.RecordBatch:
    """The index of some texts as one row; postings lie by term, then by text."""
    lengths = np.array(lengths, np.int64)
    terms, which = np.unique(np.concatenate(words), return_inverse=True)
    keys, counts = np.unique(which * SHARD_TEXTS + np.repeat(np.arange(len(ids)), [len(w) for w in words]), return_counts=True)
    texts = np.bincount(keys // SHARD_TEXTS, minlength=len(terms))
    starts = np.flatnonzero(np.diff(keys // BLOCK, prepend=-1))
    blocks = keys[starts] // BLOCK
    place = keys % SHARD_TEXTS
    top, least = (np.maximum.reduceat(counts, starts), np.minimum.reduceat(lengths[place], starts)) if len(starts) else (starts, starts)
    values = [int((lengths > 0).sum()), int(lengths.sum()), ids, lengths, terms.view(np.int64), texts,
              np.bincount(blocks // (SHARD_TEXTS // BLOCK), minlength=len(terms)), blocks % (SHARD_TEXTS // BLOCK),
              np.diff(starts, append=len(keys)), top, least, (place % BLOCK).astype(np.uint8).tobytes(),
              np.minimum(counts, 255).astype(np.uint8).tobytes(), counts[counts >= 255]]
    fields = [part.split() for part in SHARD_SCHEMA.split(", ")]
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}
    return pa.RecordBatch.from_arrays([pa.array([v], kinds[kind]) for v, (_, kind) in zip(values, fields)], [name for name, _ in fields])


def index_texts(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Shards over all texts of ``doc_id, text``, with the terms that the filter ``wanted`` may contain."""
    wanted = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, lengths, held = [], [], [], 0
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = word_hashes(text.as_py())
                ids.append(name)
                lengths.append(len(found))
                words.append(found[may_contain(wanted.value, found)])
                held += len(words[-1])
                if held >= SHARD_WORDS or len(ids) == SHARD_TEXTS:
                    yield _shard(ids, words, lengths)
                    ids, words, lengths, held = [], [], [], 0
        if ids:
            yield _shard(ids, words, lengths)

    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    return texts.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, SHARD_SCHEMA)


def query_terms(queries: DataFrame) -> DataFrame:
    """``query_id, term, times`` for queries of ``query_id, text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                terms, times = np.unique(word_hashes(text.as_py()), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(terms), pa.int64()), pa.array(terms.view(np.int64)), pa.array(times)],
                                                 ["query_id", "term", "times"])
    return (queries.groupBy("query_id").agg(F.min("text").alias("text")).dropna()
            .select(F.col("query_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(run, "query_id long, term long, times long"))


class Shard:
    """One row of the index, decoded block by block as a search asks for it."""

    def __init__(self, row: dict, n_texts: int, n_words: int):
        self.ids, lengths = row["ids"].values.to_numpy(), row["lengths"].values.to_numpy()
        self.norms = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * n_texts // n_words
        self.terms = row["terms"].values.to_numpy().view(np.uint64)
        self.blocks, self.block_texts = row["blocks"].values.to_numpy(), row["block_texts"].values.to_numpy()
        least = 100 - LENGTH_SHARE + LENGTH_SHARE * row["block_least"].values.to_numpy() * n_texts // n_words
        self.bounds = self.gain(row["block_top"].values.to_numpy(), least)
        self.first_block = np.concatenate([[0], np.cumsum(row["term_blocks"].values.to_numpy())])
        self.first_posting = np.concatenate([[0], np.cumsum(self.block_texts)])
        self.places, self.counts = (np.frombuffer(row[name].as_buffer(), np.uint8) for name in ("places", "counts"))
        self.many, self.many_at = row["many"].values.to_numpy(), np.flatnonzero(self.counts == 255)

    @staticmethod
    def gain(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """What a term adds to a score for each unit of its weight: more for a higher count, less for a longer text."""
        return 1_000_000_000 * count // (1000 * count + 8 * norm)

    def decoded(self, block: int, stop: int, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Texts of a list's blocks, of the ``wanted`` ones only, and the gain in each."""
        size, at = self.block_texts[block:stop], np.arange(self.first_posting[block], self.first_posting[stop])
        start = np.repeat(self.blocks[block:stop].astype(np.int64) * BLOCK, size)
        if wanted is not None:
            chosen = np.repeat(wanted[self.blocks[block:stop]], size)
            at, start = at[chosen], start[chosen]
        place, count = start + self.places[at], self.counts[at].astype(np.int64)
        high = np.flatnonzero(count == 255)
        count[high] = self.many[np.searchsorted(self.many_at, at[high])]
        return place, self.gain(count, self.norms[place])


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores and their ids, highest first, ties by id."""
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search_shard(shard: Shard, terms: np.ndarray, weights: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best texts of one query among those found before and this shard's."""
    at = np.searchsorted(shard.terms, terms)
    known = np.flatnonzero((at < len(shard.terms)) & (shard.terms[np.minimum(at, len(shard.terms) - 1)] == terms)) if len(shard.terms) else []
    if not len(known):
        return scores, ids
    spans = [(shard.first_block[i], shard.first_block[i + 1], w) for i, w in zip(at[known], weights[known])]
    limits = np.array([w * shard.bounds[a:b].max() for a, b, w in spans])
    order = np.argsort(limits, kind="stable")
    spans, ceilings = [spans[i] for i in order], np.cumsum(limits[order])
    room = np.zeros((len(spans), -(-len(shard.ids) // BLOCK)), np.int64)
    for row, (a, b, w) in zip(room, spans):
        row[shard.blocks[a:b]] = w * shard.bounds[a:b]
    room = np.cumsum(room, axis=0)  # the most that the first lists can add, by block
    total, found = np.zeros(len(shard.ids), np.int64), np.zeros(len(shard.ids), bool)
    for low in range(0, room.shape[1], STEP_BLOCKS):
        high = min(low + STEP_BLOCKS, room.shape[1])
        threshold = max(1, scores[k - 1]) if len(scores) == k else 1
        if room[-1, low:high].max() < threshold:
            continue
        cuts = [(a + np.searchsorted(shard.blocks[a:b], low), a + np.searchsorted(shard.blocks[a:b], high), w) for a, b, w in spans]
        essential = int(np.searchsorted(ceilings, threshold))
        for a, b, w in cuts[essential:]:
            place, gain = shard.decoded(a, b)
            total[place] += w * gain
            found[place] = True
        candidates = low * BLOCK + np.flatnonzero(found[low * BLOCK:high * BLOCK])
        for number in range(essential - 1, -1, -1):
            candidates = candidates[total[candidates] + room[number, candidates // BLOCK] >= threshold]
            if not len(candidates):
                break
            wanted = np.zeros(room.shape[1], bool)
            wanted[candidates // BLOCK] = True
            a, b, w = cuts[number]
            place, gain = shard.decoded(a, b, wanted)
            total[place] += w * gain
        candidates = candidates[total[candidates] >= threshold]
        if len(candidates):
            scores, ids = best_of(np.concatenate([scores, total[candidates]]), np.concatenate([ids, shard.ids[candidates]]), k)
    return scores, ids


def ranked_texts(queries: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` texts of ``doc_id, text`` that score highest for each query of ``query_id, text``.

    Terms are runs of letters, digits and non-ASCII characters, A-Z folded. A term weighs
    floor(1000 * ln((2N + 2) / (2df + 1))) for N texts with terms and df texts that hold it; its
    count in the text and the text's length against the average decide how much of that is added.
    Returns ``query_id, rank, doc_id, score`` with scores above 0, equal ones by ascending doc_id.
    Null texts and rows without an id take no part, empty texts are never found. Repeated documents
    rank each; of queries that share an id, the one with the smallest text counts. Other columns
    are ignored. Queries reach the tasks in passes of about ``PASS_TERMS`` terms.
    """
    spark = docs.sparkSession
    asked = stored(query_terms(queries), "query-terms")
    index = stored(index_texts(docs, hash_filter(asked, "term")), "text-index")
    n_texts, n_words = index.agg(F.coalesce(F.sum("n_texts"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    held = (index.select(F.explode(F.arrays_zip("terms", "texts")).alias("row"))
            .groupBy(F.col("row.terms").alias("term")).agg(F.sum("row.texts").alias("texts")))
    weight = F.floor(1000 * F.log((2.0 * n_texts + 2) / (2.0 * F.col("texts") + 1)))
    weighed = stored(asked.join(held, "term").select("query_id", "term", (F.col("times") * weight).alias("weight")), "query-weights")
    passes = weighed.count() // PASS_TERMS + 1

    def searched(number: int) -> DataFrame:
        part = weighed.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == number).toPandas().sort_values(["query_id", "term"])
        starts = np.flatnonzero(part["query_id"].diff() != 0)
        terms, weights = part["term"].to_numpy().view(np.uint64), part["weight"].to_numpy()
        each = spark.sparkContext.broadcast([(int(part["query_id"].iloc[a]), terms[a:b], weights[a:b]) for a, b in zip(starts, [*starts[1:], len(part)])])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = {query: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for query, _, _ in each.value}
            for batch in batches:
                for i in range(batch.num_rows):
                    shard = Shard({name: batch.column(name)[i] for name in batch.schema.names}, n_texts, max(n_words, 1))
                    for query, terms, weights in each.value:
                        best[query] = search_shard(shard, terms, weights, k, *best[query])
            for query, (scores, ids) in best.items():
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)], ["query_id", "doc_id", "score"])

        return index.drop("n_texts", "n_words", "texts").mapInArrow(run, "query_id long, doc_id long, score long")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.union, map(searched, range(passes))).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score"))
