"""Benchmark passages in training texts, found by spaced seeds and verified word by word.

A seed is a fixed mask over a run of words that ignores some positions, so a passage with
a few substituted words still shares seeds with its benchmark item. Seeds of both sides are
joined; each hit fixes an alignment, along which the words around it are compared. Texts are
compared in short pieces, so a text that repeats an item many times costs no more than its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.words import mixed, word_hashes
from cardrisk.session import stored

# 1: the word counts, 0: any word. However the substitutions that the overlap rule accepts are placed, one mask avoids them.
MASKS = ("1101111", "111010011", "11100100011")
# Shorter items are found only whole: with a substituted word they can't be told from chance.
SHORTEST_EDITED_ITEM = 12
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
PIECE_WORDS = 256
OVERLAP_WORDS = 20
OVERLAP_SHARE = 0.8
FILTER_BITS = 25


def seeds(words: np.ndarray, masks: Sequence[str] = MASKS) -> tuple[np.ndarray, np.ndarray]:
    """Seed hashes of a word sequence under every mask, and where each begins."""
    found, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for mask in masks:
        count = len(words) - len(mask) + 1
        if count > 0:
            total = np.full(count, int(mask, 2), np.uint64)
            for i in (i for i, kept in enumerate(mask) if kept == "1"):
                total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
            found.append(mixed(total))
            places.append(np.arange(count))
    return np.concatenate(found), np.concatenate(places)


def whole_seeds(words: np.ndarray, lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of all runs of the given lengths with every word counting, each at its first place only."""
    found, places = seeds(words, ["1" * length for length in lengths])
    found, first = np.unique(found, return_index=True)
    return found, places[first]


def item_seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The seeds by which a benchmark item is found: a short item has one, made of all its words."""
    return seeds(words) if len(words) >= SHORTEST_EDITED_ITEM else whole_seeds(words, [len(words)] if len(words) else [])


def _seed_rows(texts: DataFrame, key: str, find: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``key, seed, place`` of the seeds that ``find`` gives for the words of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes, places = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                seed, place = find(word_hashes(text.as_py() or b""))
                keys += [name] * len(seed)
                hashes.append(seed)
                places.append(place)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(places))],
                [key, "seed", "place"])
    return texts.select(key, F.col("text").cast("binary")).mapInArrow(run, f"{key} long, seed long, place long")


def _pieces(texts: DataFrame) -> DataFrame:
    """``text_key, piece, begin, words``: the word hashes of each text from ``begin`` on.

    Pieces hold ``PIECE_WORDS`` words and a whole window more on both sides.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = word_hashes(text.as_py() or b"")
                starts = range(0, len(words), PIECE_WORDS)
                begins = [max(0, start - OVERLAP_WORDS) for start in starts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(starts), pa.int64()), pa.array(range(len(starts)), pa.int64()), pa.array(begins, pa.int64()),
                     pa.array([words[begin:start + PIECE_WORDS + OVERLAP_WORDS].tobytes() for begin, start in zip(begins, starts)],
                              pa.binary())],
                    ["text_key", "piece", "begin", "words"])
    return (texts.select("text_key", F.col("text").cast("binary"))
            .mapInArrow(run, "text_key long, piece long, begin long, words binary"))


def _filter_places(seed):
    """Two bit positions for each seed, counted from 1: its upper and its lower bits."""
    return F.array(F.shiftrightunsigned(seed, 64 - FILTER_BITS) + 1, seed.bitwiseAND((1 << FILTER_BITS) - 1) + 1)


def _seed_filter(items: DataFrame) -> np.ndarray:
    """A bitmap of fixed size (4 MB) that marks every seed of the benchmark."""
    rows = (items.select(F.explode(_filter_places(F.col("seed"))).alias("bit"))
            .groupBy(F.bitmap_bucket_number("bit").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    marked = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in rows:
        start = (row["part"] - 1) * len(row["bits"])
        marked[start:start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return marked


def _may_contain(marked: np.ndarray, seed: np.ndarray) -> np.ndarray:
    hit = np.ones(len(seed), bool)
    for place in (seed >> np.uint64(64 - FILTER_BITS), seed & np.uint64((1 << FILTER_BITS) - 1)):
        at = place.astype(np.int64)
        hit &= (marked[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
    return hit


def overlap(words: np.ndarray, item: np.ndarray, shift: int) -> float:
    """Best share of equal words in a window of the item laid over the text at ``shift``."""
    width = min(OVERLAP_WORDS, len(item))
    at = np.arange(len(item)) + shift
    inside = (at >= 0) & (at < len(words))
    equal = np.zeros(len(item))
    equal[inside] = words[at[inside]] == item[inside]
    return float(np.convolve(equal, np.ones(width), "valid").max()) / width


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Texts of ``docs`` that hold a passage of ``benchmark``: ``text_key, items, best_overlap``.

    ``text_key`` is the xxhash64 of the text, so exact copies share a row. An item is in a text if,
    around a seed hit, at least ``OVERLAP_SHARE`` of ``OVERLAP_WORDS`` consecutive words agree (of all
    words of a shorter item). Items under ``SHORTEST_EDITED_ITEM`` words must stand in the text whole;
    items without words never match.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").dropna()
    known = stored(_seed_rows(items, "item_id", item_seeds).withColumnRenamed("place", "item_place"), "benchmark-seeds")
    marked = spark.sparkContext.broadcast(_seed_filter(known))
    short = [row.words for row in items.select(F.regexp_count("text", F.lit(WORD)).alias("words")).distinct().collect()
             if 0 < row.words < SHORTEST_EDITED_ITEM]

    def known_seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seed, place = map(np.concatenate, zip(seeds(words), whole_seeds(words, short)))
        hit = _may_contain(marked.value, seed)
        return seed[hit], place[hit]

    texts = docs.select(F.xxhash64("text").alias("text_key"), "text")
    aligned = stored(_seed_rows(texts, "text_key", known_seeds).join(known, "seed")
                     .select("text_key", F.floor(F.col("place") / PIECE_WORDS).alias("piece"), "item_id",
                             (F.col("place") - F.col("item_place")).alias("shift")).distinct(), "alignments")
    pieces = _pieces(texts.join(aligned.select("text_key").distinct(), "text_key", "left_semi")).dropDuplicates(["text_key", "piece"])

    @F.pandas_udf("double")
    def agreed(pieces: pd.Series, begins: pd.Series, items: pd.Series, shifts: pd.Series) -> pd.Series:
        words = {item: word_hashes(item) for item in set(items)}
        return pd.Series([overlap(np.frombuffer(piece, np.uint64), words[item], shift - begin)
                          for piece, begin, item, shift in zip(pieces, begins, items, shifts)], dtype="float64")

    matched = (aligned.join(pieces, ["text_key", "piece"]).join(items.withColumnRenamed("text", "item"), "item_id")
               .withColumn("overlap", agreed("words", "begin", F.col("item").cast("binary"), "shift"))
               .where(F.col("overlap") >= OVERLAP_SHARE))
    return stored(matched.groupBy("text_key").agg(F.array_sort(F.collect_set("item_id")).alias("items"),
                                                  F.max("overlap").alias("best_overlap")), "leaks")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, contaminated, items, best_overlap``.

    A null or empty text is clean. ``items`` lists the benchmark's item_ids found, null if none.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    return (keyed.join(leaked_items(docs, benchmark), "text_key", "left")
            .select("doc_id", F.col("items").isNotNull().alias("contaminated"), "items", "best_overlap"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, columns unchanged."""
    leaks = leaked_items(docs, benchmark).select(F.col("text_key").alias("leak"))
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["leak"], "left_anti")
