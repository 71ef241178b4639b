"""Exact top-k search by inner product over sparse vectors, one query term at a time.

Queries and items meet in blocks. In a block, the items are held as postings: for each
term, the items that have it and their weights. Every query scatters its weighted postings
into a dense array with one score per item, so no item is skipped. Partition selection
takes the best of each block, and the blocks' winners are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.session import stored

QUERY_ROWS = 2048
ITEM_ROWS = 8192


def sparse_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id, weights`` of dense vectors: floor(scale * component) by position, zeros left out.

    Vectors that are null or hold null or non-finite components, and rows without an id, are left out.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    places = F.transform("embedding", lambda _, i: i)
    return embeddings.where(F.col("vec_id").isNotNull() & sound).select(
        "vec_id", F.map_filter(F.map_from_arrays(places, whole), lambda _, w: w != 0).alias("weights"))


def _entries(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row's ordinal, the term and the weight of every entry."""
    terms, weights = rows.column("terms").combine_chunks(), rows.column("weights").combine_chunks()
    counts = np.diff(terms.offsets.to_numpy())
    return np.repeat(np.arange(rows.num_rows), counts), terms.flatten().to_numpy(), weights.flatten().to_numpy()


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; of equal scores, the first places."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])


def _best_of_block(k: int):
    def work(queries: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("row_id")
        item_ids = items.column("row_id").to_numpy()
        place, term, weight = _entries(items)
        order = np.argsort(term, kind="stable")
        place, weight = place[order], weight[order]
        terms, starts = np.unique(term[order], return_index=True)
        postings = {t: slice(a, b) for t, a, b in zip(terms.tolist(), starts, [*starts[1:], len(order)])}
        found = []
        row, term, factor = _entries(queries)
        cuts = np.searchsorted(row, np.arange(queries.num_rows + 1))
        for query, start, stop in zip(queries.column("row_id").to_pylist(), cuts[:-1], cuts[1:]):
            scores = np.zeros(len(item_ids), np.int64)
            for t, w in zip(term[start:stop].tolist(), factor[start:stop]):
                if t in postings:
                    scores[place[postings[t]]] += w * weight[postings[t]]
            own = [np.searchsorted(item_ids, query, side) for side in ("left", "right")]
            best = highest(scores, k + int(own[1] - own[0]))
            best = best[(best < own[0]) | (best >= own[1])]
            best = best[highest(scores[best], k)]
            found.append((np.full(len(best), query), item_ids[best], scores[best]))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["query_id", "row_id", "score"])
    return work


def top_matches(queries: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` items with the highest inner product for each query, ties to the smaller id.

    Both tables hold an id in their first column and ``weights``, a map from term to whole number.
    Returns ``query_id, rank`` (from 1), the item's id under its own name, and ``score``. An item
    with the query's id is the query itself and never a match; items that share no term score 0,
    and an empty map is a vector like any other. Rows with a null id or map take no part, null weights are 0.
    Repeated items rank each; of queries that share an id, one with the smallest weights is kept.
    Scores are 64-bit sums. Other columns are ignored.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.select(F.col(rows.columns[0]).cast("long").alias("row_id"), "weights").dropna()
        entries = F.array_sort(F.filter(F.map_entries("weights"), lambda e: e["value"].isNotNull()))
        rows = rows.select("row_id", F.transform(entries, lambda e: e["key"].cast("long")).alias("terms"),
                           F.transform(entries, lambda e: e["value"].cast("long")).alias("weights"))
        if name == "queries":
            rows = rows.groupBy("row_id").agg(F.min(F.struct("terms", "weights")).alias("row")).select("row_id", "row.*")
        return stored(rows, name)

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row once for every block of the other side."""
        return (rows.withColumn(own, F.pmod(F.monotonically_increasing_id(), F.lit(own_blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))))

    asked, held = side(queries, "queries"), side(items, "items")
    query_blocks, item_blocks = -(-asked.count() // QUERY_ROWS) or 1, -(-held.count() // ITEM_ROWS) or 1
    block = ["query_block", "item_block"]
    best = (dealt(asked, *block[:1], query_blocks, *block[1:], item_blocks).groupBy(*block)
            .cogroup(dealt(held, *block[1:], item_blocks, *block[:1], query_blocks).groupBy(*block))
            .applyInArrow(_best_of_block(k), "query_id long, row_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "row_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("row_id").alias(items.columns[0]), "score"))
