"""Mix sources to target weights: exact block quotas, split over output shards by a random tree.

Each source is cut into blocks of documents. Its target number of words decides how many
blocks are drawn from a random order of them, once or twice, the last one in part. A
binary tree then deals these quotas to the output shards: at each node, the number of
blocks of every source that go left is a multivariate hypergeometric draw, so each shard
is a fair sample of the mix and the shares still add up exactly. Each shard takes its own
part of each source's drawn blocks and orders the documents at random.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.session import stored

WEIGHTS = (5.0, 2.0, 1.0)


@dataclass(frozen=True)
class MixSettings:
    """What the mix should be: total size, cap per source, and how it is dealt.

    ``total`` and ``cap`` are multiples of all words and of a source's words; a document is
    taken at most ``ceil(cap)`` times. A shard holds about ``shard_words`` of the mix.
    """
    weights: tuple[float, ...] = WEIGHTS
    total: float = 1.5
    cap: float = 2.0
    shard_words: int = 10_000_000
    block_words: int = 1_000_000
    seed: int = 17


def word_count(text: Column) -> Column:
    """Number of runs without ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _order(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def source_targets(sized: DataFrame, settings: MixSettings) -> DataFrame:
    """Weigh the sources in code-point order, null last, and set each one's target words.

    A target stops at ``cap`` times the source's words; what is left over is shared again by
    weight among the rest until no target is above its cap. Returns ``source, place,
    source_size, target, blocks``.
    """
    sums = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    ranked = sums.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weights = F.array(*[F.lit(w) for w in settings.weights])
    weighed = stored(ranked.withColumn("weight", F.get(weights, F.col("place") % len(settings.weights)))
                     .withColumn("most", F.col("source_size") * F.lit(settings.cap)), "weights")
    whole = weighed.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0] * settings.total
    level, capped = 0.0, -1
    while True:
        full = F.col("most") <= F.col("weight") * level
        held = weighed.agg(F.count_if(full), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if held[0] == capped or not held[2]:
            break
        capped, level = held[0], (whole - (held[1] or 0.0)) / held[2]
    return stored(weighed.select(
        "source", "place", "source_size", F.least("most", F.col("weight") * F.lit(level)).alias("target"),
        F.ceil(F.greatest("source_size", F.lit(1)) / settings.block_words).alias("blocks")), "targets")


def split_quotas(quotas: pd.DataFrame, first: int, last: int, leaf: int, seed: int) -> pd.DataFrame:
    """Split block quotas (``place, blocks``) over shards ``first`` to ``last`` (exclusive).

    Recursion ends at ranges of ``leaf`` shards. Each node draws from a generator seeded by
    its own range, so reruns and retried tasks agree.
    """
    if last - first <= leaf:
        return quotas.assign(first=first, last=last)
    middle = first + leaf * ((last - first + leaf - 1) // leaf // 2)
    counts = quotas["blocks"].to_numpy()
    goes_left = round(counts.sum() * (middle - first) / (last - first))
    rng = np.random.default_rng([seed, first, last])
    left = rng.multivariate_hypergeometric(counts, goes_left, method="marginals")
    halves = [(quotas.assign(blocks=left), first, middle), (quotas.assign(blocks=counts - left), middle, last)]
    return pd.concat([split_quotas(part[part["blocks"] > 0], a, b, leaf, seed) for part, a, b in halves])


def shard_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Blocks of each source per shard, in two steps so that the lower tree runs in parallel."""
    schema = "place int, blocks long, first int, last int"
    leaf = max(1, int(shards ** 0.5))

    def upper(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("place")[["place", "blocks"]]
        return split_quotas(part, 0, shards, leaf, seed)

    def lower(part: pd.DataFrame) -> pd.DataFrame:
        first, last = int(part["first"].iloc[0]), int(part["last"].iloc[0])
        return split_quotas(part.sort_values("place")[["place", "blocks"]], first, last, 1, seed)

    top = quotas.withColumn("tree", F.lit(0)).groupBy("tree").applyInPandas(upper, schema)
    return top.groupBy("first").applyInPandas(lower, schema).select("place", "blocks", F.col("first").alias("shard"))


def draw_blocks(sized: DataFrame, targets: DataFrame, settings: MixSettings) -> DataFrame:
    """``place, block, draws``: the shards that take each block, and up to which document."""
    rows = sized.join(targets.select(F.col("source").alias("of"), "place", "target", "source_size", "blocks"),
                      F.col("source").eqNullSafe(F.col("of")))
    rows = rows.select("place", "size", "order", F.pmod("order", "blocks").alias("block"))
    words = rows.groupBy("place", "block").agg(F.sum("size").alias("words"))
    passes = F.explode(F.sequence(F.lit(0), F.lit(int(np.ceil(settings.cap)) - 1))).alias("pass")
    turn = Window.partitionBy("place", "pass").orderBy(F.xxhash64(F.lit(settings.seed), "place", "block", "pass"), "block")
    lined = (words.join(targets.select("place", "target", "source_size"), "place")
             .select("*", passes)
             .withColumn("quota", F.col("target") - F.col("pass") * F.col("source_size"))
             .where("quota > 0")
             .withColumn("before", F.sum("words").over(turn.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("left", F.col("quota") - F.coalesce("before", F.lit(0)))
             .where("left > 0 AND words > 0"))
    lined = stored(lined.select("place", "block", "pass", "left", (F.col("words") > F.col("left")).alias("cut")), "drawn")
    # The last block of a source is taken up to the document that comes closest to the target.
    within = Window.partitionBy("place", "pass").orderBy("order").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (rows.join(lined.where("cut"), ["place", "block"])
            .withColumn("upto", F.sum("size").over(within))
            .where(F.col("upto") - F.col("size") / 2 <= F.col("left"))
            .groupBy("place", "block", "pass").agg(F.max("order").alias("end")))
    drawn = (lined.join(ends, ["place", "block", "pass"], "left").where("NOT cut OR end IS NOT NULL")
             .withColumn("nth", F.row_number().over(
                 Window.partitionBy("place").orderBy("pass", F.xxhash64(F.lit(settings.seed + 1), "block", "pass"), "block"))))
    words = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    shards = max(1, int(np.ceil(words / settings.shard_words)))
    shares = shard_quotas(drawn.groupBy("place").agg(F.count("*").alias("blocks")), shards, settings.seed)
    seats = (shares.select("place", "shard", F.explode(F.sequence(F.lit(1), F.col("blocks"))))
             .select("place", "shard", F.row_number().over(Window.partitionBy("place").orderBy("shard")).alias("nth")))
    return stored(drawn.join(seats, ["place", "nth"])
                  .groupBy("place", "block")
                  .agg(F.array_sort(F.collect_list(F.struct("pass", "shard", "end"))).alias("draws")), "draws")


def mix_plan(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Add to every row of ``doc_id, text, source`` how often and where the mix takes it.

    Returns ``doc_id, size, source_size, target`` and ``shards``, one entry per copy taken:
    none, one or two. ``size`` counts words, 0 for a null or empty text, which the mix may
    take or leave at no cost. A null source is a source of its own. Rows that repeat in
    full are taken alike. The same rows and settings always give the same plan.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _order(settings.seed).alias("order")), "sizes")
    targets = source_targets(sized, settings)
    return _placed(sized, targets, draw_blocks(sized, targets, settings)).select(
        "doc_id", "size", "source_size", "target", "shards")


def _placed(rows: DataFrame, targets: DataFrame, draws: DataFrame) -> DataFrame:
    taken = F.filter("draws", lambda d: d["end"].isNull() | (F.col("order") <= d["end"]))
    return (rows.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("block", F.pmod("order", "blocks"))
            .join(draws, ["place", "block"], "left")
            .withColumn("shards", F.coalesce(F.transform(taken, lambda d: d["shard"]), F.array().cast("array<int>"))))


def mix_documents(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row per copy taken, dealt to shards in random order.

    Each output partition holds whole shards; inside a shard, documents are ordered at random.
    """
    columns = docs.columns
    keyed = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _order(settings.seed).alias("order"))
    sized = stored(keyed, "sizes")
    targets = source_targets(sized, settings)
    draws = draw_blocks(sized, targets, settings)
    rows = docs.select(F.struct(*columns).alias("row"), "source", _order(settings.seed).alias("order"))
    copies = _placed(rows, targets, draws).select("row", "order", F.posexplode("shards").alias("copy", "shard"))
    return (copies.repartition("shard")
            .sortWithinPartitions("shard", F.xxhash64(F.lit(settings.seed + 2), "order", "copy"))
            .select("row.*"))
