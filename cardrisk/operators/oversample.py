"""Synthetic minority rows for training, and whether they help."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.operators import evaluation, models
from cardrisk.operators.neighbours import nearest_neighbours
from cardrisk.schemas import FEATURE_COLUMNS
from cardrisk.session import stored

HELD_OUT_SHARE = 4  # one transaction in this many


def synthetic_rows(minority: DataFrame, keys: Sequence[str], features: Sequence[str] = FEATURE_COLUMNS, k: int = 5) -> DataFrame:
    """One new row between each row and each of its ``k`` nearest others.

    Returns the row's ``keys``, ``rank``, ``neighbour_`` keys, ``distance``, ``gap`` (random, from 0
    to below 1, drawn anew for each row) and features that lie that share of the way to the
    neighbour. Features must not be null.
    """
    rows = stored(minority.select(*keys, F.array(*[F.col(f).cast("double") for f in features]).alias("features"))
                  .withColumn("row_id", F.monotonically_increasing_id()), "minority-rows")
    theirs = rows.select(F.col("row_id").alias("neighbour"), F.col("features").alias("towards"), *[F.col(c).alias(f"neighbour_{c}") for c in keys])
    paired = nearest_neighbours(rows, k).join(rows, "row_id").join(theirs, "neighbour").withColumn("gap", F.rand())
    between = [(F.col("features")[i] + F.col("gap") * (F.col("towards")[i] - F.col("features")[i])).alias(f) for i, f in enumerate(features)]
    return paired.select(*keys, "rank", *[f"neighbour_{c}" for c in keys], "distance", "gap", *between)


def oversampling_gain(rows: DataFrame, key: str, k: int = 5) -> DataFrame:
    """Held-out AUC and log loss of models trained without and with synthetic positive rows.

    ``rows`` have ``key``, the features and a boolean ``label``. Rows are held out by key, and the
    synthetic rows come from the training rows alone. One row per model: ``oversampled``, ``rows``
    and ``positives`` held out, ``auc`` and ``log_loss``.
    """
    held_out = F.pmod(F.xxhash64(key), F.lit(HELD_OUT_SHARE)) == 0
    train = stored(rows.where(~F.coalesce(held_out, F.lit(False))), "training-rows")
    columns = [*FEATURE_COLUMNS, "label"]
    added = stored(synthetic_rows(train.where("label"), [key], k=k).withColumn("label", F.lit(True)).select(columns), "synthetic-rows")
    as_double = [F.col(f).cast("double").alias(f) for f in FEATURE_COLUMNS]
    fitted = [(number, *models.train_logistic(part)) for number, part in
              enumerate([train.select(*as_double, "label"), train.select(*as_double, "label").union(added)])]
    contenders = rows.sparkSession.createDataFrame(fitted, "release_id long, intercept double, weights array<double>")
    scored = models.score_all_releases(rows.where(held_out), contenders)
    return evaluation.auc_and_log_loss(scored, ["release_id"]).select((F.col("release_id") == 1).alias("oversampled"), "rows", "positives", "auc", "log_loss")
