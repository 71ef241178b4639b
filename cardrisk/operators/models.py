"""The model registry: scoring by release, release validity in time, and training.

Registered models are logistic: an intercept and seven weights. The registry is a
small table (one row per release), so its rows are read as model parameters; the
rows being scored never leave their partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cardrisk.functions.scoring import column_model_score
from cardrisk.operators.evaluation import log_loss_term
from cardrisk.operators.joins import bounded_broadcast
from cardrisk.schemas import FEATURE_COLUMNS

# The registry is broadcast only while it stays this small.
REGISTRY_MAX_ROWS = 100_000
# Releases scored side by side in one pass; their parameters are inlined in the plan.
RELEASES_PER_PASS = 1_000


def score_with_release_column(df: DataFrame, releases: DataFrame, release_col: str = "release_id",
                              out: str = "is_fraud_prediction") -> DataFrame:
    """Score each row with the release named in its ``release_col``; null release gives a null score."""
    params = releases.select(F.col("release_id").alias("_rid"), F.col("intercept").alias("_b"),
                             F.col("weights").alias("_w"))
    joined = df.join(bounded_broadcast(params, REGISTRY_MAX_ROWS), F.col(release_col) == F.col("_rid"), "left")
    return joined.withColumn(out, column_model_score(F.col("_b"), F.col("_w"))).drop("_rid", "_b", "_w")


def score_all_releases(df: DataFrame, releases: DataFrame, out: str = "score") -> DataFrame:
    """Every row scored by every registered release, one output row per (row, release).

    The parameters of up to :data:`RELEASES_PER_PASS` releases become one literal array that
    each row expands, so no join pairs the tables; a larger registry takes several passes
    over the rows. The output is the rows times the releases, as evaluating every release requires.
    """
    rows = releases.select("release_id", "intercept", "weights").collect()
    passes = [_scored_by(df, rows[i:i + RELEASES_PER_PASS], out) for i in range(0, max(1, len(rows)), RELEASES_PER_PASS)]
    return reduce(DataFrame.unionByName, passes)


def _scored_by(df: DataFrame, rows: list[Row], out: str) -> DataFrame:
    models = F.array(*[
        F.struct(F.lit(int(r.release_id)).cast("bigint").alias("release_id"), F.lit(float(r.intercept)).alias("b"),
                 F.array(*[F.lit(float(w)) for w in r.weights]).alias("w"))
        for r in rows
    ])
    expanded = df.withColumn("_m", F.explode(models))
    return expanded.withColumn("release_id", F.col("_m.release_id")).withColumn(
        out, column_model_score(F.col("_m.b"), F.col("_m.w"))).drop("_m")


def release_intervals(releases: DataFrame) -> DataFrame:
    """Per group, when each release is current: from its release time to the next release's.

    Releases at the same time are ordered by id, so the greatest id wins. The window
    runs over the registry, one small partition per experiment group.
    """
    order = Window.partitionBy("group_name").orderBy("released_at", "release_id")
    return releases.select("group_name", "release_id", "released_at").withColumn(
        "valid_until", F.lead("released_at").over(order)).withColumnRenamed("released_at", "valid_from")


def current_release(df: DataFrame, releases: DataFrame, at: str = "window_start",
                    group_col: str = "group_name") -> DataFrame:
    """Add ``release_id``: the group's release current at time ``at`` (null before its first).

    Intervals of one group never overlap, so each row matches at most one interval:
    an equi-join on the group with a range condition, against a broadcast registry.
    """
    iv = release_intervals(releases).select(
        F.col("group_name").alias("_g"), F.col("release_id"), "valid_from", "valid_until")
    cond = ((F.col(group_col) == F.col("_g")) & (F.col("valid_from") <= F.col(at))
            & (F.col("valid_until").isNull() | (F.col(at) < F.col("valid_until"))))
    return df.join(bounded_broadcast(iv, REGISTRY_MAX_ROWS), cond, "left").drop("_g", "valid_from", "valid_until")


def train_logistic(labelled: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, label: str = "label",
                   max_iter: int = 200) -> tuple[float, list[float]]:
    """Fit an unregularized logistic model by maximum likelihood (distributed L-BFGS)."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    data = VectorAssembler(inputCols=list(features), outputCol="_features").transform(
        labelled.select(*[F.col(f).cast("double") for f in features], F.col(label).cast("double").alias("_y")))
    lr = LogisticRegression(featuresCol="_features", labelCol="_y", regParam=0.0, elasticNetParam=0.0,
                            standardization=True, maxIter=max_iter, tol=1e-10, family="binomial")
    model = lr.fit(data)
    return float(model.intercept), [float(w) for w in model.coefficients]


def training_summary(labelled: DataFrame, intercept: float, weights: Sequence[float], release_id: int,
                     label: str = "label") -> DataFrame:
    """One row: the model, the exact row and positive counts and the mean log loss."""
    z = F.lit(intercept)
    for w, f in zip(weights, FEATURE_COLUMNS):
        z = z + F.lit(w) * F.col(f).cast("double")
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    agg = labelled.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(label), 1)).alias("positives"),
                       F.avg(log_loss_term(p, F.col(label))).alias("log_loss"))
    return agg.select(
        F.lit(int(release_id)).cast("bigint").alias("release_id"), F.lit(float(intercept)).alias("intercept"),
        F.array(*[F.lit(float(w)) for w in weights]).alias("weights"),
        F.col("rows").cast("bigint"), F.col("positives").cast("bigint"), "log_loss")
