"""Logistic risk scores as column expressions.

A model is an intercept and one weight per feature in :data:`FEATURE_COLUMNS` order.
``p = 1 / (1 + exp(-(b + sum(w[i] * x[i]))))``; any null feature gives a null score.
The blacklist flags are not model inputs and never change a score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.schemas import FEATURE_COLUMNS


@dataclass(frozen=True)
class LogisticModel:
    release_id: int
    intercept: float
    weights: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.weights) != len(FEATURE_COLUMNS):
            raise ValueError(f"a model needs {len(FEATURE_COLUMNS)} weights, got {len(self.weights)}")


def logistic(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def model_score(model: LogisticModel, features: list[str] = FEATURE_COLUMNS) -> Column:
    """The score of one fixed model, with its parameters inlined as literals."""
    z = F.lit(float(model.intercept))
    for w, name in zip(model.weights, features):
        z = z + F.lit(float(w)) * F.col(name).cast("double")
    return logistic(z)


def column_model_score(intercept: Column, weights: Column, features: list[str] = FEATURE_COLUMNS) -> Column:
    """The score when each row carries its own model (``intercept`` double, ``weights`` array)."""
    z = intercept
    for i, name in enumerate(features):
        z = z + F.element_at(weights, i + 1) * F.col(name).cast("double")
    return logistic(z)


def load_release(releases: DataFrame, release_id: int) -> LogisticModel:
    """Read one release's parameters from the registry; an unknown id fails."""
    rows = releases.filter(F.col("release_id") == F.lit(int(release_id))).select(
        "release_id", "intercept", "weights").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"model release {release_id} is {'not registered' if not rows else 'registered twice'}")
    r = rows[0]
    return LogisticModel(int(r.release_id), float(r.intercept), tuple(float(w) for w in r.weights))


def score(df: DataFrame, model: LogisticModel, out: str = "is_fraud_prediction") -> DataFrame:
    """Add the fraud probability of one model."""
    return df.withColumn(out, model_score(model))
