"""Quality grades from a cumulative-link regression on hashed text.

One weight vector over hashed byte pairs and text shapes gives each text a position on a
line; ordered thresholds cut that line into grades. All thresholds share the weights, so a
few graded texts go far. The model yields the expected grade and, for each grade, the
probability of reaching it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.samples import labelled_texts
from cardrisk.llm.words import word_hashes

PER_GRADE = 2_000     # texts of each grade that a model is fitted on
BUCKETS = 2_048
SHAPES = 4
GRADES = 3


def grade() -> Column:
    """0 for poor texts, 1 for good but toxic ones, 2 for good ones, from the labels' columns."""
    return F.when(F.col("quality") == 1, F.when(F.coalesce("toxic", F.lit(0)) == 1, 1).otherwise(2)).when(F.col("quality") == 0, 0)


def features(text: bytes) -> np.ndarray:
    """Hashed byte pairs as square roots of their shares, and the shares of repeated words, capitals and marks."""
    out = np.zeros(BUCKETS + SHAPES, np.float32)
    if len(text) < 2:
        return out
    data = np.frombuffer(text, np.uint8)
    pairs = (data[:-1].astype(np.uint32) * np.uint32(40_503) + data[1:] * np.uint32(2_654_435_761)) >> np.uint32(21)
    out[:BUCKETS] = np.sqrt(np.bincount(pairs, minlength=BUCKETS) / len(pairs))
    words = word_hashes(text)
    if len(words) > 1:
        out[BUCKETS] = np.mean(words[1:] == words[:-1])
    counts = np.bincount(data, minlength=128)
    out[BUCKETS + 1] = counts[65:91].sum() / len(data)
    out[BUCKETS + 2] = (counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()) / len(data)
    out[BUCKETS + 3] = min(1.0, len(words) * 4 / len(data))
    return out


@dataclass(frozen=True)
class GradeModel:
    """Shared weights and ordered thresholds: P(grade >= k) = sigmoid(text . weights - thresholds[k - 1])."""
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: bytes) -> np.ndarray:
        """Probability of reaching each grade above 0."""
        return 1 / (1 + np.exp(-np.clip(features(text) @ self.weights - self.thresholds, -30, 30)))


def fit_grades(sample: pd.DataFrame, steps: int = 300, ridge: float = 1e-3) -> GradeModel:
    """Fit ``text, label`` rows by gradient steps on the ordinal likelihood.

    Grades without any text keep their threshold next to the neighbouring one. Without rows,
    every text has even odds.
    """
    thresholds = np.linspace(-1, 1, GRADES - 1)
    if sample.empty:
        return GradeModel(np.zeros(BUCKETS + SHAPES), np.zeros(GRADES - 1))
    x = np.stack([features(bytes(t)) for t in sample["text"]])
    y = sample["label"].to_numpy()
    middle, spread = x.mean(axis=0), x.std(axis=0) + 1e-2
    x = (x - middle) / spread
    reached = (y[:, None] > np.arange(GRADES - 1)).astype(np.float32)
    balance = (1 / np.bincount(y, minlength=GRADES).clip(1))[y]
    balance = (balance / balance.sum())[:, None]
    weights, moves = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for _ in range(steps):
        odds = 1 / (1 + np.exp(-np.clip((x @ weights)[:, None] - thresholds, -30, 30)))
        wrong = (odds - reached) * balance
        moves = 0.9 * moves - 0.02 * (x.T @ wrong.sum(axis=1) + ridge * weights)
        weights = (weights + moves).astype(np.float32)
        thresholds = np.maximum.accumulate(thresholds + 0.5 * wrong.sum(axis=0))
    weights = weights / spread
    return GradeModel(weights, thresholds + middle @ weights)


def fitted_grades(docs: DataFrame, labels: DataFrame, per_grade: int = PER_GRADE) -> GradeModel:
    """A model fitted on at most ``per_grade`` labelled texts of each grade."""
    return fit_grades(labelled_texts(docs, labels, grade(), per_grade, GRADES))


def with_grades(docs: DataFrame, model: GradeModel) -> DataFrame:
    """Add ``grades``: the expected grade and ``good``, the probability of a grade above 0.

    Every row is scored by its whole text; null counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected double, good double")
    def graded(texts: pd.Series) -> pd.DataFrame:
        tails = np.array([shared.value.tails(text or b"") for text in texts]).reshape(-1, GRADES - 1)
        return pd.DataFrame({"expected": tails.sum(axis=1), "good": tails[:, 0]})

    return docs.withColumn("grades", graded(F.col("text").cast("binary")))


def graded_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Grade every row: ``doc_id, expected_grade, p_good, kept``, with texts under ``least`` not kept."""
    return (with_grades(docs.select("doc_id", "text"), fitted_grades(docs, labels))
            .select("doc_id", F.col("grades.expected").alias("expected_grade"), F.col("grades.good").alias("p_good"),
                    (F.col("grades.good") >= least).alias("kept")))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose probability of a grade above 0 is at least ``least``, columns unchanged."""
    model = fitted_grades(docs, labels)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("text"))
    return with_grades(rows, model).where(F.col("grades.good") >= least).select("row.*")
