"""Calibrate scores to fraud probabilities by isotonic regression.

Spark ML pools the scores within partitions and then across them. The fitted function is a
table of steps, ``low, calibrated``: scores from ``low`` up to the next step take that value. A
function fitted on n labelled rows has at most about n ** (2/3) steps, usually far fewer.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.joins import bounded_broadcast


def fit_calibration(labelled: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """The steps of the never falling function of ``score`` with the least squared error against ``label``.

    Rows with a null score or label take no part; without any row there are no steps.
    """
    rates = (labelled.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(score).cast("double").alias("p"))
             .agg(F.avg(F.col(label).cast("double")).alias("rate"), F.count("*").cast("double").alias("rows")))
    steps = []
    if not rates.isEmpty():
        model = IsotonicRegression(featuresCol="p", labelCol="rate", weightCol="rows").fit(rates)
        for low, value in zip(model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()):
            if not steps or value > steps[-1][1]:
                steps.append((low, min(max(value, 0.0), 1.0)))
    return labelled.sparkSession.createDataFrame(steps, "low double, calibrated double")


def calibrate(scored: DataFrame, steps: DataFrame, score: str = "is_fraud_prediction") -> DataFrame:
    """Add ``calibrated``; scores below the first step take its value, null scores stay null."""
    lows = [row["low"] for row in steps.select("low").orderBy("low").collect()]
    if not lows:
        return scored.withColumn("calibrated", F.lit(None).cast("double"))
    named = steps.select("calibrated", F.array_position(F.lit(lows), F.col("low")).cast("double").alias("step"))
    if len(lows) == 1:
        placed = scored.withColumn("step", F.when(F.col(score).isNotNull(), 1.0))
    else:
        finder = Bucketizer(splits=[float("-inf"), *lows[1:], float("inf")], inputCol="known", outputCol="place", handleInvalid="keep")
        placed = finder.transform(scored.withColumn("known", F.coalesce(score, F.lit(float("-inf"))))).withColumn(
            "step", F.when(F.col(score).isNotNull(), F.col("place") + 1)).drop("known", "place")
    return placed.join(bounded_broadcast(named), "step", "left").drop("step")
