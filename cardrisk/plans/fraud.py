"""Jobs that learn from confirmed fraud: synthetic training rows, calibrated scores, risk by association."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.scoring import load_release, model_score
from cardrisk.operators import calibration, counterparty, oversample
from cardrisk.plans.evaluation import featured_messages, labels, training_rows
from cardrisk.session import fresh_path, stored
from cardrisk.sources.tables import read_table


def oversample_minority_frauds(spark: SparkSession, folder: str, k: int = 5, report_path: str | None = None) -> DataFrame:
    """New fraud rows between each confirmed fraud and its ``k`` nearest others, for training.

    Whether they help is reported at ``report_path`` (a new folder below the shared folder without
    it): the held-out AUC of models trained with and without synthetic rows.
    """
    rows = stored(training_rows(spark, folder), "labelled-rows")
    oversample.oversampling_gain(rows, "trans_id", k).write.parquet(report_path or fresh_path(spark, "oversampling-report"))
    return oversample.synthetic_rows(rows.where("label"), ["trans_id", "card_id"], k=k)


def calibrated_scores(spark: SparkSession, folder: str, release_id: int = 1, store: str | None = None) -> DataFrame:
    """Every message's score by one release, and the fraud probability that such scores had in the past.

    The fitted function is written to ``store`` (a new folder below the shared folder without
    it); :func:`cardrisk.operators.calibration.calibrate` applies it to later scores.
    """
    model = load_release(read_table(spark, folder, "model_releases"), release_id)
    scored = stored(featured_messages(spark, folder).select("message_id", "trans_id", model_score(model).alias("is_fraud_prediction")),
                    "scored-messages")
    labelled = scored.join(labels(spark, folder).select("trans_id", "is_fraud"), "trans_id")
    store = store or fresh_path(spark, "calibration")
    calibration.fit_calibration(labelled, "is_fraud_prediction", "is_fraud").write.parquet(store)
    return calibration.calibrate(scored, spark.read.parquet(store)).select("message_id", "trans_id", "is_fraud_prediction", "calibrated")


def counterparty_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How closely each account is tied to confirmed fraud through the partner accounts it deals with."""
    frauds = labels(spark, folder).where(F.col("is_fraud"))
    return counterparty.counterparty_risk(read_table(spark, folder, "bank_txns"), frauds)
