"""Jobs over the message logs: decoding, quarantine, redelivery, windows and metric publishing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.dates import epoch_to_iso
from cardrisk.operators import monitoring
from cardrisk.plans.scoring import decodable, decoded_messages, distinct_messages, quarantine_rows
from cardrisk.schemas import METRIC_TABLE_SCHEMA
from cardrisk.session import fresh_path, stored
from cardrisk.sources.delimited import type_metric_reports
from cardrisk.sources.protobuf_codec import decode_metrics, encode_metrics, wire_defaults
from cardrisk.sources.sinks import append_messages
from cardrisk.sources.tables import read_table

TXN_LOG = "transactions"
METRIC_LOG = "metrics"


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_messages")


def transaction_records(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct decodable transaction messages as typed record columns (``columns``, or all 36)."""
    return decodable(decoded_messages(_messages(spark, folder), columns)).drop("payload_bytes")


def decode_transaction_messages(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """As :func:`transaction_records`; undecodable messages are appended to a quarantine with the reason.

    The quarantine is a Parquet folder, a new one below the shared folder without
    ``quarantine_path``. The log is decoded once, into shared storage.
    """
    decoded = stored(decoded_messages(_messages(spark, folder)), "decoded-log")
    quarantine_rows(decoded).write.mode("append").parquet(quarantine_path or fresh_path(spark, "message-quarantine"))
    return decodable(decoded).drop("payload_bytes")


def decode_transaction_messages_wire_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`transaction_records`, absent integers as 0 and absent text as ''."""
    return wire_defaults(transaction_records(spark, folder))


def metric_rows(metric_messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decode distinct metric messages; ``test_time`` as UTC ISO text, ``_error`` on undecodable ones.

    ``dedupe=False`` takes messages that are already one row per id (a deduplicated stream).
    """
    unique = distinct_messages(metric_messages) if dedupe else metric_messages
    sized = unique.withColumn("payload_bytes", F.length("payload").cast("bigint"))
    decoded = decode_metrics(sized, ("message_id", "publish_time", "payload_bytes"))
    return decoded.withColumns({"test_time_epoch": F.col("test_time"),
                                "test_time": epoch_to_iso(F.col("test_time"))})


def logged_metrics(metric_messages: DataFrame) -> DataFrame:
    """The rows the metric log appends: decodable messages in the metrics table layout."""
    return metric_rows(metric_messages).filter(F.col("_error").isNull()).select(*METRIC_TABLE_SCHEMA.fieldNames())


def log_metric_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the metric log over all of ``metric_messages``."""
    return logged_metrics(read_table(spark, folder, "metric_messages"))


def metric_wide_by_test(spark: SparkSession, folder: str) -> DataFrame:
    """Logged metrics pivoted to one row per test run and model, one column per metric name."""
    metrics = metric_rows(read_table(spark, folder, "metric_messages")).filter(F.col("_error").isNull())
    return monitoring.metric_wide(metrics)


def quarantine(txn_messages: DataFrame, metric_messages: DataFrame) -> DataFrame:
    """Undecodable messages of both logs with the reason and payload size."""
    txn = quarantine_rows(decoded_messages(txn_messages, ("trans_id",)))
    met = quarantine_rows(metric_rows(metric_messages), METRIC_LOG)
    return txn.unionByName(met)


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine(_messages(spark, folder), read_table(spark, folder, "metric_messages"))


def dedupe_redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message id of each log, with the number of deliveries."""
    def per_log(df: DataFrame, log: str) -> DataFrame:
        return df.groupBy("message_id").agg(
            F.any_value("publish_time").alias("publish_time"), F.any_value("payload").alias("payload"),
            F.count(F.lit(1)).alias("copies")).select(F.lit(log).alias("log"), "message_id", "publish_time",
                                                      "payload", "copies")
    return per_log(_messages(spark, folder), TXN_LOG).unionByName(
        per_log(read_table(spark, folder, "metric_messages"), METRIC_LOG))


def message_tumbling_windows(spark: SparkSession, folder: str, seconds: int = 60) -> DataFrame:
    """Each distinct transaction message with its fixed publish-time window."""
    return monitoring.tumbling_windows(_messages(spark, folder), seconds)


def feature_drift_psi(spark: SparkSession, folder: str) -> DataFrame:
    """Daily drift of the type mix of decoded messages against the fitted shares."""
    return monitoring.type_mix_drift(transaction_records(spark, folder, ("type",)))


def approx_report_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate report delay quantiles per channel."""
    return monitoring.approx_report_delay_quantiles(read_table(spark, folder, "fraud_reports"),
                                                    transaction_records(spark, folder, ("trans_id",)))


def publish_metrics(metrics: DataFrame, log_path: str) -> None:
    """Encode metric rows as Metric payloads and append them to the message log at ``log_path``."""
    append_messages(encode_metrics(metrics), log_path)


def typed_metric_reports(reports: DataFrame) -> DataFrame:
    """Report rows that parse, the value rounded to a 32-bit float and widened back."""
    typed = type_metric_reports(reports)
    return typed.filter(F.col("_reject").isNull()).drop("_reject").withColumn(
        "metric_value", F.col("metric_value").cast("float").cast("double"))


def rejected_metric_reports(reports: DataFrame) -> DataFrame:
    """Report rows that do not parse, with the reason."""
    return type_metric_reports(reports).filter(F.col("_reject").isNotNull()).select(
        *reports.columns, F.col("_reject").alias("reason"))


def publish_metric_reports(spark: SparkSession, folder: str, log_path: str | None = None,
                           rejects_path: str | None = None) -> DataFrame:
    """Type the raw metric report rows, encode each as a Metric and append it to a metric log.

    Rows that do not parse are appended, with the reason, to a Parquet report at
    ``rejects_path``; both folders default to new ones below the shared folder.
    """
    reports = read_table(spark, folder, "metric_reports")
    typed = typed_metric_reports(reports)
    publish_metrics(typed, log_path or fresh_path(spark, "metric-message-log"))
    rejected_metric_reports(reports).write.mode("append").parquet(
        rejects_path or fresh_path(spark, "metric-report-rejects"))
    return encode_metrics(typed, ("metric", "metric_value", "test_time")).select(
        "metric", "metric_value", "test_time", "payload")


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.

DEDUPE_REDELIVERED_MESSAGES_SQL = """
SELECT 'transactions' AS log, message_id, any_value(publish_time) AS publish_time,
       any_value(payload) AS payload, count(*) AS copies
FROM txn_messages GROUP BY message_id
UNION ALL
SELECT 'metrics' AS log, message_id, any_value(publish_time) AS publish_time,
       any_value(payload) AS payload, count(*) AS copies
FROM metric_messages GROUP BY message_id
"""

MESSAGE_TUMBLING_WINDOWS_SQL = """
SELECT message_id, publish_time,
       make_timestamp(CAST(floor(epoch_us(publish_time) / 60000000) AS BIGINT) * 60000000) AS window_start,
       make_timestamp(CAST(floor(epoch_us(publish_time) / 60000000) AS BIGINT) * 60000000 + 60000000) AS window_end
FROM (SELECT message_id, any_value(publish_time) AS publish_time FROM txn_messages GROUP BY message_id)
"""
