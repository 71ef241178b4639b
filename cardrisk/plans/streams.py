"""Query functions whose jobs write into tables that must exist first.

Each function creates the empty sink tables in a new folder below the shared
checkpoint folder, runs the library job over the given tables, and returns what the
job wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.functions.dates import compact_date, compact_date_prefix
from cardrisk.operators.arrivals import update_records
from cardrisk.operators.bursts import MIN_USES
from cardrisk.operators.flatten import flatten_tables
from cardrisk.plans import evaluation
from cardrisk.plans.scoring import append_results, run_scoring_batch, score_messages_job
from cardrisk.schemas import FRAUD_REPORT_SCHEMA, METRIC_TABLE_SCHEMA, RESULT_SCHEMA, SCORED_SCHEMA
from cardrisk.session import fresh_path
from cardrisk.sources.sinks import KEY_BUCKET, append_to_table, create_table
from cardrisk.sources.tables import read_bank_tables, read_table, stream_path
from cardrisk.streaming import jobs

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("log", T.StringType()), T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()), T.StructField("reason", T.StringType()),
    T.StructField("payload_bytes", T.LongType()),
])
LABEL_SCHEMA = T.StructType(
    [FRAUD_REPORT_SCHEMA["trans_id"], FRAUD_REPORT_SCHEMA["report_id"], FRAUD_REPORT_SCHEMA["card_id"],
     FRAUD_REPORT_SCHEMA["reported_at"], FRAUD_REPORT_SCHEMA["is_fraud"], FRAUD_REPORT_SCHEMA["channel"],
     T.StructField("reports", T.LongType())])
COUNTS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("messages", T.LongType()), T.StructField("blacklisted", T.LongType()),
    T.StructField("mean_score", T.DoubleType()),
])
LATEST_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()), T.StructField("version", T.StringType()),
    T.StructField("metric", T.StringType()), T.StructField("metric_value", T.DoubleType()),
    T.StructField("test_id", T.StringType()), T.StructField("test_time", T.StringType()),
    T.StructField("messages", T.LongType()),
])
USES_SCHEMA = T.StructType([
    T.StructField("card_id", T.LongType()), T.StructField("trans_id", T.LongType()), T.StructField("used_at", T.TimestampType()),
])
BURSTS_SCHEMA = T.StructType([
    T.StructField("card_id", T.LongType()), T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()), T.StructField("uses", T.LongType()),
])


# Key buckets of the label table, so each micro-batch's upsert rewrites only touched buckets.
# The batch result table is rescored whole on a rerun, so it stays a plain table.
UPSERT_BUCKETS = 16


def _table(spark: SparkSession, base: str, name: str, schema: T.StructType, bucket_keys: tuple[str, ...] = ()) -> str:
    table = f"{name}_{uuid.uuid4().hex[:10]}"
    create_table(spark, table, schema, f"{base}/{name}", bucket_keys=bucket_keys,
                 buckets=UPSERT_BUCKETS if bucket_keys else 0)
    return table


def _read(spark: SparkSession, table: str) -> DataFrame:
    spark.catalog.refreshTable(table)
    return spark.table(table).drop(KEY_BUCKET)


def score_transaction_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = fresh_path(spark, "score-stream")
    results = _table(spark, base, "results", SCORED_SCHEMA)
    quarantine = _table(spark, base, "quarantine", QUARANTINE_SCHEMA)
    jobs.await_all(jobs.score_transaction_stream(
        spark, stream_path(sf_dir, "txn_messages"), read_table(spark, sf_dir, "blacklist_lines"),
        read_table(spark, sf_dir, "model_releases"), results, f"{base}/checkpoint", quarantine))
    return _read(spark, results)


def score_transactions_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = fresh_path(spark, "score-batch")
    results = _table(spark, base, "results", SCORED_SCHEMA)
    quarantine = _table(spark, base, "quarantine", QUARANTINE_SCHEMA)
    run_scoring_batch(spark, read_table(spark, sf_dir, "txn_messages"), read_table(spark, sf_dir, "blacklist_lines"),
                      read_table(spark, sf_dir, "model_releases"), results, quarantine)
    return _read(spark, results)


def conform_result_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the scored messages to a table with exactly the 48 result columns, matched by name."""
    results = _table(spark, fresh_path(spark, "conformed"), "results", RESULT_SCHEMA)
    append_results(score_messages_job(spark, sf_dir), results)
    return _read(spark, results)


def fill_ground_truth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the message log into a result table and set its labels from the fraud reports."""
    results = _table(spark, fresh_path(spark, "labelled"), "results", SCORED_SCHEMA)
    append_results(score_messages_job(spark, sf_dir), results)
    return evaluation.fill_ground_truth(spark, sf_dir, results)


def incremental_flatten(spark: SparkSession, sf_dir: str, cutoff: str = "1999-07-01", table: str | None = None) -> DataFrame:
    """Add what is dated from ``cutoff`` on, or has no real date, to a table of flattened records.

    Without ``table``, a new one is first loaded with the records of everything dated earlier. Returns
    the records added and removed.
    """
    tables = read_bank_tables(spark, sf_dir)
    dates = {"bank_txns": compact_date(F.col("date")), "cards": compact_date_prefix(F.col("issued")),
             "loans": compact_date(F.col("date"))}
    arrived = {name: F.coalesce(date >= F.lit(cutoff).cast("date"), F.lit(True)) for name, date in dates.items()}
    if table is None:
        earlier = flatten_tables(tables | {name: tables[name].where(~new) for name, new in arrived.items()})
        table = _table(spark, fresh_path(spark, "flattened"), "records", earlier.schema, ("trans_id",))
        append_to_table(earlier, table)
    return update_records(table, tables, arrived)


def _registry(spark: SparkSession, sf_dir: str) -> str:
    """A registry table holding the releases of the folder, to which jobs append new ones."""
    releases = read_table(spark, sf_dir, "model_releases")
    registry = _table(spark, fresh_path(spark, "registry"), "model_releases", releases.schema)
    append_to_table(releases, registry)
    return registry


def train_fraud_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model on the labelled messages and append it to the registry as a new release."""
    return evaluation.train_fraud_model(spark, sf_dir, _registry(spark, sf_dir))


def retrain_and_promote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrain on reported and settled outcomes; append the model to the registry only if it beats all releases."""
    return evaluation.retrain_and_promote(spark, sf_dir, _registry(spark, sf_dir))


def log_metric_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = fresh_path(spark, "metric-stream")
    metrics = _table(spark, base, "metrics", METRIC_TABLE_SCHEMA)
    quarantine = _table(spark, base, "quarantine", QUARANTINE_SCHEMA)
    jobs.await_all(jobs.log_metric_stream(spark, stream_path(sf_dir, "metric_messages"), metrics, f"{base}/checkpoint",
                                          quarantine))
    return _read(spark, metrics)


def windowed_message_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = fresh_path(spark, "window-counts")
    counts = _table(spark, base, "counts", COUNTS_SCHEMA)
    jobs.await_all(jobs.windowed_message_counts_stream(
        spark, stream_path(sf_dir, "txn_messages"), read_table(spark, sf_dir, "blacklist_lines"),
        read_table(spark, sf_dir, "model_releases"), counts, f"{base}/checkpoint"))
    return _read(spark, counts)


def fraud_report_stream_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = fresh_path(spark, "label-stream")
    labels = _table(spark, base, "labels", LABEL_SCHEMA, ("trans_id",))
    jobs.await_all(jobs.fraud_report_stream_merge(spark, stream_path(sf_dir, "fraud_reports"), labels, f"{base}/checkpoint"))
    return _read(spark, labels)


def card_burst_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cards used three times or more with at most an hour between uses, from the message log as a stream."""
    base = fresh_path(spark, "card-bursts")
    uses = _table(spark, base, "uses", USES_SCHEMA)
    alerts = _table(spark, base, "alerts", BURSTS_SCHEMA, ("card_id",))
    jobs.await_all(jobs.card_burst_alerts_stream(spark, stream_path(sf_dir, "txn_messages"), uses, alerts, f"{base}/checkpoint"))
    return _read(spark, alerts).where(F.col("uses") >= MIN_USES)


def metric_stream_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = fresh_path(spark, "metric-latest")
    latest = _table(spark, base, "latest", LATEST_SCHEMA)
    jobs.await_all(jobs.metric_stream_latest(spark, stream_path(sf_dir, "metric_messages"), latest, f"{base}/checkpoint"))
    return _read(spark, latest)


def model_hot_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = fresh_path(spark, "hot-reload")
    out = f"{base}/scores"
    jobs.await_all(jobs.model_hot_reload_stream(
        spark, stream_path(sf_dir, "txn_messages"), lambda: read_table(spark, sf_dir, "model_releases"), out,
        f"{base}/checkpoint"))
    return spark.read.parquet(out).drop("batch_id")


def model_release_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return jobs.model_release_usage(model_hot_reload(spark, sf_dir))
