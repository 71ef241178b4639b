"""The scoring chain: decode, flag blacklists, hash accounts, derive features, score.

The same functions serve the batch job and the stream: they are stateless
projections and joins with small, size-checked sides, so transaction rows are never
shuffled after the message-id deduplication, and only the protobuf decoding leaves
the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.features import SHIPPED_CONSTANTS, FeatureConstants, make_features
from cardrisk.functions.scoring import LogisticModel, load_release, model_score
from cardrisk.operators.experiments import assign_hash
from cardrisk.schemas import RESULT_SCHEMA, SCORED_SCHEMA
from cardrisk.session import stored
from cardrisk.sources.blacklists import blacklist_verdict, read_blacklists
from cardrisk.sources.protobuf_codec import decode_transactions
from cardrisk.sources.sinks import append_to_table, conform, require_table, upsert_by_key
from cardrisk.sources.tables import read_table


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message id.

    Redelivered copies are identical in every column, so a key-only ``distinct`` over
    the envelope serves; it plans as a hash aggregate with a map-side combine, where
    keeping one copy per id would need a sort-based aggregate over the binary payload.
    """
    return messages.select("message_id", "publish_time", "payload").distinct()


def decoded_messages(messages: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct messages decoded into record columns (``columns``, or all), ``_error`` set on undecodable ones.

    ``payload_bytes`` (the payload length) is kept for the quarantine.
    """
    sized = distinct_messages(messages).withColumn("payload_bytes", F.length("payload").cast("bigint"))
    return decode_transactions(sized, ("message_id", "publish_time", "payload_bytes"), columns)


def decodable(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("_error").isNull()).drop("_error")


def undecodable(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("_error").isNotNull())


def score_records(records: DataFrame, lists: DataFrame, model: LogisticModel,
                  constants: FeatureConstants = SHIPPED_CONSTANTS, hash_key: str = "account_id") -> DataFrame:
    """Blacklist verdict, experiment hash, features and score for decoded records."""
    flagged = blacklist_verdict(records, lists)
    hashed = assign_hash(flagged, hash_key)
    featured = make_features(hashed, constants)
    return featured.withColumns({
        "is_fraud_prediction": model_score(model),
        "is_fraud": F.lit(None).cast("boolean"),
    })


def to_result_rows(scored: DataFrame, keep_keys: bool = True) -> DataFrame:
    """Conform scored rows to the result layout: decimals as double, ``account`` as text."""
    schema = SCORED_SCHEMA if keep_keys else RESULT_SCHEMA
    return conform(scored, schema, required_not_null=("trans_id",))


def score_messages(messages: DataFrame, blacklist_lines: DataFrame, releases: DataFrame, release_id: int = 1,
                   constants: FeatureConstants = SHIPPED_CONSTANTS, hash_key: str = "account_id") -> DataFrame:
    """Scored result rows (with ``message_id`` and ``publish_time``) of every decodable message."""
    model = load_release(releases, release_id)
    records = decodable(decoded_messages(messages))
    return to_result_rows(score_records(records, read_blacklists(blacklist_lines), model, constants, hash_key))


def conform_result_rows(scored: DataFrame) -> DataFrame:
    """Exactly the 48 result columns in table order; extra columns dropped, null trans_id fails."""
    return conform(scored, RESULT_SCHEMA, required_not_null=("trans_id",))


def append_results(scored: DataFrame, table: str) -> None:
    """Append scored rows to the existing result table by column name."""
    append_to_table(scored, table, required_not_null=("trans_id",))


def quarantine_rows(decoded: DataFrame, log: str = "transactions") -> DataFrame:
    """The undecodable messages of a log with the reason, as the quarantine table keeps them."""
    return undecodable(decoded).select(
        F.lit(log).alias("log"), "message_id", "publish_time", F.col("_error").alias("reason"),
        "payload_bytes")


def run_scoring_batch(spark: SparkSession, messages: DataFrame, blacklist_lines: DataFrame, releases: DataFrame,
                      result_table: str, quarantine_table: str | None = None, release_id: int = 1,
                      constants: FeatureConstants = SHIPPED_CONSTANTS, tag: str | None = None) -> None:
    """Score the whole message log once into ``result_table``; safe to rerun.

    Rows of message ids already in the table are replaced, never duplicated. The
    decoded log is stored once, so the result and the quarantine come from one decode.
    """
    require_table(spark, result_table)
    if quarantine_table:
        require_table(spark, quarantine_table)
    model = load_release(releases, release_id)
    decoded = stored(decoded_messages(messages), "decoded-log")
    scored = to_result_rows(score_records(decodable(decoded), read_blacklists(blacklist_lines), model, constants))
    upsert_by_key(scored, result_table, ["message_id"], tag)
    if quarantine_table:
        upsert_by_key(quarantine_rows(decoded), quarantine_table, ["log", "message_id"], tag)


def score_messages_job(spark: SparkSession, folder: str, release_id: int = 1) -> DataFrame:
    """Scored rows of the message log in ``folder`` (a DataFrame; nothing is written)."""
    return score_messages(read_table(spark, folder, "txn_messages"), read_table(spark, folder, "blacklist_lines"),
                          read_table(spark, folder, "model_releases"), release_id)


# The record columns that the verdict, the experiment hash, the features, the score and the reports read.
SCORING_COLUMNS = ("trans_id", "account_id", "district_id", "card_id", "date", "type", "amount", "a2", "a4",
                   "card_issued")


def score_facts(spark: SparkSession, folder: str, release_id: int = 1) -> DataFrame:
    """Scored messages with only the record columns that scoring reads, so the others are never decoded."""
    records = decodable(decoded_messages(read_table(spark, folder, "txn_messages"), SCORING_COLUMNS))
    return score_records(records, read_blacklists(read_table(spark, folder, "blacklist_lines")),
                         load_release(read_table(spark, folder, "model_releases"), release_id))
