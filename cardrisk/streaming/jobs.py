"""Structured Streaming jobs over the message logs and the fraud reports.

Every job reads a log folder as a stream, deduplicates redeliveries by message id in
the state store (with no watermark, so late messages are never dropped), and reuses
the batch operators unchanged. Sinks are exactly-once across restarts:

* appends are batch writes of each micro-batch into an existing Parquet table, which
  upserts may change between runs; a replayed batch replaces its own messages, or, in
  a table without message ids, adds only those of its files that are missing;
* continuously updated tables (labels, latest metrics, window counts) take the
  changed rows of each micro-batch and replace them by key, which a replayed batch
  repeats with the same result;
* hot-reload scoring writes each micro-batch to its own folder, overwritten on
  replay, and pins the registry snapshot it first used to the batch id.

``trigger`` is a ``DataStreamWriter.trigger`` keyword dict: ``{"availableNow": True}``
for a backfill that stops when the log is drained, ``{"processingTime": "60 seconds"}``
for a continuous run. Deduplication state grows with the number of message ids;
:data:`cardrisk.session.RECOMMENDED_CONF` names the RocksDB state store for that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardrisk.functions.features import SHIPPED_CONSTANTS, FeatureConstants, make_features
from cardrisk.functions.scoring import load_release
from cardrisk.operators import bursts, evaluation, models, monitoring
from cardrisk.operators.experiments import assign_hash, group_of
from cardrisk.plans.messages import metric_rows
from cardrisk.plans.scoring import decodable, quarantine_rows, score_records, to_result_rows
from cardrisk.schemas import ENVELOPE_SCHEMA, FRAUD_REPORT_SCHEMA, METRIC_TABLE_SCHEMA
from cardrisk.sources.blacklists import read_blacklists
from cardrisk.sources.protobuf_codec import decode_transactions
from cardrisk.sources.sinks import append_batch, append_to_table, begun_before, require_table, upsert_by_key

AVAILABLE_NOW = {"availableNow": True}
WINDOW_SECONDS = 60


def read_log_stream(spark: SparkSession, path: str, glob: str | None = None, schema=ENVELOPE_SCHEMA,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A message log folder (Parquet files of deliveries) as a stream.

    ``glob`` restricts the files read (``pathGlobFilter``), e.g. one table in a folder.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def deduplicated(stream: DataFrame) -> DataFrame:
    """One row per message id of a log stream.

    Every id stays in the state store, so a message is kept however late it arrives.
    """
    return stream.dropDuplicates(["message_id"])


def _decoded_stream(stream: DataFrame) -> DataFrame:
    sized = deduplicated(stream).withColumn("payload_bytes", F.length("payload").cast("bigint"))
    return decode_transactions(sized, ("message_id", "publish_time", "payload_bytes"))


def _append_batches(checkpoint: str, sinks: dict[str, Callable[[DataFrame], DataFrame]]
                    ) -> Callable[[DataFrame, int], None]:
    """Append each micro-batch once, as plain batch writes that later upserts can replace.

    ``sinks`` gives for each table the rows it takes from a decoded batch, which is
    computed once for all of them. A batch that was begun before (its marker exists) may
    be partly in the tables, so it replaces its own messages instead of appending. Tables
    without a ``message_id`` take each batch under a name of its own.
    """
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def write(batch: DataFrame, batch_id: int) -> None:
        again = begun_before(batch.sparkSession, f"{checkpoint}/begun/{batch_id}")
        batch = batch.persist()
        try:
            if again:
                batch.count()  # the stream's state must advance even if all rows are in the tables
            for table, rows in sinks.items():
                if "message_id" not in batch.sparkSession.table(table).columns:
                    append_batch(rows(batch), table, f"{stream}-{batch_id}")
                elif again:
                    upsert_by_key(rows(batch), table, ["message_id"], tag=f"b{batch_id}")
                else:
                    append_to_table(rows(batch), table)
        finally:
            batch.unpersist()
    return write


def _start(df: DataFrame, checkpoint: str, trigger: dict, batch: Callable[[DataFrame, int], None],
           mode: str = "append") -> StreamingQuery:
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode).trigger(**trigger)
    return w.foreachBatch(batch).start()


def score_transaction_stream(spark: SparkSession, log_path: str, blacklist_lines: DataFrame, releases: DataFrame,
                             result_table: str, checkpoint: str, quarantine_table: str | None = None,
                             glob: str | None = None, release_id: int = 1,
                             constants: FeatureConstants = SHIPPED_CONSTANTS, hash_key: str = "account_id",
                             trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Score the transaction log as it arrives and append result rows to ``result_table``.

    The result table must exist; rows are conformed to its columns by name. The
    blacklists are read and cached once when the query starts; each micro-batch
    joins the cached lists. Undecodable payloads go to ``quarantine_table``. Each
    message is deduplicated and decoded once for both tables.
    """
    require_table(spark, result_table)
    if quarantine_table:
        require_table(spark, quarantine_table)
    model = load_release(releases, release_id)
    lists = read_blacklists(blacklist_lines).persist()
    lists.count()

    def results(decoded: DataFrame) -> DataFrame:
        return to_result_rows(score_records(decodable(decoded), lists, model, constants, hash_key))

    sinks = {result_table: results}
    if quarantine_table:
        sinks[quarantine_table] = quarantine_rows
    decoded = _decoded_stream(read_log_stream(spark, log_path, glob))
    return _start(decoded, f"{checkpoint}/results", trigger, _append_batches(f"{checkpoint}/results", sinks))


def log_metric_stream(spark: SparkSession, log_path: str, metrics_table: str, checkpoint: str,
                      quarantine_table: str | None = None, glob: str | None = None,
                      trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Decode evaluation metrics as they arrive and append them to ``metrics_table``."""
    require_table(spark, metrics_table)
    if quarantine_table:
        require_table(spark, quarantine_table)
    rows = metric_rows(deduplicated(read_log_stream(spark, log_path, glob)), dedupe=False)
    sinks = {metrics_table: lambda decoded: decodable(decoded).select(*METRIC_TABLE_SCHEMA.fieldNames())}
    if quarantine_table:
        sinks[quarantine_table] = lambda decoded: quarantine_rows(decoded, "metrics")
    return _start(rows, f"{checkpoint}/metrics", trigger, _append_batches(f"{checkpoint}/metrics", sinks))


def _upsert_batches(table: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, table, keys, tag=f"b{batch_id}")
    return write


def windowed_message_counts_stream(spark: SparkSession, log_path: str, blacklist_lines: DataFrame,
                                   releases: DataFrame, counts_table: str, checkpoint: str,
                                   glob: str | None = None, release_id: int = 1, seconds: int = WINDOW_SECONDS,
                                   trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Per publish-time window: scored messages, blacklist hits and mean score, kept current by key.

    There is no watermark, so a late message updates its own window's row.
    """
    require_table(spark, counts_table)
    model = load_release(releases, release_id)
    lists = read_blacklists(blacklist_lines).persist()
    lists.count()
    decoded = _decoded_stream(read_log_stream(spark, log_path, glob))
    scored = score_records(decodable(decoded), lists, model)
    counts = monitoring.windowed_counts(scored, seconds)
    return _start(counts, checkpoint, trigger, _upsert_batches(counts_table, ["window_start"]), mode="update")


def fraud_report_stream_merge(spark: SparkSession, reports_path: str, label_table: str, checkpoint: str,
                              glob: str | None = None, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Keep one current label per transaction as reports arrive; upserted by trans_id.

    Redelivered reports are dropped by report id; the latest report is a max over
    (reported_at, report_id), so an older report arriving late never wins.
    """
    require_table(spark, label_table)
    reader = spark.readStream.schema(FRAUD_REPORT_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    labels = evaluation.latest_labels(reader.parquet(reports_path))
    return _start(labels, checkpoint, trigger, _upsert_batches(label_table, ["trans_id"]), mode="update")


def card_burst_alerts_stream(spark: SparkSession, log_path: str, uses_table: str, alerts_table: str, checkpoint: str,
                             glob: str | None = None, gap_seconds: int = bursts.BURST_GAP_SECONDS,
                             min_uses: int = bursts.MIN_USES, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Keep ``alerts_table`` at the bursts of quick card uses, from the batch in which a burst reaches ``min_uses``.

    Each micro-batch adds its uses to ``uses_table`` and replaces the alerts of the cards it holds, so a late
    message lengthens, moves or joins bursts. A use that a replayed batch adds again counts once. Besides
    alerts the table holds the latest burst of every card; readers select those of ``min_uses`` or more.
    """
    require_table(spark, uses_table)
    require_table(spark, alerts_table)

    def write(batch: DataFrame, batch_id: int) -> None:
        uses = bursts.card_uses(batch).persist()
        try:
            append_to_table(uses, uses_table)
            batch.sparkSession.catalog.refreshTable(uses_table)
            history = batch.sparkSession.table(uses_table).join(uses.select("card_id").distinct(), "card_id", "left_semi")
            found = bursts.card_bursts(history, gap_seconds)
            upsert_by_key(bursts.alerts_and_latest(found, min_uses), alerts_table, ["card_id"], tag=f"b{batch_id}")
        finally:
            uses.unpersist()

    decoded = decode_transactions(read_log_stream(spark, log_path, glob), ("message_id", "publish_time"))
    return _start(decodable(decoded).select("card_id", "trans_id", "publish_time"), checkpoint, trigger, write)


def metric_stream_latest(spark: SparkSession, log_path: str, latest_table: str, checkpoint: str,
                         glob: str | None = None, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """The latest value of each metric per model name and version, updated in place."""
    require_table(spark, latest_table)
    rows = metric_rows(deduplicated(read_log_stream(spark, log_path, glob)), dedupe=False).filter(
        F.col("_error").isNull())
    latest = F.max(F.struct(F.col("test_time_epoch"), F.col("message_id"), F.col("metric_value"),
                            F.col("test_id"), F.col("test_time")))
    agg = rows.groupBy("model_name", "version", "metric").agg(latest.alias("_l"), F.count(F.lit(1)).alias("messages"))
    out = agg.select("model_name", "version", "metric", F.col("_l.metric_value").alias("metric_value"),
                     F.col("_l.test_id").alias("test_id"), F.col("_l.test_time").alias("test_time"),
                     F.col("messages").cast("bigint"))
    return _start(out, checkpoint, trigger, _upsert_batches(latest_table, ["model_name", "version", "metric"]),
                  mode="update")


def model_hot_reload_stream(spark: SparkSession, log_path: str, registry: Callable[[], DataFrame], output_path: str,
                            checkpoint: str, glob: str | None = None, seconds: int = WINDOW_SECONDS,
                            constants: FeatureConstants = SHIPPED_CONSTANTS,
                            trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Score each message with its group's release current at its window start, reloading the registry.

    ``registry`` returns the registry as it is now; it is called once per micro-batch,
    so a new release takes effect from the next batch without a restart. The snapshot a
    batch used is stored under the checkpoint by batch id, so a replayed batch scores
    with the same releases; its output folder is overwritten, never appended twice.
    """
    decoded = _decoded_stream(read_log_stream(spark, log_path, glob))
    msgs = make_features(assign_hash(decodable(decoded)), constants)
    w = F.window("publish_time", f"{int(seconds)} seconds")
    prepared = msgs.select("message_id", "publish_time", "trans_id", w.start.alias("window_start"),
                           group_of(F.col("experiment_group_hash")).alias("group_name"),
                           *[c for c in msgs.columns if c.startswith("f_")])

    def write(batch: DataFrame, batch_id: int) -> None:
        snap = f"{checkpoint}/registry/batch_id={batch_id}"
        if not _has_parquet(spark, snap):
            registry().select("release_id", "group_name", "released_at", "intercept", "weights") \
                .write.mode("overwrite").parquet(snap)
        releases = spark.read.parquet(snap)
        with_release = models.current_release(batch, releases)
        scored = models.score_with_release_column(with_release, releases)
        scored.select("message_id", "window_start", "group_name", F.col("release_id").cast("bigint"),
                      "is_fraud_prediction").write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    return _start(prepared, checkpoint + "/query", trigger, write)


def _has_parquet(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:  # no committed snapshot at this path yet
        return False


def model_release_usage(hot_reload_rows: DataFrame) -> DataFrame:
    """Messages scored by each release per UTC day of the window start, with their mean score."""
    from cardrisk.functions.dates import utc_day

    return (hot_reload_rows.filter(F.col("release_id").isNotNull())
            .groupBy(utc_day(F.col("window_start")).alias("day"), "release_id")
            .agg(F.count(F.lit(1)).alias("messages"), F.avg("is_fraud_prediction").alias("mean_score")))


def await_all(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for queries started with ``availableNow`` to drain their source."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception():
            raise RuntimeError(str(q.exception()))
