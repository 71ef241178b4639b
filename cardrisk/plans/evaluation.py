"""Jobs that join scores with delayed ground truth: labels, evaluation, training and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.features import make_features
from cardrisk.functions.scoring import LogisticModel, load_release, model_score
from cardrisk.operators import evaluation, models, monitoring, significance
from cardrisk.operators.experiments import assign_hash, group_of
from cardrisk.operators.joins import bounded_broadcast
from cardrisk.plans.messages import publish_metrics, transaction_records
from cardrisk.plans.records import records
from cardrisk.plans.scoring import SCORING_COLUMNS, score_facts
from cardrisk.schemas import FEATURE_COLUMNS
from cardrisk.session import fresh_path, shared_dir, stored
from cardrisk.sources.sinks import require_table, upsert_by_key
from cardrisk.sources.tables import read_table


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """The current label of each reported transaction (batch form of the label stream)."""
    return evaluation.latest_labels(read_table(spark, folder, "fraud_reports"))


def fill_ground_truth(spark: SparkSession, folder: str, result_table: str | None = None) -> DataFrame:
    """Per scored message, ``is_fraud`` and ``labelled_at`` from its transaction's latest report.

    With ``result_table``, the scored messages are that table's rows and their labels are
    also written into it by message id; without it, they are the decodable messages.
    """
    if not result_table:
        return evaluation.fill_ground_truth(transaction_records(spark, folder, ("trans_id",)), labels(spark, folder))
    require_table(spark, result_table)
    spark.catalog.refreshTable(result_table)
    filled = stored(evaluation.fill_ground_truth(spark.table(result_table), labels(spark, folder)), "filled-labels")
    upsert_ground_truth(spark, result_table, filled)
    return filled


def upsert_ground_truth(spark: SparkSession, result_table: str, filled: DataFrame) -> None:
    """Set ``is_fraud`` of the result table's rows from ``filled`` (message_id, is_fraud).

    Only rows whose label changes are upserted, so a key-bucketed result table has
    just the buckets holding newly labelled messages rewritten.
    """
    require_table(spark, result_table)
    current = spark.table(result_table)
    truth = filled.select("message_id", F.col("is_fraud").alias("_truth"))
    updated = (current.join(truth, "message_id")
               .filter(~F.col("is_fraud").eqNullSafe(F.col("_truth")))
               .withColumn("is_fraud", F.col("_truth")).drop("_truth"))
    upsert_by_key(updated, result_table, ["message_id"])


def featured_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct decodable messages with the experiment hash and the seven features."""
    return make_features(assign_hash(transaction_records(spark, folder, SCORING_COLUMNS)))


def labelled_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Featured messages joined with their transaction's latest non-null label (``label``)."""
    lab = labels(spark, folder).filter(F.col("is_fraud").isNotNull()).select(
        "trans_id", F.col("is_fraud").alias("label"))
    return featured_messages(spark, folder).join(lab, "trans_id")


def release_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled messages scored by every registered release; rows without a score are dropped."""
    scored = models.score_all_releases(labelled_messages(spark, folder), read_table(spark, folder, "model_releases"))
    return scored.filter(F.col("score").isNotNull())


def evaluate_auc_by_release(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC and log loss of each release against the delivered labels."""
    return evaluation.auc_and_log_loss(release_scores(spark, folder), ["release_id"])


def _one_release(spark: SparkSession, folder: str, release_id: int) -> DataFrame:
    model = load_release(read_table(spark, folder, "model_releases"), release_id)
    scored = labelled_messages(spark, folder).withColumn("score", model_score(model))
    return scored.filter(F.col("score").isNotNull())


def threshold_sweep(spark: SparkSession, folder: str, release_id: int = 1) -> DataFrame:
    """Precision and recall of one release at thresholds 0.05 to 0.95."""
    return evaluation.threshold_sweep(_one_release(spark, folder, release_id))


def calibration_deciles(spark: SparkSession, folder: str, release_id: int = 1) -> DataFrame:
    """Predicted against observed fraud rates in ten score bins of one release."""
    return evaluation.calibration_bins(_one_release(spark, folder, release_id))


def score_by_experiment_group(spark: SparkSession, folder: str, release_a: int = 1, release_b: int = 2) -> DataFrame:
    """Each distinct decodable message scored by its experiment group's release."""
    releases = read_table(spark, folder, "model_releases")
    for rid in (release_a, release_b):
        load_release(releases, rid)
    msgs = featured_messages(spark, folder).withColumn("group_name", group_of(F.col("experiment_group_hash")))
    msgs = msgs.withColumn("release_id", F.when(F.col("group_name") == "A", F.lit(int(release_a)))
                           .otherwise(F.lit(int(release_b))).cast("bigint"))
    scored = models.score_with_release_column(msgs, releases)
    return scored.select("message_id", "trans_id", "account_id", "group_name", "release_id", "is_fraud_prediction")


def evaluated_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages scored by their group's release that have a non-null latest label (``label``)."""
    lab = labels(spark, folder).select("trans_id", F.col("is_fraud").alias("label"))
    return (score_by_experiment_group(spark, folder).join(lab, "trans_id")
            .filter(F.col("label").isNotNull() & F.col("is_fraud_prediction").isNotNull()))


def online_evaluation_metrics(spark: SparkSession, folder: str, cut: float = 0.5,
                              log_path: str | None = None) -> DataFrame:
    """Evaluation metrics per experiment group and release, published to the metric log.

    Each row is also sent as a Metric message to the log at ``log_path`` (a new log
    below the shared folder without it). The few metric rows are checkpointed first,
    so the published and the returned rows are the same computation.
    """
    shared_dir(spark)
    # Narrow and stored, so that the two passes below score the messages once.
    kept = evaluated_messages(spark, folder).select("group_name", "release_id", "is_fraud_prediction", "label").checkpoint()
    metrics = evaluation.online_metrics(kept, ["group_name", "release_id"], "is_fraud_prediction", "label", cut)
    metrics = metrics.withColumn("mode", F.lit("online")).checkpoint()
    publish_metrics(online_metric_messages(metrics, read_table(spark, folder, "model_releases")),
                    log_path or fresh_path(spark, "metric-message-log"))
    return metrics


def online_metric_messages(metrics: DataFrame, releases: DataFrame) -> DataFrame:
    """Online metric rows in the Metric message layout, ready for :func:`publish_metrics`.

    The value is a required float on the wire, so an undefined metric (null) is sent as NaN.
    """
    rel = releases.select("release_id", "model_name", "version", F.col("uri").alias("model_uri"))
    return metrics.join(bounded_broadcast(rel), "release_id", "left").select(
        "metric", F.coalesce(F.col("metric_value"), F.lit(float("nan"))).alias("metric_value"),
        F.concat(F.lit("online-"), F.col("group_name"), F.lit("-"), F.col("release_id").cast("string")).alias("test_id"),
        F.unix_seconds(F.current_timestamp()).alias("test_time"), "mode", "version", "model_name", "model_uri")


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled messages, one per distinct (trans_id, card_id), with all seven features present."""
    rows = labelled_messages(spark, folder).dropDuplicates(["trans_id", "card_id"])
    complete = None
    for f in FEATURE_COLUMNS:
        c = F.col(f).isNotNull()
        complete = c if complete is None else complete & c
    return rows.filter(complete).select("trans_id", "card_id", *FEATURE_COLUMNS, "label")


def train_fraud_model(spark: SparkSession, folder: str, registry_table: str | None = None) -> DataFrame:
    """Fit a logistic model on the labelled messages; optionally register it as a new release."""
    rows = training_rows(spark, folder).persist()
    try:
        releases = spark.table(registry_table) if registry_table else read_table(spark, folder, "model_releases")
        new_id = int((releases.agg(F.max("release_id")).first()[0] or 0) + 1)
        intercept, weights = models.train_logistic(rows)
        summary = models.training_summary(rows, intercept, weights, new_id).collect()
    finally:
        rows.unpersist()
    out = spark.createDataFrame(summary, "release_id bigint, intercept double, weights array<double>, "
                                         "rows bigint, positives bigint, log_loss double")
    if registry_table:
        register_release(spark, registry_table, LogisticModel(new_id, intercept, tuple(weights)))
    return out


def register_release(spark: SparkSession, registry_table: str, model: LogisticModel, model_name: str = "txn_risk_lr",
                     version: str | None = None, group_name: str = "A", uri: str | None = None) -> None:
    """Append a model as a new release row of the registry table."""
    from cardrisk.sources.sinks import append_to_table

    version = version or f"trained-{model.release_id}"
    row = spark.createDataFrame(
        [(model.release_id, model_name, version, group_name, float(model.intercept), list(model.weights),
          uri or f"registry://{model_name}/{version}")],
        "release_id bigint, model_name string, version string, group_name string, intercept double, "
        "weights array<double>, uri string").withColumn("released_at", F.current_timestamp())
    append_to_table(row, registry_table)


def score_with_trained_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct decodable message scored by a freshly trained model."""
    trained = train_fraud_model(spark, folder).first()
    model = LogisticModel(int(trained.release_id), float(trained.intercept), tuple(trained.weights))
    return featured_messages(spark, folder).select(
        "message_id", "trans_id", model_score(model).alias("is_fraud_prediction"))


def experiment_group_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per experiment group: scored messages, transactions, blacklist hits and mean score."""
    return monitoring.experiment_group_summary(score_facts(spark, folder))


def blacklist_hit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Blacklisted scored messages per publish day and reason kind."""
    return monitoring.blacklist_hit_summary(score_facts(spark, folder))


def daily_feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per publish day, count, mean and deviation of each feature over scored messages."""
    return monitoring.daily_feature_stats(score_facts(spark, folder))


def _scored_with_truth(spark: SparkSession, folder: str) -> DataFrame:
    """Scored messages with ``is_fraud`` from their transaction's latest report.

    Labels are one row per trans_id, so one left join attaches them; the messages are
    decoded once (joining filled labels back by message id would decode them twice).
    """
    lab = labels(spark, folder).select("trans_id", "is_fraud")
    return score_facts(spark, folder).drop("is_fraud").join(lab, "trans_id", "left")


def district_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per district: scored messages, blacklist hits, labelled messages, frauds and fraud rate."""
    return monitoring.district_risk_profile(_scored_with_truth(spark, folder))


def blacklist_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed fraud rate and mean score of card-flagged, district-flagged and unflagged messages."""
    return monitoring.blacklist_effectiveness(_scored_with_truth(spark, folder))


def numeric_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Daily drift (PSI) of the continuous features of the message stream against the bank records.

    The baseline is the flattened records with the same features, the population the
    messages are published from; its feature columns are checkpointed once so the
    cut points and the baseline shares come from two cheap passes over that copy.
    """
    shared_dir(spark)
    baseline = make_features(records(spark, folder)).select(*monitoring.DRIFT_FEATURES).checkpoint()
    edges = monitoring.bin_edges(baseline)
    return monitoring.numeric_drift(featured_messages(spark, folder), edges, monitoring.binned_shares(baseline, edges))


def label_delay_by_release(spark: SparkSession, folder: str, seconds: int = 60) -> DataFrame:
    """Per release: how long its messages wait for their first fraud label, and the share left unlabelled.

    A message belongs to the release that its group's registry names current at the start
    of its publish-time window.
    """
    msgs = assign_hash(transaction_records(spark, folder, ("trans_id", "account_id"))).select(
        "trans_id", "publish_time", F.window("publish_time", f"{int(seconds)} seconds").start.alias("window_start"),
        group_of(F.col("experiment_group_hash")).alias("group_name"))
    released = models.current_release(msgs, read_table(spark, folder, "model_releases")).filter(
        F.col("release_id").isNotNull())
    return evaluation.label_delay(released, read_table(spark, folder, "fraud_reports"), ["release_id"])


def experiment_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Whether groups A and B differ in precision, recall and Brier score, judged across accounts."""
    return significance.group_difference(evaluated_messages(spark, folder))


def settled_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``trans_id, label``: the latest report's verdict, or false for a transaction that settled without a report."""
    reported = labels(spark, folder).select("trans_id", F.col("is_fraud").alias("label"))
    settled = read_table(spark, folder, "settled_outcomes").select("trans_id").distinct().withColumn(
        "_settled", F.lit(False))
    both = reported.withColumn("_reported", F.lit(True)).join(settled, "trans_id", "full")
    return both.select("trans_id", F.when(F.col("_reported"), F.col("label")).otherwise(F.col("_settled")).alias(
        "label")).filter(F.col("label").isNotNull())


def retrain_and_promote(spark: SparkSession, folder: str, registry_table: str | None = None,
                        holdout_days: float = 2.0) -> DataFrame:
    """Train on all but the last ``holdout_days``, compare with every release on those, and release the winner.

    One row per registered release and one for the new model. The new model is promoted,
    and appended to ``registry_table`` when one is given, only if its AUC on the held-out
    rows exceeds that of every release.
    """
    shared_dir(spark)
    featured = featured_messages(spark, folder).join(settled_labels(spark, folder), "trans_id")
    first = F.min(F.struct("publish_time", "label", *FEATURE_COLUMNS)).alias("_row")
    rows = (featured.groupBy("trans_id", "card_id").agg(first).select("trans_id", "card_id", "_row.*")
            .dropna(subset=FEATURE_COLUMNS).checkpoint())
    latest = rows.agg(F.max(F.unix_micros("publish_time"))).first()[0] or 0
    held_out = F.unix_micros("publish_time") > F.lit(latest - int(holdout_days * 86_400_000_000))
    intercept, weights = models.train_logistic(rows.filter(~held_out))

    registry = spark.table(registry_table) if registry_table else read_table(spark, folder, "model_releases")
    new_id = int((registry.agg(F.max("release_id")).first()[0] or 0) + 1)
    candidate = spark.createDataFrame([(new_id, intercept, weights)],
                                      "release_id bigint, intercept double, weights array<double>")
    contenders = registry.select("release_id", "intercept", "weights", F.lit(False).alias("candidate")).unionByName(
        candidate.withColumn("candidate", F.lit(True)))
    scored = models.score_all_releases(rows.filter(held_out), contenders)
    auc = evaluation.auc_and_log_loss(scored, ["release_id"]).drop("log_loss")
    result = contenders.join(auc, "release_id", "left").select(
        "release_id", "candidate", "intercept", "weights", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("positives", F.lit(0)).alias("positives"), "auc").checkpoint()
    best = result.agg(F.max(F.when(~F.col("candidate"), F.col("auc"))).alias("released"),
                      F.max(F.when(F.col("candidate"), F.col("auc"))).alias("new")).first()
    promoted = best.new is not None and (best.released is None or best.new > best.released)
    if promoted and registry_table:
        register_release(spark, registry_table, LogisticModel(new_id, intercept, tuple(weights)))
    return result.withColumn("promoted", F.col("candidate") & F.lit(promoted))
