"""Ground truth and model evaluation.

Exact ROC AUC without pairing rows: rows are first reduced to one row per distinct
(group, score) with positive and negative counts. Those rows are range-partitioned by
(group, score); a window inside each range partition gives the negatives below each
score locally, and the per-partition totals (one row per partition and group) give
the offset of every partition. AUC is then one more aggregate:

    AUC = sum(pos * (neg_below + neg / 2)) / (P * N)

which counts ties as one half. No task holds more than one range partition, however
many rows share a group or a score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.operators.joins import bounded_broadcast
from cardrisk.session import shared_dir

THRESHOLDS: tuple[float, ...] = tuple(round(0.05 * i, 2) for i in range(1, 20))


def latest_labels(fraud_reports: DataFrame) -> DataFrame:
    """One row per trans_id: its latest report (greatest reported_at, then report_id) and report count.

    Repeated deliveries of a report count once. The latest report is a max over a
    struct, an aggregate that combines on the map side.
    """
    reports = fraud_reports.dropDuplicates(["report_id"])
    latest = F.max(F.struct("reported_at", "report_id", "card_id", "is_fraud", "channel"))
    return reports.groupBy("trans_id").agg(latest.alias("_l"), F.count(F.lit(1)).alias("reports")).select(
        "trans_id", "_l.report_id", "_l.card_id", "_l.reported_at", "_l.is_fraud", "_l.channel",
        F.col("reports").cast("bigint"))


def fill_ground_truth(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Per scored message: the latest label of its transaction and when it arrived."""
    lab = labels.select("trans_id", F.col("is_fraud").alias("_label"), F.col("reported_at").alias("labelled_at"))
    return scored.select("message_id", "trans_id").join(lab, "trans_id", "left").select(
        "message_id", "trans_id", F.col("_label").alias("is_fraud"), "labelled_at")


# Ages in days at which a message without a label counts as unlabelled.
UNLABELLED_DAYS = (7, 30)


def label_delay(messages: DataFrame, fraud_reports: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per group: messages, those ever labelled, quantiles of the wait in hours, and shares still unlabelled.

    A message is labelled by the first report of its transaction that decides; its wait is
    0 if that came before the message. The quantiles come from mergeable sketches.
    """
    first = fraud_reports.filter(F.col("is_fraud").isNotNull()).groupBy("trans_id").agg(
        F.min("reported_at").alias("_first"))
    micros = F.greatest(F.unix_micros("_first") - F.unix_micros("publish_time"), F.lit(0))
    waits = messages.join(first, "trans_id", "left").select(*groups, F.when(F.col("_first").isNotNull(), micros).alias("_wait"))
    hours = F.percentile_approx(F.col("_wait") / F.lit(3_600_000_000.0), [0.5, 0.95], 10_000)
    late = [F.avg(F.when(F.col("_wait") <= F.lit(d * 86_400_000_000), 0.0).otherwise(1.0)).alias(f"unlabelled_{d}d")
            for d in UNLABELLED_DAYS]
    out = waits.groupBy(*groups).agg(F.count(F.lit(1)).alias("messages"), F.count("_wait").alias("labelled"),
                                     hours.alias("_q"), *late)
    return out.select(*groups, "messages", "labelled", F.col("_q")[0].alias("p50_hours"),
                      F.col("_q")[1].alias("p95_hours"), *[f"unlabelled_{d}d" for d in UNLABELLED_DAYS])


def log_loss_term(p: Column, y: Column) -> Column:
    yd = y.cast("double")
    return -(yd * F.log(p) + (F.lit(1.0) - yd) * F.log(F.lit(1.0) - p))


def _score_counts(df: DataFrame, groups: Sequence[str], score: str, label: str) -> DataFrame:
    """Positive and negative rows per (group, score); rows with a null score or label take no part."""
    return (df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
            .groupBy(*groups, score).agg(F.count(F.when(F.col(label), 1)).alias("_pos"),
                                         F.count(F.when(~F.col(label), 1)).alias("_neg")))


def _auc_from_counts(counts: DataFrame, groups: Sequence[str], score: str) -> DataFrame:
    groups = list(groups)
    spark = counts.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    # Checkpointed (to the shared checkpoint folder) so every use sees the same range partitions.
    shared_dir(spark)
    ranged = (counts.repartitionByRange(n_parts, *groups, score)
              .withColumn("_part", F.spark_partition_id())).checkpoint(eager=True)
    local = Window.partitionBy("_part", *groups).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_below_local", F.coalesce(F.sum("_neg").over(local), F.lit(0)))
    totals = ranged.groupBy("_part", *groups).agg(F.sum("_neg").alias("_part_neg"))
    # One row per range partition and group: small enough to order in one window and broadcast.
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_part_neg").over(before), F.lit(0))).drop("_part_neg")
    joined = with_local.join(bounded_broadcast(offsets), ["_part", *groups])
    below = F.col("_offset") + F.col("_below_local")
    out = joined.groupBy(*groups).agg(
        F.sum(F.col("_pos") * (below + F.col("_neg") / F.lit(2.0))).alias("_u"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    return out.select(*groups, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                      F.col("_u") / (F.col("_p").cast("double") * F.col("_n"))).alias("auc"))


def exact_auc(df: DataFrame, groups: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Exact ROC AUC per group (ties count one half); null when a class is empty.

    Rows with a null score or label take no part.
    """
    return _auc_from_counts(_score_counts(df, groups, score, label), groups, score)


def auc_and_log_loss(df: DataFrame, groups: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Rows, positives, exact AUC and mean log loss per group.

    Both come from one checkpointed table of positive and negative counts per
    (group, score), so the scored rows are computed once. Log loss sums
    pos * -ln(p) + neg * -ln(1 - p) over the scores: a positive scored 1 (or a
    negative scored 0) adds nothing, the opposite case adds infinity.
    """
    shared_dir(df.sparkSession)
    counts = _score_counts(df, groups, score, label).checkpoint()
    p = F.col(score).cast("double")
    inf = F.lit(float("inf"))
    pos_term = F.when(F.col("_pos") == 0, F.lit(0.0)).when(p <= 0, inf).otherwise(F.col("_pos") * -F.log(p))
    neg_term = F.when(F.col("_neg") == 0, F.lit(0.0)).when(p >= 1, inf).otherwise(F.col("_neg") * -F.log(1 - p))
    basics = counts.groupBy(*groups).agg(
        F.sum(F.col("_pos") + F.col("_neg")).alias("rows"), F.sum("_pos").alias("positives"),
        F.sum(pos_term + neg_term).alias("_loss"))
    return basics.join(_auc_from_counts(counts, groups, score), list(groups), "left").select(
        *groups, F.col("rows").cast("bigint"), F.col("positives").cast("bigint"), "auc",
        (F.col("_loss") / F.col("rows")).alias("log_loss"))


def threshold_sweep(df: DataFrame, score: str = "score", label: str = "label",
                    thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """Confusion counts, precision and recall at each threshold, from one aggregate pass."""
    p, y = F.col(score), F.col(label)
    aggs = [F.count(F.when(y, 1)).alias("_pos"), F.count(F.when(~y, 1)).alias("_neg")]
    for i, t in enumerate(thresholds):
        aggs += [F.count(F.when((p >= F.lit(t)) & y, 1)).alias(f"tp{i}"),
                 F.count(F.when((p >= F.lit(t)) & ~y, 1)).alias(f"fp{i}")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"cast({t!r} as double), tp{i}, fp{i}" for i, t in enumerate(thresholds))
    long = wide.selectExpr("_pos", "_neg", f"stack({len(thresholds)}, {stack}) as (threshold, tp, fp)")
    tp, fp = F.col("tp"), F.col("fp")
    fn, tn = F.col("_pos") - tp, F.col("_neg") - fp
    return long.select(
        "threshold", tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"),
        fn.cast("bigint").alias("fn"), tn.cast("bigint").alias("tn"),
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(F.col("_pos") > 0, tp / F.col("_pos")).alias("recall"))


def calibration_bins(df: DataFrame, score: str = "score", label: str = "label", bins: int = 10) -> DataFrame:
    """Predicted against observed fraud rate in equal-width score bins (1.0 goes to the last bin)."""
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    return df.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(score).alias("mean_prediction"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"))


def online_metrics(df: DataFrame, groups: Sequence[str], score: str = "score", label: str = "label",
                   cut: float = 0.5) -> DataFrame:
    """Precision, recall, accuracy, AUC, positives and rows per group, as metric rows."""
    p, y = F.col(score), F.col(label)
    pred = p >= F.lit(cut)
    counts = df.groupBy(*groups).agg(
        F.count(F.when(pred & y, 1)).alias("tp"), F.count(F.when(pred & ~y, 1)).alias("fp"),
        F.count(F.when(~pred & y, 1)).alias("fn"), F.count(F.when(~pred & ~y, 1)).alias("tn"))
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    rows = tp + fp + fn + tn
    wide = counts.join(exact_auc(df, groups, score, label), list(groups), "left").select(
        *groups,
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
        F.when(rows > 0, (tp + tn) / rows).alias("accuracy"),
        F.col("auc"), (tp + fn).alias("positives"), rows.alias("rows"))
    names = ["precision", "recall", "accuracy", "auc", "positives", "rows"]
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return wide.selectExpr(*[f"`{g}`" for g in groups], f"stack({len(names)}, {stack}) as (metric, metric_value)")
