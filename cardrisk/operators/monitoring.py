"""Monitoring reports over scored messages and bank data: grouped aggregates only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.dates import utc_day
from cardrisk.functions.features import SHIPPED_CONSTANTS, UNKNOWN_TYPE
from cardrisk.operators.experiments import group_of
from cardrisk.operators.flatten import distinct_transactions
from cardrisk.operators.stats import nan_stddev
from cardrisk.schemas import FEATURE_COLUMNS

QUANTILES: tuple[float, ...] = (0.25, 0.5, 0.75, 0.99)
# Percentile sketches keep a rank error of about 1 / accuracy.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def experiment_group_summary(scored: DataFrame) -> DataFrame:
    """Per experiment group: messages, distinct transactions, blacklisted messages, mean score."""
    g = group_of(F.col("experiment_group_hash"))
    return scored.groupBy(g.alias("group_name")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("trans_id").alias("transactions"),
        F.count(F.when(F.col("blacklist_is_fraud"), 1)).alias("blacklisted"),
        F.avg("is_fraud_prediction").alias("mean_score"))


def blacklist_hit_summary(scored: DataFrame) -> DataFrame:
    """Blacklisted messages per UTC publish day and reason kind."""
    kind = F.when(F.col("blacklist_reason").startswith("card id"), F.lit("card")).otherwise(F.lit("district"))
    return (scored.filter(F.col("blacklist_is_fraud"))
            .groupBy(utc_day(F.col("publish_time")).alias("day"), kind.alias("reason_kind"))
            .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("account_id").alias("accounts"),
                 F.count_distinct("card_id").alias("cards")))


def district_risk_profile(labelled: DataFrame) -> DataFrame:
    """Per district: messages, blacklist hits, labelled messages, frauds and fraud rate."""
    out = labelled.groupBy("district_id").agg(
        F.first("a2", ignorenulls=True).alias("district_name"),
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("blacklist_is_fraud"), 1)).alias("blacklisted"),
        F.count("is_fraud").alias("labelled"),
        F.count(F.when(F.col("is_fraud"), 1)).alias("frauds"))
    return out.withColumn("fraud_rate", F.when(F.col("labelled") > 0, F.col("frauds") / F.col("labelled")))


def daily_feature_stats(scored: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Per UTC publish day and feature: count, mean and sample deviation (NaN under two values).

    All seven features are aggregated in one pass per day; only the small result is
    unpivoted to one row per feature.
    """
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), nan_stddev(x).alias(f"s{i}")]
    wide = scored.groupBy(utc_day(F.col("publish_time")).alias("day")).agg(*aggs)
    stack = ", ".join(f"'{f}', n{i}, m{i}, s{i}" for i, f in enumerate(features))
    return wide.selectExpr("day", f"stack({len(features)}, {stack}) as (feature, n, mean, std)")


def type_mix_drift(decoded: DataFrame, expected: dict[str, float] | None = None,
                   floor: float = 0.0001, limit: float = 0.2) -> DataFrame:
    """Daily population stability index of the type mix against the expected shares.

    Types outside the encoding (and null) count as the unknown category; a share below
    ``floor`` is raised to it.
    """
    p = dict(expected or SHIPPED_CONSTANTS.type_encoding)
    known = [k for k in p if k != UNKNOWN_TYPE]
    cat = F.when(F.col("type").isin(*known), F.col("type")).otherwise(F.lit(UNKNOWN_TYPE))
    aggs = [F.count(F.lit(1)).alias("messages")]
    names = sorted(p)
    for i, k in enumerate(names):
        aggs.append(F.count(F.when(cat == F.lit(k), 1)).alias(f"c{i}"))
    daily = decoded.groupBy(utc_day(F.col("publish_time")).alias("day")).agg(*aggs)
    psi = F.lit(0.0)
    for i, k in enumerate(names):
        q = F.greatest(F.col(f"c{i}") / F.col("messages"), F.lit(floor))
        psi = psi + (q - F.lit(p[k])) * F.log(q / F.lit(p[k]))
    return daily.select("day", "messages", psi.alias("psi")).withColumn("drifted", F.col("psi") > F.lit(limit))


def approx_amount_quantiles(bank_txns: DataFrame, quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """Approximate amount quantiles per stored type (null its own group), from mergeable sketches."""
    txns = distinct_transactions(bank_txns).filter(F.col("amount").isNotNull())
    qs = F.percentile_approx(F.col("amount").cast("double"), list(quantiles), QUANTILE_ACCURACY)
    per_type = txns.groupBy("type").agg(qs.alias("_qs"), F.count(F.lit(1)).alias("rows"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("_qs").alias("amount"))
    return per_type.select("type", "rows", F.explode(pairs).alias("_p")).select(
        "type", F.col("_p.q").alias("q"), F.col("_p.amount").alias("amount"), "rows")


def approx_distinct_by_district(records: DataFrame) -> DataFrame:
    """Approximate distinct cards and accounts per district (HyperLogLog++ sketches)."""
    return records.groupBy("district_id").agg(
        F.approx_count_distinct("card_id", DISTINCT_RSD).alias("cards"),
        F.approx_count_distinct("account_id", DISTINCT_RSD).alias("accounts"))


def approx_report_delay_quantiles(fraud_reports: DataFrame, decoded: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of report delay (hours after the first message) per channel."""
    first_seen = decoded.groupBy("trans_id").agg(F.min("publish_time").alias("_first"))
    reports = fraud_reports.dropDuplicates(["report_id"]).join(first_seen, "trans_id")
    delay = (F.unix_micros("reported_at") - F.unix_micros("_first")).cast("double") / F.lit(3_600_000_000.0)
    qs = F.percentile_approx(delay, [0.5, 0.95], QUANTILE_ACCURACY)
    return reports.groupBy("channel").agg(F.count(F.lit(1)).alias("reports"), qs.alias("_q")).select(
        "channel", "reports", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def windowed_counts(scored: DataFrame, seconds: int = 60) -> DataFrame:
    """Scored messages, blacklist hits and mean score per fixed publish-time window."""
    w = F.window("publish_time", f"{int(seconds)} seconds")
    return scored.groupBy(w.alias("_w")).agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("blacklist_is_fraud"), 1)).alias("blacklisted"),
        F.avg("is_fraud_prediction").alias("mean_score")).select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        "messages", "blacklisted", "mean_score")


def tumbling_windows(messages: DataFrame, seconds: int = 60) -> DataFrame:
    """Each distinct message with its fixed publish-time window; late messages keep their window."""
    w = F.window("publish_time", f"{int(seconds)} seconds")
    return messages.dropDuplicates(["message_id"]).select(
        "message_id", "publish_time", w.start.alias("window_start"), w.end.alias("window_end"))


# Metric names the wide report gives a column each, in column order.
WIDE_METRICS: tuple[str, ...] = ("auc", "precision", "recall", "f1", "log_loss", "accuracy")


def metric_wide(metrics: DataFrame, names: Sequence[str] = WIDE_METRICS,
                time_col: str = "test_time_epoch") -> DataFrame:
    """One row per (test_id, model_name, version), one column per metric name.

    Each cell is the value of the latest row of that metric (greatest ``time_col``,
    null lowest, then greatest ``message_id``), null if the run logged none. One
    conditional ``max_by`` per name keeps it a single hash aggregation with a map-side
    partial step, so a test run that logged a large share of all metrics is pre-reduced
    before the shuffle.
    """
    rank = F.struct(F.col(time_col), F.col("message_id"))
    cells = [F.max_by(F.when(F.col("metric") == name, F.col("metric_value")),
                      F.when(F.col("metric") == name, rank)).alias(name) for name in names]
    return (metrics.filter(F.col("test_id").isNotNull())
            .groupBy("test_id", "model_name", "version").agg(*cells))


# Model features whose daily distribution is compared with the baseline. The spend ratio
# is left out: it is linear in the amount, so its bins and PSI equal f_amount's.
DRIFT_FEATURES: tuple[str, ...] = ("f_amount", "f_a4", "f_card_age", "f_date_day_of_week")
DRIFT_BINS = 10


def bin_edges(baseline: DataFrame, features: Sequence[str] = DRIFT_FEATURES,
              bins: int = DRIFT_BINS) -> dict[str, list[float]]:
    """Per feature, the distinct approximate quantile cut points that split the baseline into ``bins``.

    One aggregate pass; at most ``bins - 1`` numbers per feature reach the driver.
    """
    qs = [i / bins for i in range(1, bins)]
    row = baseline.agg(*[F.percentile_approx(F.col(f).cast("double"), qs, QUANTILE_ACCURACY).alias(f)
                         for f in features]).first()
    return {f: sorted(set(row[f] or [])) for f in features}


def _bin_rows(df: DataFrame, edges: dict[str, list[float]], keep: Sequence[str] = ()) -> DataFrame:
    """One (``keep``..., feature, bin) row per non-null feature value; bin = number of edges <= value."""
    items = []
    for f, cuts in edges.items():
        x = F.col(f).cast("double")
        b = F.lit(0)
        for c in cuts:
            b = b + F.when(x >= F.lit(c), 1).otherwise(0)
        items.append(F.struct(F.lit(f).alias("feature"), F.when(x.isNotNull(), b).alias("bin")))
    long = df.select(*keep, F.explode(F.array(*items)).alias("_fb"))
    return long.select(*keep, "_fb.feature", "_fb.bin").filter(F.col("bin").isNotNull())


def binned_shares(baseline: DataFrame, edges: dict[str, list[float]]) -> dict[str, list[float]]:
    """Per feature, each bin's share of the baseline's non-null values (features x bins numbers)."""
    counts = _bin_rows(baseline, edges).groupBy("feature", "bin").count().collect()
    totals: dict[str, int] = {}
    for r in counts:
        totals[r.feature] = totals.get(r.feature, 0) + r["count"]
    shares = {f: [0.0] * (len(cuts) + 1) for f, cuts in edges.items()}
    for r in counts:
        shares[r.feature][r.bin] = r["count"] / totals[r.feature]
    return shares


def numeric_drift(featured: DataFrame, edges: dict[str, list[float]], expected: dict[str, list[float]],
                  floor: float = 0.0001, limit: float = 0.2) -> DataFrame:
    """Daily population stability index of each feature's binned distribution against ``expected``.

    Per UTC publish day and feature: n non-null values, psi = sum over bins of
    (q - p) * ln(q / p), with both shares raised to ``floor`` when smaller, and drifted
    when psi exceeds ``limit``. One grouped aggregate with a column per bin.
    """
    width = max(len(s) for s in expected.values())
    rows = _bin_rows(featured.withColumn("day", utc_day(F.col("publish_time"))), edges, keep=["day"])
    aggs = [F.count(F.lit(1)).alias("n")] + [F.count(F.when(F.col("bin") == i, 1)).alias(f"c{i}")
                                            for i in range(width)]
    per = rows.groupBy("day", "feature").agg(*aggs)
    psi = F.lit(0.0)
    for i in range(width):
        p = F.lit(floor)
        for f, shares in expected.items():
            if i < len(shares):
                p = F.when(F.col("feature") == f, F.lit(max(shares[i], floor))).otherwise(p)
        q = F.greatest(F.col(f"c{i}") / F.col("n"), F.lit(floor))
        psi = psi + (q - p) * F.log(q / p)
    return per.select("day", "feature", F.col("n").cast("bigint"), psi.alias("psi")).withColumn(
        "drifted", F.col("psi") > F.lit(limit))


def blacklist_effectiveness(labelled: DataFrame) -> DataFrame:
    """Per blacklist reason kind (card, district, none): messages, labels, frauds, fraud rate, mean score.

    Compares the confirmed fraud rate of flagged messages with the unflagged rest, and
    the model's mean score on each, in one grouped aggregate.
    """
    reason = F.coalesce(F.col("blacklist_reason"), F.lit(""))
    kind = (F.when(reason.startswith("card id"), F.lit("card"))
            .when(reason.startswith("district id"), F.lit("district")).otherwise(F.lit("none")))
    out = labelled.groupBy(kind.alias("reason_kind")).agg(
        F.count(F.lit(1)).alias("messages"), F.count("is_fraud").alias("labelled"),
        F.count(F.when(F.col("is_fraud"), 1)).alias("frauds"),
        F.avg("is_fraud_prediction").alias("mean_score"))
    return out.select("reason_kind", "messages", "labelled", "frauds",
                      F.when(F.col("labelled") > 0, F.col("frauds") / F.col("labelled")).alias("fraud_rate"),
                      "mean_score")
