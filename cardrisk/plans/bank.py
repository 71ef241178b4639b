"""Jobs over the bank export: fits, experiment assignment, dates and quality reports.

Each job takes the session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.dates import compact_date, iso_week, iso_weekday
from cardrisk.operators import changepoints, experiments, monitoring, outliers, quality, sketches, stats, velocity
from cardrisk.plans.sql_fragments import DISTINCT_TXNS_SQL, compact_date_sql
from cardrisk.session import fresh_path, stored
from cardrisk.sources.tables import read_table


def _txns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bank_txns")


def stddev_count(spark: SparkSession, folder: str, columns: Sequence[str] = ("amount", "balance")) -> DataFrame:
    """Sample standard deviation and non-null count of transaction columns, in one pass."""
    return stats.stddev_count(_txns(spark, folder), columns)


def fit_type_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each stored transaction type, null counted as the unknown category."""
    return stats.type_frequencies(_txns(spark, folder))


def fit_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean total spend per active account-day."""
    return stats.daily_spend(_txns(spark, folder))


def account_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's total spend and transactions per active day."""
    return stats.account_daily_spend(_txns(spark, folder))


def per_account_spend_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction's amount against its own account's average daily spend."""
    return stats.per_account_spend_ratio(_txns(spark, folder))


def experiment_hash(spark: SparkSession, folder: str, key: str = "account_id") -> DataFrame:
    """The experiment hash of each distinct account."""
    return experiments.assign_hash(_txns(spark, folder).select(key).distinct(), key)


def experiment_split(spark: SparkSession, folder: str,
                     groups: Sequence[tuple[str, float]] = experiments.DEFAULT_GROUPS) -> DataFrame:
    """Each distinct account's hash and treatment group."""
    return experiments.experiment_accounts(_txns(spark, folder), groups=groups)


def experiment_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Observed group and hash-bin shares of the accounts against their targets."""
    return experiments.balance_check(experiments.experiment_accounts(_txns(spark, folder)))


def compact_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct stored date with its calendar date, ISO weekday and ISO week."""
    d = compact_date(F.col("date"))
    return _txns(spark, folder).select("date").distinct().select(
        "date", d.alias("parsed"), iso_weekday(d).alias("weekday"), iso_week(d).alias("week"))


def top_accounts_by_volume(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k accounts with the most transactions and their share."""
    return quality.top_accounts_by_volume(_txns(spark, folder), k)


def validate_bank_txns(spark: SparkSession, folder: str, quarantine_path: str | None = None,
                       passed_path: str | None = None) -> DataFrame:
    """Split the bank rows: those failing a rule go to a quarantine with every reason, the rest pass on unchanged.

    Both are Parquet folders that are appended to, new ones below the shared folder
    without a path. Returns the failing rows.
    """
    checked = stored(quality.checked_bank_txns(_txns(spark, folder), read_table(spark, folder, "accounts")),
                     "checked-transactions")
    failing = quality.failing_bank_txns(checked)
    failing.write.mode("append").parquet(quarantine_path or fresh_path(spark, "bank-quarantine"))
    quality.passing_bank_txns(checked).write.mode("append").parquet(passed_path or fresh_path(spark, "bank-passed"))
    return failing


def account_velocity_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction, its account's transactions and amounts of the preceding 1, 7 and 30 days."""
    return velocity.account_velocity(_txns(spark, folder))


def account_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Payments of more than ten times what their account had usually spent on earlier days."""
    return outliers.amount_outliers(_txns(spark, folder))


def spend_changepoints(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's history divided into periods of steady spending, to see when its level changed for good."""
    return changepoints.spend_changepoints(_txns(spark, folder))


def daily_sketch_store(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Active accounts and typical amounts of the last 1, 7, 30 and 365 days, as of every day with transactions.

    The days' summaries are put into the folder ``store`` (a new one below the shared folder without it),
    and the ranges are read from there.
    """
    store = store or fresh_path(spark, "daily-sketches")
    sketches.store_days(sketches.daily_sketches(_txns(spark, folder)), store)
    return sketches.combined_ranges(sketches.read_store(spark, store))


def duplicate_bank_txns(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids stored more than once and whether the copies agree."""
    return quality.duplicate_bank_txns(_txns(spark, folder))


def unseen_type_values(spark: SparkSession, folder: str) -> DataFrame:
    """Type values that fall back to the unknown frequency code."""
    return quality.unseen_type_values(_txns(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate amount quartiles and 99th percentile per transaction type."""
    return monitoring.approx_amount_quantiles(_txns(spark, folder))


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.
_CD = compact_date_sql("date")
_SPENDING = f"""
SELECT *, {_CD} AS day FROM ({DISTINCT_TXNS_SQL}) t
WHERE type IN ('VYDAJ', 'VYBER') AND amount IS NOT NULL AND {_CD} IS NOT NULL
"""

STDDEV_COUNT_SQL = """
SELECT 'amount' AS "column",
  CASE WHEN count(amount) >= 2 THEN stddev_samp(CAST(amount AS DOUBLE)) ELSE 'NaN'::DOUBLE END AS std,
  count(amount) AS "count" FROM bank_txns
UNION ALL
SELECT 'balance', CASE WHEN count(balance) >= 2 THEN stddev_samp(CAST(balance AS DOUBLE)) ELSE 'NaN'::DOUBLE END,
  count(balance) FROM bank_txns
"""

TYPE_FREQUENCIES_SQL = f"""
SELECT coalesce(type, '_UNK_') AS type, count(*) AS rows, count(*) / sum(count(*)) OVER () AS frequency
FROM ({DISTINCT_TXNS_SQL}) t GROUP BY 1
"""

DAILY_SPEND_SQL = f"""
SELECT avg(CAST(spend AS DOUBLE)) AS average_daily_user_spend, count(*) AS account_days
FROM (SELECT account_id, date, sum(amount) AS spend FROM ({_SPENDING}) s GROUP BY 1, 2) d
"""

ACCOUNT_DAILY_SPEND_SQL = f"""
SELECT account_id, day, sum(amount) AS spend, count(DISTINCT trans_id) AS txns
FROM ({_SPENDING}) s GROUP BY 1, 2
"""

PER_ACCOUNT_SPEND_RATIO_SQL = f"""
WITH per_day AS ({ACCOUNT_DAILY_SPEND_SQL}),
avg_spend AS (SELECT account_id, avg(CAST(spend AS DOUBLE)) AS avg_daily_spend FROM per_day GROUP BY 1)
SELECT t.trans_id, t.account_id, t.amount, a.avg_daily_spend, CAST(t.amount AS DOUBLE) / a.avg_daily_spend AS ratio
FROM ({DISTINCT_TXNS_SQL}) t LEFT JOIN avg_spend a USING (account_id)
WHERE t.amount IS NOT NULL
"""

_BEFORE = "OVER (PARTITION BY account_id ORDER BY day RANGE BETWEEN INTERVAL {n} DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)"
ACCOUNT_VELOCITY_SQL = f"""
WITH t AS (SELECT trans_id, account_id, amount, {_CD} AS day FROM ({DISTINCT_TXNS_SQL}) d)
SELECT trans_id, account_id, {', '.join(
    f"count(*) {_BEFORE.format(n=n)} AS txns_{n}d, coalesce(sum(amount) {_BEFORE.format(n=n)}, 0) AS amount_{n}d"
    for n in velocity.VELOCITY_DAYS)}
FROM t WHERE day IS NOT NULL
UNION ALL SELECT trans_id, account_id, NULL, NULL, NULL, NULL, NULL, NULL FROM t WHERE day IS NULL
"""

AMOUNT_OUTLIERS_SQL = f"""
WITH s AS ({_SPENDING}),
history AS (
  SELECT d.account_id, d.day, list_sort(list(h.amount)) AS amounts, count(*) AS earlier
  FROM (SELECT DISTINCT account_id, day FROM s) d JOIN s h ON h.account_id = d.account_id AND h.day < d.day
  GROUP BY 1, 2 HAVING count(*) >= 10
),
usual AS (
  SELECT account_id, day, earlier,
    CAST((amounts[(earlier + 1) // 2] + amounts[earlier // 2 + 1]) * 0.5 AS DECIMAL(20, 5)) AS median
  FROM history
)
SELECT trans_id, account_id, day, amount, median, earlier FROM s JOIN usual USING (account_id, day)
WHERE median > 0 AND amount > 10 * median
"""

_HASH = """
(SELECT ((32 + list_sum(list_transform(range(32), lambda i: (32 - i) * CAST(('0x' || substr(h, 2 * i + 1, 2)) AS INTEGER)))) % 65521) * 65536
        + 1 + list_sum(list_transform(range(32), lambda i: CAST(('0x' || substr(h, 2 * i + 1, 2)) AS INTEGER)))
 FROM (SELECT sha256(coalesce(CAST(k.account_id AS VARCHAR), 'None')) AS h))
"""

EXPERIMENT_HASH_SQL = f"""
SELECT account_id, CAST({_HASH} AS DOUBLE) / 4294967296.0 AS experiment_group_hash
FROM (SELECT DISTINCT account_id FROM bank_txns) k
"""

EXPERIMENT_SPLIT_SQL = f"""
SELECT account_id, experiment_group_hash, CASE WHEN experiment_group_hash < 0.3 THEN 'A' ELSE 'B' END AS group_name
FROM ({EXPERIMENT_HASH_SQL}) h
"""

EXPERIMENT_BALANCE_CHECK_SQL = f"""
WITH s AS ({EXPERIMENT_SPLIT_SQL}), n AS (SELECT count(*) AS total FROM s),
g AS (
  SELECT 'A' AS group_name, 0.3 AS target, count(*) FILTER (WHERE group_name = 'A') AS accounts FROM s
  UNION ALL SELECT 'B', 0.7, count(*) FILTER (WHERE group_name = 'B') FROM s
  UNION ALL
  SELECT 'bin_' || b, 0.1, (SELECT count(*) FROM s WHERE floor(experiment_group_hash * 10) = b)
  FROM range(10) r(b)
)
SELECT group_name, accounts, accounts / total AS share, CAST(target AS DOUBLE) AS target,
  accounts / total - target AS deviation
FROM g, n
"""

COMPACT_DATES_SQL = f"""
SELECT date, {_CD} AS parsed, CAST(isodow({_CD}) AS BIGINT) AS weekday, CAST(week({_CD}) AS BIGINT) AS week
FROM (SELECT DISTINCT date FROM bank_txns) d
"""

TOP_ACCOUNTS_BY_VOLUME_SQL = f"""
WITH per AS (SELECT account_id, count(*) AS txns, coalesce(sum(amount), 0) AS amount
             FROM ({DISTINCT_TXNS_SQL}) t GROUP BY 1)
SELECT account_id, CAST(row_number() OVER (ORDER BY txns DESC, account_id) AS INTEGER) AS rank, txns,
  CAST(amount AS DECIMAL(28, 4)) AS amount, txns / (SELECT sum(txns) FROM per) AS share
FROM per ORDER BY txns DESC, account_id LIMIT 10
"""

VALIDATE_BANK_TXNS_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY trans_id) AS copy_no FROM bank_txns
)
SELECT trans_id, account_id, date, type, amount, reasons FROM (
  SELECT n.*, list_sort(list_filter([
      CASE WHEN amount IS NULL THEN 'null_amount' END,
      CASE WHEN amount <= 0 THEN 'non_positive_amount' END,
      CASE WHEN {_CD} IS NULL THEN 'bad_date' END,
      CASE WHEN type IS NULL OR type NOT IN ('VYDAJ', 'PRIJEM', 'VYBER') THEN 'unknown_type' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = n.account_id) THEN 'unknown_account' END,
      CASE WHEN copy_no > 1 THEN 'duplicate' END], lambda x: x IS NOT NULL)) AS reasons
  FROM numbered n) v
WHERE len(reasons) > 0
"""

DUPLICATE_BANK_TXNS_SQL = """
SELECT trans_id, count(*) AS copies,
  count(DISTINCT (trans_id, account_id, date, type, operation, amount, balance, k_symbol, bank, account)) = 1
    AS identical
FROM bank_txns GROUP BY trans_id HAVING count(*) > 1
"""

UNSEEN_TYPE_VALUES_SQL = f"""
SELECT type, count(*) AS rows FROM ({DISTINCT_TXNS_SQL}) t
WHERE type IS NULL OR type NOT IN ('VYDAJ', 'PRIJEM', 'VYBER') GROUP BY type
"""
