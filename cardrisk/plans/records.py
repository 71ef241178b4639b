"""Jobs over the flattened transaction records: flatten, export, features, scores, reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.features import SHIPPED_CONSTANTS, FeatureConstants, make_features
from cardrisk.functions.features import make_features_legacy_a4 as legacy_a4_features
from cardrisk.functions.scoring import load_release, model_score
from cardrisk.operators import flatten, impute, monitoring, quality, reconcile, reshape, stats
from cardrisk.plans.scoring import decodable, decoded_messages
from cardrisk.plans.sql_fragments import (DISTINCT_TXNS_SQL, FLATTEN_SQL, compact_date_sql, features_sql,
                                          issued_date_sql)
from cardrisk.schemas import ENVELOPE_SCHEMA, FEATURE_COLUMNS, RECORD_COLUMNS
from cardrisk.session import fresh_path, stored
from cardrisk.sources import blacklists, delimited
from cardrisk.sources.protobuf_codec import encode_transactions
from cardrisk.sources.sinks import append_messages, path_exists
from cardrisk.sources.tables import read_bank_tables, read_table


def records(spark: SparkSession, folder: str) -> DataFrame:
    """The flattened records of the bank tables in ``folder`` (unsorted)."""
    return flatten.flatten_tables(read_bank_tables(spark, folder))


def flatten_transactions(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the 36-column records sorted by trans_id and return the written table.

    Its files follow each other by name and each is sorted; sort again where a query needs the order.

    The Parquet folder ``path`` must be new; without it one is made below the shared folder.
    """
    path = path or fresh_path(spark, "flattened-transactions")
    flatten.write_sorted_records(records(spark, folder), path)
    return spark.read.parquet(path)


def backfill_quota(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """The first n records in transaction order."""
    return flatten.backfill_quota(records(spark, folder), n)


def transactions_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the records as CSV below the shared folder and read them back typed."""
    path = fresh_path(spark, "transactions-csv")
    delimited.write_transactions_csv(records(spark, folder), path)
    return delimited.read_transactions_csv(spark, path)


def publish_transaction_messages(spark: SparkSession, folder: str, log_path: str | None = None) -> DataFrame:
    """Encode every record as a Transaction payload and append it to a message log.

    The log is a Parquet folder of ``message_id, publish_time, payload`` rows; without
    ``log_path`` a new one is made below the shared folder. Returns the encoded rows.
    """
    encoded = stored(encode_transactions(records(spark, folder)), "encoded-transactions")
    append_messages(encoded, log_path or fresh_path(spark, "txn-message-log"))
    return encoded


def reconcile_message_log(spark: SparkSession, folder: str, log_path: str | None = None) -> DataFrame:
    """Per transaction: its records, its messages and the pairs that agree; unpublished records are published.

    The message log is the folder's table and what earlier runs appended at ``log_path``
    (a new folder below the shared folder without it), so a second run finds all records.
    """
    log_path = log_path or fresh_path(spark, "txn-message-log")
    log = read_table(spark, folder, "txn_messages").select(*ENVELOPE_SCHEMA.fieldNames())
    if path_exists(spark, log_path):
        log = log.unionByName(spark.read.schema(ENVELOPE_SCHEMA).parquet(log_path))
    messages = decodable(decoded_messages(log))
    rows = read_table(spark, folder, "bank_txns").count() + log.count()
    paired = stored(reconcile.paired_records(records(spark, folder), messages, rows), "paired-records")
    counts = stored(reconcile.match_counts(paired), "match-counts")
    append_messages(encode_transactions(reconcile.unpaired_records(paired)), log_path)
    return counts


def make_features_job(spark: SparkSession, folder: str,
                      constants: FeatureConstants = SHIPPED_CONSTANTS) -> DataFrame:
    """The records with the seven model features."""
    return make_features(records(spark, folder), constants)


def make_features_legacy_a4(spark: SparkSession, folder: str) -> DataFrame:
    """The records with features as the scorer first computed them: a4 scaled with the amount statistics."""
    return legacy_a4_features(records(spark, folder))


def score_transactions(spark: SparkSession, folder: str, release_id: int = 1) -> DataFrame:
    """Featured records scored by one registered release."""
    model = load_release(read_table(spark, folder, "model_releases"), release_id)
    scored = make_features(records(spark, folder)).withColumn("is_fraud_prediction", model_score(model))
    return scored.select("trans_id", "card_id", "loan_date", *FEATURE_COLUMNS, "is_fraud_prediction")


def blacklist_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Records flagged by the card and district blacklists."""
    lists = blacklists.read_blacklists(read_table(spark, folder, "blacklist_lines"))
    return blacklists.blacklist_verdict(records(spark, folder), lists).select(
        "trans_id", "card_id", "district_id", "blacklist_is_fraud", "blacklist_reason")


def impute_rules(spark: SparkSession, folder: str, rules: Sequence[impute.Rule] = impute.DEFAULT_RULES) -> DataFrame:
    """The records with the imputation rules applied."""
    return impute.impute(records(spark, folder), rules)


def impute_with_stddev(spark: SparkSession, folder: str,
                       columns: Sequence[str] = ("a4", "a12", "a15", "loan_payments")) -> DataFrame:
    """Nulls of chosen columns filled with each column's sample standard deviation."""
    return stats.impute_with_stddev(records(spark, folder), columns).select("trans_id", "card_id", *columns)


def unpivot_records(spark: SparkSession, folder: str, id_column: str = "trans_id") -> DataFrame:
    """Every record as key-value rows."""
    return reshape.unpivot_records(records(spark, folder), id_column)


def fit_feature_scalers(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample deviation of amount, a4 and card age."""
    t = read_bank_tables(spark, folder)
    return stats.feature_scalers(t["bank_txns"], t["accounts"], t["districts"], t["dispositions"], t["cards"])


def refit_feature_constants(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Fit every feature constant, persist them as one versioned object and return them.

    Fails, writing nothing, when a deviation is zero or undefined. ``store`` is the
    folder holding constant versions; without it a new one below the shared folder. Each
    run adds a version named after its UTC time, so the greatest name is the latest.
    """
    t = read_bank_tables(spark, folder)
    constants = stats.fit_constants(t["bank_txns"], t["accounts"], t["districts"], t["dispositions"], t["cards"],
                                    version=f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}")
    target = f"{(store or fresh_path(spark, 'feature-constants')).rstrip('/')}/version={constants.version}"
    stats.constants_table(spark, constants).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def load_constants(spark: SparkSession, path: str, version: str = "refit") -> FeatureConstants:
    """Load a constants set persisted by :func:`refit_feature_constants`."""
    return stats.constants_from_table(spark.read.parquet(path), version)


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions that flattening drops, with the reason."""
    t = read_bank_tables(spark, folder)
    return quality.orphan_transactions(t["bank_txns"], t["accounts"], t["districts"], t["dispositions"], t["cards"])


def flatten_fanout_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per transaction from its account's cards and loans."""
    t = read_bank_tables(spark, folder)
    return quality.flatten_fanout_counts(t["bank_txns"], t["accounts"], t["districts"], t["dispositions"],
                                         t["cards"], t["loans"])


def card_issued_after_txn(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose card was issued after the transaction."""
    return quality.card_issued_after_txn(records(spark, folder))


def approx_distinct_cards_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct cards and accounts per district, of the accounts that have flattened records.

    Counted from the accounts with transactions and their cards; no record is built.
    """
    t = read_bank_tables(spark, folder)
    active = t["bank_txns"].select("account_id").distinct()
    held = flatten.account_cards(t["dispositions"], t["cards"]).select("account_id", "card_id")
    return monitoring.approx_distinct_by_district(
        flatten.account_districts(t["accounts"], t["districts"]).select("account_id", "district_id")
        .join(active, "account_id", "left_semi").join(held, "account_id"))


def blacklist_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every blacklist line classified, with its id and whether the id is known."""
    return blacklists.audit_lines(read_table(spark, folder, "blacklist_lines"), read_table(spark, folder, "cards"),
                                  read_table(spark, folder, "districts"))


def read_blacklists(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Distinct ids of each blacklist; rejected lines are reported with file and line number.

    The report is a Parquet folder of ``file, line_no, line`` rows appended at
    ``rejects_path`` (a new folder below the shared folder without it).
    """
    lines = read_table(spark, folder, "blacklist_lines")
    blacklists.rejected_lines(lines).write.mode("append").parquet(rejects_path or fresh_path(spark, "blacklist-rejects"))
    return blacklists.read_blacklists(lines)


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.
_BLACKLIST_IDS = """
SELECT file, line_no, line,
  CASE WHEN regexp_full_match(regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '[+-]?[0-9]+')
       THEN TRY_CAST(regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS BIGINT) END AS id
FROM blacklist_lines
"""

FLATTEN_TRANSACTIONS_SQL = FLATTEN_SQL

READ_BLACKLISTS_SQL = f"SELECT DISTINCT file AS list, id FROM ({_BLACKLIST_IDS}) b WHERE id IS NOT NULL"

BLACKLIST_VERDICT_SQL = f"""
WITH r AS ({FLATTEN_SQL}), l AS ({READ_BLACKLISTS_SQL})
SELECT trans_id, card_id, district_id,
  (card_id IN (SELECT id FROM l WHERE list = 'cards')) OR (district_id IN (SELECT id FROM l WHERE list = 'districts'))
    AS blacklist_is_fraud,
  CASE WHEN card_id IN (SELECT id FROM l WHERE list = 'cards') THEN 'card id ' || CAST(card_id AS VARCHAR)
       WHEN district_id IN (SELECT id FROM l WHERE list = 'districts') THEN 'district id ' || CAST(district_id AS VARCHAR)
       ELSE '' END AS blacklist_reason
FROM r
"""

BLACKLIST_LINE_AUDIT_SQL = f"""
WITH b AS ({_BLACKLIST_IDS})
SELECT file, line_no, line, id,
  CASE WHEN id IS NULL THEN 'rejected'
       WHEN EXISTS (SELECT 1 FROM b b2 WHERE b2.file = b.file AND b2.id = b.id AND b2.line_no < b.line_no)
         THEN 'repeated'
       ELSE 'accepted' END AS status,
  CASE WHEN id IS NULL THEN NULL
       WHEN file = 'cards' THEN id IN (SELECT card_id FROM cards)
       WHEN file = 'districts' THEN id IN (SELECT a1 FROM districts)
       ELSE false END AS known
FROM b
"""

MAKE_FEATURES_SQL = features_sql()
MAKE_FEATURES_LEGACY_A4_SQL = features_sql(a4_mean=5924.14, a4_std=9522.73)

SCORE_TRANSACTIONS_SQL = f"""
WITH m AS (SELECT intercept AS b, weights AS w FROM model_releases WHERE release_id = 1)
SELECT trans_id, card_id, loan_date, f_date_day_of_week, f_date_week_number, f_type, f_amount,
  f_amount_to_daily_spend, f_a4, f_card_age,
  1.0 / (1.0 + exp(-(b + w[1] * f_date_day_of_week + w[2] * f_date_week_number + w[3] * f_type + w[4] * f_amount
                     + w[5] * f_amount_to_daily_spend + w[6] * f_a4 + w[7] * f_card_age))) AS is_fraud_prediction
FROM ({MAKE_FEATURES_SQL}) f, m
"""

IMPUTE_RULES_SQL = f"""
SELECT trans_id, account_id, date, type, coalesce(operation, 'UNKNOWN') AS operation, amount,
  CASE WHEN balance < 0 THEN CAST(0 AS DECIMAL(18, 4)) ELSE balance END AS balance,
  CASE WHEN k_symbol IS NULL OR k_symbol = '' THEN 'NONE' ELSE k_symbol END AS k_symbol,
  bank, account, district_id, acct_freq, a2, a3, a4, a5, a6, a7, a8, a9, a10, a11,
  coalesce(a12, CAST(0 AS DECIMAL(18, 4))) AS a12, a13, a14, a15, a16, disp_type, card_id, card_type, card_issued,
  loan_date, coalesce(loan_amount, 0) AS loan_amount, loan_duration, loan_payments, loan_status
FROM ({FLATTEN_SQL}) r
"""

IMPUTE_WITH_STDDEV_SQL = f"""
WITH r AS ({FLATTEN_SQL}),
s AS (SELECT stddev_samp(CAST(a4 AS DOUBLE)) AS a4, stddev_samp(CAST(a12 AS DOUBLE)) AS a12,
             stddev_samp(CAST(a15 AS DOUBLE)) AS a15, stddev_samp(CAST(loan_payments AS DOUBLE)) AS lp FROM r)
SELECT trans_id, card_id, coalesce(CAST(r.a4 AS DOUBLE), s.a4) AS a4, coalesce(CAST(r.a12 AS DOUBLE), s.a12) AS a12,
  coalesce(CAST(r.a15 AS DOUBLE), s.a15) AS a15, coalesce(CAST(r.loan_payments AS DOUBLE), s.lp) AS loan_payments
FROM r, s
"""

_UNPIVOTED = [c for c in RECORD_COLUMNS if c != "trans_id"]
UNPIVOT_RECORDS_SQL = f"""
SELECT trans_id, key, value
FROM (SELECT trans_id, {', '.join(f'CAST({c} AS VARCHAR) AS {c}' for c in _UNPIVOTED)} FROM ({FLATTEN_SQL}) r) x
UNPIVOT INCLUDE NULLS (value FOR key IN ({', '.join(_UNPIVOTED)}))
"""

FIT_FEATURE_SCALERS_SQL = f"""
WITH r AS ({FLATTEN_SQL}),
t AS ({DISTINCT_TXNS_SQL}),
a4 AS (SELECT DISTINCT trans_id, a4 FROM r WHERE a4 IS NOT NULL),
age AS (SELECT DISTINCT trans_id, card_id,
               date_diff('day', {issued_date_sql('card_issued')}, {compact_date_sql('date')}) AS age FROM r)
SELECT 'amount' AS feature, avg(CAST(amount AS DOUBLE)) AS mean, stddev_samp(CAST(amount AS DOUBLE)) AS std,
  count(amount) AS n FROM t
UNION ALL SELECT 'a4', avg(CAST(a4 AS DOUBLE)), stddev_samp(CAST(a4 AS DOUBLE)), count(a4) FROM a4
UNION ALL SELECT 'card_age', avg(CAST(age AS DOUBLE)), stddev_samp(CAST(age AS DOUBLE)), count(age) FROM age
"""

ORPHAN_TRANSACTIONS_SQL = f"""
SELECT trans_id, account_id,
  CASE WHEN account_id NOT IN (SELECT account_id FROM accounts) THEN 'no_account'
       WHEN account_id NOT IN (SELECT a.account_id FROM accounts a JOIN districts d ON a.district_id = d.a1)
         THEN 'no_district'
       ELSE 'no_card' END AS reason
FROM (SELECT DISTINCT trans_id, account_id FROM bank_txns) t
WHERE trans_id NOT IN (SELECT trans_id FROM ({FLATTEN_SQL}) r)
"""

FLATTEN_FANOUT_COUNTS_SQL = f"""
SELECT trans_id, any_value(account_id) AS account_id, count(*) AS records, count(DISTINCT card_id) AS cards,
  (SELECT count(*) FROM loans l WHERE l.account_id = any_value(r.account_id)) AS loans
FROM ({FLATTEN_SQL}) r GROUP BY trans_id
"""

CARD_ISSUED_AFTER_TXN_SQL = f"""
SELECT trans_id, card_id, txn_date, issued_date, CAST(date_diff('day', issued_date, txn_date) AS INTEGER) AS card_age_days
FROM (SELECT trans_id, card_id, {compact_date_sql('date')} AS txn_date, {issued_date_sql('card_issued')} AS issued_date
      FROM ({FLATTEN_SQL}) r) x
WHERE issued_date > txn_date
"""
