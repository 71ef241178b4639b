"""Jobs against their reference SQL in DuckDB over the same tables (multiset equality)."""

from __future__ import annotations

import os

import pytest

from cardrisk.plans import bank, messages, records
from oracle import compare, duck

CASES = {
    "stddev_count": (bank.stddev_count, bank.STDDEV_COUNT_SQL),
    "fit_type_frequencies": (bank.fit_type_frequencies, bank.TYPE_FREQUENCIES_SQL),
    "fit_daily_spend": (bank.fit_daily_spend, bank.DAILY_SPEND_SQL),
    "account_daily_spend": (bank.account_daily_spend, bank.ACCOUNT_DAILY_SPEND_SQL),
    "per_account_spend_ratio": (bank.per_account_spend_ratio, bank.PER_ACCOUNT_SPEND_RATIO_SQL),
    "account_velocity_features": (bank.account_velocity_features, bank.ACCOUNT_VELOCITY_SQL),
    "account_amount_outliers": (bank.account_amount_outliers, bank.AMOUNT_OUTLIERS_SQL),
    "experiment_hash": (bank.experiment_hash, bank.EXPERIMENT_HASH_SQL),
    "experiment_split": (bank.experiment_split, bank.EXPERIMENT_SPLIT_SQL),
    "experiment_balance_check": (bank.experiment_balance_check, bank.EXPERIMENT_BALANCE_CHECK_SQL),
    "compact_dates": (bank.compact_dates, bank.COMPACT_DATES_SQL),
    "top_accounts_by_volume": (bank.top_accounts_by_volume, bank.TOP_ACCOUNTS_BY_VOLUME_SQL),
    "validate_bank_txns": (bank.validate_bank_txns, bank.VALIDATE_BANK_TXNS_SQL),
    "duplicate_bank_txns": (bank.duplicate_bank_txns, bank.DUPLICATE_BANK_TXNS_SQL),
    "unseen_type_values": (bank.unseen_type_values, bank.UNSEEN_TYPE_VALUES_SQL),
    "flatten_transactions": (records.flatten_transactions, records.FLATTEN_TRANSACTIONS_SQL),
    "read_blacklists": (records.read_blacklists, records.READ_BLACKLISTS_SQL),
    "blacklist_verdict": (records.blacklist_verdict, records.BLACKLIST_VERDICT_SQL),
    "blacklist_line_audit": (records.blacklist_line_audit, records.BLACKLIST_LINE_AUDIT_SQL),
    "make_features": (records.make_features_job, records.MAKE_FEATURES_SQL),
    "make_features_reference_parity": (records.make_features_legacy_a4,
                                       records.MAKE_FEATURES_LEGACY_A4_SQL),
    "score_transactions": (records.score_transactions, records.SCORE_TRANSACTIONS_SQL),
    "impute_rules": (records.impute_rules, records.IMPUTE_RULES_SQL),
    "impute_with_stddev": (records.impute_with_stddev, records.IMPUTE_WITH_STDDEV_SQL),
    "unpivot_records": (records.unpivot_records, records.UNPIVOT_RECORDS_SQL),
    "fit_feature_scalers": (records.fit_feature_scalers, records.FIT_FEATURE_SCALERS_SQL),
    "orphan_transactions": (records.orphan_transactions, records.ORPHAN_TRANSACTIONS_SQL),
    "flatten_fanout_counts": (records.flatten_fanout_counts, records.FLATTEN_FANOUT_COUNTS_SQL),
    "card_issued_after_txn": (records.card_issued_after_txn, records.CARD_ISSUED_AFTER_TXN_SQL),
    "transactions_csv_roundtrip": (records.transactions_csv_roundtrip, records.FLATTEN_TRANSACTIONS_SQL),
    "dedupe_redelivered_messages": (messages.dedupe_redelivered_messages, messages.DEDUPE_REDELIVERED_MESSAGES_SQL),
    "message_tumbling_windows": (messages.message_tumbling_windows, messages.MESSAGE_TUMBLING_WINDOWS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    ok, message = compare(job(spark, folder), duck(folder), sql)
    assert ok, message


def test_the_flattened_table_is_written_in_order(spark, small):
    files = sorted(records.flatten_transactions(spark, small).inputFiles())
    ids = [r.trans_id for f in files for r in spark.read.parquet(f).select("trans_id").coalesce(1).collect()]
    assert len(ids) == records.records(spark, small).count() and ids == sorted(ids)


def test_backfill_quota_takes_the_first_rows(spark, small):
    from pyspark.sql import functions as F

    all_rows = records.records(spark, small).orderBy(
        "trans_id", "card_id", F.col("loan_date").asc_nulls_first()).collect()
    top = records.backfill_quota(spark, small, 4).collect()
    def key(r):
        return (r.trans_id, r.card_id, -1 if r.loan_date is None else r.loan_date)

    assert [key(r) for r in top] == [key(r) for r in all_rows[:4]]
    assert records.backfill_quota(spark, small, 10**9).count() == len(all_rows)


def test_large_backfill_quota_is_taken_from_the_sorted_partitions(spark, small, monkeypatch):
    from pyspark.sql import functions as F

    from cardrisk.operators import flatten

    monkeypatch.setattr(flatten, "TOP_K_ROWS", 1)
    all_rows = records.records(spark, small).orderBy(
        "trans_id", "card_id", F.col("loan_date").asc_nulls_first()).collect()

    def key(r):
        return (r.trans_id, r.card_id, -1 if r.loan_date is None else r.loan_date)

    for n in (2, 37, len(all_rows) - 1):
        top = records.backfill_quota(spark, small, n).collect()
        assert sorted(key(r) for r in top) == [key(r) for r in all_rows[:n]]
