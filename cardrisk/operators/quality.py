"""Data-quality reports over the bank export and the flattened records.

Each report is an aggregate or a join of aggregates. Copies of one transaction are
counted before they are expanded again, and per-account figures are joined back by
key, so no report gathers one hot key's rows into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.dates import compact_date, compact_date_prefix
from cardrisk.functions.features import SHIPPED_CONSTANTS, UNKNOWN_TYPE
from cardrisk.operators.flatten import TXN_COLUMNS, account_cards, account_districts, distinct_transactions
from cardrisk.session import shared_dir, stored

KNOWN_TYPES = tuple(k for k in SHIPPED_CONSTANTS.type_encoding if k != UNKNOWN_TYPE)


def checked_bank_txns(bank_txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every stored copy with ``reasons``, the sorted list of the checks it fails (empty when it passes).

    Identical copies are counted once (``_copies``), checked once, then expanded back:
    of k copies of a trans_id, k-1 carry ``duplicate``. The distinct rows with their
    copy counts feed two steps, so they are checkpointed and the export is grouped once.
    """
    shared_dir(bank_txns.sparkSession)
    grouped = bank_txns.groupBy(*TXN_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")).checkpoint()
    # The copy that counts as the original is the first one of the id's least row.
    per_id = grouped.groupBy("trans_id").agg(F.min(F.struct(*TXN_COLUMNS)).alias("_first"))
    known = stored(accounts.select("account_id").distinct().withColumn("_known", F.lit(True)), "known-accounts")
    checked = grouped.join(known, "account_id", "left").join(
        per_id.withColumnRenamed("trans_id", "_id"), F.col("trans_id").eqNullSafe(F.col("_id")))
    expanded = checked.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    original = (F.col("_copy") == 1) & F.struct(*TXN_COLUMNS).eqNullSafe(F.col("_first"))
    checks = [
        F.when(F.col("amount").isNull(), F.lit("null_amount")),
        F.when(F.col("amount") <= 0, F.lit("non_positive_amount")),
        F.when(compact_date(F.col("date")).isNull(), F.lit("bad_date")),
        F.when(F.col("type").isNull() | ~F.col("type").isin(*KNOWN_TYPES), F.lit("unknown_type")),
        F.when(F.col("_known").isNull(), F.lit("unknown_account")),
        F.when(~original, F.lit("duplicate")),
    ]
    return expanded.select(*TXN_COLUMNS, F.array_sort(F.array_compact(F.array(*checks))).alias("reasons"))


def failing_bank_txns(checked: DataFrame) -> DataFrame:
    """The rows of :func:`checked_bank_txns` that fail a check, with their reasons."""
    return checked.filter(F.size("reasons") > 0).select(
        "trans_id", "account_id", "date", "type", "amount", "reasons")


def passing_bank_txns(checked: DataFrame) -> DataFrame:
    """The rows of :func:`checked_bank_txns` that pass every check, unchanged."""
    return checked.filter(F.size("reasons") == 0).select(*TXN_COLUMNS)


def duplicate_bank_txns(bank_txns: DataFrame) -> DataFrame:
    """Trans ids stored more than once: how many rows, and whether all copies are equal."""
    variants = bank_txns.groupBy(*TXN_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_id = variants.groupBy("trans_id").agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants"))
    return per_id.filter(F.col("copies") > 1).select(
        "trans_id", F.col("copies").cast("bigint"), (F.col("_variants") == 1).alias("identical"))


def orphan_transactions(bank_txns: DataFrame, accounts: DataFrame, districts: DataFrame,
                        dispositions: DataFrame, cards: DataFrame) -> DataFrame:
    """Transactions that flattening drops, with the first reason that applies."""
    txns = bank_txns.select("trans_id", "account_id").distinct()
    placed = account_districts(accounts, districts).select("account_id").distinct().withColumn("_placed", F.lit(True))
    carded = account_cards(dispositions, cards).select("account_id").distinct().withColumn("_carded", F.lit(True))
    # One stored row per account, so that a hot account's partition of the join can be split.
    per_account = stored(
        accounts.select("account_id").distinct().join(placed, "account_id", "left").join(carded, "account_id", "left")
        .select("account_id", F.when(F.col("_placed").isNull(), F.lit("no_district"))
                .when(F.col("_carded").isNull(), F.lit("no_card")).otherwise(F.lit("")).alias("reason")),
        "account-reasons")
    reasons = txns.join(per_account, "account_id", "left").select(
        "trans_id", "account_id", F.coalesce("reason", F.lit("no_account")).alias("reason"))
    return reasons.filter(F.col("reason") != "")


def flatten_fanout_counts(bank_txns: DataFrame, accounts: DataFrame, districts: DataFrame,
                          dispositions: DataFrame, cards: DataFrame, loans: DataFrame) -> DataFrame:
    """Records per transaction = cards of its account x max(loans, 1), from per-account counts.

    The fan-out is counted per account and joined to the transactions, so the
    flattened rows are never materialized.
    """
    n_cards = account_cards(dispositions, cards).groupBy("account_id").agg(
        F.count_distinct("card_id").alias("cards"))
    n_loans = loans.groupBy("account_id").agg(F.count(F.lit(1)).alias("loans"))
    per_account = (account_districts(accounts, districts).select("account_id")
                   .join(n_cards, "account_id").join(n_loans, "account_id", "left")
                   .withColumn("loans", F.coalesce(F.col("loans"), F.lit(0)).cast("bigint")))
    txns = bank_txns.select("trans_id", "account_id").distinct()
    return txns.join(stored(per_account, "account-fanout"), "account_id").select(
        "trans_id", "account_id",
        (F.col("cards") * F.greatest(F.col("loans"), F.lit(1))).cast("bigint").alias("records"),
        F.col("cards").cast("bigint"), "loans")


def card_issued_after_txn(records: DataFrame) -> DataFrame:
    """Flattened records whose card was issued after the transaction date."""
    txn_date = compact_date(F.col("date"))
    issued = compact_date_prefix(F.col("card_issued"))
    return (records.select("trans_id", "card_id", txn_date.alias("txn_date"), issued.alias("issued_date"))
            .filter(F.col("issued_date") > F.col("txn_date"))
            .withColumn("card_age_days", F.datediff("txn_date", "issued_date").cast("int")))


def unseen_type_values(bank_txns: DataFrame) -> DataFrame:
    """Stored type values that fall back to the unknown code, with their counts."""
    txns = distinct_transactions(bank_txns)
    return (txns.filter(F.col("type").isNull() | ~F.col("type").isin(*KNOWN_TYPES))
            .groupBy("type").agg(F.count(F.lit(1)).alias("rows")))


def top_accounts_by_volume(bank_txns: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest accounts (ties by smaller id) with their share of all transactions.

    Per-account counts are one aggregate, checkpointed (one row per account) so the
    transactions are deduplicated and counted once; the total is the sum of those
    counts and the top k a take-ordered over them.
    """
    shared_dir(bank_txns.sparkSession)
    per_account = distinct_transactions(bank_txns).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("amount")).checkpoint()
    total = per_account.agg(F.sum("txns")).first()[0] or 0
    top = per_account.orderBy(F.desc("txns"), F.asc("account_id")).limit(int(k))
    order = Window.orderBy(F.desc("txns"), F.asc("account_id"))  # over the k rows of the top list only
    return top.select(
        "account_id", F.row_number().over(order).cast("int").alias("rank"), F.col("txns").cast("bigint"),
        F.coalesce(F.col("amount"), F.lit(0).cast("decimal(28,4)")).cast("decimal(28,4)").alias("amount"),
        (F.col("txns") / F.lit(float(total))).alias("share"))
