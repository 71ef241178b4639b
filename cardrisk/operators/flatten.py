"""Flattening the bank tables into transaction records.

One record per distinct transaction, per card held by any disposition of its
account, and per loan of the account (or once with null loan columns). Accounts
without a card, or whose account or district is missing, give no record. No time
condition applies, so a card issued after the transaction still joins.

Plan: the dimension tables are joined first into one row per (account, card, loan),
so the large transaction table takes a single shuffle join on ``account_id``. The
district table (one row per district) is broadcast after a size check. The joined
dimensions are stored first: the join then has an exchange of its own on both sides,
which AQE needs to split the partition of a hot account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.joins import bounded_broadcast
from cardrisk.operators.numbering import number_rows
from cardrisk.schemas import RECORD_COLUMNS
from cardrisk.session import stored

TXN_COLUMNS = ["trans_id", "account_id", "date", "type", "operation", "amount", "balance",
               "k_symbol", "bank", "account"]
DISTRICT_COLUMNS = [f"a{i}" for i in range(2, 17)]


def distinct_transactions(bank_txns: DataFrame) -> DataFrame:
    """Bank transactions with exact repeated rows counted once."""
    return bank_txns.select(*TXN_COLUMNS).distinct()


def account_cards(dispositions: DataFrame, cards: DataFrame) -> DataFrame:
    """One row per card, with the account its disposition belongs to."""
    disp = dispositions.select("disp_id", "account_id", F.col("type").alias("disp_type"))
    crd = cards.select("card_id", "disp_id", F.col("type").alias("card_type"), F.col("issued").alias("card_issued"))
    return disp.join(crd, "disp_id").drop("disp_id")


def account_loans(loans: DataFrame) -> DataFrame:
    return loans.select(
        "account_id",
        F.col("date").alias("loan_date"), F.col("amount").alias("loan_amount"),
        F.col("duration").alias("loan_duration"), F.col("payments").alias("loan_payments"),
        F.col("status").alias("loan_status"),
    )


def account_districts(accounts: DataFrame, districts: DataFrame) -> DataFrame:
    """Accounts whose district exists, with the district's figures."""
    acc = accounts.select("account_id", "district_id", F.col("frequency").alias("acct_freq"))
    dist = districts.select(F.col("a1").alias("district_id"), *DISTRICT_COLUMNS)
    return acc.join(bounded_broadcast(dist), "district_id")


def account_profile(accounts: DataFrame, districts: DataFrame, dispositions: DataFrame,
                    cards: DataFrame, loans: DataFrame) -> DataFrame:
    """One row per (account, card, loan or none): everything a record adds to a transaction."""
    return (
        account_districts(accounts, districts)
        .join(account_cards(dispositions, cards), "account_id")
        .join(account_loans(loans), "account_id", "left")
    )


def flatten_transactions(bank_txns: DataFrame, accounts: DataFrame, districts: DataFrame,
                         dispositions: DataFrame, cards: DataFrame, loans: DataFrame) -> DataFrame:
    """The 36-column transaction records, unsorted."""
    profile = stored(account_profile(accounts, districts, dispositions, cards, loans), "account-profile")
    return distinct_transactions(bank_txns).join(profile, "account_id").select(*RECORD_COLUMNS)


def flatten_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return flatten_transactions(tables["bank_txns"], tables["accounts"], tables["districts"],
                                tables["dispositions"], tables["cards"], tables["loans"])


def sort_records(records: DataFrame) -> DataFrame:
    """Records in transaction id order (ties in any order), as the export writes them."""
    return records.orderBy("trans_id")


# Largest quota taken as a top-k; each task keeps up to this many rows in memory.
TOP_K_ROWS = 100_000


def backfill_quota(records: DataFrame, n: int = 4) -> DataFrame:
    """The first ``n`` records by trans_id, card_id and loan_date (nulls first).

    A small quota is planned as a top-k. A large one would make every task buffer
    ``n`` rows (or, past Spark's fallback, funnel them through one task), so it is
    taken from a range-partitioned sort instead: the sorted rows are numbered by
    partition offsets (:func:`number_rows`) and those numbered up to ``n`` are kept.
    """
    n = int(n)
    order = [F.col("trans_id").asc_nulls_first(), F.col("card_id").asc_nulls_first(),
             F.col("loan_date").asc_nulls_first()]
    if n <= TOP_K_ROWS:
        return records.orderBy(*order).limit(max(n, 0))
    numbered = number_rows(records.orderBy(*order), "_rank")
    return numbered.where(F.col("_rank") <= F.lit(n)).drop("_rank")


def write_sorted_records(records: DataFrame, path: str) -> None:
    """Write the flattened table sorted by trans_id: range-partitioned files, each sorted."""
    sort_records(records).write.mode("errorifexists").parquet(path)
