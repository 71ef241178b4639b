"""Flattened records brought up to date after new transactions, cards and loans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.flatten import flatten_tables
from cardrisk.operators.reconcile import changed_records, paired_records
from cardrisk.schemas import RECORD_COLUMNS
from cardrisk.session import stored
from cardrisk.sources.sinks import append_to_table, upsert_by_key


def affected_transactions(tables: dict[str, DataFrame], arrived: dict[str, Column]) -> DataFrame:
    """New transactions, and all transactions of accounts with a new card or loan.

    ``arrived`` tells for ``bank_txns``, ``cards`` and ``loans`` which rows are new.
    """
    cards = tables["cards"].where(arrived["cards"]).select("disp_id")
    accounts = (tables["dispositions"].join(cards, "disp_id", "left_semi").select("account_id")
                .union(tables["loans"].where(arrived["loans"]).select("account_id")).distinct())
    txns = tables["bank_txns"]
    return txns.where(arrived["bank_txns"]).unionByName(txns.where(~arrived["bank_txns"]).join(accounts, "account_id", "left_semi"))


def update_records(table: str, tables: dict[str, DataFrame], arrived: dict[str, Column]) -> DataFrame:
    """Bring the flattened records in ``table`` up to date; returns the rows added and removed.

    Only affected transactions are flattened, and compared with their stored records. ``change`` is
    'insert' or 'delete', once for each copy of a record that was missing or too many. Records are added by
    appending; only transactions with a record to remove, such as one without the account's first loan, are
    rewritten. A run that was interrupted is completed by the next one, and a repeated run changes nothing.
    """
    affected = stored(affected_transactions(tables, arrived), "affected-transactions")
    spark = affected.sparkSession
    wanted = stored(flatten_tables(tables | {"bank_txns": affected}), "current-records")
    spark.catalog.refreshTable(table)
    held = spark.table(table).select(*RECORD_COLUMNS).join(affected.select("trans_id").distinct(), "trans_id", "left_semi").select(
        *RECORD_COLUMNS)
    rows = wanted.count() + spark.table(table).count()
    changes = stored(changed_records(paired_records(wanted, held, rows)), "record-changes")
    rewritten = changes.where("change = 'delete'").select("trans_id").distinct()
    # Rewriting comes first, so that it does not write the added records again.
    upsert_by_key(wanted.join(rewritten, "trans_id", "left_semi"), table, ["trans_id"])
    append_to_table(changes.where("change = 'insert'").join(rewritten, "trans_id", "left_anti"), table)
    return changes
