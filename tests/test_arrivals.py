"""Updated records against a full flatten of the tables before and after."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardrisk.operators.arrivals import update_records
from cardrisk.operators.flatten import flatten_tables
from cardrisk.operators.reconcile import changed_records, paired_records
from cardrisk.plans.records import flatten_transactions
from cardrisk.plans.streams import incremental_flatten
from cardrisk.session import fresh_path
from cardrisk.sources.sinks import append_to_table, create_table
from cardrisk.sources.tables import read_bank_tables


def _counted(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_an_update_equals_a_full_flatten(spark, data_dir, folder):
    tables = read_bank_tables(spark, os.path.join(data_dir, folder))
    arrived = {name: F.pmod(F.xxhash64(key), F.lit(3)) == 0 for name, key in (("bank_txns", "trans_id"), ("cards", "card_id"))}
    arrived["loans"] = F.col("loan_id").isNotNull()
    before = flatten_tables(tables | {name: tables[name].where(~new) for name, new in arrived.items()})
    table = f"records_{uuid.uuid4().hex[:10]}"
    create_table(spark, table, before.schema, fresh_path(spark, "records"), bucket_keys=("trans_id",), buckets=4)
    append_to_table(before, table)

    changes = update_records(table, tables, arrived)
    old, new = _counted(before), _counted(flatten_tables(tables))
    added, removed = (_counted(changes.where(F.col("change") == c).drop("change")) for c in ("insert", "delete"))
    assert added == new - old and removed == old - new and added and removed
    spark.catalog.refreshTable(table)
    assert _counted(spark.table(table).drop("key_bucket")) == new
    assert update_records(table, tables, arrived).count() == 0


def test_rows_are_new_from_the_cutoff_on(spark, small):
    changes = incremental_flatten(spark, small, cutoff="1900-01-01")
    assert _counted(changes.drop("change")) == _counted(flatten_tables(read_bank_tables(spark, small)))
    assert changes.where("change = 'delete'").count() == 0


def test_records_are_shuffled_once_to_find_changes(spark, small):
    held = spark.read.parquet(flatten_transactions(spark, small).inputFiles()[0])
    plan = changed_records(paired_records(held.where("trans_id % 2 = 0"), held, 100))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
