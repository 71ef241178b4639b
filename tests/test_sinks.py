"""Table sinks: appends by name, and upserts that rewrite only the key buckets they touch."""

from __future__ import annotations

import uuid
from collections import defaultdict

import pytest
from pyspark.sql import types as T

from cardrisk.session import discard, fresh_path, stored
from cardrisk.sources.sinks import KEY_BUCKET, MissingTableError, append_to_table, create_table, path_exists, upsert_by_key

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def _bucketed(spark, buckets=8):
    table = f"kv_{uuid.uuid4().hex[:10]}"
    create_table(spark, table, SCHEMA, fresh_path(spark, "kv"), bucket_keys=("k",), buckets=buckets)
    return table


def _content(spark, table):
    spark.catalog.refreshTable(table)
    return sorted(((r.k, r.v) for r in spark.table(table).collect()), key=lambda x: (x[0] is None, x[0] or 0))


def _files_by_bucket(spark, table):
    spark.catalog.refreshTable(table)
    out = defaultdict(set)
    for f in spark.table(table).inputFiles():
        out[f.split(f"{KEY_BUCKET}=")[1].split("/")[0]].add(f)
    return out


def test_bucketed_upsert_replaces_keys_and_keeps_untouched_buckets(spark):
    table = _bucketed(spark)
    rows = [(k, f"a{k}") for k in range(100)] + [(None, "null key")]
    upsert_by_key(spark.createDataFrame(rows, SCHEMA), table, ["k"])
    assert _content(spark, table) == sorted(rows, key=lambda x: (x[0] is None, x[0] or 0))
    before = _files_by_bucket(spark, table)

    change = [(3, "b3"), (200, "b200"), (None, "null again")]
    upsert_by_key(spark.createDataFrame(change, SCHEMA), table, ["k"])
    expected = dict(rows)
    expected.update(dict(change))
    want = sorted(expected.items(), key=lambda x: (x[0] is None, x[0] or 0))
    assert _content(spark, table) == want

    touched = {r[0] for r in spark.createDataFrame(change, SCHEMA).selectExpr(
        f"cast(pmod(xxhash64(k), 8) as int)").collect()}
    after = _files_by_bucket(spark, table)
    untouched = set(before) - {str(b) for b in touched}
    assert untouched and all(before[b] == after[b] for b in untouched)

    upsert_by_key(spark.createDataFrame(change, SCHEMA), table, ["k"])   # a rerun changes nothing
    assert _content(spark, table) == want


def test_append_fills_the_bucket_and_refuses_missing_tables(spark):
    table = _bucketed(spark, buckets=4)
    append_to_table(spark.createDataFrame([(1, "x"), (2, "y")], SCHEMA), table)
    spark.catalog.refreshTable(table)
    got = {r.k: r[KEY_BUCKET] for r in spark.table(table).collect()}
    assert set(got) == {1, 2} and all(0 <= b < 4 for b in got.values())
    with pytest.raises(MissingTableError):
        append_to_table(spark.createDataFrame([(1, "x")], SCHEMA), f"missing_{uuid.uuid4().hex[:8]}")


def test_unbucketed_upsert_still_replaces_by_key(spark):
    table = f"kv_{uuid.uuid4().hex[:10]}"
    create_table(spark, table, SCHEMA, fresh_path(spark, "kv"))
    upsert_by_key(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), table, ["k"])
    upsert_by_key(spark.createDataFrame([(2, "c")], SCHEMA), table, ["k"])
    assert _content(spark, table) == [(1, "a"), (2, "c")]


def test_ground_truth_lands_in_a_bucketed_result_table(spark, small):
    from cardrisk.plans.evaluation import fill_ground_truth
    from cardrisk.plans.scoring import run_scoring_batch
    from cardrisk.schemas import SCORED_SCHEMA
    from cardrisk.sources.tables import read_table

    table = f"results_{uuid.uuid4().hex[:10]}"
    create_table(spark, table, SCORED_SCHEMA, fresh_path(spark, "results"), bucket_keys=("message_id",), buckets=8)
    run_scoring_batch(spark, read_table(spark, small, "txn_messages"), read_table(spark, small, "blacklist_lines"),
                      read_table(spark, small, "model_releases"), table)
    spark.catalog.refreshTable(table)
    scored = spark.table(table).count()

    filled = {r.message_id: r.is_fraud for r in fill_ground_truth(spark, small, table).collect()}
    fill_ground_truth(spark, small, table)                      # a rerun changes nothing
    spark.catalog.refreshTable(table)
    rows = spark.table(table).select("message_id", "is_fraud").collect()
    assert len(rows) == scored == len(filled)
    assert {r.message_id: r.is_fraud for r in rows} == filled
    assert any(v is not None for v in filled.values())


def test_bank_quarantine_splits_failing_and_passing_rows(spark, data_dir):
    import os

    from cardrisk.plans import bank

    folder = os.path.join(data_dir, "odd")
    quarantine, passed = fresh_path(spark, "bank-quarantine"), fresh_path(spark, "bank-passed")
    returned = bank.validate_bank_txns(spark, folder, quarantine, passed)

    failing = spark.read.parquet(quarantine).collect()
    assert failing and sorted(map(repr, failing)) == sorted(map(repr, returned.collect()))
    stored = spark.read.parquet(os.path.join(folder, "bank_txns.parquet"))
    passing = spark.read.parquet(passed)
    assert passing.count() + len(failing) == stored.count()
    assert passing.select(stored.columns).exceptAll(stored).isEmpty()
    assert passing.count() == passing.select("trans_id").distinct().count()


def test_rejected_blacklist_lines_and_metric_reports_are_reported(spark, data_dir):
    import os

    from cardrisk.plans import messages, records
    from cardrisk.sources.blacklists import rejected_lines
    from cardrisk.sources.tables import read_table

    folder = os.path.join(data_dir, "odd")
    rejects = fresh_path(spark, "rejects")
    records.read_blacklists(spark, folder, rejects_path=rejects).collect()
    want = sorted(map(tuple, rejected_lines(read_table(spark, folder, "blacklist_lines")).collect()))
    assert want and sorted(map(tuple, spark.read.parquet(rejects).collect())) == want

    log, bad = fresh_path(spark, "log"), fresh_path(spark, "bad")
    published = messages.publish_metric_reports(spark, folder, log_path=log, rejects_path=bad).count()
    reports = read_table(spark, folder, "metric_reports").count()
    reported = spark.read.parquet(bad).collect()
    assert reported and published + len(reported) == reports
    assert all(r.reason in ("empty_metric", "bad_metric_value", "bad_test_time") for r in reported)
    assert spark.read.parquet(log).count() == published


def test_a_stored_table_can_be_discarded(spark):
    table = stored(spark.range(3), "short-lived")
    folder = table.inputFiles()[0].rsplit("/", 1)[0]
    assert table.count() == 3 and path_exists(spark, folder)
    discard(table)
    assert not path_exists(spark, folder)
