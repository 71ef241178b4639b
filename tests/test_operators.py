"""Operators on small rows built by the tests, including odd rows."""

from __future__ import annotations

import decimal
import math
import statistics

import pytest
from pyspark.sql import functions as F

from cardrisk.operators import experiments, quality, stats
from cardrisk.operators.impute import Rule, impute
from cardrisk.operators.reshape import unpivot_records
from cardrisk.sources.blacklists import audit_lines, blacklist_verdict, read_blacklists, rejected_lines

D = decimal.Decimal


# The four imputation cases: null, empty text, zero and negative.
@pytest.mark.parametrize("schema,value,rule,expected", [
    ("mykey string", None, Rule("mykey", "imputed"), "imputed"),
    ("mykey string", "", Rule("mykey", "imputed", on_nulls=False, on_empty=True), "imputed"),
    ("mykey bigint", 0, Rule("mykey", -1, on_nulls=False, on_zeroes=True), -1),
    ("mykey bigint", -1, Rule("mykey", 0, on_nulls=False, on_negatives=True), 0),
])
def test_impute_single_rule(spark, schema, value, rule, expected):
    df = spark.createDataFrame([(value,)], schema)
    assert impute(df, [rule]).first().mykey == expected


def test_impute_rules_in_order(spark):
    df = spark.createDataFrame([(0,)], "v bigint")
    assert impute(df, [Rule("v", -1, on_zeroes=True, on_negatives=True)]).first().v == -1
    assert impute(df, [Rule("v", -1, on_zeroes=True), Rule("v", 9, on_negatives=True)]).first().v == 9


def test_impute_edge_values(spark):
    df = spark.createDataFrame([(" ", float("nan"), None), ("", -0.5, None)], "s string, x double, n bigint")
    out = impute(df, [Rule("s", "E", on_nulls=False, on_empty=True), Rule("x", 0.0, on_zeroes=True, on_negatives=True),
                      Rule("n", 7, on_nulls=False, on_zeroes=True, on_negatives=True), Rule("missing", 1)]).collect()
    assert out[0].s == " " and math.isnan(out[0].x) and out[0].n is None
    assert out[1].s == "E" and out[1].x == 0.0
    with pytest.raises(TypeError):
        impute(df, [Rule("s", 3)])


def test_unpivot_basic_cases(spark):
    one = spark.createDataFrame([(1, "a")], "id bigint, col_1 string")
    assert [tuple(r) for r in unpivot_records(one, "id").collect()] == [(1, "col_1", "a")]
    two = spark.createDataFrame([(1, "a", "aa")], "id bigint, col_1 string, col_2 string")
    assert sorted(tuple(r) for r in unpivot_records(two, "id").collect()) == [(1, "col_1", "a"), (1, "col_2", "aa")]


def test_unpivot_text_forms_and_nulls(spark):
    df = spark.createDataFrame([(1, D("12.5"), None, 7), (1, D("12.5"), None, 7)], "id bigint, d decimal(18,4), s string, n bigint")
    rows = sorted((r.key, r.value) for r in unpivot_records(df, "id").collect())
    assert rows == [("d", "12.5000"), ("d", "12.5000"), ("n", "7"), ("n", "7"), ("s", None), ("s", None)]
    assert unpivot_records(df.select("id"), "id").count() == 0


def test_stddev_count_cases_and_partitioning(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, None), (3.0, None)], "a double, b double")
    got = {r.column: (r.std, r["count"]) for r in stats.stddev_count(df, ["a", "b"]).collect()}
    assert got["a"] == (1.0, 3)
    assert math.isnan(got["b"][0]) and got["b"][1] == 1
    empty = {r.column: (r.std, r["count"]) for r in stats.stddev_count(df.filter("false"), ["a"]).collect()}
    assert math.isnan(empty["a"][0]) and empty["a"][1] == 0
    values = [float(i * i % 97) for i in range(500)]
    base = spark.createDataFrame([(v,) for v in values], "a double")
    expected = statistics.stdev(values)
    for parts in (1, 3, 17):
        r = stats.stddev_count(base.repartition(parts), ["a"]).first()
        assert r.std == pytest.approx(expected, rel=1e-12) and r["count"] == 500


def test_impute_with_stddev(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, None)], "trans_id bigint, a4 double")
    got = [r.a4 for r in stats.impute_with_stddev(df, ["a4"]).orderBy("trans_id").collect()]
    assert got == [1.0, 2.0, 3.0, 1.0]
    single = spark.createDataFrame([(1, 1.0), (2, None)], "trans_id bigint, a4 double")
    assert [r.a4 for r in stats.impute_with_stddev(single, ["a4"]).orderBy("trans_id").collect()] == [1.0, None]


LINES = "file string, line_no bigint, line string"


def blacklist_rows():
    # Made-up blacklist lines with the usual faults: padding, signs, junk and repeats.
    return [("cards", 1, " +17\r"), ("cards", 2, "17"), ("cards", 3, "n/a"), ("cards", 4, "card:12"),
            ("cards", 5, "12e3"), ("cards", 6, ""), ("cards", 7, "\t-4 "), ("cards", 8, "99999999999999999999"),
            ("districts", 1, "3"), ("districts", 2, "03"), ("districts", 3, "77")]


def test_read_blacklists_parses_and_dedupes(spark):
    lines = spark.createDataFrame(blacklist_rows(), LINES)
    got = sorted(tuple(r) for r in read_blacklists(lines).collect())
    assert got == [("cards", -4), ("cards", 17), ("districts", 3), ("districts", 77)]
    assert sorted(r.line_no for r in rejected_lines(lines).collect()) == [3, 4, 5, 6, 8]


def test_blacklist_line_audit(spark):
    lines = spark.createDataFrame(blacklist_rows(), LINES)
    cards = spark.createDataFrame([(17, 1)], "card_id bigint, disp_id bigint")
    districts = spark.createDataFrame([(3,)], "a1 bigint")
    got = {(r.file, r.line_no): (r.id, r.status, r.known) for r in audit_lines(lines, cards, districts).collect()}
    assert got[("cards", 1)] == (17, "accepted", True)
    assert got[("cards", 2)] == (17, "repeated", True)
    assert got[("cards", 3)] == (None, "rejected", None)
    assert got[("districts", 2)] == (3, "repeated", True)
    assert got[("districts", 3)] == (77, "accepted", False)


def test_blacklist_verdict_card_wins_and_rows_are_kept(spark):
    lines = spark.createDataFrame([("cards", 1, "11"), ("cards", 2, "11"), ("districts", 1, "3")], LINES)
    recs = spark.createDataFrame([(1, 11, 3), (2, 12, 3), (3, 12, 4), (4, None, None)],
                                 "trans_id bigint, card_id bigint, district_id bigint")
    got = {r.trans_id: (r.blacklist_is_fraud, r.blacklist_reason)
           for r in blacklist_verdict(recs, read_blacklists(lines)).collect()}
    assert got == {1: (True, "card id 11"), 2: (True, "district id 3"), 3: (False, ""), 4: (False, "")}


def test_experiment_split_and_balance(spark):
    txns = spark.range(0, 400).select(F.col("id").alias("account_id"))
    assigned = experiments.experiment_accounts(txns)
    rows = assigned.collect()
    assert all((r.group_name == "A") == (r.experiment_group_hash < 0.3) for r in rows)
    balance = {r.group_name: r for r in experiments.balance_check(assigned).collect()}
    assert balance["A"].accounts + balance["B"].accounts == 400
    assert sum(balance[f"bin_{k}"].accounts for k in range(10)) == 400
    assert balance["A"].deviation == pytest.approx(balance["A"].share - 0.3)
    three = experiments.group_of(F.col("h"), [("x", 0.2), ("y", 0.3), ("z", 0.5)])
    hs = spark.createDataFrame([(0.1,), (0.2,), (0.49,), (0.5,), (0.99,)], "h double")
    assert [r.g for r in hs.select(three.alias("g")).collect()] == ["x", "y", "y", "z", "z"]


TXN = ("trans_id bigint, account_id bigint, date bigint, type string, operation string, amount decimal(18,4), "
       "balance decimal(18,4), k_symbol string, bank string, account bigint")


def odd_txns():
    # Made-up bank rows: an exact copy, a null amount, a bad date, a type variant and an unknown account.
    base = (1, 10, 960102, "VYDAJ", None, D("10"), D("-5"), None, None, None)
    return [base, base, (2, 10, 960230, "VYDAJ", None, None, D("0"), "", None, None),
            (3, 11, 960103, " VYDAJ", None, D("-1"), D("0"), None, None, None),
            (4, 99, 960104, "PRIJEM", None, D("5"), D("0"), None, None, None)]


def test_validate_bank_txns(spark):
    txns = spark.createDataFrame(odd_txns(), TXN)
    accounts = spark.createDataFrame([(10,), (11,)], "account_id bigint")
    checked = quality.checked_bank_txns(txns, accounts)
    got = sorted((r.trans_id, tuple(r.reasons)) for r in quality.failing_bank_txns(checked).collect())
    assert got == [(1, ("duplicate",)), (2, ("bad_date", "null_amount")),
                   (3, ("non_positive_amount", "unknown_type")), (4, ("unknown_account",))]
    passing = quality.passing_bank_txns(checked).collect()
    assert [r.trans_id for r in passing] == [1]


def test_duplicates_and_unseen_types(spark):
    txns = spark.createDataFrame(odd_txns(), TXN)
    assert [tuple(r) for r in quality.duplicate_bank_txns(txns).collect()] == [(1, 2, True)]
    unseen = {r.type: r.rows for r in quality.unseen_type_values(txns).collect()}
    assert unseen == {" VYDAJ": 1}


def test_top_accounts_ties_by_smaller_id(spark):
    txns = spark.createDataFrame(odd_txns(), TXN)
    got = [(r.account_id, r.rank, r.txns) for r in quality.top_accounts_by_volume(txns, 2).collect()]
    assert got == [(10, 1, 2), (11, 2, 1)]


def test_daily_spend_fits(spark):
    txns = spark.createDataFrame(odd_txns() + [(5, 10, 960102, "VYBER", None, D("30"), D("0"), None, None, None)], TXN)
    per_day = {(r.account_id, str(r.day)): (r.spend, r.txns) for r in stats.account_daily_spend(txns).collect()}
    assert per_day == {(10, "1996-01-02"): (D("40"), 2)}
    fit = stats.daily_spend(txns).first()
    assert (fit.average_daily_user_spend, fit.account_days) == (40.0, 1)
    ratio = {r.trans_id: r.ratio for r in stats.per_account_spend_ratio(txns).collect()}
    assert ratio[1] == 0.25 and ratio[4] is None and 2 not in ratio


def test_metric_wide_takes_the_latest_value_per_name(spark):
    from cardrisk.operators.monitoring import WIDE_METRICS, metric_wide

    nan = float("nan")
    # Made-up metric rows: null keys, NaN, null times, tied times, unknown and upper-case names.
    rows = [
        ("m1", "auc", 0.5, "t1", 100, "model", "1"),
        ("m2", "auc", 0.7, "t1", 200, "model", "1"),
        ("m3", "auc", 0.9, "t1", None, "model", "1"),
        ("m4", "precision", 0.1, "t1", 200, "model", "1"),
        ("m5", "precision", 0.2, "t1", 200, "model", "1"),
        ("m6", "log_loss", nan, "t1", 5, "model", "1"),
        ("m7", "AUC", 0.3, "t1", 900, "model", "1"),
        ("m8", "kappa", 0.3, "t1", 900, "model", "1"),
        ("m9", "f1", 0.4, "t1", 1, None, None),
        ("m10", "recall", 0.6, None, 1, "model", "1"),
        ("m11", "accuracy", 0.8, "t2", None, "model", "2"),
        ("m12", "accuracy", 0.85, "t2", None, "model", "2"),
    ]
    df = spark.createDataFrame(rows, "message_id string, metric string, metric_value double, test_id string, "
                                     "test_time_epoch bigint, model_name string, version string")
    got = {(r.test_id, r.model_name, r.version): tuple(r[n] for n in WIDE_METRICS)
           for r in metric_wide(df).collect()}

    expected = {}
    for key in {(r[3], r[5], r[6]) for r in rows if r[3] is not None}:
        cells = []
        for name in WIDE_METRICS:
            hits = [r for r in rows if (r[3], r[5], r[6]) == key and r[1] == name]
            best = max(hits, key=lambda r: (r[4] is not None, r[4] or 0, r[0]), default=None)
            cells.append(None if best is None else best[2])
        if any(r[1] in WIDE_METRICS for r in rows if (r[3], r[5], r[6]) == key):
            expected[key] = tuple(cells)

    assert set(got) == set(expected)
    for key, cells in expected.items():
        for g, e in zip(got[key], cells):
            assert (g is None and e is None) or (math.isnan(e) and math.isnan(g)) or g == e
    assert got[("t1", "model", "1")][:2] == (0.7, 0.2)


def test_blacklist_text_lines_keep_their_numbers_across_splits(spark, tmp_path):
    from cardrisk.sources.blacklists import read_blacklist_text

    # Made-up list: ids, blanks, padding and junk lines, long enough to be read in several splits.
    lines = [str(i) if i % 7 else ("  n/a " if i % 2 else "") for i in range(20_000)]
    path = tmp_path / "cards.txt"
    path.write_text("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_blacklist_text(spark, str(path), "cards")
        got = sorted((r.line_no, r.line) for r in df.collect())
        assert df.rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == [(i + 1, line) for i, line in enumerate(lines)]
