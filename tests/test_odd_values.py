"""Single odd values leave the rest of a job alone."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from cardrisk.functions.dates import epoch_to_iso
from cardrisk.operators import models
from cardrisk.operators.evaluation import _auc_from_counts
from cardrisk.operators.impute import Rule, impute
from cardrisk.operators.stats import per_account_spend_ratio
from cardrisk.sources.protobuf_codec import METRIC, decode_raw


def test_times_beyond_the_calendar_are_null(spark):
    rows = spark.createDataFrame([(0,), (1_740_825_193_000_000,), (-(1 << 62),), (None,)], "s long")
    assert [r[0] for r in rows.select(epoch_to_iso(F.col("s"))).collect()] == ["1970-01-01T00:00:00", None, None, None]


def test_text_that_is_not_utf8_keeps_its_row(spark):
    payload = b"\x0a\x03a\xffb" + b"\x15\x00\x00\x80\x3f"  # metric "a?b" with a broken byte, value 1.0
    rows = spark.createDataFrame([("m", payload)], "message_id string, payload binary")
    row = decode_raw(rows, METRIC, ("message_id",)).first()
    assert (row.metric, row.metric_value, row._error) == ("a�b", 1.0, None)


def test_an_account_that_spends_nothing_has_no_ratio(spark):
    txns = spark.createDataFrame(
        [(1, 7, 970101, "VYDAJ", None, Decimal("0"), Decimal("5")), (2, 8, 970101, "VYDAJ", None, Decimal("4"), Decimal("5"))],
        "trans_id long, account_id long, date long, type string, operation string, amount decimal(18,4), balance decimal(18,4)")
    assert {r.trans_id: r.ratio for r in per_account_spend_ratio(txns).collect()} == {1: None, 2: 1.0}


def test_auc_of_billions_of_rows(spark):
    counts = spark.createDataFrame([("a", 0.1, 0, 5_000_000_000), ("a", 0.9, 5_000_000_000, 0)], "g string, score double, _pos long, _neg long")
    assert _auc_from_counts(counts, ["g"], "score").first().auc == 1.0


def test_more_releases_than_one_pass_scores(spark, monkeypatch):
    monkeypatch.setattr(models, "RELEASES_PER_PASS", 2)
    releases = spark.createDataFrame([(i, float(i), [0.0] * 7) for i in range(5)], "release_id long, intercept double, weights array<double>")
    from cardrisk.schemas import FEATURE_COLUMNS

    rows = spark.range(3).select("id", *[F.lit(0.0).alias(c) for c in FEATURE_COLUMNS])
    assert models.score_all_releases(rows, releases).groupBy("release_id").count().count() == 5


def test_decimal_fills(spark):
    rows = spark.createDataFrame([(None,)], "amount decimal(18,4)")
    assert impute(rows, [Rule("amount", Decimal("1.5"))]).first().amount == Decimal("1.5")
