"""Column functions against independent computations (hashlib, zlib, datetime)."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from cardrisk.functions.dates import compact_date, compact_date_prefix, epoch_to_iso, iso_week, iso_weekday, utc_day
from cardrisk.functions.features import SHIPPED_CONSTANTS, make_features, make_features_legacy_a4
from cardrisk.functions.hashing import unit_interval_hash
from cardrisk.functions.scoring import LogisticModel, model_score


def python_hash(s: str) -> float:
    return (zlib.adler32(hashlib.sha256(s.encode("utf-8")).digest()) & 0xFFFFFFFF) / 2**32


HASH_CASES = [("0", 0.18786727637052536), ("1", 0.13435462629422545), ("42", 0.90177998598665),
              ("None", 0.10844523436389863), ("", 0.18638713285326958),
              ("2019-12-31T23:59:59", 0.13319501653313637), ("žluť", 0.946305193239823)]


def test_hash_known_values(spark):
    df = spark.createDataFrame([(s,) for s, _ in HASH_CASES], "s string")
    got = dict(df.select("s", unit_interval_hash(F.col("s")).alias("h")).collect())
    for s, expected in HASH_CASES:
        assert got[s] == expected, s


def test_hash_null_key_hashes_as_none(spark):
    df = spark.createDataFrame([(None,), (42,)], "k bigint")
    got = [r.h for r in df.select(unit_interval_hash(F.col("k")).alias("h")).orderBy(F.col("k").asc_nulls_first()).collect()]
    assert got == [0.10844523436389863, 0.90177998598665]


def test_hash_matches_zlib_on_many_keys(spark):
    df = spark.range(0, 5000).select(F.col("id"), unit_interval_hash(F.col("id")).alias("h"))
    for r in df.collect():
        assert r.h == python_hash(str(r.id))


def test_hash_repeatable_and_in_unit_interval(spark):
    # One fixed string hashes into [0, 1], the same way every time.
    df = spark.createDataFrame([("2019-12-31T23:59:59",)] * 20, "s string")
    values = {r.h for r in df.select(unit_interval_hash(F.col("s")).alias("h")).collect()}
    assert len(values) == 1 and 0.0 <= values.pop() < 1.0


DATE_CASES = [(930101, dt.date(1993, 1, 1), 5, 53), (990103, dt.date(1999, 1, 3), 7, 53),
              (971229, dt.date(1997, 12, 29), 1, 1), (680101, dt.date(2068, 1, 1), 7, 52),
              (690101, dt.date(1969, 1, 1), 3, 1), (50101, dt.date(2005, 1, 1), 6, 53),
              (101, dt.date(2000, 1, 1), 6, 52), (930230, None, None, None),
              (-5, None, None, None), (1000000, None, None, None), (None, None, None, None)]


def test_compact_dates(spark):
    df = spark.createDataFrame([(c[0],) for c in DATE_CASES], "d bigint")
    d = compact_date(F.col("d"))
    got = {r.d: (r.p, r.w, r.k) for r in df.select("d", d.alias("p"), iso_weekday(d).alias("w"),
                                                     iso_week(d).alias("k")).collect()}
    for raw, parsed, weekday, week in DATE_CASES:
        assert got[raw] == (parsed, weekday, week), raw
        if parsed:
            assert (parsed.isoweekday(), parsed.isocalendar()[1]) == (weekday, week)


def test_card_issued_prefix(spark):
    df = spark.createDataFrame([("970101 00:00:00",), ("1997-01-01",), ("970231 00:00:00",), ("",), ("   ",),
                                (None,)], "c string")
    got = [r.p for r in df.select(compact_date_prefix(F.col("c")).alias("p")).collect()]
    assert got == [dt.date(1997, 1, 1), None, None, None, None, None]


def test_epoch_to_iso_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(1577836799,), (0,), (None,)], "t bigint")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = [r.s for r in df.select(epoch_to_iso(F.col("t")).alias("s")).collect()]
        days = [r.d for r in spark.createDataFrame([(dt.datetime(2025, 3, 3, 23, 30),)], "ts timestamp_ntz")
                .select(utc_day(F.col("ts").cast("timestamp")).alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == ["2019-12-31T23:59:59", "1970-01-01T00:00:00", None]
    assert days == [dt.date(2025, 3, 3)] or days == [dt.date(2025, 3, 4)]


EXAMPLE = "date bigint, type string, amount decimal(18,4), a4 bigint, card_issued string"
D = decimal.Decimal


def test_feature_row_matches_hand_calculation(spark):
    df = spark.createDataFrame([(971229, "VYDAJ", D(1000), 100000, "970101 00:00:00")], EXAMPLE)
    r = make_features(df).first()
    assert (r.f_date_day_of_week, r.f_date_week_number) == (1, 1)
    assert r.f_type == 0.6007
    assert r.f_amount == pytest.approx(-0.517093312526975, rel=1e-15)
    assert r.f_amount_to_daily_spend == pytest.approx(0.1302005348637972, rel=1e-15)
    assert r.f_a4 == pytest.approx(-0.2474912985180567, rel=1e-15)
    assert r.f_card_age == pytest.approx(0.11819701858088218, rel=1e-15)
    assert make_features_legacy_a4(df).first().f_a4 == pytest.approx(9.879085094295439, rel=1e-15)


def test_feature_nulls_and_unseen_types(spark):
    rows = [(971229, None, D(1000), None, None), (971229, " VYDAJ", None, 5, "xx0101"), (930230, "vydaj", D(5), 5, "970101")]
    out = make_features(spark.createDataFrame(rows, EXAMPLE)).collect()
    assert out[0].f_type == 0.0001 and out[0].f_a4 == 0.0 and out[0].f_card_age == 0.0
    assert out[1].f_type == 0.0001 and out[1].f_amount is None and out[1].f_card_age is None
    assert out[2].f_date_day_of_week is None and out[2].f_card_age is None and out[2].f_amount is not None


def test_logistic_score_and_null_feature(spark):
    df = spark.createDataFrame([(971229, "VYDAJ", D(1000), 100000, "970101 00:00:00"),
                                (971229, "VYDAJ", None, 100000, "970101 00:00:00")], EXAMPLE)
    model = LogisticModel(1, -2.0, (0.1, 0.0, 1.0, 0.5, 0.2, -0.3, 0.05))
    rows = make_features(df).withColumn("p", model_score(model)).collect()
    x = [rows[0][c] for c in ("f_date_day_of_week", "f_date_week_number", "f_type", "f_amount",
                               "f_amount_to_daily_spend", "f_a4", "f_card_age")]
    import math

    z = -2.0 + sum(w * v for w, v in zip(model.weights, x))
    assert rows[0].p == pytest.approx(1 / (1 + math.exp(-z)), rel=1e-12)
    assert rows[1].p is None


def test_shipped_constants_are_valid():
    assert SHIPPED_CONSTANTS.check() is SHIPPED_CONSTANTS


def _python_compact_date(n):
    if n is None or n < 0 or n > 999_999:
        return None
    text = f"{n:06d}"
    yy, mm, dd = int(text[:2]), int(text[2:4]), int(text[4:])
    try:
        return dt.date(1900 + yy if yy >= 69 else 2000 + yy, mm, dd)
    except ValueError:
        return None


def test_compact_dates_agree_with_datetime_on_many_values(spark):
    import random

    rnd = random.Random(5)
    values = [rnd.randint(-5, 1_050_000) for _ in range(4000)]
    values += [rnd.choice([0, 1, 2]) * 100_000 + rnd.randint(101, 1231) for _ in range(4000)]
    values += [0, 101, 229, 680101, 681231, 690101, 991231, 999999, 1_000_000, -1, 960229, 1000229, None]
    df = spark.createDataFrame([(v,) for v in values], "date bigint")
    d = compact_date(F.col("date"))
    got = {r.date: (r.d, r.wd, r.wk) for r in df.select("date", d.alias("d"), iso_weekday(d).alias("wd"),
                                                        iso_week(d).alias("wk")).collect()}
    for v in set(values):
        want = _python_compact_date(v)
        expected = (want, want.isoweekday(), want.isocalendar()[1]) if want else (None, None, None)
        assert got[v] == expected, v
