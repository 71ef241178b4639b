"""The one-job constants refit equals the separately checked fits, and refuses bad deviations."""

from __future__ import annotations

import math
import os

import pytest

from cardrisk.functions.features import UNKNOWN_TYPE, Stats
from cardrisk.operators import stats
from cardrisk.plans import records
from cardrisk.sources.tables import read_bank_tables


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_refit_equals_the_single_fits(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    t = read_bank_tables(spark, folder)
    stored = records.refit_feature_constants(spark, folder)
    got = records.load_constants(spark, stored.inputFiles()[0].rsplit("/", 1)[0])

    freq = {r.type: r.frequency for r in stats.type_frequencies(t["bank_txns"]).collect()}
    freq.setdefault(UNKNOWN_TYPE, 0.0)
    assert got.type_encoding.keys() == freq.keys()
    assert all(math.isclose(got.type_encoding[k], v, rel_tol=1e-12) for k, v in freq.items())

    scalers = {r.feature: r for r in stats.feature_scalers(
        t["bank_txns"], t["accounts"], t["districts"], t["dispositions"], t["cards"]).collect()}
    for feature, fitted in (("amount", got.amount), ("a4", got.a4), ("card_age", got.card_age)):
        assert math.isclose(fitted.mean, scalers[feature].mean, rel_tol=1e-9)
        assert math.isclose(fitted.std, scalers[feature].std, rel_tol=1e-9)
    spend = stats.daily_spend(t["bank_txns"]).first().average_daily_user_spend
    assert math.isclose(got.average_daily_user_spend, spend, rel_tol=1e-9)


def test_constants_refuse_a_zero_deviation():
    from dataclasses import replace

    from cardrisk.functions.features import SHIPPED_CONSTANTS

    with pytest.raises(ValueError):
        replace(SHIPPED_CONSTANTS, amount=Stats(1.0, 0.0)).check()
    with pytest.raises(ValueError):
        replace(SHIPPED_CONSTANTS, card_age=Stats(1.0, float("nan"))).check()


def test_many_types_are_joined_instead_of_inlined(spark, small, monkeypatch):
    from cardrisk.functions.features import make_features

    folder = small
    path = records.refit_feature_constants(spark, folder).inputFiles()[0].rsplit("/", 1)[0]
    inlined = records.load_constants(spark, path)
    monkeypatch.setattr(stats, "INLINE_TYPES", 1)
    joined = records.load_constants(spark, path)
    assert isinstance(inlined.type_encoding, dict) and not isinstance(joined.type_encoding, dict)
    rows = records.records(spark, folder)
    want, got = (make_features(rows, c).select("trans_id", "card_id", "type", "f_type") for c in (inlined, joined))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    again = stats.constants_table(spark, joined)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, spark.read.parquet(path).collect()))
