"""The seven model features as one projection over a table or a stream.

Constants come from a :class:`FeatureConstants` object, either the fitted values the
scorer has always shipped with (:data:`SHIPPED_CONSTANTS`) or a refit from bank data.
Constants are inlined as literals, so Catalyst folds them and the projection stays in
whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.dates import compact_date, compact_date_prefix, iso_week, iso_weekday
from cardrisk.operators.joins import bounded_broadcast

UNKNOWN_TYPE = "_UNK_"


@dataclass(frozen=True)
class Stats:
    mean: float
    std: float


@dataclass(frozen=True)
class FeatureConstants:
    """Fitted constants: type frequencies and scaling statistics.

    ``type_encoding`` maps each type to its frequency; with very many types it is a
    DataFrame of ``type, frequency`` instead, which :func:`make_features` joins.
    """

    type_encoding: dict[str, float] | DataFrame
    amount: Stats
    a4: Stats
    card_age: Stats
    average_daily_user_spend: float
    version: str = field(default="shipped")

    def check(self) -> "FeatureConstants":
        for name, s in (("amount", self.amount), ("a4", self.a4), ("card_age", self.card_age)):
            if s.std is None or not (s.std == s.std) or s.std == 0:
                raise ValueError(f"standard deviation of {name} is zero or undefined")
        if not self.average_daily_user_spend:
            raise ValueError("average daily spend is zero or undefined")
        if isinstance(self.type_encoding, dict) and UNKNOWN_TYPE not in self.type_encoding:
            raise ValueError(f"type encoding has no {UNKNOWN_TYPE} entry")
        return self


# The scorer's shipped constants: type frequencies (with _UNK_ for null or unseen
# types), mean and deviation of amount, district a4 and card age in days, and the
# average daily spend per user.
SHIPPED_CONSTANTS = FeatureConstants(
    type_encoding={"_UNK_": 0.0001, "VYDAJ": 0.6007, "PRIJEM": 0.3834, "VYBER": 0.0157},
    amount=Stats(5924.14, 9522.73),
    a4=Stats(133884.89, 136913.46),
    card_age=Stats(311.81, 424.63),
    average_daily_user_spend=7680.46,
)


def frequency_code(c: Column, encoding: dict[str, float]) -> Column:
    """The stored frequency of a category; null or unseen text takes the unknown code."""
    pairs: list[Column] = []
    for k, v in sorted(encoding.items()):
        if k != UNKNOWN_TYPE:
            pairs += [F.lit(k), F.lit(float(v))]
    unknown = F.lit(float(encoding[UNKNOWN_TYPE]))
    if not pairs:
        return unknown
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), unknown)


def standardize(c: Column, stats: Stats) -> Column:
    return (c.cast("double") - F.lit(stats.mean)) / F.lit(stats.std)


def feature_columns(
    constants: FeatureConstants = SHIPPED_CONSTANTS,
    a4_stats: Stats | None = None,
    date: str = "date", type_: str = "type", amount: str = "amount", a4: str = "a4",
    card_issued: str = "card_issued",
) -> dict[str, Column]:
    """The seven feature expressions. ``a4_stats`` overrides the statistics used for ``a4``."""
    d = compact_date(F.col(date))
    issued = compact_date_prefix(F.col(card_issued))
    a4s = a4_stats or constants.a4
    return {
        "f_date_day_of_week": iso_weekday(d),
        "f_date_week_number": iso_week(d),
        "f_type": frequency_code(F.col(type_), constants.type_encoding),
        "f_amount": standardize(F.col(amount), constants.amount),
        "f_amount_to_daily_spend": F.col(amount).cast("double") / F.lit(constants.average_daily_user_spend),
        "f_a4": F.when(F.col(a4).isNull(), F.lit(0.0)).otherwise(standardize(F.col(a4), a4s)),
        "f_card_age": F.when(F.col(card_issued).isNull(), F.lit(0.0)).otherwise(
            standardize(F.datediff(d, issued), constants.card_age)
        ),
    }


def make_features(df: DataFrame, constants: FeatureConstants = SHIPPED_CONSTANTS,
                  a4_stats: Stats | None = None) -> DataFrame:
    """Append the seven ``f_*`` columns, keeping every input column."""
    if isinstance(constants.type_encoding, dict):
        return df.withColumns(feature_columns(constants, a4_stats))
    table = constants.type_encoding
    unknown = table.filter(F.col("type") == UNKNOWN_TYPE).first()
    inlined = replace(constants, type_encoding={UNKNOWN_TYPE: unknown.frequency if unknown else 0.0})
    codes = table.select(F.col("type").alias("_type"), F.col("frequency").alias("_code"))
    coded = df.join(bounded_broadcast(codes), F.col("type") == F.col("_type"), "left")
    return (coded.withColumns(feature_columns(inlined, a4_stats))
            .withColumn("f_type", F.coalesce("_code", "f_type")).drop("_type", "_code"))


def make_features_legacy_a4(df: DataFrame, constants: FeatureConstants = SHIPPED_CONSTANTS) -> DataFrame:
    """The features as the scorer first computed them: ``a4`` scaled with the amount statistics."""
    return make_features(df, constants, a4_stats=constants.amount)
