"""Statistics and fitted constants, each computed in one aggregate pass.

Every statistic is a built-in aggregate, so Spark combines partial results on the
map side before any shuffle; results never depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk.functions.dates import compact_date, compact_date_prefix
from cardrisk.functions.features import UNKNOWN_TYPE, FeatureConstants, Stats
from cardrisk.operators.flatten import account_cards, account_districts, distinct_transactions
from cardrisk.session import shared_dir, stored

NAN = float("nan")
# A frequency encoding of up to this many types is inlined in the plan; a larger one is joined.
INLINE_TYPES = 10_000
TYPE_PREFIX = "type_encoding:"
SPENDING_TYPES = ("VYDAJ", "VYBER")


def nan_stddev(c: Column) -> Column:
    """Sample standard deviation, NaN (not null) when there are fewer than two values."""
    return F.when(F.count(c) >= 2, F.stddev_samp(c)).otherwise(F.lit(NAN))


def stddev_count(df: DataFrame, columns: Sequence[str] = ("amount", "balance")) -> DataFrame:
    """One row per column: sample standard deviation and non-null count, from one pass."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [nan_stddev(x).alias(f"s{i}"), F.count(x).alias(f"n{i}")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', s{i}, n{i}" for i, c in enumerate(columns))
    return wide.selectExpr(f"stack({len(columns)}, {stack}) as (column, std, count)")


# The transaction columns the fits read. Rows that share a trans_id are copies, so a
# distinct over these columns keeps exactly one row per transaction.
FIT_COLUMNS = ("trans_id", "account_id", "date", "type", "amount")


def fit_transactions(bank_txns: DataFrame) -> DataFrame:
    """One row per transaction with only the columns the fits read."""
    return bank_txns.select(*FIT_COLUMNS).distinct()


def type_frequencies(bank_txns: DataFrame) -> DataFrame:
    """Each stored type's share of the distinct transactions; null is counted as ``_UNK_``."""
    return _type_frequencies(distinct_transactions(bank_txns))


def _type_frequencies(txns: DataFrame) -> DataFrame:
    shared_dir(txns.sparkSession)
    counts = txns.groupBy(F.coalesce(F.col("type"), F.lit(UNKNOWN_TYPE)).alias("type")).agg(
        F.count(F.lit(1)).alias("rows")).checkpoint()
    total = counts.agg(F.sum("rows")).first()[0] or 0
    return counts.select("type", "rows", (F.col("rows") / F.lit(float(total))).alias("frequency"))


def spending_rows(bank_txns: DataFrame) -> DataFrame:
    """Distinct transactions that spend: type VYDAJ or VYBER, non-null amount, a date that parses."""
    return _spending(distinct_transactions(bank_txns))


def _spending(txns: DataFrame) -> DataFrame:
    return (txns
            .withColumn("day", compact_date(F.col("date")))
            .filter(F.col("type").isin(*SPENDING_TYPES) & F.col("amount").isNotNull() & F.col("day").isNotNull()))


def account_daily_spend(bank_txns: DataFrame) -> DataFrame:
    """Each account's exact total spend and distinct transactions on each active day."""
    return spending_rows(bank_txns).groupBy("account_id", "day").agg(
        F.sum("amount").alias("spend"), F.count_distinct("trans_id").alias("txns"))


def daily_spend(bank_txns: DataFrame) -> DataFrame:
    """The mean, over active account-days, of the day's total spend; one row."""
    return _daily_spend(distinct_transactions(bank_txns))


def _daily_spend(txns: DataFrame) -> DataFrame:
    per_day = _spending(txns).groupBy("account_id", "date").agg(F.sum("amount").alias("spend"))
    return per_day.agg(F.avg(F.col("spend").cast("double")).alias("average_daily_user_spend"),
                       F.count(F.lit(1)).alias("account_days"))


def per_account_spend_ratio(bank_txns: DataFrame) -> DataFrame:
    """Each transaction's amount over its own account's average daily spend (over all its days).

    The per-account average is an aggregate joined back by account, never a window
    over one account's rows, so a hot account does not land in one task. Both sides
    read one narrow, checkpointed copy of the distinct transactions, so the export is
    deduplicated once rather than once per side.
    """
    shared_dir(bank_txns.sparkSession)
    distinct = fit_transactions(bank_txns).checkpoint()
    avg_spend = _spending(distinct).groupBy("account_id", "day").agg(F.sum("amount").alias("spend")).groupBy(
        "account_id").agg(F.avg(F.col("spend").cast("double")).alias("avg_daily_spend"))
    avg_spend = stored(avg_spend, "account-average-spend")  # so that a hot account's partition can be split
    txns = distinct.filter(F.col("amount").isNotNull()).select("trans_id", "account_id", "amount")
    return txns.join(avg_spend, "account_id", "left").select(
        "trans_id", "account_id", "amount", "avg_daily_spend",
        F.try_divide(F.col("amount").cast("double"), "avg_daily_spend").alias("ratio"))


def _mean_std_n(c: Column) -> list[Column]:
    return [F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"), F.count(c).alias("n")]


def feature_scalers(bank_txns: DataFrame, accounts: DataFrame, districts: DataFrame,
                    dispositions: DataFrame, cards: DataFrame) -> DataFrame:
    """Mean, sample deviation and count of amount, district a4 and card age.

    a4 takes one value per transaction that flattens and card age one per
    (transaction, card), so loans are never joined in and the fan-out is never built.
    The three statistics read one narrow, checkpointed copy of the distinct
    transactions, so the export is deduplicated once, not once per statistic.
    """
    shared_dir(bank_txns.sparkSession)
    return _feature_scalers(fit_transactions(bank_txns).checkpoint(), accounts, districts, dispositions, cards)


def _feature_scalers(txns: DataFrame, accounts: DataFrame, districts: DataFrame,
                     dispositions: DataFrame, cards: DataFrame) -> DataFrame:
    """As :func:`feature_scalers`, over transactions already distinct by trans_id.

    One stored row per card that can flatten carries its account's a4, so a single
    join gives one row per (transaction, card). Card age takes all of them and a4 only
    those of the account's first card, which makes one per transaction.
    """
    first = F.row_number().over(Window.partitionBy("account_id").orderBy("card_id")) == 1
    held = stored(
        account_districts(accounts, districts).select("account_id", "a4")
        .join(account_cards(dispositions, cards).select("account_id", "card_id", "card_issued"), "account_id")
        .select("account_id", "card_issued", F.when(first, F.col("a4")).cast("double").alias("a4")),
        "account-cards")
    age = F.datediff(compact_date(F.col("date")), compact_date_prefix(F.col("card_issued"))).cast("double")
    joined = txns.select("account_id", "date").join(held, "account_id").select("a4", age.alias("card_age")).agg(
        F.struct(*_mean_std_n(F.col("a4"))).alias("a4"), F.struct(*_mean_std_n(F.col("card_age"))).alias("card_age"))
    by_card = joined.selectExpr("stack(2, 'a4', a4, 'card_age', card_age) as (feature, s)").select("feature", "s.*")
    amount = txns.agg(*_mean_std_n(F.col("amount").cast("double"))).withColumn("feature", F.lit("amount"))
    return amount.unionByName(by_card).select("feature", "mean", "std", "n")


def fit_constants(bank_txns: DataFrame, accounts: DataFrame, districts: DataFrame,
                  dispositions: DataFrame, cards: DataFrame, version: str = "refit") -> FeatureConstants:
    """Fit every feature constant from bank data; fails on a zero or undefined deviation.

    The transactions are deduplicated once, on the few columns the fits read, and
    checkpointed to the shared folder, so the three fits scan that narrow copy instead
    of each deduplicating the whole export again.
    """
    shared_dir(bank_txns.sparkSession)
    txns = fit_transactions(bank_txns).checkpoint()
    sc = {r.feature: r for r in _feature_scalers(txns, accounts, districts, dispositions, cards).collect()}
    spend = _daily_spend(txns).first()

    def stats(name: str) -> Stats:
        r = sc[name]
        return Stats(float("nan") if r.mean is None else float(r.mean), float("nan") if r.std is None else float(r.std))

    constants = FeatureConstants(
        type_encoding=_encoding(_type_frequencies(txns).select("type", "frequency")),
        amount=stats("amount"), a4=stats("a4"), card_age=stats("card_age"),
        average_daily_user_spend=float(spend.average_daily_user_spend or 0.0), version=version,
    )
    return constants.check()


def _encoding(frequencies: DataFrame) -> dict[str, float] | DataFrame:
    """Rows of ``type, frequency`` as a dict, or as they are when there are too many to inline."""
    rows = frequencies.limit(INLINE_TYPES + 1).collect()
    if len(rows) > INLINE_TYPES:
        return frequencies
    return {UNKNOWN_TYPE: 0.0} | {r.type: float(r.frequency) for r in rows}


def constants_table(spark: SparkSession, constants: FeatureConstants) -> DataFrame:
    """The constants as rows of ``name, value``, the persisted form."""
    values = [("average_daily_user_spend", float(constants.average_daily_user_spend))]
    for name, s in (("amount", constants.amount), ("a4", constants.a4), ("card_age", constants.card_age)):
        values += [(f"{name}_mean", float(s.mean)), (f"{name}_std", float(s.std))]
    encoding = constants.type_encoding
    if isinstance(encoding, dict):
        values += [(TYPE_PREFIX + k, float(v)) for k, v in sorted(encoding.items())]
        return spark.createDataFrame(values, "name string, value double").coalesce(1)
    return spark.createDataFrame(values, "name string, value double").coalesce(1).unionByName(
        encoding.select(F.concat(F.lit(TYPE_PREFIX), "type").alias("name"), F.col("frequency").alias("value")))


def constants_from_table(table: DataFrame, version: str) -> FeatureConstants:
    """Constants from the rows of :func:`constants_table`."""
    is_type = F.col("name").startswith(TYPE_PREFIX)
    values = {r.name: float(r.value) for r in table.filter(~is_type).collect()}
    types = table.filter(is_type).select(
        F.expr(f"substring(name, {len(TYPE_PREFIX) + 1})").alias("type"), F.col("value").alias("frequency"))
    return FeatureConstants(
        type_encoding=_encoding(types),
        amount=Stats(values["amount_mean"], values["amount_std"]),
        a4=Stats(values["a4_mean"], values["a4_std"]),
        card_age=Stats(values["card_age_mean"], values["card_age_std"]),
        average_daily_user_spend=values["average_daily_user_spend"], version=version,
    ).check()


def impute_with_stddev(df: DataFrame, columns: Sequence[str] = ("a4", "a12", "a15", "loan_payments")) -> DataFrame:
    """Fill nulls in each column with its sample standard deviation over all rows.

    One aggregate computes every deviation; with fewer than two values nulls stay.
    The single row of statistics is read back and inlined as literals.
    """
    stats = df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in columns]).first()
    return df.withColumns({
        c: F.coalesce(F.col(c).cast("double"), F.lit(stats[c]).cast("double")) for c in columns
    })
