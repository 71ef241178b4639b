"""Risk that spreads from confirmed fraud through the partner accounts that bank accounts deal with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.session import stored

TOLERANCE = 1e-4
_PARTNER = ["bank", "account"]


def partner_links(bank_txns: DataFrame) -> DataFrame:
    """Distinct pairs of an ``account_id`` and a partner (``bank, account``); case and outer blanks of ``bank`` don't count."""
    bank = F.lower(F.regexp_replace("bank", r"^\s+|\s+$", ""))
    return (bank_txns.where(F.col("bank").isNotNull() & F.col("account").isNotNull())
            .select("account_id", bank.alias("bank"), "account").distinct())


def counterparty_risk(bank_txns: DataFrame, frauds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``account_id, confirmed, partners, risk`` of every account of ``bank_txns``.

    ``frauds`` holds the ``trans_id`` of confirmed frauds. A partner's score is the mean risk of
    its accounts; an account's risk is half its own status and half the mean score of its
    partners. A partner of one account only mirrors it, so such partners are solved away:
    with n partners, m of them shared, risk = (n * confirmed + sum of shared scores) / (n + m).
    What remains is repeated from the accounts' own part upwards. Each pass adds a smaller share,
    and it ends once all further passes together can't add ``tolerance`` of any account's risk.
    """
    flagged = frauds.select("trans_id").distinct().withColumn("fraud", F.lit(True))
    accounts = (bank_txns.select("trans_id", "account_id").join(flagged, "trans_id", "left").groupBy("account_id")
                .agg(F.coalesce(F.max("fraud"), F.lit(False)).alias("confirmed")))
    links = stored(partner_links(bank_txns), "partner-links")
    shared = stored(links.join(links.groupBy(*_PARTNER).agg(F.count("*").alias("accounts")).where("accounts > 1"), _PARTNER, "left_semi"),
                    "shared-partner-links")
    count = lambda rows, name: rows.groupBy("account_id").agg(F.count("*").alias(name))
    accounts = stored(accounts.join(count(links, "partners"), "account_id", "left").join(count(shared, "shared"), "account_id", "left")
                      .fillna(0, ["partners", "shared"]), "accounts")
    weight = F.col("partners") + F.col("shared")
    risks = stored(accounts.where("shared > 0").select(
        "account_id", (1 / weight).alias("weight"), (F.col("partners") * F.col("confirmed").cast("int") / weight).alias("own"))
        .withColumn("risk", F.col("own")), "account-risks")
    passes, growth = 1, float("inf")
    while passes * growth > tolerance:
        scores = stored(shared.join(risks, "account_id").groupBy(*_PARTNER).agg(F.avg("risk").alias("score")), "partner-scores")
        received = shared.join(scores, _PARTNER).groupBy("account_id").agg(F.sum("score").alias("received"))
        risks = stored(risks.join(received, "account_id").select(
            "account_id", "weight", "own", (F.col("own") + F.col("weight") * F.col("received")).alias("risk"), F.col("risk").alias("before")),
            "account-risks")
        reached = F.when(F.col("risk") <= F.col("before"), 0.0).when(F.col("before") > 0, F.col("risk") / F.col("before") - 1).otherwise(float("inf"))
        growth = risks.agg(F.max(reached)).first()[0] or 0.0
        passes += 1
    return accounts.join(risks.select("account_id", "risk"), "account_id", "left").select(
        "account_id", "confirmed", "partners", F.coalesce("risk", F.col("confirmed").cast("double")).alias("risk"))
