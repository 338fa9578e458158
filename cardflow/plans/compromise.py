"""Merchants where cards were used unusually often before they were stopped for fraud."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.joins import join_dealt
from cardflow.operators.versions import approved_purchases


def at_least(trials: int, hits: int, chance: float) -> float:
    """The probability of ``hits`` or more among independent ``trials`` of a given ``chance``."""
    if hits <= 0 or chance >= 1:
        return 1.0
    if chance <= 0 or hits > trials:
        return 0.0
    # Add up the shorter tail, from its largest term on, until terms no longer count.
    upper = hits > trials * chance
    k = hits if upper else hits - 1
    log_term = (math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
                + k * math.log(chance) + (trials - k) * math.log1p(-chance))
    odds, term, total = chance / (1 - chance), 1.0, 0.0
    while term > total * 1e-17 and 0 <= k <= trials:
        total += term
        term *= (trials - k) / (k + 1) * odds if upper else k / (trials - k + 1) / odds
        k += 1 if upper else -1
    tail = math.exp(log_term + math.log(total))
    return min(tail, 1.0) if upper else max(1.0 - tail, 0.0)


def merchant_victims(purchases: DataFrame, changes: DataFrame, days: int = 30) -> DataFrame:
    """``merchant_id, account_id, victim`` for every pair with an approved purchase.

    A victim bought there at most ``days`` times 24 hours before its card was stopped for suspected
    fraud. The purchases of busy accounts are dealt over several groups.
    """
    stops = changes.where(
        F.col("status").isin("blocked", "cancelled") & (F.col("reason") == "suspected fraud")
        & F.col("account_id").isNotNull() & F.col("changed_at").isNotNull()
    ).groupBy("account_id").agg(F.collect_set("changed_at").alias("stops"))
    ops = approved_purchases(purchases, ["account_id", "merchant_id", "purchased_at"]).where(
        "account_id IS NOT NULL AND merchant_id IS NOT NULL AND purchased_at IS NOT NULL")
    soon = F.exists("stops", lambda s: (F.col("purchased_at") <= s) & (
        F.col("purchased_at") >= s - F.expr(f"INTERVAL {24 * days} HOURS")))
    return join_dealt(ops, stops, "account_id", "purchase_id", "left").groupBy(
        "merchant_id", "account_id").agg(F.max(F.coalesce(soon, F.lit(False))).alias("victim"))


def compromised_merchants(pairs: DataFrame) -> DataFrame:
    """Merchants with victims, how many were to be expected, and the chance of so many.

    ``pairs`` comes from ``merchant_victims`` and is read twice, so it should be a stored table.
    """
    share = pairs.groupBy("account_id").agg(F.max("victim").alias("victim")).agg(
        F.count_if("victim") / F.count("*")).first()[0] or 0.0

    @F.pandas_udf("double")
    def chance(accounts: pd.Series, victims: pd.Series) -> pd.Series:  # one row per merchant
        return pd.Series([at_least(n, k, share) for n, k in zip(accounts, victims, strict=True)])

    return pairs.groupBy("merchant_id").agg(
        F.count("*").alias("accounts"), F.count_if("victim").alias("victims")).where(
        "victims > 0").withColumns({
            "expected": F.col("accounts") * F.lit(share), "chance": chance("accounts", "victims")})
