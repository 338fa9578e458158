"""Merchants to offer to each account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions.dates import before
from cardflow.operators.versions import approved_purchases


def merchants_used(purchases: DataFrame, until: date) -> DataFrame:
    """``(account_id, merchant_id)`` of approved purchases before ``until``, each pair once."""
    ops = approved_purchases(purchases, ["account_id", "merchant_id", "purchased_at"])
    return ops.where(before("purchased_at", until) & F.col("account_id").isNotNull()
                     & F.col("merchant_id").isNotNull()).select("account_id", "merchant_id").distinct()


def merchant_offers(used: DataFrame, offers: int = 10) -> DataFrame:
    """For every account the ``offers`` merchants with most customers among those it has not used.

    ``used`` is read twice, so it should be a stored table. Merchants are numbered by their
    customers, ties by id. An account that used ``n`` of them finds its offers among the first
    ``n + offers`` numbers, so accounts and merchants are never paired with each other.
    """
    # One row per merchant: a list that does not grow with accounts or purchases.
    places = used.groupBy("merchant_id").agg(F.count("*").alias("customers")).select(
        "merchant_id", F.row_number().over(Window.orderBy(F.desc("customers"), "merchant_id")).alias(
            "place"))
    taken = used.join(places, "merchant_id").groupBy("account_id").agg(
        F.collect_set("place").alias("taken"))
    free = F.slice(F.array_except(
        F.sequence(F.lit(1), F.size("taken") + F.lit(offers)), "taken"), 1, offers)
    picked = taken.select("account_id", F.posexplode(free).alias("nth", "place"))
    return picked.join(places, "place").select(
        "account_id", (F.col("nth") + 1).alias("rank"), "merchant_id")
