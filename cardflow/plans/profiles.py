"""Wide tables that other work starts from: customers, account months, and accounts to review."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.dates import before, date_lit, month_key, month_start
from cardflow.model import Period
from cardflow.operators.aggregates import exact_sum
from cardflow.operators.joins import left_join_spread_nulls
from cardflow.operators.versions import approved_purchases, current_purchases, dedup_accounts
from cardflow.plans.analytics import duplicate_charge_detection
from cardflow.plans.histories import cross_site_card_use, purchases_while_blocked
from cardflow.sources.tables import CardTables


def customer_profile(tables: CardTables) -> DataFrame:
    """One row per customer of any table: proposals, accounts, purchases and last activity.

    Purchases are first summed per account and merchant, so a very busy account reaches the join
    with its customer as one row per merchant. The parts are then stacked and grouped once.
    """
    known = F.col("customer_id").isNotNull()
    home = dedup_accounts(tables.accounts)
    per_merchant = approved_purchases(
        tables.purchases, ["account_id", "merchant_id", "amount_usd", "purchased_at"]
    ).where("account_id IS NOT NULL").groupBy("account_id", "merchant_id").agg(
        F.count("*").alias("n"), F.sum("amount_usd").alias("usd"), F.max("purchased_at").alias("last"))
    bought = home.where(known).select("account_id", "customer_id").join(per_merchant, "account_id")
    bought = bought.groupBy("customer_id", "merchant_id").agg(
        F.sum("n").alias("purchases"), F.sum("usd").alias("usd"), F.max("last").alias("last"))
    proposal = F.when(F.col("created_at").isNotNull(), F.struct("created_at", "proposal_id", "channel"))
    one = F.lit(1).cast("long")
    parts = [
        tables.proposals.select("customer_id", "site", one.alias("proposals"), proposal.alias("proposal")),
        home.select("customer_id", "site", one.alias("accounts"),
                    F.when(F.col("status") == "active", one).alias("active_accounts")),
        tables.abroad.select("customer_id", "site", one.alias("accounts")),
        tables.accounts.select("customer_id"),  # customers that only older rows of an account name
        bought.withColumn("top", F.when(F.col("merchant_id").isNotNull(), F.struct(
            "purchases", (-F.col("merchant_id")).alias("merchant")))).drop("merchant_id"),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    number = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return rows.where(known).groupBy("customer_id").agg(
        F.array_sort(F.collect_set("site")).alias("sites"), number("proposals"),
        F.max("proposal")["channel"].alias("last_channel"), number("accounts"),
        number("active_accounts"), number("purchases"), exact_sum("usd").alias("spend_usd"),
        F.max("last").alias("last_purchase_at"), (-F.max("top")["merchant"]).alias("top_merchant_id"))


def account_month_panel(tables: CardTables, period: Period) -> DataFrame:
    """One row per account and month, from its issuance to the end of ``period``.

    Its status is that in force when the month ends. Status changes and operations are first
    brought to one row per account that holds them by month. The months are laid out last, so
    that the many rows of the panel are neither shuffled nor sorted.
    """
    accounts = dedup_accounts(tables.accounts).where(before(
        "created_at", period.end + timedelta(days=1))).select(
        "account_id", "site", "product_id", month_start("created_at").alias("issued"))
    changes = tables.changes.where("account_id IS NOT NULL AND changed_at IS NOT NULL").groupBy(
        "account_id", month_start("changed_at").alias("first")).agg(
        F.max(F.struct("changed_at", "change_id", "status"))["status"].alias("status")).groupBy(
        "account_id").agg(F.collect_list(F.struct("first", "status")).alias("changes"))
    is_purchase = F.col("op_type") == "purchase"
    kind = F.when(is_purchase & (F.col("status") == "approved"), "b").when(
        (F.col("op_type") == "refund") & (F.col("status") == "approved"), "r").when(
        is_purchase & (F.col("status") == "rejected"), "d")
    ops = current_purchases(tables.purchases.select(
        "purchase_id", "updated_at", "account_id", "amount_usd", kind.alias("kind"),
        month_start("purchased_at").alias("first")))
    bought = F.col("kind") == "b"
    sums = ops.where("account_id IS NOT NULL AND first IS NOT NULL AND kind IS NOT NULL").groupBy(
        "account_id", "first").agg(
        F.count_if(bought).alias("purchases"),
        exact_sum(F.when(bought, F.col("amount_usd"))).alias("spend_usd"),
        exact_sum(F.when(F.col("kind") == "r", F.col("amount_usd"))).alias("refunded_usd"),
        F.count_if(F.col("kind") == "d").alias("declined"))
    numbers = ["purchases", "spend_usd", "refunded_usd", "declined"]
    by_month = sums.groupBy("account_id").agg(F.map_from_entries(F.collect_list(
        F.struct("first", F.struct(*numbers)))).alias("by_month"))
    months = F.sequence("issued", date_lit(period.end.replace(day=1)), F.expr("INTERVAL 1 MONTH"))
    rows = accounts.join(changes, "account_id", "left").join(by_month, "account_id", "left").select(
        "*", F.explode(months).alias("first"))
    status = F.array_max(F.filter("changes", lambda c: c["first"] <= F.col("first")))["status"]
    held = F.element_at("by_month", F.col("first"))
    zero = lambda c: F.coalesce(held[c], F.lit(0).cast(sums.schema[c].dataType)).alias(c)
    return rows.select(
        "account_id", month_key("first").alias("month"), "site", "product_id",
        F.coalesce(status, F.lit("active")).alias("status"), *map(zero, numbers))


def risk_review(approved: DataFrame, tables: CardTables) -> DataFrame:
    """Accounts with purchases that look like double charges, failed blocks or cloned cards.

    ``approved`` holds the current approved purchases. It is read several times, so it should be a
    stored table.
    """
    pairs = duplicate_charge_detection(approved)
    found = {
        "double_charged": pairs.select(F.explode(F.array("purchase_id_1", "purchase_id_2")).alias("id")),
        "while_blocked": purchases_while_blocked(approved, tables.changes).select(
            F.col("purchase_id").alias("id")),
        "cross_site": cross_site_card_use(approved).select(F.col("purchase_id").alias("id")),
    }
    marked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        df.withColumn(name, F.lit(1)) for name, df in found.items()])
    marked = marked.groupBy("id").agg(*[F.max(n).alias(n) for n in found])
    per_account = marked.join(approved, F.col("id") == F.col("purchase_id")).groupBy("account_id").agg(
        *[F.count(n).alias(n) for n in found], F.count("*").alias("purchases"),
        exact_sum("amount_usd").alias("amount_usd"), F.max("purchased_at").alias("last_purchase_at"))
    status = dedup_accounts(tables.accounts).select("account_id", "status")
    return left_join_spread_nulls(per_account, status, ["account_id"]).select(
        "account_id", "status", *found, "purchases", "amount_usd", "last_purchase_at")
