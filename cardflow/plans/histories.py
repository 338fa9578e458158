"""Reports that follow accounts and customers through time: status changes, earlier proposals,
the purchase before, and what is still to be paid."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.dates import before, in_period, micros_between, month_key, since, ts_lit
from cardflow.functions.numbers import safe_percent
from cardflow.model import DEFAULT_FLOOR, EARLY_SPEND_DAYS, Period
from cardflow.operators.aggregates import exact_sum
from cardflow.operators.history import join_as_of, with_end, with_previous
from cardflow.operators.joins import join_within_days, left_join_spread_nulls
from cardflow.operators.versions import approved_purchases, dedup_accounts
from cardflow.plans.marts import daily_spend
from cardflow.sources.tables import CardTables


def purchases_while_blocked(purchases: DataFrame, changes: DataFrame, pieces: int = 16) -> DataFrame:
    """Approved purchases made while their account was blocked or cancelled.

    Status changes are few, so they are copied to ``pieces`` groups over which the purchases of
    each account are spread.
    """
    states = with_end(changes.select(
        "account_id", "change_id", F.col("status").alias("account_status"), "reason", "changed_at"),
        ["account_id"], "changed_at", "change_id").where(
        F.col("account_status").isin("blocked", "cancelled"))
    ops = approved_purchases(purchases, ["account_id", "purchased_at", "amount_usd"])
    return join_as_of(ops, states, ["account_id"], "purchased_at", "changed_at", pieces=pieces).select(
        "purchase_id", "account_id", "purchased_at", "amount_usd", "account_status", "reason",
        "changed_at")


def blocked_account_spend(
    tables: CardTables, period: Period, days: int = EARLY_SPEND_DAYS
) -> DataFrame:
    """Approved volume in the ``days`` before accounts were blocked or cancelled, per month and site.

    Every change counts, also of an account that was blocked already; a purchase before two
    changes counts for both.
    """
    stops = tables.changes.where(
        in_period("changed_at", period) & F.col("status").isin("blocked", "cancelled")
    ).dropDuplicates(["change_id"]).select(
        "change_id", "account_id", month_key("changed_at").alias("month"),
        F.date_sub(F.to_date("changed_at"), days).alias("since"))
    spend = daily_spend(
        approved_purchases(tables.purchases, ["account_id", "amount_usd", "purchased_at"]),
        period.start - timedelta(days=days), period.end).select("account_id", "day", "day_usd")
    per_change = join_within_days(stops, spend, "account_id", "since", "day", days).groupBy(
        "change_id", "account_id", "month").agg(F.sum("day_usd").alias("usd"))
    sites = dedup_accounts(tables.accounts).select("account_id", "site")
    return left_join_spread_nulls(per_change, sites, ["account_id"]).groupBy("month", "site").agg(
        F.count("*").alias("changes"), exact_sum("usd").alias("volume_usd"))


def account_churn(accounts: DataFrame, changes: DataFrame, period: Period) -> DataFrame:
    """Accounts open at the start and end of each month per site, and what happened in between.

    Whether an account was cancelled at the first instant of each month follows from its changes
    alone; blocked accounts are open. Accounts are counted once per site for all months together.
    """
    edges = [datetime.combine(d, time.min) for d in [*period.month_starts(),
                                                     period.end + timedelta(days=1)]]
    gone = with_end(changes.select("account_id", "change_id", "status", "changed_at"),
                    ["account_id"], "changed_at", "change_id").where("status = 'cancelled'")
    at_edge = [F.max((F.col("changed_at") < ts_lit(e)) & (
        F.col("until").isNull() | (F.col("until") >= ts_lit(e)))) for e in edges]
    gone = gone.groupBy("account_id").agg(F.array(*at_edge).alias("gone"))
    rows = left_join_spread_nulls(
        dedup_accounts(accounts).where(before("created_at", edges[-1])).select(
            "account_id", "site", "created_at"), gone, ["account_id"])

    def cancelled(k: int) -> Column:
        return F.coalesce(F.get("gone", F.lit(k)), F.lit(False))

    def month(k: int) -> Column:
        old, made = before("created_at", edges[k]), before("created_at", edges[k + 1])
        new, open_before = made & ~old, old & ~cancelled(k)
        return F.struct(
            F.lit(edges[k].strftime("%Y-%m")).alias("month"), F.count_if(made).alias("known"),
            F.count_if(open_before).alias("open_start"), F.count_if(new).alias("issued"),
            F.count_if(cancelled(k + 1) & (open_before | new)).alias("lost"),
            F.count_if(old & cancelled(k) & ~cancelled(k + 1)).alias("returned"),
            F.count_if(made & ~cancelled(k + 1)).alias("open_end"))

    per_site = rows.groupBy("site").agg(F.array(*map(month, range(len(edges) - 1))).alias("months"))
    return per_site.select("site", F.inline("months")).where("known > 0").select(
        "month", "site", "open_start", "issued", "lost", "returned", "open_end",
        safe_percent("lost", "open_start").alias("churn_pct"))


def channel_attribution(
    tables: CardTables, period: Period, floor: date = DEFAULT_FLOOR, days: int = EARLY_SPEND_DAYS
) -> DataFrame:
    """Issuances and first spend by the channel of the customer's last proposal at that site.

    Accounts without a proposal since ``floor`` are counted as not proposed.
    """
    accounts = dedup_accounts(tables.accounts).where(in_period("created_at", period)).select(
        "account_id", "customer_id", "site", "created_at",
        F.to_date("created_at").alias("issue_day"))
    proposals = with_end(tables.proposals.where(since("created_at", floor)).select(
        "customer_id", "site", "proposal_id", "channel", F.col("created_at").alias("proposed_at")),
        ["customer_id", "site"], "proposed_at", "proposal_id")
    credited = join_as_of(
        accounts, proposals, ["customer_id", "site"], "created_at", "proposed_at", how="left")
    spend = daily_spend(
        approved_purchases(tables.purchases, ["account_id", "amount_usd", "purchased_at"]),
        period.start, period.end + timedelta(days=days)).select("account_id", "day", "day_usd")
    groups = [month_key("created_at").alias("month"), "site", "channel",
              F.col("proposed_at").isNotNull().alias("proposed")]
    per_account = join_within_days(credited, spend, "account_id", "issue_day", "day", days).groupBy(
        "account_id", *groups).agg(F.sum("day_usd").alias("usd"))
    return per_account.groupBy("month", "site", "channel", "proposed").agg(
        F.count("*").alias("issuances"), exact_sum("usd").alias("spend_usd"))


def cross_site_card_use(purchases: DataFrame, hours: int = 3) -> DataFrame:
    """Purchases with the physical card that follow one at another site within ``hours``."""
    ops = approved_purchases(purchases, ["account_id", "site", "card_type", "purchased_at"]).where(
        (F.col("card_type") == "contactless") & F.col("site").isNotNull()).select(
        "purchase_id", "account_id", "site", "purchased_at")
    pairs = with_previous(
        ops, "account_id", "purchased_at", "purchase_id", ["purchase_id", "site"], hours)
    apart = micros_between(F.col("previous_purchased_at"), F.col("purchased_at"))
    return pairs.where("site != previous_site").select(
        "purchase_id", "account_id", "site", "purchased_at", "previous_purchase_id",
        "previous_site", F.floor(apart / F.lit(60_000_000)).cast("int").alias("minutes_apart"))


def installment_receivables(purchases: DataFrame) -> DataFrame:
    """Parts and money due per calendar month and site from all approved purchases.

    A purchase in n instalments is due in equal whole cents over the n months after it; the
    first part takes what is left over. Purchases are summed per month, site and number of
    instalments before they are spread, so spreading handles a few rows however many there are.
    """
    ops = approved_purchases(purchases, ["site", "amount_usd", "installments", "purchased_at"]).where(
        "amount_usd IS NOT NULL AND purchased_at IS NOT NULL")
    parts = F.greatest(F.coalesce("installments", F.lit(1)), F.lit(1))
    each = F.expr("cast(amount_usd * 100 AS bigint) DIV n").cast("decimal(20,0)")  # toward zero
    sums = ops.withColumn("n", parts).groupBy(
        F.trunc(F.to_date("purchased_at"), "month").alias("bought"), "site", "n").agg(
        F.count("*").alias("ops"), F.sum("amount_usd").cast("decimal(28,2)").alias("usd"),
        (F.sum(each) / 100).cast("decimal(28,2)").alias("each"))
    due = sums.withColumn("part", F.explode(F.sequence(F.lit(1), "n")))
    first = F.col("usd") - F.col("each") * (F.col("n") - 1)
    return due.groupBy(month_key(F.add_months("bought", F.col("part"))).alias("month"), "site").agg(
        F.sum("ops").alias("parts"),
        exact_sum(F.when(F.col("part") == 1, first).otherwise(F.col("each"))).alias("due_usd"))


def customer_cross_site_conversion(tables: CardTables) -> DataFrame:
    """How many customers with proposals at several sites hold accounts at more than one of them.

    One row per set of proposed sites and, with a null set, one for all customers.
    """
    ids = lambda df, proposed: df.where("customer_id IS NOT NULL AND site IS NOT NULL").select(
        "customer_id", F.when(F.lit(proposed), F.col("site")).alias("proposed"),
        F.when(F.lit(not proposed), F.col("site")).alias("held"))
    rows = ids(tables.proposals, True).unionAll(ids(tables.accounts, False)).unionAll(
        ids(tables.abroad, False))
    sets = rows.groupBy("customer_id").agg(
        F.collect_set("proposed").alias("proposed"), F.collect_set("held").alias("held")).where(
        F.size("proposed") >= 2)
    both = (F.size(F.array_intersect("proposed", "held")) >= 2).cast("long")
    counts = sets.groupBy(F.array_join(F.array_sort("proposed"), "+").alias("sites")).agg(
        F.count("*").alias("customers"), F.sum(both).alias("converted"))
    # Each set also counts for all; the added row of zeros makes that row exist without any set.
    none = tables.proposals.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("sites"), F.lit(0).cast("long").alias("customers"),
        F.lit(0).cast("long").alias("converted"))
    every = counts.withColumn("sites", F.explode(F.array("sites", F.lit(None).cast("string"))))
    return every.unionByName(none).groupBy("sites").agg(
        F.sum("customers").alias("customers"), F.sum("converted").alias("converted")).withColumn(
        "conversion_pct", safe_percent("converted", "customers"))
