"""Funnel analytics beyond the five marts.

All reports take the card tables (or marts) plus a reporting period and return lazy
DataFrames. Purchases always count once per operation, at their latest version. Joins on
account ids first collapse purchases to one row per account and day or month, because a
single corporate account can carry a tenth of all purchase rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions.dates import (
    in_period,
    micros_between,
    month_index,
    month_key,
    month_key_of_index,
    month_start,
    on_dates,
    ts_lit,
    whole_days_between,
)
from cardflow.functions.numbers import money_double, safe_percent
from cardflow.model import DEFAULT_FLOOR, EARLY_SPEND_DAYS, Period
from cardflow.operators.aggregates import (
    MEDIAN,
    P90,
    P99,
    exact_sum,
    first_seen,
    nearest_rank_percentiles,
    top_k_with_ties,
)
from cardflow.operators.joins import (
    densify,
    join_dealt,
    join_within_days,
    left_join_spread_nulls,
    with_label,
)
from cardflow.operators.ordering import sort_small
from cardflow.operators.versions import (
    account_issue_dates,
    approved_purchases,
    current_purchases,
    dedup_accounts,
)
from cardflow.plans.marts import PAIR, daily_spend, first_months
from cardflow.sources.tables import CardTables


def _month_literals(months: list[date]):
    return F.array(*[F.lit(m.strftime("%Y-%m")) for m in months])


def _month_index_of(d: date) -> int:
    return d.year * 12 + d.month - 1


# First-seen and first-flag tables


def customer_first_seen(proposals: DataFrame, floor: date = DEFAULT_FLOOR) -> DataFrame:
    """Per (customer_id, site), null values included: first proposal since ``floor`` and counts."""
    fs = first_seen(proposals.select(*PAIR, "created_at"), PAIR, "created_at", floor, "proposals")
    return fs.select(
        *PAIR,
        F.col("first_at").alias("first_proposal_at"),
        "first_month",
        "proposals",
    )


def proposals_first_flag(
    proposals: DataFrame, period: Period, floor: date = DEFAULT_FLOOR
) -> DataFrame:
    """Each proposal of the period with its pair's first month and whether it falls in it."""
    rows = proposals.where(in_period("created_at", period)).select(
        "proposal_id", *PAIR, "product_id", month_start("created_at").alias("month_date")
    )
    joined = left_join_spread_nulls(rows, first_months(proposals, floor), PAIR)
    return joined.select(
        "proposal_id",
        *PAIR,
        "product_id",
        month_key("month_date").alias("month"),
        month_key("first_month").alias("first_month"),
        F.coalesce(F.col("month_date") == F.col("first_month"), F.lit(False)).alias("is_first"),
    )


# Accounts after issuance


def account_window_activity(
    accounts: DataFrame, purchases: DataFrame, first: date, last: date,
    days: int = EARLY_SPEND_DAYS, extra: tuple[str, ...] = (),
) -> DataFrame:
    """Accounts issued on [first, last] with approved spend, operations and first purchase day
    in the ``days + 1`` calendar dates from issuance.

    An account is issued on the date of its earliest created_at, so repeated rows count
    once. Purchases are summed per account and day before the range join.
    """
    issued = account_issue_dates(accounts, extra).where(F.col("issued_on").between(first, last))
    approved = approved_purchases(purchases, ["account_id", "amount_usd", "purchased_at"])
    daily = daily_spend(approved, first, last + timedelta(days=days))
    joined = join_within_days(issued, daily, "account_id", "issued_on", "day", days)
    return joined.groupBy("account_id", "issued_on", "issued_at", *extra).agg(
        F.coalesce(F.sum("day_usd"), F.lit(0)).cast("decimal(28,2)").alias("spend_30d"),
        F.coalesce(F.sum("day_ops"), F.lit(0)).cast("bigint").alias("purchases_30d"),
        F.min(F.datediff(F.col("day"), F.col("issued_on"))).cast("int").alias(
            "first_purchase_day"
        ),
    )


def account_early_spend(
    accounts: DataFrame, purchases: DataFrame, period: Period, days: int = EARLY_SPEND_DAYS
) -> DataFrame:
    """Per account issued in the period: spend, operations and first purchase day in the window."""
    out = account_window_activity(accounts, purchases, period.start, period.end, days)
    return out.select(
        "account_id", "issued_on", "spend_30d", "purchases_30d", "first_purchase_day"
    )


def days_to_first_purchase(early: DataFrame) -> DataFrame:
    """Per issue month: accounts, accounts activated in the window and median days to activate."""
    rows = early.withColumn("month", month_key("issued_on"))
    counts = rows.groupBy("month").agg(
        F.count("*").alias("accounts"),
        F.count("first_purchase_day").alias("activated"),
    )
    medians = nearest_rank_percentiles(
        rows, ["month"], "first_purchase_day", {"median_days": MEDIAN}, count_col="_n"
    ).select("month", "median_days")
    out = counts.join(medians, "month", "left")
    return out.select(
        "month", "accounts", "activated",
        safe_percent("activated", "accounts").alias("activation_pct"),
        F.col("median_days").cast("int"),
    ).transform(sort_small, "month")


def customer_funnel_stage(tables: CardTables) -> DataFrame:
    """Furthest stage per customer and the date each stage was first reached.

    The three per-customer facts are stacked and reduced in one aggregate instead of joined.
    """
    props = tables.proposals.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.to_date("created_at").alias("p_on"),
        F.lit(None).cast("date").alias("a_on"),
        F.lit(None).cast("date").alias("u_on"),
    )
    owners = tables.accounts.where(F.col("customer_id").isNotNull())
    accs = owners.select(
        "customer_id",
        F.lit(None).cast("date").alias("p_on"),
        F.to_date("created_at").alias("a_on"),
        F.lit(None).cast("date").alias("u_on"),
    )
    approved = approved_purchases(tables.purchases, ["account_id", "purchased_at"])
    first_buy = approved.where(
        F.col("account_id").isNotNull() & F.col("purchased_at").isNotNull()
    ).groupBy("account_id").agg(F.min(F.to_date("purchased_at")).alias("u_on"))
    pairs = owners.where(F.col("account_id").isNotNull()).select(
        "account_id", "customer_id"
    ).distinct()
    buys = pairs.join(first_buy, "account_id").select(
        "customer_id",
        F.lit(None).cast("date").alias("p_on"),
        F.lit(None).cast("date").alias("a_on"),
        "u_on",
    )
    facts = props.unionByName(accs).unionByName(buys)
    per = facts.groupBy("customer_id").agg(
        F.min("p_on").alias("first_proposal_on"),
        F.min("a_on").alias("first_account_on"),
        F.min("u_on").alias("first_purchase_on"),
    )
    stage = (
        F.when(F.col("first_purchase_on").isNotNull(), "purchased")
        .when(F.col("first_account_on").isNotNull(), "issued")
        .otherwise("proposed")
    )
    return per.select(
        "customer_id", stage.alias("stage"), "first_proposal_on", "first_account_on",
        "first_purchase_on",
    )


def proposal_to_account_conversion(
    proposals: DataFrame,
    accounts: DataFrame,
    period: Period,
    floor: date = DEFAULT_FLOOR,
    days: int = EARLY_SPEND_DAYS,
) -> DataFrame:
    """Share of first-time (customer, site) pairs that get an account there within ``days``."""
    rows = proposals.select(*PAIR, "created_at").where(
        F.col("customer_id").isNotNull() & F.col("site").isNotNull()
    )
    fs = first_seen(rows, PAIR, "created_at", floor)
    cohort = fs.where(F.col("first_month").between(period.start, period.end)).select(
        *PAIR, F.to_date("first_at").alias("d"), "first_month"
    )
    acc_days = accounts.where(
        F.col("customer_id").isNotNull() & F.col("site").isNotNull()
        & F.col("created_at").isNotNull()
    ).select(
        F.col("customer_id").alias("_c"), F.col("site").alias("_s"),
        F.to_date("created_at").alias("_day"),
    ).distinct()
    cond = (
        (F.col("customer_id") == F.col("_c")) & (F.col("site") == F.col("_s"))
        & (F.col("_day") >= F.col("d")) & (F.col("_day") <= F.date_add(F.col("d"), days))
    )
    matched = cohort.join(acc_days, cond, "left").groupBy(*PAIR, "first_month").agg(
        F.max(F.col("_day").isNotNull()).alias("converted")
    )
    out = matched.groupBy("first_month", "site").agg(
        F.count("*").alias("new_customers"),
        F.count_if("converted").alias("converted"),
    )
    return out.select(
        month_key("first_month").alias("month"), "site", "new_customers", "converted",
        safe_percent("converted", "new_customers").alias("conversion_pct"),
    ).transform(sort_small, "month", "site")


def proposal_to_account_lag(
    proposals: DataFrame, accounts: DataFrame, period: Period, floor: date = DEFAULT_FLOOR
) -> DataFrame:
    """Days from a pair's first proposal to each of its accounts, summarised per month and site."""
    rows = accounts.where(
        F.col("customer_id").isNotNull() & F.col("site").isNotNull()
    )
    acc = account_issue_dates(rows, ["customer_id", "site"]).where(
        F.col("issued_on").between(period.start, period.end)
    )
    fs = first_seen(
        proposals.select(*PAIR, "created_at").where(
            F.col("customer_id").isNotNull() & F.col("site").isNotNull()
        ),
        PAIR, "created_at", floor,
    ).select(*PAIR, F.to_date("first_at").alias("p"))
    lagged = acc.join(fs, PAIR).where(F.col("p") <= F.col("issued_on")).select(
        month_key("issued_on").alias("month"), "site",
        F.datediff("issued_on", "p").alias("lag"),
    )
    pct = nearest_rank_percentiles(
        lagged, ["month", "site"], "lag",
        {"median_lag_days": MEDIAN, "p90_lag_days": P90}, count_col="accounts",
    )
    return pct.select(
        "month", "site", F.col("accounts").cast("bigint"),
        F.col("median_lag_days").cast("int"), F.col("p90_lag_days").cast("int"),
    ).transform(sort_small, "month", "site")


# Purchase mixes and rates


def _approved_period(purchases: DataFrame, period: Period, columns: list[str]) -> DataFrame:
    approved = approved_purchases(purchases, [*columns, "purchased_at"])
    return approved.where(in_period("purchased_at", period)).withColumn(
        "month", month_key("purchased_at")
    )


def volume_by_product(tables: CardTables, period: Period) -> DataFrame:
    """Approved volume per month, operation site and the account's product.

    Purchases are reduced to one row per (month, site, account) before the join with the
    de-duplicated accounts, so a hot account reaches the join as a handful of rows.
    """
    rows = _approved_period(tables.purchases, period, ["account_id", "site", "amount_usd"])
    per_account = rows.groupBy("month", "site", "account_id").agg(
        F.sum("amount_usd").alias("_usd"), F.count("*").alias("_n")
    )
    products = dedup_accounts(tables.accounts).select(
        F.col("account_id").alias("_acc"), F.col("product_id")
    )
    joined = per_account.join(
        products, F.col("account_id") == F.col("_acc"), "left"
    )
    agg = joined.groupBy("month", "site", "product_id").agg(
        money_double(F.sum("_usd")).alias("volume_usd"),
        F.sum("_n").cast("bigint").alias("transactions"),
    )
    return with_label(agg, tables.products).select(
        "month", "site", "product_id", "product_name", "volume_usd", "transactions"
    ).transform(sort_small, "month", "site", "product_id")


def approval_rate(purchases: DataFrame, period: Period) -> DataFrame:
    """Approved share of decided purchase attempts per month, site and card type."""
    cur = current_purchases(purchases, ["site", "card_type", "op_type", "status", "purchased_at"])
    decided = cur.where(
        (F.col("op_type") == "purchase") & F.col("status").isin("approved", "rejected")
        & in_period("purchased_at", period)
    )
    out = decided.groupBy(month_key("purchased_at").alias("month"), "site", "card_type").agg(
        F.count("*").alias("attempts"), F.count_if(F.col("status") == "approved").alias("approved")
    )
    return out.withColumn("approval_pct", safe_percent("approved", "attempts")).transform(sort_small, 
        "month", "site", "card_type"
    )


def refund_ratio(purchases: DataFrame, period: Period) -> DataFrame:
    """Approved refund volume as a share of approved purchase volume per month and site."""
    cur = current_purchases(purchases, ["site", "op_type", "status", "amount_usd", "purchased_at"])
    rows = cur.where((F.col("status") == "approved") & in_period("purchased_at", period))
    out = rows.groupBy(month_key("purchased_at").alias("month"), "site").agg(
        exact_sum(F.when(F.col("op_type") == "purchase", F.col("amount_usd"))).alias(
            "purchase_usd"
        ),
        exact_sum(F.when(F.col("op_type") == "refund", F.col("amount_usd"))).alias("refund_usd"),
    )
    return out.withColumn("refund_pct", safe_percent("refund_usd", "purchase_usd")).transform(sort_small, 
        "month", "site"
    )


def monthly_active_accounts(purchases: DataFrame, period: Period) -> DataFrame:
    """Distinct accounts with an approved purchase, their operations and volume."""
    rows = _approved_period(purchases, period, ["account_id", "site", "amount_usd"]).where(
        F.col("account_id").isNotNull()
    )
    per_account = rows.groupBy("month", "site", "account_id").agg(
        F.count("*").alias("_n"), F.sum("amount_usd").alias("_usd")
    )
    out = per_account.groupBy("month", "site").agg(
        F.count("*").alias("active_accounts"),
        F.sum("_n").cast("bigint").alias("transactions"),
        exact_sum("_usd").alias("volume_usd"),
    )
    return out.transform(sort_small, "month", "site")


def ticket_percentiles(purchases: DataFrame, period: Period) -> DataFrame:
    """Exact nearest-rank median, p90 and p99 of approved amounts per month and site."""
    rows = _approved_period(purchases, period, ["site", "amount_usd"])
    pct = nearest_rank_percentiles(
        rows, ["month", "site"], "amount_usd", {"p50": MEDIAN, "p90": P90, "p99": P99}
    )
    return pct.select(
        "month", "site", F.col("n").cast("bigint"),
        *[F.col(c).cast("decimal(18,2)") for c in ("p50", "p90", "p99")],
    ).transform(sort_small, "month", "site")


def top_accounts_by_volume(purchases: DataFrame, period: Period, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest approved volume per month and site, ties kept."""
    rows = _approved_period(purchases, period, ["account_id", "site", "amount_usd"]).where(
        F.col("account_id").isNotNull()
    )
    per = rows.groupBy("month", "site", "account_id").agg(
        exact_sum("amount_usd").alias("volume_usd"), F.count("*").alias("transactions")
    )
    return top_k_with_ties(per, ["month", "site"], "volume_usd", k).transform(sort_small, 
        "month", "site", "rank", "account_id"
    )


def top_merchants_by_volume(purchases: DataFrame, period: Period, k: int = 20) -> DataFrame:
    """The ``k`` merchants with the largest approved volume per month and site, ties kept."""
    rows = _approved_period(
        purchases, period, ["merchant_id", "account_id", "site", "amount_usd"]
    ).where(F.col("merchant_id").isNotNull())
    per_account = rows.groupBy("month", "site", "merchant_id", "account_id").agg(
        F.sum("amount_usd").alias("_usd"), F.count("*").alias("_n")
    )
    per = per_account.groupBy("month", "site", "merchant_id").agg(
        exact_sum("_usd").alias("volume_usd"),
        F.sum("_n").cast("bigint").alias("transactions"),
        F.count("account_id").alias("accounts"),
    )
    return top_k_with_ties(per, ["month", "site"], "volume_usd", k).transform(sort_small, 
        "month", "site", "rank", "merchant_id"
    )


def _share_of_group(df: DataFrame, value: str, group: list[str]) -> DataFrame:
    total = F.sum(value).over(Window.partitionBy(*group))
    return df.withColumn("share_pct", safe_percent(F.col(value), total))


def merchant_category_mix(purchases: DataFrame, period: Period) -> DataFrame:
    """Approved volume per merchant category and its share of the month's volume at the site."""
    rows = _approved_period(purchases, period, ["site", "mcc", "amount_usd"])
    per = rows.groupBy("month", "site", "mcc").agg(
        exact_sum("amount_usd").alias("volume_usd"), F.count("*").alias("transactions")
    )
    return _share_of_group(per, "volume_usd", ["month", "site"]).transform(sort_small, "month", "site", "mcc")


def installment_mix(purchases: DataFrame, period: Period) -> DataFrame:
    """Approved purchases by number of instalments, with their share of the month's count."""
    rows = _approved_period(purchases, period, ["site", "installments", "amount_usd"])
    per = rows.groupBy("month", "site", "installments").agg(
        F.count("*").alias("transactions"), exact_sum("amount_usd").alias("volume_usd")
    )
    return _share_of_group(per, "transactions", ["month", "site"]).select(
        "month", "site", "installments", "transactions", "volume_usd", "share_pct"
    ).transform(sort_small, "month", "site", "installments")


# Cohorts and series over the months of the period


def cohort_retention(accounts: DataFrame, purchases: DataFrame, period: Period) -> DataFrame:
    """Share of each issue-month cohort with an approved purchase k calendar months later."""
    issued = account_issue_dates(accounts).withColumn("cohort_idx", month_index("issued_on"))
    cohort = issued.where(F.col("issued_on").between(period.start, period.end)).select(
        "account_id", "cohort_idx"
    )
    approved = approved_purchases(purchases, ["account_id", "purchased_at"])
    active_months = approved.where(
        F.col("account_id").isNotNull() & in_period("purchased_at", period)
    ).select("account_id", month_index("purchased_at").alias("m_idx")).distinct()
    last_idx = _month_index_of(period.end)
    hits = cohort.join(active_months, "account_id").where(
        (F.col("m_idx") >= F.col("cohort_idx")) & (F.col("m_idx") <= last_idx)
    )
    active = hits.groupBy("cohort_idx", (F.col("m_idx") - F.col("cohort_idx")).alias("k")).agg(
        F.count("*").alias("active_accounts")
    )
    sizes = cohort.groupBy("cohort_idx").agg(F.count("*").alias("cohort_accounts"))
    grid = sizes.withColumn(
        "k", F.explode(F.sequence(F.lit(0), F.lit(last_idx) - F.col("cohort_idx")))
    )
    out = grid.join(active, ["cohort_idx", "k"], "left").fillna(0, ["active_accounts"])
    return out.select(
        month_key_of_index(F.col("cohort_idx")).alias("cohort_month"),
        F.col("k").cast("int").alias("months_since"),
        "cohort_accounts",
        F.col("active_accounts").cast("bigint"),
        safe_percent("active_accounts", "cohort_accounts").alias("retention_pct"),
    ).transform(sort_small, "cohort_month", "months_since")


def _site_month_grid(sites: DataFrame, months: list[date]) -> DataFrame:
    """Every site row x every month in ``months`` (as 'YYYY-MM'), by exploding a literal list."""
    return sites.withColumn("month", F.explode(_month_literals(months)))


def _on_grid(values: DataFrame, key: str, value: str, keys: Column, since: object) -> DataFrame:
    """``site, key, value`` for every site and each of ``keys``, null where there is no value.

    Sites need a value at ``since`` or later. ``values`` has one row per site and month or day. They
    are gathered per site, a few hundred at most, so that ``values`` is computed only once.
    """
    held = values.groupBy("site").agg(
        F.map_from_entries(F.collect_list(F.struct(key, value))).alias("_held"),
        F.max(key).alias("_last"))
    return held.where(F.col("_last") >= F.lit(since)).select(
        "site", "_held", F.explode(keys).alias(key)).withColumn(
        value, F.try_element_at("_held", F.col(key)))


def _monthly_site_volume(purchases: DataFrame, first: date, last: date) -> DataFrame:
    approved = approved_purchases(purchases, ["site", "amount_usd", "purchased_at"])
    rows = approved.where(F.col("site").isNotNull() & on_dates("purchased_at", first, last))
    return rows.groupBy("site", month_key("purchased_at").alias("month")).agg(
        F.sum("amount_usd").alias("_usd"), F.count("*").alias("_ops")
    )


def volume_year_over_year(purchases: DataFrame, period: Period) -> DataFrame:
    """Approved volume per site and month of the period against the same month a year earlier."""
    prior = period.shift_months(-12)
    monthly = _monthly_site_volume(purchases, prior.start, period.end)
    months = _month_literals(period.month_starts())
    year_ago = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), -12), "yyyy-MM")
    out = _on_grid(monthly, "month", "_usd", months, period.first_month).withColumn(
        "_old", F.try_element_at("_held", year_ago))
    out = out.select(
        "month", "site",
        F.coalesce("_usd", F.lit(0)).cast("decimal(28,2)").alias("volume_usd"),
        F.coalesce("_old", F.lit(0)).cast("decimal(28,2)").alias("prior_year_usd"),
    )
    return out.withColumn(
        "yoy_pct",
        safe_percent(F.col("volume_usd") - F.col("prior_year_usd"), F.col("prior_year_usd")),
    ).transform(sort_small, "month", "site")


def rolling_volume_3m(purchases: DataFrame, period: Period) -> DataFrame:
    """Monthly approved volume per site with the total of that month and the two before it."""
    lead_in = period.shift_months(-2).start
    monthly = _monthly_site_volume(purchases, lead_in, period.end)
    months = _month_literals(Period(lead_in, period.end).month_starts())
    grid = _on_grid(monthly, "month", "_usd", months, period.first_month)
    w = Window.partitionBy("site").orderBy("month").rowsBetween(-2, 0)
    vol = F.coalesce(F.col("_usd"), F.lit(0)).cast("decimal(28,2)")
    out = grid.withColumn("volume_usd", vol).withColumn(
        "rolling_3m_usd", F.sum("volume_usd").over(w).cast("decimal(28,2)")
    )
    return out.where(F.col("month") >= period.first_month).select(
        "month", "site", "volume_usd", "rolling_3m_usd"
    ).transform(sort_small, "month", "site")


def _monthly_issuance_counts(accounts: DataFrame, first: date, last: date, dims) -> DataFrame:
    rows = accounts.where(on_dates("created_at", first, last))
    return rows.groupBy(*dims, month_key("created_at").alias("month")).agg(
        F.count("*").alias("_n")
    )


def issuance_growth_mom(accounts: DataFrame, period: Period) -> DataFrame:
    """Monthly issuances per site with the previous month's count and the growth between them."""
    lead_in = period.shift_months(-1).start
    counts = _monthly_issuance_counts(
        accounts.where(F.col("site").isNotNull()), lead_in, period.end, ["site"]
    )
    sites = counts.where(F.col("month") >= period.first_month).select("site").distinct()
    grid = _site_month_grid(sites, Period(lead_in, period.end).month_starts())
    grid = grid.join(counts, ["site", "month"], "left").withColumn(
        "issuances", F.coalesce("_n", F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("site").orderBy("month")
    out = grid.withColumn("prev_issuances", F.lag("issuances", 1).over(w).cast("bigint"))
    out = out.where(F.col("month") >= period.first_month)
    return out.select(
        "month", "site", "issuances", "prev_issuances",
        safe_percent(F.col("issuances") - F.col("prev_issuances"), F.col("prev_issuances")).alias(
            "growth_pct"
        ),
    ).transform(sort_small, "month", "site")


def cumulative_issuances(accounts: DataFrame, period: Period) -> DataFrame:
    """Running total of issuances per site and product over the months of the period."""
    counts = _monthly_issuance_counts(accounts, period.start, period.end, ["site", "product_id"])
    groups = counts.select("site", "product_id").distinct()
    grid = groups.withColumn("month", F.explode(_month_literals(period.month_starts())))
    keys = ["month", "site", "product_id"]
    c = counts.select(
        F.col("site").alias("_s"), F.col("product_id").alias("_p"), F.col("month").alias("_m"), "_n"
    )
    cond = (
        F.col("site").eqNullSafe(F.col("_s")) & F.col("product_id").eqNullSafe(F.col("_p"))
        & (F.col("month") == F.col("_m"))
    )
    out = grid.join(c, cond, "left").withColumn(
        "issuances", F.coalesce("_n", F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("site", "product_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = out.withColumn("cumulative", F.sum("issuances").over(w).cast("bigint"))
    return out.select(*keys, "issuances", "cumulative").transform(sort_small, "month", "site", "product_id")


def issuance_grid_densify(accounts: DataFrame, period: Period) -> DataFrame:
    """Issuances per calendar month and site on a complete grid, 0 where nothing was issued."""
    counts = _monthly_issuance_counts(
        accounts.where(F.col("site").isNotNull()), period.start, period.end, ["site"]
    ).withColumnRenamed("_n", "issuances")
    sites = counts.select("site").distinct()
    grid = densify(counts, sites, "month", period.month_keys(), ["issuances"], fill=0)
    return grid.select("month", "site", F.col("issuances").cast("bigint")).transform(
        sort_small, "month", "site"
    )


def daily_volume_anomalies(purchases: DataFrame, period: Period, lookback: int = 28) -> DataFrame:
    """Days whose approved volume at a site is more than three standard deviations off its past.

    The baseline of a day is the ``lookback`` days before it, with days without volume
    counted as 0, even before the period starts.
    """
    first = period.start - timedelta(days=lookback)
    approved = approved_purchases(purchases, ["site", "amount_usd", "purchased_at"])
    rows = approved.where(F.col("site").isNotNull() & on_dates("purchased_at", first, period.end))
    daily = rows.groupBy("site", F.to_date("purchased_at").alias("day")).agg(
        F.sum("amount_usd").alias("_usd")
    )
    days = F.sequence(F.lit(first), F.lit(period.end), F.expr("INTERVAL 1 DAY"))
    full = _on_grid(daily, "day", "_usd", days, period.start).withColumn(
        "v", F.coalesce(F.col("_usd"), F.lit(0)).cast("double")
    )
    w = Window.partitionBy("site").orderBy("day").rowsBetween(-lookback, -1)
    stats = full.withColumn("baseline_mean", F.avg("v").over(w)).withColumn(
        "baseline_std", F.stddev_pop("v").over(w)
    ).withColumn("_k", F.count("v").over(w))
    flagged = stats.where(
        (F.col("day") >= F.lit(period.start)) & (F.col("_k") == lookback)
        & (F.col("baseline_std") > 0)
        & (F.abs(F.col("v") - F.col("baseline_mean")) > F.lit(3.0) * F.col("baseline_std"))
    )
    return flagged.select(
        "day", "site", F.col("v").alias("volume_usd"), "baseline_mean", "baseline_std",
        ((F.col("v") - F.col("baseline_mean")) / F.col("baseline_std")).alias("z"),
    ).transform(sort_small, "day", "site")


# Lists for follow-up


def customer_multi_site(proposals: DataFrame) -> DataFrame:
    """Customers proposing at two or more sites, with the sorted sites and first proposal time."""
    rows = proposals.where(F.col("customer_id").isNotNull() & F.col("site").isNotNull())
    per = rows.groupBy("customer_id").agg(
        F.array_sort(F.collect_set("site")).alias("sites"),
        F.count("*").alias("proposals"),
        F.min("created_at").alias("first_proposal_at"),
    )
    return per.where(F.size("sites") >= 2)


def duplicate_charge_detection(purchases: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Pairs of approved purchases on one account and merchant, same amount, close in time.

    Rows alike are sorted by time, and each takes those that follow it within ``window_seconds``,
    so a busy account never produces all pairs of its operations. Long series are cut into slices
    of a hundred windows; rows early in a slice are also read at the end of the one before.
    """
    cols = ["account_id", "merchant_id", "amount_usd", "purchased_at"]
    width = window_seconds * 1_000_000
    micros = micros_between(ts_lit(datetime(1970, 1, 1)), F.col("purchased_at"))
    slice_of = lambda t: F.floor(t / F.lit(100 * max(width, 1))).cast("bigint")
    ops = approved_purchases(purchases, cols).where(
        F.col("account_id").isNotNull() & F.col("merchant_id").isNotNull()
        & F.col("amount_usd").isNotNull() & F.col("purchased_at").isNotNull()
    ).select("purchase_id", "account_id", "merchant_id", "amount_usd", micros.alias("at"))
    dealt = ops.withColumn(
        "slice", F.explode(F.sequence(slice_of(F.col("at") - width), slice_of(F.col("at")))))
    following = Window.partitionBy("account_id", "merchant_id", "amount_usd", "slice").orderBy(
        "at").rangeBetween(0, width)
    # Most rows have no other near them, and only those that have one are kept.
    pairs = dealt.withColumn("near", F.collect_list(F.struct("at", "purchase_id")).over(following)).where(
        (F.size("near") > 1) & (F.col("slice") == slice_of(F.col("at")))
    ).withColumn("other", F.explode("near")).where(
        F.col("other") > F.struct("at", "purchase_id"))
    return pairs.select(
        F.least("purchase_id", "other.purchase_id").alias("purchase_id_1"),
        F.greatest("purchase_id", "other.purchase_id").alias("purchase_id_2"),
        "account_id", "merchant_id", "amount_usd",
        F.floor((F.col("other.at") - F.col("at")) / F.lit(1_000_000)).cast("bigint").alias(
            "seconds_apart"))


def purchases_before_issuance(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Current operations dated before their account's first issue date.

    The operations of each account are dealt over several groups, so a busy one is spread.
    """
    cur = current_purchases(purchases, ["account_id", "status", "purchased_at"]).where(
        F.col("account_id").isNotNull() & F.col("purchased_at").isNotNull()
    )
    issued = account_issue_dates(accounts).select("account_id", "issued_on")
    early = join_dealt(cur, issued, "account_id", "purchase_id").where(
        F.to_date("purchased_at") < F.col("issued_on"))
    return early.select(
        "purchase_id", "account_id", "status", "purchased_at", "issued_on",
        F.datediff("issued_on", F.to_date("purchased_at")).cast("int").alias("days_before"),
    )


def orphan_purchases(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Current operations whose non-null account id has no account row."""
    cur = current_purchases(
        purchases, ["account_id", "site", "status", "amount_usd", "purchased_at"]
    ).where(F.col("account_id").isNotNull())
    known = accounts.select("account_id")  # repeats do no harm, and a hot id can be split
    return cur.join(known, "account_id", "left_anti").select(
        "purchase_id", "account_id", "site", "status", "amount_usd", "purchased_at"
    )


def funnel_summary(marts: dict[str, DataFrame]) -> DataFrame:
    """Proposals, new customers, issuances, adoption and volume side by side per month and site.

    The three marts are stacked and reduced in one aggregate; a key missing from a mart
    gets 0 counts and a null adoption.
    """
    m1 = marts["proposal_activity"].where(F.col("site").isNotNull()).select(
        "month", "site", "proposals", "first_proposals"
    )
    m5 = marts["adoption_rate"].where(F.col("site").isNotNull()).select(
        "month", "site", "new_customers", "issuances", "adoption_pct"
    )
    m3 = marts["purchase_volume"].where(F.col("site").isNotNull()).select(
        "month", "site",
        F.coalesce(F.col("volume_usd").cast("decimal(38,2)"), F.lit(0)).alias("_usd"),
        "transactions",
    )
    stacked = m1.unionByName(m5, allowMissingColumns=True).unionByName(
        m3, allowMissingColumns=True
    )

    def zero(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)

    out = stacked.groupBy("month", "site").agg(
        zero("proposals"), zero("first_proposals"), zero("new_customers"), zero("issuances"),
        F.max("adoption_pct").alias("adoption_pct"),
        money_double(F.coalesce(F.sum("_usd"), F.lit(0))).alias("volume_usd"),
        zero("transactions"),
    )
    return out.transform(sort_small, "month", "site")


def mart_reconciliation(marts: dict[str, DataFrame], by_product: DataFrame) -> DataFrame:
    """Cross-mart invariants, each reported as the number of keys that break it.

    Every check stacks the two sides with opposite signs and groups once, so no check
    needs a join; grouping treats null keys as equal.
    """
    m1 = marts["proposal_activity"]
    first_plus_repeat = m1.agg(
        F.count_if(
            (F.col("first_proposals") + F.col("repeat_proposals")) != F.col("proposals")
        ).alias("mismatches")
    ).select(F.lit("first_plus_repeat").alias("check_name"), "mismatches")

    m2 = marts["monthly_issuances"].where(F.col("site").isNotNull()).select(
        "month", "site", F.col("issuances").alias("d")
    )
    m5 = marts["adoption_rate"].where(F.col("site").isNotNull()).select(
        "month", "site", (-F.col("issuances")).alias("d")
    )
    issuances_match = m2.unionByName(m5).groupBy("month", "site").agg(
        F.sum("d").alias("d")
    ).agg(F.count_if(F.col("d") != 0).alias("mismatches")).select(
        F.lit("issuances_match").alias("check_name"), "mismatches"
    )

    keys = ["month", "site", "product_id"]
    m4 = marts["early_spend"].select(*keys, "accounts", F.lit(0).alias("iss"), F.lit(1).alias("in4"))
    m2k = marts["monthly_issuances"].select(
        *keys, F.lit(0).alias("accounts"), F.col("issuances").alias("iss"), F.lit(0).alias("in4")
    )
    cohort = m4.unionByName(m2k).groupBy(*keys).agg(
        F.sum("accounts").alias("a"), F.sum("iss").alias("i"), F.max("in4").alias("in4")
    ).agg(
        F.count_if((F.col("in4") == 1) & (F.col("a") > F.col("i"))).alias("mismatches")
    ).select(F.lit("cohort_within_issuances").alias("check_name"), "mismatches")

    vp = by_product.select("month", "site", F.col("transactions").alias("d"))
    pv = marts["purchase_volume"].select("month", "site", (-F.col("transactions")).alias("d"))
    volume_total = vp.unionByName(pv).groupBy("month", "site").agg(
        F.sum("d").alias("d")
    ).agg(F.count_if(F.col("d") != 0).alias("mismatches")).select(
        F.lit("volume_by_product_total").alias("check_name"), "mismatches"
    )

    out = first_plus_repeat.unionByName(issuances_match).unionByName(cohort).unionByName(
        volume_total
    )
    return out.select(
        "check_name", F.col("mismatches").cast("bigint"), (F.col("mismatches") == 0).alias("ok")
    )


def late_arrival_report(tables: CardTables) -> DataFrame:
    """Rows per table, event month and site that arrived after their month had closed."""

    def one(df: DataFrame, name: str, ts: str) -> DataFrame:
        rows = df.where(F.col(ts).isNotNull()).select("site", ts, "loaded_at")
        delay = whole_days_between(F.col(ts), F.col("loaded_at"))
        return rows.groupBy(month_key(ts).alias("month"), "site").agg(
            F.count("*").alias("rows"),
            F.count_if(month_index("loaded_at") > month_index(ts)).alias("late_rows"),
            F.max(delay).cast("bigint").alias("max_delay_days"),
        ).select(F.lit(name).alias("table_name"), "month", "site", "rows", "late_rows",
                 "max_delay_days")

    out = one(tables.proposals, "card_proposals", "created_at").unionByName(
        one(tables.accounts, "card_accounts", "created_at")
    ).unionByName(one(tables.purchases, "card_purchases", "purchased_at"))
    return out.transform(sort_small, "table_name", "month", "site")


def data_quality_report(tables: CardTables) -> DataFrame:
    """Row, null and exact distinct-value counts for every column of the three fact tables.

    Each column is counted by itself: its values are grouped, and the groups counted. So a task
    holds the distinct values of one column at a time, and every scan reads one column.
    """

    def one(df: DataFrame, table: str, column: str) -> DataFrame:
        n, total = F.col("n"), lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
        values = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
        return values.agg(
            total(n).alias("rows"), total(F.when(F.col("value").isNull(), n)).alias("nulls"),
            F.count("value").alias("distinct_values"),
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                 "rows", "nulls", "distinct_values")

    facts = {"card_proposals": tables.proposals, "card_accounts": tables.accounts,
             "card_purchases": tables.purchases}
    return reduce(DataFrame.unionAll, [one(df, t, c) for t, df in facts.items() for c in df.columns])


def merchant_directory(purchases: DataFrame) -> DataFrame:
    """One clean entry per merchant id from its raw network descriptors.

    display_name is the cleaned descriptor (outer white space trimmed, inner runs made one
    space) carried by the most operations, ties to the smallest text; mcc is the most
    frequent non-null code, ties to the smallest. Counting runs per (merchant, value) with a
    map-side combine, so the very popular merchant adds no skew.
    """
    cur = current_purchases(purchases, ["merchant_id", "merchant_name", "mcc"]).where(
        F.col("merchant_id").isNotNull()
    )
    cleaned = F.trim(F.regexp_replace(F.col("merchant_name"), r"\s+", " "))
    entry = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("value"))
    counts = cur.groupBy("merchant_id", "merchant_name", "mcc").agg(F.count("*").alias("_n")).select(
        "merchant_id", "_n", F.inline(F.array(
            entry("name", cleaned), entry("code", F.col("mcc")), entry("raw", F.col("merchant_name"))))
    ).groupBy("merchant_id", "kind", "value").agg(F.sum("_n").alias("_n"))
    held = lambda kind: (F.col("kind") == kind) & F.col("value").isNotNull()
    most = lambda kind: F.min(F.when(held(kind), F.struct(-F.col("_n"), "value")))["value"]
    return counts.groupBy("merchant_id").agg(
        most("name").alias("display_name"), F.count_if(held("raw")).alias("variants"),
        F.sum(F.when(F.col("kind") == "raw", F.col("_n"))).alias("operations"),
        most("code").alias("mcc"))


def account_status_mix(accounts: DataFrame, period: Period) -> DataFrame:
    """Accounts issued in the period per issue month, site, product and current status.

    Each account counts once, as its de-duplicated row; share_pct is its status's share of
    the month's and site's accounts.
    """
    rows = dedup_accounts(accounts).where(in_period("created_at", period))
    per = rows.groupBy(
        month_key("created_at").alias("month"), "site", "product_id", "status"
    ).agg(F.count("*").alias("accounts"))
    total = F.sum("accounts").over(Window.partitionBy("month", "site"))
    return per.withColumn("share_pct", safe_percent(F.col("accounts"), total)).transform(sort_small, 
        "month", "site", "product_id", "status"
    )
