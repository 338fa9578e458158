"""Job entry points: each takes a session and the folder holding the card tables.

These are the functions a scheduler or notebook calls. Optional keyword parameters keep
the reports' defaults: ``as_of`` is today, the history floor is 2020-01-01 and the
early-spend window is 30 days.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cardflow.model import (
    DEFAULT_FLOOR, DEFAULT_SITES, EARLY_SPEND_DAYS, MART_NAMES, Period, Slice,
)
from cardflow.operators.versions import approved_purchases, current_purchases, dedup_accounts
from cardflow.plans import (
    analytics, approx, compromise, forecasts, histories, incremental, marts, models, offers,
    profiles, publish, refresh, refunds, views,
)
from cardflow.session import work_dir
from cardflow.sources import loaders
from cardflow.sources.sinks import stored_table
from cardflow.sources.tables import CardTables, table_path


def _load(spark: SparkSession, tables_dir: str, as_of: date | None) -> tuple[CardTables, Period]:
    return CardTables.load(spark, tables_dir), Period.trailing(as_of)


def proposal_activity(
    spark: SparkSession, tables_dir: str, as_of: date | None = None, floor: date = DEFAULT_FLOOR
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return marts.proposal_activity(tables, period, floor)


def monthly_issuances(
    spark: SparkSession, tables_dir: str, as_of: date | None = None
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return marts.monthly_issuances(tables, period)


def purchase_volume(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return marts.purchase_volume(tables, period)


def early_spend(
    spark: SparkSession, tables_dir: str, as_of: date | None = None, days: int = EARLY_SPEND_DAYS
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return marts.early_spend(tables, period, days)


def adoption_rate(
    spark: SparkSession, tables_dir: str, as_of: date | None = None, floor: date = DEFAULT_FLOOR
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return marts.adoption_rate(tables, period, floor)


# Views over the marts of one snapshot


def _marts(
    tables: CardTables, period: Period, names: tuple[str, ...], floor: date = DEFAULT_FLOOR
) -> dict[str, DataFrame]:
    """The marts ``names`` as lazy plans, for reports that read each mart once."""
    build = {
        "proposal_activity": lambda: marts.proposal_activity(tables, period, floor),
        "monthly_issuances": lambda: marts.monthly_issuances(tables, period),
        "purchase_volume": lambda: marts.purchase_volume(tables, period),
        "early_spend": lambda: marts.early_spend(tables, period),
        "adoption_rate": lambda: marts.adoption_rate(tables, period, floor),
    }
    return {n: build[n]() for n in names}


def _snapshot(
    spark: SparkSession, tables: CardTables, period: Period, floor: date = DEFAULT_FLOOR
) -> dict[str, DataFrame]:
    """The five marts written once under the shared work folder and read back, for reports
    that read a mart more than once."""
    out = work_dir(spark, "snapshots", unique=True)
    return refresh.materialize_marts(spark, tables, period, out, floor)


def _slice(period: Period, **kw) -> Slice:
    return Slice.default(period, **{k: v for k, v in kw.items() if v is not _UNSET})


_UNSET = object()


def slice_mart(
    spark: SparkSession, tables_dir: str, as_of: date | None = None, sites=_UNSET,
    first_month=_UNSET, last_month=_UNSET, product_name=_UNSET,
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    s = _slice(period, sites=sites, first_month=first_month, last_month=last_month,
               product_name=product_name)
    return views.slice_mart(marts.proposal_activity(tables, period), s)


def kpi_summary(
    spark: SparkSession, tables_dir: str, as_of: date | None = None, sites=_UNSET,
    first_month=_UNSET, last_month=_UNSET, product_name=_UNSET, card_type=_UNSET,
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    s = _slice(period, sites=sites, first_month=first_month, last_month=last_month,
               product_name=product_name, card_type=card_type)
    return views.kpi_summary(
        _marts(tables, period, ("proposal_activity", "monthly_issuances", "purchase_volume",
                                "adoption_rate")), s
    )


def proposal_series(
    spark: SparkSession, tables_dir: str, as_of: date | None = None, sites=_UNSET,
    first_month=_UNSET, last_month=_UNSET, product_name=_UNSET,
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    s = _slice(period, sites=sites, first_month=first_month, last_month=last_month,
               product_name=product_name)
    return views.proposal_series(marts.proposal_activity(tables, period), s)


def issuance_series(
    spark: SparkSession, tables_dir: str, as_of: date | None = None, sites=_UNSET,
    first_month=_UNSET, last_month=_UNSET, product_name=_UNSET,
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    s = _slice(period, sites=sites, first_month=first_month, last_month=last_month,
               product_name=product_name)
    return views.issuance_series(marts.monthly_issuances(tables, period), s)


def volume_series(
    spark: SparkSession, tables_dir: str, as_of: date | None = None, sites=_UNSET,
    first_month=_UNSET, last_month=_UNSET, card_type=_UNSET,
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    s = _slice(period, sites=sites, first_month=first_month, last_month=last_month,
               card_type=card_type)
    return views.volume_series(marts.purchase_volume(tables, period), s)


def early_spend_series(
    spark: SparkSession, tables_dir: str, as_of: date | None = None, sites=_UNSET,
    first_month=_UNSET, last_month=_UNSET, product_name=_UNSET,
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    s = _slice(period, sites=sites, first_month=first_month, last_month=last_month,
               product_name=product_name)
    return views.early_spend_series(marts.early_spend(tables, period), s)


def adoption_series(
    spark: SparkSession, tables_dir: str, as_of: date | None = None, sites=_UNSET,
    first_month=_UNSET, last_month=_UNSET,
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    s = _slice(period, sites=sites, first_month=first_month, last_month=last_month)
    return views.adoption_series(marts.adoption_rate(tables, period), s)


def dashboard_views(
    spark: SparkSession, tables_dir: str, as_of: date | None = None, sites=_UNSET,
    first_month=_UNSET, last_month=_UNSET, product_name=_UNSET, card_type=_UNSET,
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    s = _slice(period, sites=sites, first_month=first_month, last_month=last_month,
               product_name=product_name, card_type=card_type)
    return views.dashboard_views(_snapshot(spark, tables, period), s)


def dashboard_filters(
    spark: SparkSession, tables_dir: str, as_of: date | None = None,
    sites: tuple[str, ...] = DEFAULT_SITES,
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return views.dashboard_filters(_marts(tables, period, MART_NAMES), sites)


def product_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = CardTables.load(spark, tables_dir)
    return views.product_labels(tables.proposals, tables.accounts, tables.products)


# Analytics


def customer_first_seen(
    spark: SparkSession, tables_dir: str, floor: date = DEFAULT_FLOOR
) -> DataFrame:
    return analytics.customer_first_seen(CardTables.load(spark, tables_dir).proposals, floor)


def proposals_first_flag(
    spark: SparkSession, tables_dir: str, as_of: date | None = None, floor: date = DEFAULT_FLOOR
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return analytics.proposals_first_flag(tables.proposals, period, floor)


def account_early_spend(
    spark: SparkSession, tables_dir: str, as_of: date | None = None, days: int = EARLY_SPEND_DAYS
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return analytics.account_early_spend(tables.accounts, tables.purchases, period, days)


def days_to_first_purchase(
    spark: SparkSession, tables_dir: str, as_of: date | None = None, days: int = EARLY_SPEND_DAYS
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    early = analytics.account_early_spend(tables.accounts, tables.purchases, period, days)
    return analytics.days_to_first_purchase(early)


def customer_funnel_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.customer_funnel_stage(CardTables.load(spark, tables_dir))


def proposal_to_account_conversion(
    spark: SparkSession, tables_dir: str, as_of: date | None = None, floor: date = DEFAULT_FLOOR,
    days: int = EARLY_SPEND_DAYS,
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return analytics.proposal_to_account_conversion(
        tables.proposals, tables.accounts, period, floor, days
    )


def proposal_to_account_lag(
    spark: SparkSession, tables_dir: str, as_of: date | None = None, floor: date = DEFAULT_FLOOR
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return analytics.proposal_to_account_lag(tables.proposals, tables.accounts, period, floor)


def volume_by_product(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return analytics.volume_by_product(tables, period)


def _purchases_report(fn):
    def run(spark: SparkSession, tables_dir: str, as_of: date | None = None, **kw) -> DataFrame:
        tables, period = _load(spark, tables_dir, as_of)
        return fn(tables.purchases, period, **kw)

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


approval_rate = _purchases_report(analytics.approval_rate)
refund_ratio = _purchases_report(analytics.refund_ratio)
monthly_active_accounts = _purchases_report(analytics.monthly_active_accounts)
ticket_percentiles = _purchases_report(analytics.ticket_percentiles)
top_accounts_by_volume = _purchases_report(analytics.top_accounts_by_volume)
top_merchants_by_volume = _purchases_report(analytics.top_merchants_by_volume)
merchant_category_mix = _purchases_report(analytics.merchant_category_mix)
installment_mix = _purchases_report(analytics.installment_mix)
volume_year_over_year = _purchases_report(analytics.volume_year_over_year)
rolling_volume_3m = _purchases_report(analytics.rolling_volume_3m)
daily_volume_anomalies = _purchases_report(analytics.daily_volume_anomalies)
active_accounts_approx = _purchases_report(approx.active_accounts_approx)
spend_quantiles_approx = _purchases_report(approx.spend_quantiles_approx)
heavy_hitter_accounts_approx = _purchases_report(approx.heavy_hitter_accounts_approx)
purchase_sample_stratified = _purchases_report(approx.purchase_sample_stratified)


def _accounts_report(fn):
    def run(spark: SparkSession, tables_dir: str, as_of: date | None = None, **kw) -> DataFrame:
        tables, period = _load(spark, tables_dir, as_of)
        return fn(tables.accounts, period, **kw)

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


issuance_growth_mom = _accounts_report(analytics.issuance_growth_mom)
cumulative_issuances = _accounts_report(analytics.cumulative_issuances)
issuance_grid_densify = _accounts_report(analytics.issuance_grid_densify)
issuance_forecast = _accounts_report(models.issuance_forecast)


def distinct_customers_approx(
    spark: SparkSession, tables_dir: str, as_of: date | None = None
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return approx.distinct_customers_approx(tables.proposals, period)


def cohort_retention(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return analytics.cohort_retention(tables.accounts, tables.purchases, period)


def customer_multi_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.customer_multi_site(CardTables.load(spark, tables_dir).proposals)


def duplicate_charge_detection(
    spark: SparkSession, tables_dir: str, window_seconds: int = 300
) -> DataFrame:
    purchases = CardTables.load(spark, tables_dir).purchases
    return analytics.duplicate_charge_detection(purchases, window_seconds)


def purchases_before_issuance(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = CardTables.load(spark, tables_dir)
    return analytics.purchases_before_issuance(tables.purchases, tables.accounts)


def orphan_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = CardTables.load(spark, tables_dir)
    return analytics.orphan_purchases(tables.purchases, tables.accounts)


def purchases_current_state(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Write the latest version of every operation as a table and return that table."""
    purchases = CardTables.load(spark, tables_dir).purchases
    return stored_table(current_purchases(purchases), out, "purchases_current_state")


def accounts_dedup(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write one row per card account as a table and return that table."""
    accounts = CardTables.load(spark, tables_dir).accounts
    return stored_table(dedup_accounts(accounts), out, "accounts_dedup")


# Histories of accounts and customers


def purchases_while_blocked(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = CardTables.load(spark, tables_dir)
    return histories.purchases_while_blocked(tables.purchases, tables.changes)


def blocked_account_spend(
    spark: SparkSession, tables_dir: str, as_of: date | None = None, days: int = EARLY_SPEND_DAYS
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return histories.blocked_account_spend(tables, period, days)


def account_churn(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return histories.account_churn(tables.accounts, tables.changes, period)


def channel_attribution(
    spark: SparkSession, tables_dir: str, as_of: date | None = None, floor: date = DEFAULT_FLOOR,
    days: int = EARLY_SPEND_DAYS,
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return histories.channel_attribution(tables, period, floor, days)


def cross_site_card_use(spark: SparkSession, tables_dir: str, hours: int = 3) -> DataFrame:
    return histories.cross_site_card_use(CardTables.load(spark, tables_dir).purchases, hours)


def installment_receivables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histories.installment_receivables(CardTables.load(spark, tables_dir).purchases)


def customer_cross_site_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histories.customer_cross_site_conversion(CardTables.load(spark, tables_dir))


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.customer_profile(CardTables.load(spark, tables_dir))


def account_month_panel(
    spark: SparkSession, tables_dir: str, as_of: date | None = None, out: str | None = None
) -> DataFrame:
    """Write the panel as a table and return that table."""
    tables, period = _load(spark, tables_dir, as_of)
    return stored_table(profiles.account_month_panel(tables, period), out, "account_month_panel")


def risk_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = CardTables.load(spark, tables_dir)
    needed = ["account_id", "merchant_id", "amount_usd", "purchased_at", "site", "card_type"]
    approved = approved_purchases(tables.purchases, needed)
    return profiles.risk_review(stored_table(approved, None, "approved_purchases"), tables)


def compromised_merchants(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    tables = CardTables.load(spark, tables_dir)
    pairs = compromise.merchant_victims(tables.purchases, tables.changes, days)
    return compromise.compromised_merchants(stored_table(pairs, None, "merchant_victims"))


def refund_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    ops = refunds.returnable(CardTables.load(spark, tables_dir).purchases)
    return refunds.refund_matching(stored_table(ops, None, "returnable"))


def merchant_offers(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Offers from what was bought before the last three whole months, which can test them."""
    tables, period = _load(spark, tables_dir, as_of)
    used = offers.merchants_used(tables.purchases, period.last_months(3).start)
    return offers.merchant_offers(stored_table(used, None, "merchants_used"))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.data_quality_report(CardTables.load(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.late_arrival_report(CardTables.load(spark, tables_dir))


def funnel_summary(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return analytics.funnel_summary(
        _marts(tables, period, ("proposal_activity", "purchase_volume", "adoption_rate"))
    )


def mart_reconciliation(
    spark: SparkSession, tables_dir: str, as_of: date | None = None
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return analytics.mart_reconciliation(
        _snapshot(spark, tables, period), analytics.volume_by_product(tables, period)
    )


# Models


def activation_propensity(
    spark: SparkSession, tables_dir: str, as_of: date | None = None
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return models.activation_propensity(tables, period)


def decline_risk(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return models.decline_risk(tables, period)


def early_spend_regression(
    spark: SparkSession, tables_dir: str, as_of: date | None = None
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return models.early_spend_regression(tables, period)


def account_spend_forecast(
    spark: SparkSession, tables_dir: str, as_of: date | None = None
) -> DataFrame:
    """Expected spend in the last three whole months, from what was known before them."""
    tables, period = _load(spark, tables_dir, as_of)
    start, last = period.last_months(3).start, period.last_months(6).start
    activity = forecasts.recent_activity(tables.accounts, tables.purchases, start, last)
    return forecasts.account_spend_forecast(stored_table(activity, None, "recent_activity"))


def spend_segments(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return models.spend_segments(tables, period)


def account_activity_steady_state(
    spark: SparkSession, tables_dir: str, as_of: date | None = None
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return models.account_activity_steady_state(tables, period)


# Load-time views


def _month_start_of(as_of: date | None) -> datetime:
    d = (as_of or date.today()).replace(day=1)
    return datetime(d.year, d.month, d.day)


def point_in_time_volume(
    spark: SparkSession, tables_dir: str, as_of: date | None = None,
    cutoff: datetime | None = None,
) -> DataFrame:
    """purchase_volume with only rows loaded before ``cutoff`` (default: as the period closed,
    midnight of as_of's month start)."""
    tables, period = _load(spark, tables_dir, as_of)
    return incremental.point_in_time_volume(tables, period, cutoff or _month_start_of(as_of))


def mart_restatement_diff(
    spark: SparkSession, tables_dir: str, as_of: date | None = None,
    t1: datetime | None = None, t2: datetime | None = None,
) -> DataFrame:
    """Changes of purchase_volume between load time ``t1`` (default: as the period closed) and
    ``t2`` (default: every row loaded so far)."""
    tables, period = _load(spark, tables_dir, as_of)
    return incremental.mart_restatement_diff(tables, period, t1 or _month_start_of(as_of), t2)


# Refresh and export


def dashboard_refresh(
    spark: SparkSession, tables_dir: str, as_of: date | None = None, out: str | None = None
) -> DataFrame:
    """Write the five marts and snapshot metadata under ``out`` (default: a folder under the
    session's checkpoint directory) and return one status row per mart."""
    as_of = as_of or date.today()
    out = out or work_dir(spark, "dashboard", as_of.isoformat())
    return refresh.dashboard_refresh(spark, CardTables.load(spark, tables_dir), out, as_of)


def dashboard_refresh_resume(
    spark: SparkSession, tables_dir: str, as_of: date | None = None, out: str | None = None
) -> DataFrame:
    as_of = as_of or date.today()
    out = out or work_dir(spark, "dashboard", as_of.isoformat())
    return refresh.dashboard_refresh_resume(spark, CardTables.load(spark, tables_dir), out, as_of)


def raw_to_dashboard(
    spark: SparkSession, tables_dir: str, as_of: date | None = None, out: str | None = None
) -> DataFrame:
    """The nightly run from raw tables to published marts; returns what is published after it."""
    as_of = as_of or date.today()
    out = out or work_dir(spark, "nightly", as_of.isoformat())
    return publish.nightly_run(spark, tables_dir, out, as_of)


def snapshot_export(
    spark: SparkSession, tables_dir: str, as_of: date | None = None, out: str | None = None
) -> DataFrame:
    as_of = as_of or date.today()
    out = out or work_dir(spark, "snapshot", as_of.isoformat())
    return refresh.snapshot_export(spark, CardTables.load(spark, tables_dir), out, as_of)


def period_bound_sql(
    spark: SparkSession, tables_dir: str, as_of: date | None = None,
    sql: str = refresh.DEFAULT_PERIOD_SQL,
) -> DataFrame:
    tables, period = _load(spark, tables_dir, as_of)
    return refresh.period_bound_sql(spark, tables, period, sql)


def merchant_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.merchant_directory(CardTables.load(spark, tables_dir).purchases)


# Loading raw files


def load_proposals(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Load card_proposals into a clean table under ``out``; returns the quarantined rows."""
    out = out or work_dir(spark, "loaded", unique=True)
    return loaders.load_proposals(spark, table_path(tables_dir, "card_proposals"), out)


def load_accounts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "loaded", unique=True)
    return loaders.load_accounts(spark, table_path(tables_dir, "card_accounts"), out)


def load_purchases(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "loaded", unique=True)
    return loaders.load_purchases(spark, table_path(tables_dir, "card_purchases"), out)


account_status_mix = _accounts_report(analytics.account_status_mix)
