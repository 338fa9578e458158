"""Data model of the card funnel: table schemas, the reporting period and dashboard slices."""

from __future__ import annotations

import calendar
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import types as T

# Default parameters of the funnel reports.
DEFAULT_FLOOR = date(2020, 1, 1)  # first-seen history starts here
DEFAULT_SITES = ("MLA", "MLB", "MLM")  # markets offered by the dashboard
EARLY_SPEND_DAYS = 30  # day 0 through day 30 after issuance
PERIOD_MONTHS = 12  # whole months in the reporting period

# Codes accepted by the loaders, exactly as stored.
ACCOUNT_STATUSES = ("active", "blocked", "cancelled")
PURCHASE_OP_TYPES = ("purchase", "refund", "reversal")
PURCHASE_STATUSES = ("approved", "rejected", "pending", "cancelled")

# Mart names, in refresh order.
MART_NAMES = (
    "proposal_activity",
    "monthly_issuances",
    "purchase_volume",
    "early_spend",
    "adoption_rate",
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("launched_on", T.DateType()),
    ]
)

PROPOSALS_SCHEMA = T.StructType(
    [
        T.StructField("proposal_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("card_type", T.StringType()),
        T.StructField("op_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount_usd", T.DecimalType(18, 2)),
        T.StructField("installments", T.IntegerType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("mcc", T.StringType()),
        T.StructField("purchased_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

ABROAD_SCHEMA = T.StructType([f for f in ACCOUNTS_SCHEMA if f.name != "status"])

TABLE_SCHEMAS = {
    "card_products": PRODUCTS_SCHEMA,
    "card_proposals": PROPOSALS_SCHEMA,
    "card_accounts": ACCOUNTS_SCHEMA,
    "card_purchases": PURCHASES_SCHEMA,
    "card_account_changes": CHANGES_SCHEMA,
    "card_accounts_abroad": ABROAD_SCHEMA,
}

# Output schemas of the five marts, used to write an empty table when a mart fails.
MART_SCHEMAS = {
    "proposal_activity": "month string, site string, product_id bigint, product_name string, "
    "proposals bigint, first_proposals bigint, repeat_proposals bigint",
    "monthly_issuances": "month string, site string, product_id bigint, product_name string, "
    "issuances bigint",
    "purchase_volume": "month string, site string, card_type string, volume_usd double, "
    "transactions bigint",
    "early_spend": "month string, site string, product_id bigint, product_name string, "
    "accounts bigint, avg_spend_usd double",
    "adoption_rate": "month string, site string, issuances bigint, new_customers bigint, "
    "adoption_pct double",
}


def _add_months(d: date, months: int) -> date:
    index = d.year * 12 + (d.month - 1) + months
    year, month = divmod(index, 12)
    day = min(d.day, calendar.monthrange(year, month + 1)[1])
    return date(year, month + 1, day)


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar dates made of whole months."""

    start: date
    end: date

    @classmethod
    def trailing(cls, as_of: date | None = None, months: int = PERIOD_MONTHS) -> Period:
        """The ``months`` whole calendar months before ``as_of``'s month.

        The current month is never included: for 2024-04-15 the period is
        2023-04-01 through 2024-03-31. ``as_of`` defaults to today.
        """
        as_of = as_of or date.today()
        this_month = as_of.replace(day=1)
        return cls(_add_months(this_month, -months), this_month - timedelta(days=1))

    @property
    def first_month(self) -> str:
        return self.start.strftime("%Y-%m")

    @property
    def last_month(self) -> str:
        return self.end.strftime("%Y-%m")

    def month_starts(self) -> list[date]:
        """First day of every month in the period, in order."""
        out, m = [], self.start.replace(day=1)
        while m <= self.end:
            out.append(m)
            m = _add_months(m, 1)
        return out

    def month_keys(self) -> list[str]:
        return [m.strftime("%Y-%m") for m in self.month_starts()]

    def last_months(self, n: int) -> Period:
        """The last ``n`` months of this period."""
        return Period(_add_months(self.end.replace(day=1), -(n - 1)), self.end)

    def shift_months(self, n: int) -> Period:
        first = _add_months(self.start, n)
        last = _add_months(self.end.replace(day=1), n)
        return Period(first, _add_months(last, 1) - timedelta(days=1))


@dataclass(frozen=True)
class Slice:
    """A dashboard filter: sites, an inclusive month range and optional product / card type.

    ``first_month`` / ``last_month`` are 'YYYY-MM' text or None for an open end.
    ``product_name`` and ``card_type`` are None for "all".
    """

    sites: tuple[str, ...] = DEFAULT_SITES
    first_month: str | None = None
    last_month: str | None = None
    product_name: str | None = None
    card_type: str | None = None

    @classmethod
    def default(cls, period: Period, **overrides) -> Slice:
        """The dashboard's initial slice: three sites, the whole period, everything else open."""
        base = cls(first_month=period.first_month, last_month=period.last_month)
        if "sites" in overrides and overrides["sites"] is not None:
            overrides["sites"] = tuple(overrides["sites"])
        return replace(base, **overrides)
