"""What each account can be expected to spend."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.dates import before, date_lit
from cardflow.operators.versions import account_issue_dates, approved_purchases


def recent_activity(
    accounts: DataFrame, purchases: DataFrame, start: date, last: date, half_life: int = 60
) -> DataFrame:
    """Per account issued before ``start`` how active it was then, and at ``last``, one term earlier.

    Every purchase counts half as much after each ``half_life`` days, and the issuance itself counts
    as one purchase, so that new accounts without any are told from old ones. ``spent_usd`` is what
    the account spent from ``last`` until ``start``. Nothing after ``start`` is used.
    """

    def weight(at: date, day: Column) -> Column:
        age = F.datediff(date_lit(at), day)
        return F.when(age > 0, F.pow(F.lit(0.5), age / F.lit(half_life))).otherwise(F.lit(0.0))

    day = F.to_date("purchased_at")
    ops = approved_purchases(purchases, ["account_id", "amount_usd", "purchased_at"]).where(
        before("purchased_at", start) & F.col("account_id").isNotNull())
    active = ops.groupBy("account_id").agg(
        F.sum(weight(start, day)).alias("now"), F.sum(weight(last, day)).alias("earlier"),
        F.sum(F.when(day >= date_lit(last), F.col("amount_usd"))).cast("double").alias("spent_usd"))
    issued = account_issue_dates(accounts).where(before("issued_at", start))
    zero = lambda c: F.coalesce(c, F.lit(0.0))
    return issued.join(active, "account_id", "left").select(
        "account_id", (F.col("issued_on") < date_lit(last)).alias("known_earlier"),
        (zero("now") + weight(start, F.col("issued_on"))).alias("now"),
        (zero("earlier") + weight(last, F.col("issued_on"))).alias("earlier"),
        zero("spent_usd").alias("spent_usd"))


def account_spend_forecast(activity: DataFrame) -> DataFrame:
    """The spend to expect from each account over the next term.

    A unit of activity is worth what it was worth in the term before: the money that all accounts
    then spent, divided by the activity they started with. ``activity`` comes from
    ``recent_activity`` and is read twice, so it should be a stored table.
    """
    spent, units = activity.where("known_earlier").agg(F.sum("spent_usd"), F.sum("earlier")).first()
    worth = max(spent or 0.0, 0.0) / units if units else 0.0
    return activity.select("account_id", (F.col("now") * F.lit(worth)).alias("expected_usd"))
