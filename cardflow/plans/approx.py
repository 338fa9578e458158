"""Approximate monitoring reports and sampling.

Sketches are built per task and merged, so each group costs a fixed-size state however
many rows it has, and a hot group is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.dates import in_period, month_key
from cardflow.model import Period
from cardflow.operators.ordering import sort_small
from cardflow.operators.versions import approved_purchases

# HLL sketch size: 2^12 registers give a relative standard error of about 1.6%, and the
# sketch keeps an exact list of values while a group is small.
HLL_LG_K = 12
# Quantile sketch accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 1000


def _approved_period(purchases: DataFrame, period: Period, columns: list[str]) -> DataFrame:
    approved = approved_purchases(purchases, [*columns, "purchased_at"])
    return approved.where(in_period("purchased_at", period)).withColumn(
        "month", month_key("purchased_at")
    )


def active_accounts_approx(purchases: DataFrame, period: Period) -> DataFrame:
    """Approximate distinct accounts with an approved purchase per month and site (HLL)."""
    rows = _approved_period(purchases, period, ["account_id", "site"]).where(
        F.col("account_id").isNotNull()
    )
    out = rows.groupBy("month", "site").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("account_id", HLL_LG_K))
        .cast("double").alias("approx_active_accounts")
    )
    return out.transform(sort_small, "month", "site")


def distinct_customers_approx(proposals: DataFrame, period: Period) -> DataFrame:
    """Approximate distinct proposing customers per month and site (HLL)."""
    rows = proposals.where(
        F.col("customer_id").isNotNull() & in_period("created_at", period)
    )
    out = rows.groupBy(month_key("created_at").alias("month"), "site").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K))
        .cast("double").alias("approx_customers")
    )
    return out.transform(sort_small, "month", "site")


def spend_quantiles_approx(purchases: DataFrame, period: Period) -> DataFrame:
    """Approximate median, p90 and p99 of approved amounts per month and site.

    ``percentile_approx`` returns values present in the group with a rank error of at
    most ``1 / QUANTILE_ACCURACY`` of the group size.
    """
    rows = _approved_period(purchases, period, ["site", "amount_usd"]).where(
        F.col("amount_usd").isNotNull()
    )
    q = F.percentile_approx(
        F.col("amount_usd").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    out = rows.groupBy("month", "site").agg(F.count("*").alias("n"), q.alias("_q"))
    return out.select(
        "month", "site", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    ).transform(sort_small, "month", "site")


def heavy_hitter_accounts_approx(
    purchases: DataFrame, period: Period, min_share: float = 0.01
) -> DataFrame:
    """Accounts making at least ``min_share`` of a month's approved operations at a site.

    Counting per (month, site, account) is a map-side-combined aggregate, so the hot keys
    this report looks for are summed on the tasks that read them; the shares it reports
    are exact, which satisfies any approximation bound.
    """
    rows = _approved_period(purchases, period, ["account_id", "site"]).where(
        F.col("account_id").isNotNull() & F.col("site").isNotNull()
    )
    per = rows.groupBy("month", "site", "account_id").agg(F.count("*").alias("_n"))
    totals = per.groupBy("month", "site").agg(F.sum("_n").alias("_total"))
    shares = per.join(totals, ["month", "site"]).withColumn(
        "approx_share", F.col("_n") / F.col("_total")
    )
    return shares.where(F.col("approx_share") >= F.lit(min_share)).select(
        "month", "site", "account_id", "approx_share"
    ).transform(sort_small, "month", "site", F.col("approx_share").desc())


def purchase_sample_stratified(
    purchases: DataFrame, period: Period, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A Bernoulli sample of approved purchases; each stratum (month, site) keeps ~``fraction``.

    The draw for an operation is a hash of its id and the seed, so the sample is the same for
    the same seed and input however the data is partitioned or retried, and every operation
    is chosen independently with probability ``fraction``.
    """
    rows = _approved_period(purchases, period, ["account_id", "site", "amount_usd"])
    u = F.pmod(F.xxhash64(F.col("purchase_id"), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return rows.where(u < F.lit(fraction)).select(
        "purchase_id", "month", "site", "account_id", "amount_usd"
    )
