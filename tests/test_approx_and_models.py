"""Approximate reports within their bounds, samples, and held-out quality of the models."""

import pytest
from pyspark.sql import functions as F

from cardflow import jobs
from cardflow.model import Period
from cardflow.plans import analytics, approx
from cardflow.sources.tables import CardTables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    return CardTables.load(spark, data_dir("sf0.01"))


def test_active_accounts_within_bound(spark, tables):
    period = Period.trailing()
    exact = {(r["month"], r["site"]): r["active_accounts"]
             for r in analytics.monthly_active_accounts(tables.purchases, period).collect()}
    est = {(r["month"], r["site"]): r["approx_active_accounts"]
           for r in approx.active_accounts_approx(tables.purchases, period).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.08 * n
        if n <= 100:
            assert est[k] == n


def test_spend_quantiles_rank_error(spark, tables):
    period = Period.trailing()
    est = approx.spend_quantiles_approx(tables.purchases, period).collect()
    amounts = {}
    for r in analytics._approved_period(tables.purchases, period, ["site", "amount_usd"]).where(
            F.col("amount_usd").isNotNull()).collect():
        amounts.setdefault((r["month"], r["site"]), []).append(float(r["amount_usd"]))
    for r in est:
        values = amounts[(r["month"], r["site"])]
        n = len(values)
        assert r["n"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for q, p in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert p in values
            assert sum(v <= p for v in values) >= (q - 0.01) * n
            assert sum(v >= p for v in values) >= (1 - q - 0.01) * n


def test_heavy_hitters_cover_every_large_share(spark, tables):
    period = Period.trailing()
    rows = analytics._approved_period(tables.purchases, period, ["account_id", "site"]).where(
        F.col("account_id").isNotNull() & F.col("site").isNotNull())
    per = rows.groupBy("month", "site", "account_id").count()
    tot = rows.groupBy("month", "site").count().withColumnRenamed("count", "total")
    share = {(r["month"], r["site"], r["account_id"]): r["count"] / r["total"]
             for r in per.join(tot, ["month", "site"]).collect()}
    got = {(r["month"], r["site"], r["account_id"]): r["approx_share"]
           for r in approx.heavy_hitter_accounts_approx(tables.purchases, period).collect()}
    for k, s in share.items():
        if s >= 0.01:
            assert abs(got[k] - s) <= 0.001
        if s < 0.009:
            assert k not in got


def test_sample_is_deterministic_and_sized(spark):
    a = jobs.purchase_sample_stratified(spark, data_dir("sf0.1"), fraction=0.05, seed=3)
    b = jobs.purchase_sample_stratified(spark, data_dir("sf0.1"), fraction=0.05, seed=3)
    ids = [r["purchase_id"] for r in a.collect()]
    assert len(ids) == len(set(ids)) and sorted(ids) == sorted(r["purchase_id"] for r in b.collect())
    period = Period.trailing()
    pop = analytics._approved_period(
        CardTables.load(spark, data_dir("sf0.1")).purchases, period, ["site"]
    ).groupBy("month", "site").count().collect()
    got = {(r["month"], r["site"]): r["count"] for r in a.groupBy("month", "site").count().collect()}
    for r in pop:
        n, f = r["count"], 0.05
        assert abs(got.get((r["month"], r["site"]), 0) - n * f) <= 3 * (n * f * (1 - f)) ** 0.5 + 1


def _auc(rows):
    pos = sorted(s for s, y in rows if y)
    neg = sorted(s for s, y in rows if not y)
    if not pos or not neg:
        return None
    import bisect

    wins = sum(bisect.bisect_left(neg, s) + 0.5 * (bisect.bisect_right(neg, s) - bisect.bisect_left(neg, s))
               for s in pos)
    return wins / (len(pos) * len(neg))
