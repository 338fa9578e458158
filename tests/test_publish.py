"""Publishing all marts or none, importing snapshots, filters, and refreshes without a table."""

import json
import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cardflow import jobs
from cardflow.functions.numbers import number_or_zero
from cardflow.model import MART_NAMES
from cardflow.plans import analytics, publish, refresh, views
from cardflow.sources.snapshots import import_snapshot
from cardflow.sources.tables import CardTables
from tests import golden
from tests.conftest import data_dir
from tests.plain import approved


def store(tables, folder):
    for name in ("proposals", "accounts", "purchases", "products"):
        getattr(tables, name).write.parquet(os.path.join(folder, f"card_{name}.parquet"))
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_nightly_run_publishes_all_marts_or_none(spark, scratch, monkeypatch):
    raw, out = store(golden.tables(spark), f"{scratch}/raw"), f"{scratch}/out"
    first = rows(publish.nightly_run(spark, raw, out, golden.AS_OF))
    want = [("purchase_volume", m, s, c, k, v and float(v)) for m, s, c, usd, n in golden.EXPECTED_M3
            for k, v in (("volume_usd", usd), ("transactions", n))]
    want += [("adoption_rate", m, s, None, k, v if v is None else float(v))
             for m, s, i, n, pct in golden.EXPECTED_M5
             for k, v in (("issuances", i), ("new_customers", n), ("adoption_pct", pct))]
    assert [r for r in first if r[0] in ("purchase_volume", "adoption_rate")] == sorted(want, key=str)
    assert {r[3] for r in first if r[0] == "monthly_issuances"} == {"8", "1"}

    # Another day's tables: a failed check, then a stop between two marts, then a good run.
    tables = golden.tables(spark)
    less = store(tables.with_(accounts=tables.accounts.limit(2)), f"{scratch}/less")
    failing = lambda marts, by: analytics.mart_reconciliation(marts, by).withColumn("ok", F.lit(False))
    assert rows(publish.nightly_run(spark, less, out, golden.AS_OF, failing)) == first

    def stops(spark, tables, period, out, *args):
        refresh.materialize_marts(spark, tables, period, out, names=MART_NAMES[:2])
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(publish, "materialize_marts", stops)
        with pytest.raises(RuntimeError):
            publish.nightly_run(spark, less, out, golden.AS_OF)
    assert rows(publish.stacked(publish.published_marts(spark, out))) == first
    second = rows(publish.nightly_run(spark, less, out, golden.AS_OF))
    assert second != first and rows(publish.nightly_run(spark, less, out, golden.AS_OF)) == second


def test_unusable_rows_reach_no_mart(spark, scratch):
    """A final version with an unknown status is set aside, so the version before it counts."""
    tables = golden.tables(spark)
    newer = tables.purchases.where("purchase_id = 1001").withColumns({
        "status": F.lit("APPROVED"), "updated_at": F.col("updated_at") + F.expr("INTERVAL 1 DAY")})
    raw = store(tables.with_(purchases=tables.purchases.unionByName(newer)), f"{scratch}/raw")
    published = publish.nightly_run(spark, raw, f"{scratch}/out", golden.AS_OF)
    assert (("purchase_volume", "2024-01", "MLA", "virtual", "volume_usd", 15.0)
            in rows(published))


def test_refresh_without_a_table_writes_the_other_marts(spark, scratch):
    folder = data_dir("sf0.001")

    def open_(name):
        if name == "purchases":
            return spark.read.parquet(f"{scratch}/nowhere")
        return getattr(CardTables.load(spark, folder), name)

    status = {r.mart: r for r in refresh.dashboard_refresh(
        spark, CardTables(open_=open_), f"{scratch}/marts", date(2027, 1, 9)).collect()}
    assert {m for m, r in status.items() if not r.ok} == {"purchase_volume", "early_spend"}
    assert all(r.rows > 0 for r in status.values() if r.ok)
    resumed = refresh.dashboard_refresh_resume(
        spark, CardTables.load(spark, folder), f"{scratch}/marts", date(2027, 1, 9)).collect()
    assert {r.mart for r in resumed if r.action == "written"} == {"purchase_volume", "early_spend"}


@pytest.mark.parametrize(("text", "number"), [
    ("1234.5", 1234.5), (" 7\n", 7), ("-1.5e3", -1500), (".5", 0.5), ("NaN", 0), ("", 0), (None, 0),
    ("Infinity", 0), ("12abc", 0), ("1,5", 0), ("3d", 0), ("1e999", 0), ("5.", 5)])
def test_number_or_zero(spark, text, number):
    df = spark.createDataFrame([(text,)], "x string")
    assert df.select(number_or_zero("x")).first()[0] == number


def test_import_takes_numbers_and_text_alike(spark, scratch):
    # Made-up records: numbers as numbers, as text, missing, and unreadable.
    volume = [{"month": "2024-01", "site": "MLA", "card_type": "virtual", "volume_usd": v,
               "transactions": n} for v, n in ((1.5, 2), ("2.25", "3"), ("NaN", None), ("?", 1))]
    volume.append({"month": "2024-02", "site": None})
    for mart in MART_NAMES:
        os.makedirs(f"{scratch}/in/{mart}")
        with open(f"{scratch}/in/{mart}/part.json", "w", encoding="utf-8") as fh:
            fh.writelines(json.dumps(r) + "\n" for r in volume if mart == "purchase_volume")
    found = import_snapshot(spark, f"{scratch}/in", f"{scratch}/out")
    assert rows(found) == [
        ("purchase_volume", "2024-01", "transactions", 4, 6.0),
        ("purchase_volume", "2024-01", "volume_usd", 4, 3.75),
        ("purchase_volume", "2024-02", "transactions", 1, 0.0),
        ("purchase_volume", "2024-02", "volume_usd", 1, 0.0)]
    typed = spark.read.parquet(f"{scratch}/out/purchase_volume")
    assert dict(typed.dtypes)["volume_usd"] == "double" and typed.count() == 5


def test_filters_list_what_the_marts_hold(spark):
    tables, period = golden.tables(spark), jobs.Period.trailing(golden.AS_OF)
    marts = {m: f() for m, f in refresh.plan_marts(tables, period, share_purchases=False).frames.items()}
    found = views.dashboard_filters(marts, ("MLA", "MLB"))
    assert rows(found) == sorted([
        ("month", 1, "2024-01"), ("month", 2, "2024-02"), ("month", 3, "2024-03"),
        ("card_type", 1, "contactless"), ("card_type", 2, "virtual"),
        ("product", 1, "Básica México"), ("product", 2, "Básico Brasil"),
        ("product", 3, "Clásica Argentina"), ("product", 4, "Clássico Brasil")], key=str)


def test_offers_are_the_most_used_merchants_left(spark):
    cut = datetime(2026, 10, 1)
    for folder in ("sf0.001", "odd"):
        buys = [r for r in _approved(spark, folder) if None not in (
            r.account_id, r.merchant_id, r.purchased_at) and r.purchased_at < cut]
        used, customers = {}, {}
        for r in buys:
            used.setdefault(r.account_id, set()).add(r.merchant_id)
            customers.setdefault(r.merchant_id, set()).add(r.account_id)
        ranked = sorted(customers, key=lambda m: (-len(customers[m]), m))
        want = sorted((a, k, m) for a, own in used.items() for k, m in enumerate(
            [m for m in ranked if m not in own][:10], 1))
        assert sorted(map(tuple, jobs.merchant_offers(
            spark, data_dir(folder), date(2027, 1, 9)).collect())) == want


def _approved(spark, folder):
    return approved(CardTables.load(spark, data_dir(folder)).purchases.collect())


def test_offers_are_taken_up(spark):
    """Of accounts that try a new merchant in the held-out months, most find it among their ten."""
    folder, start, end = data_dir("sf0.1"), datetime(2026, 10, 1), datetime(2027, 1, 1)
    buys = [r for r in _approved(spark, "sf0.1")
            if None not in (r.account_id, r.merchant_id, r.purchased_at) and r.purchased_at < end]
    used, new, offered = {}, {}, {}
    for r in buys:
        (used if r.purchased_at < start else new).setdefault(r.account_id, set()).add(r.merchant_id)
    for r in jobs.merchant_offers(spark, folder, date(2027, 1, 9)).collect():
        offered.setdefault(r.account_id, set()).add(r.merchant_id)
    tried = {a: m - used[a] for a, m in new.items() if a in used and m - used[a]}
    share = sum(bool(m & offered[a]) for a, m in tried.items()) / len(tried)
    assert len(tried) > 1000 and share > 0.6
