"""Refresh, export and restart: what lands on disk."""

import json
import os

from pyspark.sql import functions as F

from cardflow.model import MART_NAMES
from cardflow.plans import refresh
from tests import golden


def test_export_round_trips_nulls_and_accents(spark, scratch):
    tables = golden.tables(spark)
    status = {r["mart"]: r["rows"] for r in refresh.snapshot_export(
        spark, tables, scratch, golden.AS_OF).collect()}
    assert status["purchase_volume"] == 5
    folder = os.path.join(scratch, "proposal_activity")
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.endswith(".json"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                lines.extend(fh.read().splitlines())
    records = [json.loads(x) for x in lines]
    assert len(records) == 8
    null_site = [r for r in records if r["site"] is None]
    assert null_site and all("site" in r for r in records)
    text = "\n".join(lines)
    assert "Básica México" in text and "\\u00e9" not in text
    back = spark.read.schema("month string, site string, product_id bigint, product_name string, "
                             "proposals bigint, first_proposals bigint, repeat_proposals bigint"
                             ).json(folder)
    assert back.count() == 8
    meta = spark.read.json(os.path.join(scratch, "snapshot_metadata")).collect()[0]
    assert (meta["first_month"], meta["last_month"]) == ("2023-04", "2024-03")


def test_failed_mart_is_isolated(spark, scratch):
    tables = golden.tables(spark)
    broken = tables.with_(products=tables.products.drop("product_name"))
    status = {r["mart"]: r for r in refresh.dashboard_refresh(
        spark, broken, scratch, golden.AS_OF).collect()}
    for name in ("proposal_activity", "monthly_issuances", "early_spend"):
        assert status[name]["ok"] is False and status[name]["rows"] == 0 and status[name]["error"]
        empty = spark.read.parquet(os.path.join(scratch, name))
        assert empty.count() == 0 and "product_name" in empty.columns
    for name in ("purchase_volume", "adoption_rate"):
        assert status[name]["ok"] is True and status[name]["error"] is None
        assert spark.read.parquet(os.path.join(scratch, name)).count() == status[name]["rows"]


def test_refresh_replaces_and_resume_keeps(spark, scratch):
    tables = golden.tables(spark)
    first = {r["mart"]: r["rows"] for r in refresh.dashboard_refresh(
        spark, tables, scratch, golden.AS_OF).collect()}
    again = {r["mart"]: r["rows"] for r in refresh.dashboard_refresh(
        spark, tables, scratch, golden.AS_OF).collect()}
    assert first == again
    assert spark.read.parquet(os.path.join(scratch, "early_spend")).count() == first["early_spend"]
    resumed = refresh.dashboard_refresh_resume(spark, tables, scratch, golden.AS_OF).collect()
    assert {r["action"] for r in resumed} == {"kept"} and all(r["ok"] for r in resumed)


def test_resume_rewrites_unfinished_marts(spark, scratch):
    tables = golden.tables(spark)
    refresh.dashboard_refresh(spark, tables, scratch, golden.AS_OF, marts=("proposal_activity",))
    refresh._mark(spark, scratch, "early_spend", "started", golden.AS_OF, 0)
    spark.range(3).write.mode("overwrite").parquet(os.path.join(scratch, "early_spend"))
    out = {r["mart"]: r for r in refresh.dashboard_refresh_resume(
        spark, tables, scratch, golden.AS_OF).collect()}
    assert out["proposal_activity"]["action"] == "kept"
    assert all(out[m]["action"] == "written" for m in MART_NAMES if m != "proposal_activity")
    assert spark.read.parquet(os.path.join(scratch, "early_spend")).count() == 5
    assert spark.read.parquet(os.path.join(scratch, "snapshot_metadata")).count() == 1
    later = refresh.dashboard_refresh_resume(spark, tables, scratch, golden.AS_OF).collect()
    assert {r["action"] for r in later} == {"kept"}


def test_period_bound_sql_binds_dates(spark):
    tables = golden.tables(spark)
    from cardflow.model import Period

    out = refresh.period_bound_sql(spark, tables, Period.trailing(golden.AS_OF))
    got = {(r["month"], r["site"]): r["issuances"] for r in out.collect()}
    assert got[("2024-02", "MLM")] == 2 and ("2023-03", "MLA") not in got
    custom = refresh.period_bound_sql(
        spark, tables, Period.trailing(golden.AS_OF),
        "SELECT count(*) AS n FROM card_proposals WHERE to_date(created_at) BETWEEN :start AND :end",
    )
    assert custom.collect()[0]["n"] == 9
    assert custom.where(F.col("n") > 0).count() == 1
