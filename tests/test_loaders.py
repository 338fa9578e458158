"""Loading raw files: declared schemas are enforced and every row lands exactly once."""

import os

import pytest

from cardflow import jobs
from cardflow.sources import loaders
from cardflow.sources.tables import SchemaMismatch
from tests.conftest import data_dir


def test_loader_splits_every_row_once(spark, scratch):
    raw = os.path.join(data_dir("odd"), "card_purchases.parquet")
    quarantined = loaders.load_purchases(spark, raw, scratch)
    clean = spark.read.parquet(os.path.join(scratch, "card_purchases"))
    total = spark.read.parquet(raw).count()
    assert clean.count() + quarantined.count() == total
    reasons = {r["reason"] for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"no_purchased_at", "unknown_op_type", "unknown_status"}
    assert clean.where("status = 'APPROVED' OR purchased_at IS NULL").count() == 0


def test_accounts_keep_repeated_rows(spark, scratch):
    raw = os.path.join(data_dir("odd"), "card_accounts.parquet")
    quarantined = loaders.load_accounts(spark, raw, scratch)
    clean = spark.read.parquet(os.path.join(scratch, "card_accounts"))
    assert clean.count() + quarantined.count() == spark.read.parquet(raw).count()


def test_other_types_are_refused(spark, scratch):
    bad = os.path.join(scratch, "bad")
    spark.read.parquet(os.path.join(data_dir("sf0.001"), "card_proposals.parquet")).selectExpr(
        "cast(proposal_id as string) as proposal_id", "customer_id", "site", "product_id",
        "channel", "created_at", "loaded_at",
    ).write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        loaders.load_proposals(spark, bad, os.path.join(scratch, "out"))


def test_state_tables_are_written(spark, scratch):
    for job, table, key in (
        (jobs.purchases_current_state, "card_purchases", "purchase_id"),
        (jobs.accounts_dedup, "card_accounts", "account_id"),
    ):
        out = os.path.join(scratch, table)
        job(spark, data_dir("odd"), out=out)
        raw = spark.read.parquet(os.path.join(data_dir("odd"), f"{table}.parquet"))
        stored = spark.read.parquet(out)
        assert stored.count() == raw.select(key).distinct().count() < raw.count()
        assert stored.columns == raw.columns
