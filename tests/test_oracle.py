"""Every report with a fixed result against its DuckDB statement over the stored tables."""

import duckdb
import pytest

from cardflow import jobs, sql
from cardflow.model import Period
from tests.conftest import data_dir

TABLES = ["card_products", "card_proposals", "card_accounts", "card_purchases"]
NAMES = sql.available()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(r):
    return tuple((v is None, str(v)) for v in r)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = data_dir(request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    yield path, con
    con.close()


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement(spark, folder, name):
    path, con = folder
    got = sorted([tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, path).collect()],
                 key=_key)
    want = sorted([tuple(_norm(v) for v in r)
                   for r in con.execute(sql.statement(name, Period.trailing())).fetchall()], key=_key)
    assert got == want


def test_columns_follow_statement(spark, folder):
    path, con = folder
    for name in ["monthly_issuances", "purchase_volume",
                 "top_accounts_by_volume", "data_quality_report"]:
        cols = [d[0] for d in con.execute(sql.statement(name, Period.trailing())).description]
        assert getattr(jobs, name)(spark, path).columns == cols
