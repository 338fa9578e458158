from collections import defaultdict
from datetime import date, datetime

import pytest

from cardflow import jobs
from cardflow.sources.tables import CardTables
from tests.conftest import data_dir
from tests.plain import approved


@pytest.mark.parametrize(("as_of", "start", "end"), [
    (date(2027, 1, 9), datetime(2026, 10, 1), datetime(2027, 1, 1)),
    (date(2026, 4, 30), datetime(2026, 1, 1), datetime(2026, 4, 1))])
def test_forecast_ranks_and_sums_accounts_right(spark, as_of, start, end):
    tables = CardTables.load(spark, data_dir("sf0.1"))
    issued = {}
    for a in tables.accounts.collect():
        if a.created_at:
            issued[a.account_id] = min(a.created_at, issued.get(a.account_id, a.created_at))
    spent = defaultdict(float)
    for p in approved(tables.purchases.where("purchased_at >= '2025-12-01'").collect()):
        if p.purchased_at and start <= p.purchased_at < end:
            spent[p.account_id] += float(p.amount_usd or 0)
    rows = jobs.account_spend_forecast(spark, data_dir("sf0.1"), as_of).collect()
    assert {r.account_id for r in rows} == {a for a, t in issued.items() if t < start}
    assert len(rows) > 2000 and all(r.expected_usd >= 0 for r in rows)
    ranked = sorted(rows, key=lambda r: r.expected_usd)
    active = [i for i, r in enumerate(ranked, 1) if r.account_id in spent]
    n, m = len(active), len(rows) - len(active)
    assert (sum(active) - n * (n + 1) / 2) / (n * m) > 0.95  # area under the ROC curve
    total = sum(spent[r.account_id] for r in rows if r.account_id in spent)
    assert 0.5 < sum(r.expected_usd for r in rows) / total < 2


def test_forecast_of_odd_tables(spark):
    rows = jobs.account_spend_forecast(spark, data_dir("odd"), date(2027, 1, 9)).collect()
    assert len({r.account_id for r in rows}) == len(rows) > 0
    assert all(r.expected_usd is not None and r.expected_usd >= 0 for r in rows)
