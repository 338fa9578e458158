from collections import Counter

from cardflow.plans.erasure import erase_customers
from cardflow.sources.tables import CardTables
from tests.conftest import data_dir


def test_erases_every_trace_and_nothing_else(spark, scratch):
    folder = data_dir("odd")
    tables = CardTables.load(spark, folder)
    asked = {r.customer_id for r in tables.accounts.collect() if r.customer_id and r.customer_id % 9 == 0}
    asked |= {r.customer_id for r in tables.abroad.limit(3).collect() if r.customer_id}
    requests = spark.createDataFrame([(c,) for c in [*asked, None, *asked]], "customer_id long")
    report = {r.table_name: r for r in erase_customers(tables, requests, f"{scratch}/once").collect()}
    gone = {r.account_id for t in (tables.accounts, tables.abroad) for r in t.collect()
            if r.customer_id in asked}
    for name, stored in CardTables.STORED.items():
        if name == "products":
            continue
        key, ids = ("account_id", gone) if name in ("changes", "purchases") else ("customer_id", asked)
        before = getattr(tables, name).collect()
        left = spark.read.parquet(f"{scratch}/once/{stored}.parquet").collect()
        assert Counter(left) == Counter(r for r in before if r[key] is None or r[key] not in ids)
        assert tuple(report[stored])[1:] == (len(before), len(before) - len(left), len(left))
        assert len(left) < len(before)
    again = erase_customers(CardTables.load(spark, f"{scratch}/once"), requests, f"{scratch}/twice")
    assert all(r.rows_erased == 0 for r in again.collect())
