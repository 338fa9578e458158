import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from cardflow import jobs
from cardflow.model import PURCHASES_SCHEMA
from cardflow.plans import refunds


def plain(rows):
    latest = {}
    for r in rows:
        if r.purchase_id not in latest or r.updated_at > latest[r.purchase_id].updated_at:
            latest[r.purchase_id] = r
    groups, out = defaultdict(list), []
    for r in latest.values():
        if r.status == "approved" and None not in (r.account_id, r.merchant_id, r.amount_usd, r.purchased_at):
            groups[r.account_id, r.merchant_id].append(r)
    for ops in groups.values():
        given, bought = defaultdict(Decimal), []
        for r in sorted(ops, key=lambda r: (r.purchased_at, r.purchase_id)):
            if r.op_type == "purchase":
                bought.append(r)
                continue
            of = next((p for p in reversed(bought) if p.amount_usd >= r.amount_usd), None)
            if of:
                given[of.purchase_id] += r.amount_usd
            out.append((r.purchase_id, r.account_id, r.amount_usd, of and of.purchase_id,
                        of and given[of.purchase_id], of and given[of.purchase_id] > of.amount_usd))
    return sorted(out, key=str)


def test_stored_returns(spark, stored):
    folder, t = stored
    want = plain(t["purchases"])
    assert sorted(map(tuple, jobs.refund_matching(spark, folder).collect()), key=str) == want and want


def test_many_returns_of_one_account(spark):
    rng, start = random.Random(4), datetime(2025, 3, 1)  # invented operations, many at one moment
    amounts = ["0.00", "-3.00", "0.01", "5.00", "5.01", "127.99", "128.00", "9999999999999999.99"]
    rows = [(k, k % 2, "MLB", "virtual", rng.choice(["purchase", "purchase", "refund", "reversal"]),
             "approved", Decimal(rng.choice(amounts)), 1, 7, "m", "1",
             start + timedelta(minutes=rng.randrange(200)), start, start) for k in range(600)]
    df = spark.createDataFrame(rows, PURCHASES_SCHEMA)
    found = refunds.refund_matching(refunds.returnable(df)).collect()
    assert sorted(map(tuple, found), key=str) == plain(df.collect())
