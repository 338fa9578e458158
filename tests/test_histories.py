"""Histories against plain loops over stored and odd tables, and over invented edge cases."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

from cardflow import jobs
from cardflow.model import CHANGES_SCHEMA, PURCHASES_SCHEMA
from cardflow.plans import histories
from tests.plain import AS_OF, approved, blocked, changes_of, cross_site, deduped, in_force


def test_purchases_while_blocked(spark, stored):
    folder, t = stored
    want = blocked(t["purchases"], t["changes"])
    found = jobs.purchases_while_blocked(spark, folder).collect()
    assert sorted(map(tuple, found), key=str) == want and want


def test_state_in_force_with_ties_copies_and_edges(spark):
    at = lambda k: datetime(2024, 5, 1) + timedelta(hours=k)  # made-up changes and purchases
    changes = [(1, 7, "blocked", "lost", at(5), at(5)), (2, 7, "active", None, at(5), at(5)),
               (3, 7, "cancelled", None, at(9), at(9)), (3, 7, "cancelled", None, at(9), at(9)),
               (4, 7, "active", None, at(12), at(12)), (5, None, "blocked", "x", at(0), at(0)),
               (6, 8, "blocked", "y", None, at(0)), (7, 9, "blocked", "z", at(3), at(3))]
    buys = [(100 * a + k, a, "MLB", "virtual", "purchase", "approved", Decimal(k), 1, 1, "m", "1",
             at(k), at(k), at(k)) for a in (7, 8, 9) for k in (2, 3, 5, 9, 11, 12)]
    buys.append((1, None, "MLB", "virtual", "purchase", "approved", None, 1, 1, "m", "1", at(4), at(4), at(4)))
    p, c = spark.createDataFrame(buys, PURCHASES_SCHEMA), spark.createDataFrame(changes, CHANGES_SCHEMA)
    for pieces in (1, 5):
        found = histories.purchases_while_blocked(p, c, pieces).collect()
        assert sorted(r.purchase_id for r in found) == [709, 711, 903, 905, 909, 911, 912]


def test_account_churn(spark, stored):
    folder, t = stored
    by, want = changes_of(t["changes"]), {}
    months = [date(2026, m, 1) for m in range(1, 13)] + [date(2027, 1, 1)]
    edges = [datetime(d.year, d.month, 1) for d in months]
    gone = lambda a, e: (c := in_force(by, a.account_id, e, strict=True)) is not None and c.status == "cancelled"
    for start, end in zip(edges, edges[1:]):
        for a in deduped(t["accounts"]):
            if a.created_at is None or a.created_at >= end:
                continue
            old, g0, g1 = a.created_at < start, gone(a, start), gone(a, end)
            n = want.setdefault((start.strftime("%Y-%m"), a.site), Counter())
            n["open_start"] += old and not g0
            n["issued"] += not old
            n["lost"] += g1 and (not old or not g0)
            n["returned"] += old and g0 and not g1
            n["open_end"] += not g1
    names = ["open_start", "issued", "lost", "returned", "open_end"]
    rows = jobs.account_churn(spark, folder, AS_OF).collect()
    assert {(r.month, r.site): tuple(r[n] for n in names) for r in rows} == {
        k: tuple(n[x] for x in names) for k, n in want.items()}
    assert all(r.open_end == r.open_start + r.issued + r.returned - r.lost for r in rows)
    assert all((r.churn_pct is None) == (r.open_start == 0) for r in rows) and len(rows) == len(want)


def test_blocked_account_spend(spark, stored):
    folder, t = stored
    sites, buys, want = {a.account_id: a.site for a in deduped(t["accounts"])}, defaultdict(list), {}
    for p in approved(t["purchases"]):
        if p.purchased_at and p.account_id is not None:
            buys[p.account_id].append(p)
    for c in {c.change_id: c for c in t["changes"]}.values():
        if c.status == "active" or not c.changed_at or c.changed_at.year != 2026:
            continue
        key = (c.changed_at.strftime("%Y-%m"), sites.get(c.account_id))
        n, usd = want.get(key, (0, Decimal(0)))
        usd += sum(p.amount_usd or 0 for p in buys[c.account_id]
                   if 0 <= (c.changed_at.date() - p.purchased_at.date()).days <= 30)
        want[key] = (n + 1, usd)
    rows = jobs.blocked_account_spend(spark, folder, AS_OF).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in rows} == want and len(rows) == len(want)


def test_channel_attribution(spark, stored):
    folder, t = stored
    offers, buys, want = defaultdict(list), defaultdict(list), {}
    for p in t["proposals"]:
        if None not in (p.customer_id, p.site, p.created_at) and p.created_at >= datetime(2020, 1, 1):
            offers[p.customer_id, p.site].append(p)
    for p in approved(t["purchases"]):
        if p.purchased_at:
            buys[p.account_id].append(p)
    for a in deduped(t["accounts"]):
        if not a.created_at or not datetime(2026, 1, 1) <= a.created_at < datetime(2027, 1, 1):
            continue
        best = max((p for p in offers[a.customer_id, a.site] if p.created_at <= a.created_at),
                   key=lambda p: (p.created_at, p.proposal_id), default=None)
        key = (a.created_at.strftime("%Y-%m"), a.site, best and best.channel, best is not None)
        n, usd = want.get(key, (0, Decimal(0)))
        usd += sum((p.amount_usd or 0) for p in buys[a.account_id]
                   if 0 <= (p.purchased_at.date() - a.created_at.date()).days <= 30)
        want[key] = (n + 1, usd)
    rows = jobs.channel_attribution(spark, folder, AS_OF).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in rows} == want and len(rows) == len(want)
    assert {k[3] for k in want} == {True, False}


def test_cross_site_card_use(spark, stored):
    folder, t = stored
    for hours in (3, 2000):
        found = jobs.cross_site_card_use(spark, folder, hours).collect()
        assert sorted(map(tuple, found)) == cross_site(t["purchases"], hours)


def test_installment_receivables(spark, stored):
    folder, t = stored
    want, total = {}, Decimal(0)
    for p in approved(t["purchases"]):
        if p.amount_usd is None or p.purchased_at is None:
            continue
        n, total = max(p.installments or 1, 1), total + p.amount_usd
        cents = int(p.amount_usd * 100)
        each = abs(cents) // n * (1 if cents >= 0 else -1)
        for k in range(1, n + 1):
            m = p.purchased_at.year * 12 + p.purchased_at.month - 1 + k
            key = (f"{m // 12}-{m % 12 + 1:02d}", p.site)
            parts, due = want.get(key, (0, Decimal(0)))
            part = each if k > 1 else cents - each * (n - 1)
            want[key] = (parts + 1, due + Decimal(part) / 100)
    rows = jobs.installment_receivables(spark, folder).collect()
    assert {(r.month, r.site): (r.parts, r.due_usd) for r in rows} == want
    assert sum(r.due_usd for r in rows) == total and len(rows) == len(want)


def test_customer_cross_site_conversion(spark, stored):
    folder, t = stored
    proposed, held, want = defaultdict(set), defaultdict(set), {None: [0, 0]}
    for rows, sites in ((t["proposals"], proposed), (t["accounts"], held), (t["abroad"], held)):
        for r in rows:
            if r.customer_id is not None and r.site is not None:
                sites[r.customer_id].add(r.site)
    for customer, sites in proposed.items():
        if len(sites) > 1:
            for key in ("+".join(sorted(sites)), None):
                n = want.setdefault(key, [0, 0])
                n[0] += 1
                n[1] += len(sites & held[customer]) > 1
    rows = jobs.customer_cross_site_conversion(spark, folder).collect()
    assert {r.sites: [r.customers, r.converted] for r in rows} == want and len(rows) == len(want)
    assert all(abs(r.conversion_pct - 100 * r.converted / r.customers) <= 0.00501
               for r in rows if r.customers)
