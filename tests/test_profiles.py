"""Wide tables against plain loops over stored and odd tables."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from cardflow import jobs
from tests.plain import AS_OF, approved, blocked, changes_of, cross_site, deduped, in_force


def test_customer_profile(spark, stored):
    folder, t = stored
    offers, held, buys = defaultdict(list), defaultdict(list), defaultdict(list)
    for p in t["proposals"]:
        offers[p.customer_id].append(p)
    for a in deduped(t["accounts"]):
        held[a.customer_id].append(a)
    for p in approved(t["purchases"]):
        buys[p.account_id].append(p)
    abroad = defaultdict(list)
    for a in t["abroad"]:
        abroad[a.customer_id].append(a)
    everyone = {r.customer_id for n in ("proposals", "accounts", "abroad") for r in t[n]} - {None}
    want = {}
    for c in everyone:
        last = max((p for p in offers[c] if p.created_at), default=None,
                   key=lambda p: (p.created_at, p.proposal_id))
        own = [p for a in held[c] for p in buys[a.account_id]]
        shops = Counter(p.merchant_id for p in own if p.merchant_id is not None)
        want[c] = (
            sorted({r.site for r in offers[c] + held[c] + abroad[c]} - {None}), len(offers[c]),
            last and last.channel, len(held[c]) + len(abroad[c]),
            sum(a.status == "active" for a in held[c]), len(own),
            sum((p.amount_usd or 0 for p in own), Decimal(0)),
            max((p.purchased_at for p in own if p.purchased_at), default=None),
            min(shops, key=lambda m: (-shops[m], m), default=None))
    rows = jobs.customer_profile(spark, folder).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == want and len(rows) == len(want)


def test_account_month_panel(spark, stored):
    folder, t = stored
    by, sums, want = changes_of(t["changes"]), {}, {}
    latest = {}
    for p in t["purchases"]:
        if p.purchase_id not in latest or p.updated_at > latest[p.purchase_id].updated_at:
            latest[p.purchase_id] = p
    for p in latest.values():
        if p.purchased_at is None:
            continue
        n = sums.setdefault((p.account_id, p.purchased_at.strftime("%Y-%m")), [0, Decimal(0), Decimal(0), 0])
        kind, usd = (p.op_type, p.status), p.amount_usd or 0
        n[0] += kind == ("purchase", "approved")
        n[1] += usd * (kind == ("purchase", "approved"))
        n[2] += usd * (kind == ("refund", "approved"))
        n[3] += kind == ("purchase", "rejected")
    for a in deduped(t["accounts"]):
        month = a.created_at and a.created_at.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
        while month and month < datetime(2027, 1, 1):
            after = (month + timedelta(days=32)).replace(day=1)
            state, key = in_force(by, a.account_id, after, strict=True), month.strftime("%Y-%m")
            want[a.account_id, key] = (a.site, a.product_id, state.status if state else "active",
                                       *sums.get((a.account_id, key), (0, 0, 0, 0)))
            month = after
    rows = jobs.account_month_panel(spark, folder, AS_OF).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in rows} == want and len(rows) == len(want)


def test_risk_review(spark, stored):
    folder, t = stored
    ops = {p.purchase_id: p for p in approved(t["purchases"])}
    alike, found = defaultdict(list), defaultdict(lambda: defaultdict(set))
    for p in ops.values():
        if None not in (p.account_id, p.merchant_id, p.amount_usd, p.purchased_at):
            alike[p.account_id, p.merchant_id, p.amount_usd].append(p)
    for same in alike.values():
        for p in same:
            if any(q is not p and abs(q.purchased_at - p.purchased_at) <= timedelta(minutes=5)
                   for q in same):
                found[p.account_id][0].add(p.purchase_id)
    for r in blocked(t["purchases"], t["changes"]):
        found[r[1]][1].add(r[0])
    for r in cross_site(t["purchases"]):
        found[r[1]][2].add(r[0])
    status, want = {a.account_id: a.status for a in deduped(t["accounts"])}, {}
    for a, by in found.items():
        every = set().union(*by.values())
        want[a] = (status.get(a), *[len(by[k]) for k in range(3)], len(every),
                   sum((ops[i].amount_usd or 0 for i in every), Decimal(0)),
                   max(ops[i].purchased_at for i in every))
    rows = jobs.risk_review(spark, folder).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == want and len(rows) == len(want)
