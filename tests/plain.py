"""Plain loops that state what reports over the card tables compute."""

from collections import defaultdict
from datetime import date, datetime, timedelta

AS_OF = date(2027, 1, 9)


def approved(rows):
    latest = {}
    for r in rows:
        if r.purchase_id not in latest or r.updated_at > latest[r.purchase_id].updated_at:
            latest[r.purchase_id] = r
    return [r for r in latest.values() if (r.op_type, r.status) == ("purchase", "approved")]


def deduped(rows):
    last = lambda x: (x is None, x if x is not None else 0)
    best = {}
    for r in sorted(rows, key=lambda r: (
            -r.loaded_at.timestamp(), (r.created_at is None, r.created_at or datetime.min),
            last(r.status and str(r.status)) if r.status else (True, ""),
            (r.site is None, r.site or ""), last(r.product_id), last(r.customer_id))):
        best.setdefault(r.account_id, r)
    return list(best.values())


def in_force(changes, account, at, strict=False):
    """The account's latest change at (or strictly before) a moment."""
    known = [c for c in changes[account] if c.changed_at < at or (not strict and c.changed_at == at)]
    return max(known, key=lambda c: (c.changed_at, c.change_id), default=None)


def changes_of(rows):
    out = defaultdict(list)
    for c in rows:
        if c.account_id is not None and c.changed_at is not None:
            out[c.account_id].append(c)
    return out


def blocked(purchases, changes):
    by, out = changes_of(changes), []
    for p in approved(purchases):
        c = p.purchased_at and p.account_id is not None and in_force(by, p.account_id, p.purchased_at)
        if c and c.status in ("blocked", "cancelled"):
            out.append((p.purchase_id, p.account_id, p.purchased_at, p.amount_usd, c.status,
                        c.reason, c.changed_at))
    return sorted(out, key=str)


def cross_site(purchases, hours=3):
    by, out = defaultdict(list), []
    for p in approved(purchases):
        if p.card_type == "contactless" and None not in (p.account_id, p.site, p.purchased_at):
            by[p.account_id].append(p)
    for rows in by.values():
        rows.sort(key=lambda p: (p.purchased_at, p.purchase_id))
        for a, b in zip(rows, rows[1:]):
            apart = b.purchased_at - a.purchased_at
            if a.site != b.site and apart <= timedelta(hours=hours):
                out.append((b.purchase_id, b.account_id, b.site, b.purchased_at, a.purchase_id,
                            a.site, int(apart.total_seconds() // 60)))
    return sorted(out)
