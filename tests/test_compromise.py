import math
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction

import pytest

from cardflow import jobs
from cardflow.plans.compromise import at_least
from tests.plain import approved


def exact(n, k, p):
    p = Fraction(p)
    return float(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k, n + 1)))


@pytest.mark.parametrize("p", [0.001, 0.05, 0.5, 0.97])
def test_tail_of_the_binomial_distribution(p):
    for n in (1, 2, 30, 400):
        for k in {0, 1, 2, n // 20, n // 2, n - 1, n}:
            if k <= n:
                assert at_least(n, k, p) == pytest.approx(exact(n, k, p), rel=1e-9, abs=1e-300)
    assert at_least(5, 6, p) == 0 and at_least(5, 5, 1.0) == 1 and at_least(5, 1, 0.0) == 0


def test_stored_merchants(spark, stored):
    folder, t = stored
    stops, used, hit = defaultdict(set), defaultdict(set), defaultdict(set)
    for c in t["changes"]:
        if c.status != "active" and c.reason == "suspected fraud" and c.changed_at:
            stops[c.account_id].add(c.changed_at)
    for p in approved(t["purchases"]):
        if None in (p.account_id, p.merchant_id, p.purchased_at):
            continue
        used[p.merchant_id].add(p.account_id)
        if any(timedelta(0) <= s - p.purchased_at <= timedelta(days=30) for s in stops[p.account_id]):
            hit[p.merchant_id].add(p.account_id)
    share = len(set().union(*hit.values())) / len(set().union(*used.values()))
    rows = jobs.compromised_merchants(spark, folder).collect()
    assert {r.merchant_id: (r.accounts, r.victims) for r in rows} == {
        m: (len(used[m]), len(v)) for m, v in hit.items()} and rows
    for r in rows:
        assert r.expected == pytest.approx(r.accounts * share)
        assert r.chance == pytest.approx(exact(r.accounts, r.victims, share), rel=1e-9)
