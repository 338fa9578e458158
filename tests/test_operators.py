"""Operators on small made-up rows, against brute-force answers."""

import itertools
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from cardflow.model import PURCHASES_SCHEMA
from cardflow.operators.aggregates import MEDIAN, P90, P99, nearest_rank_percentiles, top_k_with_ties
from cardflow.operators.joins import join_within_days, left_join_spread_nulls
from cardflow.plans.analytics import duplicate_charge_detection

BASE = datetime(2024, 3, 1, 12, 4, 50)


def op(pid, seconds, account=1, merchant=9, amount="10.00", status="approved"):
    t = BASE + timedelta(seconds=seconds)
    return (pid, account, "MLA", "virtual", "purchase", status, Decimal(amount), 1, merchant,
            "SHOP", "5411", t, t, t)


def test_duplicate_charges_match_brute_force(spark):
    # Made-up operations: a burst of three, pairs at exactly 300 s and at 300.5 s, a pair
    # across a five-minute boundary, other amounts, merchants and a rejected attempt.
    rows = [
        op(1, 0), op(2, 100), op(3, 200),
        op(4, 1000), op(5, 1300),
        op(6, 2000), op(7, 2300.5),
        op(8, 3295), op(9, 3305),
        op(10, 3300, amount="11.00"), op(11, 3301, merchant=8), op(12, 3302, status="rejected"),
        op(13, 5000, account=2), op(14, 5001, account=2),
    ]
    df = spark.createDataFrame(rows, PURCHASES_SCHEMA)
    got = {(r["purchase_id_1"], r["purchase_id_2"], r["seconds_apart"])
           for r in duplicate_charge_detection(df).collect()}
    ok = [r for r in rows if r[5] == "approved"]
    want = set()
    for a, b in itertools.combinations(ok, 2):
        if a[1] == b[1] and a[8] == b[8] and a[6] == b[6]:
            gap = abs((a[11] - b[11]).total_seconds())
            if gap <= 300:
                x, y = sorted((a[0], b[0]))
                want.add((x, y, math.floor(gap)))
    assert got == want
    assert (1, 3, 200) in got and (4, 5, 300) in got and (6, 7, 300) not in got and (8, 9, 10) in got


def test_duplicate_charges_of_a_long_series(spark):
    # Made-up operations of one account, all alike, over most of a day.
    rng = random.Random(5)
    rows = [op(i, t) for i, t in enumerate(rng.choices(range(80_000), k=800))]
    got = [(r["purchase_id_1"], r["purchase_id_2"]) for r in duplicate_charge_detection(
        spark.createDataFrame(rows, PURCHASES_SCHEMA)).collect()]
    assert sorted(got) == [(a[0], b[0]) for a, b in itertools.combinations(rows, 2)
                           if abs((a[11] - b[11]).total_seconds()) <= 300]


def test_nearest_rank_percentiles_brute_force(spark):
    rnd = random.Random(5)
    rows = [("a", rnd.choice([1, 2, 2, 3, 5, 8, 13, 13, 21])) for _ in range(97)]
    rows += [("b", v) for v in (7,)] + [("c", None)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r["g"]: (r["n"], r["p50"], r["p90"], r["p99"]) for r in nearest_rank_percentiles(
        df, ["g"], "v", {"p50": MEDIAN, "p90": P90, "p99": P99}).collect()}

    def rank(values, q):
        values = sorted(values)
        return next(v for v in values if sum(x <= v for x in values) >= q * len(values))

    a = [v for g, v in rows if g == "a"]
    assert got["a"] == (len(a), rank(a, 0.5), rank(a, 0.9), rank(a, 0.99))
    assert got["b"] == (1, 7, 7, 7)
    assert "c" not in got


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame(
        [("x", 1, 50), ("x", 2, 40), ("x", 3, 40), ("x", 4, 10), ("y", 5, 1)], "g string, id int, v int"
    )
    got = {(r["g"], r["id"], r["rank"]) for r in top_k_with_ties(df, ["g"], "v", 2).collect()}
    assert got == {("x", 1, 1), ("x", 2, 2), ("x", 3, 2), ("y", 5, 1)}


def test_null_keys_never_match(spark):
    left = spark.createDataFrame([(1, "a"), (None, "a"), (2, None)], "k long, s string")
    right = spark.createDataFrame([(1, "a", "hit"), (None, "a", "no"), (2, None, "no")],
                                  "k long, s string, tag string")
    got = [(r["k"], r["s"], r["tag"]) for r in left_join_spread_nulls(left, right, ["k", "s"]).collect()]
    assert sorted(got, key=str) == sorted([(1, "a", "hit"), (None, "a", None), (2, None, None)], key=str)


def test_day_window_edges(spark):
    anchors = spark.createDataFrame(
        [(1, datetime(2024, 1, 10).date()), (None, datetime(2024, 1, 10).date())], "k long, d date"
    )
    events = spark.createDataFrame(
        [(1, datetime(2024, 1, 9).date(), 1), (1, datetime(2024, 1, 10).date(), 2),
         (1, datetime(2024, 2, 9).date(), 4), (1, datetime(2024, 2, 10).date(), 8)],
        "k long, day date, x int",
    )
    out = join_within_days(anchors, events, "k", "d", "day", 30).groupBy("k").agg(F.sum("x").alias("x"))
    assert {r["k"]: r["x"] for r in out.collect()} == {1: 6, None: None}
