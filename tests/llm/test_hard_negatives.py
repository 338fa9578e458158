import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardflow.llm import hard_negatives as hn


def plain(rows, every, scale, low=80, k=5):
    """All scores of every anchor, sorted."""
    ok = {(i, l, tuple(math.floor(scale * x) for x in v)) for i, l, v in rows
          if None not in (i, l, v) and v and all(x is not None and math.isfinite(x) for x in v)}
    first = {}
    for i, l, v in sorted(ok, key=lambda r: (r[0], r[1], len(r[2]))):
        first.setdefault(i, (l, v))
    out = []
    for a, (label, own) in first.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, l)
                        for i, l, v in ok if len(v) == len(own))
        for s, p, _ in [x for x in scored if x[1] != a and x[2] == label][:k]:
            window = [x for x in scored if x[2] != label and low * -s <= 100 * -x[0] <= 100 * -s]
            out += [(a, p, r, n, -s, -t) for r, (t, n, _) in enumerate(window[:k], 1)]
    return sorted(out)


def clustered(rng, n, size):
    """Invented vectors around a few centres, some equal, with ties in their scores."""
    centres = rng.normal(size=(4, size))
    return [(i, int(rng.integers(3)), (centres[rng.integers(4)] + rng.integers(-1, 2, size) * 0.25
                                       ).tolist()) for i in range(n)]


@pytest.mark.parametrize(("n", "size", "scale"), [(400, 3, 4.0), (300, 16, 256.0)])
def test_equals_sorting_all_scores(spark, n, size, scale):
    rng = np.random.default_rng(7)
    rows = clustered(rng, n, size)
    rows += [(1000 + i, 1, rows[0][2]) for i in range(120)]  # one very common vector
    rows += rows[:30]
    odd = [(2000, None, rows[1][2]), (None, 1, rows[1][2]), (2010, 1, None), (2020, 1, []),
           (2030, 1, [None] * size), (2040, 2, [math.nan] * size), (2050, 2, [math.inf] * size),
           (2060, 1, [0.5, 0.25]), (2070, 1, [0.5, 0.5]), (2080, 2, [0.5, 0.125]), (2090, 0, [1.0] * size)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(
        [(*r, "x", 1) for r in rows + odd],
        "vec_id long, label int, embedding array<double>, curve string, block int")
    found = hn.hard_negatives(table, F.col("vec_id") % 10 == 0, scale=scale, block_rows=50,
                              anchor_chunk=20)
    assert sorted(map(tuple, found.collect())) == plain(rows + odd, 10, scale)
    assert hn.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []


@pytest.mark.parametrize("size", [2, 3, 5])
def test_curve_steps_to_the_next_cell(size):
    grid = np.array(np.meshgrid(*[range(4)] * size)).reshape(size, -1).T
    keys = hn.curve_keys(grid)
    path = grid[sorted(range(len(grid)), key=keys.__getitem__)]
    assert len(set(keys)) == 4**size and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
