import math
import random
from collections import Counter

import pytest

from cardflow.llm import quality_filter


def plain_ratios(docs, good_ids, smoothing=5.0):
    """The mean log ratio of each text over its words and word pairs."""
    split = lambda text: (text or "").encode().split()
    grams = lambda w: [(x,) for x in w] + list(zip(w, w[1:]))
    raw, good = Counter(), Counter()
    for i, text in docs:
        raw.update(grams(split(text)))
        if i in good_ids:
            good.update(grams(split(text)))
    share = good.total() / raw.total()
    ratio = {g: math.log((good[g] + smoothing) / (n * share + smoothing)) for g, n in raw.items()}
    means = lambda found: sum(found) / len(found) if found else 0.0
    return {i: means([ratio[g] for g in grams(split(text))]) for i, text in docs}


@pytest.mark.parametrize("buckets", [0, 1 << 40])  # so many that hardly any two n-grams meet
def test_ratio_equals_counting_all_ngrams(spark, documents, buckets):
    rng = random.Random(2)  # invented texts: good ones prefer other words than bad ones
    docs = [(i, " ".join(f"w{int(rng.gauss(100 + 60 * (i % 2), 30))}" for _ in range(120)))
            for i in range(60)] + [(100, None), (101, ""), (102, "one")]
    good = {i for i in range(0, 60, 2)}
    labels = spark.createDataFrame(
        [(i, int(i in good)) for i in range(60)], "doc_id long, quality int")
    sample = {r.doc_id for r in quality_filter.labelled_sample(
        labels.where("quality = 1"), "quality", 20_000).collect()}
    want = plain_ratios(docs, sample)
    found = quality_filter.judge(
        documents(docs), quality_filter.log_ratios(documents(docs), labels, buckets=buckets)).collect()
    assert {r.doc_id: pytest.approx(r.log_ratio, abs=1e-9) for r in found} == want
    assert all(r.kept == (not r.base_failed and want[r.doc_id] >= -0.15) for r in found)
    assert {r.kept for r in found if not r.base_failed} == {True, False}


def test_buckets_grow_with_the_corpus():
    sizes = [quality_filter.bucket_count(n) for n in (0, 1000, 50_000, 300_000, 10**9)]
    assert sizes == sorted(sizes) and sizes[0] == 1 << 16 and sizes[-1] == 1 << 20
    assert sizes[2] < sizes[3]
