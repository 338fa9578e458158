import random

from cardflow.llm import periodic_runs
from tests.llm.conftest import ODD


def plain_runs(words, least=12):
    """All runs by trying every period: a stretch counts once, with its smallest period."""
    seen, out = set(), []
    for p in range(1, len(words) // 2 + 1):
        start = 0
        while start + p < len(words):
            end = start + p
            while end < len(words) and words[end] == words[end - p]:
                end += 1
            if end - start >= 2 * p and (start, end) not in seen:
                seen.add((start, end))
                if end - start >= least:
                    out.append((start, end - start, p))
            start = end - p + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def looping(rng):
    """An invented text with loops inside loops and words that break them."""
    words = []
    for _ in range(rng.randrange(5)):
        part = [rng.choice("abcd") for _ in range(rng.randrange(1, 9))]
        if rng.random() < 0.4:
            part = part * rng.randrange(2, 5) + [rng.choice("abcd")]
        words += part * rng.randrange(1, 7) + part[: rng.randrange(4)]
    return words


def test_runs_equal_trying_every_period():
    rng = random.Random(3)
    for least in (2, 12):
        texts = [looping(rng) for _ in range(1500)] + [["a"] * 300, [], ["a"], list("ab") * 90]
        assert periodic_runs.find_runs(texts, least) == [plain_runs(t, least) for t in texts]


def test_odd_documents(documents):
    rows = periodic_runs.periodic_runs(documents(ODD)).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        if r.doc_id in {i for i, _ in ODD if i not in (None, 13)}:
            words = (dict(ODD)[r.doc_id] or "").encode().split()
            if r.doc_id == 7:  # four words over and over
                assert [tuple(x) for x in r.runs] == [(0, 80_000, 4)]
                assert r.collapsed == "alpha beta gamma delta"
            else:
                assert not r.runs and r.collapsed.encode() == b" ".join(words)
    assert periodic_runs.run_report(documents([])).collect() == []


def test_report_names_the_longest_run(documents):
    a, b = "x y z " * 5, "p q " * 6 + "p q "
    found = periodic_runs.run_report(documents([(1, a + "stop " + b), (2, "k " * 13)])).collect()
    assert [tuple(r)[:6] for r in sorted(found)] == [(1, 2, 0, 15, 3, 5000), (2, 1, 0, 13, 1, 13000)]
