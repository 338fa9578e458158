import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from cardflow.llm import decontamination, line_dedup, near_copies, personal_data, quality_filter
from cardflow.llm import queries
from cardflow.llm.common import table
from tests.conftest import data_dir
from tests.llm import brute
from tests.llm.conftest import ODD

UNIQUE = [(i, t) for i, t in ODD if i not in (None, 13, 7)]


def stored_docs(spark, folder):
    return [tuple(r) for r in table(spark, folder, "documents").select("doc_id", "text").collect()]


def edited(words, rng, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def near_copy_rows():
    """Invented groups: chains of small edits, many edits of one text, a shared opening line."""
    rng, rows = random.Random(5), []
    for size in (12, 40, 150):
        base = [f"w{rng.randrange(400)}" for _ in range(size)]
        rows += [edited(base, rng, k) for k in (0, 0, 1, 1, 1, 2, 2, 3, 4)]
        chain = list(base)
        for _ in range(8):
            chain = edited(chain, rng, 1).split()
            rows.append(" ".join(chain))
    opening = "this line opens very many of the documents in the set "
    rows += [opening + " ".join(f"v{rng.randrange(99)}" for _ in range(k)) for k in range(25)]
    rng.shuffle(rows)
    return [(100 + i, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (2, 50)])
def test_near_copies_equal_all_pairs(documents, n, percent):
    rows = UNIQUE + near_copy_rows()
    found = near_copies.near_copies(documents(rows), n, percent, max_frequent=40).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == brute.components(rows, n, percent)
    assert len(found) == len(rows)


def test_near_copies_of_stored_documents(spark):
    folder = data_dir("sf0.001")
    found = queries.near_copy_components(spark, folder).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == brute.components(stored_docs(spark, folder), 3, 90)


def test_one_document_of_each_group_stays(documents):
    docs = documents(ODD)
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(None) == 2 and 8 in ids and 9 not in ids and ids.count(13) == 3


@pytest.mark.parametrize("group", [1, 4096])
def test_shared_lines_equal_plain_version(documents, group):
    line = "A line that many of the documents hold"
    rows = UNIQUE + [
        (20, f"{line}\nown text"), (21, f"start\n  {line.upper()}\t\n\nend"), (22, line),
        (-5, f"{line}\n{line}\n{line}"), (30, "shared by two, and long enough\nx"),
        (31, "shared by two, and long enough"), (32, "short\nshort"), (33, "short"), (34, "short"),
    ]
    out = line_dedup.drop_shared_lines(documents(rows), docs_per_group=group)
    got = {r.doc_id: (r.lines.n_lines, r.lines.n_dropped, r.text or "") for r in out.collect()}
    assert got == brute.kept_lines(rows)
    assert got[-5] == (3, 3, "") and got[22] == (1, 0, line)


def test_shared_lines_of_stored_documents(spark):
    folder = data_dir("sf0.01")
    want = brute.kept_lines(stored_docs(spark, folder))
    got = {r[0]: tuple(r[1:]) for r in queries.shared_line_removal(spark, folder).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got == {i: (n, d, sha(t)) for i, (n, d, t) in want.items()}


def test_quality_numbers_equal_plain_version(spark, documents):
    repeated = [(40, "a b c a b c x y a b"), (41, "q r s t " * 30), (42, "l1 x\nl1 x\n \n \nl1 x"),
                (43, "a a a a a"), (44, "|x| <b> 5% &&&")]
    rows = ODD + repeated
    ratios = spark.createDataFrame([], "gram long, ratio double")
    out = quality_filter.judge(
        documents(rows), quality_filter.LogRatios(ratios, 0.0)).collect()
    got = sorted(((r[0] is None, r[0] or 0, tuple(r[1:6])) for r in out))
    assert got == sorted((i is None, i or 0, brute.base_numbers(t)) for i, t in rows)
    for r in out:
        failed = r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words
        assert (r.base_failed, r.kept) == (failed, not failed)


def test_quality_filter_tells_words_with_equal_endings_apart(spark, documents):
    # Invented words: good and bad documents share every ending, but no word.
    rng = random.Random(3)
    text = lambda start: " ".join(f"{start}{rng.randrange(300)}ing" for _ in range(200))
    rows = [(i, text("abc"[i % 2])) for i in range(200)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int")
    docs = documents([*rows, (200, rows[0][1]), (201, rows[1][1])])
    out = quality_filter.judge(docs, quality_filter.log_ratios(docs, labels)).collect()
    assert len(out) == 202 and all(r.kept == (r.doc_id % 2 == 0) for r in out)


def test_quality_verdict_follows_labels(spark):
    folder = data_dir("sf0.1")
    found = queries.quality_verdicts(spark, folder).join(table(spark, folder, "labels"), "doc_id")
    rows = found.where("NOT base_failed").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int"))).collect()
    share = dict(tuple(r) for r in rows)
    assert share[1] > 0.98 and share.get(0, 0) < 0.1


def test_contamination_equals_plain_version(spark, documents):
    items = [(1, " ".join(f"w{i}" for i in range(30))), (2, "Short, item"), (3, None), (4, "..."),
             (5, " ".join(f"w{i}" for i in range(10, 25))), (None, "no id"), (6, "solo")]
    w = lambda a, b: " ".join(f"W{i}" for i in range(a, b))
    rows = UNIQUE + [(50, w(0, 30)), (51, w(0, 12)), (52, "x " * 400 + w(5, 18)), (53, "a short item"),
                     (54, f"{w(3, 17)}; {w(10, 30)}"), (55, "solo"), (56, w(20, 30) + " " + w(0, 9))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = brute.contamination(rows, [x for x in items if x[0] is not None])
    for block_words in (4_000_000, 12):
        found = decontamination.longest_matches(documents(rows), benchmark, 13, block_words)
        hits = {r[0]: tuple(r[1:]) for r in found.select(
            "doc_id", "n_words", decontamination.covered_words("matches")).collect()}
        assert hits == {i: x[:2] for i, x in want.items()}
    longest = {r.doc_id: max((m.length for m in r.matches), default=0) for r in found.collect()}
    assert longest[50] == 30 and longest[51] == 0 and longest[52] == 13
    kept = decontamination.drop_contaminated(documents(rows), benchmark)
    assert {r.doc_id for r in kept.collect()} == {i for i, x in want.items() if not x[4]}


def test_contamination_of_stored_documents(spark):
    folder = data_dir("sf0.01")
    items = [tuple(r) for r in table(spark, folder, "benchmark").select("item_id", "text").collect()]
    got = {r[0]: tuple(r[1:]) for r in queries.benchmark_contamination(spark, folder).collect()}
    assert got == brute.contamination(stored_docs(spark, folder), items)
    assert any(x[4] for x in got.values())


# Invented personal data, in forms that patterns may trip over.
PERSONAL = [
    "mail a.b@c.de_x@y.org, @no, a@b, q@w.e.r. and +1 (555) 010-9999!", "1.2.3.4.5 999.1.1.1 08.8.8.8",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 5 5", "+49 30 1234567 890123 456", "é+1 23 45 67 89é",
    "1" * 5000 + "." * 50, "a" * 50_000, "id@host" * 500, "0" * 16, "256.1.1.1 255.0.0.0001", "x@y.z@a.b",
]


def test_personal_data_equals_plain_patterns(documents):
    rows = ODD + [(60 + i, t) for i, t in enumerate(PERSONAL)]
    docs = personal_data.candidates(documents(rows))
    out = personal_data.find_personal_data(docs, personal_data.fit(docs)).collect()
    got = sorted((r[0] is None, r[0] or 0, str([[tuple(s) for s in r[k]] for k in personal_data.KINDS]))
                 for r in out)
    assert got == sorted((i is None, i or 0, str(list(brute.personal_data(t).values()))) for i, t in rows)


def test_credentials_are_found(spark):
    folder = data_dir("sf0.1")
    docs = table(spark, folder, "documents")
    found = queries.personal_data_spans(spark, folder).join(docs.select("doc_id", "text"), "doc_id")
    planted = found.where(F.col("text").rlike("password=[0-9a-f]{18}|token = \"[0-9a-f]{40}"))
    assert planted.count() > 10
    assert planted.where("NOT contains(spans, 'credential')").count() == 0
    for r in found.limit(300).collect():
        spans = brute.personal_data(r.text)
        listed = ",".join(f"{k}:{a}:{b}" for k, v in spans.items() for a, b in v)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert r.spans.startswith(listed)


@pytest.mark.parametrize("name", [
    "near_copy_components", "shared_line_removal", "quality_verdicts", "benchmark_contamination",
    "personal_data_spans", "toxicity_scores", "quality_scores", "token_file_round_trip",
    "packed_sequences", "web_archive",
])
def test_empty_tables_give_empty_results(spark, tmp_path, name):
    for t in ("documents", "labels", "benchmark", "pages"):
        table(spark, data_dir("sf0.001"), t).limit(0).write.parquet(os.path.join(tmp_path, f"{t}.parquet"))
    assert getattr(queries, name)(spark, str(tmp_path)).count() == 0
