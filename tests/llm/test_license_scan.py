import re

from cardflow.llm import license_scan, queries
from cardflow.llm.common import table
from cardflow.llm.license_texts import NAMES, NOTICES
from tests.conftest import data_dir
from tests.llm import brute
from tests.llm.conftest import ODD


def plain_names(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", brute.lower(text or ""))
    found = [(i, label) for name, label in NAMES.items() for i in range(len(words))
             if words[i : i + len(name.split())] == name.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({x for _, x in found})))


def test_names_of_stored_and_odd_documents(spark, documents, tmp_path):
    # Invented texts: names that overlap, repeat, break off, or stand at the edges.
    made = [(900, "MIT License mit license MIT\nLICENSE"), (901, "License MIT"), (902, "mit"),
            (903, "GNU General Public public License general public license"),
            (904, "Apache-License, (apache) license. Apache"), (905, "license " * 30_000 + "x")]
    documents(ODD + made).write.parquet(f"{tmp_path}/documents.parquet")
    for folder in (str(tmp_path), data_dir("sf0.001"), data_dir("odd")):
        want = sorted((str(r.doc_id), *map(str, plain_names(r.text)))
                      for r in table(spark, folder, "documents").collect())
        rows = queries.license_labels(spark, folder).collect()
        assert sorted(tuple(map(str, r[:6])) for r in rows) == want
        assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {
            *r.labels.split(","), ""} for r in rows)


def test_notices_are_found_whole_and_edited(documents):
    rows, want = [], {}
    for i, (label, text, _) in enumerate(NOTICES):
        words = text.split()
        filler = [f"word{k}" for k in range(50)]
        rows.append((i, " ".join(filler + words + filler)))
        # An edit before the key phrases: one word goes, two others come in.
        rows.append((100 + i, " ".join(filler + words[:1] + ["some", "extra"] + words[2:])))
        rows.append((200 + i, " ".join(sorted(words))))  # the words without their order
        want[i] = want[100 + i] = label
    found = {r.doc_id: r for r in license_scan.find_licenses(documents(rows)).collect()}
    for i, label in want.items():
        notices = [m for m in found[i].licenses if m.name is None]
        assert [m.label for m in notices] == [label], i
        assert i >= 100 or (notices[0].start, notices[0].share) == (50, 1.0)
    assert not any(m.name is None for i in found if i >= 200 for m in found[i].licenses)


def test_own_texts_and_empty_tables(documents):
    own = [("house", "for the eyes of our partners only", ["partners only"])]
    docs = documents([(1, "This is For the eyes of our Partners only!"), (2, "our partners only")])
    found = {r.doc_id: [m.label for m in r.licenses]
             for r in license_scan.find_licenses(docs, own).collect()}
    assert found == {1: ["house"], 2: []}
    assert license_scan.find_licenses(documents([])).collect() == []
