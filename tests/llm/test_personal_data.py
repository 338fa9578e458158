import numpy as np
import pytest
import regex

from cardflow.llm import personal_data
from cardflow.llm.personal_words import CANDIDATES, LABELERS, SEEN
from tests.llm import brute
from tests.llm.conftest import ODD

# People, addresses and credentials in these texts are made up for the tests.
FOUND = [
    ("password: Summer2024", "credential", "Summer2024"),
    ("set api_key=abcdefghijklmnopqrstuvwx now", "credential", "abcdefghijklmnopqrstuvwx"),
    ("password=correct-horse-battery-9.", "credential", "correct-horse-battery-9"),
    ("La contraseña es Verano24, gracias", "credential", "Verano24"),
    ('{"access_token": "two words 7"}', "credential", "two words 7"),
    ("John Smith, 12 Baker Street, London", "name", "John Smith"),
    ("John Smith, 12 Baker Street, London", "address", "12 Baker Street"),
    ("hello, my name is Zbigniew Kowalski.", "name", "Zbigniew Kowalski"),
    ("Gestern kam Frau Müller vorbei", "name", "Frau Müller"),
    ("Regards,\nQ. X. Vandermeer", "name", "Q. X. Vandermeer"),
    ("wohnt in der Lindenstraße 7b, Köln", "address", "Lindenstraße 7b"),
    ("Vive en Calle de Alcalá 45", "address", "Calle de Alcalá 45"),
]
CLEAN = [
    "commit 3f2a9c0e1b7d4856a1c2e3f405162738495a6b7c fixed it", "the password is required",
    "password: required", "the secret is patience", "token_count=51200",
    "uuid 550e8400-e29b-41d4-a716-446655440000", "Der Hund und Die Katze", "In New York the Central Park",
    "The White House in Washington State", "on 12 May Way back", "Apache License", "In 2020 Main Street",
]


def plain(text, weights):
    """All spans that the method adds, one candidate after another."""
    text = text or ""
    taken = [s for spans in brute.personal_data(text).values() for s in spans]
    out = {}
    for kind, (lead, pattern) in CANDIDATES.items():
        spans, last = [], 0
        for m in regex.finditer(pattern, text):
            start = m.start() + (len(regex.match(lead, m[0])[0]) if lead and regex.match(lead, m[0]) else 0)
            seen = text[last:start][-40:] + SEEN + text[start : m.end()]
            votes = []
            for in_favour, against in LABELERS[kind]:
                no = bool(regex.search(against, seen))
                votes += [not no and bool(regex.search(in_favour, seen)), no]
            odds = weights[kind][0] + np.dot(weights[kind][1:], [*votes, m.end() - start >= 16])
            if odds > 0 and start < m.end() and not any(a < m.end() and start < b for a, b in taken):
                spans.append((start, m.end()))
            last = m.end()
        out[kind] = spans
        taken += spans
    return out


@pytest.fixture(scope="module")
def texts():
    return [t for t, _, _ in FOUND] + CLEAN + ["Dear Ann Lee, password=x1y2z3 " * 300, "A" * 5000, "Ab " * 2000,
                                              "password " * 5000, 'token="' * 3000]


def test_added_spans_equal_a_plain_search(documents, texts):
    rows = [r for r in ODD if len(r[1] or "") < 1000] + [(100 + i, t) for i, t in enumerate(texts)]
    docs = personal_data.candidates(documents(rows))
    weights = personal_data.fit(docs)
    got = sorted((str(r[0]), str({k: [tuple(s) for s in r[k]] for k in CANDIDATES}))
                 for r in personal_data.find_personal_data(docs, weights).collect())
    assert got == sorted((str(i), str(plain(t, weights))) for i, t in rows)


@pytest.mark.parametrize("learned_from", ["nothing", "prose", "credentials"])
def test_names_addresses_and_credentials(documents, learned_from):
    """Whatever the corpus holds, the labelers keep their sense."""
    corpus = {"nothing": [], "prose": ["Ein Guter Morgen. Big Words Here."] * 500,
              "credentials": ['token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'] * 200}[learned_from]
    weights = personal_data.fit(personal_data.candidates(documents([*enumerate(corpus)] or [(1, None)])))
    rows = [*enumerate([t for t, _, _ in FOUND] + CLEAN)]
    found = {r[0]: r for r in personal_data.find_personal_data(
        personal_data.candidates(documents(rows)), weights).collect()}
    for i, (text, kind, value) in enumerate(FOUND):
        assert value in [text[s.start : s.end] for s in found[i][kind]], text
    for i, text in enumerate(CLEAN, len(FOUND)):
        assert not any(found[i][k] for k in CANDIDATES), text
