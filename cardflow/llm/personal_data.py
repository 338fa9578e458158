"""Finding personal data and credentials with patterns and weak supervision.

E-mail addresses, IP addresses, card and phone numbers follow patterns. Credentials, names of
people and street addresses do not: for each of these kinds, three labelers vote on every
candidate, for or against, or abstain. One looks at its form, one knows words, one looks at what
stands before it. Expectation maximisation estimates how reliable each labeler is from the votes
alone, and a classifier trained on the result decides. Everything runs as built-in expressions;
only counts of vote patterns, at most 128 rows for each kind, come to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.personal_words import CANDIDATES, LABELERS, SEEN

# A match starts where no other could have started before: after a character outside its first
# part, or where the last match ended. So long runs of letters or digits are read once.
_EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

_digits = lambda x: F.regexp_replace(x, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    return F.forall(parts, lambda p: (F.char_length(p) < 3) | (
        (F.char_length(p) == 3) & (p <= "255")))


KINDS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    # kind: what a text must hold at least, the pattern, the test of a match
    "email": ("@", _EMAIL, lambda x: F.lit(True)),
    "ip": (".", _IP, _is_ip),
    "card": ("", _CARD, lambda x: F.char_length(_digits(x)).between(16, 19) & F.call_function("luhn_check", _digits(x))),
    "phone": ("+", _PHONE, lambda x: F.char_length(_digits(x)).between(8, 15)),
}


FEATURES = ("form_for", "form_against", "words_for", "words_against", "before_for",
            "before_against", "long")


def _with_matches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and by kind all matches of its pattern, searched once."""
    text = F.col("text")
    every = lambda pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = [F.when(text.contains(must) if must else text.rlike("[0-9][0-9 -]{14}"), every(pattern)).alias(kind)
             for kind, (must, pattern, _) in KINDS.items()]
    found += [every(pattern).alias(kind) for kind, (_, pattern) in CANDIDATES.items()]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *found)


def _steps(kind: str) -> Column:
    """The matches of a kind as ``gap, value, seen``: the characters since the match before, the
    match without its lead, and both the last characters before the value and the value itself.
    Null if there are none."""
    lead, pattern = CANDIDATES[kind] if kind in CANDIDATES else (None, KINDS[kind][1])

    def step(gap: Column, match: Column) -> Column:
        if not lead:
            return F.struct(F.char_length(gap).alias("gap"), match.alias("value"), F.concat(
                F.right(gap, F.lit(40)), F.lit(SEEN), match).alias("seen"))
        first = F.regexp_extract(match, f"^(?:{lead})", 0)
        value = F.substr(match, F.char_length(first) + 1)
        return F.struct(
            (F.char_length(gap) + F.char_length(first)).alias("gap"), value.alias("value"),
            F.concat(F.right(F.concat(F.right(gap, F.lit(40)), first), F.lit(40)), F.lit(SEEN),
                     value).alias("seen"))

    # The text after the last match has no match of its own.
    steps = F.filter(F.zip_with(F.split("text", pattern), kind, step), lambda s: s["value"].isNotNull())
    return F.when(F.size(kind) > 0, steps)


def _spans(kind: str) -> Column:
    """``start, end`` in characters of a kind's matches; for candidates their features too."""
    names = FEATURES if kind in CANDIDATES else ()
    none = F.from_json(F.lit("[]"), f"array<struct<{','.join(f'{n}:int' for n in ('start', 'end', *names))}>>")
    accepted = KINDS[kind][2] if kind in KINDS else lambda value: value != ""

    def add(done: Column, s: Column) -> Column:
        begin = done["at"] + s["gap"]
        end = begin + F.char_length(s["value"])
        features = [f.alias(n) for f, n in zip(_features(kind, s), names, strict=True)] if names else []
        span = F.array(F.struct(begin.alias("start"), end.alias("end"), *features))
        return F.struct(end.alias("at"), F.when(
            accepted(s["value"]), F.concat(done["found"], span)).otherwise(done["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.coalesce(F.aggregate(_steps(kind), start, add)["found"], none)


def _features(kind: str, step: Column) -> list[Column]:
    """The votes of the kind's labelers and whether the value is long, as 0 or 1."""
    votes = []
    for in_favour, against in LABELERS[kind]:
        no = step["seen"].rlike(against)
        votes += [~no & step["seen"].rlike(in_favour), no]
    return [f.cast("int") for f in (*votes, F.char_length(step["value"]) >= 16)]


def reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The chance that each pattern of votes (1, 0 or -1 by labeler) marks a true span.

    A labeler has unknown rates of votes for true and for false spans. A prior that takes
    labelers to be mostly right, and a tenth of the candidates to be true, weighs three times as much
    as all candidates do: a corpus with hardly any true span cannot turn the labelers around.
    """
    cast = np.stack([votes == v for v in (1, 0, -1)], axis=2).astype(float)
    prior_true, prior_false, prior_share = np.array([0.6, 0.38, 0.02]), np.array([0.05, 0.55, 0.4]), 0.1
    true, false, share, n = prior_true, prior_false, prior_share, 3 * counts.sum()
    rates = lambda weight, prior: (np.einsum("n,nlv->lv", weight, cast) + n * prior) / (weight.sum() + n)
    for _ in range(50):
        odds = np.log(share / (1 - share)) + (cast * np.log(true / false)).sum(axis=(1, 2))
        right = 1 / (1 + np.exp(-odds))
        true, false = rates(counts * right, prior_true), rates(counts * (1 - right), prior_false)
        share = ((counts * right).sum() + n * prior_share) / (counts.sum() + n)
    return right


def _weights(found: np.ndarray) -> list[float]:
    """The classifier of one kind, from rows of ``FEATURES`` and how often each was seen."""
    # Every possible pattern is added with a small weight, so unseen ones are judged by the votes.
    every = np.array([(*f, 30 / 2 ** len(FEATURES)) for f in product((0, 1), repeat=len(FEATURES))])
    table = np.vstack([found.reshape(-1, len(FEATURES) + 1), every])
    x, counts = table[:, :-1], table[:, -1]
    goal = reliabilities(np.where(x[:, 1:6:2] > 0, -1, x[:, 0:6:2]), counts)
    counts = 1000 * counts / counts.sum() + 1000 * (np.arange(len(x)) >= len(found)) / len(every)
    x, weights = np.hstack([np.ones((len(x), 1)), x]), np.zeros(len(FEATURES) + 1)
    # No logistic loss bends more than this, so every step lowers it.
    step = np.linalg.inv((x.T * counts) @ x / 4 + 0.1 * np.eye(len(weights)))
    for _ in range(3000):
        guess = 1 / (1 + np.exp(-x @ weights))
        weights += step @ (x.T @ (counts * (goal - guess)) - 0.1 * weights)
    return weights.tolist()


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id`` and by kind the spans that fit its pattern, of every row. Store the result: both
    ``fit`` and ``find_personal_data`` read it, and it is far smaller than the texts."""
    return _with_matches(docs).select("doc_id", *[_spans(k).alias(k) for k in (*KINDS, *CANDIDATES)])


def fit(found: DataFrame) -> dict[str, list[float]]:
    """Weights of the span classifier of each kind: the intercept, then one for each feature.

    Learns from the candidates of all documents, without labels. A kind without candidates is
    judged by the labelers' votes alone.
    """
    weights = {}
    for kind in CANDIDATES:
        rows = found.select(F.explode(kind).alias("c")).groupBy(*[f"c.{n}" for n in FEATURES]).agg(
            F.count("*").alias("n")).orderBy(*FEATURES).collect()
        weights[kind] = _weights(np.array([tuple(r) for r in rows], float))
    return weights


def find_personal_data(found: DataFrame, weights: dict[str, list[float]]) -> DataFrame:
    """``doc_id`` and one array of ``start, end`` for each kind, of every row of ``candidates``.

    Places count characters, the end is exclusive. Kinds are those of ``KINDS``, then
    ``credential``, ``address`` and ``name``, whose spans overlap no span of a kind before them.
    A null text has no spans.
    """
    place = lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"))

    def accepted(kind: str) -> Callable[[Column], Column]:
        return lambda c: weights[kind][0] + sum(
            w * c[n] for w, n in zip(weights[kind][1:], FEATURES, strict=True)) > 0

    rows = found.select("doc_id", *KINDS, *[
        F.transform(F.filter(k, accepted(k)), place).alias(k) for k in CANDIDATES])
    taken = list(KINDS)
    for kind in CANDIDATES:
        rows = rows.withColumn(kind, F.filter(kind, lambda e: ~F.exists(F.concat(*taken), lambda o: (
            o["start"] < e["end"]) & (e["start"] < o["end"]))))
        taken.append(kind)
    return rows
