"""Toxic passages by maximum-scoring segment search.

Words and word beginnings carry log-odds of toxic against clean text, with a Dirichlet prior in
proportion to their counts in the whole corpus. Other words cost a little, so a passage ends where toxic words stay
away. One pass over a text finds every maximal segment, and extreme-value statistics say how
unlikely such segments are in a clean text of that length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.common import WORDS_ASCII, labelled_sample, text_batches


@dataclass(frozen=True)
class Model:
    """Scores of toxic words, the cost of any other word, and the two constants of the
    extreme-value distribution of segment scores in clean text."""

    words: dict[bytes, float]
    cost: float
    rate: float
    scale: float


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORDS_ASCII).split()


def _forms(word: bytes) -> tuple[bytes, ...]:
    """A word and its beginnings, which its inflected and compound forms share."""
    return word, word[:4] + b"-", word[:6] + b"-"


class _Forms(dict):
    """The forms of a word that lie in a vocabulary, worked out when the word is first met."""

    def __init__(self, vocabulary: frozenset | None):
        self.vocabulary = vocabulary

    def __missing__(self, word: bytes) -> tuple[bytes, ...]:
        if len(self) > 1_000_000:
            self.clear()
        forms = _forms(word)
        if self.vocabulary is not None:
            forms = tuple(f for f in forms if f in self.vocabulary)
        self[word] = forms
        return forms


class _Scores(dict):
    """The best score of any form of a word, worked out when the word is first met."""

    def __init__(self, words: dict[bytes, float]):
        self.words = words

    def __missing__(self, word: bytes) -> float:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = best = max(self.words.get(f, 0.0) for f in _forms(word))
        return best


def _count_words(
    docs: DataFrame, classes: dict | None = None, vocabulary: frozenset | None = None
) -> DataFrame:
    """``(label, word, n)``: how many documents hold each word, or each of ``vocabulary``.

    A word counts once in a document, so one that repeats it says no more than any other. An
    empty word carries the sum over all words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        known = _Forms(vocabulary)
        for batch in text_batches(batches):
            ids, texts = (c.to_pylist() for c in batch.columns)
            for doc_id, text in zip(ids, texts, strict=True):
                words, of = set(_words(text)), counts[classes[doc_id] if classes else 0]
                of[b""] += len(words)
                of.update({f for found in map(known.__getitem__, words) for f in found})
        rows = [(k, w, n) for k, c in counts.items() for w, n in c.items()]
        for at in range(0, len(rows), 100_000):
            label, word, n = zip(*rows[at : at + 100_000], strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(label, pa.int32()), pa.array(word, pa.binary()), pa.array(n, pa.int64())],
                ["label", "word", "n"])

    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(count, "label int, word binary, n long")
        .groupBy("label", "word").agg(F.sum("n").alias("n"))
    )


def fit(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_words: int = 50_000,
    prior: float = 50_000, certainty: float = 4.0, least: float = 3.0, cost: float = 0.05,
) -> Model:
    """Learn word scores from at most ``max_labelled`` documents marked in ``labels.toxic``.

    The prior counts the words of every document. A word scores when its log-odds lie
    ``certainty`` standard deviations above zero and are at least ``least``. Of equal texts only
    one is learned from. ``max_words`` bounds the candidates: words seen in most toxic texts.
    Without toxic examples no word scores.
    """
    classes = {r[0]: r[1] for r in labelled_sample(labels, "toxic", max_labelled).collect()}
    if not any(classes.values()):
        return Model({}, cost, 1.0, 1.0)
    ids = docs.sparkSession.createDataFrame([(i,) for i in classes], "doc_id long")
    sample = docs.join(F.broadcast(ids), "doc_id", "left_semi")  # at most max_labelled ids
    sample = sample.withColumn("digest", F.md5(F.col("text").cast("binary"))).select(
        "doc_id", "text", "digest").dropDuplicates(["digest"])
    by_word = _count_words(sample, classes).groupBy("word").agg(
        F.sum(F.expr("if(label = 1, n, 0)")).alias("toxic"),
        F.sum(F.expr("if(label = 0, n, 0)")).alias("clean"))
    total = by_word.where("octet_length(word) = 0").first()
    if total is None or not total["toxic"]:
        return Model({}, cost, 1.0, 1.0)
    seen = by_word.where("toxic > 1 AND octet_length(word) > 0").orderBy(
        F.desc("toxic"), "word").limit(max_words).collect()
    corpus = {
        bytes(r["word"]): r["n"]
        for r in _count_words(docs, vocabulary=frozenset(bytes(r["word"]) for r in seen)).collect()
    }
    n_corpus, words, chance = max(corpus.pop(b"", 1), 1), {}, 0.0
    for row in seen:
        word = bytes(row["word"])
        a = prior * max(corpus.get(word, 0), 1) / n_corpus
        toxic, clean = row["toxic"] + a, row["clean"] + a
        odds = math.log(toxic / (total["toxic"] + prior - toxic)) - math.log(
            clean / (total["clean"] + prior - clean))
        if odds > max(least, certainty * math.sqrt(1 / toxic + 1 / clean)):
            words[word] = odds
            chance += clean / (total["clean"] + prior)
    if not words:
        return Model({}, cost, 1.0, 1.0)
    rate = _rate(words, chance, cost)
    model = Model(words, cost, rate, rate * cost)
    # The theory takes words to be independent. Clean examples show by how much it is off: one in
    # a thousand of them may reach a score of a half.
    reached = [r[1] for r in score(sample, model).select("doc_id", "score").collect()
               if not classes[r[0]]]
    tail = np.quantile(reached, 0.999, method="higher") if reached else 0.0
    excess = -math.log(-math.log(min(tail, 1 - 1e-12))) if tail > 0.5 else 0.0
    return Model(words, cost, rate, rate * cost * math.exp(excess))


def _rate(words: dict[bytes, float], chance: float, cost: float) -> float:
    """The positive root of E[exp(rate * score)] = 1 over clean text, by bisection.

    ``chance`` is the share of scoring words in clean text, spread evenly over them.
    """
    scores = np.array(list(words.values()))
    over = lambda x: chance * np.exp(x * scores).mean() + (1 - chance) * math.exp(-x * cost) - 1
    low, high = 1e-6, 1.0
    while over(high) < 0 and high < 50:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if over(middle) < 0 else (low, middle)
    return high


def segments(scores: list[tuple[int, float]], cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as ``(first, last, score)``, in linear time.

    ``scores`` lists the places and scores of scoring words; every other place costs ``cost``.
    Candidates are kept with the running totals before and after them; a new one absorbs
    earlier ones as long as that raises its score. Each also keeps the place of the nearest
    earlier one with a smaller total before it, so a search skips all that lie between.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, totals, nearest smaller
    gained = 0.0
    for n, (place, score) in enumerate(scores):
        before = gained - cost * (place - n)
        gained += score
        first, last, after = place, place, gained - cost * (place - n)
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= after:
                break
            first, _, before, _, smaller = found[k]
            del found[k:]
            k = smaller
        found.append((first, last, before, after, k))
    return [(a, b, after - before) for a, b, before, after, _ in found]


def score_text(
    text: str | None, model: Model, scores: _Scores
) -> tuple[float, list[tuple[int, int, float]]]:
    """The score of a whole text and its significant passages, as first and last word.

    The score is the chance that a clean text of this length holds less: 0 when no word scores,
    as in an empty text.
    """
    words = _words(text)
    hits = [(i, s) for i, s in enumerate(map(scores.__getitem__, words)) if s]
    if not hits:
        return 0.0, []
    expected = math.log(max(model.scale * len(words), 1e-9))
    passages = segments(hits, model.cost)
    excess = [(a, b, model.rate * s - expected) for a, b, s in passages]
    significant = [x for x in excess if x[2] > 0]
    total = sum(x[2] for x in significant) or max(x[2] for x in excess)
    return math.exp(-math.exp(min(-total, 700))), significant


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, passages`` of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most max_words words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scores = _Scores(model.words)
        passage = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())])
        for batch in text_batches(batches):
            values, found = [], []
            for text in batch.column(1).to_pylist():
                value, passages = score_text(text, model, scores)
                values.append(value)
                found.append([dict(zip(("first", "last", "score"), p, strict=True)) for p in passages])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values, pa.float64()), pa.array(found, pa.list_(passage))],
                ["doc_id", "score", "passages"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double, passages array<struct<first:long,last:long,score:double>>")
