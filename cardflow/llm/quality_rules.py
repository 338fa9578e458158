"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees find conditions that set good and bad documents apart. Every path from a root to
a node is one rule, a conjunction of thresholds. A logistic regression with an L1 penalty keeps
the few rules that matter, and the result is one Spark column expression.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.common import labelled_sample, text_batches

STATS = (
    "words", "chars_per_word", "symbols", "upper", "digits", "punctuation", "bars", "exclamations",
    "odd_word_ends", "repeated_words", "repeated_lines", "words_per_line", "stops_per_word",
)
_DROP = {
    "symbols": b"#$%&*<>|~^_=+\\{}", "upper": bytes(range(65, 91)), "digits": b"0123456789",
    "punctuation": b".,;:?", "bars": b"|", "exclamations": b"!",
}


def statistics(text: str | None) -> tuple[float, ...]:
    """The numbers in ``STATS`` for one text; all 0 without words."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return (0.0,) * len(STATS)
    chars = sum(map(len, words))
    shares = {k: (len(raw) - len(raw.translate(None, drop))) / chars for k, drop in _DROP.items()}
    lines = [line for line in raw.split(b"\n") if line.strip()]
    tails = sum(not 97 <= w[-1] | 32 <= 122 and w[-1] < 128 and w[-1] not in b".,;:?" for w in words)
    return (
        float(len(words)), chars / len(words), *shares.values(), tails / len(words),
        1 - len(set(words)) / len(words), 1 - len(set(lines)) / len(lines),
        len(words) / len(lines), raw.count(b".") / len(words),
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the numbers in ``STATS`` of every row, from whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            rows = zip(*map(statistics, batch.column(1).to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.float64()) for c in rows)], ["doc_id", *STATS])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"{s} double" for s in STATS))


@dataclass(frozen=True)
class Rule:
    """Holds when each named number lies above its lower and not above its upper bound."""

    bounds: tuple[tuple[str, float, float], ...]

    def column(self) -> Column:
        test = F.lit(True)
        for name, low, high in self.bounds:
            if low > -math.inf:
                test &= F.col(name) > low
            if high < math.inf:
                test &= F.col(name) <= high
        return test.cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def column(self) -> Column:
        """The chance that a document is good, over the columns named in ``STATS``."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total += rule.column() * weight
        return 1 / (1 + F.exp(-total))


def tree_rules(root) -> Iterator[Rule]:
    """The rules of one trained tree: the bounds on the way to each node below the root."""
    todo = [(root, {})]
    while todo:
        node, bounds = todo.pop()
        if bounds:
            yield Rule(tuple(sorted((k, *v) for k, v in bounds.items())))
        if node.getClass().getSimpleName() == "InternalNode":
            name, at = STATS[node.split().featureIndex()], float(node.split().threshold())
            low, high = bounds.get(name, (-math.inf, math.inf))
            todo.append((node.leftChild(), bounds | {name: (low, min(high, at))}))
            todo.append((node.rightChild(), bounds | {name: (max(low, at), high)}))


def fit(
    stats: DataFrame, labels: DataFrame, max_labelled: int = 20_000, trees: int = 12,
    depth: int = 3, penalty: float = 0.001,
) -> RuleEnsemble:
    """Learn from at most ``max_labelled`` documents marked in ``labels.quality``.

    With no labels the ensemble gives 0.5, with one kind of label only 0 or 1.
    """
    sample = labelled_sample(labels, "quality", max_labelled)
    rows = stats.join(F.broadcast(sample), "doc_id").coalesce(4).cache()  # max_labelled ids
    kinds = {int(r[0]): r[1] for r in rows.groupBy("label").count().collect()}
    if len(kinds) < 2:
        rows.unpersist()
        return RuleEnsemble({0: -40.0, 1: 40.0}.get(next(iter(kinds), 2), 0.0), ())
    trained = RandomForestClassifier(
        labelCol="label", numTrees=trees, maxDepth=depth, seed=1, subsamplingRate=0.7,
        featureSubsetStrategy="0.6",
    ).fit(VectorAssembler(inputCols=list(STATS), outputCol="features").transform(rows))
    rules = list(dict.fromkeys(
        rule for tree in trained.trees for rule in tree_rules(tree._call_java("rootNode"))))
    if not rules:  # nothing sets the two kinds apart
        rows.unpersist()
        return RuleEnsemble(math.log(kinds[1] / kinds[0]), ())
    names = [f"rule_{i}" for i in range(len(rules))]
    marked = rows.select("label", *[r.column().alias(n) for r, n in zip(rules, names, strict=True)])
    lasso = LogisticRegression(
        labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=60,
    ).fit(VectorAssembler(inputCols=names, outputCol="features").transform(marked))
    rows.unpersist()
    weights = zip(rules, lasso.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(lasso.intercept, tuple((r, w) for r, w in weights if w))
