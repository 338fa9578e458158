"""Licence scan with a positional index of rare words.

Every licence text is known by its rarest words, judged by how many documents hold them, and
their places in it. A document's own words are looked up there. Where several of one text's
rare words stand in a document at the distances they have in that text, the words around are
compared with it and its key phrases must be there word for word.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.common import WORDS_ASCII, text_batches
from cardflow.llm.license_texts import NAMES, NOTICES, OTHER_NAMES


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORDS_ASCII).split()


def _default_texts() -> list[tuple[str, str, list[str]]]:
    return [(label, name, [name]) for name, label in {**NAMES, **OTHER_NAMES}.items()] + NOTICES


def word_rarity(docs: DataFrame, texts: list[tuple[str, str, list[str]]]) -> dict[bytes, float]:
    """The inverse document frequency, over all of ``docs``, of every word in licence ``texts``.

    Only counts of these words come to the driver, so their number does not grow with ``docs``.
    """
    known = frozenset(w for _, text, _ in texts for w in _words(text))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in text_batches(batches):
            held[b""] += batch.num_rows
            for text in batch.column(0).to_pylist():
                held.update(known.intersection(_words(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())],
            ["word", "n"])

    counts = dict(map(tuple, docs.select("text").mapInArrow(count, "word binary, n long")
                      .groupBy("word").agg(F.sum("n")).collect()))
    total = counts.get(b"", 0)
    return {w: math.log((total + 2) / (counts.get(w, 0) + 1)) for w in known}


class LicenseIndex:
    """Postings of the ``rare`` rarest words of each text: ``word -> (text, place in it)``.

    A text that is its own key phrase is found by its rarest word alone.
    """

    def __init__(self, texts: list[tuple[str, str, list[str]]], rarity: dict[bytes, float],
                 rare: int = 8, least_share: float = 0.7):
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.texts, self.least_share = [], least_share
        for label, text, phrases in texts:
            words, keys = _words(text), [_words(p) for p in phrases]
            whole = keys == [words]
            first = {w: i for i, w in reversed(list(enumerate(words)))}
            rarest = sorted(first, key=lambda w: (-rarity[w], w))[: 1 if whole else rare]
            for word in rarest:
                self.postings[word].append((len(self.texts), first[word]))
            # An edited copy keeps a quarter of the rare words at the right distances somewhere.
            self.texts.append((label, words, keys, text if whole else None,
                               max(1, len(rarest) // 4), {w: rarity[w] for w in first}))

    def _share(self, words: list[bytes], start: int, text: tuple) -> float:
        """How much of a text stands near ``start``, rare words weighing more; 0 if not enough."""
        _, own, keys, name, _, weights = text
        if name:
            return float(start >= 0 and words[start : start + len(own)] == own)
        slack = len(own) // 4
        near = words[max(0, start - slack) : max(0, start + len(own) + slack)]
        line = b" " + b" ".join(near) + b" "
        if not all(b" " + b" ".join(k) + b" " in line for k in keys):
            return 0.0
        here = set(near)
        share = sum(x for w, x in weights.items() if w in here) / sum(weights.values())
        return share if share >= self.least_share else 0.0

    def find(self, words: list[bytes]) -> list[tuple]:
        """``(label, name, start, length, share)`` of every licence text in a document's words.

        ``start`` counts words. ``name`` is a short name as given, or None for a notice. An edited
        notice is reported once, where it fits best.
        """
        votes: Counter = Counter()
        postings = self.postings
        for at, word in [(i, w) for i, w in enumerate(words) if w in postings]:
            for text, place in postings[word]:
                votes[text, at - place] += 1
        found: list[tuple] = []
        last: tuple = ()
        for (k, start), n in sorted(votes.items()):
            text = self.texts[k]
            if n < text[4] or not (share := self._share(words, start, text)):
                continue
            match = (text[0], text[3], max(start, 0), len(text[1]), share)
            if not text[3] and last and last[0] == k and start < last[1] + len(text[1]) // 2:
                if share > found[-1][4]:
                    found[-1] = match
                continue
            found.append(match)
            last = (k, start)
        return sorted(found, key=lambda m: (m[2], m[0], m[3]))


MATCHES = "array<struct<label:string,name:string,start:long,length:long,share:double>>"


def find_licenses(
    docs: DataFrame, texts: list[tuple[str, str, list[str]]] | None = None
) -> DataFrame:
    """``doc_id, n_words, licenses`` of every row: where licence names and notices stand.

    ``texts`` lists ``(label, text, key phrases)``; by default those of ``license_texts``.
    Words are runs of letters and digits, A-Z in lower case. A null text has no words.
    """
    texts = texts or _default_texts()
    index = LicenseIndex(texts, word_rarity(docs, texts))
    match = pa.struct([("label", pa.string()), ("name", pa.string()), ("start", pa.int64()),
                       ("length", pa.int64()), ("share", pa.float64())])
    names = [f.name for f in match]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            counts, found = [], []
            for text in batch.column(1).to_pylist():
                words = _words(text)
                counts.append(len(words))
                found.append([dict(zip(names, m, strict=True)) for m in index.find(words)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(match))],
                ["doc_id", "n_words", "licenses"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, f"doc_id long, n_words long, licenses {MATCHES}")
