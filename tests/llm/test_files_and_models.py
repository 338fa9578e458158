import io
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cardflow.llm import packing, quality_rules, queries, token_files, toxicity, warc
from cardflow.llm.common import table, tokenizer_file
from cardflow.llm.tokens import Encoder
from tests.conftest import data_dir
from tests.llm.conftest import ODD


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoder_equals_the_library(plain):
    rng = random.Random(3)
    letters = "ab Ab1é ,.'s't  \n\t\r\x85\xa0\x1c\x1f中٣%!-_" + chr(0x2028) + chr(0x3000) + "  "
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(15)))
             + rng.choice(["", "'ll,", "<|endoftext|>", "  "]) for _ in range(4000)]
    encoder = Encoder(tokenizer_file(), max_pieces=500)
    for at in range(0, len(texts), 100):
        part = texts[at : at + 100]
        got = [np.frombuffer(x, "<u4").tolist() + [2] for x in encoder.encode_all(part)]
        assert got == [plain(t) for t in part]


def test_plane_files_return_any_range():
    ids = np.random.default_rng(1).integers(0, 2**32, 10_007, dtype=np.uint32)
    out = io.BytesIO()
    writer = token_files.PlaneWriter(out, block_ids=1000)
    for part in np.array_split(ids, 7):
        writer.add(part.tobytes())
    writer.close()
    source = pa.BufferReader(out.getvalue())
    for a, b in ((0, None), (0, 0), (5, 6), (999, 1001), (3000, 10_007)):
        got = list(token_files.read_ids(source, a, b))
        assert np.array_equal(np.concatenate([*got, np.empty(0, "<u4")]), ids[a:b])


def test_token_files_round_trip(documents, plain):
    index = token_files.write_tokens(documents(ODD), tokenizer_file())
    got = sorted(token_files.read_tokens(index, with_ids=True).collect(), key=lambda r: r.start)
    want = sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    start = 0
    for r, (doc_id, text) in zip(got, want, strict=True):
        ids = plain(text)
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc_id, start, len(ids), crc(ids))
        assert r.ids == ids
        start += len(ids)


def packed(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_packing_places_every_piece(documents, plain):
    rows = packing.pack_documents(documents(ODD), tokenizer_file(), 64).collect()
    packed(rows, 64)
    texts = Counter(tuple(plain(t)) for _, t in ODD)
    assert sum(r.length for r in rows) == sum(len(t) * n for t, n in texts.items())
    by_doc = {i: plain(t) for i, t in ODD if i not in (None, 13)}
    for r in rows:
        if r.doc_id in by_doc:
            assert r.ids_crc32 == crc(by_doc[r.doc_id][r.start : r.start + r.length])
            assert r.piece == 0 or r.length == 64


def test_packing_needs_hardly_more_than_the_least(spark):
    rows = queries.packed_sequences(spark, data_dir("sf0.01")).collect()
    assert packed(rows, 1024) <= 1.01 * sum(r.length for r in rows) / 1024 + 1


def test_fullest_combination_is_the_best():
    rng = random.Random(4)
    for _ in range(200):
        counts = Counter(rng.randrange(1, 30) for _ in range(rng.randrange(1, 8)))
        chosen = packing.fullest(counts, 30)
        assert all(chosen[n] <= counts[n] for n in chosen)
        first = max(counts)
        rest = list((counts - Counter([first])).elements())
        sums = {0}
        for n in rest:
            sums |= {s + n for s in sums}
        assert sum(n * k for n, k in chosen.items()) == first + max(
            s for s in sums if s + first <= 30)


PAGES = [(1, "http://a/ b\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""),
         (5, "u", "\r\n\r\n" * 9), (None, "u", "alone"), (6, "u", "x" * 3_000_000), (7, "u", "<p>é</p>"),
         (8, "u", "again"), (8, "u", "again")]


@pytest.mark.parametrize("least", [0, 5])
def test_archives_round_trip(spark, least):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    archives = warc.write_archives(pages, least, max_file_bytes=200)
    assert archives.count() > 1
    got = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes)
           for r in warc.read_archives(archives).collect()}
    size = lambda html: len((html or "").encode())
    first = defaultdict(int)
    for i, _, html in PAGES:
        first[html or ""] = max(first[html or ""], i or 0)
    want = set()
    for i, _, html in PAGES:
        to = first[html or ""] if size(html) >= least else i
        to = None if to == (i or 0) or i is None else to
        want.add((i, "response" if to is None else "revisit", to, size(html)))
    assert got == want


def test_archive_reader_finds_damage():
    good = warc.record(1, "u", b"payload " * 99, None) + warc.record(2, "u", b"", 1)
    found = list(warc.read_records(io.BytesIO(good), with_payload=True))
    assert [r["payload"] for r in found] == [b"payload " * 99, b""]
    with pytest.raises((EOFError, ValueError, zlib.error)):
        list(warc.read_records(io.BytesIO(good[:-12])))
    with pytest.raises((EOFError, ValueError, zlib.error)):
        list(warc.read_records(io.BytesIO(good[:150] + b"\0\0" + good[152:])))


def test_segments_are_maximal():
    rng = random.Random(6)
    for _ in range(300):
        size, cost = 12, 1.0
        hits = sorted(rng.sample(range(size), 5))
        scores = [(i, rng.choice([0.5, 1.5, 2.5])) for i in hits]
        values = [dict(scores).get(i, -cost) for i in range(size)]

        def split(a, b):  # the best segment, then what lies left and right of it
            best = max(((sum(values[i:j]), i - j, -i) for i in range(a, b) for j in range(i + 1, b + 1)),
                       default=(0, 0, 0))
            if best[0] <= 0:
                return []
            i = -best[2]
            j = i - best[1]
            return [*split(a, i), (i, j - 1, best[0]), *split(j, b)]

        got = toxicity.segments(scores, cost)
        assert sum(s for *_, s in got) == pytest.approx(sum(s for *_, s in split(0, size)))
        assert all(s == pytest.approx(sum(values[a : b + 1])) for a, b, s in got)


def test_many_scattered_hits_take_no_longer_each():
    hits = [(i * 100, 3.0 + i / 1e6) for i in range(100_000)]
    start = time.process_time()
    assert len(toxicity.segments(hits, 0.05)) == len(hits)
    assert time.process_time() - start < 5  # looking back at all earlier hits would take minutes


@pytest.mark.parametrize(("name", "label", "least"), [
    ("toxicity_scores", "toxic", 0.96), ("quality_scores", "quality", 0.98)])
def test_held_out_accuracy(spark, name, label, least):
    folder = data_dir("sf0.1")
    labels = table(spark, folder, "labels")
    rows = getattr(queries, name)(spark, folder).where("held_out").join(labels, "doc_id")
    assert rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_models_take_odd_rows(spark, documents):
    docs = documents(ODD)
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(1, 13)],
                                   "doc_id long, quality int, toxic int")
    scores = toxicity.score(docs, toxicity.fit(docs, labels)).collect()
    assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)
    stats = quality_rules.with_statistics(docs)
    for marked in (labels, labels.where("quality = 1"), labels.limit(0)):
        found = stats.select(quality_rules.fit(stats, marked).column().alias("s")).collect()
        assert len(found) == len(ODD) and all(0 <= r.s <= 1 for r in found)


def test_pipeline_stages_keep_the_columns(spark, documents):
    folder = data_dir("sf0.001")
    docs = documents(ODD)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns and out.count() <= docs.count()


def test_pipeline_packs_what_it_keeps(spark):
    rows = corpus_pipeline.run(spark, data_dir("sf0.001")).collect()
    assert rows and packed(rows, 1024) <= 1.01 * sum(r.length for r in rows) / 1024 + 1
