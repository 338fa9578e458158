"""Hard negatives: for an anchor and a positive, the rows of other labels that score almost as high.

Vectors are put in the order of a Hilbert curve and stored in blocks, each with the least and the
greatest value of every dimension. From these, interval arithmetic bounds the score that an
anchor can reach in a block, and only blocks that may fall into one of its score windows are read
for it. Anchors meet blocks on a grid, so a task holds one block and a bounded number of anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.common import Scratch

LIMIT = 1 << 22  # greatest scaled component, so that scores stay exact
VECTORS = "vec_id long, label int, size int, curve binary, vector binary"
BLOCKS = ("block long, size int, low binary, high binary, ids binary, labels binary, "
          "vectors binary")


def curve_keys(classes: np.ndarray) -> list[bytes]:
    """The place of each row of values 0 to 3 on a Hilbert curve through all columns."""
    x = classes.astype(np.uint8).T.copy()
    # Turn and mirror the lower bits by the upper ones, then number the corners by a Gray code.
    for row in x:
        swap = np.where(row & 2, 0, (x[0] ^ row) & 1).astype(np.uint8)
        x[0] ^= np.where(row & 2, 1, swap).astype(np.uint8)
        row ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    x ^= (x[-1] >> 1) & 1
    return [k.tobytes() for k in np.packbits(np.concatenate([x >> 1, x & 1]), axis=0).T]


def _classes(vectors: np.ndarray) -> np.ndarray:
    """Each component as one of four classes by its size against the mean size in its row."""
    size = np.sqrt((vectors.astype(float) ** 2).mean(axis=1, keepdims=True))
    return sum((vectors > cut * size).astype(np.uint8) for cut in (-0.67, 0, 0.67))


def _scaled(rows: DataFrame, vector: str, scale: float) -> DataFrame:
    """Rows that take part, their components as whole numbers, with their place on the curve."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(2).offsets.to_numpy())
            values = np.floor(scale * batch.column(2).flatten().to_numpy(zero_copy_only=False))
            ends = np.cumsum(sizes)
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                x = values[(ends[at] - size)[:, None] + np.arange(size)]
                ok = (np.abs(x) <= LIMIT).all(axis=1)
                x, at = x[ok].astype("<i4"), at[ok]
                if not len(at):
                    continue
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)),
                     pa.array(np.full(len(at), size, np.int32)), pa.array(curve_keys(_classes(x)), pa.binary()),
                     pa.array([r.tobytes() for r in x], pa.binary())],
                    ["vec_id", "label", "size", "curve", "vector"])

    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(vector) > 0) & (
        F.forall(vector, lambda x: x.isNotNull()))
    return rows.where(whole).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"),
        F.col(vector).cast("array<double>").alias("vector")).mapInArrow(run, VECTORS)


def _blocks(rows: DataFrame, count: int, block_rows: int) -> DataFrame:
    """Blocks of at most ``block_rows`` neighbours on the curve, equal rows counted once.

    Inside a block rows lie by id, so the first of equal scores has the smallest id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block, held, last = TaskContext.get().partitionId() << 32, [], None

        def cut() -> pa.RecordBatch:
            ids, labels, _, _, vectors = zip(*sorted(held), strict=True)
            x = np.frombuffer(b"".join(vectors), "<i4").reshape(len(ids), -1)
            row = (block, x.shape[1], x.min(axis=0).tobytes(), x.max(axis=0).tobytes(),
                   np.array(ids, "<i8").tobytes(), np.array(labels, "<i4").tobytes(), x.tobytes())
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True))], schema)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row == last:
                    continue
                if held and (len(held) == block_rows or row[2] != held[0][2]):
                    yield cut()
                    block, held = block + 1, []
                held.append(row)
                last = row
        if held:
            yield cut()

    schema = pa.schema([("block", pa.int64()), ("size", pa.int32())] + [
        (n, pa.binary()) for n in ("low", "high", "ids", "labels", "vectors")])
    order = ("size", "curve", "vec_id", "label", "vector")
    # The id is part of the range, so that many equal vectors do not meet in one task.
    return rows.repartitionByRange(max(1, -(-count // block_rows)), *order[:3]).sortWithinPartitions(
        *order).mapInArrow(run, BLOCKS)


def _best(scores: np.ndarray, fits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest fitting scores of each row, the first column on ties."""
    if k < scores.shape[1] and np.count_nonzero(fits) > 64 * len(scores):
        worst = np.partition(np.where(fits, scores, -np.inf), -k, axis=1)[:, -k]
        fits = fits & (scores >= worst[:, None])
    row, column = np.nonzero(fits)
    by = np.lexsort((column, -scores[row, column], row))
    row, column = row[by], column[by]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _search(blocks: DataFrame, anchors: DataFrame, k: int, low: int, chunk: int) -> DataFrame:
    """``(anchor_id, goal, vec_id, score)``: the best ``k`` rows of each anchor in all blocks.

    Without ``goals`` these are rows of the anchor's label. With them, for each goal, rows of
    other labels that score at least ``low`` percent of it and at most as much.
    """
    n = -(-anchors.count() // chunk) or 1
    maps = _zone_maps(blocks)

    def reads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The blocks that each anchor must read, by the bounds of its scores there."""
        for batch in batches:
            sizes, goals = batch.column(2).to_pylist(), batch.column(4).to_pylist()
            chosen = []
            for size, vector, wanted in zip(sizes, batch.column(3).to_pylist(), goals, strict=True):
                ids, least, most = maps.get(size, ([], None, None))
                if len(ids) and wanted is not None and least is not None:
                    x = np.frombuffer(vector, "<i4").astype(float)
                    up, down = np.maximum(x, 0), np.minimum(x, 0)
                    top, bottom = most @ up + least @ down, least @ up + most @ down
                    ids = ids[np.any([(100 * top >= low * g) & (bottom <= g) for g in wanted], axis=0)]
                chosen.append(list(ids))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(chosen, pa.list_(pa.int64()))], [*batch.schema.names, "reads"])

    def score(key: tuple, block: pa.Table, near: pa.Table) -> pa.Table:
        out: list[list] = [[], [], [], []]
        if block.num_rows and near.num_rows:
            b = block.to_pylist()[0]
            ids, labels = np.frombuffer(b["ids"], "<i8"), np.frombuffer(b["labels"], "<i4")
            rows = np.frombuffer(b["vectors"], "<i4").reshape(len(ids), -1)
            step = max(1, 4_000_000 // len(ids))
            for at in range(0, near.num_rows, step):
                part = near.slice(at, step).to_pydict()
                own = np.frombuffer(b"".join(part["vector"]), "<i4").reshape(-1, rows.shape[1])
                largest = rows.shape[1] * int(np.abs(rows).max()) * int(np.abs(own).max())
                kind = float if largest < 1 << 53 else np.int64  # exact either way
                scores = own.astype(kind) @ rows.astype(kind).T
                anchor, label = np.array(part["vec_id"]), np.array(part["label"])
                same = labels == label[:, None]
                if part["goals"][0] is None:
                    wanted = [(None, same & (ids != anchor[:, None]))]
                else:
                    wanted = []
                    for j in range(max(map(len, part["goals"]))):
                        # Anchors with fewer goals get an empty window.
                        goal = np.array([g[j] if j < len(g) else -1 for g in part["goals"]])
                        least = -(-low * goal // 100)
                        wanted.append((goal, ~same & (scores >= least[:, None])
                                       & (scores <= goal[:, None]) & (goal >= 0)[:, None]))
                for goal, fits in wanted:
                    r, c = _best(scores, fits, k)
                    out[0] += anchor[r].tolist()
                    out[1] += [None] * len(r) if goal is None else goal[r].tolist()
                    out[2] += ids[c].tolist()
                    out[3] += scores[r, c].astype(np.int64).tolist()
        return pa.table([pa.array(x, pa.int64()) for x in out],
                        ["anchor_id", "goal", "vec_id", "score"])

    slots = F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("slot")
    pairs = anchors.mapInArrow(
        reads, "vec_id long, label int, size int, vector binary, goals array<long>, reads array<long>")
    pairs = pairs.select("vec_id", "label", "vector", "goals", F.explode("reads").alias("block"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias("slot"))
    dealt = blocks.select("block", "ids", "labels", "vectors", slots)
    found = dealt.groupBy("block", "slot").cogroup(pairs.groupBy("block", "slot")).applyInArrow(
        score, "anchor_id long, goal long, vec_id long, score long")
    first = Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


def _zone_maps(blocks: DataFrame, max_bytes: int = 64 << 20) -> dict[int, tuple]:
    """Per vector size the block ids and their least and greatest values.

    Above ``max_bytes`` only the ids come to the driver, and every anchor reads every block.
    """
    total = blocks.agg(F.sum(F.lit(16) * F.col("size"))).first()[0] or 0
    columns = ["block", "size"] + (["low", "high"] if total <= max_bytes else [])
    found: dict[int, list] = {}
    for row in blocks.select(*columns).collect():
        found.setdefault(row.size, []).append(row)
    out = {}
    for size, rows in found.items():
        values = [np.frombuffer(b"".join(r[c] for r in rows), "<i4").reshape(-1, size).astype(float)
                  for c in columns[2:]]
        out[size] = (np.array([r.block for r in rows]), *(values or [None, None]))
    return out


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, vector: str = "embedding", positives: int = 5,
    negatives: int = 5, low: int = 80, scale: float = 1.0, block_rows: int = 4096,
    anchor_chunk: int = 20_000,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``. Components are multiplied by ``scale``
    and rounded down; a score is the inner product of two rows, ties go to the smaller id. The
    positives of an anchor are its best other rows of the same label, and the negatives of a
    positive the best rows of other labels with ``low`` to 100 percent of its score.

    Rows without an id, label or vector, or with a null, non-finite or very large component
    (above 4194304 once scaled) take no part. Equal rows count once, and only vectors of equal
    length are compared. Of several rows with one anchor's id the smallest is the anchor.
    """
    scratch = Scratch(vectors.sparkSession, "hard_negatives")
    count = vectors.count()
    # Few enough blocks for their zone maps to stay small, as long as a block fits into a task.
    block_rows = min(max(block_rows, count // 8192), 131_072)
    blocks = scratch.store(_blocks(_scaled(vectors, vector, scale), count, block_rows), "blocks")
    anchors = scratch.store(
        _scaled(vectors.where(is_anchor), vector, scale).groupBy("vec_id").agg(
            F.min(F.struct("label", "size", "vector")).alias("a")).select(
            "vec_id", "a.*", F.lit(None).cast("array<long>").alias("goals")), "anchors")
    near = scratch.store(_search(blocks, anchors, positives, low, anchor_chunk), "positives").select(
        F.col("anchor_id").alias("of"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"))
    goals = near.groupBy("of").agg(F.collect_set("positive_score").alias("goals"))
    aimed = scratch.store(anchors.drop("goals").join(goals, F.col("vec_id") == F.col("of")).drop(
        "of"), "aimed")
    found = _search(blocks, aimed, negatives, low, anchor_chunk)
    out = scratch.store(near.join(found, (F.col("of") == F.col("anchor_id")) & (
        F.col("positive_score") == F.col("goal"))).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score")), "negatives")
    scratch.drop("blocks", "anchors", "positives", "aimed")
    return out
