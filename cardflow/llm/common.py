"""Helpers that the text operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.session import work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACES = " \t\n\x0b\x0c\r"

# Byte tables for bytes.translate: A-Z to a-z, and the same with every ASCII byte that is
# neither a letter nor a digit turned into a space.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
WORDS_ASCII = bytes(
    32 if b < 48 or 58 <= b < 65 or 91 <= b < 97 or 123 <= b < 128 else LOWER_ASCII[b]
    for b in range(256)
)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage and survives lost executors: later reads come from the files.
    """
    path = work_dir(df.sparkSession, "llm", name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that one job writes to the shared work folder and deletes once they have served.

    Only tables that this object wrote can be dropped, each after every table derived from it
    is stored; what the job's result still reads stays.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root = spark, work_dir(spark, "llm", job, unique=True)
        self.names: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``stored``, under a name that is new to this job."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self.names.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            self.names.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Text that is all ASCII takes the fast path of ``lower``."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``(doc_id, label)`` of at most ``limit`` labelled documents that are not held out.

    The choice follows a hash of the id, so it is the same in every run. The limit bounds
    what is broadcast to pick the training texts.
    """
    rows = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("doc_id"))
    )
    return (
        rows.groupBy("doc_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )


def text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes``, or one very long row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        step = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
