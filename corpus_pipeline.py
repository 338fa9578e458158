"""From raw documents to packed training sequences.

Five stages: reject documents of low quality, drop lines that many documents share, keep one of
each group of near copies, remove documents that hold benchmark text, and pack the rest. Each
stage works on all that the one before it kept, which is written and read again in between, so
a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm import decontamination, line_dedup, near_copies, packing, quality_rules
from cardflow.llm.common import stored, table, tokenizer_file


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject. Rows with a null id stay."""
    stats = stored(quality_rules.with_statistics(docs), "statistics")
    rules = quality_rules.fit(stats, table(spark, sf_dir, "labels"))
    bad = stored(stats.where(rules.column() < 0.3).select(
        F.col("doc_id").alias("bad_id")).distinct(), "rejected")
    return docs.join(bad, docs["doc_id"] == F.col("bad_id"), "left_anti")


def shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that others share; one that loses every line goes."""
    kept = line_dedup.drop_shared_lines(docs).where("lines.n_dropped < lines.n_lines").drop("lines")
    if "n_chars" in kept.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, a similarity of 0.8."""
    return near_copies.drop_near_copies(docs)


def benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without contamination by the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", quality),
    ("line dedup", shared_lines),
    ("n-gram jaccard join", copies),
    ("benchmark decontamination", benchmark_text),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
