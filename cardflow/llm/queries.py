"""Entry points: each runs one operator over its whole table in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm import (
    decontamination, license_scan, line_dedup, near_copies, packing, personal_data, quality_filter,
    quality_rules, token_files, toxicity, warc,
)
from cardflow.llm.common import held_out, stored, table, tokenizer_file
from cardflow.llm.license_texts import NAMES


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, from its significant toxic passages."""
    docs = table(spark, sf_dir, "documents")
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def near_copy_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of near copies of each document, at nine tenths of shared word triples."""
    found = near_copies.near_copies(table(spark, sf_dir, "documents"), n=3, percent=90)
    return found.withColumnRenamed("n_ngrams", "n_shingles")


def web_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    archives = warc.write_archives(table(spark, sf_dir, "pages"))
    return warc.read_archives(archives)


def shared_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the lines that other documents hold too."""
    kept = line_dedup.drop_shared_lines(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(
        F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Base numbers of each document and whether the quality filter keeps it."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return quality_filter.judge(
        docs, quality_filter.log_ratios(docs, table(spark, sf_dir, "labels")))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is good, by rules over its statistics."""
    stats = stored(quality_rules.with_statistics(table(spark, sf_dir, "documents")), "statistics")
    rules = quality_rules.fit(stats, table(spark, sf_dir, "labels"))
    return stats.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        rules.column().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is verbatim benchmark text, and from how many items."""
    found = decontamination.contamination(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Numbers and places of personal data and credentials in each document."""
    candidates = stored(personal_data.candidates(table(spark, sf_dir, "documents")), "personal_data")
    found = personal_data.find_personal_data(candidates, personal_data.fit(candidates))

    def listed(kinds: tuple[str, ...]) -> Column:
        named = lambda k: lambda s: F.concat_ws(":", F.lit(k), s["start"], s["end"])
        return F.array_join(F.concat(*[F.transform(k, named(k)) for k in kinds]), ",")

    base = tuple(personal_data.KINDS)
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed((*base, *personal_data.CANDIDATES)).alias("spans"))


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents into token files and read back where each one lies."""
    index = token_files.write_tokens(table(spark, sf_dir, "documents"), tokenizer_file())
    return token_files.read_tokens(index)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 1024 tokens."""
    return packing.pack_documents(table(spark, sf_dir, "documents"), tokenizer_file())


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of well-known licence names in each document, and all licences it seems to be under."""
    found = license_scan.find_licenses(table(spark, sf_dir, "documents"))
    named = F.filter("licenses", lambda m: F.coalesce(m["name"].isin(list(NAMES)), F.lit(False)))
    labels = lambda m: F.array_join(F.array_sort(F.array_distinct(F.transform(
        m, lambda x: x["label"]))), ",")
    starts = F.transform("named", lambda m: m["start"])
    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.col("named")).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda m: m["share"])), F.lit(0.0)).alias(
            "score"))
