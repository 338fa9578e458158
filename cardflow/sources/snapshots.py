"""Reading marts back from published JSON snapshots."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.functions.numbers import number_or_zero
from cardflow.model import MART_NAMES, MART_SCHEMAS


def import_snapshot(spark: SparkSession, snapshot: str, out: str) -> DataFrame:
    """Write the marts of a JSON snapshot as typed tables under ``out`` and total their measures.

    Numbers may arrive as numbers or as text; whatever is neither counts as 0. Returns ``mart,
    month, measure, rows, total``.
    """
    totals = []
    for mart in MART_NAMES:
        fields = T.StructType.fromDDL(MART_SCHEMAS[mart]).fields
        measures = [f.name for f in fields if isinstance(f.dataType, T.NumericType)
                    and f.name != "product_id"]
        as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in fields])
        raw = spark.read.schema(as_text).json(os.path.join(snapshot, mart))
        typed = raw.select(*[
            (number_or_zero(f.name) if f.name in measures else F.col(f.name)).cast(f.dataType).alias(
                f.name) for f in fields])
        typed.write.parquet(os.path.join(out, mart))
        stored = spark.read.schema(MART_SCHEMAS[mart]).parquet(os.path.join(out, mart))
        sums = F.array(*[F.struct(F.lit(m).alias("measure"), F.count("*").alias("rows"),
                                  F.sum(m).cast("double").alias("total")) for m in measures])
        totals.append(stored.groupBy("month").agg(sums.alias("sums")).select(
            F.lit(mart).alias("mart"), "month", F.inline("sums")))
    return reduce(DataFrame.unionByName, totals)
