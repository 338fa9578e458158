"""Writing report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardflow.session import work_dir


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write ``df`` to ``path``, replacing what was there, and return the rows now stored.

    JSON output keeps null fields (as JSON null) and writes text as UTF-8 without escaping
    accents. The count reads the committed table back (Parquet answers it from file
    footers), so it reports what a reader will see.
    """
    writer = df.write.mode("overwrite")
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    writer.format(fmt).save(path)
    return int(df.sparkSession.read.schema(df.schema).format(fmt).load(path).count())


def export_json(df: DataFrame, path: str) -> int:
    """Line-delimited JSON records of ``df`` under ``path``; returns the records written."""
    return write_table(df, path, "json")


def stored_table(df: DataFrame, out: str | None, name: str) -> DataFrame:
    """Write ``df`` to ``out``, which must not exist yet, or to a new folder; read it back."""
    path = out or work_dir(df.sparkSession, name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
