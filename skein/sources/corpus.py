"""Corpus files: blank-line-separated documents whose lines carry a fixed-width prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_paragraph_docs(spark: SparkSession, path: str, prefix_len: int = 23) -> DataFrame:
    """One row per document: records are split at blank lines, each line loses its first
    ``prefix_len`` characters (a shorter line adds nothing) and the rest of the lines are joined
    with no separator.  A last document without a trailing blank line is kept."""
    raw = spark.read.option("lineSep", "\n\n").text(path)
    lines = F.split(F.col("value"), "\n")
    body = F.array_join(F.transform(lines, lambda ln: F.substring(ln, prefix_len + 1, 1 << 30)), "")
    docs = raw.select(
        F.col("_metadata.file_path").alias("file"),
        body.alias("text"),
    )
    return docs.where(F.col("text") != "")
