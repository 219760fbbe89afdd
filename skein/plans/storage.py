"""Jobs over a folder tree of files: inventory, usage per folder, text corpus, visit logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.times import parse_compact_time
from skein.session import ensure_utc, fresh_path
from skein.sources import trees
from skein.sources.files import write_parquet


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Path and size of every file of a folder tree, hidden names included."""
    return trees.list_files(spark, folder)


def storage_usage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes at any depth below each folder, and the largest file there.

    Each file counts once for every folder above it, the top folder (``''``)
    included; tasks add up their own files first, so a large tree shuffles one
    row per folder and task.
    """
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda depth: F.array_join(F.slice(parts, 1, depth), "/"))
    largest_first = F.struct((-F.col("size")).alias("order"), "path")
    return trees.list_files(spark, folder).select(F.explode(above).alias("folder"), "path", "size").groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"), F.min(largest_first)["path"].alias("largest_file"),
    )


def text_file_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``.txt`` file (any letter case) of a folder tree as a document with title and content."""
    files = trees.list_files(spark, folder).where(F.lower("path").endswith(".txt"))
    return trees.read_texts(files, folder).select("path", F.substring_index("path", "/", -1).alias("title"), "content")


def visit_files_import(spark: SparkSession, folder: str) -> DataFrame:
    """Lines ``yyyyMMddHHmmss TAB url`` of the ``.log`` files below ``visits/`` as typed rows.

    Written as one table split by ``ok``: ``ok=true`` holds the typed visits,
    ``ok=false`` is the quarantine of broken lines with their path.  Returns
    both; empty lines are skipped.
    """
    ensure_utc(spark)
    files = trees.list_files(spark, folder).where(F.col("path").startswith("visits/") & F.col("path").endswith(".log"))
    fields = F.split("line", "\t")
    lines = trees.read_text_lines(files, folder).where("line <> ''")
    read = lines.select("path", "line", parse_compact_time(fields[0]).alias("ts"), F.get(fields, F.lit(1)).alias("url"), F.size(fields).alias("n"))
    ok = (F.col("n") == 2) & F.col("ts").isNotNull() & (F.col("url") != "")
    typed = read.withColumn("ok", F.coalesce(ok, F.lit(False))).select(
        "path", "line", "ok", F.when(F.col("ok"), F.col("ts")).alias("ts"), F.when(F.col("ok"), F.col("url")).alias("url"))
    stored = write_parquet(typed, fresh_path(spark, "visit_files"), partition_by=["ok"])
    back = spark.read.schema("path string, line string, ts timestamp, url string, ok boolean").parquet(stored)
    return back.select("path", "line", "ok", "ts", "url")
