"""Ingest: text lines from a spool folder, and records copied to a table at a capped rate.

A file source picks up only files completed since the last micro-batch and
remembers what it read in the checkpoint.  ``maxFilesPerTrigger`` (files) or,
for a broker source, ``maxOffsetsPerTrigger`` (records) caps each batch; the
file sink commits a batch's files and the checkpoint together, so a restart
neither loses nor repeats records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skein.streaming.runner import run_available


def spool_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``line`` rows from text files dropped into ``folder`` (lines kept as written)."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(F.col("value").alias("line"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """A stream of ``line`` rows read from a text socket (Spark's socket source, for development)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load().select(
        F.col("value").alias("line")
    )


def record_files(spark: SparkSession, folder: str, schema: StructType | str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of message records from Parquet files dropped into ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def record_table(records: DataFrame) -> DataFrame:
    """Records with key and value as UTF-8 text (invalid bytes become U+FFFD)."""
    return records.select(
        "topic", "partition", "offset",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
        "timestamp",
    )


def resume_ingest(records: DataFrame, sink_path: str, checkpoint: str) -> StreamingQuery:
    """Copy a (rate-capped) record stream into a Parquet table; rerun to continue after a stop."""
    return run_available(record_table(records), checkpoint, "append", sink_path=sink_path)
