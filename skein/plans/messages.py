"""Jobs over the dump of the two message topics (``messages``): item events and text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.times import parse_plain_time
from skein.operators.joins import attach_total
from skein.session import fresh_path
from skein.sources import files
from skein.sources.tables import read_table
from skein.streaming import bursts, records, words

# the item whose rapid use is watched: the life potion
LIFE_POTION = "生命药水"
USE_ITEM = "11"


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def item_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 13-field item events; records that cannot be decoded go, with raw bytes, to a quarantine."""
    decoded = records.decode_item_events(messages(spark, data_dir))
    bad = decoded.where(~F.col("ok")).select("partition", "offset", "value", "timestamp")
    files.write_parquet(bad, fresh_path(spark, "item_events", "quarantine"))
    return decoded.select("partition", "offset", "ok", "event_type", "user", "item", "item_id", "event_ts", "delay_s")


def item_events_daily_filter(spark: SparkSession, data_dir: str, day: str = "2026-03-15",
                             event_types: tuple[int, ...] = (11,), items: tuple[str, ...] = (LIFE_POTION,)) -> DataFrame:
    """One day's decoded item events of the given types and items, with their total on every row."""
    ev = records.decode_item_events(messages(spark, data_dir)).where(F.col("ok"))
    hit = ev.where(
        (F.to_date("event_ts") == F.lit(day).cast("date"))
        & F.col("event_type").isin(list(event_types)) & F.col("item").isin(list(items))
    ).select("partition", "offset", "user", "event_ts")
    return attach_total(hit, "total")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.text_lines(messages(spark, data_dir))


def word_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies over the text topic, written as ``word TAB count`` lines to a folder of its own, which nothing was in before."""
    counts = words.word_counts(text_lines(spark, data_dir))
    path = files.write_text(counts, fresh_path(spark, "word_count_lines"))
    back = spark.read.text(path)
    return back.select(
        F.regexp_extract("value", r"(?s)^(.*)\t(\d+)\z", 1).alias("word"),
        F.regexp_extract("value", r"(?s)^(.*)\t(\d+)\z", 2).cast("bigint").alias("count"),
    )


def potion_uses(records_df: DataFrame) -> DataFrame:
    """Life-potion use events: decodable records with at least 13 fields, type '11', a valid time."""
    rows = records.item_fields(records_df)
    f = F.col("_f")
    keep: Column = f.isNotNull() & (F.size(f) >= 13) & (f.getItem(3) == USE_ITEM) & (f.getItem(8) == LIFE_POTION)
    uses = rows.where(keep).select(f.getItem(7).alias("user"), parse_plain_time(f.getItem(12)).alias("event_ts"))
    return uses.where(F.col("event_ts").isNotNull())


def potion_burst_alerts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players using the life potion too fast, computed over the whole topic at once."""
    return bursts.detect_bursts(potion_uses(messages(spark, data_dir))).select(
        "user", "window_start", "window_end", "uses", "avg_gap_ms"
    )


def stream_word_counts_per_batch_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.slice_word_counts(text_lines(spark, data_dir))


def stream_word_counts_running_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_counts(text_lines(spark, data_dir))


def stream_word_counts_windowed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.window_word_counts(text_lines(spark, data_dir))


def stream_window_word_totals_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.window_word_totals(text_lines(spark, data_dir))
