"""Burst detection: users repeating one action too fast inside sliding event-time windows.

A (user, window) alerts when it holds at least ``min_count`` uses and the mean
gap ``(last - first) / uses`` is under ``max_gap_ms``.  The state per
(user, window) is three numbers (count, first, last), so it stays small
however many events a user sends.  On a stream, every micro-batch writes its
new, changed and withdrawn alerts to an upsert sink, so late records count and
an alert can appear or disappear as they arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skein.streaming.runner import read_upserted, run_available, upsert_sink


def window_stats(events: DataFrame, user: str = "user", ts: str = "event_ts", size: str = "300 seconds",
                 slide: str = "200 seconds") -> DataFrame:
    """Per (user, sliding window): uses and first/last event time in milliseconds."""
    ms = F.unix_millis(F.col(ts).cast("timestamp"))
    return events.groupBy(F.col(user), F.window(ts, size, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("uses"), F.min(ms).alias("first_ms"), F.max(ms).alias("last_ms")
    ).select(
        F.col(user), F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "uses", "first_ms", "last_ms",
    )


def alerts_from_stats(stats: DataFrame, min_count: int = 5, max_gap_ms: float = 10_000) -> DataFrame:
    gap = (F.col("last_ms") - F.col("first_ms")) / F.col("uses")
    return stats.withColumn("avg_gap_ms", gap.cast("double")).where(
        (F.col("uses") >= min_count) & (F.col("avg_gap_ms") < max_gap_ms)
    ).drop("first_ms", "last_ms")


def detect_bursts(events: DataFrame, where: Column | None = None, user: str = "user", ts: str = "event_ts",
                  size: str = "300 seconds", slide: str = "200 seconds", min_count: int = 5,
                  max_gap_ms: float = 10_000) -> DataFrame:
    """Alerts over a batch frame: one row per (user, window) that bursts."""
    if where is not None:
        events = events.where(where)
    return alerts_from_stats(window_stats(events, user, ts, size, slide), min_count, max_gap_ms)


def alert_updates(events: DataFrame, min_count: int = 5, max_gap_ms: float = 10_000) -> DataFrame:
    """Changes to the alert store: key ``user_windowEnd`` (epoch ms), value the mean gap.

    A null value withdraws the key's alert: a late event can stretch a window's
    mean gap.  Windows below ``min_count`` never alerted, so they send nothing.
    """
    stats = window_stats(events).where(F.col("uses") >= min_count)
    gap = ((F.col("last_ms") - F.col("first_ms")) / F.col("uses")).cast("double")
    key = F.concat_ws("_", "user", F.unix_millis("window_end").cast("string"))
    return stats.select(key.alias("key"), F.when(gap < max_gap_ms, gap).alias("value"), "user", "window_start", "window_end", "uses")


def store_alerts(events: DataFrame, store: str, checkpoint: str, state_partitions: int | None = None) -> StreamingQuery:
    """Write the alerts of a stream of uses while it runs; call again with the same folders to continue after a stop."""
    return run_available(alert_updates(events), checkpoint, "update", foreach_batch=upsert_sink(store), state_partitions=state_partitions)


def read_alerts(spark: SparkSession, store: str) -> DataFrame:
    """The alerts that stand now."""
    newest = read_upserted(spark, store, ["key"]).where(F.col("value").isNotNull())
    return newest.select("user", "window_start", "window_end", "uses", F.col("value").alias("avg_gap_ms"))
