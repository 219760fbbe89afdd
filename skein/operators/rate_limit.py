"""Fixed-quota rate limiting per key: ``limit`` requests per period opened by a key's first request.

A request at or after ``period_start + ttl`` (or a key's first request) opens a
new period at its own time.  Inside a period the first ``limit`` requests are
allowed; later ones are denied and neither count nor extend the period.  This
is neither a tumbling nor a session window: each period start depends on the
previous one, so the work is parallel across keys and sequential within one.

A gap of at least ``ttl`` between two requests of a key always opens a new
period, so the batch form first cuts each key's history into gap-separated
sessions (in parallel), then clusters rows by (key, session), sorts each
partition and streams through the sorted rows with O(1) state; a key with
very many requests is never held in memory at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import BooleanType, LongType, StructField, StructType


def mark_requests(times: np.ndarray, clock: np.ndarray, start: int, seen: int, limit: int,
                  ttl: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Period start of each request and whether it is allowed, then the last period's start and requests.

    The rows may hold one key after the other: ``clock`` runs like ``times`` within a key and leaps by
    at least ``ttl`` to the next.  ``seen`` earlier requests of the first key lie in the period opened at
    ``start`` (0: there is no such period).
    """
    n = len(times)
    going_on = int(np.searchsorted(clock, clock[0] + start + ttl - times[0])) if seen and n else 0
    heads, after = [], np.searchsorted(clock, clock + ttl).tolist()
    at = going_on
    while at < n:
        heads.append(at)
        at = after[at]
    opened = np.zeros(n, dtype=np.int64)
    opened[heads] = 1
    period = np.cumsum(opened)
    first = np.array([0, *heads])[period]
    starts = np.where(period == 0, start, times[first])
    place = np.arange(n) - first + np.where(period == 0, seen, 0)
    return starts, place < limit, int(starts[-1]) if n else start, int(place[-1]) + 1 if n else seen


def _limit_batches(batches: Iterator[pd.DataFrame], limit: int, ttl_us: int) -> Iterator[pd.DataFrame]:
    key, start, seen = None, 0, 0
    for pdf in batches:
        if pdf.empty:
            continue
        keys = pdf["_key"].to_numpy()
        times = pdf["_t"].to_numpy(dtype=np.int64)
        leaps = np.where(keys[1:] == keys[:-1], np.diff(times), ttl_us)
        clock = np.concatenate(([0], np.cumsum(leaps)))
        starts, allowed, start, seen = mark_requests(times, clock, start, seen if keys[0] == key else 0, limit, ttl_us)
        key = keys[-1]
        yield pdf.assign(_period_start=starts, _allowed=allowed)


def gap_sessions(rows: DataFrame, key: str, t: str, order: Sequence[Column], gap: int,
                 bucket: int) -> DataFrame:
    """Number each key's events into sessions split at gaps of at least ``gap`` (same unit as ``t``).

    The previous event is found in two levels (inside time buckets of width
    ``bucket``, then from the last event of the previous non-empty bucket), and
    the session number is a running count carried across buckets through one
    summary row per bucket, so a key with very many events is split across tasks.
    """
    rows = rows.withColumn("_tb", F.floor(F.col(t) / F.lit(bucket)))
    w = Window.partitionBy(key, "_tb").orderBy(*order)
    rows = rows.withColumn("_prev", F.lag(t).over(w))
    per_bucket = rows.groupBy(key, "_tb").agg(F.max(t).alias("_last"))
    wk = Window.partitionBy(key).orderBy("_tb")
    per_bucket = per_bucket.withColumn("_prev_last", F.lag("_last").over(wk))
    rows = rows.join(per_bucket.select(key, "_tb", "_prev_last"), [key, "_tb"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    rows = rows.withColumn("_new", (prev.isNull() | (F.col(t) - prev >= gap)).cast("int"))
    rows = rows.withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    counts = rows.groupBy(key, "_tb").agg(F.sum("_new").alias("_n"))
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    rows = rows.join(counts.select(key, "_tb", "_before"), [key, "_tb"])
    return rows.withColumn("_session", F.col("_before") + F.col("_local")).drop("_tb", "_prev", "_prev_last", "_new", "_local", "_before")


def rate_limit(events: DataFrame, key: str, ts: str, limit: int = 10, ttl_seconds: int = 60,
               tiebreak: Sequence[Column | str] = (), bucket_seconds: int = 3600) -> DataFrame:
    """Mark each event allowed or denied; adds ``period_start`` and ``allowed``.

    Rows with a null key are left out.  ``tiebreak`` orders events with equal times.

    A gap of at least ``ttl_seconds`` always opens a new period, so a key's
    history first splits into independent gap-separated sessions (found in
    parallel); each (key, session) is then streamed in order with O(1) state.
    Only one unbroken run of traffic of a single key stays in one task.
    """
    rows = events.where(F.col(key).isNotNull()).withColumn("_t", F.unix_micros(F.col(ts).cast("timestamp")))
    ties = [F.col(c) if isinstance(c, str) else c for c in tiebreak]
    rows = gap_sessions(rows, key, "_t", [F.col("_t"), *ties], ttl_seconds * 1_000_000, bucket_seconds * 1_000_000)
    rows = rows.withColumn("_key", F.concat_ws("#", F.col(key).cast("string"), F.col("_session").cast("string")))
    order = [F.col("_key"), F.col("_t"), *ties]
    clustered = rows.repartition("_key").sortWithinPartitions(*order)
    schema = StructType(
        list(clustered.schema.fields)
        + [StructField("_period_start", LongType()), StructField("_allowed", BooleanType())]
    )
    marked = clustered.mapInPandas(
        lambda it: _limit_batches(it, limit, ttl_seconds * 1_000_000), schema
    )
    return marked.select(
        *[c for c in events.columns],
        F.timestamp_micros("_period_start").alias("period_start"),
        F.col("_allowed").alias("allowed"),
    )
