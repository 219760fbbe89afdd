"""Rate limiting while requests arrive: ``limit`` per key in the period that a key's first request opens.

Each request is decided in the micro-batch that brings it, from its key's state
(start of the open period, requests seen in it) and the earlier rows of the
batch.  The rules are those of ``skein.operators.rate_limit``, so a finished log
gets the same marks from both.

The state lives in the checkpoint and outlasts a stop.  It is dropped once the
newest request of all keys is ``patience`` later than the end of the period.
Requests of one key must arrive in order; keys may run apart from each other by
``patience``.  No request is ever dropped for being late.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from skein.operators.rate_limit import mark_requests


def guard_requests(requests: DataFrame, key: str, ts: str, limit: int = 10, ttl_seconds: int = 60,
                   tiebreak: Sequence[str] = (), patience: str = "1 hour") -> DataFrame:
    """The stream ``requests`` with ``period_start`` and ``allowed``; rows with a null key are left out.

    ``tiebreak`` names columns that order requests of one key with equal times, nulls first.
    """
    ttl = ttl_seconds * 1_000_000

    def decide(_: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(frames), ignore_index=True).sort_values(["_t", *tiebreak], na_position="first", kind="stable")
        times = rows["_t"].to_numpy(dtype=np.int64)
        start, seen = state.get if state.exists else (0, 0)
        starts, allowed, start, seen = mark_requests(times, times, start, seen, limit, ttl)
        state.update((start, seen))
        state.setTimeoutTimestamp(max((start + ttl) // 1000, state.getCurrentWatermarkMs()) + 1)
        yield rows.assign(_start=starts, _allowed=allowed)

    # Rows older than the watermark would be dropped.  So each request goes twice: once for its time, which
    # moves the watermark and ends there, and once without one, which is decided however late it is.
    given = requests.where(F.col(key).isNotNull()).select(*[c for c in requests.columns if c != ts], F.unix_micros(F.col(ts)).alias("_t"), F.col(ts).alias("_at"))
    twice = given.withColumn("_clock", F.explode(F.array("_at", F.lit(None)))).drop("_at")
    plain = twice.withWatermark("_clock", patience).where(F.col("_clock").isNull())
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema)
    marked = plain.groupBy(key).applyInPandasWithState(
        decide, f"{fields}, _start bigint, _allowed boolean", "start bigint, seen bigint", "append", GroupStateTimeout.EventTimeTimeout
    )
    columns = [F.timestamp_micros("_t").alias(c) if c == ts else F.col(c) for c in requests.columns]
    return marked.select(*columns, F.timestamp_micros("_start").alias("period_start"), F.col("_allowed").alias("allowed"))
