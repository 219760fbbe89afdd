"""Intervals from opening and closing events, such as connects and disconnects or logins and logouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def paired_events(events: DataFrame, keys: Sequence[str], opens: str, opening_first: bool,
                  bucket_seconds: int = 86_400) -> DataFrame:
    """``(keys, start, end)`` for each opening event whose next event of the same keys is a closing one.

    Events have a time ``t`` and a flag ``opens`` (1 or 0); ``opening_first``
    says which kind comes first within the same second.

    The next event is found in two levels so that a key with a very long
    history is split across tasks: inside each (keys, time bucket) a ``lead``
    finds the next event; the last event of a bucket takes the first event of
    the following non-empty bucket, found by a window over the per-bucket
    summaries (one row per bucket).
    """
    rank = -F.col(opens) if opening_first else F.col(opens)
    ev = events.select(*keys, "t", F.col(opens).alias("_opens"), rank.alias("_rank"),
                       F.floor(F.unix_seconds("t") / F.lit(bucket_seconds)).alias("_b"))
    w = Window.partitionBy(*keys, "_b").orderBy("t", "_rank")
    local = ev.withColumn("_next", F.lead(F.struct("t", "_opens")).over(w))
    heads = ev.groupBy(*keys, "_b").agg(F.min_by(F.struct("t", "_opens"), F.struct("t", "_rank")).alias("_first"))
    heads = heads.withColumn("_next", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_b"))).drop("_first")
    tails = local.where(F.col("_next").isNull() & (F.col("_opens") == 1)).drop("_next").join(heads, [*keys, "_b"])
    paired = local.where(F.col("_next").isNotNull()).unionByName(tails)
    paired = paired.where((F.col("_opens") == 1) & (F.col("_next._opens") == 0))
    return paired.select(*keys, F.col("t").alias("start"), F.col("_next.t").alias("end"))


def share_by_day(intervals: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """Cut intervals at midnight UTC: one row per interval and ``day`` with the ``seconds`` (one at least) that fall on it."""
    days = intervals.withColumn("day", F.explode(F.sequence(F.to_date(start), F.to_date(end))))
    from_second = F.greatest(F.unix_seconds(start), F.unix_seconds(F.col("day").cast("timestamp")))
    to_second = F.least(F.unix_seconds(end), F.unix_seconds(F.date_add("day", 1).cast("timestamp")))
    return days.withColumn("seconds", to_second - from_second).where("seconds > 0")


def with_next(rows: DataFrame, keys: Sequence[str], t: str, order: Sequence[str], columns: Sequence[str], bucket_seconds: int = 86_400) -> DataFrame:
    """``rows`` with ``next``: the ``columns`` of the following row of the same keys, null for the last one.

    ``order`` starts with the time ``t``; as for paired events, time buckets split the history of a key with very many rows.
    """
    dealt = rows.withColumn("_b", F.floor(F.unix_seconds(t) / F.lit(bucket_seconds)))
    local = dealt.withColumn("next", F.lead(F.struct(*columns)).over(Window.partitionBy(*keys, "_b").orderBy(*order)))
    heads = dealt.groupBy(*keys, "_b").agg(F.min_by(F.struct(*columns), F.struct(*order)).alias("_first"))
    heads = heads.withColumn("_later", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_b")))
    ends = local.where(F.col("next").isNull()).join(heads, [*keys, "_b"]).withColumn("next", F.col("_later")).select(*local.columns)
    return local.where(F.col("next").isNotNull()).unionByName(ends).drop("_b")


def load_changes(intervals: DataFrame, key: str, bucket_seconds: int = 86_400) -> DataFrame:
    """``(key, t, load)``: how many half-open intervals ``[start, end)`` hold from each second where one starts or ends."""
    edges = intervals.select(key, F.explode(F.array(F.struct(F.col("start").alias("t"), F.lit(1).alias("n")), F.struct(F.col("end").alias("t"), F.lit(-1).alias("n")))).alias("e"))
    net = edges.groupBy(key, F.col("e.t").alias("t")).agg(F.sum("e.n").alias("n")).withColumn("_b", F.floor(F.unix_seconds("t") / F.lit(bucket_seconds)))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = net.groupBy(key, "_b").agg(F.sum("n").alias("_n")).select(key, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_carried"))
    within = F.sum("n").over(Window.partitionBy(key, "_b").orderBy("t"))
    return net.withColumn("_within", within).join(carried, [key, "_b"]).select(key, "t", (F.col("_carried") + F.col("_within")).alias("load"))
