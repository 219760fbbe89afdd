"""Phone-to-cell-station connection logs: stays, dwell time, top stations, overlapping stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from skein.functions.times import parse_compact_time
from skein.operators.intervals import load_changes, paired_events, with_next
from skein.operators.logs import top_per_group


def clean_connections(log: DataFrame) -> DataFrame:
    """Usable connection events: valid time, known phone and station, a 0/1 flag; exact repeats once."""
    typed = log.select(
        "phone", "station_id", F.col("connected").cast("int").alias("connected"),
        parse_compact_time(F.col("event_time")).alias("t"),
    )
    ok = F.col("t").isNotNull() & F.col("phone").isNotNull() & F.col("station_id").isNotNull() & F.col("connected").isin(0, 1)
    return typed.where(ok).dropDuplicates(["phone", "station_id", "connected", "t"])


def stays(log: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """One row per stay: a connect paired with the next event of the same phone and station, when
    that event is a disconnect.  Unpaired events give nothing."""
    return paired_events(clean_connections(log), ["phone", "station_id"], "connected", True, bucket_seconds)


def dwell_time(log: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Total seconds and number of stays per (phone, station)."""
    secs = F.unix_seconds(F.col("end")) - F.unix_seconds(F.col("start"))
    return stays(log, bucket_seconds).groupBy("phone", "station_id").agg(
        F.sum(secs).cast("bigint").alias("dwell_seconds"), F.count(F.lit(1)).cast("bigint").alias("stays")
    )


def top_stations(log: DataFrame, stations: DataFrame, n: int = 2) -> DataFrame:
    """Each phone's ``n`` longest-stay known stations with coordinates (joined before ranking)."""
    dims = stations.dropDuplicates(["station_id"]).select("station_id", "lon", "lat")
    known = dwell_time(log).join(dims, "station_id", "inner")
    ranked = top_per_group(known, "phone", [F.desc("dwell_seconds"), F.asc("station_id")], n)
    return ranked.select("phone", "station_id", "dwell_seconds", "lon", "lat", "rank")


def stay_overlaps(log: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Consecutive stays of a phone that overlap or touch, with the overlap in seconds.

    Stays are ordered per phone by (start, end, station).  The next stay is
    found in two levels, as for the stays themselves: inside (phone, start-time
    bucket), then from the first stay of the following non-empty bucket, so a
    phone with a very long history is split across tasks.
    """
    s = stays(log, bucket_seconds).withColumn("_b", F.floor(F.unix_seconds("start") / F.lit(bucket_seconds)))
    w = Window.partitionBy("phone", "_b").orderBy("start", "end", "station_id")
    local = (
        s.withColumn("station_b", F.lead("station_id").over(w))
        .withColumn("start_b", F.lead("start").over(w))
        .withColumn("end_b", F.lead("end").over(w))
    )
    first = F.min_by(F.struct("station_id", "start", "end"), F.struct("start", "end", "station_id"))
    heads = s.groupBy("phone", "_b").agg(first.alias("_first"))
    heads = heads.withColumn("_next", F.lead("_first").over(Window.partitionBy("phone").orderBy("_b")))
    tails = local.where(F.col("start_b").isNull()).drop("station_b", "start_b", "end_b")
    fixed = tails.join(heads.select("phone", "_b", "_next"), ["phone", "_b"]).select(
        "phone", "station_id", "start", "end", "_b",
        F.col("_next.station_id").alias("station_b"), F.col("_next.start").alias("start_b"), F.col("_next.end").alias("end_b"),
    )
    pairs = local.where(F.col("start_b").isNotNull()).unionByName(fixed)
    hit = pairs.where(F.col("start_b").isNotNull() & (F.col("start_b") <= F.col("end")))
    overlap = F.unix_seconds(F.least("end", "end_b")) - F.unix_seconds(F.col("start_b"))
    return hit.select(
        "phone", F.col("station_id").alias("station_a"), F.col("start").alias("start_a"), F.col("end").alias("end_a"),
        "station_b", "start_b", overlap.cast("bigint").alias("overlap_seconds"),
    )


def peak_load(log: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Per station the most phones connected at once, the first moment with that many, and for how many seconds."""
    longer = stays(log, bucket_seconds).where(F.col("end") > F.col("start"))
    levels = with_next(load_changes(longer, "station_id", bucket_seconds), ["station_id"], "t", ["t"], ["t"], bucket_seconds)
    held = levels.where("load > 0").withColumn("seconds", F.unix_seconds("next.t") - F.unix_seconds("t"))
    per_load = held.groupBy("station_id", "load").agg(F.min("t").alias("first"), F.sum("seconds").alias("seconds"))
    peak = per_load.groupBy("station_id").agg(F.max_by(F.struct("load", "first", "seconds"), "load").alias("peak"))
    return peak.select("station_id", F.col("peak.load").alias("peak_phones"), F.col("peak.first").alias("peak_start"), F.col("peak.seconds").alias("peak_seconds"))
