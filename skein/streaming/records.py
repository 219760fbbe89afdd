"""Message records: decoding item events and text lines from raw key/value bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.times import parse_plain_time

ITEM_TOPIC = "item_events"
TEXT_TOPIC = "text_lines"
ITEM_FIELDS = 13


def text_lines(records: DataFrame, topic: str = TEXT_TOPIC) -> DataFrame:
    """Values of the text topic as UTF-8 lines (invalid bytes replaced), with the record time."""
    return records.where(F.col("topic") == topic).select(
        F.make_valid_utf8(F.col("value").cast("string")).alias("line"), "timestamp"
    )


def item_fields(records: DataFrame, topic: str = ITEM_TOPIC) -> DataFrame:
    """Item-event records with their value split on tabs (null when the bytes are not UTF-8)."""
    text = F.col("value").cast("string")
    fields = F.when(F.is_valid_utf8(text), F.split(text, "\t", -1))
    return records.where(F.col("topic") == topic).withColumn("_f", fields)


def decode_item_events(records: DataFrame, topic: str = ITEM_TOPIC) -> DataFrame:
    """Typed item events; ``ok`` says the record decoded (13 fields, integer fields 3 and 9, a valid time).

    ``delay_s`` is the append time minus the event time in whole seconds.
    """
    f = F.col("_f")
    etype = F.expr("try_cast(_f[3] AS INT)")
    item_id = F.expr("try_cast(_f[9] AS BIGINT)")
    ets = parse_plain_time(f.getItem(12))
    rows = item_fields(records, topic)
    ok = f.isNotNull() & (F.size(f) == ITEM_FIELDS) & etype.isNotNull() & item_id.isNotNull() & ets.isNotNull()
    rows = rows.withColumn("ok", F.coalesce(ok, F.lit(False)))

    def when_ok(c):
        return F.when(F.col("ok"), c)

    delay = F.floor((F.unix_micros(F.col("timestamp")) - F.unix_micros(ets)) / F.lit(1_000_000))
    return rows.select(
        "partition", "offset", "ok",
        when_ok(etype).alias("event_type"),
        when_ok(f.getItem(7)).alias("user"),
        when_ok(f.getItem(8)).alias("item"),
        when_ok(item_id).alias("item_id"),
        when_ok(ets).alias("event_ts"),
        when_ok(delay).cast("bigint").alias("delay_s"),
        "value", "timestamp",
    )
