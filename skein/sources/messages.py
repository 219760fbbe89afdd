"""Message-topic sources and sinks: decoding raw records, building and publishing string messages.

A broker is reached through Spark's ``kafka`` format when its connector is on
the classpath; the same frames can be written to files, which is how the jobs
are exercised without a broker.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def to_messages(df: DataFrame, topic: str, key: Column, fields: Sequence[Column], sep: str = "\t") -> DataFrame:
    """``(topic, key, value)`` string messages; ``value`` joins the fields, nulls as empty text."""
    parts = [F.coalesce(c.cast("string"), F.lit("")) for c in fields]
    return df.select(F.lit(topic).alias("topic"), key.cast("string").alias("key"), F.concat_ws(sep, *parts).alias("value"))


def publish(messages: DataFrame, sink_path: str | None = None, kafka_options: dict[str, str] | None = None) -> str | None:
    """Deliver messages to a broker (``kafka_options``) or, standing in for one, to JSON files."""
    if kafka_options:
        messages.write.format("kafka").options(**kafka_options).save()
        return None
    if sink_path is None:
        raise ValueError("give kafka_options or a sink_path")
    messages.write.mode("errorifexists").json(sink_path)
    return sink_path


def read_topics(spark: SparkSession, bootstrap: str, starts: dict[str, str], max_per_trigger: int | None = None) -> DataFrame:
    """Stream of records from broker topics, with key and value as text.

    ``starts`` says for each topic whether the first start reads from ``earliest`` or ``latest``.
    A saved position that the broker no longer keeps moves on to its oldest message.
    """
    streams = []
    for start in sorted(set(starts.values())):
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap)
            .option("subscribe", ",".join(topic for topic, wanted in starts.items() if wanted == start))
            .option("startingOffsets", start)
            .option("failOnDataLoss", "false")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        streams.append(reader.load())
    return decode_records(reduce(DataFrame.unionByName, streams))


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text (invalid bytes become U+FFFD), with the record coordinates."""
    return records.select(
        "topic", "partition", "offset",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
        "timestamp",
    )
