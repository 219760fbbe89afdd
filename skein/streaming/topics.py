"""Following message topics as a stream, each from its earliest or its latest message.

The messages arrive as Parquet files in a folder, in the shape a broker delivers
(``topic, partition, offset, key, value, timestamp``).  A topic followed from
``latest`` begins behind the messages that are there when the job first starts.
Those positions are written once, before the first batch, so a restart neither
moves them nor skips what arrived during the stop.  A topic partition that
appears later is followed from its first message.

Progress is saved in the checkpoint after a batch has been written, and the file
sink counts a batch once, so no message is lost or doubled.  Messages whose files
were removed before they were read are passed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skein.sources.messages import decode_records
from skein.streaming.runner import run_available

EARLIEST, LATEST = "earliest", "latest"
_POSITIONS = "topic string, partition int, position bigint"


def _start_positions(spark: SparkSession, folder: str, schema: StructType, starts: dict[str, str], path: str) -> DataFrame:
    """The first position of every topic partition that doesn't begin at its earliest message, as fixed by the first start."""
    latest = [topic for topic, start in starts.items() if start == LATEST]
    records = spark.read.schema(schema).parquet(folder).where(F.col("topic").isin(latest))
    found = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("position"))
    found.write.mode("ignore").parquet(path)  # a restart finds them written
    return spark.read.schema(_POSITIONS).parquet(path)


def follow_topics(spark: SparkSession, folder: str, schema: StructType, starts: dict[str, str], positions: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the messages of the topics in ``starts`` (topic to ``earliest`` or ``latest``), key and value as text.

    ``positions`` names the folder that keeps where the job first started; it belongs to the job's checkpoint.
    """
    unknown = set(starts.values()) - {EARLIEST, LATEST}
    if unknown:
        raise ValueError(f"a topic starts at {EARLIEST} or {LATEST}, not at {sorted(unknown)}")
    first = _start_positions(spark, folder, schema, starts, positions)
    reader = spark.readStream.schema(schema).option("ignoreMissingFiles", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    messages = reader.parquet(folder).where(F.col("topic").isin(list(starts)))
    # One row per topic partition: small however many messages there are.
    placed = messages.join(F.broadcast(first), ["topic", "partition"], "left")
    return decode_records(placed.where(F.col("position").isNull() | (F.col("offset") >= F.col("position"))))


def store_topics(spark: SparkSession, folder: str, schema: StructType, starts: dict[str, str], sink: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the followed messages to the table ``sink``; call again with the same folders to go on after a stop."""
    stream = follow_topics(spark, folder, schema, starts, f"{checkpoint}-first-positions", max_files_per_trigger)
    return run_available(stream, checkpoint, "append", sink_path=sink)
