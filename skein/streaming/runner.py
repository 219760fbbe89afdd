"""Running streaming queries to restartable, idempotent sinks.

``upsert_sink`` turns an update-mode aggregation into a keyed table: every
micro-batch writes its changed rows under its own batch number, and a replay
of a batch after a failure overwrites exactly that batch's folder.  Reading
takes the newest version of each key.  Progress lives in the checkpoint, so a
restarted query continues after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "_batch"


def upsert_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function storing each batch's rows under ``<path>/_batch=<id>``.

    Only a replay of the same micro-batch (after a failure, with the same
    checkpoint) writes to an existing folder, and it writes the same rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def read_upserted(spark: SparkSession, path: str, key: Sequence[str], schema: str | None = None) -> DataFrame:
    """The newest row of every key written by ``upsert_sink``."""
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH_COLUMN} bigint")
    rows = reader.parquet(path)
    w = Window.partitionBy(*key).orderBy(F.desc(BATCH_COLUMN))
    return rows.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v", BATCH_COLUMN)


def run_available(stream: DataFrame, checkpoint: str, mode: str = "append", sink_path: str | None = None,
                  foreach_batch: Callable[[DataFrame, int], None] | None = None, fmt: str = "parquet",
                  name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source's rate cap allows,
    then stop.  Calling it again with the same checkpoint continues where the last run ended.

    ``state_partitions`` sets the number of state-store partitions of a stateful
    query; it is recorded in the checkpoint at the first start and kept after.
    """
    spark = stream.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return _start_and_wait(stream, checkpoint, mode, sink_path, foreach_batch, fmt, name)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _start_and_wait(stream, checkpoint, mode, sink_path, foreach_batch, fmt, name) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).option("path", sink_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
