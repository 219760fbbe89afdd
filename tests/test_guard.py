import random

from pyspark.sql import functions as F

from skein.operators.rate_limit import rate_limit
from skein.streaming.guard import guard_requests
from skein.streaming.runner import run_available


def _run(spark, batches, folder, name):
    """Decide ``batches`` one after the other, each by a query started anew."""
    source, sink, checkpoint = (f"{folder}/{name}-{part}" for part in ("source", "sink", "checkpoint"))
    for batch in batches:
        batch.coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(batch.schema).parquet(source)
        run_available(guard_requests(stream, "who", "at", limit=3, ttl_seconds=10, tiebreak=["what"], patience="0 seconds"), checkpoint, "append", sink_path=sink, state_partitions=2)
    return sorted(map(str, spark.read.parquet(sink).collect()))


def test_decisions_do_not_depend_on_batches_or_restarts(spark, tmp_path):
    draw = random.Random(3)
    times = sorted(draw.randrange(0, 200_000) for _ in range(300))
    rows = [(draw.choice(["a", "a", "b", "c", None]), t, draw.choice(["x", "y", None])) for t in times]
    requests = spark.createDataFrame(rows, "who string, ms long, what string").select("who", F.timestamp_millis("ms").alias("at"), "what").cache()
    expected = sorted(map(str, rate_limit(requests, "who", "at", 3, 10, tiebreak=[F.asc_nulls_first("what")]).collect()))
    second = F.unix_seconds("at")
    assert _run(spark, [requests], tmp_path, "whole") == expected
    assert _run(spark, [requests.where(second < 37), requests.where((second >= 37) & (second < 44)), requests.where(second >= 44)], tmp_path, "cut") == expected


def test_state_of_finished_periods_is_dropped(spark, tmp_path):
    batches = [spark.createDataFrame([(who, at)], "who string, at long").select("who", F.timestamp_seconds("at").alias("at")) for who, at in [("a", 0), ("b", 100), ("c", 200), ("d", 201)]]
    source, left = str(tmp_path / "source"), []
    for batch in batches:
        batch.write.mode("append").parquet(source)
        stream = spark.readStream.schema(batch.schema).parquet(source)
        query = run_available(guard_requests(stream, "who", "at", patience="0 seconds"), str(tmp_path / "checkpoint"), "append", sink_path=str(tmp_path / "sink"), state_partitions=1)
        left.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    assert left[-1] == 2  # the two addresses whose periods are open
