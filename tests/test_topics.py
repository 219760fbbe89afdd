import datetime as dt
from pathlib import Path

import pytest

from skein.streaming.topics import follow_topics, store_topics

SCHEMA = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"
STARTS = {"old": "earliest", "new": "latest"}


def _messages(spark, *places):
    """Made-up messages; the value of the one at offset 2 is not valid UTF-8."""
    rows = [(topic, part, offset, None if offset % 2 else b"", b"\xff" if offset == 2 else str(offset).encode(), dt.datetime(2026, 3, 1)) for topic, part, offset in places]
    return spark.createDataFrame(rows, SCHEMA)


def test_each_topic_begins_where_asked_and_a_restart_goes_on(spark, tmp_path):
    folder, sink, checkpoint = (str(tmp_path / name) for name in ("topics", "sink", "checkpoint"))

    def arrive(*places):
        batch = _messages(spark, *places)
        batch.coalesce(1).write.mode("append").parquet(folder)
        return batch.schema

    def run(schema):
        store_topics(spark, folder, schema, STARTS, sink, checkpoint)
        return sorted((r.topic, r.partition, r.offset) for r in spark.read.parquet(sink).collect())

    schema = arrive(("old", 0, 1), ("old", 0, 2), ("new", 0, 5), ("other", 0, 1))
    assert run(schema) == [("old", 0, 1), ("old", 0, 2)]
    arrive(("new", 0, 6), ("new", 1, 0), ("old", 0, 9))
    expected = [("new", 0, 6), ("new", 1, 0), ("old", 0, 1), ("old", 0, 2), ("old", 0, 9)]
    assert run(schema) == expected and run(schema) == expected

    # messages that are removed before the next start are passed over
    before = set(Path(folder).glob("*.parquet"))
    arrive(("old", 0, 10))
    for expired in set(Path(folder).glob("*.parquet")) - before:
        expired.unlink()
    arrive(("old", 0, 11))
    assert run(schema) == sorted([*expected, ("old", 0, 11)])
    values = {r.offset: (r.key, r.value) for r in spark.read.parquet(sink).where("topic = 'old'").collect()}
    assert values[1] == (None, "1") and values[2] == ("", "�")


def test_other_starts_are_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="earliest or latest"):
        follow_topics(spark, str(tmp_path), _messages(spark).schema, {"old": "yesterday"}, str(tmp_path / "positions"))
