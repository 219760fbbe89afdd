"""Positions over many rows, files per key, and rules for odd URLs, titles and bytes."""

import glob

import pytest
from pyspark.sql import functions as F

from skein.functions.web import url_host
from skein.operators.ordering import global_positions
from skein.operators.pages import extract_pages
from skein.sources import messages


@pytest.mark.parametrize("cached, reuse", [(False, "true"), (False, "false"), (True, "true")])
def test_positions_are_exact(spark, cached, reuse):
    rows = spark.range(200_000).select(F.xxhash64("id").alias("k"), F.sha1(F.col("id").cast("string")).alias("extra"))
    rows = rows.cache() if cached else rows
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        placed = global_positions(rows, ["k"]).cache()
        summary = placed.agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position")).first()
        assert tuple(summary) == (200_000, 200_000, 1, 200_000)
        keys = [r.k for r in placed.orderBy("position").select("k").collect()]
        assert keys == sorted(keys)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
        spark.catalog.clearCache()


def test_small_rules(spark):
    urls = spark.createDataFrame([("http://user:pw@host.example.com/a",), ("http://h.example.com/a@b",)], "u string")
    assert [r[0] for r in urls.select(url_host(F.col("u"))).collect()] == ["host.example.com", "h.example.com"]
    page = spark.createDataFrame([(1, "u", "<title>\n Foo \t\n</title>x")], "page_id long, url string, html string")
    assert extract_pages(page).first().title == "Foo"
    record = spark.sql("select 't' topic, 0 partition, 0L offset, X'61FF' key, X'C3A9' value, current_timestamp() timestamp")
    assert tuple(messages.decode_records(record).first())[3:5] == ("a\ufffd", "é")
