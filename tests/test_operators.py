"""Small operators on rows built here, odd rows included."""

import pytest
from pyspark.sql import functions as F

from skein.operators import aggregates, changes, joins, ranges, search


def test_range_lookup_left_keeps_unmatched(spark):
    rng = spark.createDataFrame([(0, 99, "a"), (200, 70000, "b"), (70001, 70001, "c")], "lo long, hi long, province string")
    facts = spark.createDataFrame([(5,), (150,), (65536,), (70001,), (None,)], "v long")
    got = sorted((r.v, r.province) for r in ranges.range_lookup(facts, rng, "v", bits=8).collect() if r.v is not None)
    assert got == [(5, "a"), (150, None), (65536, "b"), (70001, "c")]
    assert ranges.range_lookup(facts, rng, "v").count() == 5


def test_enrich_pairs_and_groups(spark):
    facts = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "k int, v string")
    dim = spark.createDataFrame([(1, "one"), (3, "three")], "k int, name string")
    assert sorted(r.name for r in joins.enrich(facts, dim, "k").collect()) == ["one", "three"]
    pairs = joins.join_pairs(facts, dim.withColumnRenamed("k", "key"), left_key="k", right_key="key")
    assert sorted((r.left.v, r.right.name) for r in pairs.collect()) == [("x", "one"), ("z", "three")]
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None), ("b", 5.0)], "g string, x double")
    assert sorted(tuple(r) for r in aggregates.group_stats(df, ["g"], "x").collect()) == [("a", 2, 2.0), ("b", 2, 5.0)]
    hist = aggregates.histogram(spark.createDataFrame([(0,), (1,), (1023,), (1024,), (-5,), (None,)], "b long"), "b", 1024)
    assert sorted(tuple(r) for r in hist.collect()) == [(0, 2), (1024, 1)]
    assert aggregates.partition_totals(df, "x").agg(F.sum("sum")).first()[0] == 9.0
    vals = aggregates.collect_values(spark.createDataFrame([("k", "b", 2), ("k", "a", 1), ("k", "a", 3)], "k string, v string, o int"), "k", "v", "o")
    assert vals.first().values == ["a", "b", "a"]
    cells = spark.createDataFrame([("r1", "name", "ann"), ("r1", "city", "x"), ("r2", "age", "3")], "row string, col string, val string")
    table = {r.row: (r.name, r.city, r.age) for r in aggregates.cross_table(cells, "row", "col", "val", ["name", "city", "age"]).collect()}
    assert table == {"r1": ("ann", "x", None), "r2": (None, None, "3")}
    top = aggregates.top_terms(spark.createDataFrame([("a",), ("b",), ("b",), (None,), ("c",), ("a",)], "t string"), "t", 2)
    assert [(r.t, r["count"], r["rank"]) for r in top.orderBy("rank").collect()] == [("a", 2, 1), ("b", 2, 2)]


def test_schema_merge_rejects_changed_type(spark):
    a = spark.createDataFrame([(1, ("x", 1))], "id long, meta struct<a:string,b:int>")
    b = spark.createDataFrame([(2, ("y", 2, True), "new")], "id long, meta struct<a:string,b:int,c:boolean>, extra string")
    merged = changes.merge_schemas(a, b)
    assert merged.columns == ["id", "meta", "extra"] and merged.count() == 2
    bad = spark.createDataFrame([(3, ("z", "2"))], "id long, meta struct<a:string,b:string>")
    with pytest.raises(ValueError):
        changes.merge_schemas(a, bad)
