import datetime as dt

from pyspark.sql import functions as F

from skein.operators import relational as rel
from skein.operators import sets


def test_project_and_filters(spark):
    df = spark.createDataFrame([(1, "10", "a"), (2, "x", None), (3, "7", "c")], "id long, n string, s string")
    out = rel.project(df, key="id", num="try_cast(n AS INT)", label=F.upper("s"))
    assert [tuple(r) for r in out.orderBy("key").collect()] == [(1, 10, "A"), (2, None, None), (3, 7, "C")]
    assert [r.id for r in rel.filter_range(df, "id", gt=1, lte=3).orderBy("id").collect()] == [2, 3]
    assert [r.id for r in rel.filter_exists(df, "s", present=False).collect()] == [2]
    assert [r.s for r in rel.sort_nulls(df, "s").collect()] == [None, "a", "c"]
    assert [r.s for r in rel.sort_nulls(df, "s", descending=True).collect()] == ["c", "a", None]


def test_filter_events(spark):
    t = dt.datetime(2026, 3, 1)
    df = spark.createDataFrame([("1", t), ("2", t + dt.timedelta(days=1)), ("1", t + dt.timedelta(days=2)), (None, t)], "event_type string, ts timestamp")
    got = rel.filter_events(df, ["1"], "2026-03-01", "2026-03-03").count()
    assert got == 1


def test_expand_periods_counts_from_start(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 31), dt.date(2026, 4, 30)), (dt.date(2026, 1, 1), dt.date(2026, 1, 1))], "s date, e date")
    months = [r.period_start for r in rel.expand_periods(df, "s", "e", "month").collect()]
    assert months == [dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 31)]
    days = rel.expand_periods(df, "s", "e", "day", 30).select("period_start", "periods").collect()
    assert [(r.period_start, r.periods) for r in days] == [(dt.date(2026, 1, 31), 3), (dt.date(2026, 3, 2), 3), (dt.date(2026, 4, 1), 3)]


def test_compare_intervals(spark):
    df = spark.createDataFrame([(1, 5, 5, 9), (1, 9, 2, 3), (1, 2, 4, 6)], "alo int, ahi int, blo int, bhi int")
    got = [(r.encloses, r.connected, r.intersection_lo, r.intersection_hi, r.span_lo, r.span_hi)
           for r in rel.compare_intervals(df, "alo", "ahi", "blo", "bhi").collect()]
    assert got == [(False, True, 5, 5, 1, 9), (True, True, 2, 3, 1, 9), (False, False, None, None, 1, 6)]


def test_json_and_maps(spark):
    # made-up JSON for the test
    df = spark.createDataFrame([('{"a": {"b": 1}, "c": [{"d": "x"}]}',), ("not json",), (None,)], "j string")
    got = [(r.ab, r.cd) for r in rel.extract_json(df, "j", {"ab": "$.a.b", "cd": "$.c[0].d"}).collect()]
    assert got == [("1", "x"), ("", ""), ("", "")]
    m = spark.createDataFrame([({"k": "1", "j": "2"}, {"k": "9", "z": "3"})], "a map<string,string>, b map<string,string>")
    row = m.select(rel.merge_maps(F.col("a"), F.col("b")).alias("m"), rel.invert_map(F.col("a")).alias("inv")).first()
    assert row.m == {"k": "9", "j": "2", "z": "3"}
    assert row.inv == {"1": "k", "2": "j"}


def test_query_table_and_catalog(spark):
    df = spark.createDataFrame([("GET", 10), ("POST", 5), ("GET", 1)], "method string, bytes long")
    out = rel.query_table(spark, "SELECT method, sum(bytes) AS b FROM requests GROUP BY method ORDER BY method", requests=df)
    assert [tuple(r) for r in out.collect()] == [("GET", 11), ("POST", 5)]
    assert "requests" in [r.tableName for r in rel.list_tables(spark).collect()]
    assert [r.col_name for r in rel.describe(spark, "requests").collect()][:2] == ["method", "bytes"]


def test_multiset_operations(spark):
    a = spark.createDataFrame([("x",), ("x",), ("x",), ("y",), (None,)], "v string")
    b = spark.createDataFrame([("x",), ("y",), ("y",), (None,), (None,)], "v string")
    assert sorted(r.v or "" for r in sets.intersect_all(a, b).collect()) == ["", "x", "y"]
    assert sorted(r.v or "" for r in sets.except_all(a, b).collect()) == ["x", "x"]
    counts = {r.v: r.occurrences for r in sets.intersect_all_counts(a, b, ["v"]).collect()}
    assert counts == {"x": 1, "y": 1, None: 1}
    counts = {r.v: r.occurrences for r in sets.except_all_counts(a, b, ["v"]).collect()}
    assert counts == {"x": 2}
