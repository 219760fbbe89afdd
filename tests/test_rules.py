"""Rule checks on small rows built here, odd rows included."""

import json

from pyspark.sql import functions as F

from skein.operators.hierarchy import tree_json, tree_paths, tree_roots
from skein.operators.pages import extract_pages
from skein.operators.timeseries import approx_percentiles, exact_percentiles
from skein.functions.web import ip_number, url_host
from skein.functions.times import parse_game_time


def test_page_extract(spark):
    # made-up page for the test
    html = ("<html><head><TITLE> Shop &amp; more </TITLE><style>p{x}</style></head><body>"
            "<script>var a='<p>';</script><!-- note --><p>Fish &lt;fresh&gt;&nbsp;&amp;lt; chips</p>\n\t<b>ok</b></body></html>")
    df = spark.createDataFrame([(1, "http://a.example.com/", html), (2, "u", "<p>no title</p>")], "page_id long, url string, html string")
    got = {r["page_id"]: (r["title"], r["content"]) for r in extract_pages(df).collect()}
    assert got[1] == ("Shop &amp; more", "Shop & more Fish <fresh> &lt; chips ok")
    assert got[2] == ("", "no title")


def test_forest(spark):
    rows = [("1", "-1", "a"), ("2", "1", "b"), ("3", "1", None), ("4", "2", "d"), ("5", None, "e"),
            ("6", "7", "f"), ("7", "6", "g"), ("8", "99", "h")]
    nodes = spark.createDataFrame(rows, "id string, pid string, name string")
    assert sorted(r["id"] for r in tree_roots(nodes).collect()) == ["1", "5", "8"]
    paths = {r["id"]: (r["root_id"], r["depth"], r["path"]) for r in tree_paths(nodes).collect()}
    assert paths == {"1": ("1", 0, "1"), "2": ("1", 1, "1/2"), "3": ("1", 1, "1/3"), "4": ("1", 2, "1/2/4"),
                     "5": ("5", 0, "5"), "8": ("8", 0, "8")}
    trees = {r["root_id"]: json.loads(r["tree"]) for r in tree_json(nodes).collect()}
    assert trees["1"] == {"id": "1", "pid": "-1", "name": "a", "children": [
        {"id": "2", "pid": "1", "name": "b", "children": [{"id": "4", "pid": "2", "name": "d"}]},
        {"id": "3", "pid": "1", "name": None}]}
    assert trees["5"] == {"id": "5", "pid": None, "name": "e"}


def test_address_and_host_rules(spark):
    ips = ["1.2.3.4", "255.255.255.255", "010.0.0.1", " 1.2.3.4", "1.2.3", "1.2.3.256", "a.b.c.d", "-", None, "1.2.3.4\n"]
    df = spark.createDataFrame([(x,) for x in ips], "ip string")
    got = [r["n"] for r in df.select(ip_number(F.col("ip")).alias("n")).collect()]
    assert got == [16909060, 4294967295, 167772161, None, None, None, None, None, None, None]
    urls = ["http://a.b.com/x", "HTTP://API.Example.com/", "/index.html", "ht!tp://broken", "http://", "", None, "https://h.com?q=1"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r["h"] for r in df.select(url_host(F.col("u")).alias("h")).collect()]
    assert got == ["a.b.com", "API.Example.com", None, None, None, None, None, "h.com"]


def test_game_time(spark):
    texts = ["2026年3月1日,星期日,05:32:38", "2026年12月31日,星期四,23:59:59", "2026-03-01 12:53:28", "--", None,
             "2026年2月30日,星期一,01:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["ts"] for r in df.select(parse_game_time(F.col("t")).alias("ts")).collect()]
    assert [g.isoformat() if g else None for g in got] == ["2026-03-01T05:32:38", "2026-12-31T23:59:59", None, None, None, None]


def test_percentiles(spark):
    rows = [("h1", float(v)) for v in [5, 1, 3, 2, 4]] + [("h2", 7.0)] + [("h3", float(v % 97)) for v in range(2000)] + [("h1", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    exact = {r["k"]: r for r in exact_percentiles(df, "k", "v").collect()}
    assert exact["h1"]["n"] == 5 and exact["h1"]["p50"] == 3.0 and abs(exact["h1"]["p25"] - 2.0) < 1e-12
    assert abs(exact["h1"]["p1"] - 1.04) < 1e-12 and exact["h2"]["p99"] == 7.0
    vals = sorted(float(v % 97) for v in range(2000))
    approx = {r["k"]: r for r in approx_percentiles(df, "k", "v").collect()}["h3"]
    for p in (1, 5, 25, 50, 75, 95, 99):
        x = approx[f"p{p}"]
        ranks = [i + 1 for i, y in enumerate(vals) if y == x]
        assert ranks and min(abs(r - p * 2000 / 100) for r in ranks) <= 0.01 * 2000 + 1
