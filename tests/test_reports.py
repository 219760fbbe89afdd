"""Jobs compared with a plain Python version, and laws their results must keep."""

import collections
import os
import re

import pyarrow.parquet as pq

from skein.functions.web import HOST_PATTERN
from skein.operators import search
from skein.operators.intervals import paired_events
from skein.plans import catalog, faq, web
from skein.plans.sql import load


def _rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def test_next_event_is_found_across_buckets(spark):
    events = spark.createDataFrame(
        [("a", 10, 1), ("a", 500, 0), ("a", 500, 1), ("a", 501, 1), ("a", 9000, 0), ("b", 5, 0), ("b", 6, 1)], "k string, s long, up int"
    ).selectExpr("k", "timestamp_seconds(s) AS t", "up")
    for width in (1, 100, 100_000):
        got = paired_events(events, ["k"], "up", False, width).selectExpr("k", "unix_seconds(start)", "unix_seconds(end)")
        assert sorted(map(tuple, got.collect())) == [("a", 10, 500), ("a", 501, 9000)]


def test_partition_totals_add_up(spark, sf001):
    log = _rows(sf001, "access_log")
    parts = web.access_log_partition_totals(spark, sf001).collect()
    assert sum(p.requests for p in parts) == len(log)
    assert {p.grand_total for p in parts} == {sum(p.bytes_sum for p in parts)} == {sum(r["bytes"] or 0 for r in log)}


def _holt_winters(x, steps, p=7):
    level = sum(x[:p]) / p
    trend = (sum(x[p:2 * p]) / p - level) / p
    season = [v / level for v in x[:p]]
    for i in range(p, len(x)):
        new = 0.5 * x[i] / season[i - p] + 0.5 * (level + trend)
        trend, level = 0.5 * (new - level) + 0.5 * trend, new
        season.append(0.5 * x[i] / level + 0.5 * season[i - p])
    return [(level + h * trend) * season[len(x) - 1 - p + h] for h in range(1, steps + 1)]


def test_host_forecast_two_days_ahead(spark, sf001):
    log = _rows(sf001, "access_log")
    days = [r["ts"].toordinal() for r in log]
    counts = collections.defaultdict(collections.Counter)
    for row, day in zip(log, days):
        host = re.match(HOST_PATTERN, row["url"] or "")
        if host:
            counts[host[1].lower()][day] += 1
    last = max(days)
    span = range(max(min(days), last - 29), last + 1)
    expected = {(host, last + h): value for host, seen in counts.items()
                for h, value in enumerate(_holt_winters([seen[d] + 1e-10 for d in span], 2), start=1)}
    got = {(r.host, r.day.toordinal()): r.forecast for r in web.host_traffic_forecast(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) <= 1e-6 * max(1, abs(expected[k])) for k in got)


def test_view_catalog(spark, sf001):
    got = catalog.table_query_catalog(spark, sf001).collect()
    for table in catalog.SQL_TABLES:
        stored = pq.read_metadata(os.path.join(sf001, f"{table}.parquet"))
        mine = sorted((r.position, r.column_name, r.row_count) for r in got if r.view_name == table)
        assert mine == [(i, name, stored.num_rows) for i, name in enumerate(stored.schema.to_arrow_schema().names, start=1)]
    assert spark.sql("SELECT count(*) FROM stored_files WHERE path IS NULL").first()[0] == 0


def test_change_review_keeps_both_records_whole(spark, sf001):
    entries = {r["id"]: r for r in _rows(sf001, "faq")}
    expected = {c["change_id"]: (c["ask"], entries[c["id"]]["ask"], entries[c["id"]]["valid_term"])
                for c in _rows(sf001, "faq_changes") if c["id"] in entries}
    got = faq.faq_change_review(spark, sf001).collect()
    assert len(got) == len(expected)
    assert {r.change_id: (r.change.ask, r.entry.ask, r.entry.valid_term) for r in got} == expected


def test_refreshed_postings_equal_a_rebuild(spark, sf0001):
    columns = ["field", "term", "id", "tf", "positions", "field_len", "df"]
    refreshed = faq.faq_refresh_postings(spark, sf0001).select(columns).collect()
    after = faq.faq_after_state(spark, sf0001)
    rebuilt = search.build_postings(after, "id", faq.POSTING_FIELDS).select(columns).collect()
    assert sorted(map(repr, refreshed)) == sorted(map(repr, rebuilt))


def test_hourly_forecast(spark, sf001):
    rows = sorted(web.request_time_forecast(spark, sf001).collect(), key=lambda r: r.hour_start)
    for i in (13, 14, 40, len(rows) - 1):
        before = [r.value for r in rows[max(0, i - 30):i]]
        expected = _holt_winters(before, 1)[0] if len(before) >= 14 else None
        assert rows[i].forecast == expected or abs(rows[i].forecast - expected) <= 1e-6 * max(1, abs(expected))


def test_index_delta_leads_from_the_old_postings_to_the_new(spark, sf0001):
    """Each listed posting differs between two full builds, and all that differ are listed."""
    def built(docs):
        rows = search.build_postings(docs, "id", faq.POSTING_FIELDS).collect()
        return {(r.field, r.term, r.id): (r.tf, r.positions, r.field_len) for r in rows}

    old, new = built(faq.faq(spark, sf0001)), built(faq.faq_after_state(spark, sf0001))
    expected = {key: ("remove", None, None, None) for key in old.keys() - new.keys()}
    expected |= {key: ("replace" if key in old else "add", *new[key]) for key in new if old.get(key) != new[key]}
    delta = faq.faq_index_delta(spark, sf0001).collect()
    assert {(r.field, r.term, r.id): (r.action, r.tf, r.positions, r.field_len) for r in delta} == expected
    assert len(delta) == len(expected) and {"add", "replace", "remove"} == {r.action for r in delta}
