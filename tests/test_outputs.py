"""Outputs that last: alerts written by a stream that stops and restarts, aliases, the appended report."""

import os
import tempfile

from skein.plans import faq, web
from skein.streaming import bursts


def test_alerts_survive_a_restart_and_late_events_withdraw_them(spark):
    base = tempfile.mkdtemp(prefix="skein-alerts-")
    source, store, checkpoint = (os.path.join(base, part) for part in ("source", "store", "checkpoint"))

    def run(events):
        frame = spark.createDataFrame(events, "user string, s long").selectExpr("user", "timestamp_seconds(s) AS event_ts")
        frame.write.mode("append").parquet(source)
        bursts.store_alerts(spark.readStream.schema(frame.schema).parquet(source), store, checkpoint, 2)
        standing = {(r.user, r.uses, r.avg_gap_ms) for r in bursts.read_alerts(spark, store).collect()}
        whole = bursts.detect_bursts(spark.read.parquet(source))
        assert standing == {(r.user, r.uses, r.avg_gap_ms) for r in whole.collect()}
        return standing

    # made-up uses, all inside the window from second 1000 to 1300 that no other window shares
    assert run([("a", 1200 + i) for i in range(-100, -95)] + [("b", 1100), ("b", 1101)]) == {("a", 5, 800.0)}
    assert run([("b", 1102), ("b", 1103), ("b", 1104)]) == {("a", 5, 800.0), ("b", 5, 800.0)}
    assert run([("a", 1010)]) == {("b", 5, 800.0)}


def test_alias_moves_to_the_new_table(spark, sf0001):
    first = faq.faq_republish(spark, sf0001, "faq_alias_test")
    tables = {t.name for t in spark.catalog.listTables() if t.name.startswith("faq_alias_test_")}
    again = faq.faq_republish(spark, sf0001, "faq_alias_test")
    assert first.count() == again.count() == faq.faq(spark, sf0001).count()
    assert spark.newSession().table("faq_alias_test").count() == again.count()
    assert spark.table(tables.pop()).count() == again.count()


def test_report_accumulates(spark, sf0001):
    report = os.path.join(tempfile.mkdtemp(prefix="skein-report-"), "report")
    one = web.ip_province_hits(spark, sf0001, "2026-04-01", report).count()
    two = web.ip_province_hits(spark, sf0001, "2026-04-02", report).count()
    assert spark.read.parquet(report).count() == one + two
