import pytest

from skein.plans import game, stations
from skein.plans.sql import load
from tests.oracle import assert_same_rows, duck_connection

JOBS = [
    (game, "game_daily_kpis"),
    (game, "game_log_validation"),
    (game, "game_time_normalize"),
    (game, "player_event_lists"),
    (game, "player_level_ranking"),
    (game, "player_week_periods"),
    (game, "game_log_day_union"),
    (game, "game_log_day_intersect"),
    (game, "game_log_day_except"),
    (stations, "station_dwell_time"),
    (stations, "station_peak_load"),
    (stations, "station_top_dwell"),
    (stations, "station_stay_overlaps"),
]


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 86_400 * 400])
def test_dwell_time_independent_of_bucket_width(spark, sf001, duck, bucket_seconds):
    from skein.operators.stations import dwell_time
    from skein.sources.tables import read_table

    df = dwell_time(read_table(spark, sf001, "station_log"), bucket_seconds)
    assert assert_same_rows(df, duck, load("station_dwell_time")) > 0


def test_only_missing_values_are_quarantined(spark, tmp_path):
    """A made-up log: a type that is no number is odd, but not missing."""
    time = "2026年3月1日,星期日,05:32:38"
    rows = [("1", time, "s", "ann"), ("login", time, "s", "bob"), ("", time, "s", "cid"), (None, time, "s", "dee"), ("2", "--", "s", "eve"), ("2", time, "s", None)]
    log = spark.createDataFrame(rows, "event_type string, event_time string, server string, user_name string").selectExpr("*", "'' AS ip", "1 AS level", "'' AS detail")
    log.write.parquet(str(tmp_path / "game_log.parquet"))
    spark.conf.set("skein.output.dir", str(tmp_path / "out"))
    try:
        game.game_daily_kpis(spark, str(tmp_path))
    finally:
        spark.conf.unset("skein.output.dir")
    aside = spark.read.parquet(str(tmp_path / "out/game_daily_kpis/quarantine/*"))
    assert {(r.event_type, r.event_time, r.user_name) for r in aside.collect()} == {(None, time, "dee"), ("2", "--", "eve"), ("2", time, None)}
