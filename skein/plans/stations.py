"""Jobs over phone connections to cell stations (``station_log``, ``base_stations``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators import stations
from skein.session import fresh_path, publish_latest
from skein.sources.files import write_parquet
from skein.sources.tables import read_table


def station_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total seconds each phone stayed at each station, from paired connect and disconnect events."""
    return stations.dwell_time(read_table(spark, data_dir, "station_log"))


def station_top_dwell(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Each phone's two longest-stay known stations with coordinates, written as a table."""
    top = stations.top_stations(read_table(spark, data_dir, "station_log"), read_table(spark, data_dir, "base_stations"), n)
    path = write_parquet(top, fresh_path(spark, "station_top_dwell"))
    return publish_latest(spark, "station_top_dwell", path)


def station_stay_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive stays of a phone that overlap or touch."""
    return stations.stay_overlaps(read_table(spark, data_dir, "station_log"))


def station_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most phones that each station served at the same time, and when."""
    return stations.peak_load(read_table(spark, data_dir, "station_log"))
