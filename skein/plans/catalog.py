"""Jobs over the category forest (``categories``), and the catalog of the raw tables as SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators import hierarchy
from skein.operators.relational import view_catalog
from skein.sources.tables import read_table


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "categories")


def category_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root nodes: parent null or not a node."""
    return hierarchy.tree_roots(categories(spark, data_dir)).select("id", "pid", "name")


def category_paths(spark: SparkSession, data_dir: str, max_depth: int = 64) -> DataFrame:
    """Every category reachable from a root, with root, depth and path of ids."""
    return hierarchy.tree_paths(categories(spark, data_dir), max_depth)


def category_tree_json(spark: SparkSession, data_dir: str, max_depth: int = 64) -> DataFrame:
    """One nested JSON document per root, children inside their parents ordered by id."""
    return hierarchy.tree_json(categories(spark, data_dir), max_depth)


# the raw tables offered to SQL users
SQL_TABLES = [
    "access_log", "ip_ranges", "game_log", "messages", "station_log", "base_stations", "faq", "faq_changes",
    "ratings", "categories", "cell_puts", "counter_ops", "stored_files",
]


def table_query_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw tables as SQL views and list their columns, types and row counts."""
    return view_catalog(spark, **{name: read_table(spark, data_dir, name) for name in SQL_TABLES})
