"""General table preparation: projections, range and event filters, presence tests, period
expansion, interval relations, JSON paths, map merging, SQL over registered views."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def project(df: DataFrame, **exprs: Column | str) -> DataFrame:
    """Select, rename, cast and derive columns: each keyword names an output column and gives a
    Column or a SQL expression (``try_cast`` keeps bad values null instead of failing)."""
    return df.select(*[(F.expr(e) if isinstance(e, str) else e).alias(name) for name, e in exprs.items()])


def filter_range(df: DataFrame, col: str, gt=None, gte=None, lt=None, lte=None) -> DataFrame:
    """Rows inside an open, closed or one-sided range of numbers, strings or times.

    The bounds become plain comparisons, which Spark pushes into the Parquet scan.
    A relative time range takes explicit bounds computed by the caller from its own ``now``.
    """
    c = F.col(col)
    cond = F.lit(True)
    for bound, op in ((gt, c.__gt__), (gte, c.__ge__), (lt, c.__lt__), (lte, c.__le__)):
        if bound is not None:
            cond = cond & op(F.lit(bound))
    return df.where(cond)


def filter_events(df: DataFrame, types: Sequence[str] | None = None, start: dt.datetime | str | None = None,
                  end: dt.datetime | str | None = None, type_col: str = "event_type", ts_col: str = "ts") -> DataFrame:
    """Events whose type is in ``types`` and whose time lies in ``[start, end)``; either part optional."""
    if types is not None:
        df = df.where(F.col(type_col).isin(list(types)))
    if start is not None:
        df = df.where(F.col(ts_col) >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(F.col(ts_col) < F.lit(end).cast("timestamp"))
    return df


def filter_exists(df: DataFrame, field: str, present: bool = True) -> DataFrame:
    """Rows that have (or lack) a value in ``field``."""
    return df.where(F.col(field).isNotNull() if present else F.col(field).isNull())


def sort_nulls(df: DataFrame, col: str, descending: bool = False) -> DataFrame:
    """Ascending with nulls first, or its exact reverse (descending with nulls last)."""
    return df.orderBy(F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_first())


_UNITS = {"day": "DAY", "month": "MONTH", "year": "YEAR"}


def expand_periods(df: DataFrame, start: str, end: str, unit: str = "day", step: int = 1,
                   name: str = "period_start") -> DataFrame:
    """One row per period start ``start + k * step units`` inside ``[start, end)``, with their count.

    Steps are counted from ``start`` (31 January plus one month is 28 February,
    plus two months is 31 March), not added to the previous period.
    """
    if unit not in _UNITS:
        raise ValueError(f"unit must be one of {sorted(_UNITS)}")
    if unit == "day":
        n = F.datediff(F.col(end), F.col(start))
    else:
        months = F.months_between(F.col(end), F.col(start))
        n = months if unit == "month" else months / 12
    count_guess = F.greatest(F.ceil(n / step).cast("int") + 1, F.lit(0))
    ks = F.sequence(F.lit(0), count_guess)
    shifted = F.transform(ks, lambda k: _add(F.col(start), unit, k * step))
    inside = F.filter(shifted, lambda d: (d >= F.col(start)) & (d < F.col(end)))
    out = df.withColumn("_starts", inside)
    return out.withColumn("periods", F.size("_starts").cast("bigint")).withColumn(name, F.explode("_starts")).drop("_starts")


def _add(c: Column, unit: str, k: Column) -> Column:
    if unit == "day":
        return F.date_add(c.cast("date"), k)
    months = k if unit == "month" else k * 12
    return F.add_months(c.cast("date"), months)


def shift_dates(df: DataFrame, col: str, days: int = 0, months: int = 0, prefix: str = "") -> DataFrame:
    """Calendar shifts of a timestamp column, time of day kept (a month shift clips to the month's
    last day), with the day's bounds."""
    t = F.col(col)
    day = F.date_trunc("day", t)
    return df.select(
        "*",
        day.alias(f"{prefix}day_start"),
        (day + F.expr("INTERVAL 1 DAY")).alias(f"{prefix}next_day"),
        (t + F.make_interval(F.lit(0), F.lit(months), F.lit(0), F.lit(days))).alias(f"{prefix}shifted"),
    )


def compare_intervals(df: DataFrame, a_lo: str, a_hi: str, b_lo: str, b_hi: str) -> DataFrame:
    """Relations of two closed intervals per row: ``a`` encloses ``b``, ``a`` contains ``b``'s start,
    they are connected (touching counts), their intersection (null when disjoint) and span."""
    connected = (F.col(a_lo) <= F.col(b_hi)) & (F.col(b_lo) <= F.col(a_hi))
    return df.select(
        "*",
        ((F.col(a_lo) <= F.col(b_lo)) & (F.col(b_hi) <= F.col(a_hi))).alias("encloses"),
        ((F.col(a_lo) <= F.col(b_lo)) & (F.col(b_lo) <= F.col(a_hi))).alias("contains_start"),
        connected.alias("connected"),
        F.when(connected, F.greatest(a_lo, b_lo)).alias("intersection_lo"),
        F.when(connected, F.least(a_hi, b_hi)).alias("intersection_hi"),
        F.least(a_lo, b_lo).alias("span_lo"),
        F.greatest(a_hi, b_hi).alias("span_hi"),
    )


def extract_json(df: DataFrame, col: str, paths: Mapping[str, str], missing: str | None = "") -> DataFrame:
    """One column per JSON path of a JSON text column; a missing path gives ``missing``."""
    return df.select("*", *[F.coalesce(F.get_json_object(F.col(col), p), F.lit(missing)).alias(n) for n, p in paths.items()])


def merge_maps(a: Column, b: Column) -> Column:
    """Merge two maps, ``b`` winning on shared keys."""
    return F.map_zip_with(a, b, lambda k, x, y: F.coalesce(y, x))


def invert_map(m: Column) -> Column:
    """Swap keys and values of a one-to-one map."""
    return F.map_from_arrays(F.map_values(m), F.map_keys(m))


def query_table(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over the given frames registered as temporary views under their keyword names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def list_tables(spark: SparkSession) -> DataFrame:
    """The tables and views the session can see."""
    return spark.sql("SHOW TABLES")


def describe(spark: SparkSession, table: str) -> DataFrame:
    """Column names and types of a table or view."""
    return spark.sql(f"DESCRIBE TABLE {table}")


def view_catalog(spark: SparkSession, **tables: DataFrame) -> DataFrame:
    """Register frames as SQL views under their keyword names and describe them: a row per view and
    column with its place, name, type and the view's row count (counted by SQL over the view)."""
    counts = [f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}" for name in tables]
    columns = [
        (name, position, field.name, field.dataType.simpleString())
        for name, df in tables.items() for position, field in enumerate(df.schema.fields, start=1)
    ]
    described = spark.createDataFrame(columns, "view_name string, position int, column_name string, data_type string")
    return described.join(query_table(spark, " UNION ALL ".join(counts), **tables), "view_name")
