"""Grouped statistics: counts, means, histograms, totals, extended stats, correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_stats(df: DataFrame, keys: Sequence[str], col: str | None = None,
                count_name: str = "count", mean_name: str = "mean") -> DataFrame:
    """Row count and mean of ``col`` per group; with no ``col``, just the frequencies."""
    aggs = [F.count(F.lit(1)).alias(count_name)]
    if col is not None:
        aggs.append(F.avg(col).alias(mean_name))
    return df.groupBy(*keys).agg(*aggs)


def histogram(df: DataFrame, col: str, width: int, bucket_name: str = "bucket",
              count_name: str = "count") -> DataFrame:
    """Counts of positive values by ``floor(x / width) * width``; one row per non-empty bucket."""
    bucket = (F.floor(F.col(col) / F.lit(width)) * F.lit(width)).cast("bigint").alias(bucket_name)
    return df.where(F.col(col) > 0).groupBy(bucket).agg(F.count(F.lit(1)).alias(count_name))


def totals(df: DataFrame, col: str) -> DataFrame:
    """Whole-table count, sum, min and max of ``col`` in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.sum(col).alias("sum"), F.min(col).alias("min"), F.max(col).alias("max")
    )


def partition_totals(df: DataFrame, col: str) -> DataFrame:
    """Row count and sum of ``col`` per physical input partition, with the sum of the whole table as the check.

    Nulls add nothing; a partition without any value has the sum 0.
    """
    total = F.coalesce(F.sum(col), F.lit(0))
    parts = df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"), total.alias("sum"))
    return parts.withColumn("grand_total", df.select(total).scalar())


def extended_stats(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Count, min, max, mean, sum, sum of squares, population variance and deviation per group.

    Groups whose values are all null get count 0 and nulls elsewhere.
    """
    x = F.col(col)
    return df.groupBy(*keys).agg(
        F.count(x).alias("n"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.avg(x).alias("mean"),
        F.sum(x).alias("sum"),
        F.sum(x * x).alias("sum_sq"),
        F.var_pop(x).alias("variance"),
        F.stddev_pop(x).alias("std_dev"),
    )


def pearson(x: Column, y: Column) -> Column:
    """Population Pearson r of complete pairs; null when a deviation is 0 (an aggregate)."""
    pair = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(pair, x), F.when(pair, y)
    denom = F.stddev_pop(xs) * F.stddev_pop(ys)
    return F.when(F.count(xs) >= 2, F.try_divide(F.covar_pop(xs, ys), F.nullif(denom, F.lit(0.0))))


def correlation(df: DataFrame, x: str, y: str, keys: Sequence[str]) -> DataFrame:
    """Pearson r of ``x`` and ``y`` per group over rows where both are present, with their count."""
    pair = F.col(x).isNotNull() & F.col(y).isNotNull()
    return df.where(pair).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), pearson(F.col(x).cast("double"), F.col(y).cast("double")).alias("pearson")
    )


def top_terms(df: DataFrame, field: str, size: int = 10, count_name: str = "count") -> DataFrame:
    """The ``size`` most frequent non-null values of ``field`` by count, then value, with their rank."""
    from skein.operators.ordering import top_k

    counts = df.where(F.col(field).isNotNull()).groupBy(field).agg(F.count(F.lit(1)).alias(count_name))
    return top_k(counts, [F.desc(count_name), F.asc(field)], size, name="rank")


def collect_values(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """Key to the list of its values ordered by ``order`` (repeats kept)."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return df.groupBy(key).agg(F.transform(pairs, lambda p: p["v"]).alias("values"))


def cross_table(df: DataFrame, row: str, col: str, value: str, columns: Sequence[str]) -> DataFrame:
    """Two-key table: one row per ``row`` value and one column per listed ``col`` value."""
    return df.groupBy(row).pivot(col, list(columns)).agg(F.first(value))
