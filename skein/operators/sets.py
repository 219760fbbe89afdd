"""Multiset operations: the ALL forms, which keep repeats, as counts per distinct row.

``intersectAll`` and ``exceptAll`` in Spark expand to one output row per
occurrence.  When the caller wants occurrence counts, counting first (a
partial aggregation on each side) and combining the counts with one
full-outer join avoids materialising every repeat of a hot row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Concatenation by column name."""
    return a.unionByName(b)


def intersect_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Each row ``min(m, n)`` times."""
    return a.intersectAll(b)


def except_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Each row ``max(m - n, 0)`` times."""
    return a.exceptAll(b)


def distinct_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def count_rows(df: DataFrame, key: Sequence[str], name: str = "occurrences") -> DataFrame:
    """Occurrences of each distinct row (nulls compare equal, as in set operations)."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias(name))


def _paired_counts(a: DataFrame, b: DataFrame, key: Sequence[str]) -> DataFrame:
    ca = count_rows(a, key, "_m")
    cb = count_rows(b, key, "_n")
    cond = None
    for k in key:
        c = ca[k].eqNullSafe(cb[k])
        cond = c if cond is None else cond & c
    joined = ca.join(cb, cond, "full_outer")
    return joined.select(
        *[F.coalesce(ca[k], cb[k]).alias(k) for k in key],
        F.coalesce(F.col("_m"), F.lit(0)).alias("_m"),
        F.coalesce(F.col("_n"), F.lit(0)).alias("_n"),
    )


def intersect_all_counts(a: DataFrame, b: DataFrame, key: Sequence[str], name: str = "occurrences") -> DataFrame:
    pc = _paired_counts(a, b, key)
    return pc.select(*key, F.least("_m", "_n").cast("bigint").alias(name)).where(F.col(name) > 0)


def except_all_counts(a: DataFrame, b: DataFrame, key: Sequence[str], name: str = "occurrences") -> DataFrame:
    pc = _paired_counts(a, b, key)
    return pc.select(*key, (F.col("_m") - F.col("_n")).cast("bigint").alias(name)).where(F.col(name) > 0)
