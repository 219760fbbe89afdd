"""Join helpers: enrichment, whole-side pairs, semi and anti joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enrich(facts: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner equi-join of facts with a dimension; facts without a match drop out."""
    return facts.join(dim, on, "inner")


def join_pairs(left: DataFrame, right: DataFrame, cond: Column | None = None,
               left_key: str | None = None, right_key: str | None = None,
               left_name: str = "left", right_name: str = "right") -> DataFrame:
    """Inner join on differently named keys, keeping each side whole as a struct column."""
    l = left.select(F.struct(*left.columns).alias(left_name))
    r = right.select(F.struct(*right.columns).alias(right_name))
    if cond is None:
        cond = F.col(f"{left_name}.{left_key}") == F.col(f"{right_name}.{right_key}")
    return l.join(r, cond, "inner")


def semi(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return df.join(keys, on, "left_semi")


def anti(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return df.join(keys, on, "left_anti")


def attach_total(df: DataFrame, name: str = "total") -> DataFrame:
    """Add the frame's row count as a column on every row.

    The count is a scalar subquery: computed once (partial counts per task,
    one tiny final merge) and inlined as a constant, with no join at all.
    """
    return df.withColumn(name, df.select(F.count(F.lit(1))).scalar())
