"""Sorting, positions, paging and top-k without funnelling all rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from skein.session import cut_lineage

MAX_WINDOW = 10_000  # deepest row a page request may reach (start + size)


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_positions(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add a 1-based position of every row in the total order ``order``.

    A window with no partition key would sort every row in one task.  Instead
    the rows are range-partitioned on the sort key (Spark samples the key, so a
    value holding a third of the rows is split by the later sort columns),
    sorted inside each range, numbered by their offset inside the range, and
    shifted by the row count of all earlier ranges.  The per-range counts are
    one row per partition, so broadcasting them is bounded by the partition
    count, not by the data.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _cols(order)
    # Stored before it is read twice: a second sort could draw other range bounds.
    ranged = cut_lineage(
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_rid", 33))
        .withColumn("_local", F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1)))
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    out = ranged.join(F.broadcast(offsets), "_part", "inner")
    return out.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint")).drop(
        "_rid", "_part", "_local", "_offset"
    )


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, where: Column | None = None,
          name: str | None = "position") -> DataFrame:
    """Filter, sort, keep the first ``k`` rows (Spark plans a per-task top-k and a merge)."""
    if where is not None:
        df = df.where(where)
    cols = _cols(order)
    top = df.orderBy(*cols).limit(k)
    if name:
        top = top.withColumn(name, F.row_number().over(Window.orderBy(*cols)).cast("int"))
    return top


def check_page(start: int, size: int, max_window: int = MAX_WINDOW) -> None:
    if start < 0 or size < 0:
        raise ValueError("start and size must not be negative")
    if start + size > max_window:
        raise ValueError(f"start + size must not exceed {max_window}")


def paginate(df: DataFrame, order: Sequence[Column | str], start: int = 0, size: int = 10,
             name: str = "position", max_window: int = MAX_WINDOW) -> DataFrame:
    """One page of sorted rows with their 0-based position; ``start + size`` is capped.

    Only the first ``start + size`` rows are ever ranked (a top-k per task and a
    merge), so the cost does not grow with the table beyond one scan.
    """
    check_page(start, size, max_window)
    cols = _cols(order)
    head = df.orderBy(*cols).limit(start + size)
    numbered = head.withColumn(name, (F.row_number().over(Window.orderBy(*cols)) - 1).cast("bigint"))
    return numbered.where(F.col(name) >= start)


def assign_pages(df: DataFrame, order: Sequence[Column | str], size: int = 20, name: str = "page") -> DataFrame:
    """A 1-based page number of ``size`` rows for every row, in ``order``; the last page may be short."""
    positioned = global_positions(df, order, "_pos")
    return positioned.withColumn(name, (F.floor((F.col("_pos") - 1) / size) + 1).cast("bigint")).drop("_pos")


def sort_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Multi-key sort with mixed directions, e.g. ``sort_by(df, desc('score'), asc('age'))``."""
    return df.orderBy(*_cols(keys))
