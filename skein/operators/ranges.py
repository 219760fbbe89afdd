"""Range lookup: the closed range ``[lo, hi]`` that contains each value.

A range join with only ``lo <= v <= hi`` is a nested loop.  Ranges are
instead exploded to fixed-width buckets of the value space (``v >> bits``),
so the lookup becomes an equi-join on the bucket followed by the ``between``
check.  Bucket width trades copies of a wide range against candidates per
bucket; the default 2^16 splits an IPv4 space into 65,536 buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def bucket_ranges(ranges: DataFrame, lo: str = "lo", hi: str = "hi", bits: int = 16) -> DataFrame:
    """One row per (range, bucket it touches), with the bucket in ``_bucket``."""
    first = F.shiftright(F.col(lo), bits)
    last = F.shiftright(F.col(hi), bits)
    return ranges.where(F.col(lo) <= F.col(hi)).withColumn("_bucket", F.explode(F.sequence(first, last)))


def range_lookup(facts: DataFrame, ranges: DataFrame, value: str, lo: str = "lo", hi: str = "hi",
                 bits: int = 16, how: str = "left") -> DataFrame:
    """Attach to each fact the columns of the range containing ``facts[value]``.

    Ranges must be disjoint (each value matches at most one).  With ``how='left'``
    a value in no range, or a null value, keeps its row with null range columns.
    Spark broadcasts the bucketed ranges where their size allows it.
    """
    buckets = bucket_ranges(ranges, lo, hi, bits)
    keyed = facts.withColumn("_bucket", F.shiftright(F.col(value), bits))
    cond = (keyed["_bucket"] == buckets["_bucket"]) & keyed[value].between(buckets[lo], buckets[hi])
    joined = keyed.join(buckets, cond, how)
    return joined.drop(keyed["_bucket"]).drop(buckets["_bucket"])
