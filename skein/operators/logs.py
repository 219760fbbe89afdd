"""Web-log jobs: URL hit counts, top URLs per host, requests per region."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from skein.functions.web import ip_number, url_host
from skein.operators.ranges import range_lookup


def url_hits(log: DataFrame, url: str = "url") -> DataFrame:
    """``(host, url, hits)`` per exact URL string; rows without a host are left out."""
    hits = log.where(F.col(url).isNotNull()).groupBy(url).agg(F.count(F.lit(1)).alias("hits"))
    return hits.select(url_host(F.col(url)).alias("host"), url, "hits").where(F.col("host").isNotNull())


def top_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence, n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order`` with their 1-based rank.

    ``row_number() <= n`` lets Spark insert a group limit before the shuffle, so
    each task sends at most ``n`` rows per group instead of all of them.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n).withColumn(name, F.col(name).cast("int"))


def top_urls_per_host(log: DataFrame, n: int = 3, url: str = "url") -> DataFrame:
    """The ``n`` most requested URLs of each host, ties by URL ascending."""
    return top_per_group(url_hits(log, url), "host", [F.desc("hits"), F.asc(url)], n).select(
        "host", url, F.col("hits").cast("bigint"), "rank"
    )


def top_urls_for_hosts(log: DataFrame, hosts: Sequence[str], n: int = 3, url: str = "url") -> DataFrame:
    """``top_urls_per_host`` for the listed hosts only, in one job.

    The host filter runs on raw rows before counting, so other hosts are never aggregated.
    """
    wanted = log.where(url_host(F.col(url)).isin(list(hosts)))
    return top_urls_per_host(wanted, n, url)


def client_province(log: DataFrame, ranges: DataFrame, ip: str = "client_ip", keep: Sequence[str] = ()) -> DataFrame:
    """Province of each row's client address by range lookup (null for bad or unmatched addresses)."""
    numbered = log.select(ip, *keep, ip_number(F.col(ip)).alias("_ipn"))
    dims = ranges.select("lo", "hi", "province")
    found = range_lookup(numbered, dims, "_ipn")
    return found.select(ip, *keep, "province")


def hits_by_region(log: DataFrame, ranges: DataFrame, ip: str = "client_ip") -> DataFrame:
    """Requests per province of the client address.

    Rows are first counted per address (a hot crawler address becomes one row
    per task), then only distinct addresses go through the range lookup, and
    their counts are summed per province.
    """
    per_ip = log.groupBy(ip).agg(F.count(F.lit(1)).alias("_n"))
    located = client_province(per_ip, ranges, ip, keep=["_n"])
    return located.groupBy("province").agg(F.sum("_n").cast("bigint").alias("hits"))


def traffic_by_region_day(log: DataFrame, ranges: DataFrame, ts: str = "ts", ip: str = "client_ip",
                          value: str = "request_time") -> DataFrame:
    """Requests, mean ``value`` and distinct clients per (UTC day, province).

    Aggregated to (day, address) before the lookup; each address has one
    province, so distinct clients per province are the (day, address) rows.
    """
    per_ip = log.groupBy(F.to_date(ts).alias("day"), F.col(ip)).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"), F.count(value).alias("_cnt")
    )
    located = client_province(per_ip, ranges, ip, keep=["day", "_n", "_sum", "_cnt"])
    return located.groupBy("day", "province").agg(
        F.sum("_n").cast("bigint").alias("requests"),
        F.try_divide(F.sum("_sum"), F.nullif(F.sum("_cnt"), F.lit(0))).alias("mean_time"),
        F.count(ip).cast("bigint").alias("clients"),
    )
