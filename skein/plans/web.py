"""Jobs over the web server access log (``access_log``) and the address ranges (``ip_ranges``)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skein.functions.web import ip_number, url_host, url_path
from skein.operators import aggregates, logs, ordering, timeseries
from skein.operators.intervals import with_next
from skein.operators.rate_limit import gap_sessions, rate_limit
from skein.session import fresh_path, output_path
from skein.sources import files, messages
from skein.sources.tables import read_table
from skein.streaming.guard import guard_requests
from skein.streaming.runner import run_available

ACCESS_COLUMNS = ["ts", "client_ip", "method", "url", "status", "bytes", "request_time", "user_agent", "referer"]
ACCESS_DDL = (
    "ts timestamp, client_ip string, method string, url string, status int, bytes bigint, "
    "request_time double, user_agent string, referer string"
)
# hosts watched by default in the per-host top-URL report
DEFAULT_HOSTS = ["www.example.com", "shop.example.com", "bbs.example.net"]


def log_order() -> list:
    """Time order of the log; ties broken so that only identical rows are interchangeable."""
    return [F.asc("ts"), F.asc_nulls_first("client_ip"), F.asc_nulls_first("url"), F.asc_nulls_first("user_agent")]


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_ranges")


def url_top_per_host(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most requested URLs of each host, written as one folder per host."""
    top = logs.top_urls_per_host(access_log(spark, data_dir), n)
    path = files.write_by_key(top, "host", fresh_path(spark, "url_top_per_host"))
    back = spark.read.schema("url string, hits bigint, rank int, host string").parquet(path)
    return back.select("host", "url", "hits", "rank")


def url_top_for_hosts(spark: SparkSession, data_dir: str, hosts: Sequence[str] = tuple(DEFAULT_HOSTS),
                      n: int = 3) -> DataFrame:
    """Top URLs for a given list of hosts only, in a single job."""
    return logs.top_urls_for_hosts(access_log(spark, data_dir), hosts, n)


def access_log_by_host_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the access log as one folder per host (null hosts in their own folder)."""
    log = access_log(spark, data_dir).withColumn("host", url_host(F.col("url")))
    path = files.write_by_key(log, "host", fresh_path(spark, "access_log_by_host"))
    back = spark.read.schema(ACCESS_DDL + ", host string").parquet(path)
    return back.select("host", *ACCESS_COLUMNS)


def access_log_hash_buckets(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Spread access rows into ``n`` files, all rows of one client address in the same file."""
    log = access_log(spark, data_dir).select("client_ip")
    path = files.write_hashed(log, "client_ip", n, fresh_path(spark, "access_log_hash_buckets"))
    return spark.read.parquet(path).select("client_ip", F.col("bucket").cast("int"))


def access_log_page(spark: SparkSession, data_dir: str, start: int = 100, size: int = 10) -> DataFrame:
    """One page of the log in time order, as a search front end requests it."""
    page = ordering.paginate(access_log(spark, data_dir), log_order(), start, size)
    return page.select("position", "ts", "client_ip", "url", "status")


def access_log_page_numbers(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """A 1-based page number of ``size`` rows for every row in time order."""
    log = access_log(spark, data_dir).select("ts", "client_ip", "url", "user_agent")
    return ordering.assign_pages(log, log_order(), size).select("page", "ts", "client_ip", "url")


def access_time_range_filter(spark: SparkSession, data_dir: str, start: str = "2026-03-10 00:00:00",
                             end: str = "2026-03-12 00:00:00", low: float = 100.0, high: float = 500.0) -> DataFrame:
    """Requests with ``start <= ts < end`` and ``low <= request_time < high`` (pushed to the scan)."""
    log = access_log(spark, data_dir)
    cond = (
        (F.col("ts") >= F.lit(start).cast("timestamp")) & (F.col("ts") < F.lit(end).cast("timestamp"))
        & (F.col("request_time") >= low) & (F.col("request_time") < high)
    )
    return log.where(cond).select("ts", "client_ip", "url", "request_time")


def access_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-log totals: rows, bytes, request-time range and time span."""
    return access_log(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.min("request_time").alias("min_time"),
        F.max("request_time").alias("max_time"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def status_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and mean response size per status code."""
    stats = aggregates.group_stats(access_log(spark, data_dir), ["status"], "bytes", "requests", "mean_bytes")
    return stats.select("status", F.col("requests").cast("bigint"), "mean_bytes")


def bytes_histogram(spark: SparkSession, data_dir: str, width: int = 1024) -> DataFrame:
    """Counts of positive response sizes in buckets of ``width`` bytes."""
    return aggregates.histogram(access_log(spark, data_dir), "bytes", width, "bucket", "requests").select(
        "bucket", F.col("requests").cast("bigint")
    )


def bytes_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs, root, half-even rounding, modulus and overflow-checked doubling of response sizes."""
    b = F.col("bytes")
    return access_log(spark, data_dir).where(b > 0).select(
        b.alias("bytes"),
        F.log2(b).alias("log2"),
        F.log10(b).alias("log10"),
        F.sqrt(b).alias("sqrt"),
        F.bround(b / F.lit(1024.0), 2).alias("kb"),
        F.pmod(b, F.lit(7)).cast("bigint").alias("mod7"),
        F.try_multiply(b, F.lit(2).cast("bigint")).alias("doubled"),
    )


def distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct hosts of the log's URLs."""
    hosts = access_log(spark, data_dir).select(url_host(F.col("url")).alias("host"))
    return hosts.where(F.col("host").isNotNull()).distinct()


def host_extended_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, extremes, mean, sum, sum of squares, variance and deviation of request time per host."""
    log = access_log(spark, data_dir).select(url_host(F.col("url")).alias("host"), "request_time")
    return aggregates.extended_stats(log.where(F.col("host").isNotNull()), ["host"], "request_time").select(
        "host", F.col("n").cast("bigint"), "min", "max", "mean", "sum", "sum_sq", "variance", "std_dev"
    )


def host_bytes_time_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of response size and request time per host."""
    log = access_log(spark, data_dir).select(url_host(F.col("url")).alias("host"), "bytes", "request_time")
    corr = aggregates.correlation(log.where(F.col("host").isNotNull()), "bytes", "request_time", ["host"])
    return corr.select("host", F.col("n").cast("bigint"), "pearson")


def ip_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct dotted client address with its 32-bit number (null when malformed)."""
    ips = access_log(spark, data_dir).where(F.col("client_ip").isNotNull()).select("client_ip").distinct()
    return ips.select("client_ip", ip_number(F.col("client_ip")).alias("ip_number"))


def province_hits(spark: SparkSession, data_dir: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Requests per province of the client address, stamped with ``run_date`` (today by default)."""
    hits = logs.hits_by_region(access_log(spark, data_dir), ip_ranges(spark, data_dir))
    stamp = F.current_date() if run_date is None else F.lit(str(run_date)).cast("date")
    return hits.select(stamp.alias("access_date"), "province", "hits")


def ip_province_hits(spark: SparkSession, data_dir: str, run_date: dt.date | str | None = None,
                     report_path: str | None = None) -> DataFrame:
    """Province hit counts appended to the region report table, stamped with the run date.

    The report table (``report_path``, by default a folder under the shared
    output root) is partitioned by ``access_date``; each run appends its rows
    with its own ``run_id``, so earlier rows are never deleted and a reader
    can take the newest run of a date.  Write errors propagate to the caller.
    Returns this run's rows as read back from the table.
    """
    import uuid

    if run_date is None:
        run_date = dt.datetime.now(dt.timezone.utc).date()
    run_id = uuid.uuid4().hex
    report = province_hits(spark, data_dir, run_date).withColumn("run_id", F.lit(run_id))
    path = report_path or output_path(spark, "region_report")
    report.coalesce(1).write.mode("append").partitionBy("access_date").parquet(path)
    back = spark.read.schema("province string, hits bigint, run_id string, access_date date").parquet(path)
    mine = (F.col("access_date") == F.lit(str(run_date)).cast("date")) & (F.col("run_id") == run_id)
    return back.where(mine).select("access_date", "province", "hits")


def province_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, mean request time and distinct clients per UTC day and province."""
    return logs.traffic_by_region_day(access_log(spark, data_dir), ip_ranges(spark, data_dir))


def slowest_requests(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` slowest successful requests, ties by time then URL."""
    log = access_log(spark, data_dir)
    order = [F.desc("request_time"), F.asc("ts"), F.asc_nulls_first("url")]
    where = (F.col("status") == 200) & F.col("request_time").isNotNull()
    top = ordering.top_k(log, order, k, where)
    return top.select("position", "ts", "client_ip", "url", "request_time")


def hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.date_histogram(access_log(spark, data_dir), "ts", "request_time")


def request_hourly_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and mean request time per UTC hour, empty hours inside the span included."""
    return hourly(spark, data_dir).select("hour_start", "requests", "mean_time")


def request_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact request-time percentiles 1, 5, 25, 50, 75, 95 and 99 per hour."""
    log = access_log(spark, data_dir).select(timeseries.bucket_start(F.col("ts")).alias("hour_start"), "request_time")
    return timeseries.exact_percentiles(log, "hour_start", "request_time")


def request_time_percentiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Hourly request-time percentiles from a sketch, rank error under ``n / accuracy``."""
    log = access_log(spark, data_dir).select(timeseries.bucket_start(F.col("ts")).alias("hour_start"), "request_time")
    return timeseries.approx_percentiles(log, "hour_start", "request_time", accuracy=accuracy)


def request_time_moving_average(spark: SparkSession, data_dir: str, window: int = 5) -> DataFrame:
    """Moving mean of the hourly mean request time over the preceding ``window`` hours."""
    series = hourly(spark, data_dir).select("hour_start", "mean_time")
    return timeseries.moving_average(series, "hour_start", "mean_time", window)


def request_time_forecast(spark: SparkSession, data_dir: str, window: int = 30, period: int = 7,
                          alpha: float = 0.5, beta: float = 0.5, gamma: float = 0.5) -> DataFrame:
    """Holt-Winters one-step forecast of the hourly mean request time."""
    series = hourly(spark, data_dir).select("hour_start", "mean_time")
    return timeseries.holt_winters_forecast(
        series, "hour_start", "mean_time", window, period, alpha, beta, gamma
    ).select("hour_start", "value", "forecast")


def login_requests(log: DataFrame) -> DataFrame:
    """POST requests to a ``/login`` page (query string ignored)."""
    return log.where((F.col("method") == "POST") & url_path(F.col("url")).endswith("/login"))


def login_rate_limit(spark: SparkSession, data_dir: str, limit: int = 10, ttl_seconds: int = 60) -> DataFrame:
    """Allow ten login requests per address per 60-second period opened by the first request."""
    posts = login_requests(access_log(spark, data_dir)).select("client_ip", "ts", "url", "user_agent")
    marked = rate_limit(
        posts, "client_ip", "ts", limit, ttl_seconds,
        tiebreak=[F.asc_nulls_first("url"), F.asc_nulls_first("user_agent")],
    )
    return marked.select("client_ip", "ts", "url", "period_start", "allowed")


def store_login_decisions(requests: DataFrame, sink: str, checkpoint: str, state_partitions: int | None = None) -> StreamingQuery:
    """Decide a stream of login requests as they arrive; call again with the same folders to continue after a stop."""
    decided = guard_requests(requests.select("client_ip", "ts", "url", "user_agent"), "client_ip", "ts", tiebreak=["url", "user_agent"])
    return run_available(decided.drop("user_agent"), checkpoint, "append", sink_path=sink, state_partitions=state_partitions)


def access_messages(spark: SparkSession, data_dir: str, topic: str = "access") -> DataFrame:
    """Access-log rows as tab-separated string messages keyed by client address."""
    log = access_log(spark, data_dir)
    fields = [F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSSSSS"), *[F.col(c) for c in ACCESS_COLUMNS[1:]]]
    return messages.to_messages(log, topic, key=F.col("client_ip"), fields=fields)


def publish_access_messages(spark: SparkSession, data_dir: str, topic: str = "access") -> DataFrame:
    """Publish the access log as messages; a file sink stands in for a broker here."""
    out = access_messages(spark, data_dir, topic)
    path = messages.publish(out, sink_path=fresh_path(spark, "published", topic))
    return spark.read.schema("topic string, key string, value string").json(path)


def status_hourly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per status code and UTC hour, every status on every hour of the log's span."""
    return timeseries.series_histogram(access_log(spark, data_dir), "ts", "status")


def status_request_forecast(spark: SparkSession, data_dir: str, window: int = 30, period: int = 7) -> DataFrame:
    """Holt-Winters one-step forecast of each status code's hourly request count.

    One series per status; the trailing frames are partitioned by status, so
    every series is forecast in parallel.
    """
    grid = timeseries.series_histogram(access_log(spark, data_dir), "ts", "status")
    return timeseries.holt_winters_forecast(
        grid, "hour_start", "requests", window, period, series=["status"]
    ).select("status", "hour_start", "value", "forecast")


# the method report as SQL over the registered log view
METHOD_REPORT_SQL = """
SELECT method, count(*) AS requests, sum(bytes) AS total_bytes, count(DISTINCT client_ip) AS clients
FROM access_log
GROUP BY method
"""


def access_log_sql_report(spark: SparkSession, data_dir: str, sql: str = METHOD_REPORT_SQL) -> DataFrame:
    """Run a SQL report over the access log registered as the view ``access_log``."""
    from skein.operators.relational import query_table

    return query_table(spark, sql, access_log=access_log(spark, data_dir))


def access_log_partition_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per input partition of the log, with the log's total bytes as the check."""
    return aggregates.partition_totals(access_log(spark, data_dir), "bytes").select(
        F.col("partition").alias("partition_id"), F.col("rows").alias("requests"), F.col("sum").alias("bytes_sum"), "grand_total")


def host_traffic_forecast(spark: SparkSession, data_dir: str, days: int = 2) -> DataFrame:
    """Holt-Winters forecast of each host's daily requests for the days after the end of the log."""
    log = access_log(spark, data_dir).select("ts", F.lower(url_host(F.col("url"))).alias("host"))
    return timeseries.daily_forecast(log, "ts", "host", days)


def _visits(log: DataFrame, gap_seconds: int) -> DataFrame:
    """Requests with an address and the number of their visit, ``_session``."""
    rows = log.where(F.col("client_ip").isNotNull()).select("client_ip", "ts", "url", F.unix_micros("ts").alias("_t"))
    # a request exactly one gap later still belongs to the visit
    return gap_sessions(rows, "client_ip", "_t", [F.col("_t")], gap_seconds * 1_000_000 + 1, 86_400 * 1_000_000)


def visitor_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Visits of each client address, parted where no request came for more than ``gap_seconds``."""
    return _visits(access_log(spark, data_dir), gap_seconds).groupBy("client_ip", "_session").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("requests"), F.count_distinct("url").alias("pages"),
    ).drop("_session")


def visitor_page_flow(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """How often visitors went from one page to another within a visit, and how many visitors did."""
    pages = _visits(access_log(spark, data_dir), gap_seconds).where(F.col("url").isNotNull())
    steps = with_next(pages, ["client_ip", "_session"], "ts", ["ts", "url"], ["url"]).select("client_ip", F.col("url").alias("from_url"), F.col("next.url").alias("to_url"))
    # per visitor first: a well-trodden path is then counted in parts
    each = steps.where(F.col("from_url") != F.col("to_url")).groupBy("from_url", "to_url", "client_ip").agg(F.count("*").alias("n"))
    return each.groupBy("from_url", "to_url").agg(F.sum("n").alias("steps"), F.count("*").alias("visitors"))
