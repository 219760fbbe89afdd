"""Time buckets over fact rows: histograms with empty buckets, percentiles, moving means, forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from skein.operators.ordering import global_positions

PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def bucket_start(ts: Column, interval: str = "1 hour") -> Column:
    """Start of the tumbling bucket holding ``ts`` (aligned to the epoch, UTC)."""
    return F.window(ts.cast("timestamp"), interval)["start"]


def date_histogram(df: DataFrame, ts: str, value: str | None = None, interval: str = "1 hour",
                   step_seconds: int = 3600, name: str = "hour_start") -> DataFrame:
    """Row count and mean of ``value`` per bucket, every bucket between the first and last present.

    The fact rows are aggregated first (partial aggregation per task); the
    calendar of buckets is generated from the aggregate's min and max and
    left-joined, so empty buckets appear with count 0 and a null mean.
    """
    start = bucket_start(F.col(ts), interval).alias(name)
    aggs = [F.count(F.lit(1)).alias("requests")]
    if value is not None:
        aggs.append(F.avg(value).alias("mean_time"))
    counts = df.groupBy(start).agg(*aggs)
    span = counts.agg(F.min(name).alias("lo"), F.max(name).alias("hi"))
    calendar = span.select(
        F.explode(F.sequence("lo", "hi", F.expr(f"make_dt_interval(0, 0, 0, {step_seconds})"))).alias(name)
    )
    out = calendar.join(counts, name, "left")
    return out.select(
        name,
        F.coalesce(F.col("requests"), F.lit(0)).cast("bigint").alias("requests"),
        *([F.col("mean_time")] if value is not None else []),
    )


def series_histogram(df: DataFrame, ts: str, series: str, interval: str = "1 hour", step_seconds: int = 3600,
                     name: str = "hour_start") -> DataFrame:
    """Row count per (series, bucket) for every series and every bucket of the whole span.

    Every distinct series takes the buckets of the span, and the aggregated
    counts are left-joined to this grid; missing cells get 0.
    """
    start = bucket_start(F.col(ts), interval).alias(name)
    counts = df.groupBy(F.col(series), start).agg(F.count(F.lit(1)).alias("requests"))
    first, last = counts.select(F.min(name)).scalar(), counts.select(F.max(name)).scalar()
    hours = F.sequence(first, last, F.expr(f"make_dt_interval(0, 0, 0, {step_seconds})"))
    named = counts.where(F.col(series).isNotNull()).select(series).distinct()
    calendar = named.select(series, F.explode(hours).alias(name))
    out = calendar.join(counts, [series, name], "left")
    return out.select(series, name, F.coalesce(F.col("requests"), F.lit(0)).cast("bigint").alias("requests"))


def exact_percentiles(df: DataFrame, key: str, value: str, percents: Sequence[int] = PERCENTS) -> DataFrame:
    """Exact percentiles per group by linear interpolation between closest ranks.

    With sorted values ``v0..v(n-1)`` and ``h = (n - 1) p / 100`` the result is
    ``v[floor h] + (h - floor h)(v[floor h + 1] - v[floor h])``.

    No group is ever collected into memory: all values are sorted once by
    (group, value) over range partitions, each value gets its global position,
    and only the two positions each percentile needs are picked out by a join.
    """
    vals = df.where(F.col(value).isNotNull()).select(F.col(key), F.col(value).cast("double").alias("_v"))
    ranked = global_positions(vals, [key, "_v"], "_pos")
    groups = ranked.groupBy(key).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("n"))
    wanted = groups.select(
        key, "n", "_first",
        F.explode(F.array(*[F.lit(p) for p in percents])).alias("_p"),
    ).withColumn("_h", (F.col("n") - 1) * F.col("_p") / F.lit(100.0))
    wanted = wanted.withColumn("_lo", F.floor("_h").cast("bigint")).withColumn(
        "_hi", F.least(F.col("_lo") + 1, F.col("n") - 1)
    )
    needed = wanted.select(key, F.explode(F.array(F.col("_first") + F.col("_lo"), F.col("_first") + F.col("_hi"))).alias("_pos")).distinct()
    picked = ranked.join(needed, [key, "_pos"], "left_semi").select(key, "_pos", "_v")
    lo = picked.select(key, F.col("_pos").alias("_lo_pos"), F.col("_v").alias("_vlo"))
    hi = picked.select(key, F.col("_pos").alias("_hi_pos"), F.col("_v").alias("_vhi"))
    w = wanted.withColumn("_lo_pos", F.col("_first") + F.col("_lo")).withColumn("_hi_pos", F.col("_first") + F.col("_hi"))
    w = w.join(lo, [key, "_lo_pos"]).join(hi, [key, "_hi_pos"])
    w = w.withColumn("_r", F.col("_vlo") + (F.col("_h") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo")))
    out = w.groupBy(key, "n").pivot("_p", list(percents)).agg(F.first("_r"))
    return out.select(key, F.col("n").cast("bigint"), *[F.col(str(p)).alias(f"p{p}") for p in percents])


def approx_percentiles(df: DataFrame, key: str, value: str, percents: Sequence[int] = PERCENTS,
                       accuracy: int = 10_000) -> DataFrame:
    """Percentiles per group from a mergeable quantile sketch; rank error at most ``n / accuracy``.

    Each returned value is one of the group's values; memory per group is
    bounded by the accuracy, not by the group size.
    """
    v = F.col(value).cast("double")
    q = F.percentile_approx(v, [p / 100.0 for p in percents], accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(key).agg(F.count(v).alias("n"), q.alias("_q"))
    return agg.select(key, "n", *[F.col("_q")[i].alias(f"p{p}") for i, p in enumerate(percents)])


def moving_average(buckets: DataFrame, t: str, metric: str, window: int = 5,
                   series: Sequence[str] = (), name: str = "moving_mean") -> DataFrame:
    """Mean of the non-null ``metric`` over the ``window`` buckets before each one (current excluded).

    Runs on bucketed series (one row per bucket), partitioned by series.
    """
    w = Window.partitionBy(*series).orderBy(t).rowsBetween(-window, -1)
    return buckets.withColumn(name, F.avg(metric).over(w))


def holt_winters(x: Column, period: int = 7, alpha: float = 0.5, beta: float = 0.5, gamma: float = 0.5,
                 steps: int = 1) -> Column:
    """Multiplicative Holt-Winters forecasts of the next ``steps`` values after the array ``x``, as an array.

    Null when ``x`` has fewer than ``2 * period`` values.  Level starts at the
    first season's mean, trend at the difference of the first two season means
    divided by the period, seasonal indices at ``x_i / level``; each later value
    updates level, trend and its seasonal index.  Step ``h`` is
    ``(level + h * trend)`` times the latest index of its place in the season.
    """
    p, n = period, F.size(x)
    level0 = F.aggregate(F.slice(x, 1, p), F.lit(0.0), lambda a, v: a + v) / F.lit(p)
    season2 = F.aggregate(F.slice(x, p + 1, p), F.lit(0.0), lambda a, v: a + v) / F.lit(p)
    trend0 = (season2 - level0) / F.lit(p)
    seas0 = F.transform(F.slice(x, 1, p), lambda v: v / level0)
    init = F.struct(level0.alias("L"), trend0.alias("T"), seas0.alias("S"))

    def step(acc, xi):
        s_old = F.element_at(acc["S"], F.size(acc["S"]) - F.lit(p - 1))
        new_l = F.lit(alpha) * xi / s_old + F.lit(1 - alpha) * (acc["L"] + acc["T"])
        new_t = F.lit(beta) * (new_l - acc["L"]) + F.lit(1 - beta) * acc["T"]
        new_s = F.lit(gamma) * xi / new_l + F.lit(1 - gamma) * s_old
        return F.struct(new_l.alias("L"), new_t.alias("T"), F.concat(acc["S"], F.array(new_s)).alias("S"))

    def ahead(state):
        return F.array(*[
            (state["L"] + F.lit(h) * state["T"]) * F.element_at(state["S"], n - F.lit(p - 1 - (h - 1) % p))
            for h in range(1, steps + 1)
        ])

    return F.when(n >= 2 * p, F.aggregate(F.slice(x, F.lit(p + 1), n), init, step, ahead))


def holt_winters_forecast(buckets: DataFrame, t: str, metric: str, window: int = 30, period: int = 7,
                          alpha: float = 0.5, beta: float = 0.5, gamma: float = 0.5,
                          series: Sequence[str] = (), pad: float = 1e-10, name: str = "forecast") -> DataFrame:
    """Holt-Winters forecast of each bucket from the up to ``window`` buckets before it.

    Null values count as 0; every value is padded by ``pad``.  The trailing
    values are gathered per row with a bounded window frame and folded on the JVM.
    """
    value = (F.coalesce(F.col(metric).cast("double"), F.lit(0.0)) + F.lit(pad)).alias("value")
    frame = Window.partitionBy(*series).orderBy(t).rowsBetween(-window, -1)
    with_x = buckets.select(*series, t, value).withColumn("_x", F.collect_list("value").over(frame))
    return with_x.withColumn(name, holt_winters(F.col("_x"), period, alpha, beta, gamma)[0]).drop("_x")


def daily_forecast(events: DataFrame, ts: str, series: str, steps: int = 2, window: int = 30, period: int = 7,
                   pad: float = 1e-10) -> DataFrame:
    """Forecast each series' row count for the ``steps`` days after the last day of ``events``.

    A series has a value for every UTC day from the first to the last of all
    events, 0 on days without any; its last ``window`` values are used.  Events
    without a series only widen the span.  Each series is one short array, so
    any number of series is forecast in parallel.
    """
    first, last = (events.select(F.to_date(end(ts))).scalar() for end in (F.min, F.max))
    counts = events.where(F.col(series).isNotNull()).groupBy(series, F.to_date(ts).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    recent = F.when(F.col("day") > F.date_sub("last", window), F.struct("day", "n"))
    by_day = counts.withColumn("last", last).groupBy(series).agg(F.map_from_entries(F.collect_list(recent)).alias("counts"))
    spans = by_day.withColumn("last", last).withColumn("start", F.greatest(first, F.date_sub("last", window - 1)))
    value = F.transform(F.sequence("start", "last"),
                        lambda day: F.coalesce(F.element_at("counts", day), F.lit(0)).cast("double") + F.lit(pad))
    ahead = spans.select(series, "last", value.alias("x")).select(series, "last", holt_winters(F.col("x"), period, steps=steps).alias("ahead"))
    step = F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step")
    return ahead.select(series, "last", "ahead", step).select(
        series, F.date_add("last", F.col("step")).alias("day"), F.get("ahead", F.col("step") - 1).alias("forecast"))
