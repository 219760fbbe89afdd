"""User metrics over event logs: validation, new and active users, retention, per-user summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.times import parse_game_time
from skein.operators.intervals import paired_events, share_by_day
from skein.operators.ordering import global_positions

REGISTER = "1"
LOGIN = "2"
LOGOUT = "3"


def validate_game_log(log: DataFrame) -> DataFrame:
    """Type the raw game log and say, per row, whether it is usable and why not.

    Adds ``event_ts`` (parsed time, null when unparseable), ``event_code``
    (the trimmed type as an integer, null when not an integer), ``valid`` and
    ``reason`` (``bad_time``, ``bad_type`` or ``no_user``, the first failing
    check).  Every input row yields one output row; the raw columns stay.
    """
    ts = parse_game_time(F.col("event_time"))
    code = F.expr("try_cast(trim(event_type) AS INT)")
    typed = log.withColumn("event_ts", ts).withColumn("event_code", code)
    reason = (
        F.when(F.col("event_ts").isNull(), F.lit("bad_time"))
        .when(F.col("event_code").isNull(), F.lit("bad_type"))
        .when(F.col("user_name").isNull(), F.lit("no_user"))
    )
    return typed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def daily_kpis(events: DataFrame, lag_days: int = 1) -> DataFrame:
    """New users, active users, retained registrations and retention rate for every day.

    ``events`` needs ``event_type`` (raw code text), ``user_name`` and
    ``event_ts``.  Registrations are counted as rows, not users.  ``retained``
    on day D counts registration rows of day D - lag whose user logs in on D;
    ``cohort`` is the registration rows of D - lag (null when there are none).

    Plan: one aggregation to (day, user) -- partial aggregation map-side, so a
    user holding a third of all rows still only sends one row per task -- then
    the day-shifted registrations are joined back on (day, user) and a second,
    tiny aggregation goes to days.
    """
    timed = events.where(F.col("event_ts").isNotNull())
    day = F.to_date("event_ts").alias("day")
    etype = F.col("event_type")
    per_user_day = timed.groupBy(day, F.col("user_name")).agg(
        F.count_if(etype == REGISTER).alias("regs"),
        F.max((etype == LOGIN).cast("int")).alias("login"),
        F.max(etype.isin(REGISTER, LOGIN).cast("int")).alias("active"),
    )
    shifted = per_user_day.where(F.col("regs") > 0).select(
        F.date_add("day", lag_days).alias("day"), "user_name", F.col("regs").alias("prev_regs")
    )
    joined = per_user_day.join(shifted, ["day", "user_name"], "full_outer")
    per_day = joined.groupBy("day").agg(
        F.count("regs").alias("present"),
        F.coalesce(F.sum("regs"), F.lit(0)).alias("new_users"),
        F.count(F.when((F.col("active") == 1) & F.col("user_name").isNotNull(), True)).alias("active_users"),
        F.coalesce(F.sum(F.when(F.col("login") == 1, F.col("prev_regs"))), F.lit(0)).alias("retained"),
        F.sum("prev_regs").alias("cohort"),
    )
    return per_day.where(F.col("present") > 0).select(
        "day",
        F.col("new_users").cast("bigint").alias("new_users"),
        F.col("active_users").cast("bigint").alias("active_users"),
        F.col("retained").cast("bigint").alias("retained"),
        F.col("cohort").cast("bigint").alias("cohort"),
        F.try_divide(F.col("retained").cast("double"), F.col("cohort")).alias("retention_rate"),
    )


def retained_users(events: DataFrame, lag_days: int = 1) -> DataFrame:
    """Registration rows whose user logs in ``lag_days`` later; the logins side is distinct, so
    this is a semi join and a registration row is kept once however often the user logs in."""
    timed = events.where(F.col("event_ts").isNotNull()).withColumn("day", F.to_date("event_ts"))
    regs = timed.where(F.col("event_type") == REGISTER)
    logins = timed.where(F.col("event_type") == LOGIN).select(
        "user_name", F.date_sub("day", lag_days).alias("day")
    )
    return regs.join(logins, ["user_name", "day"], "left_semi")


def daily_new_users(events: DataFrame) -> DataFrame:
    """Registration rows per day."""
    return daily_kpis(events).select("day", "new_users")


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct users who registered or logged in, per day."""
    return daily_kpis(events).select("day", "active_users")


def event_lists(events: DataFrame, user: str = "user_name", ts: str = "event_ts",
                code: str = "event_code") -> DataFrame:
    """Each user's event codes ordered by time, ties by code; repeats kept.

    ``collect_list`` of (ts, code) structs sorted with ``array_sort``: the list
    is the required output, so its size is the user's event count.
    """
    pairs = F.array_sort(F.collect_list(F.struct(F.col(ts).alias("t"), F.col(code).alias("c"))))
    return (
        events.groupBy(user)
        .agg(pairs.alias("pairs"))
        .select(user, F.size("pairs").cast("bigint").alias("n"), F.transform("pairs", lambda p: p["c"]).alias("events"))
    )


def level_ranking(events: DataFrame, user: str = "user_name", level: str = "level") -> DataFrame:
    """Users by highest level reached (descending), then name, with a 1-based position.

    Positions come from range-partitioned sorting of the per-user aggregate,
    not from a window over the whole table.
    """
    best = events.where(F.col(level).isNotNull()).groupBy(user).agg(F.max(level).alias("max_level"))
    return global_positions(best, [F.desc("max_level"), F.asc(user)])


def activity_periods(events: DataFrame, step_days: int = 7, user: str = "user_name",
                     ts: str = "event_ts") -> DataFrame:
    """Period starts ``first + k * step_days`` inside ``[first, last)`` of each user's active days."""
    span = events.where(F.col(ts).isNotNull()).groupBy(user).agg(
        F.min(F.to_date(ts)).alias("first_day"), F.max(F.to_date(ts)).alias("last_day")
    )
    span = span.where(F.col("last_day") > F.col("first_day"))
    n = F.ceil(F.datediff("last_day", "first_day") / F.lit(step_days)).cast("int")
    starts = span.select(
        user,
        n.cast("bigint").alias("periods"),
        F.explode(F.sequence(F.lit(0), n - 1)).alias("k"),
        "first_day",
    )
    return starts.select(user, F.date_add("first_day", F.col("k") * step_days).alias("period_start"), "periods")


def daily_online(log: DataFrame) -> DataFrame:
    """Seconds online and number of stays per player and UTC day.

    A login whose next login or logout, on any server, is a logout gives a
    stay; a stay over midnight is shared out between its days.
    """
    events = log.where(F.col("event_type").isin(LOGIN, LOGOUT)).select(
        F.struct("user_name").alias("player"),  # a struct, so that joins keep events without a name together
        (F.col("event_type") == LOGIN).cast("int").alias("login"), parse_game_time(F.col("event_time")).alias("t"),
    )
    online = paired_events(events.where(F.col("t").isNotNull()).distinct(), ["player"], "login", opening_first=False)
    return share_by_day(online).groupBy(F.col("player.user_name").alias("user_name"), "day").agg(
        F.sum("seconds").alias("online_seconds"), F.count(F.lit(1)).alias("stays"))
