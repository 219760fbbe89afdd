"""Jobs over the game server log (``game_log``): validation, daily KPIs, per-player views, day sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.times import epoch_millis
from skein.operators import sets, users
from skein.session import fresh_path, publish_latest
from skein.sources.files import write_parquet
from skein.sources.tables import read_table

# the game log's columns, declared rather than inferred
GAME_LOG_COLUMNS = {
    "event_type": "string", "event_time": "string", "server": "string", "user_name": "string",
    "ip": "string", "level": "int", "detail": "string",
}


def game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw pipe-field game log with its declared column types."""
    raw = read_table(spark, data_dir, "game_log")
    return raw.select(*[F.col(c).cast(t).alias(c) for c, t in GAME_LOG_COLUMNS.items()])


def validated_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.validate_game_log(game_log(spark, data_dir))


def game_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the game log into typed valid rows and a quarantine with reasons.

    Writes one folder partitioned by ``valid``: ``valid=true`` is the typed table,
    ``valid=false`` the quarantine.  Returns every row with its outcome.
    """
    checked = validated_game_log(spark, data_dir).select(
        "user_name", "server", "event_code", "event_ts", "level", "valid", "reason"
    )
    path = write_parquet(checked, fresh_path(spark, "game_log_validation"), partition_by=["valid"])
    back = spark.read.schema(
        "user_name string, server string, event_code int, event_ts timestamp, level int, reason string, valid boolean"
    ).parquet(path)
    return back.select("user_name", "server", "event_code", "event_ts", "level", "valid", "reason")


def game_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new users, active users, next-day retention for every day of the game log.

    Rows with an unparseable time, no type or no user are quarantined; the KPI
    table is written as a new version, becomes the current ``game_daily_kpis``
    view (replacing the earlier version for readers) and is returned as written.
    """
    checked = validated_game_log(spark, data_dir)
    missing = F.col("event_ts").isNull() | F.col("event_type").isNull() | F.col("user_name").isNull()
    quarantine = checked.where(missing).select("event_type", "event_time", "server", "user_name", "reason")
    write_parquet(quarantine, fresh_path(spark, "game_daily_kpis", "quarantine"))
    kpis = users.daily_kpis(checked.where(F.col("event_ts").isNotNull()))
    path = write_parquet(kpis.coalesce(1), fresh_path(spark, "game_daily_kpis", "kpis"))
    return publish_latest(spark, "game_daily_kpis", path)


def game_daily_kpis_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI computation alone, without writing (for composing into other jobs)."""
    return users.daily_kpis(validated_game_log(spark, data_dir).where(F.col("event_ts").isNotNull()))


def game_time_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct game time text with its timestamp, epoch milliseconds and standard text forms."""
    from skein.functions.times import parse_game_time

    texts = game_log(spark, data_dir).where(F.col("event_time").isNotNull()).select("event_time").distinct()
    ts = parse_game_time(F.col("event_time"))
    return texts.select(
        "event_time",
        ts.alias("ts"),
        epoch_millis(ts).alias("epoch_ms"),
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("iso"),
        F.date_format(ts, "yyyyMMdd").alias("day_text"),
    )


def player_event_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's event codes in time order (ties by code), repeats kept."""
    checked = validated_game_log(spark, data_dir)
    usable = checked.where(F.col("event_ts").isNotNull() & F.col("event_code").isNotNull())
    return users.event_lists(usable)


def player_level_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players by highest level reached, then name, with their position."""
    return users.level_ranking(game_log(spark, data_dir)).select(
        "user_name", F.col("max_level").cast("int"), "position"
    )


def player_week_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly period starts between each player's first and last active day."""
    return users.activity_periods(validated_game_log(spark, data_dir), step_days=7)


DAY_A = "2026-03-10"
DAY_B = "2026-03-11"
ACTION_KEY = ["event_type", "user_name", "server"]


def _day_actions(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    checked = validated_game_log(spark, data_dir)
    return checked.where(F.to_date("event_ts") == F.lit(day).cast("date")).select(*ACTION_KEY)


def game_log_day_union(spark: SparkSession, data_dir: str, day_a: str = DAY_A, day_b: str = DAY_B) -> DataFrame:
    """Actions of two days together, repeats kept, as (action, occurrences)."""
    a, b = _day_actions(spark, data_dir, day_a), _day_actions(spark, data_dir, day_b)
    return sets.count_rows(sets.union_all(a, b), ACTION_KEY)


def game_log_day_intersect(spark: SparkSession, data_dir: str, day_a: str = DAY_A, day_b: str = DAY_B) -> DataFrame:
    """Actions present on both days, min(m, n) times."""
    a, b = _day_actions(spark, data_dir, day_a), _day_actions(spark, data_dir, day_b)
    return sets.intersect_all_counts(a, b, ACTION_KEY)


def game_log_day_except(spark: SparkSession, data_dir: str, day_a: str = DAY_A, day_b: str = DAY_B) -> DataFrame:
    """Actions of the first day beyond those repeated the next day, max(m - n, 0) times."""
    a, b = _day_actions(spark, data_dir, day_a), _day_actions(spark, data_dir, day_b)
    return sets.except_all_counts(a, b, ACTION_KEY)


def player_daily_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds each player was online per UTC day, from paired logins and logouts."""
    return users.daily_online(game_log(spark, data_dir))
