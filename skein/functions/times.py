"""Column expressions that parse the time formats found in raw logs (all UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# game log: 2026年3月1日,星期日,05:32:38 -- unpadded month and day, a weekday name between commas
GAME_TIME_PATTERN = r"^(\d{4})年(\d{1,2})月(\d{1,2})日,[^,]*,(\d{2}):(\d{2}):(\d{2})\z"

# compact station time: yyyyMMddHHmmss
COMPACT_TIME_PATTERN = r"^\d{14}\z"

# plain text time: yyyy-MM-dd HH:mm:ss
PLAIN_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_game_time(text: Column) -> Column:
    """Parse the game log's Chinese date-time text; the weekday is ignored, bad input gives null."""
    g = [F.regexp_extract(text, GAME_TIME_PATTERN, i) for i in range(1, 7)]
    iso = F.concat(
        g[0], F.lit("-"), F.lpad(g[1], 2, "0"), F.lit("-"), F.lpad(g[2], 2, "0"),
        F.lit(" "), g[3], F.lit(":"), g[4], F.lit(":"), g[5],
    )
    return F.when(text.rlike(GAME_TIME_PATTERN), F.try_to_timestamp(iso, F.lit("yyyy-MM-dd HH:mm:ss")))


def parse_compact_time(text: Column) -> Column:
    """Parse ``yyyyMMddHHmmss`` text as UTC; anything else (or an impossible date) gives null."""
    return F.when(text.rlike(COMPACT_TIME_PATTERN), F.try_to_timestamp(text, F.lit("yyyyMMddHHmmss")))


def parse_plain_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as UTC; anything else gives null."""
    return F.when(text.rlike(PLAIN_TIME_PATTERN), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def normalize_time(text: Column, fmt: str) -> Column:
    """Parse a log time column: ``game`` (Chinese with weekday), ``compact`` (yyyyMMddHHmmss),
    ``plain`` (yyyy-MM-dd HH:mm:ss), ``epoch_ms`` (milliseconds), or any Spark datetime pattern."""
    if fmt == "game":
        return parse_game_time(text)
    if fmt == "compact":
        return parse_compact_time(text)
    if fmt == "plain":
        return parse_plain_time(text)
    if fmt == "epoch_ms":
        return F.timestamp_millis(text.try_cast("bigint"))
    return F.try_to_timestamp(text, F.lit(fmt))


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch of a timestamp."""
    return F.unix_millis(ts.cast("timestamp"))
