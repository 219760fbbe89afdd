"""Word counts over a stream of text lines: per time slice, running, and over sliding windows.

Every function works on a streaming or a batch DataFrame of ``(line, timestamp)``,
so a stream's final result can be checked against the same function run in batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# a word is a maximal run of characters other than space, tab, CR, LF and form feed
WORD_SEPARATORS = r"[ \t\r\n\f]+"


def split_words(text: Column, mode: str = "whitespace") -> Column:
    """Words of a text by one of three rules.

    ``whitespace``: maximal runs of characters other than space, tab, CR, LF and
    form feed.  ``space``: split on single spaces, empty words removed.
    ``space_raw``: split on single spaces keeping leading and inner empty words
    but not trailing ones.
    """
    if mode == "whitespace":
        return F.array_remove(F.split(text, WORD_SEPARATORS), "")
    parts = F.split(text, " ", -1)
    if mode == "space":
        return F.array_remove(parts, "")
    if mode == "space_raw":
        # drop the trailing empty words that a trailing run of spaces leaves
        kept = F.regexp_replace(text, r" +\z", "")
        # as in Java's String.split: an empty text is one empty word; only spaces give none
        return (
            F.when(text == "", F.array(F.lit("")))
            .when(kept == "", F.array().cast("array<string>"))
            .otherwise(F.split(kept, " ", -1))
        )
    raise ValueError("mode must be whitespace, space or space_raw")


def explode_words(df: DataFrame, col: str, mode: str = "whitespace", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word of ``col`` by the chosen rule; multi-line text is split into lines first."""
    lines = df.select(*keep, F.explode(F.split(F.col(col), r"\r?\n|\r")).alias("_line"))
    return lines.select(*keep, F.explode(split_words(F.col("_line"), mode)).alias("word"))


def word_count(df: DataFrame, col: str, mode: str = "whitespace") -> DataFrame:
    """Case-sensitive word frequencies by the chosen splitting rule."""
    return explode_words(df, col, mode).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def line_words(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """One row per word of each line, case kept; empty lines add nothing."""
    words = F.explode(F.split(F.col(line), WORD_SEPARATORS)).alias("word")
    return lines.select(*keep, words).where(F.col("word") != "")


def word_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Word frequencies over all lines (partial counts per task, then merged)."""
    return line_words(lines, line, ()).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def slice_word_counts(lines: DataFrame, slice_duration: str = "10 seconds", ts: str = "timestamp") -> DataFrame:
    """Word counts of each tumbling time slice, counted separately per slice."""
    w = line_words(lines, keep=(ts,))
    return w.groupBy(F.window(ts, slice_duration).alias("w"), "word").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), "word", "count"
    )


def window_word_counts(lines: DataFrame, size: str = "15 seconds", slide: str = "10 seconds",
                       ts: str = "timestamp") -> DataFrame:
    """Word counts over sliding windows; a line counts in every window containing its time."""
    w = line_words(lines, keep=(ts,))
    return w.groupBy(F.window(ts, size, slide).alias("w"), "word").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"
    )


def window_word_totals(lines: DataFrame, size: str = "15 seconds", slide: str = "10 seconds",
                       ts: str = "timestamp") -> DataFrame:
    """All words (not distinct) in each sliding window that holds at least one."""
    w = line_words(lines, keep=(ts,))
    return w.groupBy(F.window(ts, size, slide).alias("w")).agg(F.count(F.lit(1)).alias("words")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "words"
    )
