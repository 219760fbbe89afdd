import datetime as dt

from pyspark.sql import functions as F

from skein.functions.times import normalize_time
from skein.operators.relational import shift_dates
from skein.operators.users import retained_users
from skein.streaming.words import explode_words, word_count


def test_word_splitting_modes(spark):
    df = spark.createDataFrame([(" a  b c ",), ("x\ty\nz",), ("",)], "t string")
    words = lambda mode: sorted(r.word for r in explode_words(df, "t", mode).collect())
    assert words("whitespace") == ["a", "b", "c", "x", "y", "z"]
    assert words("space") == ["a", "b", "c", "x\ty", "z"]
    assert words("space_raw") == ["", "", "", "a", "b", "c", "x\ty", "z"]
    spaces = spark.createDataFrame([("   ",)], "t string")
    assert explode_words(spaces, "t", "space_raw").count() == 0
    counts = {r.word: r["count"] for r in word_count(spark.createDataFrame([("A a a",)], "t string"), "t").collect()}
    assert counts == {"A": 1, "a": 2}


def test_times_shifts_and_retention(spark):
    df = spark.createDataFrame([("1700000000000", "20260131235959")], "ms string, c string")
    row = df.select(normalize_time(F.col("ms"), "epoch_ms").alias("a"), normalize_time(F.col("c"), "compact").alias("b")).first()
    assert row.a == dt.datetime(2023, 11, 14, 22, 13, 20) and row.b == dt.datetime(2026, 1, 31, 23, 59, 59)
    t = spark.createDataFrame([(dt.datetime(2026, 1, 31, 10, 30),)], "t timestamp")
    r = shift_dates(t, "t", days=1, months=1).first()
    assert r.day_start == dt.datetime(2026, 1, 31) and r.shifted == dt.datetime(2026, 3, 1, 10, 30)
    ev = spark.createDataFrame([
        ("1", "u1", dt.datetime(2026, 3, 1, 9)), ("1", "u1", dt.datetime(2026, 3, 1, 10)), ("2", "u1", dt.datetime(2026, 3, 2, 8)),
        ("2", "u1", dt.datetime(2026, 3, 2, 9)), ("1", "u2", dt.datetime(2026, 3, 1, 9)), ("2", "u2", dt.datetime(2026, 3, 3, 9)),
    ], "event_type string, user_name string, event_ts timestamp")
    assert retained_users(ev).count() == 2
