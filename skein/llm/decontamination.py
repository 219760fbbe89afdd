"""Benchmark passages in training documents: find them, and remove them or their documents.

Words are maximal runs of digits, letters and all characters beyond ASCII, with
A to Z lower-cased.  A benchmark item is found where ``window`` of its
consecutive words occur in a document in the same order; an item of fewer words
is found where all of them do.

The hashes of the items' short n-grams are broadcast.  A window of 10 words
always holds 5 words that start at a multiple of 5 in the document, so only
those n-grams of a document are looked up; shorter items use shorter n-grams.
A hit is verified by comparing the whole window, word by word as 64-bit hashes.
The broadcast is bounded: a larger benchmark is looked up in several scans.

Equal items are looked up once.  A null or empty text has no words, and an item
without words is never found.  Repeated documents are judged each.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.storage import stored

#: What parts words: ASCII characters other than letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WITHIN = _BETWEEN.replace("[", "[^", 1)


@dataclass(frozen=True)
class WindowSettings:
    """Words per ``window`` (10 at most); ``broadcast_rows`` n-grams of about 200 bytes are looked up in one scan."""

    window: int = 10
    broadcast_rows: int = 250_000
    segment_words: int = 3840  # a multiple of every n-gram length


def word_hashes(text: Column) -> Column:
    """One 64-bit hash per word, in order."""
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    words = F.array_remove(F.split(lowered, _BETWEEN + "+"), "")
    return F.coalesce(F.transform(words, lambda word: F.xxhash64(word)), F.array().cast("array<bigint>"))


def _item_classes(benchmark: DataFrame, text: str, item: str, settings: WindowSettings) -> DataFrame:
    """Items with equal words together: ``items``, ``words``, window length and n-gram length; ``class`` is below 0."""
    words = benchmark.select(F.col(item).alias("item"), word_hashes(F.col(text)).alias("words")).filter(F.size("words") > 0)
    classes = words.groupBy("words").agg(F.array_sort(F.collect_set("item")).alias("items"))
    length = F.least(F.lit(settings.window), F.size("words"))
    return stored(classes.select("*", length.alias("length"), F.floor((length + 1) / 2).cast("int").alias("gram"), (-1 - F.monotonically_increasing_id()).alias("class")), "benchmark")


def _item_grams(classes: DataFrame) -> DataFrame:
    """Every n-gram of every class: its hash, and the words around it that a window may hold."""
    each = classes.select("class", "length", "gram", "words", F.explode(F.expr("sequence(0, size(words) - gram)")).alias("at"))
    before = F.least("at", F.col("gram") - 1)
    around = F.slice("words", F.col("at") - before + 1, before + F.col("length"))
    return each.select(F.xxhash64(F.slice("words", F.col("at") + 1, F.col("gram"))).alias("hash"), "class", "length", "gram", before.alias("before"), around.alias("around"))


def _segments(docs: DataFrame, text: str, keep: list[str], settings: WindowSettings) -> DataFrame:
    """Documents in segments of bounded length, each with the words just before and after that a window may need."""
    numbered = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), word_hashes(F.col(text)).alias("words"), F.monotonically_increasing_id().alias("row"))
    size, margin = settings.segment_words, settings.window

    def segment(first: Column) -> Column:
        base = F.greatest(first - margin, F.lit(0))
        return F.struct(first.alias("first"), base.alias("base"), F.slice("words", base + 1, first - base + size + margin).alias("words"))

    firsts = F.sequence(F.lit(0), F.size("words"), F.lit(size))
    return numbered.select("row", "doc", F.size("words").alias("n_words"), F.explode(F.transform(firsts, segment)).alias("segment")).select("row", "doc", "n_words", "segment.*")


def _places(grams: list[int], settings: WindowSettings) -> Column:
    """Where a segment's n-grams start, as 8 * place + length; 0 stands for the document itself, in its first segment."""
    found = F.when(F.col("first") == 0, F.array(F.lit(0).cast("long"))).otherwise(F.array().cast("array<bigint>"))
    for gram in grams:
        last = F.least(F.col("first") + settings.segment_words, F.col("n_words") - gram + 1) - 1
        steps = F.sequence(8 * F.col("first").cast("long") + gram, 8 * last.cast("long") + gram, F.lit(8 * gram).cast("long"))
        found = F.concat(found, F.when(last >= F.col("first"), steps).otherwise(F.array().cast("array<bigint>")))
    return found


def _hits(segments: DataFrame, grams: DataFrame, lengths: list[int], settings: WindowSettings) -> DataFrame:
    """``(row, doc, n_words, start, end, class)``: verified passages, and one row without any for each document."""
    probes = segments.select("*", F.explode(_places(lengths, settings)).alias("place")).withColumns({"at": F.shiftright("place", 3).cast("int"), "size": F.col("place").bitwiseAND(F.lit(7)).cast("int")})
    probes = probes.withColumn("key", F.when(F.col("size") > 0, F.xxhash64(F.slice("words", F.col("at") - F.col("base") + 1, F.col("size")))))
    joined = probes.join(F.broadcast(grams), (F.col("key") == F.col("hash")) & (F.col("size") == F.col("gram")), "left").filter("size = 0 or hash is not null")

    def same(back: Column) -> Column:
        """Whether the window that starts ``back`` words before the n-gram is the same in both."""
        own = F.slice("words", F.col("at") - back - F.col("base") + 1, F.col("length"))
        return (F.col("at") - back >= F.col("base")) & (F.size(own) == F.col("length")) & (own == F.slice("around", F.col("before") - back + 1, F.col("length")))

    # Exploded, not filtered: a filter would merge with the one above and keep the join from being compiled.
    backs = F.when(F.col("size") > 0, F.filter(F.sequence(F.lit(0), F.col("before")), same)).otherwise(F.array(F.lit(0)))
    verified = joined.select("row", "doc", "n_words", "at", "length", "class", F.explode_outer(backs).alias("back")).filter("back is not null")
    start = F.col("at") - F.col("back")
    return verified.select("row", F.when(F.col("class").isNull(), F.col("doc")).alias("doc"), "n_words", start.alias("start"), F.coalesce(start + F.col("length"), F.lit(0)).alias("end"), "class")


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text", item: str = "item_id", keep: list[str] | None = None, settings: WindowSettings = WindowSettings()) -> DataFrame:
    """Every document as ``doc`` (its columns ``keep``, or all) with ``n_words``, ``n_hit`` words in passages, the ``items`` found, and ``spans``.

    ``spans`` are disjoint ranges of words (``start`` from 0, ``end`` excluded), in order.
    """
    classes = _item_classes(benchmark, item_text, item, settings)
    grams = stored(_item_grams(classes), "benchmark-grams")
    lengths = sorted(row["gram"] for row in classes.select("gram").distinct().collect())
    scans = max(1, -(-grams.count() // settings.broadcast_rows))
    segments = _segments(docs, text, keep or docs.columns, settings)
    hits = _hits(segments, grams.filter(F.pmod("hash", F.lit(scans)) == 0), lengths, settings)
    for scan in range(1, scans):
        hits = hits.unionByName(_hits(segments, grams.filter(F.pmod("hash", F.lit(scans)) == scan), lengths, settings).filter("class is not null"))

    reached = F.coalesce(F.max("end").over(Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    new = hits.withColumn("start", F.greatest("start", reached))
    span = F.when(F.col("end") > F.col("start"), F.struct("start", "end"))
    found = new.groupBy("row").agg(
        F.first("doc", ignorenulls=True).alias("doc"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.collect_list(span)).alias("spans"),
        F.collect_set("class").alias("classes"),
    )
    # A clean document looks up its own row number, which no class has.
    listed = found.withColumn("class", F.explode(F.when(F.size("classes") > 0, F.col("classes")).otherwise(F.array("row"))))
    named = listed.join(classes.select("class", "items"), "class", "left").groupBy("row").agg(
        *[F.first(c).alias(c) for c in ("doc", "n_words", "spans")],
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return named.select("doc", F.col("n_words").cast("long").alias("n_words"), length.alias("n_hit"), "items", "spans")


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the words in ``spans``, each with what stands between it and the word before."""
    pieces = F.regexp_extract_all(text, F.lit(f"{_BETWEEN}*+{_WITHIN}++"), F.lit(0))
    ends = F.concat(F.array(F.lit(0)), spans["end"])
    starts = F.concat(spans["start"], F.array(F.size(pieces)))
    kept = F.flatten(F.transform(ends, lambda end, i: F.slice(pieces, end + 1, F.get(starts, i) - end)))
    tail = F.substring(text, F.length(F.array_join(pieces, "")) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(kept, ""), tail)).otherwise(text)


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with benchmark passages cut out of their texts."""
    found = find_passages(docs, benchmark, text, **options)
    return found.select(*[without_spans(F.col(f"doc.`{c}`"), F.col("spans")).alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns])


def remove_documents(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    return find_passages(docs, benchmark, text, **options).filter("n_hit = 0").select("doc.*")
