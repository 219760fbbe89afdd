"""Quality rules: how far a document's make-up diverges from natural text of any known language.

Every language of the corpus gets a reference made of two histograms over all
of its documents: the median share of each character class (so that junk in the
corpus doesn't colour it), and the share of its most common short words.  A document is compared with each reference by
Jensen-Shannon distance (base 2, so 0 means equal and 1 disjoint), and has to be
near one of them in both.  Common words make up more of one language than of
another, so their distance is given relative to that of a text without any.
Histograms of very short texts are noise, so common words are only compared from
a minimum length on, and only with languages that have them: some write no blanks.

A language with few documents or words gets no reference, as a single odd text
would be compared with itself.  One more reference covers the whole corpus.

Nulls and odd rows: a null or empty text has no words and fails the base rules;
rows without a language only count for the whole corpus; a corpus without any
word has no references, and then only the base rules decide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.text import as_bytes, code_points, word_characters

SYMBOLS = b"#*$%&|<>"
#: Distinct words held while counting, before those too long to become common words are let go.
_WORDS_AT_ONCE = 50_000

#: Character classes as byte sets; other bytes (UTF-8 continuations) are not counted.
CHARACTER_CLASSES = {
    "lower_or_digit": b"abcdefghijklmnopqrstuvwxyz0123456789",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "space": b" \t\n\x0b\x0c\r",
    "sentence": b".,;:!?'\"()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "other": bytes(range(0xC0, 0x100)),
}
_CLASS_OF_BYTE = np.array([[byte in members for members in CHARACTER_CLASSES.values()] for byte in range(256)], dtype=np.float64)
#: Lower-cases ASCII letters and turns ASCII punctuation and digits into blanks.
_TO_WORDS = bytes(
    byte if byte >= 0x80 else ord(chr(byte).lower()) if chr(byte).isalpha() else 0x20 for byte in range(256)
)

VERDICT_TYPE = (
    "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
    "base_failed:boolean,class_distance:double,word_distance:double,kept:boolean>"
)


@dataclass(frozen=True)
class DivergenceRules:
    """Limits of the quality rules.

    ``min_words`` and ``max_repeat_percent`` are the base rules.  A document is
    also rejected if no reference has its character classes within
    ``max_class_distance`` and its common words within ``max_word_distance``,
    where 1 is the distance of a text without common words; the second
    comparison needs at least ``min_words_for_common`` words, and a language
    whose common words are ``min_common_share`` of all or more.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.15
    max_word_distance: float = 0.95
    min_words_for_common: int = 100
    min_common_share: float = 0.1


@dataclass(frozen=True)
class LanguageReferences:
    """Histograms of the whole corpus (language ``""``, first) and of each language: rows are languages, columns classes or words."""

    languages: tuple[str, ...]
    words: tuple[bytes, ...]
    class_shares: np.ndarray
    word_shares: np.ndarray


def _count_batches(max_length: int):
    def short(counts: Counter) -> Counter:
        return Counter({word: n for word, n in counts.items() if len(word) <= max_length or code_points(word) <= max_length})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[str, Counter] = {}
            totals: Counter = Counter()
            documents: Counter = Counter()
            rows = []
            for lang, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), strict=True):
                found = text.translate(_TO_WORDS).split()
                totals[lang] += len(found)
                documents[lang] += bool(found)
                words.setdefault(lang, Counter()).update(found)
                if len(words[lang]) > _WORDS_AT_ONCE:
                    words[lang] = short(words[lang])
                classes = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS_OF_BYTE
                if total := classes.sum():
                    rows += [(lang, "class", name.encode(), None, share) for name, share in zip(CHARACTER_CLASSES, classes / total, strict=True)]
            for lang, counts in words.items():
                rows += [(lang, "word", word, n, None) for word, n in short(counts).items()]
                rows += [(lang, "total", b"", totals[lang], None), (lang, "documents", b"", documents[lang], None)]
            types = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.float64())
            columns = list(zip(*rows, strict=True)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, types, strict=True)], ["lang", "kind", "item", "n", "share"])

    return count


def language_references(
    docs: DataFrame, text: str = "text", lang: str = "lang", common_words: int = 50, max_word_length: int = 6, min_documents: int = 20, min_words: int = 1000
) -> LanguageReferences:
    """Count character classes and common short words over all documents, and those of every language with ``min_documents`` and ``min_words``.

    Function words are short, so only words of up to ``max_word_length`` characters
    can become common words; that keeps the counted vocabulary small.  What
    reaches the driver is ``common_words`` words and one row of classes for
    each language.
    """
    both = F.explode(F.array_distinct(F.array("lang", F.lit(""))))
    counts = (
        docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"), F.col(text).alias("text"))
        .mapInArrow(_count_batches(max_word_length), "lang string, kind string, item binary, n long, share double")
        .withColumn("lang", both)
        .groupBy("lang", "kind", "item")
        .agg(F.sum("n").alias("n"), F.percentile_approx("share", 0.5, 1000).alias("share"))
    )
    by_count = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "item")
    top = counts.withColumn("place", F.row_number().over(by_count)).filter(F.col("place") <= common_words)
    # Labels with too few documents or words are left out here, however many there are.
    enough = [F.max(F.when(F.col("kind") == kind, F.col("n"))).over(Window.partitionBy("lang")) >= least for kind, least in (("documents", min_documents), ("total", min_words))]
    top = top.withColumn("enough", (F.col("lang") == "") | enough[0] & enough[1]).filter("enough").drop("enough").collect()
    totals = {row.lang: row.n for row in top if row.kind == "total" and row.n}
    languages = tuple(sorted(totals))
    words = tuple(sorted({bytes(row.item) for row in top if row.kind == "word" and row.lang in totals}))
    column = {word: i for i, word in enumerate(words)}
    class_shares = np.zeros((len(languages), len(CHARACTER_CLASSES)))
    word_shares = np.zeros((len(languages), len(words) + 1))
    for row in top:
        if row.lang in totals:
            if row.kind == "class":
                class_shares[languages.index(row.lang), list(CHARACTER_CLASSES).index(bytes(row.item).decode())] = row.share
            elif row.kind == "word":
                word_shares[languages.index(row.lang), column[bytes(row.item)]] = row.n / totals[row.lang]
    word_shares[:, -1] = 1 - word_shares.sum(axis=1)
    return LanguageReferences(languages, words, class_shares / np.maximum(class_shares.sum(axis=1, keepdims=True), 1), word_shares)


def jensen_shannon(histograms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Distance of each histogram (rows summing to 1) to each reference, base 2."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    middle = (histograms[:, None, :] + references[None, :, :]) / 2
    divergence = entropy(middle) - (entropy(histograms)[:, None] + entropy(references)[None, :]) / 2
    return np.sqrt(np.clip(divergence, 0, 1))


def repeated_line_count(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def repeated_word_count(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur twice or more."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.array([ids.setdefault(word, len(ids)) for word in words], dtype=np.int64)
    pairs = np.unique(codes[:-1] * len(ids) + codes[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(ids) + codes[2:], return_inverse=True, return_counts=True)
    repeated = count[window] > 1
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(repeated)] |= repeated
    return int(covered.sum())


def _distances(histograms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Distance of each histogram to each reference; 0 where the histogram is empty, and one column of 0 without references."""
    totals = histograms.sum(axis=1, keepdims=True)
    if not len(references):
        return np.zeros((len(histograms), 1))
    return np.where(totals > 0, jensen_shannon(histograms / np.maximum(totals, 1), references), 0.0)


def _word_distances(common: np.ndarray, references: np.ndarray, min_share: float) -> np.ndarray:
    """Distances where 1 is that of a text without common words; 0 to languages that hardly have any.

    The whole corpus, the first reference, may have few because it mixes many languages, so that excuses no text.
    """
    distances = _distances(common, references)
    if not len(references):
        return distances
    without = _distances(np.eye(references.shape[1])[-1:], references)
    compared = references[:, -1] <= 1 - min_share
    compared[0] |= len(references) > 1
    return np.where(compared, distances / np.where(without > 0, without, 1), 0.0)


def quality_verdict(text: Column, references: LanguageReferences, rules: DivergenceRules = DivergenceRules()) -> Column:
    """Counts, distances and verdict of each whole text, as a struct column."""
    column = {word: i for i, word in enumerate(references.words)}
    other = len(column)

    @F.arrow_udf(VERDICT_TYPE)
    def verdict(texts: pa.Array) -> pa.Array:
        counts = np.zeros((len(texts), 5), dtype=np.int64)
        classes = np.zeros((len(texts), len(CHARACTER_CLASSES)))
        common = np.zeros((len(texts), other + 1))
        for i, data in enumerate(as_bytes(texts)):
            words = data.split()
            counts[i] = (len(words), word_characters(data), len(data) - len(data.translate(None, SYMBOLS)), repeated_line_count(data), repeated_word_count(words))
            classes[i] = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASS_OF_BYTE
            if found := [column.get(word, other) for word in data.translate(_TO_WORDS).split()]:
                common[i] = np.bincount(found, minlength=other + 1)
        base_failed = (counts[:, 0] < rules.min_words) | (100 * counts[:, 4] > rules.max_repeat_percent * counts[:, 0])
        by_class = _distances(classes, references.class_shares)
        by_word = _word_distances(common, references.word_shares, rules.min_common_share)
        short = counts[:, :1] < rules.min_words_for_common
        diverges = ~((by_class <= rules.max_class_distance) & (short | (by_word <= rules.max_word_distance))).any(axis=1)
        class_distance, word_distance = by_class.min(axis=1), by_word.min(axis=1)
        arrays = [pa.array(counts[:, k]) for k in range(5)]
        arrays += [pa.array(base_failed), pa.array(class_distance), pa.array(word_distance), pa.array(~base_failed & ~diverges)]
        return pa.StructArray.from_arrays(arrays, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "class_distance", "word_distance", "kept"])

    return verdict.asNondeterministic()(text)  # evaluated once, also when the result is filtered


def score_documents(docs: DataFrame, text: str = "text", lang: str = "lang", rules: DivergenceRules = DivergenceRules()) -> DataFrame:
    """``docs`` with a struct column ``quality``; an input column of that name is replaced."""
    return docs.withColumn("quality", quality_verdict(F.col(text), language_references(docs, text, lang), rules))
