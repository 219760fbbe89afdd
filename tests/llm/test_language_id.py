import numpy as np
from pyspark.sql import functions as F

from skein.llm import language_id

SAMPLES = {
    "en": "the wind blows over the hills and through the valley where they live with their sheep",
    "de": "der wind weht über die hügel und durch das tal wo sie mit ihren schafen leben",
    "fr": "le vent souffle sur les collines et dans la vallée où ils vivent avec leurs moutons",
}


def test_held_out_texts_are_told_apart(spark):
    """Made-up sentences: each row drops other words from a sample."""
    rows = []
    for lang, sample in SAMPLES.items():
        words = sample.split()
        rows += [(i, " ".join(w for k, w in enumerate(words) if (i >> k % 6) & 1 or k % 5 == i % 5), lang) for i in range(1, 64)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.filter("doc_id % 4 <> 2"))
    told = docs.filter("doc_id % 4 = 2").select("lang", language_id.predict(F.col("text"), model).alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in told) >= 0.95 * len(told)
    assert all(0 <= r.p.score <= 1 for r in told)


def test_odd_texts(documents):
    model = language_id.train(documents)
    rows = documents.select("doc_id", "text", language_id.predict(F.col("text"), model).alias("p")).collect()
    for row in rows:
        lettered = any(c.isalpha() for c in row.text or "")
        assert (row.p.lang in ("de", "en")) if lettered else (row.p.lang == "und" and row.p.score == 0)


def test_nothing_to_learn_from(documents):
    model = language_id.train(documents.limit(0))
    assert {r.p.lang for r in documents.select(language_id.predict(F.col("text"), model).alias("p")).collect()} == {"und"}
    assert documents.limit(0).select(language_id.predict(F.col("text"), model)).count() == 0


def test_a_very_long_text_has_the_language_of_its_parts(spark):
    """Made-up words of seven letters, drawn from letters that differ in frequency: millions of them hold nearly all n-grams."""
    draw = np.random.default_rng(5)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))

    def prose(lang, words):
        odds = np.arange(1, 27.0) ** (2 if lang == "up" else -1)
        return " ".join(map("".join, draw.choice(letters, (words, 7), p=odds / odds.sum())))

    docs = spark.createDataFrame([(i, prose(lang, 300), lang) for i, lang in enumerate(["up", "down"] * 40)], "doc_id long, text string, lang string")
    model = language_id.train(docs)
    texts = spark.createDataFrame([(lang, n, prose(lang, n)) for lang in ("up", "down") for n in (2_000, 500_000)], "lang string, n long, text string")
    told = {(r.lang, r.n): r.p for r in texts.select("lang", "n", language_id.predict(F.col("text"), model).alias("p")).collect()}
    for lang in ("up", "down"):
        short, long = told[lang, 2_000], told[lang, 500_000]
        assert short.lang == long.lang == lang and long.score > short.score - 0.05
