import random

import pytest

from skein.operators.dictionary import dictionary_terms, segment


def _texts(spark):
    """Made-up texts over few characters, so that words overlap and nest."""
    draw = random.Random(11)
    alphabet = "天地人 a😀"
    words = {"".join(draw.choice(alphabet) for _ in range(draw.randint(1, 4))) for _ in range(25)}
    texts = ["".join(draw.choice(alphabet) for _ in range(n)) for n in [0, 1, 2, 30, 80, 80]]
    rows = [*enumerate(texts), (6, None), (7, texts[3]), (None, texts[3])]
    return spark.createDataFrame(rows, "id long, ask string"), spark.createDataFrame([(w,) for w in [*words, "", None, *list(words)[:3]]], "word string"), rows, words


@pytest.mark.parametrize("max_words", [1000, 4])
def test_hits_and_tokens_equal_a_plain_search(spark, max_words):
    docs, dictionary, rows, words = _texts(spark)
    hits, tokens = [], []
    for key, text in rows:
        text = text or ""
        hits += [(key, i, i + len(w), w) for w in words for i in range(len(text)) if text.startswith(w, i)]
        at, seq = 0, 0
        while at < len(text):
            token = max([w for w in words if text.startswith(w, at)] + [text[at]], key=len)
            if token.strip():
                tokens.append((key, seq, token, at))
                seq += 1
            at += len(token)
    assert sorted(map(tuple, dictionary_terms(docs, "id", "ask", dictionary, max_words).collect()), key=repr) == sorted(hits, key=repr)
    assert sorted(map(tuple, segment(docs, "id", "ask", dictionary, max_words).collect()), key=repr) == sorted(tokens, key=repr)


def test_a_text_of_a_million_characters(spark):
    docs = spark.createDataFrame([(1, "天地人" * 350_000)], "id long, ask string")
    dictionary = spark.createDataFrame([("天地",), ("地人",)], "word string")
    assert dictionary_terms(docs, "id", "ask", dictionary).count() == 700_000
    assert segment(docs, "id", "ask", dictionary).count() == 700_000


def test_an_empty_dictionary_leaves_single_characters(spark):
    docs = spark.createDataFrame([(1, "天 地")], "id long, ask string")
    none = spark.createDataFrame([], "word string")
    assert dictionary_terms(docs, "id", "ask", none).count() == 0
    assert [tuple(r) for r in segment(docs, "id", "ask", none).collect()] == [(1, 0, "天", 0), (1, 1, "地", 2)]
