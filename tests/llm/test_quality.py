import math
import re
from collections import Counter

import numpy as np

from skein.llm import quality


def slow_counts(text):
    """The base counts by their definitions."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_counts_match_their_definitions(spark, documents):
    extra = spark.createDataFrame([(90, "a b c a b c\nü# ü|\n\nü# ü|\x0b", "en"), (91, "x x x x", "en"), (92, "\x85nbsp\xa0word \x1cend", "en")], "doc_id long, text string, lang string")
    docs = documents.select("doc_id", "text", "lang").unionByName(extra)
    rows = quality.score_documents(docs).select("text", "quality.*").collect()
    assert len(rows) == docs.count()
    for row in rows:
        expected = slow_counts(row.text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (row.base_failed and row.kept)


def test_junk_diverges_and_prose_does_not(spark):
    prose = [" ".join(f"the {a} of {b} is in the {a}{b} and on it goes with the wind" for a, b in zip("abcdefgh", f"{i}bcdefgh")) for i in range(20)]
    junk = re.sub(" ", "### ", prose[0])
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*prose, junk])], "doc_id long, text string, lang string")
    rules = quality.DivergenceRules(max_repeat_percent=100)
    kept = {r.doc_id: r.quality.kept for r in quality.score_documents(docs, rules=rules).collect()}
    assert all(kept[i] for i in range(20)) and not kept[20]


def test_distance_by_formula():
    p, q = np.array([[0.5, 0.5, 0.0]]), np.array([[0.1, 0.2, 0.7]])
    m = (p + q)[0] / 2

    def kl(x):
        return sum(a * math.log2(a / b) for a, b in zip(x, m) if a)

    assert math.isclose(quality.jensen_shannon(p, q)[0, 0], math.sqrt((kl(p[0]) + kl(q[0])) / 2))
    assert quality.jensen_shannon(p, p)[0, 0] == 0


def test_empty_table(documents):
    assert quality.score_documents(documents.limit(0)).count() == 0


def test_ordinary_letters_without_common_words_diverge(spark):
    draw = np.random.default_rng(3)
    prose = [" ".join(draw.choice("the of and to in is that it for was".split()) if k % 3 == 0 else "".join(draw.choice(list("etaoinshrdlu"), 7)) for k in range(200)) for _ in range(40)]
    # Made-up gibberish: letters as in the prose, none of its common words.
    gibberish = " ".join("".join(draw.choice(list("etaoinshrdlu"), 7 + k % 3)) for k in range(200))
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*prose, gibberish])], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.quality.kept for r in quality.score_documents(docs).collect()}
    assert all(kept[i] for i in range(40)) and not kept[40]


def test_junk_with_a_label_of_its_own_diverges(spark):
    prose = [" ".join(f"the {a}{i} of {b} is in the {b}{a} and on it goes with the wind" for a, b in zip("abcdefgh", "hgfedcba")) for i in range(40)]
    # Made-up junk, alone under its label or without one.
    junk = " ".join(f"#{i}$%{i * i}&|x" for i in range(120))
    rows = [(i, t, "en") for i, t in enumerate(prose)] + [(40, junk, "xx"), (41, junk[::-1], None)]
    rules = quality.DivergenceRules(max_repeat_percent=100)
    kept = {r.doc_id: r.quality.kept for r in quality.score_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rules=rules).collect()}
    assert all(kept[i] for i in range(40)) and not kept[40] and not kept[41]
