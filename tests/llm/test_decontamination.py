import random
import re

import pytest
from pyspark.sql import functions as F

from skein.llm.decontamination import WindowSettings, find_passages, remove_documents, remove_passages

WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")


def _words(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), word) for word in WORD.findall(text or "")]


def _expected(text, benchmark):
    """Hit words and items found by comparing every window of every item with every place."""
    words, hit, items = _words(text), set(), set()
    for item, passage in benchmark:
        wanted = _words(passage)
        length = min(10, len(wanted))
        for i in range(len(wanted) - length + 1 if wanted else 0):
            for at in range(len(words) - length + 1):
                if words[at : at + length] == wanted[i : i + length]:
                    hit |= set(range(at, at + length))
                    items.add(item)
    return len(words), len(hit), sorted(items)


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up passages of 0 to 30 words, some alike, spread over texts of few distinct words."""
    draw = random.Random(5)
    vocabulary = ["Alpha", "été", "b2", "ÉTÉ", "the", "Ünder", "x", "日本"]

    def text(n):
        return "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "\n", "_-"]) for _ in range(n))

    benchmark = [(i, text(n)) for i, n in enumerate([1, 2, 4, 5, 7, 9, 9, 10, 11, 14, 30, 30])]
    benchmark[0] = (0, "single!")
    benchmark += [(20, benchmark[10][1]), (20, benchmark[10][1]), (21, None), (22, ""), (23, "?!"), (24, "a b c d e f g h i " + benchmark[10][1])]
    documents = [(i, text(i)) for i in range(40)]
    documents += [(100 + i, text(i) + passage + text(7)) for i, (_, passage) in enumerate(benchmark) if passage]
    documents += [(200, None), (201, ""), (202, "... !"), (203, "SINGLE"), (204, benchmark[11][1].upper()), (205, benchmark[10][1] * 6), (205, benchmark[10][1] * 6), (None, text(12))]
    return spark.createDataFrame(documents, "doc_id long, text string").withColumns({"row": F.lit(1), "class": F.lit(2)}), spark.createDataFrame(benchmark, "item_id long, text string"), documents, benchmark


@pytest.mark.parametrize("settings", [WindowSettings(), WindowSettings(broadcast_rows=20, segment_words=60)])
def test_equals_a_comparison_of_all_windows(tables, settings):
    docs, items, documents, benchmark = tables
    found = find_passages(docs, items, settings=settings).collect()
    got = sorted((r.doc.doc_id is None, r.doc.doc_id, r.n_words, r.n_hit, r["items"]) for r in found)
    assert got == sorted((key is None, key, *_expected(text, benchmark)) for key, text in documents)
    assert all(r.n_hit == sum(s.end - s.start for s in r.spans) for r in found)


def test_passages_are_cut_out_and_the_rest_is_unchanged(spark):
    passage = "One two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Before - it. {passage.upper()}! After, it (all)."), (2, "Left, as it was. "), (3, None), (4, passage)], "doc_id long, text string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    cut = {r.doc_id: r.text for r in remove_passages(docs, items).collect()}
    assert cut == {1: "Before - it! After, it (all).", 2: "Left, as it was. ", 3: None, 4: ""}
    assert sorted(r.doc_id for r in remove_documents(docs, items).collect()) == [2, 3]


def test_empty_tables(tables):
    docs, items, documents, _ = tables
    assert find_passages(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in find_passages(docs, items.limit(0)).collect()] == [0] * len(documents)
