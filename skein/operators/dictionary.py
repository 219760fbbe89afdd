"""Dictionary words in unspaced text: every occurrence, and segmentation by the longest match.

The dictionary becomes an automaton that reads a text once, however many words
it has, so the time grows with the text's length and the number of hits.  Each
Python worker builds it from a broadcast word list.  A dictionary of more than
``max_words`` words is dealt into several automata, and each text is read once
by every one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 500_000
_BLANK = r"^[\s\p{Z}]+\z"


class WordList:
    """Part of a dictionary as it is broadcast."""

    def __init__(self, words: list[str]):
        self.words = words

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Yields the last position and the length of each word in a text."""
        built = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in self.words:
            built.add_word(word)
        built.make_automaton()
        return built

    def places(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of every word in ``text``."""
        hits = np.array(list(self.automaton.iter(text)) if text and self.words else [], np.int64).reshape(-1, 2)
        return hits[:, 0] - hits[:, 1] + 1, hits[:, 1]


def _word_lists(dictionary: DataFrame, max_words: int) -> list[Broadcast]:
    words = dictionary.select("word").where(F.length("word") > 0).distinct()
    parts = max(1, -(-words.count() // max_words))
    dealt = [words.where(F.pmod(F.xxhash64("word"), F.lit(parts)) == part) for part in range(parts)]
    return [dictionary.sparkSession.sparkContext.broadcast(WordList([row.word for row in part.collect()])) for part in dealt]


def dictionary_terms(docs: DataFrame, id_col: str, field: str, dictionary: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """``(id, start, end, word)`` for every dictionary word found in ``field``, overlaps and nested hits included.

    Offsets count code points from 0, ``end`` excluded.
    """

    def finder(words: Broadcast):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, text in enumerate(batch.column(1).to_pylist()):
                    starts, lengths = words.value.places(text)
                    if len(starts):
                        ends = starts + lengths
                        found = [text[start:end] for start, end in zip(starts.tolist(), ends.tolist(), strict=True)]
                        ids = batch.column(0).take(pa.array(np.full(len(starts), row)))
                        yield pa.RecordBatch.from_arrays([ids, pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(found, pa.string())], [id_col, "start", "end", "word"])

        return find

    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, start int, end int, word string"
    texts = docs.select(id_col, field)
    return reduce(DataFrame.unionAll, [texts.mapInArrow(finder(words), schema) for words in _word_lists(dictionary, max_words)])


def _longest(text: Column, known: Column, words: Broadcast) -> Column:
    """Length of the longest word that starts at each character, at least as in ``known`` (null: 1 everywhere)."""

    @F.arrow_udf("array<int>")
    def longest(texts: pa.Array, before: pa.Array) -> pa.Array:
        found = []
        for text, lengths in zip(texts, before, strict=True):
            value = text.as_py()
            best = lengths.values.to_numpy().copy() if lengths.is_valid else np.ones(len(value or ""), np.int32)
            np.maximum.at(best, *words.value.places(value))
            found.append(best)
        return pa.array(found, pa.list_(pa.int32()))

    return longest(text, known)


def _walk(text: Column, longest: Column) -> Column:
    """The tokens met when each step goes on behind the last token."""

    @F.arrow_udf("array<struct<token:string,start:int>>")
    def walk(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        walked = []
        for value, best in zip(texts.to_pylist(), lengths.to_pylist(), strict=True):
            at, tokens = 0, []
            while at < len(best):
                tokens.append({"token": value[at : at + best[at]], "start": at})
                at += best[at]
            walked.append(tokens)
        return pa.array(walked, pa.list_(pa.struct([("token", pa.string()), ("start", pa.int32())])))

    return walk(text, longest)


def segment(docs: DataFrame, id_col: str, field: str, dictionary: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """``(id, seq, token, start)``: at each position the longest dictionary word starting there, else the single character.

    White-space tokens are dropped but still advance.
    """
    longest = F.lit(None).cast("array<int>")
    for words in _word_lists(dictionary, max_words):
        longest = _longest(F.col(field), longest, words)
    tokens = F.filter("tokens", lambda t: ~t["token"].rlike(_BLANK))
    walked = docs.select(id_col, _walk(F.col(field), longest).alias("tokens"))
    return walked.select(id_col, F.posexplode(tokens).alias("seq", "found")).select(id_col, "seq", "found.token", "found.start")
