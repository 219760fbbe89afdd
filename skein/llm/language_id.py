"""Language identification with a string kernel.

Two texts are similar if they share many distinct letter n-grams: the
blended-spectrum presence kernel counts the n-grams of 1 to ``max_n``
characters that both contain, divided by the geometric mean of how many each
contains.  The n-grams are hashed into a fixed number of features.  A bounded
set of landmark texts (Nyström) stands for the training texts, and one kernel
ridge regression per language tells it from the rest.  Because the kernel is a
product of presence vectors, the landmarks and the regression fold into one
weight matrix, and a batch of texts is scored by one matrix product.

Texts are read whole, long ones in pieces of equal length: a very long text holds
nearly all n-grams of any language, so presence in the whole would tell nothing.
Its scores are the means over its pieces.  Letters are lower-cased; whatever lies between letters
counts as one blank.  A null text or one without letters has no language:
it gets ``und`` and score 0.  Without training rows every text is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
PREDICTION_TYPE = "struct<lang:string,score:double>"
_ROWS_PER_PRODUCT = 64


@dataclass(frozen=True)
class KernelSettings:
    """Sizes of the classifier; what is fitted is bounded by ``rows_per_language`` and ``landmarks``; ``piece`` is in characters."""

    max_n: int = 4
    feature_bits: int = 15
    rows_per_language: int = 500
    landmarks: int = 256
    ridge: float = 0.1
    piece: int = 16_384


@dataclass(frozen=True)
class LanguageModel:
    settings: KernelSettings
    languages: tuple[str, ...]
    weights: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(point).isalpha() for point in range(0x110000)])


def _pieces(text: str, settings: KernelSettings) -> list[np.ndarray]:
    """The letters of a text with single blanks (0) between and around them, in pieces of equal length; none without letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(_letters()[points], points, 0)
    points = np.concatenate(([np.uint32(0)], points[(points != 0) | (np.roll(points, 1) != 0)], [np.uint32(0)]))
    return np.array_split(points, -(-len(points) // settings.piece)) if points.any() else []


def _presence(pieces: list[np.ndarray], settings: KernelSettings) -> np.ndarray:
    """One row per piece, one column per hashed n-gram: 1 if the piece contains it."""
    present = np.zeros((len(pieces), 1 << settings.feature_bits), dtype=np.uint8)
    for row, points in zip(present, pieces, strict=True):
        grams = np.zeros(len(points), dtype=np.uint32)
        for n in range(1, settings.max_n + 1):
            grams = (grams[: len(points) - n + 1] + points[n - 1 :]) * np.uint32(0x9E3779B1)
            if not len(grams):
                break
            row[(grams ^ (grams >> np.uint32(15))) >> np.uint32(32 - settings.feature_bits)] = 1
            grams = grams[:-1]
    return present


def _unit(present: np.ndarray) -> np.ndarray:
    """Presence rows as float vectors of length 1."""
    rows = present.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def _training_features(docs: DataFrame, text: str, lang: str, key: str, settings: KernelSettings) -> list:
    """Packed presence rows of up to about ``rows_per_language`` texts of each language, drawn by a hash of the key."""
    counts = {row.lang: row.n for row in docs.groupBy(F.col(lang).alias("lang")).agg(F.count("*").alias("n")).collect()}
    if not counts:
        return []
    place = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, settings.rows_per_language / n))])

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        cut = [_pieces(value, settings) for value in texts.to_pylist()]
        # The middle piece stands for a long text.
        return pa.array([np.packbits(_presence([p[len(p) // 2]], settings)[0]).tobytes() if p else None for p in cut], pa.binary())

    drawn = docs.filter(place < share[F.col(lang)]).select(F.col(lang).alias("lang"), F.col(key).alias("key"), F.col(text).alias("text"))
    return drawn.select("lang", "key", packed("text").alias("features")).limit(2 * settings.rows_per_language * len(counts)).collect()


def train(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", settings: KernelSettings = KernelSettings()) -> LanguageModel:
    """Fit the classifier on a bounded sample of the rows that have a text and a language.

    ``key`` only draws the sample: it is no input of a prediction.
    """
    drawn = _training_features(docs.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()), text, lang, key, settings)
    rows = sorted((row for row in drawn if row.features), key=lambda r: (str(r.key), r.lang, r.features))
    present = np.array([np.unpackbits(np.frombuffer(row.features, np.uint8)) for row in rows], dtype=np.uint8).reshape(len(rows), 1 << settings.feature_bits)
    names = [row.lang for row in rows]
    languages = tuple(sorted(set(names)))
    if not languages:
        return LanguageModel(settings, (), np.zeros((1 << settings.feature_bits, 0), np.float32))
    each = max(1, settings.landmarks // len(languages))
    chosen = [i for name in languages for i in [j for j, other in enumerate(names) if other == name][:each]]
    landmarks = _unit(present[chosen])
    kernel = np.concatenate([_unit(present[i : i + _ROWS_PER_PRODUCT]) @ landmarks.T for i in range(0, len(present), _ROWS_PER_PRODUCT)]).astype(np.float64)
    among = (landmarks @ landmarks.T).astype(np.float64)
    targets = np.where(np.array(names)[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    balance = 1 / np.array([names.count(name) for name in names])[:, None]
    left = kernel.T @ (kernel * balance) + settings.ridge / len(names) * among + 1e-9 * np.eye(len(among))
    dual = np.linalg.solve(left, kernel.T @ (targets * balance))
    return LanguageModel(settings, languages, (landmarks.T @ dual.astype(np.float32)).astype(np.float32))


def predict(text: Column, model: LanguageModel) -> Column:
    """Language and score of each whole text, as a struct column.

    The score, 0 to 1, is how far the best language leads the second: 0.5 is a tie.
    """

    @F.arrow_udf(PREDICTION_TYPE)
    def classify(texts: pa.Array) -> pa.Array:
        values, count = np.zeros((len(texts), max(1, len(model.languages)))), np.zeros(len(texts))
        waiting: list[tuple[int, np.ndarray]] = []

        def add() -> None:
            owners = [row for row, _ in waiting]
            np.add.at(values, owners, _unit(_presence([piece for _, piece in waiting], model.settings)) @ model.weights)
            np.add.at(count, owners, 1)
            waiting.clear()

        for row in range(len(texts) if model.languages else 0):
            for piece in _pieces(texts[row].as_py() or "", model.settings):
                waiting.append((row, piece))
                if len(waiting) == _ROWS_PER_PRODUCT:
                    add()
        if waiting:
            add()
        values /= np.maximum(count, 1)[:, None]
        ordered = np.sort(np.concatenate([values, np.full((len(values), 1), -1.0)], axis=1), axis=1)
        score = np.where(count > 0, np.clip((1 + (ordered[:, -1] - ordered[:, -2]) / 2) / 2, 0, 1), 0.0)
        languages = [model.languages[i] if ok else UNDETERMINED for i, ok in zip(values.argmax(axis=1), count > 0, strict=True)]
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return classify.asNondeterministic()(text)  # evaluated once, also when the result is filtered
