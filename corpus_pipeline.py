"""From raw documents to packed training sequences.

Five stages, each written as Parquet to the cluster's shared folder and read
back as the next one's input.  All but the last return rows of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import language_id, mixing, packing, quality, simhash
from skein.llm.storage import stored

#: A language is ambiguous if the best one leads the second by less than this score (0.5 is a tie).
MIN_LANGUAGE_SCORE = 0.51


def keep_natural_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _passing(docs, quality.quality_verdict(F.col("text"), quality.language_references(docs)), lambda verdict: verdict["kept"])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    predicted = language_id.predict(F.col("text"), language_id.train(docs))
    return _passing(docs, predicted, lambda p: (p["lang"] != language_id.UNDETERMINED) & (p["score"] >= MIN_LANGUAGE_SCORE))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, sources weighing 3, 1 and 2 in turn."""
    return mixing.take_mix(docs, [3, 1, 2])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids, training sequence and offset."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", keep_natural_text),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_copies),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def _passing(docs: DataFrame, result, rule) -> DataFrame:
    """Rows of ``docs`` whose ``result`` fulfils ``rule``, with the columns of ``docs`` only."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), result.alias("result"))
    return rows.filter(rule(F.col("result"))).select("doc.*")


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
