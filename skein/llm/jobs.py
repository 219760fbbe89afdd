"""Named jobs over the tables ``documents``, ``pages``, ``embeddings`` and ``conversations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import decontamination, embedding_links, html_wrappers, language_id, mixing, packing, quality, simhash, url_rules, warc
from skein.llm.storage import fresh_folder, stored
from skein.sources.tables import read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    return quality.score_documents(read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")).select("doc_id", "quality.*")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, each with its training sequence and offset."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document it is linked to."""
    return simhash.link_documents(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 3, 1, 2 takes."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"), [3, 1, 2])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    model = language_id.train(docs.filter(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"), language_id.predict(F.col("text"), model).alias("predicted"))
    return predicted.select("doc_id", "held_out", F.col("predicted.lang").alias("lang_pred"), "predicted.score")


#: Rules for page URLs: host, start of the path, verdict.
PAGE_URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages' URLs the host and path rules allow or block."""
    rules = spark.createDataFrame(PAGE_URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings with equal labels and a cosine of 0.98 or more."""
    return embedding_links.link_vectors(read_table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder, read them back and list the captures."""
    folder = fresh_folder(spark, "archives")
    warc.write_captures(read_table(spark, data_dir, "pages"), folder)
    captures = warc.assemble_captures(warc.read_records(spark, folder, with_payload=False))
    key = F.regexp_extract("metadata.fields", r"key: (-?\d+)", 1)
    listed = stored(captures.select("capture_id", F.when(key != "", key.cast("long")).alias("page_id"), "response"), "captures")
    originals = listed.filter("response.record_type = 'response'").select(F.col("capture_id").alias("original"), F.col("page_id").alias("refers_to"))
    joined = listed.join(originals, F.col("response.refers_to") == F.col("original"), "left")
    return joined.select("page_id", "response.payload_bytes", "response.payload_digest", "response.record_type", "refers_to")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = html_wrappers.extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    found = decontamination.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    names = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select(
        "doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )
