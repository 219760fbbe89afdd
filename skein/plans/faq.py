"""Jobs over the FAQ table (``faq``) and its change log (``faq_changes``): clean-up and publishing,
keyed changes, postings and search, dictionary segmentation and near-duplicate questions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions import text as tx
from skein.operators import aggregates, changes, dictionary, search, similarity
from skein.operators import text as textops
from skein.operators.joins import attach_total, join_pairs
from skein.operators.near_texts import near_text_groups
from skein.operators.ordering import global_positions
from skein.session import fresh_path, publish_latest
from skein.sources.jdbc import read_jdbc_query
from skein.sources.tables import read_table

CHANGE_FIELDS = ["ask", "answer", "classify_name", "state"]
# category given to FAQ rows without one ("uncategorised")
DEFAULT_CATEGORY = "未分类"
# stop words removed from question tokens by default
DEFAULT_STOP_WORDS = ["的", "了", "吗", "么", "是", "在", "怎", "什"]
# synonym rules applied to question tokens by default: equivalences and replacements
DEFAULT_SYNONYMS = ["账户, 账号, 帐号", "登录, 登陆", "手机号, 手机 => 电话", "提现, 取现 => 提款"]
POSTING_FIELDS = ["ask", "pure_text_answer"]


def faq(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "faq")


def faq_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "faq_changes")


# ---------------------------------------------------------------- clean-up and publishing

def faq_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digits only, digits masked, digits and lower-case letters, and trimmed single-spaced questions."""
    a = F.col("ask")
    return faq(spark, data_dir).select(
        "id", tx.digits_only(a).alias("digits"), tx.mask_digits(a).alias("masked"),
        tx.digits_and_lower(a).alias("digits_lower"), tx.squeeze_spaces(a).alias("squeezed"),
    )


def faq_term_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated term lists as clean arrays, rejoined with '|', and their length."""
    t = faq(spark, data_dir).select("id", tx.term_list(F.col("valid_term")).alias("terms"))
    return t.select("id", "terms", F.array_join("terms", "|").alias("joined"), F.size("terms").cast("int").alias("n"))


def _blank(c):
    return c.isNull() | c.rlike(r"^[\s\p{Z}]*\z")


def faq_fill_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaults for blank category, answer and state, and whether the state equals the first row's."""
    rows = faq(spark, data_dir)
    first_state = rows.select(F.min_by("state", "id")).scalar()
    joined = rows.withColumn("_first_state", first_state)
    return joined.select(
        "id",
        F.when(_blank(F.col("classify_name")), F.lit(DEFAULT_CATEGORY)).otherwise(F.col("classify_name")).alias("classify_name"),
        F.coalesce(F.col("answer"), F.lit("")).alias("answer"),
        F.when(_blank(F.col("state")), F.lit("1")).otherwise(F.col("state")).alias("state"),
        F.col("state").eqNullSafe(F.col("_first_state")).alias("same_state_as_first"),
    )


def faq_missing_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """FAQ rows lacking an answer or a category, with flags."""
    rows = faq(spark, data_dir).where(F.col("answer").isNull() | F.col("classify_name").isNull())
    return rows.select("id", "ask", F.col("answer").isNull().alias("no_answer"), F.col("classify_name").isNull().alias("no_category"))


def faq_row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-1 of ``name=value`` pairs in column-name order joined by '&' (null values skipped)."""
    names = sorted(["id", "ask", "answer", "classify_name", "state", "ask_type", "match_mode"])
    pairs = [F.concat(F.lit(f"{n}="), F.col(n).cast("string")) for n in names]
    return faq(spark, data_dir).select("id", F.sha1(F.concat_ws("&", *pairs)).alias("signature"))


def faq_top_categories(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """The most frequent categories with their counts."""
    top = aggregates.top_terms(faq(spark, data_dir), "classify_name", size, "rows")
    return top.select("classify_name", F.col("rows").cast("bigint"), "rank")


def faq_update_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions by update time ascending (nulls first, ties by id) and in the exact reverse."""
    rows = faq(spark, data_dir).select("id", "update_time")
    ranked = global_positions(rows, [F.asc_nulls_first("update_time"), F.asc("id")], "asc_position")
    counted = attach_total(ranked, "_n")
    return counted.select("id", "update_time", "asc_position", (F.col("_n") + 1 - F.col("asc_position")).alias("desc_position"))


def faq_date_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day start, next day, plus 30 days and minus 3 calendar months of each update time (UTC)."""
    t = F.col("update_time")
    day = F.date_trunc("day", t)
    return faq(spark, data_dir).where(t.isNotNull()).select(
        "id",
        day.alias("day_start"),
        (day + F.expr("INTERVAL 1 DAY")).alias("next_day"),
        (t + F.expr("INTERVAL 30 DAYS")).alias("plus_30_days"),
        (t - F.expr("INTERVAL 3 MONTHS")).alias("minus_3_months"),
    )


def faq_documents(rows: DataFrame) -> DataFrame:
    """FAQ rows as ``(doc_id, source, version)`` JSON documents with camelCase keys.

    ``updateTime`` is UTC epoch milliseconds; null values are left out of the JSON.
    """
    source = F.to_json(F.struct(
        F.col("id").alias("id"), F.col("ask").alias("ask"), F.col("answer").alias("answer"),
        F.col("pure_text_answer").alias("pureTextAnswer"), F.col("classify_name").alias("classifyName"),
        F.col("state").alias("state"), F.col("ask_type").alias("askType"), F.col("match_mode").alias("matchMode"),
        F.col("valid_term").alias("validTerm"), F.unix_millis(F.col("update_time")).alias("updateTime"),
    ))
    return rows.select(F.col("id").cast("string").alias("doc_id"), source.alias("source"), F.lit(1).cast("bigint").alias("version"))


def publish_documents(docs: DataFrame, path: str) -> DataFrame:
    """Write documents clustered by ``doc_id`` to a new ``path`` and make it the current ``faq_documents``
    version: a rerun publishes a complete new version instead of adding copies to the old one."""
    docs.repartition("doc_id").write.mode("errorifexists").parquet(path)
    return publish_latest(docs.sparkSession, "faq_documents_current", path)


def faq_republish(spark: SparkSession, data_dir: str, alias: str = "faq_documents") -> DataFrame:
    """Rebuild the documents as a new versioned table, then point the alias view at it."""
    path = fresh_path(spark, "faq_documents")
    faq_documents(faq(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return publish_latest(spark, alias, path).select("doc_id", "source", "version")


def faq_multi_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch FAQ rows for the ids named in the change log, with a found flag."""
    ids = faq_changes(spark, data_dir).select("id").distinct()
    docs = faq(spark, data_dir).select("id", "ask", "classify_name", F.lit(True).alias("_found"))
    got = ids.join(docs, "id", "left")
    return got.select("id", F.coalesce(F.col("_found"), F.lit(False)).alias("found"), "ask", "classify_name")


# ---------------------------------------------------------------- keyed changes

def _changes(spark, data_dir, op: str | None = None) -> DataFrame:
    ch = faq_changes(spark, data_dir)
    return ch if op is None else ch.where(F.col("op") == op)


def faq_after_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.apply_changes(
        faq(spark, data_dir), _changes(spark, data_dir), "id", "change_id", CHANGE_FIELDS, ["pure_text_answer"]
    ).select("id", "ask", "answer", "pure_text_answer", "classify_name", "state", "version")


def faq_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The FAQ snapshot after the whole change log, with versions, written to a new location."""
    path = fresh_path(spark, "faq_snapshots")
    faq_after_state(spark, data_dir).write.mode("errorifexists").parquet(path)
    return publish_latest(spark, "faq_snapshot", path)


def faq_change_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of each change of the mixed batch and the version after it."""
    return changes.change_status(faq(spark, data_dir), _changes(spark, data_dir), "id", "change_id", CHANGE_FIELDS)


def faq_put_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert or wholly replace records from the ``index`` changes alone."""
    return changes.apply_changes(faq(spark, data_dir), _changes(spark, data_dir, "index"), "id", "change_id", CHANGE_FIELDS)


def faq_patch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch existing records from the ``update`` changes alone."""
    return changes.apply_changes(faq(spark, data_dir), _changes(spark, data_dir, "update"), "id", "change_id", CHANGE_FIELDS)


def faq_upsert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch or create records from the ``upsert`` changes alone."""
    return changes.apply_changes(faq(spark, data_dir), _changes(spark, data_dir, "upsert"), "id", "change_id", CHANGE_FIELDS)


def faq_delete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows named by ``delete`` changes and rows with state '0'; count the deleted rows."""
    ids = _changes(spark, data_dir, "delete").select("id")
    kept, deleted = changes.delete_records(faq(spark, data_dir), "id", ids, F.col("state") == "0")
    return kept.select("id", "ask", deleted.alias("deleted_total"))


# ---------------------------------------------------------------- postings and search

def faq_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings of questions and plain answers, stored sorted by field and term."""
    post = search.build_postings(faq(spark, data_dir), "id", POSTING_FIELDS)
    path = search.write_postings(post, fresh_path(spark, "faq_postings"))
    return publish_latest(spark, "faq_postings", path)


def _update_postings(spark: SparkSession, data_dir: str, index: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Posting changes of the change log, stored, and the index they lead to, written as a new table."""
    index = faq_postings(spark, data_dir) if index is None else index
    log = _changes(spark, data_dir)
    touched = log.select("id").distinct()
    before = faq(spark, data_dir).join(touched, "id", "left_semi")
    after = changes.apply_changes(before, log, "id", "change_id", CHANGE_FIELDS, ["pure_text_answer"])
    path = fresh_path(spark, "faq_posting_changes")
    search.posting_changes(index, touched, after, "id", POSTING_FIELDS).write.parquet(path)
    delta = spark.read.parquet(path)
    updated = search.write_postings(search.apply_posting_changes(index, delta), fresh_path(spark, "faq_postings"))
    return delta, publish_latest(spark, "faq_postings", updated)


def faq_refresh_postings(spark: SparkSession, data_dir: str, index: DataFrame | None = None) -> DataFrame:
    """The stored postings brought up to date after the change log, equal to a rebuild.

    Only documents that the log names are tokenised.  ``index`` is the stored
    index of the questions before the changes; it is built first if not given.
    """
    return _update_postings(spark, data_dir, index)[1]


def faq_index_delta(spark: SparkSession, data_dir: str, index: DataFrame | None = None) -> DataFrame:
    """Update the stored postings after the change log, and list what changed so that copies can follow."""
    return _update_postings(spark, data_dir, index)[0]


def faq_search_min_match(spark: SparkSession, data_dir: str, text: str = "怎么贷款", field: str = "ask",
                         share: float = 0.8, k: int = 10) -> DataFrame:
    """Questions holding enough of the query's terms, best first, with question and answer."""
    rows = faq(spark, data_dir)
    top = search.search_match(rows, "id", field, text, k, share)
    return top.join(rows.select("id", "ask", "answer"), "id").select("id", "ask", "answer", "matched_terms", "score", "rank")


def faq_search_fields(spark: SparkSession, data_dir: str, text: str = "密码锁定",
                      boosts: dict | None = None, k: int = 10) -> DataFrame:
    """A query across question and answer text with field boosts, best documents first."""
    boosts = boosts or {"ask": 2.0, "pure_text_answer": 1.0}
    return search.search_fields(faq(spark, data_dir), "id", text, boosts, k).select("id", "score", "rank")


def faq_search_many(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each change's question, the three best existing FAQ questions, in one job."""
    queries = faq_changes(spark, data_dir).where(F.col("ask").isNotNull())
    return search.search_many(faq(spark, data_dir), "id", "ask", queries, "change_id", "ask", k)


def faq_search_highlight(spark: SparkSession, data_dir: str, text: str = "密码锁定", k: int = 10) -> DataFrame:
    """Top matches for a query with the best answer fragment marked up around matched terms."""
    rows = faq(spark, data_dir)
    top = search.search_fields(rows, "id", text, {"ask": 2.0, "pure_text_answer": 1.0}, k)
    terms = [r.term for r in search.query_terms(spark, text).collect()]
    toks = textops.token_table(rows.join(top.select("id"), "id", "left_semi"), "id", "pure_text_answer")
    marked = search.highlight(top, toks, rows, terms, "id", "pure_text_answer")
    return top.join(marked, "id", "left").join(rows.select("id", "ask"), "id").select("id", "ask", "score", "rank", "fragment")


# ---------------------------------------------------------------- tokens, dictionary, segmentation

def faq_stop_word_tokens(spark: SparkSession, data_dir: str, stop_words: Sequence[str] = tuple(DEFAULT_STOP_WORDS)) -> DataFrame:
    """Question tokens without stop words; the rest keep positions and offsets."""
    toks = textops.token_table(faq(spark, data_dir), "id", "ask")
    return textops.remove_stop_words(toks, stop_words).select("id", "position", "term", "start", "end")


def faq_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return textops.dictionary_from_lists(faq(spark, data_dir), "valid_term")


def faq_dictionary_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dictionary word in each question, overlaps included, with its offsets."""
    return dictionary.dictionary_terms(faq(spark, data_dir), "id", "ask", faq_dictionary(spark, data_dir))


def faq_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward longest-match segmentation of each question into dictionary words."""
    return dictionary.segment(faq(spark, data_dir), "id", "ask", faq_dictionary(spark, data_dir))


def faq_synonym_tokens(spark: SparkSession, data_dir: str, rules: Sequence[str] = tuple(DEFAULT_SYNONYMS)) -> DataFrame:
    """Question tokens rewritten by synonym rules (equivalences and replacements)."""
    toks = textops.token_table(faq(spark, data_dir), "id", "ask")
    return textops.expand_synonyms(toks, rules).select("id", "position", "term", "synonym", "rule")


# ---------------------------------------------------------------- near-duplicate questions

def _prefix2(c):
    return F.array_join(F.slice(tx.code_points(c), 1, 2), "")


def faq_ask_char_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character cosine of questions in the same category starting with the same two characters."""
    rows = faq(spark, data_dir)
    return similarity.char_cosine_pairs(rows, "id", "ask", [F.col("classify_name"), _prefix2(F.col("ask"))])


def faq_ask_han_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same pairs, counting only common Chinese characters (GB2312 ideographs)."""
    rows = faq(spark, data_dir)
    return similarity.char_cosine_pairs(rows, "id", "ask", [F.col("classify_name"), _prefix2(F.col("ask"))], similarity.gb2312_han_alphabet())


def faq_ask_edit_similarity(spark: SparkSession, data_dir: str, min_sim: float = 0.8) -> DataFrame:
    """Near-duplicate trimmed questions by edit distance within each category."""
    rows = faq(spark, data_dir).withColumn("ask", F.regexp_replace("ask", r"^[\s\p{Z}]+|[\s\p{Z}]+\z", ""))
    return similarity.edit_similarity_pairs(rows, "id", "ask", [F.col("classify_name"), _prefix2(F.col("ask"))], min_sim)


def faq_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions that are asked nearly alike anywhere in the knowledge base, in groups that editors can merge.

    Two questions are alike when at most a fifth of the longer one's characters differ; white space around them is ignored.
    """
    rows = faq(spark, data_dir).select("id", "ask")
    trimmed = rows.withColumn("ask", F.regexp_replace("ask", rf"^{tx.WHITESPACE}|{tx.WHITESPACE}\z", ""))
    groups = near_text_groups(trimmed, "id", "ask")
    return rows.join(groups.hint("merge"), "id").select("id", "group_id", F.col("members").alias("questions"), "ask")


def faq_char_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of character counts of each question and its plain answer."""
    return similarity.char_correlation(faq(spark, data_dir), "id", "ask", "pure_text_answer")


# ---------------------------------------------------------------- review and store reports

def faq_change_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change beside the entry it targets as it stands in ``faq``, both records whole."""
    pairs = join_pairs(faq_changes(spark, data_dir), faq(spark, data_dir), left_key="id", right_key="id",
                       left_name="change", right_name="entry")
    return pairs.select(F.col("change.change_id").alias("change_id"), "change", "entry")


# Run by the relational store.  SQL stores ignore trailing spaces when they compare texts, so each text
# gets a closing mark first; the cast allows grouping where texts are stored as large objects.
STORE_SUMMARY_SQL = """
SELECT category AS "category", COUNT(*) AS "entries", SUM(live) AS "live", MAX(updated) AS "last_update"
FROM (
  SELECT CAST("classify_name" || '|' AS VARCHAR(32672)) AS category, "update_time" AS updated,
         CASE WHEN CAST("state" || '|' AS VARCHAR(32672)) = '1|' THEN 1 ELSE 0 END AS live
  FROM FAQ
) marked
GROUP BY category
"""


def faq_store_summary(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Entries, live entries and latest update per category of the store's table ``FAQ``; only the summary leaves the store."""
    summary = read_jdbc_query(spark, url, STORE_SUMMARY_SQL, properties)
    return summary.select(
        F.expr("left(category, length(category) - 1)").alias("classify_name"), F.col("entries").cast("bigint"),
        F.col("live").cast("bigint"), "last_update")


# wordings that mean the same to someone who searches the questions
DEFAULT_WORDINGS = [["银行卡", "u盾"], ["充值", "提现"], ["登录", "注册"]]


def faq_search_synonyms(spark: SparkSession, data_dir: str, text: str = "银行卡",
                        groups: Sequence[Sequence[str]] = tuple(DEFAULT_WORDINGS)) -> DataFrame:
    """Questions that hold a search text or any equal wording of it, and which wordings they hold."""
    found = textops.wordings_found(F.col("ask"), text, groups)
    hits = faq(spark, data_dir).select("id", "ask", found.alias("found"), textops.holds_wording(F.col("ask"), text).alias("literal"))
    return hits.where(F.size("found") > 0)
