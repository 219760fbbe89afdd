"""Full-text search over ordinary tables.

The index is a plain table of postings ``(field, term, id, tf, positions)``
with per-document field lengths and per-term document frequencies.  A query
is a Python argument (or a row of a query table); searching is a join of the
query's terms with the postings and an aggregation per document.

Scores are BM25 with exact whole-table statistics per field::

    idf   = ln(1 + (N - df + 0.5) / (df + 0.5))
    score = sum over matched terms of idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))

where N counts documents whose field is not null and avgdl is their mean token count.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from skein.functions.text import tokens
from skein.operators.blocks import best_products
from skein.operators.joins import attach_total
from skein.operators.logs import top_per_group

K1 = 1.2
B = 0.75


def field_tokens(docs: DataFrame, id_col: str, fields: Sequence[str]) -> DataFrame:
    """``(field, id, toks)``: the token array of every non-null field value."""
    parts = [
        docs.where(F.col(f).isNotNull()).select(F.lit(f).alias("field"), F.col(id_col).alias("id"), tokens(F.col(f)).alias("toks"))
        for f in fields
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_postings(docs: DataFrame, id_col: str, fields: Sequence[str]) -> DataFrame:
    """Postings with ``tf``, sorted ``positions``, ``field_len`` and ``df`` on every row."""
    ft = field_tokens(docs, id_col, fields)
    exploded = ft.select("field", "id", F.size("toks").alias("field_len"), F.posexplode("toks").alias("pos", "term"))
    post = exploded.groupBy("field", "term", "id").agg(
        F.count(F.lit(1)).cast("int").alias("tf"),
        F.array_sort(F.collect_list(F.col("pos").cast("int"))).alias("positions"),
        F.first("field_len").cast("int").alias("field_len"),
    )
    df = post.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    return post.join(df, ["field", "term"]).select("field", "term", "id", "tf", "positions", "field_len", "df")


def write_postings(postings: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Store postings range-partitioned and sorted by (field, term), so a term lookup reads one slice."""
    postings.repartitionByRange("field", "term").sortWithinPartitions("field", "term", "id").write.mode(
        mode
    ).parquet(path)
    return path


def posting_changes(stored: DataFrame, touched: DataFrame, docs: DataFrame, id_col: str, fields: Sequence[str]) -> DataFrame:
    """What must change in the postings ``stored``: one row per posting to ``add``, ``replace`` or ``remove``.

    ``touched`` names the documents that may have changed (column ``id``) and ``docs`` holds those of them
    that still exist; only these are tokenised.  A document with the tokens it had before gives no row.
    """
    old = stored.join(touched, "id", "left_semi").select("field", "term", "id", F.struct("positions", "field_len").alias("old"))
    new = build_postings(docs, id_col, fields).select("field", "term", "id", "tf", F.struct("positions", "field_len").alias("new"))
    action = F.when(F.col("old").isNull(), "add").when(F.col("new").isNull(), "remove").when(F.col("old") != F.col("new"), "replace")
    both = old.join(new, ["field", "term", "id"], "full").withColumn("action", action).where(F.col("action").isNotNull())
    return both.select("field", "term", "id", "action", "tf", "new.positions", "new.field_len")


def apply_posting_changes(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """The postings ``stored`` after ``delta``; document frequencies move by the postings added and removed."""
    term = ["field", "term"]
    moved = delta.groupBy(*term).agg(F.sum(F.when(F.col("action") == "add", 1).when(F.col("action") == "remove", -1).otherwise(0)).alias("moved"))
    before = stored.join(moved, term, "left_semi").groupBy(*term).agg(F.first("df").alias("before"))
    counts = moved.join(before, term, "left").select(*term, (F.coalesce("before", F.lit(0)) + F.col("moved")).alias("now"))
    kept = stored.join(delta.select(*term, "id"), [*term, "id"], "left_anti")
    rows = kept.unionByName(delta.where(F.col("action") != "remove").drop("action"), allowMissingColumns=True)
    return rows.join(counts, term, "left").select(*term, "id", "tf", "positions", "field_len", F.coalesce("now", "df").alias("df"))


def field_stats(docs: DataFrame, id_col: str, fields: Sequence[str]) -> DataFrame:
    """``(field, n_docs, avgdl)`` over documents whose field is not null."""
    return field_tokens(docs, id_col, fields).groupBy("field").agg(
        F.count(F.lit(1)).alias("n_docs"), F.avg(F.size("toks")).alias("avgdl")
    )


def query_terms(spark: SparkSession, text: str) -> DataFrame:
    """Distinct tokens of a query text, tokenised exactly like the documents."""
    return spark.range(1).select(F.explode(F.array_distinct(tokens(F.lit(text)))).alias("term"))


def term_hits(docs: DataFrame, id_col: str, fields: Sequence[str], terms: DataFrame) -> DataFrame:
    """``(field, id, term, tf, dl, df)`` for query terms present in documents, plus ``n_docs``, ``avgdl``.

    Tokens are exploded and filtered against the query terms inside the scan's
    stage; only matching (document, term) rows are shuffled.  Document
    frequencies are counted over all documents, for the query terms only.
    """
    ft = field_tokens(docs, id_col, fields)
    exploded = ft.select("field", "id", F.size("toks").alias("dl"), F.explode("toks").alias("term"))
    # the vocabulary of the queries: broadcast only after its size is checked (a table of
    # queries can have a vocabulary as large as the documents')
    vocab = terms.select("term").distinct()
    matched = exploded.join(vocab, "term", "left_semi")
    tf = matched.groupBy("field", "term", "id").agg(F.count(F.lit(1)).alias("tf"), F.first("dl").alias("dl"))
    df = tf.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    hits = tf.join(df, ["field", "term"])
    if len(fields) == 1:
        # one field: its statistics are two scalars computed once
        hits = hits.withColumn("n_docs", ft.select(F.count(F.lit(1))).scalar()).withColumn(
            "avgdl", ft.select(F.avg(F.size("toks"))).scalar()
        )
    else:
        # per-field statistics: one row per field, broadcast (bounded by the number of fields)
        stats = ft.groupBy("field").agg(F.count(F.lit(1)).alias("n_docs"), F.avg(F.size("toks")).alias("avgdl"))
        hits = hits.join(F.broadcast(stats), "field")
    return hits


def bm25(tf: Column, dl: Column, df: Column, n_docs: Column, avgdl: Column, k1: float = K1, b: float = B) -> Column:
    idf = F.log(F.lit(1.0) + (n_docs - df + F.lit(0.5)) / (df + F.lit(0.5)))
    return idf * tf * F.lit(k1 + 1) / (tf + F.lit(k1) * (F.lit(1 - b) + F.lit(b) * dl / avgdl))


def scored_hits(hits: DataFrame) -> DataFrame:
    return hits.withColumn("score", bm25(F.col("tf"), F.col("dl"), F.col("df"), F.col("n_docs"), F.col("avgdl")))


def rank_top(scores: DataFrame, k: int, id_col: str = "id", group: Sequence[str] = ()) -> DataFrame:
    """Best ``k`` by score (rounded to 6 places) descending, then id ascending; adds ``rank``."""
    order = [F.desc(F.round("score", 6)), F.asc(id_col)]
    if group:
        return top_per_group(scores, list(group), order, k)
    w = Window.orderBy(*order)
    top = scores.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def search_match(docs: DataFrame, id_col: str, field: str, text: str, k: int = 10, share: float = 0.0) -> DataFrame:
    """Documents holding enough query terms, best ``k`` by BM25.

    A document matches when it holds at least ``max(1, floor(share * terms))``
    distinct query terms (``share=0``: any term).  Returns ``id, matched_terms, score, rank``.
    """
    spark = docs.sparkSession
    terms = query_terms(spark, text)
    n_terms = len(set(r.term for r in terms.collect()))
    need = max(1, int(share * n_terms))
    hits = scored_hits(term_hits(docs, id_col, [field], terms))
    per_doc = hits.groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("matched_terms"), F.sum("score").alias("score"))
    return rank_top(per_doc.where(F.col("matched_terms") >= need), k)


def search_fields(docs: DataFrame, id_col: str, text: str, boosts: Mapping[str, float], k: int = 10) -> DataFrame:
    """Match in any of several fields; each field's BM25 score times its boost, summed per document."""
    spark = docs.sparkSession
    hits = scored_hits(term_hits(docs, id_col, list(boosts), query_terms(spark, text)))
    boost = F.create_map(*[x for f, v in boosts.items() for x in (F.lit(f), F.lit(float(v)))])
    per_doc = hits.groupBy("id").agg(F.sum(F.element_at(boost, F.col("field")) * F.col("score")).alias("score"))
    return rank_top(per_doc, k)


def search_many(docs: DataFrame, id_col: str, field: str, queries: DataFrame, query_id: str, query_text: str,
                k: int = 3) -> DataFrame:
    """One match search per query row, all in one job: ``(query_id, id, score, rank)`` for ranks 1..k.

    Each document becomes the vector of its terms' scores, so a query's score is
    a dot product.  Ids are whole numbers; terms are compared by a 64-bit hash.
    """
    qterms = queries.select(F.col(query_id).alias("query_id"), F.explode(F.array_distinct(tokens(F.col(query_text)))).alias("term"))
    hits = scored_hits(term_hits(docs, id_col, [field], qterms))
    term = F.xxhash64("term")
    asked = qterms.groupBy(F.col("query_id").cast("long").alias("id")).agg(F.sort_array(F.collect_set(term)).alias("features"))
    asked = asked.withColumn("weights", F.transform("features", lambda _: F.lit(1.0)))
    lists = hits.groupBy(F.col("id").cast("long").alias("id")).agg(F.collect_list(F.struct(term.alias("f"), F.col("score").alias("w"))).alias("terms"))
    return best_products(asked, lists.select("id", F.col("terms.f").alias("features"), F.col("terms.w").alias("weights")), k)


def search_boolean(token_rows: DataFrame, must: Sequence[str] = (), should: Sequence[str] = (),
                   must_not: Sequence[str] = (), min_should: int | None = None, id_col: str = "id") -> DataFrame:
    """Documents with every ``must`` term, at least ``min_should`` ``should`` terms and no ``must_not`` term.

    ``token_rows`` is ``(id, term)``.  One aggregation per document counts the
    distinct clause terms it holds.
    """
    if min_should is None:
        min_should = 0 if must else 1
    must, should, must_not = [t.lower() for t in must], [t.lower() for t in should], [t.lower() for t in must_not]
    wanted = token_rows.where(F.col("term").isin(must + should + must_not)).select(id_col, "term").distinct()
    per = wanted.groupBy(id_col).agg(
        F.count_if(F.col("term").isin(must)).cast("int").alias("must_hits"),
        F.count_if(F.col("term").isin(should)).cast("int").alias("should_hits"),
        F.count_if(F.col("term").isin(must_not)).alias("_not"),
    )
    ok = (F.col("must_hits") == len(set(must))) & (F.col("should_hits") >= min_should) & (F.col("_not") == 0)
    if not must and min_should == 0:
        raise ValueError("give must terms or at least one required should term")
    return per.where(ok).select(id_col, "must_hits", "should_hits")


def search_phrase(token_rows: DataFrame, phrase_terms: Sequence[str], id_col: str = "id") -> DataFrame:
    """``(id, start)`` where the phrase's terms sit at consecutive positions.

    Each token matching phrase term ``i`` votes for start ``position - i``; a
    start with votes from every phrase position is a hit.
    """
    spark = token_rows.sparkSession
    q = spark.createDataFrame([(t, i) for i, t in enumerate(phrase_terms)], "term string, qpos int")
    votes = token_rows.join(F.broadcast(q), "term").select(id_col, (F.col("position") - F.col("qpos")).alias("start"), "qpos")
    per = votes.groupBy(id_col, "start").agg(F.countDistinct("qpos").alias("_n"))
    return per.where((F.col("_n") == len(phrase_terms)) & (F.col("start") >= 0)).select(id_col, F.col("start").cast("int"))


def wildcard_regex(pattern: str) -> str:
    """A whole-term regular expression for a ``?``/``*`` wildcard pattern."""
    out = []
    for ch in pattern:
        if ch == "?":
            out.append("(?s:.)")
        elif ch == "*":
            out.append("(?s:.*)")
        else:
            out.append("\\Q" + ch + "\\E" if not ch.isalnum() else ch)
    return "^" + "".join(out) + "\\z"


def search_pattern(token_rows: DataFrame, pattern: str, kind: str = "wildcard", id_col: str = "id") -> DataFrame:
    """``(term, id, tf)`` for vocabulary terms matching a wildcard or a whole-term regular expression.

    Tokens are tested where they are read, those with the wildcard's literal
    start only, so the texts are split once and just the hits are shuffled.
    """
    if kind == "wildcard":
        start = re.match(r"[^?*]*", pattern)[0]
        matches = F.col("term").startswith(start) & F.col("term").rlike(wildcard_regex(pattern))
    else:
        matches = F.col("term").rlike(f"^(?:{pattern})\\z")
    return token_rows.where(matches).groupBy("term", id_col).agg(F.count(F.lit(1)).cast("int").alias("tf"))


def search_fuzzy(token_rows: DataFrame, term: str, edits: int = 2, id_col: str = "id") -> DataFrame:
    """Vocabulary terms within ``edits`` unit-cost edits of ``term``, closest first, with document counts."""
    t = term.lower()
    vocab = token_rows.groupBy("term").agg(F.countDistinct(id_col).alias("df"))
    near = vocab.where(F.abs(F.length("term") - F.lit(len(t))) <= edits).withColumn(
        "distance", F.levenshtein(F.col("term"), F.lit(t), edits)
    ).where(F.col("distance") >= 0)
    w = Window.orderBy("distance", F.desc("df"), "term")
    return near.select("term", F.col("distance").cast("int"), "df", F.row_number().over(w).cast("int").alias("rank"))


def sorted_hits(hits: DataFrame, docs: DataFrame, id_col: str, post_filter: Column | None, order: Sequence[Column],
                start: int = 0, size: int = 10) -> DataFrame:
    """Hits joined to their documents, post-filtered, sorted and paged, with the filtered total on each row."""
    from skein.operators.ordering import paginate

    rows = docs.join(hits.select(id_col).distinct(), id_col, "left_semi")
    if post_filter is not None:
        rows = rows.where(post_filter)
    page = paginate(rows, order, start, size)
    return page.withColumn("total", rows.select(F.count(F.lit(1))).scalar())


def highlight(hits: DataFrame, token_rows: DataFrame, texts: DataFrame, terms: Sequence[str], id_col: str = "id",
              text_col: str = "text", fragment: int = 100, pre: str = "<em>", post: str = "</em>") -> DataFrame:
    """Best fragment of each hit's text with the matched terms tagged; null when nothing matches.

    Only the hits' own token rows are used.  Fragments are fixed windows of
    ``fragment`` code points; the one with the most matched tokens (earliest on
    ties) is cut out and each matched token in it is wrapped in ``pre``/``post``.
    """
    wanted = [t.lower() for t in terms]
    toks = token_rows.join(hits.select(id_col).distinct(), id_col, "left_semi").where(F.col("term").isin(wanted))
    frag = toks.withColumn("frag", F.floor(F.col("start") / fragment))
    per_frag = frag.groupBy(id_col, "frag").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
    best = top_per_group(per_frag, id_col, [F.desc("n"), F.asc("frag")], 1).drop("rank")
    joined = hits.select(id_col).distinct().join(texts.select(id_col, text_col), id_col).join(best, id_col, "left")
    lo = F.col("frag") * fragment

    def splice(acc, s):
        seg = F.substring(F.col(text_col), acc["at"] + 1, s["start"] - acc["at"])
        word = F.substring(F.col(text_col), s["start"] + 1, s["end"] - s["start"])
        return F.struct(s["end"].cast("long").alias("at"), F.concat(acc["out"], seg, F.lit(pre), word, F.lit(post)).alias("out"))

    init = F.struct(lo.cast("long").alias("at"), F.lit("").alias("out"))
    folded = F.aggregate(F.col("spans"), init, splice)
    tail_len = F.least(lo + fragment, F.length(text_col)) - folded["at"]
    text = F.concat(folded["out"], F.substring(F.col(text_col), folded["at"] + 1, F.greatest(tail_len, F.lit(0))))
    return joined.select(id_col, F.when(F.col("spans").isNotNull(), text).alias("fragment"))


def total_hits(df: DataFrame, name: str = "total_hits") -> DataFrame:
    return attach_total(df, name)
