from hashlib import sha256

from pyspark.sql import functions as F

from skein.llm import manifest

FIELDS = ("doc_id", "source", "lang", "text")


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS])


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def _build(docs, levels_apart):
    rows = docs.withColumns({"digest": F.lit(1), "tree": F.lit(2)}).withColumn("leaf", manifest.row_digest(*[F.col(f) for f in FIELDS]))
    return manifest.build_manifest(rows, "lang", "doc_id", "leaf", levels_apart)


def test_roots_and_proofs_equal_a_plain_tree(documents):
    rows = documents.collect()
    languages = sorted({r.lang for r in rows}, key=lambda v: (v is not None, v or ""))
    def order(r):
        return r.doc_id is not None, r.doc_id or 0, _leaf(r)

    subroots = {v: _root([_leaf(r) for r in sorted((r for r in rows if r.lang == v), key=order)]) for v in languages}
    for levels_apart in (1, 2, 10):
        made = _build(documents, levels_apart)
        assert made.root == _root([subroots[v] for v in languages])
        proven = manifest.proofs(made).withColumn("folded", manifest.folded_root(F.col("digest"), F.col("path"))).collect()
        assert sorted(p.digest for p in proven) == sorted(map(_leaf, rows))
        assert all(p.folded == made.root and p.subroot == subroots[p.row.lang] for p in proven)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.range(37).select(F.col("id").alias("doc_id"), F.lit("web").alias("source"), (F.col("id") % 3).cast("string").alias("lang"), F.lit("x").alias("text"))
    made = _build(docs, 2)
    changed = manifest.row_digest(F.col("row.doc_id"), F.col("row.source"), F.col("row.lang"), F.lit("y"))
    folded = manifest.proofs(made).select(manifest.folded_root(changed, F.col("path")).alias("root")).distinct().collect()
    assert len(folded) == 37 and made.root not in [r.root for r in folded]


def test_path_digest_joins_the_siblings(spark):
    left, right = "a" * 64, "b" * 64
    path = spark.createDataFrame([(f"<{left}->{right}",)], "path string")
    assert path.select(manifest.path_digest(F.col("path"))).first()[0] == _hash(left, right)


def test_an_empty_table_has_no_root(documents):
    made = _build(documents.limit(0), 10)
    assert made.root is None and manifest.proofs(made).count() == 0
