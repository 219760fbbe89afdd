import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skein.llm import embedding_links
from skein.llm.embedding_links import PivotSettings, link_vectors


def compare_all(rows):
    """Links and components by comparing everything."""
    usable = [v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v) and any(v) for _, v, label in rows]
    links = [[] for _ in rows]
    for i, (_, v, label) in enumerate(rows):
        for j, (_, w, other) in enumerate(rows[:i]):
            if usable[i] and usable[j] and label == other and len(v) == len(w):
                a, b = np.array(v, float), np.array(w, float)
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                    links[i].append(j)
                    links[j].append(i)
    root = list(range(len(rows)))
    for _ in rows:
        for i, near in enumerate(links):
            root[i] = min([root[i], *(root[j] for j in near)], key=lambda k: rows[k][0])
    return sorted((rows[i][0], len(near), rows[root[i]][0]) for i, near in enumerate(links))


def test_links_match_a_full_comparison(spark):
    draw = np.random.default_rng(2)
    vectors = []
    for size in [1] * 150 + [2] * 20 + [60]:
        centre = draw.normal(size=32)
        vectors += [(centre + draw.normal(scale=0.08, size=32)).tolist() for _ in range(size)]
    vectors += vectors[:15] + [None, [0.0] * 32, [math.nan] + [1.0] * 31, [None] + [1.0] * 31, [math.inf] * 32, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v, None if i % 50 == 49 else i % 2) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, n_links int")
    found = link_vectors(frame, settings=PivotSettings(block_rows=16)).collect()
    expected = compare_all(rows)
    assert len(found) == len(rows)
    exact = {k: n for k, n, _ in expected}
    assert all(r.n_links <= exact[r.vec_id] for r in found)
    assert sum(r.n_links for r in found) >= 0.95 * sum(exact.values())
    assert sum((r.vec_id, r.n_links, r.component_id) in set(expected) for r in found) >= 0.95 * len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_no_usable_vector(spark):
    frame = spark.createDataFrame([(1, None, 1), (2, [0.0], 1)], "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, link_vectors(frame).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert link_vectors(frame.limit(0)).count() == 0


def test_a_large_group_of_noisy_copies_is_linked_whole(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(1800, 64))
    vectors[::3] = vectors[0] + draw.normal(scale=0.1, size=(600, 64))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in link_vectors(frame).collect()}
    assert all(found[i] <= n for i, n in enumerate(exact))
    assert sum(found.values()) >= 0.99 * exact.sum(), sum(found.values()) / exact.sum()


@pytest.mark.parametrize("common", [0.0, 3.0])
def test_the_share_of_pairs_that_meet_falls_as_the_table_grows(spark, common):
    """Also where all vectors point much the same way (``common``); planted pairs are still found."""
    draw = np.random.default_rng(9)
    shares = []
    for size in (1500, 12_000):
        vectors = common + draw.normal(size=(size, 48))
        vectors[1::10] = vectors[::10] + draw.normal(scale=0.05, size=vectors[::10].shape)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        frame = spark.createDataFrame(pd.DataFrame({"rep": range(size), "label": 1, "copies": 1, "vector": vectors.tolist()}))
        lists = embedding_links._described(frame, PivotSettings()).select(F.explode("near").alias("pivot")).groupBy("pivot").count().collect()
        shares.append(sum(r["count"] ** 2 for r in lists) / size**2)
        exact = (unit @ unit.T >= 0.98).sum() - size
        found = link_vectors(frame.select(F.col("rep").alias("vec_id"), F.col("vector").alias("embedding"), "label"))
        assert found.agg(F.sum("n_links")).first()[0] >= 0.95 * exact > 0
    assert shares[1] < 0.8 * shares[0]
