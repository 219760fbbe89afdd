import numpy as np
import pytest
from pyspark.sql import functions as F

from skein.llm import hard_negatives
from skein.llm.hard_negatives import NegativeSettings, mine_hard_negatives

SCHEMA = "vec_id long, label string, embedding array<float>, score int"


def _expected(rows, anchors):
    """Every pair scored, ranked and cut by the percentages."""
    rows = [(k, label, np.floor(256 * np.array(v, np.float64)).astype(int)) for k, label, v, _ in rows if k is not None and label is not None and v and np.isfinite(np.array(v, float)).all()]
    found = set()
    for key in anchors:
        own, vector = next((label, v) for k, label, v in rows if k == key)
        scored = sorted((-int(v @ vector), k, label) for k, label, v in rows if k != key and len(v) == len(vector))
        for positive, name, _ in [s for s in scored if s[2] == own][:5]:
            inside = [s for s in scored if s[2] != own and 50 * -positive <= 100 * -s[0] <= 95 * -positive]
            found |= {(key, name, i + 1, k, -positive, -score) for i, (score, k, _) in enumerate(inside[:3])}
    return found


@pytest.mark.parametrize("block_cells", [1 << 18, 150])
def test_equals_a_full_comparison(spark, block_cells):
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(4, 6))
    rows = [(i, "abc"[i % 3], (centres[i % 4] + draw.normal(size=6) / 3).astype(np.float32).tolist(), 0) for i in range(300)]
    rows += [(1000 + i, "abc"[i % 3], rows[0][2], 0) for i in range(60)]  # a group of copies: ties
    rows += [(2000, None, rows[1][2], 0), (2001, "a", None, 0), (2002, "a", [], 0), (2003, "a", [1.0, None] * 3, 0), (None, "a", rows[1][2], 0)]
    rows += [(2004, "b", [float("nan")] * 6, 0), (2005, "b", [float("inf")] * 6, 0), (2006, "b", [0.0] * 6, 0), (2007, "b", [1.0, 2.0], 0), (2008, "c", [1.0, 1.0], 0)]
    anchors = [0, 17, 1000, 1001, 2006, 2007]
    mined = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id").isin(anchors + [2000, 2001, 2004]), settings=NegativeSettings(block_cells=block_cells))
    assert {tuple(r) for r in mined.collect()} == _expected([r for r in rows if r[2] is None or None not in r[2]], anchors)


def test_the_search_stops_before_all_rows_are_met():
    rows = np.random.default_rng(3).integers(-100, 100, size=(5000, 2)).astype(float)
    rows[17] = [500, 500]
    known, scores = hard_negatives._Lists(rows).best(np.array([3.0, 4.0]), np.ones(5000, bool), [(-(10**6), 10**6)], 1)
    assert len(known) < 1000 and known[scores.argmax()] == 17


def test_large_components_stay_exact(spark):
    rows = [(0, "a", [100_000.0, 1.0], 0), (1, "a", [100_000.0, 3.0], 0), (2, "b", [90_000.0, 5.0], 0)]
    only = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).first()
    assert (only.positive_score, only.negative_score) == (25_600_000**2 + 256 * 768, 25_600_000 * 23_040_000 + 256 * 1280)


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.lit(True)).count() == 0
    single = spark.createDataFrame([(0, "a", [1.0], 0)], SCHEMA)
    assert mine_hard_negatives(single, F.lit(True)).count() == 0
