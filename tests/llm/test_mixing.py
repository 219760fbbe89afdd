import re
from collections import defaultdict

from skein.llm import mixing


def fill(sizes, weights, budget, most):
    """Targets by sharing the excess again and again."""
    target, open_ = dict.fromkeys(sizes, 0.0), set(sizes)
    left = budget * sum(sizes.values())
    while open_ and left > 1e-9:
        share = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if target[s] + share * weights[s] >= most * sizes[s]}
        for s in full or open_:
            target[s] = most * sizes[s] if full else target[s] + share * weights[s]
        open_ -= full
        left = budget * sum(sizes.values()) - sum(target.values())
        if full:
            for s in open_:
                target[s] = 0.0
            left = budget * sum(sizes.values()) - sum(target.values())
        else:
            break
    return target


def test_sources_come_near_their_targets(spark):
    rows = [(i, "w " * (1 + i % 7), s) for s, n in (("a", 50), ("b", 400), ("c", 900), (None, 300)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, [3, 1, 2])
    found = mixed.collect()
    size, taken, target = defaultdict(int), defaultdict(int), {}
    sources = {(r.source_size): None for r in found}
    for r in found:
        assert 0 <= r.copies <= 2
        size[r.source_size] += r.size
        taken[r.source_size] += r.size * r.copies
        target[r.source_size] = r.target
    totals = {s: sum(1 + i % 7 for i, _, x in rows if x == s) for s in ("a", "b", "c", None)}
    expected = fill(totals, {"a": 3, "b": 1, "c": 2, None: 3}, 1.5, 2)
    assert set(sources) == set(totals.values())
    for source, total in totals.items():
        assert size[total] == total
        assert abs(target[total] - expected[source]) < 1e-6 * total
        assert abs(taken[total] - target[total]) <= 14
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix_sources(docs, [3, 1, 2]).collect()))


def test_odd_rows_and_the_mix_itself(documents):
    found = mixing.mix_sources(documents, [3, 1, 2]).collect()
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in documents.collect()]
    assert sorted(r.size for r in found) == sorted(words)
    mix = mixing.take_mix(documents, [3, 1, 2])
    assert mix.columns == documents.columns
    assert mix.count() == sum(r.copies for r in found)


def test_empty_table(documents):
    assert mixing.mix_sources(documents.limit(0), [1]).count() == 0
