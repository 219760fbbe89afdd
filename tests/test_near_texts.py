import random

import pytest
from skein.plans import faq


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_groups(rows, edits_in=5):
    """Groups by comparing every two texts: ``{id: (smallest id, members)}``."""
    texts = sorted({t for _, t in rows if t})
    home = {t: t for t in texts}

    def top(t):
        while home[t] != t:
            t = home[t]
        return t

    for i, a in enumerate(texts):
        for b in texts[:i]:
            if abs(len(a) - len(b)) <= max(len(a), len(b)) // edits_in and distance(a, b) <= max(len(a), len(b)) // edits_in:
                home[top(a)] = top(b)
    members = {}
    for key, t in rows:
        if t:
            members.setdefault(top(t), []).append(key)
    return {key: (min(ids), len(ids)) for ids in members.values() if len(ids) > 1 for key in ids}


def test_questions_of_the_knowledge_base(spark, sf001):
    rows = {r.id: r.ask for r in faq.faq(spark, sf001).select("id", "ask").collect()}
    got = faq.faq_duplicate_groups(spark, sf001).collect()
    assert {r.id: (r.group_id, r.questions) for r in got} == plain_groups([(k, v and v.strip()) for k, v in rows.items()])
    assert all(r.ask == rows[r.id] for r in got)
