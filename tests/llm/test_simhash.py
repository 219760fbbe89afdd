import random

import xxhash

from skein.llm import simhash
from skein.llm.components import connected_components


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(links, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
        if not changed:
            break
    return root


def test_documents_link_as_in_a_full_comparison(documents):
    rows = simhash.link_documents(documents).collect()
    assert len(rows) == documents.count()
    texts = {(r.doc_id, f"{slow_fingerprint(r.text):016x}") for r in documents.collect()}
    assert {(r.doc_id, r.fingerprint) for r in rows} == texts
    by_id = {r.doc_id: r.component_id for r in rows}
    assert by_id[1] == by_id[2] == 1
    assert by_id[3] == by_id[4] == by_id[5] == 3  # without words


def test_near_fingerprints_are_all_found(spark):
    """Clusters around random centres, and a crowded one that fills many blocks."""
    draw = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for size in [3] * 60 + [400]:
        centre = draw.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for _ in range(size)}
    prints = [p - (p >> 63 << 64) for p in prints]
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    settings = simhash.SimHashSettings(block_rows=16)
    found = {r.node: r.root for r in connected_components(simhash.near_links(frame, settings)).collect()}
    near = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    assert {p: found.get(p, p) for p in prints} == components(near, prints)


def test_one_document_of_each_group_stays(documents):
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    linked = simhash.link_documents(documents).collect()
    assert kept.count() == len({(r.component_id, r.fingerprint if r.component_id is None else "") for r in linked})
    assert [r.doc_id for r in kept.collect()].count(1) == 1


def test_chain_is_one_component(spark):
    edges = spark.range(200).selectExpr("id as a", "id + 1 as b").unionByName(spark.sql("select 500L a, 501L b union all select 501L, 500L union all select 7L, 7L"))
    rows = {r.node: r.root for r in connected_components(edges).collect()}
    assert rows == {**dict.fromkeys(range(201), 0), 500: 500, 501: 500}


def test_empty_table(documents):
    assert simhash.link_documents(documents.limit(0)).count() == 0
    assert simhash.drop_near_duplicates(documents.limit(0)).count() == 0
