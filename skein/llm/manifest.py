"""Merkle manifest of a table: one digest that vouches for every row, and a short proof for each.

A row's digest is the SHA-256 of its fields.  The rows of each group (say, of
each language) are the leaves of a hash tree in the order of their keys: while
a level has several nodes, every two consecutive ones become the digest of
their digests, and a last one without a partner is hashed alone.  The group
roots, in the order of the groups, are the leaves of one more tree, whose root
stands for the whole table.

Only every few levels are stored.  A proof needs the siblings on all levels, so
each aligned subtree between two stored levels is computed again from its
stored lower nodes, gives its siblings, and is dropped.  No task sees more than
one such subtree, however large a group is.

A path holds a node's siblings from the bottom to the root: ``<`` before a
sibling on the left, ``>`` before one on the right, ``-`` for a level without
one.  Null fields and null groups have digests and an order of their own
(first); rows with equal keys are ordered by digest and are separate leaves.
An empty table has no root (None) and no proofs.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.storage import stored
from skein.operators.ordering import global_positions

_MARKS = b"<>-"
_HEX_DIGITS = 64


@dataclass(frozen=True)
class Manifest:
    """Stored levels of the group trees and of the tree over their roots, lowest first; each ends with the roots."""

    groups: list[DataFrame]
    top: list[DataFrame]
    root: str | None
    levels_apart: int


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields: ``-`` for null, else byte count, ``:`` and the value as text."""
    values = [field.cast("string") for field in fields]
    written = [F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")) for value in values]
    return F.sha2(F.concat(*written), 256)


def _digest(data: bytes) -> bytes:
    return sha256(data).hexdigest().encode()


def _subtree(digests: list[bytes], nodes: int, height: int) -> list[list[bytes]]:
    """The levels above ``digests`` up to ``height``, less if the tree of ``nodes`` nodes on this level ends before."""
    levels = [digests]
    while len(levels) <= height and nodes > 1:
        below = levels[-1]
        levels.append([_digest(b"".join(below[i : i + 2])) for i in range(0, len(below), 2)])
        nodes = -(-nodes // 2)
    return levels


def _in_order(group: pa.Table) -> tuple[pa.Table, list[bytes], int]:
    group = group.sort_by("place")
    return group, [digest.encode() for digest in group["digest"].to_pylist()], group["nodes"][0].as_py()


def _stored_levels(leaves: DataFrame, apart: int) -> list[DataFrame]:
    """``leaves (tree, place, nodes, digest, ...)`` and every ``apart``-th level above them, up to the roots."""

    def climb(key: tuple, group: pa.Table) -> pa.Table:
        _, digests, nodes = _in_order(group)
        top = _subtree(digests, nodes, apart)[-1][0].decode()
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "nodes": [-(-nodes >> apart)], "digest": [top]})

    levels = [stored(leaves, "leaves")]
    while not levels[-1].filter("nodes > 1").isEmpty():
        branches = levels[-1].select("tree", F.shiftright("place", apart).alias("branch"), "place", "nodes", "digest").groupBy("tree", "branch")
        levels.append(stored(branches.applyInArrow(climb, "tree long, place long, nodes long, digest string"), "tree-level"))
    return levels


def build_manifest(rows: DataFrame, group: str, key: str, digest: str, levels_apart: int = 10) -> Manifest:
    """Hash trees over ``digest``, one per value of ``group``; each leaf keeps its whole row."""
    leaves = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct(*[f"`{c}`" for c in rows.columns]).alias("row"))
    placed = global_positions(leaves, ["group", "key", "digest"])
    sizes = placed.groupBy(F.col("group").alias("value")).agg(F.min("position").alias("first"), F.count("*").alias("nodes"))
    trees = global_positions(sizes, ["value"], "tree").withColumn("tree", F.col("tree") - 1)
    placed = placed.join(trees, F.col("group").eqNullSafe(F.col("value"))).withColumn("place", F.col("position") - F.col("first"))
    groups = _stored_levels(placed.select("tree", "place", "nodes", "digest", "row"), levels_apart)
    count = trees.count()
    subroots = groups[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(count).cast("long").alias("nodes"), "digest")
    top = _stored_levels(subroots, levels_apart)
    root = top[-1].first()
    return Manifest(groups, top, root["digest"] if root else None, levels_apart)


def _descend(lower: DataFrame, upper: DataFrame, apart: int) -> DataFrame:
    """``lower`` with the paths of its nodes, given those of the next stored level."""

    def spread(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, digests, count = _in_order(nodes)
        levels = _subtree(digests, count, apart)
        paths = [above["path"][0].as_py().encode()]
        for level in reversed(levels[:-1]):
            siblings = [b"<" + level[i - 1] if i % 2 else b">" + level[i + 1] if i + 1 < len(level) else b"-" for i in range(len(level))]
            paths = [sibling + paths[i // 2] for i, sibling in enumerate(siblings)]
        found = nodes.drop_columns(["branch"]).append_column("path", pa.array([path.decode() for path in paths], pa.string()))
        return found.append_column("subroot", pa.array(above["subroot"].to_pylist() * len(paths), pa.string()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in lower.schema) + ", path string, subroot string"
    branches = lower.withColumn("branch", F.shiftright("place", apart)).groupBy("tree", "branch")
    return branches.cogroup(upper.select("tree", "place", "path", "subroot").groupBy("tree", "place")).applyInArrow(spread, schema)


def proofs(manifest: Manifest) -> DataFrame:
    """Every ``row`` with its ``digest``, its group's root ``subroot`` and its ``path`` to the root of all."""
    above = manifest.top[-1].select("tree", "place", F.lit("").alias("path"), F.lit("").alias("subroot"))
    for level in reversed(manifest.top[:-1]):
        above = _descend(level, above, manifest.levels_apart)
    if len(manifest.top) == 1:
        above = manifest.top[0].withColumn("path", F.lit(""))
    above = above.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"))
    if len(manifest.groups) == 1:
        return manifest.groups[0].join(above.drop("place"), "tree")
    for level in reversed(manifest.groups[:-1]):
        above = _descend(level, above, manifest.levels_apart)
    return above


def _fold(digest: bytes, path: bytes) -> bytes:
    at = 0
    while at < len(path):
        mark, sibling = path[at : at + 1], path[at + 1 : at + 1 + _HEX_DIGITS]
        if mark == b"-":
            digest, at = _digest(digest), at + 1
        else:
            digest, at = _digest(sibling + digest if mark == b"<" else digest + sibling), at + 1 + _HEX_DIGITS
    return digest


def folded_root(digest: Column, path: Column) -> Column:
    """The root that a row's digest and its path lead to: the manifest's only if the row is unchanged."""

    @F.arrow_udf("string")
    def fold(digests: pa.Array, paths: pa.Array) -> pa.Array:
        pairs = zip(digests.to_pylist(), paths.to_pylist(), strict=True)
        return pa.array([None if leaf is None or way is None else _fold(leaf.encode(), way.encode()).decode() for leaf, way in pairs], pa.string())

    return fold(digest, path)


def path_digest(path: Column) -> Column:
    """SHA-256 of a path's siblings, from the bottom to the root."""
    return F.sha2(F.translate(path, _MARKS.decode(), ""), 256)
