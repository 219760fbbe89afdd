"""Forests given as ``(id, pid, name)`` edge tables: roots, reachable paths, nested JSON documents.

Paths are built level by level with one join per level; the frontier is
materialised in the shared checkpoint folder after each level, so the plan
never grows with the depth.  A node in a loop that no root reaches never
appears.  Spark has no recursive type, so nested documents are JSON text,
assembled from the deepest level upwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import cut_lineage


def tree_roots(nodes: DataFrame, id_col: str = "id", pid: str = "pid") -> DataFrame:
    """Nodes whose parent is null or is no node's id (orphans are roots)."""
    ids = nodes.select(F.col(id_col).alias("_pid_match")).distinct()
    joined = nodes.join(ids, nodes[pid] == ids["_pid_match"], "left_anti")
    return joined


def tree_paths(nodes: DataFrame, max_depth: int = 64, id_col: str = "id", pid: str = "pid") -> DataFrame:
    """Every node reachable from a root with ``root_id``, ``depth`` and the ``/``-joined path of ids.

    Raises ``ValueError`` when a tree is deeper than ``max_depth``.
    """
    roots = tree_roots(nodes, id_col, pid).select(
        F.col(id_col).alias("id"), F.col(id_col).alias("root_id"), F.lit(0).alias("depth"), F.col(id_col).alias("path")
    )
    edges = nodes.select(F.col(id_col).alias("child"), F.col(pid).alias("parent")).where(F.col("parent").isNotNull())
    frontier = cut_lineage(roots)
    levels = [frontier]
    depth = 0
    while True:
        nxt = frontier.join(edges, frontier["id"] == edges["parent"]).select(
            F.col("child").alias("id"), "root_id", (F.col("depth") + 1).alias("depth"),
            F.concat_ws("/", F.col("path"), F.col("child")).alias("path"),
        )
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            break
        depth += 1
        if depth > max_depth:
            raise ValueError(f"a tree is deeper than max_depth={max_depth}")
        levels.append(nxt)
        frontier = nxt
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select("id", "root_id", F.col("depth").cast("int"), "path")


def tree_json(nodes: DataFrame, max_depth: int = 64, id_col: str = "id", pid: str = "pid", name: str = "name") -> DataFrame:
    """One nested ``{id, pid, name, children}`` JSON document per root; children by id, leaves without ``children``."""
    paths = tree_paths(nodes, max_depth, id_col, pid)
    info = nodes.select(F.col(id_col).alias("id"), F.col(pid).alias("pid"), F.col(name).alias("name"))
    placed = paths.join(info, "id").select("id", "pid", "name", "root_id", "depth")
    placed = cut_lineage(placed)
    top = placed.agg(F.max("depth")).first()[0]
    if top is None:
        return placed.sparkSession.createDataFrame([], "root_id string, tree string")
    obj = F.to_json(F.struct("id", "pid", "name"), {"ignoreNullFields": "false"})
    below = None
    for d in range(top, -1, -1):
        level = placed.where(F.col("depth") == d).select("id", "pid", "root_id", obj.alias("_obj"))
        if below is not None:
            kids = below.groupBy(F.col("pid").alias("id")).agg(
                F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(F.col("id").alias("k"), F.col("json").alias("j")))), lambda s: s["j"]), ",").alias("_kids")
            )
            level = level.join(kids, "id", "left")
            json = F.when(
                F.col("_kids").isNotNull(),
                F.concat(F.expr("substring(_obj, 1, length(_obj) - 1)"), F.lit(',"children":['), F.col("_kids"), F.lit("]}")),
            ).otherwise(F.col("_obj"))
        else:
            json = F.col("_obj")
        below = cut_lineage(level.select("id", "pid", "root_id", json.alias("json")))
    return below.select("root_id", F.col("json").alias("tree"))
