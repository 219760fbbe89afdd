"""Near-duplicate vectors through a pivot-permutation index.

Pivots are taken from a bounded sample of the vectors, none close to another, so
that a large group of similar vectors doesn't take most of them and its members
agree on their nearest ones.  Where all vectors point much the same way, pivots
may lie closer.  Every vector is described by its ``nearest`` pivots and entered
into one inverted list for each.  There are more pivots the more vectors there
are, so the share of pairs that meet in a list falls as the table grows.

Vectors that share enough pivots are candidates; only for them is the cosine
computed, in double precision, and a link is a candidate pair that reaches the
threshold.  A pair is judged only in the list of the lowest pivot that it shares.

Only vectors with equal labels are compared.  Equal vectors are collapsed first
and counted with their number.  Long lists are split into blocks, and each pair
of blocks is one task's work, done as a matrix product; it returns link counts
and just enough links to keep what is linked connected.

A vector that is null, zero or holds a null or non-finite component, and one
without a label, links with nothing and is a component of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.components import connected_components
from skein.llm.storage import stored


_ROWS_AT_ONCE = 32


@dataclass(frozen=True)
class PivotSettings:
    """Twice the square root of the number of vectors, from ``least_pivots`` to ``most_pivots``, are pivots.

    They come from ``sample`` vectors and have cosines below ``spacing``: the first one that leaves enough, or the last.
    A pair needs ``shared`` of the ``nearest`` pivots in common.
    """

    min_cosine: float = 0.98
    least_pivots: int = 128
    most_pivots: int = 8192
    sample: int = 16_384
    spacing: tuple[float, ...] = (0.9, 0.95, 0.97)
    nearest: int = 8
    shared: int = 2
    block_rows: int = 1024


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    largest = np.abs(rows).max(axis=1, keepdims=True)
    rows = rows / largest  # keeps the squares in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _spaced(sample: np.ndarray, wanted: int, spacing: tuple[float, ...]) -> np.ndarray:
    """Up to ``wanted`` vectors of the sample, in its order, without those close to one taken before."""
    taken: list[int] = []
    for closest in spacing:
        taken, free = [], np.ones(len(sample), bool)
        while free.any() and len(taken) < wanted:
            taken.append(int(free.argmax()))
            free &= sample @ sample[taken[-1]] < closest
            free[taken[-1]] = False
        if len(taken) >= min(wanted, len(sample) // 4):
            break
    return sample[taken]


def _nearest_pivots(pivots: np.ndarray, nearest: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = np.argsort(-(_unit(batch["vector"]) @ pivots.T), axis=1, kind="stable")[:, :nearest].astype(np.int16)
                near = pa.FixedSizeListArray.from_arrays(pa.array(order.ravel()), order.shape[1]).cast(pa.list_(pa.int16()))
                yield pa.RecordBatch.from_arrays([*batch.columns, near], [*batch.schema.names, "near"])

    return describe


def _compare(settings: PivotSettings):
    """Links between two blocks of one list; equal block numbers mean a block with itself."""

    def links(key: tuple, group: pa.Table) -> pa.Table:
        pivot, left, right = (value.as_py() for value in key[-3:])
        group = group.combine_chunks()
        block = group["block"].to_numpy()
        rep, copies, vectors = group["rep"].to_numpy(), group["copies"].to_numpy(), _unit(group["vector"].combine_chunks())
        listed = group["near"].combine_chunks()
        pivots, column = np.unique(listed.flatten().to_numpy(), return_inverse=True)  # few of all: the rows lie close together
        near = np.zeros((len(rep), len(pivots)), np.float32)
        near[np.repeat(np.arange(len(rep)), listed.value_lengths().to_numpy()), column] = 1
        lower = int(np.searchsorted(pivots, pivot))
        a, b = np.flatnonzero(block == left), np.flatnonzero(block == right)
        met = (near[a] @ near[b].T >= min(settings.shared, near.sum(axis=1).min(initial=settings.shared))) & (near[a, :lower] @ near[b, :lower].T == 0)
        for start in range(0, len(a), _ROWS_AT_ONCE):
            row, other = np.nonzero(met[start : start + _ROWS_AT_ONCE])
            met[start + row, other] = np.einsum("ij,ij->i", vectors[a[start + row]], vectors[b[other]]) >= settings.min_cosine
        if left == right:
            np.fill_diagonal(met, False)
        counts = [(rep[a], met @ copies[b])] + ([] if left == right else [(rep[b], met.T @ copies[a])])
        row, column = np.nonzero(met)
        chained = np.concatenate(([False], row[1:] == row[:-1])) if len(row) else np.zeros(0, bool)
        edges = np.unique(np.stack([np.where(chained, rep[b][np.roll(column, 1)], rep[a][row]), rep[b][column]], axis=1), axis=0) if len(row) else np.zeros((0, 2), np.int64)
        who, number = (np.concatenate([x[k] for x in counts]) for k in range(2))
        who, number = who[number > 0], number[number > 0]
        return pa.table({
            "a": pa.array(np.concatenate([who, edges[:, 0]]), pa.int64()),
            "b": pa.array(np.concatenate([who, edges[:, 1]]), pa.int64()),
            "n": pa.array(np.concatenate([number, np.zeros(len(edges), np.int64)]), pa.int64()),
        })

    return links


def link_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", settings: PivotSettings = PivotSettings()) -> DataFrame:
    """One row per vector: key, n_links, component_id and whether it is its component's smallest key."""
    size = vectors.select(F.max(F.size(vector))).first()[0]
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.when(finite, F.col(vector)).alias("vector"))
    linkable = rows.filter(F.col("label").isNotNull() & F.col("vector").isNotNull()).withColumn("size", F.size("vector"))
    distinct = linkable.groupBy("label", "size", "vector").agg(F.min("key").alias("low"), F.count("*").alias("copies"))
    reps = stored(distinct.withColumn("rep", F.monotonically_increasing_id()), "vectors")
    if not size or reps.isEmpty():
        return vectors.select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"), F.lit(True).alias("kept"))

    found = None
    for width in [row[0] for row in reps.select("size").distinct().collect()]:
        some = _links_of_width(reps.filter(F.col("size") == width), settings)
        found = some if found is None else found.unionByName(some)
    found = stored(found, "vector-links")
    counts = found.groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("others"))
    roots = connected_components(found.filter("a <> b").select("a", "b")).withColumnRenamed("node", "rep")
    rooted = reps.join(roots, "rep", "left").join(counts, "rep", "left").withColumn("root", F.coalesce("root", "rep"))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    answers = rooted.join(lowest, "root").select("label", "vector", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    component = F.coalesce("component_id", "key")
    return rows.join(answers, ["label", "vector"], "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("key") == component, F.lit(True)).alias("kept")
    )


def _described(reps: DataFrame, settings: PivotSettings) -> DataFrame:
    """``reps`` with their nearest pivots, ``near``."""
    wanted = min(settings.most_pivots, max(settings.least_pivots, int(2 * reps.count() ** 0.5)))
    drawn = reps.select("vector", F.xxhash64("rep").alias("draw"), "rep").orderBy("draw", "rep").limit(min(settings.sample, 8 * wanted))
    pivots = _spaced(_unit(drawn.select("vector").toArrow()["vector"].combine_chunks()), wanted, settings.spacing)
    kind = reps.schema["vector"].dataType.simpleString()
    return reps.select("label", "rep", "copies", "vector").mapInArrow(
        _nearest_pivots(pivots, settings.nearest), f"label {reps.schema['label'].dataType.simpleString()}, rep long, copies long, vector {kind}, near array<short>"
    )


def _links_of_width(reps: DataFrame, settings: PivotSettings) -> DataFrame:
    """``(a, b, n)``: rows with a = b count the vectors that a links to; the others are links."""
    listed = stored(_described(reps, settings), "pivots").withColumn("pivot", F.explode("near"))
    blocks = listed.groupBy("label", "pivot").agg(F.ceil(F.count("*") / settings.block_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    pairs = (
        listed.join(blocks, ["label", "pivot"])
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
    )
    # Dealt by block pair as well: grouping alone would keep all blocks of a list in the task that joined their number.
    dealt = pairs.select("label", "pivot", "left", "right", "block", "rep", "copies", "vector", "near").repartition("label", "pivot", "left", "right")
    return dealt.groupBy("label", "pivot", "left", "right").applyInArrow(_compare(settings), "a long, b long, n long")
