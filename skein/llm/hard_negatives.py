"""Hard negatives: rows of other labels that score nearly as high for an anchor as its positives do.

Vector components become integers, and a row's score is its inner product with
the anchor.  An anchor's positives are the best other rows of its label.  Each
positive opens a window of scores in proportion to its own, and the best rows
of other labels inside that window are the anchor's negatives for it.

The best rows are found with Fagin's threshold algorithm.  The rows are dealt
into blocks of bounded size.  In a block, one list per dimension holds the rows
in the order of that component; an anchor walks the lists from the end that the
sign of its own component favours, and scores every row it meets.  The last
components met bound the score of all rows not met yet: once that bound lies
strictly below the last place of each of its windows, the block is done.  Equal
scores go to the smaller key, which is why a bound that ties must go on.

Anchors are dealt into blocks as well, so a task holds one block of each.  The
best rows of all blocks are then ranked together, which gives the same result
as one search over everything.

Rows with a null label, key or vector, an empty vector, or a component that is
null or not finite take no part.  Only vectors of equal length meet.  A
component is held to 25 bits as a whole number, which keeps scores exact in 64
bits.  Of anchors that repeat a key, one counts; other repeated rows are ranked
each.  Without anchors, or without a row in any window, there is no result.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.storage import stored

_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_MOST = 1 << 25
_EXACT_IN_DOUBLE = 1 << 53


@dataclass(frozen=True)
class NegativeSettings:
    """``positives`` per anchor, ``negatives`` per positive, scoring ``low`` to ``high`` percent of it; ``block_cells`` components make a block."""

    scale: int = 256
    positives: int = 5
    negatives: int = 3
    low: int = 50
    high: int = 95
    block_cells: int = 1 << 18


def _whole_numbers(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    rows = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return np.clip(np.floor(rows * scale), -_MOST, _MOST)


class _Lists:
    """The rows of a block in the order of each component."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.order = np.argsort(rows, axis=0, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(rows, self.order, axis=0)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], places: int) -> tuple[np.ndarray, np.ndarray]:
        """``allowed`` rows met until the best ``places`` in each closed window of scores are among them, with their scores."""
        count = len(self.rows)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        met = np.zeros(count, bool)
        known, scores = np.zeros(0, np.int64), np.zeros(0, anchor.dtype)
        at, to = 0, max(16, count // 32)
        while at < count:
            to = min(to, count)
            now = np.zeros(count, bool)
            now[self.order[count - to : count - at, up]] = True
            now[self.order[at:to, down]] = True
            if to == count:
                now[:] = True  # also rows in no list, as an anchor of zeros has none
            fresh = np.flatnonzero(now & ~met & allowed)
            met |= now
            known, scores = np.concatenate([known, fresh]), np.concatenate([scores, self.rows[fresh] @ anchor])
            bound = self.sorted[count - to, up] @ anchor[up] + self.sorted[to - 1, down] @ anchor[down]
            if self._settled(np.sort(scores), bound, windows, places):
                break
            at, to = to, 2 * to
        return known, scores

    @staticmethod
    def _settled(scores: np.ndarray, bound: float, windows: list[tuple[int, int]], places: int) -> bool:
        for low, high in windows:
            last = int(np.searchsorted(scores, high, "right")) - places
            if bound >= (max(low, scores[last]) if last >= 0 else low):
                return False
        return True


def _search(places: int, same_label: bool, settings: NegativeSettings):
    """The best rows of one block in the windows of each anchor of one block."""

    def search(anchors: pa.Table, block: pa.Table) -> pa.Table:
        found = {name: [] for name in ("anchor", "slot", "row", "score")}
        if anchors.num_rows and block.num_rows:
            rows, wanted = (_whole_numbers(table["vector"], settings.scale) for table in (block, anchors))
            if np.abs(rows).max() * np.abs(wanted).max() * rows.shape[1] >= _EXACT_IN_DOUBLE:
                rows, wanted = rows.astype(np.int64), wanted.astype(np.int64)
            lists = _Lists(rows)
            keys, names = block["key"].to_numpy(), block["label"].combine_chunks().dictionary_encode()
            labels, numbers = names.indices.to_numpy(), {name: i for i, name in enumerate(names.dictionary.to_pylist())}
            for anchor, key, label, windows in zip(wanted, anchors["key"].to_pylist(), anchors["label"].to_pylist(), anchors["windows"].to_pylist(), strict=True):
                alike = labels == numbers.get(label, -1)
                limits = [(window["low"], window["high"]) for window in windows]
                known, scores = lists.best(anchor, alike & (keys != key) if same_label else ~alike, limits, places)
                for window in windows:
                    inside = np.flatnonzero((scores >= window["low"]) & (scores <= window["high"]))
                    if len(inside) > places:
                        last = np.partition(scores[inside], -places)[-places]
                        inside = inside[scores[inside] >= last]
                    for i in inside[np.lexsort((keys[known[inside]], -scores[inside]))][:places]:
                        for name, value in zip(found, (key, window["slot"], int(keys[known[i]]), int(scores[i])), strict=True):
                            found[name].append(value)
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    return search


def _best_rows(anchors: DataFrame, rows: DataFrame, places: int, same_label: bool, settings: NegativeSettings) -> DataFrame:
    """``(anchor, slot, row, score, rank)``: the best ``places`` rows in each window of ``anchors (key, label, size, vector, windows)``.

    Rows of one label only meet rows of that label, in blocks of their own, if that is all that is asked for.
    """
    within = ["size", "label"] if same_label else ["size"]

    def dealt(table: DataFrame, name: str) -> DataFrame:
        needed = F.ceil(F.count("*") * F.col("size") / settings.block_cells)
        blocks = table.groupBy(*within).agg(needed.cast("int").alias(f"{name}_blocks"))
        own = F.pmod(F.xxhash64("draw"), F.col(f"{name}_blocks")).cast("int")
        return table.join(blocks, within).withColumn(f"{name}_block", own)

    def counts(table: DataFrame, name: str) -> DataFrame:
        return table.select(*within, f"{name}_blocks").distinct()

    def against(table: DataFrame, other: DataFrame, name: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.col(f"{name}_blocks") - 1)).alias(f"{name}_block")
        return table.join(counts(other, name), within).select("*", every)

    wanted, given = dealt(anchors, "anchor"), dealt(rows, "row")
    group = [*within, "anchor_block", "row_block"]
    left = against(wanted, given, "row").select(*group, *(["label"] if not same_label else []), "key", "vector", "windows")
    right = against(given, wanted, "anchor").select(*group, *(["label"] if not same_label else []), "key", "vector")
    found = left.groupBy(*group).cogroup(right.groupBy(*group)).applyInArrow(_search(places, same_label, settings), "anchor long, slot long, row long, score long")
    best = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "row")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= places)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label", settings: NegativeSettings = NegativeSettings()) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows where ``is_anchor`` holds.

    Keys are whole numbers.  A negative's score lies within ``low`` and ``high`` percent of the positive's, both included.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    columns = [F.col(key).cast("long").alias("key"), F.col(label).alias("label"), F.size(vector).alias("size"), F.col(vector).alias("vector")]
    rows = stored(vectors.filter(usable & F.col(key).isNotNull() & F.col(label).isNotNull()).select(*columns, F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.monotonically_increasing_id().alias("draw")), "rows")
    one = F.min(F.struct("label", "size", "vector", "draw")).alias("one")
    anchors = stored(rows.filter("is_anchor").groupBy("key").agg(one).select("key", "one.*"), "anchors")
    rows = rows.drop("is_anchor")

    everything = F.array(F.struct(F.lit(0).cast("long").alias("slot"), F.lit(_LOWEST).alias("low"), F.lit(_HIGHEST).alias("high")))
    positives = stored(_best_rows(anchors.withColumn("windows", everything), rows, settings.positives, True, settings), "positives")
    low, high = (F.col("score").cast("decimal(20,0)") * F.lit(Decimal(percent) / 100) for percent in (settings.low, settings.high))
    window = F.struct(F.col("rank").cast("long").alias("slot"), F.ceil(low).cast("long").alias("low"), F.floor(high).cast("long").alias("high"))
    windows = positives.withColumn("window", window).filter("window.low <= window.high").groupBy(F.col("anchor").alias("key")).agg(F.collect_list("window").alias("windows"))
    negatives = _best_rows(anchors.join(windows, "key"), rows, settings.negatives, False, settings)
    chosen = positives.select("anchor", F.col("rank").cast("long").alias("slot"), F.col("row").alias("positive_id"), F.col("score").alias("positive_score"))
    return chosen.join(negatives, ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("row").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
