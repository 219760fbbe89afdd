"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a random but repeatable order,
passed ``max_repeats`` times.  A document's virtual finish time is the number of
words its source has served once the document is through, divided by the
source's weight.  Serving all queues in the order of finish times gives each
source its weight's share for as long as it lasts; a source that runs dry leaves
its share to the others.  The order is cut where the total budget is reached.

Prefix sums run in two levels (within slices, then over slices), so neither a
dominant source nor the global order passes through one task.

A null text has size 0.  A null source is a source of its own.  Rows that agree
in key, source and text share one place in the queue and are taken alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.storage import stored

#: Slices of a source's random order, by the highest bits of the order number.
_SLICE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], budget: float, max_repeats: int) -> DataFrame:
    """Words each source should give: ``(source, source_size, weight, target)`` from ``(source, source_size)``.

    The weights repeat over the sources in code-point order, null last.
    ``budget`` times all words is shared by weight; a source gives no more than
    ``max_repeats`` times its size, and the others share what it can't give.
    """
    everything = Window.partitionBy()  # one row per source
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last()))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(place - 1, F.lit(len(weights))).cast("int") + 1).cast("double"))
    limit = F.col("source_size") * max_repeats
    level = weighted.withColumn("full_at", limit / F.col("weight"))
    before = everything.orderBy("full_at").rowsBetween(Window.unboundedPreceding, -1)
    rest = everything.orderBy("full_at").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * budget
    shared = level.withColumn("level", (total - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(rest))
    # The common level is that of the first source that doesn't fill up, which is the highest; if all do, every source gives its limit.
    common = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    target = F.least(limit.cast("double"), F.coalesce(common * F.col("weight"), limit.cast("double")))
    return shared.select("source", "source_size", "weight", target.alias("target"))


def mix_sources(docs: DataFrame, weights: list[float], budget: float = 1.5, max_repeats: int = 2, text: str = "text", source: str = "source", key: str = "doc_id", seed: int = 42) -> DataFrame:
    """One row per document: key, place, size, source_size, target and the number of ``copies`` the mix takes."""
    shuffled = F.xxhash64(F.lit(seed), F.col(key), F.col(source), F.col(text))
    sized = stored(docs.select(F.col(key), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), shuffled.alias("place")), "sizes")
    sized = sized.withColumn("slice", F.shiftrightunsigned("place", 64 - _SLICE_BITS))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, budget, max_repeats)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(F.col("source").alias("of"), F.col("slice").alias("part"), F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("before"))
    offsets = offsets.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")
    joined = sized.join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part"))).drop("of", "part")
    served = F.col("before") + F.sum("size").over(Window.partitionBy("source", "slice").orderBy("place"))
    queued = stored(joined.withColumn("served", served).drop("slice", "before"), "queues")

    def finish(turn: int) -> Column:
        return (F.col("served") + turn * F.col("source_size")) / F.col("weight")

    turns = queued.select("size", F.explode(F.array(*[finish(turn) for turn in range(max_repeats)])).alias("finish"))
    last = _last_finish(turns, queued.agg(F.sum("size") * budget).first()[0] or 0.0)
    copies = sum((F.when(finish(turn) <= last, 1).otherwise(0) for turn in range(max_repeats)), F.lit(0))
    return queued.select(key, "place", "size", "source_size", "target", copies.alias("copies"))


def _last_finish(turns: DataFrame, budget: float) -> float:
    """The finish time at which the global order reaches the budget."""
    ordered = stored(
        turns.groupBy("finish").agg(F.sum("size").alias("size")).repartitionByRange("finish").sortWithinPartitions("finish").withColumn("range", F.spark_partition_id()),
        "order",
    )
    ranges = ordered.groupBy("range").agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy().orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("start", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
    cut = starts.filter(F.col("start") <= budget).orderBy(F.desc("start"), F.desc("range")).first()
    if cut is None:
        return 0.0
    running = F.sum("size").over(Window.partitionBy("range").orderBy("finish"))
    within = ordered.filter(F.col("range") == cut["range"]).withColumn("served", running + cut["start"])
    found = within.filter(F.col("served") <= budget).agg(F.max("finish")).first()[0]
    if found is None:
        found = ordered.filter(F.col("range") < cut["range"]).agg(F.max("finish")).first()[0]
    return -1.0 if found is None else found


def take_mix(docs: DataFrame, weights: list[float], budget: float = 1.5, max_repeats: int = 2, text: str = "text", source: str = "source", key: str = "doc_id", seed: int = 42) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, with all their columns."""
    taken = mix_sources(docs, weights, budget, max_repeats, text, source, key, seed).filter("copies > 0").groupBy("place").agg(F.max("copies").alias("copies"))
    shuffled = F.xxhash64(F.lit(seed), F.col(key), F.col(source), F.col(text))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), shuffled.alias("place"))
    return rows.join(taken, "place").select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")
