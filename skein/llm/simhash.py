"""Near-duplicate texts by SimHash and the generalised pigeonhole principle.

A text's fingerprint has 64 bits, each the majority vote of that bit over the
hashes of its word shingles.  Two texts are linked if their fingerprints differ
in at most ``max_distance`` bits.

Finding the links without comparing everything: the 64 bits are grouped into
partitions that hold correlated bits.  If the partitions get thresholds whose
sum is ``max_distance - partitions + 1`` (-1 switches a partition off), any two
linked fingerprints differ by no more than the threshold in at least one
partition.  Every fingerprint chooses its own thresholds by dynamic programming
on how many candidates each would bring, estimated from value histograms over
all fingerprints.  It is listed under its own value of each partition and looks
up all values within its thresholds; whatever it meets is verified bit by bit.

Equal fingerprints are collapsed first, and a listed value shared by very many
fingerprints is split into blocks, so no task holds a whole group and links
inside a group are reduced to the few that keep it connected.

Null and empty texts have fingerprint zero and link like any other.  A row
without a key takes part, but can't name a component: a component without any
key has a null id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.components import connected_components
from skein.llm.storage import stored
from skein.llm.text import as_bytes

BITS = 64
_SHINGLES_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class SimHashSettings:
    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    partitions: int = 3
    block_rows: int = 1024


def fingerprint_of(text: bytes, shingle_words: int = 4, seed: int = 42) -> bytes:
    """The fingerprint of one text as 8 bytes, highest bit first."""
    words = text.lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    first, last = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    votes = np.zeros(BITS, dtype=np.int64)
    for k in range(0, len(first), _SHINGLES_AT_ONCE):
        digests = b"".join([xxhash.xxh64_digest(joined[a:b], seed) for a, b in zip(first[k : k + _SHINGLES_AT_ONCE], last[k : k + _SHINGLES_AT_ONCE], strict=True)])
        votes += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * votes > len(first)).tobytes()


def fingerprint(text: Column, settings: SimHashSettings = SimHashSettings()) -> Column:
    """Fingerprint of each whole text as a signed 64-bit number."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        prints = b"".join(fingerprint_of(data, settings.shingle_words, settings.seed) for data in as_bytes(texts))
        return pa.array(np.frombuffer(prints, ">i8").astype(np.int64))

    return of.asNondeterministic()(text)


def _bits(prints: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per fingerprint; column k is the bit of weight 2**k."""
    return np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64)


def _totals(prints: DataFrame, size: int, count) -> np.ndarray:
    """Sum of the arrays ``count(fingerprints)`` over all batches; ``size`` numbers reach the driver."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                total += count(_unsigned(batch.column(0)))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "n"])

    out = np.zeros(size, dtype=np.int64)
    for row in prints.select("print").mapInArrow(partial, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        out[row.place] = row.n
    return out


def correlated_groups(together: np.ndarray, total: int, groups: int) -> list[list[int]]:
    """Deal the bits into ``groups`` of near equal size, each grown around a bit by correlation.

    ``together[i, j]`` counts the fingerprints that have bits i and j set.
    """
    rate = np.diag(together) / max(total, 1)
    spread = np.sqrt(np.maximum(rate * (1 - rate), 1e-12))
    correlation = np.abs(together / max(total, 1) - np.outer(rate, rate)) / np.outer(spread, spread)
    np.fill_diagonal(correlation, 0)
    free, out = set(range(len(together))), []
    for left in range(groups, 0, -1):
        group = [max(free, key=lambda bit: (correlation[bit, sorted(free)].sum(), -bit))]
        free.discard(group[0])
        while len(group) < round((len(free) + len(group)) / left):
            nearest = max(free, key=lambda bit: (correlation[bit, group].sum(), -bit))
            group.append(nearest)
            free.discard(nearest)
        out.append(group)
    return out


@dataclass(frozen=True)
class Lookup:
    """How fingerprints are listed and looked up: partitions of bits, and value histograms of their parts."""

    settings: SimHashSettings
    partitions: list[list[int]]
    parts: list[tuple[int, list[int]]]
    distances: list[np.ndarray]
    total: int

    def thresholds(self, bits: np.ndarray) -> np.ndarray:
        """For each fingerprint, the threshold of every partition (-1: not looked up) that costs least."""
        levels = self.settings.max_distance + 2
        best, choice = None, []
        for p, members in enumerate(self.partitions):
            near = np.zeros((len(bits), levels - 1))
            near[:, 0] = 1
            for (owner, columns), table in zip(self.parts, self.distances, strict=True):
                if owner == p:
                    row = table[bits[:, columns] @ (1 << np.arange(len(columns)))]
                    near = np.stack([sum(near[:, k] * row[:, d - k] for k in range(d + 1) if d - k < row.shape[1]) for d in range(levels - 1)], axis=1)
            lookups = np.cumsum([float(len(_masks(len(members), d, exact=True))) if d < 3 else np.inf for d in range(levels - 1)])
            cost = np.concatenate([np.zeros((len(bits), 1)), np.cumsum(near, axis=1) * self.total + lookups], axis=1)
            if best is None:
                best = cost
                continue
            sums = np.stack([np.stack([best[:, s - k] + cost[:, k] for k in range(s + 1)] + [np.full(len(bits), np.inf)] * (levels - 1 - s), axis=1) for s in range(levels)], axis=1)
            choice.append(sums.argmin(axis=2))
            best = sums.min(axis=2)
        out = np.zeros((len(bits), len(self.partitions)), dtype=np.int64)
        left = np.full(len(bits), levels - 1)
        for p in range(len(self.partitions) - 1, 0, -1):
            out[:, p] = choice[p - 1][np.arange(len(bits)), left]
            left = left - out[:, p]
        out[:, 0] = left
        return out - 1


def _masks(width: int, distance: int, exact: bool = False) -> list[tuple[int, ...]]:
    """Positions to flip for every value at up to (or exactly) ``distance``."""
    return [c for d in range(distance if exact else 0, distance + 1) for c in combinations(range(width), d)]


def _part_distances(histogram: np.ndarray) -> np.ndarray:
    """Row v, column d: share of all fingerprints whose value of this part differs from v in d bits."""
    values = np.arange(len(histogram))
    apart = np.bitwise_count(values[:, None] ^ values[None, :])
    share = histogram / max(histogram.sum(), 1)
    return np.stack([np.where(apart == d, share, 0).sum(axis=1) for d in range(len(histogram).bit_length())], axis=1)


def plan_lookup(prints: DataFrame, settings: SimHashSettings = SimHashSettings()) -> Lookup:
    """Choose partitions and count their values over all distinct fingerprints ``(print)``."""
    total = prints.count()

    def pairs(batch: np.ndarray) -> np.ndarray:
        bits = _bits(batch).astype(np.float64)
        return (bits.T @ bits).astype(np.int64).ravel()

    partitions = correlated_groups(_totals(prints, BITS * BITS, pairs).reshape(BITS, BITS), total, settings.partitions)
    parts = [(p, list(map(int, columns))) for p, members in enumerate(partitions) for columns in np.array_split(members, -(-len(members) // 8))]

    def values(batch: np.ndarray) -> np.ndarray:
        bits = _bits(batch).astype(np.int64)
        return np.concatenate([np.bincount(bits[:, columns] @ (1 << np.arange(len(columns))), minlength=256) for _, columns in parts])

    histograms = _totals(prints, 256 * len(parts), values).reshape(len(parts), 256)
    return Lookup(settings, partitions, parts, [_part_distances(h[: 1 << len(columns)]) for h, (_, columns) in zip(histograms, parts, strict=True)], total)


def _entries(lookup: Lookup):
    """Each fingerprint's list entries (probe false) and look-ups (probe true)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = _unsigned(batch.column(0))
            for start in range(0, len(prints), 4096):
                some = prints[start : start + 4096]
                thresholds = lookup.thresholds(_bits(some).astype(np.int64))
                for p, members in enumerate(lookup.partitions):
                    held = np.uint64(sum(1 << bit for bit in members))
                    out = [(some & held, some, False)]
                    for distance in range(int(thresholds[:, p].max()) + 1):
                        asking = some[thresholds[:, p] >= distance]
                        flips = np.array([sum(1 << members[i] for i in mask) for mask in _masks(len(members), distance, exact=True)], dtype=np.uint64)
                        out.append((((asking & held)[:, None] ^ flips[None, :]).ravel(), np.repeat(asking, len(flips)), True))
                    value, print_, probe = (np.concatenate([np.broadcast_to(x[k], len(x[0])) for x in out]) for k in range(3))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(value), p, np.int8)), pa.array(value.view(np.int64)), pa.array(print_.view(np.int64)), pa.array(probe)],
                        ["partition", "value", "print", "probe"],
                    )

    return rows


def _meet(max_distance: int):
    """Compare look-ups with list entries of the same place; rows come sorted by place, entries first."""

    def compare(entries: np.ndarray, probes: np.ndarray, first: np.ndarray, count: np.ndarray) -> Iterator[np.ndarray]:
        """Probe i meets entries first[i] .. first[i] + count[i] - 1; yields links (a, b)."""
        start = 0
        ends = np.cumsum(count)
        while start < len(probes):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + _PAIRS_AT_ONCE, "right")))
            n = count[start:stop]
            probe = np.repeat(np.arange(start, stop), n)
            entry = np.arange(len(probe)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[start:stop], n)
            linked = (np.bitwise_count(probes[probe] ^ entries[entry]) <= max_distance) & (probes[probe] > entries[entry])
            probe, entry = probe[linked], entry[linked]
            # One link from the look-up, and a chain through whatever else it is linked to, keep all of them connected.
            chained = np.concatenate(([False], probe[1:] == probe[:-1])) if len(probe) else np.zeros(0, bool)
            links = np.stack([np.where(chained, entries[np.roll(entry, 1)], probes[probe]), entries[entry]], axis=1)
            yield np.unique(links, axis=0)
            start = stop

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_place, kept_prints = None, np.zeros(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            place = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3)], axis=1)
            prints, probe = _unsigned(batch.column(3)), batch.column(4).to_numpy(zero_copy_only=False).astype(bool)
            if kept_place is not None and len(kept_prints):
                place = np.concatenate([np.repeat(kept_place[None, :], len(kept_prints), axis=0), place])
                prints = np.concatenate([kept_prints, prints])
                probe = np.concatenate([np.zeros(len(kept_prints), bool), probe])
            new = np.concatenate(([True], (place[1:] != place[:-1]).any(axis=1)))
            run = np.cumsum(new) - 1
            entries = np.bincount(run[~probe], minlength=run[-1] + 1)
            before = np.cumsum(entries) - entries
            last = run == run[-1]
            kept_place, kept_prints = place[-1], prints[last & ~probe]
            asking = probe & (entries[run] > 0)
            for links in compare(prints[~probe], prints[asking], before[run[asking]], entries[run[asking]]):
                if len(links):
                    yield pa.RecordBatch.from_arrays([pa.array(links[:, 0].view(np.int64)), pa.array(links[:, 1].view(np.int64))], ["a", "b"])

    return meet


def near_links(prints: DataFrame, settings: SimHashSettings = SimHashSettings()) -> DataFrame:
    """Links ``(a, b)`` that connect whatever distinct fingerprints ``(print)`` lie within the distance."""
    lookup = plan_lookup(prints, settings)
    rows = prints.select("print").mapInArrow(_entries(lookup), "partition byte, value long, print long, probe boolean")
    listed = prints.select("print").withColumn("partition", F.explode(F.array(*[F.lit(p).cast("byte") for p in range(settings.partitions)])))
    held = F.element_at(F.array(*[F.lit(sum(1 << b for b in m) - ((1 << 64) if 63 in m else 0)).cast("long") for m in lookup.partitions]), F.col("partition") + 1)
    crowded = (
        listed.groupBy("partition", F.col("print").bitwiseAND(held).alias("value"))
        .agg(F.ceil(F.count("*") / settings.block_rows).cast("int").alias("blocks"))
        .filter("blocks > 1")
    )
    blocks = F.coalesce("blocks", F.lit(1))
    placed = rows.join(crowded, ["partition", "value"], "left").select(
        "partition", "value", "print", "probe",
        F.explode(F.when(F.col("probe"), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64("print"), blocks).cast("int")))).alias("block"),
    )
    return (
        placed.select("partition", "value", "block", "print", "probe")
        .repartition("partition", "value", "block")
        .sortWithinPartitions("partition", "value", "block", "probe")
        .mapInArrow(_meet(settings.max_distance), "a long, b long")
    )


def group_fingerprints(rows: DataFrame, key: str = "doc_id", settings: SimHashSettings = SimHashSettings()) -> DataFrame:
    """For each distinct fingerprint of ``rows (key, print)``: its component's smallest key and that key's fingerprint."""
    prints = stored(rows.groupBy("print").agg(F.min(key).alias("low")), "fingerprints")
    roots = connected_components(near_links(prints, settings)).withColumnRenamed("node", "print")
    rooted = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"), F.coalesce(F.min_by("print", "low"), F.min("print")).alias("keeper"))
    return rooted.join(lowest, "root").select("print", "component_id", "keeper")


def link_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", settings: SimHashSettings = SimHashSettings()) -> DataFrame:
    """One row per document: key, fingerprint (16 hex digits) and the smallest key of its component."""
    rows = stored(docs.select(F.col(key), fingerprint(F.col(text), settings).alias("print")), "fingerprints")
    groups = group_fingerprints(rows, key, settings).select("print", "component_id")
    return rows.join(groups, "print").select(key, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", settings: SimHashSettings = SimHashSettings()) -> DataFrame:
    """The documents that are the first of their component, one row each, with all their columns."""
    rows = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(key).alias("key"), fingerprint(F.col(text), settings).alias("print")), "documents")
    first = group_fingerprints(rows.select("key", "print"), "key", settings).filter(F.col("print") == F.col("keeper")).select("print", F.col("component_id").alias("first"))
    same = (rows["print"] == first["print"]) & rows["key"].eqNullSafe(first["first"])
    return rows.join(first, same, "left_semi").dropDuplicates(["print", "key"]).select("doc.*")
