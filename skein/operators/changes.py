"""Keyed-table changes as bulk jobs: snapshot + ordered change log -> new snapshot.

Each change is one of ``index`` (put a whole record), ``update`` (patch the
given fields of an existing record), ``upsert`` (patch, or create from the
given fields) and ``delete``.  Changes apply per key in sequence order; all
quantities are window functions over (key, sequence), so a key with many
changes is sorted (and spilled if need be) in its task, never collected, and
every key is independent of the others.

Per change the job derives whether the key existed before it, the effect it
had (create, replace, patch, delete or nothing), the status reported for it
and the record's fields and version after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

CREATE, REPLACE, PATCH, DELETE, NOOP = "create", "replace", "patch", "delete", "noop"


def _effect(op, present_before):
    return (
        F.when(op == "base", F.lit(CREATE))
        .when(op == "index", F.when(present_before, F.lit(REPLACE)).otherwise(F.lit(CREATE)))
        .when(op == "update", F.when(present_before, F.lit(PATCH)).otherwise(F.lit(NOOP)))
        .when(op == "upsert", F.when(present_before, F.lit(PATCH)).otherwise(F.lit(CREATE)))
        .when(op == "delete", F.when(present_before, F.lit(DELETE)).otherwise(F.lit(NOOP)))
        .otherwise(F.lit(NOOP))
    )


EXISTENCE_OPS = ("base", "index", "upsert", "delete", "gone")


def _levels(table: DataFrame, changes: DataFrame, key: str, seq: str, fields: Sequence[str],
            snapshot_only: Sequence[str], bucket_width: int):
    """Rows with their presence before each change, and the state at the end of every bucket."""
    cols = list(fields) + list(snapshot_only)
    base = table.select(
        F.col(key), F.lit(0).alias("_phase"), F.lit(None).cast("long").alias(seq), F.lit("base").alias("op"),
        *[F.col(c) for c in cols], F.lit(-1).cast("long").alias("_bucket"),
    )
    ch = changes.select(
        F.col(key), F.lit(1).alias("_phase"), F.col(seq).cast("long"), F.col("op"),
        *[F.col(c) for c in fields], *[F.lit(None).cast(table.schema[c].dataType).alias(c) for c in snapshot_only],
        F.floor(F.col(seq) / F.lit(bucket_width)).cast("long").alias("_bucket"),
    )
    rows = base.unionByName(ch)
    order = [F.col("_phase"), F.col(seq)]
    ordkey = F.struct(F.col("_phase"), F.col(seq))
    exist_op = F.when(F.col("op").isin(*EXISTENCE_OPS), F.col("op"))

    # level 1: presence from the last existence-setting change, first inside the bucket ...
    wb = Window.partitionBy(key, "_bucket").orderBy(*order)
    rows = rows.withColumn("_local_exist", F.last(exist_op, ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1)))
    last_exist = rows.groupBy(key, "_bucket").agg(F.max_by(exist_op, F.when(exist_op.isNotNull(), ordkey)).alias("_last_exist"))
    # ... then carried from earlier buckets (one summary row per bucket)
    wk = Window.partitionBy(key).orderBy("_bucket")
    last_exist = last_exist.withColumn(
        "_carried_exist", F.last("_last_exist", ignorenulls=True).over(wk.rowsBetween(Window.unboundedPreceding, -1))
    )
    rows = rows.join(last_exist, [key, "_bucket"])
    before = F.coalesce(F.col("_local_exist"), F.col("_carried_exist"))
    rows = rows.withColumn("present_before", F.coalesce(~before.isin("delete", "gone"), F.lit(False)))
    rows = rows.withColumn("effect", _effect(F.col("op"), F.col("present_before")))
    e = F.col("effect")
    applied = e.isin(CREATE, REPLACE, PATCH)
    is_reset = e.isin(CREATE, REPLACE, DELETE)

    # level 1, continued: what each bucket does to the version and the fields
    upto = wb.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(key, "_bucket")
    rows = rows.withColumn("_lc", F.sum((e == CREATE).cast("int")).over(upto)).withColumn(
        "_lr", F.sum(is_reset.cast("int")).over(upto))
    rows = rows.withColumn("_lc_max", F.max("_lc").over(whole)).withColumn("_lr_max", F.max("_lr").over(whole))
    last_reset_row = is_reset & (F.col("_lr") == F.col("_lr_max"))
    after_reset_patch = (e == PATCH) & (F.col("_lr") == F.col("_lr_max"))
    aggs = [
        F.max("_lc_max").alias("_creations"),
        F.count_if(applied & (F.col("_lc") == F.col("_lc_max"))).alias("_applied_since_creation"),
        F.count_if(applied).alias("_applied"),
        F.max("_lr_max").alias("_resets"),
        F.first("_last_exist").alias("_last_exist"),
        F.first("_carried_exist").alias("_carried_exist"),
    ]
    for c in cols:
        aggs.append(F.max_by(F.col(c), F.when(last_reset_row, ordkey)).alias(f"_reset_{c}"))
        aggs.append(F.max_by(F.col(c), F.when(after_reset_patch & F.col(c).isNotNull(), ordkey)).alias(f"_patch_{c}"))
    buckets = rows.groupBy(key, "_bucket").agg(*aggs)

    # level 2: carry the state across buckets (few rows per key)
    upto_k = wk.rowsBetween(Window.unboundedPreceding, 0)
    end_exist = F.coalesce(F.col("_last_exist"), F.col("_carried_exist"))
    buckets = buckets.withColumn("present_end", F.coalesce(~end_exist.isin("delete", "gone"), F.lit(False)))
    buckets = buckets.withColumn("_cum", F.sum("_applied").over(upto_k))
    created = F.col("_creations") > 0
    buckets = buckets.withColumn("_c_since", F.last(F.when(created, F.col("_applied_since_creation")), ignorenulls=True).over(upto_k))
    buckets = buckets.withColumn("_c_cum", F.last(F.when(created, F.col("_cum")), ignorenulls=True).over(upto_k))
    buckets = buckets.withColumn(
        "version_end", F.when(F.col("present_end"), F.col("_c_since") + F.col("_cum") - F.col("_c_cum"))
    )
    buckets = buckets.withColumn("_g", F.sum((F.col("_resets") > 0).cast("int")).over(upto_k))
    wg = Window.partitionBy(key, "_g").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    for c in cols:
        patched = F.last(F.col(f"_patch_{c}"), ignorenulls=True).over(wg)
        reset_value = F.first(F.col(f"_reset_{c}")).over(wg)
        buckets = buckets.withColumn(f"{c}_end", F.when(F.col("present_end"), F.coalesce(patched, reset_value)))
    return rows, buckets


def change_history(table: DataFrame, changes: DataFrame, key: str, seq: str, fields: Sequence[str],
                   snapshot_only: Sequence[str] = (), bucket_width: int = 1 << 20) -> DataFrame:
    """Every change with its effect, status, and the record after it (``present``, fields, ``version``).

    ``table`` rows start at version 1.  ``fields`` are the columns a change may
    give (null = not given); ``snapshot_only`` columns exist only in the table
    and become null when a change replaces or creates the record.

    A key's history is cut into sequence buckets of ``bucket_width``.  Each
    bucket is replayed in its own window partition, starting from the state
    carried out of the earlier buckets, which comes from one summary row per
    bucket; a key with a very long history is therefore spread over tasks.
    """
    cols = list(fields) + list(snapshot_only)
    rows, buckets = _levels(table, changes, key, seq, fields, snapshot_only, bucket_width)
    wk = Window.partitionBy(key).orderBy("_bucket")
    carried = buckets.select(
        key, "_bucket",
        F.coalesce(F.lag("present_end").over(wk), F.lit(False)).alias("_in_present"),
        F.lag("version_end").over(wk).alias("_in_version"),
        *[F.lag(f"{c}_end").over(wk).alias(c) for c in cols],
    )
    carry_rows = carried.select(
        key, F.lit(-1).alias("_phase"), F.lit(None).cast("long").alias(seq),
        F.when(F.col("_in_present"), F.lit("carry")).otherwise(F.lit("gone")).alias("op"),
        *[F.col(c) for c in cols], "_bucket", F.col("_in_version").alias("_weight"),
    )
    own = rows.select(key, "_phase", seq, "op", *cols, "_bucket", F.lit(1).cast("long").alias("_weight"))
    local = own.unionByName(carry_rows)
    order = [F.col("_phase"), F.col(seq)]
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    exist_op = F.when(F.col("op").isin(*EXISTENCE_OPS, "carry"), F.col("op"))
    last_exist = F.last(exist_op, ignorenulls=True).over(before)
    local = local.withColumn("present_before", F.coalesce(~last_exist.isin("delete", "gone"), F.lit(False)))
    op = F.col("op")
    effect = F.when(op == "carry", F.lit(CREATE)).when(op == "gone", F.lit(DELETE)).otherwise(
        _effect(op, F.col("present_before")))
    local = local.withColumn("effect", effect)
    e = F.col("effect")
    local = local.withColumn(
        "present", F.when(e.isin(CREATE, REPLACE, PATCH), True).when(e == DELETE, False).otherwise(F.col("present_before"))
    )
    local = local.withColumn("status", F.when(e == CREATE, "created").when(e.isin(REPLACE, PATCH), "updated")
                             .when(e == DELETE, "deleted").otherwise("not_found"))
    local = local.withColumn("_reset", F.sum(e.isin(CREATE, REPLACE, DELETE).cast("int")).over(upto))
    local = local.withColumn("_birth", F.sum((e == CREATE).cast("int")).over(upto))
    wr_upto = Window.partitionBy(key, "_bucket", "_reset").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    wb_upto = Window.partitionBy(key, "_bucket", "_birth").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    after = []
    for c in cols:
        patched = F.last(F.when(e == PATCH, F.col(c)), ignorenulls=True).over(wr_upto)
        reset_value = F.first(F.col(c)).over(wr_upto)
        after.append(F.when(F.col("present"), F.coalesce(patched, reset_value)).alias(c))
    version = F.sum(F.when(e.isin(CREATE, REPLACE, PATCH), F.col("_weight")).otherwise(F.lit(0))).over(wb_upto)
    out = local.select(
        key, "_phase", seq, "op", "effect", "status", "present", *after,
        F.when(F.col("present"), version).alias("version"),
    )
    return out.where(F.col("_phase") >= 0)


def apply_changes(table: DataFrame, changes: DataFrame, key: str, seq: str, fields: Sequence[str],
                  snapshot_only: Sequence[str] = (), bucket_width: int = 1 << 20) -> DataFrame:
    """The snapshot after all changes: one row per key alive at the end, with its version.

    Only records that the log names are replayed; the others pass through at
    version 1.  Read from the state at the end of each key's last bucket, so no
    key's whole history is ever sorted in one task.
    """
    cols = list(fields) + list(snapshot_only)
    named = changes.select(key).distinct()
    untouched = table.join(named, key, "left_anti").select(key, *cols, F.lit(1).cast("bigint").alias("version"))
    _, buckets = _levels(table.join(named, key, "left_semi"), changes, key, seq, fields, snapshot_only, bucket_width)
    last = buckets.withColumn("_r", F.row_number().over(Window.partitionBy(key).orderBy(F.desc("_bucket"))))
    alive = last.where((F.col("_r") == 1) & F.col("present_end"))
    replayed = alive.select(key, *[F.col(f"{c}_end").alias(c) for c in cols], F.col("version_end").alias("version"))
    return untouched.unionByName(replayed)


def change_status(table: DataFrame, changes: DataFrame, key: str, seq: str, fields: Sequence[str]) -> DataFrame:
    """Outcome of each change: created, updated, deleted or not_found, and the version after it."""
    hist = change_history(table, changes, key, seq, fields)
    return hist.where(F.col("_phase") == 1).select(seq, key, "op", "status", "version")


def put_records(table: DataFrame, puts: DataFrame, key: str, seq: str, fields: Sequence[str]) -> DataFrame:
    """Insert, or replace whole records; versions rise with each write."""
    return apply_changes(table, puts.withColumn("op", F.lit("index")), key, seq, fields)


def patch_records(table: DataFrame, patches: DataFrame, key: str, seq: str, fields: Sequence[str]) -> DataFrame:
    """Change only the given (non-null) fields of existing records; patches of absent keys are ignored."""
    return apply_changes(table, patches.withColumn("op", F.lit("update")), key, seq, fields)


def upsert_records(table: DataFrame, patches: DataFrame, key: str, seq: str, fields: Sequence[str]) -> DataFrame:
    """Patch a record when its key exists, otherwise create it from the given fields."""
    return apply_changes(table, patches.withColumn("op", F.lit("upsert")), key, seq, fields)


def delete_records(table: DataFrame, key: str, ids: DataFrame | None = None, where=None):
    """Delete by id and/or by predicate; returns (remaining rows, the deleted count as a scalar Column).

    Rows whose predicate is null stay.
    """
    kept = table
    if ids is not None:
        kept = kept.join(ids.select(key).distinct(), key, "left_anti")
    if where is not None:
        kept = kept.where(~F.coalesce(where, F.lit(False)))
    deleted = table.select(F.count(F.lit(1))).scalar() - kept.select(F.count(F.lit(1))).scalar()
    return kept, deleted


def latest_versions(cells: DataFrame, keys: Sequence[str], order: Sequence, versions: int = 1) -> DataFrame:
    """The newest ``versions`` rows of every key in ``order`` (newest first)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return cells.withColumn("_v", F.row_number().over(w)).where(F.col("_v") <= versions).drop("_v")


def merge_schemas(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union batches whose later schema adds top-level or nested fields; a changed type is an error."""
    from pyspark.sql.types import StructType

    def check(a: StructType, b: StructType, path: str = "") -> None:
        bf = {f.name: f for f in b.fields}
        for f in a.fields:
            if f.name in bf:
                g = bf[f.name]
                if isinstance(f.dataType, StructType) and isinstance(g.dataType, StructType):
                    check(f.dataType, g.dataType, path + f.name + ".")
                elif f.dataType != g.dataType:
                    raise ValueError(f"field {path}{f.name} changed type: {f.dataType.simpleString()} -> {g.dataType.simpleString()}")

    check(old.schema, new.schema)
    return old.unionByName(new, allowMissingColumns=True)
