"""Session helpers: UTC time, shared work folders, lineage cuts.

Every job in this library computes calendar days and hours in UTC, so the
session time zone is pinned to UTC before a job builds its plan.

Jobs that must persist a result (a report table, a quarantine folder, a
snapshot) write under the cluster's shared checkpoint folder, which the
cluster names in ``spark.checkpoint.dir``.  A job never invents a
machine-local folder on a cluster; only a local-mode session with no
checkpoint folder configured gets a private temporary one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_OUTPUT_SUBDIR = "skein-output"


def build_session(app_name: str = "skein", master: str = "local[*]", partitions: int = 8,
                  driver_memory: str | None = None) -> SparkSession:
    """A session configured the way the library expects (UTC, adaptive execution, no UI)."""
    builder = SparkSession.builder
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (days and hours are UTC throughout)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the running context or from ``spark.checkpoint.dir``.  When
    neither is set and the session runs in local mode, a private folder is
    created and registered; on a cluster an unset folder is an error,
    because a machine-local folder would not survive losing an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running persisting jobs")
    local = tempfile.mkdtemp(prefix="skein-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_root(spark: SparkSession) -> str:
    """Folder where jobs keep their outputs from one session to the next: ``skein.output.dir``, or one
    below the cluster's shared folder."""
    chosen = spark.conf.get("skein.output.dir", None)
    if chosen:
        return chosen.rstrip("/")
    # The configured folder is the same in every session; the context's own checkpoint folder, which
    # lies below it, is new each time and only serves sessions without a configured one.
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return f"{(configured or checkpoint_dir(spark)).rstrip('/')}/{_OUTPUT_SUBDIR}"


def output_path(spark: SparkSession, *parts: str) -> str:
    """Stable output location for a named result (reruns replace it)."""
    return "/".join([output_root(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A location no earlier run has used, for snapshots that must not overwrite what is being read."""
    return "/".join([output_root(spark), *parts, uuid.uuid4().hex])


def publish_latest(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Register the output just written to ``path`` as a new catalog table, then point the view ``name`` at it.

    Every run writes a new folder and gets a table name of its own, so earlier
    versions stay readable; the view is how readers find the newest one.  Table
    and view live in the catalog, which other sessions share on a cluster.
    """
    table = f"{name}_{uuid.uuid4().hex}"
    spark.catalog.createTable(table, path=path, source=fmt)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table}")
    return spark.table(name)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded frame.

    Used by iterative jobs so that their plans do not grow with every step
    and so that a lost executor recomputes from the checkpoint only.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def strip_file_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def exists_local(path: str) -> bool:
    return is_local_path(path) and os.path.exists(strip_file_scheme(path))
