"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from skein.session import checkpoint_dir


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared checkpoint folder that nothing has used yet."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once to the shared folder and return the table read back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
