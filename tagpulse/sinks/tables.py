"""Parquet tables that appear as a whole or not at all."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tagpulse.sinks import files


def write_table(spark: SparkSession, df: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``df`` to ``path``, which must not exist.

    The files are written beside it, under a name that Spark's readers skip, and
    renamed when all are there.  A write that stops leaves only that folder.
    """
    path = path.rstrip("/")
    if files.exists(spark, path):
        raise FileExistsError(f"table already exists: {path}")
    parent, _, name = path.rpartition("/")
    staging = f"{parent}/_staging-{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(staging)
    files.rename(spark, staging, path)
