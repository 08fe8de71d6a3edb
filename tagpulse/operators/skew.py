"""Joins whose hot keys Spark can split over several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_join(df: DataFrame, other: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` so that adaptive execution can split the hot keys of ``df``.

    Spark splits a join only where both sides are shuffled for it.  A dictionary
    or count that was just grouped by ``key`` is not shuffled again, so all rows
    of a hot key would meet in one task.  The key's hash as a second join column
    asks for that shuffle.  Sides small enough are still broadcast.
    """
    hashed = F.xxhash64(key)
    return (
        df.withColumn("_key_hash", hashed)
        .join(other.withColumn("_key_hash", hashed), [key, "_key_hash"], how)
        .drop("_key_hash")
    )
