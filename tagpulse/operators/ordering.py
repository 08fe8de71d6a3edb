"""A 0-based position for each row of a totally ordered DataFrame.

The sort is distributed (range partitioning); the position is the row's
offset inside its sorted partition plus the number of rows in all earlier
partitions.  Only one small row per partition reaches the join that adds the
offsets, so no task ever holds the whole ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: list[Column], name: str = "seq") -> DataFrame:
    """Add ``name``: the row's position under ``order`` (which must be total).

    The sorted rows are checkpointed to the session's checkpoint folder so the
    partition ids the offsets refer to cannot change on recomputation.
    """
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    firsts = sorted_rows.groupBy("_part").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    offsets = firsts.select(
        "_part",
        "_first",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    )
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.coalesce(F.col("_before"), F.lit(0)) + F.col("_id") - F.col("_first"))
        .drop("_part", "_id", "_first", "_before")
    )
