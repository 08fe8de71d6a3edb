"""Choosing rows by a hash, so that the same rows are chosen in every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sampled(share: Column | float, *columns: Column | str) -> Column:
    """Whether a row belongs to a sample of about ``share`` of all rows, by a hash of ``columns``.

    The whole 64-bit hash is compared, so very small shares of very large tables give rows too.
    """
    return F.xxhash64(*columns).cast("double") <= share * 2.0**64 - 2.0**63


def different_texts(rows: DataFrame, most: int, by: str) -> DataFrame:
    """About ``most`` different texts for each value of ``by``, or all if there are fewer; each text once.

    Copies neither crowd out other texts nor add to the number of rows.  ``rows`` hold ``text`` and
    ``by``, which has few values.
    """
    texts = F.approx_count_distinct(F.xxhash64("text"), 0.02)
    shares = rows.groupBy(by).agg((F.lit(1.1 * most) / texts).alias("share"))
    chosen = rows.join(F.broadcast(shares), by).where(sampled(F.col("share"), "text"))
    return chosen.select(*rows.columns).dropDuplicates([by, "text"])
