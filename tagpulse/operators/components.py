"""Connected components of an edge list, computed with joins and aggregates.

The edges are rewritten in alternating star steps: first every node hands its
larger neighbours to its smallest neighbour, then its smaller ones.  Every
component shrinks to a star around its smallest node in a logarithmic number
of rounds, and no step holds more edges than the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.session import shared_dir


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect each node's larger (or smaller) neighbours to its smallest one.

    ``edges`` hold ``(a, b)`` with ``a < b``.  The smallest neighbours are
    checkpointed, so that Spark can split the join at a node with very many
    neighbours.
    """
    down = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    around = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(down) if larger else down
    smallest = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).checkpoint()
    if larger:
        moved = around.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    else:
        moved = (
            around.join(smallest, "u")
            .select(F.col("m").alias("a"), F.col("v").alias("b"))
            .unionByName(smallest.select(F.col("m").alias("a"), F.col("u").alias("b")))
        )
    return moved.where("a < b").distinct()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (its first two columns).

    ``component`` is the smallest node that can be reached.  Edges with a null
    end and loops link nothing, and nodes without other edges are not listed.
    Raises when the labels do not settle within ``max_rounds``.
    """
    shared_dir(edges.sparkSession)
    x, y = (edges[c] for c in edges.columns[:2])
    current = (
        edges.where(x != y).select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct().checkpoint()
    )
    state = None
    for _ in range(max_rounds):
        digest = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("b", "a"))
        ).first()
        if digest == state or digest[0] == 0:
            break
        state = digest
        current = _star(_star(current, larger=True), larger=False).checkpoint()
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    tops = current.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return current.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(tops)
