"""Near-duplicate embeddings by sorted random projections.

In each pass every vector gets the signs of 64 random projections as one
binary number, and vectors are sorted by it.  Close vectors agree in most
signs, so they end up near each other in some pass; each vector is compared
with its next neighbours only.  Pairs of all passes together give components.
The more vectors there are, the more signs must agree for two to be neighbours,
so the number of passes follows from the number of vectors.

Dense groups hold far more links than neighbours.  Their links are therefore
counted inside each component: vectors within half the threshold angle of the
component's mean are all linked with each other, and the others are compared
with the whole component in blocks.  Where vectors cancel out, there is no mean
and all are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.components import connected_components
from tagpulse.operators.skew import split_join
from tagpulse.session import shared_dir

SIGNS = 64
#: Passes made however few vectors there are; crowded ones need more than spread-out ones.
LEAST_PASSES = 12
#: Vectors of one component that are compared in one group.
BLOCK = 512


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def passes_needed(rows: int, least: float, window: int, missed: float) -> int:
    """Passes after which a pair with cosine ``least`` among ``rows`` vectors has met, but for a chance of ``missed``.

    Two vectors are at most ``window`` places apart when they agree in the
    leading signs that leave about half a window of vectors.
    """
    if rows <= window:
        return LEAST_PASSES
    agree = 1 - math.acos(max(-1.0, min(1.0, least))) / math.pi
    meet = agree ** (math.log2(rows / window) + 1)
    return LEAST_PASSES if meet >= 1 - missed else max(LEAST_PASSES, math.ceil(math.log(missed) / math.log1p(-meet)))


def _sort_keys(vectors: DataFrame, passes: int, seed: int) -> DataFrame:
    """Each vector once for every pass, with ``key``: its projections' signs as a number."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.asarray(batch.column(2).value_lengths())
            for width in np.unique(size):
                part = batch.take(pa.array(np.flatnonzero(size == width)))
                planes = np.random.default_rng((seed, int(width))).normal(size=(int(width), passes * SIGNS))
                for low in range(0, len(part), 1000):
                    rows = part.slice(low, 1000)
                    bits = (_matrix(rows.column(2)) @ planes > 0).reshape(len(rows), passes, SIGNS)
                    keys = np.packbits(bits, axis=2).view(">u8")[:, :, 0].astype(np.uint64) ^ np.uint64(1 << 63)
                    for k in range(passes):
                        columns = [pa.array(np.full(len(rows), k, np.int32)), pa.array(keys[:, k].view(np.int64)), *rows.columns]
                        yield pa.RecordBatch.from_arrays(columns, ["pass", "key", *rows.schema.names])

    return vectors.mapInArrow(project, "pass int, key bigint, id bigint, label int, unit array<double>")


def _neighbour_links(ordered: DataFrame, window: int, least: float) -> DataFrame:
    """Pairs of rows at most ``window`` places apart, in one pass and label, whose cosine is ``least`` or more."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            for low in range(0, len(batch), 4000):
                part = batch.slice(low, 4000)
                rows = pa.Table.from_batches([*([tail] if tail else []), part]).combine_chunks().to_batches()[0]
                begin, tail = len(rows) - len(part), rows.slice(max(0, len(rows) - window))
                group, label, ids = (rows.column(k).to_numpy() for k in (0, 3, 2))
                size = np.asarray(rows.column(4).value_lengths())
                found = []
                edges = np.flatnonzero((np.diff(group) != 0) | (np.diff(label) != 0) | (np.diff(size) != 0)) + 1
                for a, b in zip([0, *edges], [*edges, len(rows)]):
                    unit = _matrix(rows.column(4).slice(a, b - a))
                    for step in range(1, min(window, b - a - 1) + 1):
                        near = np.flatnonzero(np.einsum("ij,ij->i", unit[:-step], unit[step:]) >= least) + a
                        near = near[near + step >= begin]
                        found.append(np.stack([ids[near], ids[near + step]], axis=1))
                pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return ordered.mapInArrow(compare, "a bigint, b bigint").where("a != b").distinct()


def _links(members: DataFrame, least: float) -> DataFrame:
    """``(id, links)``: the other vectors, copies included, that each of ``members`` links with in its component."""
    means = (
        members.select("component", F.posexplode("unit").alias("place", "value"))
        .groupBy("component", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("component")
        .agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("mean"))
        .select("component", F.col("mean.value").alias("mean"))
    )

    def dot(x: str, y: str):
        return F.aggregate(F.zip_with(x, y, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)

    half = math.cos(math.acos(least) / 2) + 1e-9
    placed = (
        split_join(members, means, "component")
        .withColumn("spread", F.sqrt(dot("mean", "mean")))
        .withColumn("core", (F.col("spread") > 0) & (dot("unit", "mean") >= half * F.col("spread")))
        .drop("spread")
        .drop("mean")
        .checkpoint()
    )
    sizes = (
        placed.groupBy("component")
        .agg(
            F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"),
            F.ceil(F.count_if(~F.col("core")) / BLOCK).alias("far_blocks"),
            F.sum(F.when(F.col("core"), F.col("copies")).otherwise(0)).alias("core_copies"),
        )
        .checkpoint()
    )
    known = placed.join(sizes, "component")
    dense = known.where("core").select("id", (F.col("core_copies") - F.col("copies")).alias("links"))

    def part(count: str):
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count).cast("int") - 1))

    columns = ["component", "id", "copies", "core", "unit"]
    mixed = known.where("far_blocks > 0")
    far = mixed.where("NOT core").withColumn("i", part("far_blocks")).select(*columns, "i", every("blocks").alias("j"), F.lit(True).alias("far"))
    near = mixed.withColumn("j", part("blocks")).select(*columns, every("far_blocks").alias("i"), "j", F.lit(False).alias("far"))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows["far"]], rows[~rows["far"]]
        if not len(left) or not len(right):
            return pd.DataFrame({"id": [], "links": []}, dtype="int64")
        linked = np.stack(left["unit"]) @ np.stack(right["unit"]).T >= least
        linked &= left["id"].to_numpy()[:, None] != right["id"].to_numpy()
        back = np.where(right["core"], left["copies"].to_numpy() @ linked, 0)
        return pd.DataFrame({"id": np.append(left["id"], right["id"]), "links": np.append(linked @ right["copies"].to_numpy(), back)})

    rest = near.unionByName(far).groupBy("component", "i", "j").applyInPandas(count, "id bigint, links bigint")
    return dense.unionByName(rest).groupBy("id").agg(F.sum("links").alias("links"))


def embedding_duplicates(
    vectors: DataFrame, min_cosine: float = 0.93, max_missed: float = 0.001, window: int = 32, seed: int = 9
) -> DataFrame:
    """``vec_id, n_links, component_id, kept``, one row for each ``vec_id``.

    Vectors are compared when their labels are equal and not null.  ``n_links``
    counts the other vectors of the component at ``min_cosine`` or more,
    ``component_id`` is the smallest ``vec_id`` that links lead to, and
    ``kept`` marks that vector.  No link is below ``min_cosine``.  Of pairs that
    just reach it and have no other links, about ``max_missed`` are not found,
    however many vectors share a label; their directions are taken to be spread out.

    Vectors that are null, empty, zero or hold null or non-finite numbers link
    with nothing, and so do vectors of different lengths.  Rows without a
    ``vec_id`` are left out, and of rows that repeat one, one counts.  Other
    columns are not read.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("int"), F.col("embedding").cast("array<double>").alias("vector")
    )
    rows = rows.where("id IS NOT NULL").dropDuplicates(["id"])
    largest = F.array_max(F.transform("vector", F.abs))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    scaled = F.transform("vector", lambda v: v / F.col("largest"))
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda s, v: s + v * v))
    units = (
        rows.where(F.col("label").isNotNull() & finite)
        .withColumn("largest", largest)
        .where("largest > 0")
        .select("id", "label", scaled.alias("scaled"))
        .select("id", "label", "scaled", length.alias("length"))
        .select("id", "label", F.transform("scaled", lambda v: v / F.col("length")).alias("unit"))
        .withColumn("mark", F.xxhash64("unit", "label"))
        .checkpoint()
    )
    same = units.groupBy("mark", "label").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()
    single = units.join(same, ["mark", "label"]).where("id = first").select("id", "label", "unit", "copies").checkpoint()
    largest = single.groupBy("label", F.size("unit")).count().agg(F.max("count")).first()[0] or 0
    passes = passes_needed(largest, min_cosine, window, max_missed)
    keyed = _sort_keys(single.select("id", "label", "unit"), passes, seed)
    ordered = keyed.repartitionByRange("pass", "label", "key", "id").sortWithinPartitions("pass", "label", F.size("unit"), "key", "id")
    groups = connected_components(_neighbour_links(ordered, window, min_cosine).checkpoint()).checkpoint()
    members = single.join(groups, F.col("id") == F.col("node")).select("component", "id", "copies", "unit")
    found = same.join(groups, F.col("first") == F.col("node"), "left").join(
        _links(members, min_cosine).withColumnRenamed("id", "linked"), F.col("first") == F.col("linked"), "left"
    )
    classes = found.select(
        "mark", "label", F.coalesce("component", "first").alias("component"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")
    )
    linked = units.join(classes, ["mark", "label"]).select("id", "component", "links")
    return (
        rows.select("id")
        .join(linked, "id", "left")
        .select(
            F.col("id").alias("vec_id"),
            F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
