"""Counting the tokens of each document in flat token files.

A token file is nothing but token ids of a fixed width, document after
document, each closed by a separator id.  There is no index.  The files are
read in blocks of a fixed size by many tasks; each finds the separators in its
block, and a running scan over the blocks' short summaries joins documents that
span blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def scan_blocks(blocks: DataFrame, separator: int, width: int) -> DataFrame:
    """For rows of ``path, block, offset, size`` the places of all separators, counted in tokens from the file's start."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for path, block, offset, size in zip(*(c.to_pylist() for c in batch.columns)):
                store, place = fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)
                with store.open_input_file(place) as file:
                    ids = np.frombuffer(file.read_at(size, offset), f"<u{width}")
                if len(ids) * width != size:
                    raise OSError(f"{path} ended at byte {offset + len(ids) * width}, before {offset + size}")
                ends = np.flatnonzero(ids == separator) + offset // width
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block]), pa.array([(offset + size) // width]), pa.array([ends], pa.list_(pa.int64()))],
                    ["path", "block", "stop", "ends"],
                )

    return blocks.select("path", "block", "offset", "size").mapInArrow(scan, "path string, block bigint, stop bigint, ends array<bigint>")


def token_counts(spark: SparkSession, folder: str, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``path, document, start, n_tokens, closed``: one row for each document of the token files in ``folder``.

    ``document`` and ``start`` count documents and tokens from the file's start;
    ``n_tokens`` leaves the separator out.  Ids are unsigned little-endian
    integers of ``width`` bytes.  Two separators in a row enclose an empty
    document.  Tokens after the last separator are a document that is not
    ``closed``.  Empty files have no documents.  A file that is not a whole
    number of tokens, or shorter than listed, is an error.
    """
    step = block_bytes // width * width
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    files = files.withColumn("length", F.when(F.col("length") % width == 0, F.col("length")).otherwise(F.raise_error(F.concat("path", F.lit(": broken token")))))
    blocks = (
        files.select("path", "length", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / step))).alias("block"))
        .select("path", "block", (F.col("block") * step).alias("offset"), F.least(F.lit(step), F.col("length") - F.col("block") * step).alias("size"))
        .repartition("path", "block")
    )
    found = scan_blocks(blocks, separator, width)
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = (
        found.withColumn("last", F.try_element_at("ends", F.lit(-1)))
        .withColumn("open_at", F.coalesce(F.max("last").over(before) + 1, F.lit(0)))
        .withColumn("earlier", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)))
        .withColumn("final", F.lead("block").over(Window.partitionBy("path").orderBy("block")).isNull())
    )
    starts = F.concat(F.array("open_at"), F.transform("ends", lambda e: e + 1))
    stops = F.concat("ends", F.array(F.when(F.col("final"), F.col("stop"))))
    spans = F.zip_with(starts, stops, lambda start, end: F.struct(start.alias("start"), end.alias("end")))
    return (
        stitched.select("path", "earlier", F.size("ends").alias("closing"), F.posexplode(spans).alias("k", "span"))
        .select(
            "path",
            (F.col("earlier") + F.col("k")).alias("document"),
            "span.start",
            (F.col("span.end") - F.col("span.start")).alias("n_tokens"),
            (F.col("k") < F.col("closing")).alias("closed"),
        )
        .where("closed OR n_tokens > 0")
    )
