"""Stream readers and the partial-aggregate sink shared by the streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LOG_LINES_SCHEMA = "file_name string, line_no bigint, arrived_at timestamp, line string"
SEARCH_PAGES_SCHEMA = "keyword string, page int, fetched_at timestamp, body string"
ATTENDEE_PAGES_SCHEMA = "event_id string, page int, fetched_at timestamp, body string"


def read_stream(spark: SparkSession, source: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing under ``source``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def read_text_log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw text log files landing under ``source`` (any depth), in the ``log_lines`` shape.

    ``file_name`` is the file's path and ``arrived_at`` its modification time,
    both from the source's hidden file metadata; text files carry no line
    position, so ``line_no`` is null.
    """
    reader = spark.readStream.format("text").option("latestFirst", "false").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
    )


def read_log_stream(
    spark: SparkSession, source: str, source_format: str, max_files_per_trigger: int | None
) -> DataFrame:
    """Landing log files as ``log_lines`` rows: ``parquet`` tables or raw ``text`` files."""
    if source_format == "parquet":
        return read_stream(spark, source, LOG_LINES_SCHEMA, max_files_per_trigger)
    if source_format == "text":
        return read_text_log_stream(spark, source, max_files_per_trigger)
    raise ValueError(f"source_format must be 'parquet' or 'text', not {source_format!r}")


def start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start ``writer``; ``available_now`` drains what has landed and stops."""
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def append_partials(
    parts: dict[str, Callable[[DataFrame], DataFrame]],
    out: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
):
    """A ``foreachBatch`` function appending each named partial with its batch id.

    ``prepare`` (for example decoding page bodies) runs once per micro-batch;
    its result is persisted while the partials are written, so neither the
    batch nor the shared preparation is computed once per partial.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        prepared = (prepare(batch) if prepare else batch).persist()
        try:
            for name, build in parts.items():
                build(prepared).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode(
                    "append"
                ).parquet(f"{out}/{name}")
        finally:
            prepared.unpersist()

    return write


def _latest_base(spark: SparkSession, out: str, name: str) -> int | None:
    """Newest complete compaction of ``name``: the last batch id it covers."""
    from tagpulse.sinks import files

    done = []
    for entry in files.child_names(spark, f"{out}/_base/{name}"):
        if entry.startswith("upto=") and files.is_complete(spark, f"{out}/_base/{name}/{entry}"):
            done.append(int(entry.split("=", 1)[1]))
    return max(done) if done else None


def _uncovered_partials(spark: SparkSession, out: str, name: str, schema: str, base_upto: int | None) -> DataFrame:
    """Partials of ``name`` as written, replayed batches included, of the batches after ``base_upto``."""
    from tagpulse.sinks import files

    path = f"{out}/{name}"
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema + ", batch_id bigint")
    parts = spark.read.schema(schema + ", batch_id bigint").parquet(path).select(*_columns(schema))
    return parts if base_upto is None else parts.where(F.col("batch_id") > base_upto)


def _columns(schema: str) -> list[str]:
    return [f.split()[0] for f in schema.split(",")] + ["batch_id"]


def read_partials(spark: SparkSession, out: str, name: str, schema: str, keep_replays: bool = False) -> DataFrame:
    """Batch partials of ``name`` still to fold, a replayed batch's rows counted once.

    When a compacted base exists, it stands for every batch up to the one it
    covers and only newer partials are read with it.  ``keep_replays`` saves
    looking for replayed rows where copies do not change the fold, as in a set.
    """
    base_upto = _latest_base(spark, out, name)
    parts = _uncovered_partials(spark, out, name, schema, base_upto)
    if not keep_replays:
        parts = parts.distinct()
    if base_upto is None:
        return parts
    base = spark.read.schema(schema + ", batch_id bigint").parquet(f"{out}/_base/{name}/upto={base_upto}")
    return base.select(*_columns(schema)).unionByName(parts)


def compact_partials(
    spark: SparkSession, out: str, name: str, schema: str, keys: list[str], sums: list[str], mins: list[str] = ()
) -> int | None:
    """Fold the sums and minimums of ``name`` per key into a base snapshot; returns the last batch covered."""
    totals = [F.sum(c).cast("bigint").alias(c) for c in sums] + [F.min(c).alias(c) for c in mins]
    return fold_partials(spark, out, name, schema, lambda partials: partials.groupBy(*keys).agg(*totals))


def fold_partials(
    spark: SparkSession, out: str, name: str, schema: str, fold: Callable[[DataFrame], DataFrame]
) -> int | None:
    """Store ``fold`` of the partials of ``name`` as a base snapshot; returns the last batch covered.

    ``fold`` must give the same result however the batches are grouped, since
    the base is read exactly like one more partial.  Nothing is deleted: old
    partials simply stop being read.  Whether there are new batches shows in
    the batch ids of the partials that no base covers.
    """
    from tagpulse.sinks import files

    covered = _latest_base(spark, out, name)
    upto = _uncovered_partials(spark, out, name, schema, covered).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return covered
    target = f"{out}/_base/{name}/upto={upto}"
    if files.exists(spark, target):
        return upto
    current = read_partials(spark, out, name, schema).where(F.col("batch_id") <= upto)
    fold(current).withColumn("batch_id", F.lit(upto).cast("bigint")).write.mode("errorifexists").parquet(target)
    return upto
