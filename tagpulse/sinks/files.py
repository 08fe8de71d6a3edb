"""File-system helpers over Hadoop's FileSystem API (works for any Hadoop URI)."""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """A folder written by a finished Spark job carries a ``_SUCCESS`` marker."""
    return exists(spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Atomically move ``src`` to ``dst`` (which must not exist)."""
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def modification_time(spark: SparkSession, path: str) -> int:
    fs, p = _fs_path(spark, path)
    return int(fs.getFileStatus(p).getModificationTime())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` ([] when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [str(st.getPath().getName()) for st in fs.listStatus(p)]
