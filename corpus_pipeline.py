"""Turns a table of raw documents into token ids for training, stage by stage.

Every stage reads what the one before it wrote.  All but the last return the
columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.llm.decontamination import without_leaks
from tagpulse.llm.line_windows import remove_repeated_lines
from tagpulse.llm.near_duplicates import without_near_duplicates
from tagpulse.llm.quality import fit_quality, keep_good
from tagpulse.llm.queries import sentencepiece_model
from tagpulse.llm.sentencepiece_codec import encode_documents
from tagpulse.session import fresh_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are not well-formed prose."""
    return keep_good(docs, fit_quality(docs))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents already hold; the documents stay."""
    return remove_repeated_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark table."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining texts."""
    return encode_documents(docs, sentencepiece_model(spark))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written to the shared folder and read again."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
