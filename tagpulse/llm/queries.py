"""Corpus jobs over a folder of tables: each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import byte_bpe, decontamination, embedding_duplicates, language, lexical_search, line_windows
from tagpulse.llm import near_duplicates, quality, sentencepiece_codec, toxicity, url_rules

#: Hosts and paths from which pages are taken or not; the longest rule that fits decides.
URL_RULES = (
    url_rules.UrlRule("com/", "allow"),
    url_rules.UrlRule("example.com/en/", "block"),
    url_rules.UrlRule("www.example.com/en/", "allow"),
    url_rules.UrlRule("net/es/", "block"),
    url_rules.UrlRule("net/fr/", "block"),
)
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a third of all, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def sentencepiece_model(spark: SparkSession) -> bytes:
    """The model file in the folder that TOKENIZER_DIR names."""
    return sentencepiece_codec.read_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_FILE))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is well-formed prose, learned without labels."""
    docs = _table(spark, base_dir, "documents")
    return quality.quality_scores(docs, quality.fit_quality(docs))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page may be used, by its URL."""
    return url_rules.judge_urls(_table(spark, base_dir, "pages"), URL_RULES)


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without the passages that earlier ones hold, and how many lines were cut."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return line_windows.remove_repeated_lines(docs, count_as="removed_lines")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds."""
    return decontamination.benchmark_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from the labelled ones that are not held out."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    sample = toxicity.sample_labels(labels.where(~held_out()))
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    scores = toxicity.toxicity_scores(docs, toxicity.fit_toxicity(known))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicates.near_duplicates(_table(spark, base_dir, "documents"), shingle_words=2, min_percent=80)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The token ids of each document, checked against SentencePiece and by decoding them."""
    return sentencepiece_codec.encode_documents(_table(spark, base_dir, "documents"), sentencepiece_model(spark))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of equally labelled embeddings with a cosine of 0.93 or more."""
    return embedding_duplicates.embedding_duplicates(_table(spark, base_dir, "embeddings"), min_cosine=0.93)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main language of each document, learned from those that are not held out."""
    docs = _table(spark, base_dir, "documents")
    model = language.fit_language(docs.where(~held_out()).select("lang", "text"))
    return language.predict_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best by their words."""
    return lexical_search.rank_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), k=20)


def byte_encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many byte-level tokens each document has, with checksums of the ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE))
    encoded = byte_bpe.encode_documents(_table(spark, base_dir, "documents"), ranks, ("packed_ids", "decoded"))
    return encoded.select(
        "doc_id",
        (F.octet_length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
