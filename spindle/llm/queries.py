"""The operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)``, reads whole tables and returns one row
per document, page or conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm import (
    boosted_quality, bpe, decontaminate, jaccard_join, line_crf, near_dedup, passage_dedup, pii_crf, suffix_dedup, url_filter,
    whitening,
)

#: Hosts, paths and verdicts of the page filter.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(_table(spark, data_dir, "pages"), rules)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the word vocabulary of TOKENIZER_DIR and decode it again."""
    return bpe.encode_documents(_table(spark, data_dir, "documents"), bpe.tokenizer_path())


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject every document by its base rules and its share of content lines."""
    docs = _table(spark, data_dir, "documents")
    return line_crf.judge_lines(docs, line_crf.fit_line_model(docs, _table(spark, data_dir, "labels")))


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document."""
    docs = _table(spark, data_dir, "documents")
    return pii_crf.find_private(docs, pii_crf.fit_skip_chain(docs))


def _held_out(doc_id: Column) -> Column:
    """A third of the documents, by a checksum of the id; their labels are kept from the fit."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with trees that never saw the held-out labels."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(~_held_out(F.col("doc_id")))
    scored = boosted_quality.score_quality(docs, boosted_quality.fit_quality(docs, labels))
    return scored.select("doc_id", F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", "predicted")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of 35 words or more that occurs again anywhere."""
    return passage_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"))


def documents_without_later_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove byte strings of 50 bytes or more that an earlier document holds."""
    return suffix_dedup.remove_later_copies(_table(spark, data_dir, "documents")).drop("kept")


def documents_with_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of every document that ten-word passages of the benchmark cover, and passages with a word changed."""
    return decontaminate.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), slack=1)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share three quarters of their shingles, directly or through others."""
    return near_dedup.group_near_duplicates(_table(spark, data_dir, "documents"))


def very_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share nine tenths of their three-word shingles, directly or through others."""
    return jaccard_join.join_similar(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first principal components of every embedding, at unit variance."""
    rows = _table(spark, data_dir, "embeddings")
    return whitening.whiten(rows, whitening.fit_whitening(rows))
