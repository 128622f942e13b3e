"""Prepare a training corpus from raw documents, stage by stage.

Each stage reads what the one before it kept and is written before the next one
starts, so a lost executor or a stopped run costs one stage at most.  All stages but
the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindle.llm import bpe, decontaminate, line_crf, near_dedup, pii_crf
from spindle.workspace import run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that fail a base rule or are mostly boilerplate."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return line_crf.keep_good_documents(docs, line_crf.fit_line_model(docs, labels))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii_crf.redact_documents(docs, pii_crf.fit_skip_chain(docs))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts: token ids, their number and digests of the ids and of the decoded text."""
    return bpe.encode_documents(docs, bpe.tokenizer_path(), with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("private data", private_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{run_dir(spark, 'corpus')}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
