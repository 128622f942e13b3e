"""Intermediate tables of the text operators, and row numbers for documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.workspace import run_dir

#: With this setting Spark removes a query's shuffle files when it has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps start from the written table, also after executors are lost.  The step's shuffle
    files are of no more use and go at once, so that steps don't add up on disk.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, job)}/table"
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``row`` (a unique long in the order of ``doc_id``), ``doc_id``, ``text`` and ``source``, the whole row.

    Whole-number ids that are unique serve as they are.  With null, repeated or other ids the rows are
    sorted by id, then text, and numbered; each is then a document of its own.
    """
    docs = docs.select("doc_id", "text", F.struct("*").alias("source"))
    if isinstance(docs.schema["doc_id"].dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        odd = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
        if odd.isEmpty():
            return docs.select(F.col("doc_id").cast("long").alias("row"), "doc_id", "text", "source")
    in_order = docs.repartitionByRange("doc_id", "text").sortWithinPartitions("doc_id", "text")
    return settled(in_order.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", "source"), "numbered")
