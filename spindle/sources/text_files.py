"""A folder of server log text files as one row per line.

Lines are split at ``\\n`` only; a carriage return just before the newline is
part of the terminator and removed.  Any other byte, control characters and
lone carriage returns included, stays in the line, so junk never splits or
fails a file.

Line numbers are recovered without moving the lines: Spark reads each file in
blocks, rows of one block keep file order inside their task, and
``monotonically_increasing_id`` is consecutive inside a task.  A small
per-block summary (one row per block) gives each block's first line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def _root_path(spark: SparkSession, folder: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().getPath().rstrip("/")


def _path_below(file_uri, root: str):
    """The decoded path of a file URI below ``root`` (keeps the leading ``/``)."""
    decoded = F.url_decode(F.regexp_replace(file_uri, r"\+", "%2B"))
    return F.regexp_extract(decoded, r"\Q" + root + r"\E(/.*)$", 1)


def scan_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rows ``(source_file, line_no, line)`` for every line of every file under ``folder``.

    ``source_file`` is the file's path below ``folder``, starting with ``/``
    (a server's ``/var/log/x`` copied under the folder keeps that name);
    ``line_no`` is 1-based.
    """
    root = _root_path(spark, folder)
    raw = (
        spark.read.schema(_TEXT_SCHEMA)
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(folder)
        .select(
            _path_below(F.col("_metadata.file_path"), root).alias("source_file"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("seq"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    blocks = raw.groupBy("source_file", "block_start").agg(
        F.count(F.lit(1)).alias("block_lines"), F.min("seq").alias("first_seq")
    )
    earlier = Window.partitionBy("source_file").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn(
        "lines_before", F.coalesce(F.sum("block_lines").over(earlier), F.lit(0))
    ).drop("block_lines")
    return raw.join(blocks, ["source_file", "block_start"]).select(
        "source_file",
        (F.col("lines_before") + F.col("seq") - F.col("first_seq") + 1).alias("line_no"),
        "line",
    )
