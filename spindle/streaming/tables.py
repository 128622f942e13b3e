"""Tables that micro-batches write to, safe to write again when a batch is retried."""

from __future__ import annotations

import datetime
import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.workspace import subfolders


class Ledger:
    """Line ids taken so far, in one folder per arrival date; a batch reads the dates that it holds alone."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def taken(self, spark: SparkSession, dates: Iterable[datetime.date], before: int) -> DataFrame | None:
        """Ids of these dates that batches before ``before`` took, or None if there are none."""
        there = set(subfolders(spark, self.path))
        folders = [f"{self.path}/{name}" for name in sorted({f"arrival_date={d}" for d in dates} & there)]
        if not folders:
            return None
        return spark.read.schema("line_id long, batch long").parquet(*folders).where(F.col("batch") < before).select("line_id")

    def enter(self, rows: DataFrame, batch_id: int) -> None:
        """Enter ``line_id`` and ``arrival_date``; doing so twice changes nothing."""
        entries = rows.select("line_id", F.lit(batch_id).cast("long").alias("batch"), "arrival_date")
        entries.hint("rebalance").write.mode("append").partitionBy("arrival_date").parquet(self.path)


class AppendTable:
    """Rows that batches add.

    Each row names its batch and the attempt that wrote it.  A complete attempt is recorded, and readers take the rows of
    each batch's last recorded attempt.  The record has one short row per batch (half a million for a
    year of one-minute batches), so readers broadcast it.
    """

    def __init__(self, path: str):
        self.rows, self.record = f"{path.rstrip('/')}/rows", f"{path.rstrip('/')}/record"

    def write(self, rows: DataFrame, batch_id: int, partition_by: Iterable[str] = ()) -> None:
        attempt = time.time_ns()
        marked = rows.withColumns({"_batch": F.lit(batch_id).cast("long"), "_attempt": F.lit(attempt)})
        # without columns the hint also splits the one date that most of a live batch belongs to
        marked.hint("rebalance").write.mode("append").partitionBy(*partition_by).parquet(self.rows)
        done = rows.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("_batch"), F.lit(attempt).alias("_attempt"))
        done.coalesce(1).write.mode("append").parquet(self.record)

    def last_batch(self, spark: SparkSession) -> int | None:
        """The last batch written in full."""
        return self._attempts(spark).agg(F.max("_batch")).first()[0]

    def read(self, spark: SparkSession, folders: Iterable[str] = ()) -> DataFrame:
        """All rows of complete batches, or those in some partition folders."""
        found = spark.read.option("basePath", self.rows).parquet(*(list(folders) or [self.rows]))
        return found.join(F.broadcast(self._attempts(spark)), ["_batch", "_attempt"], "left_semi").drop("_batch", "_attempt")

    def _attempts(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.record).groupBy("_batch").agg(F.max("_attempt").alias("_attempt"))
