"""Streaming access-log ingest and running reports.

Lines arrive as Parquet files of delivered-line rows, in any order.  A replay
repeats the whole row, ``received_at`` included.  Each job therefore keeps a
ledger of the line ids it has taken, partitioned by arrival date, and a batch is
compared with the dates it holds alone.  However late a line comes, it is taken
once; no streaming state is kept and nothing expires.

A batch writes its output below its own number.  If it is retried after a stop, it
sees only what earlier batches took and writes a newer snapshot, which readers
prefer.  Nothing written is changed or removed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spindle.functions import logs as L
from spindle.operators import weblog as W
from spindle.operators.ranking import top_k
from spindle.sources import ACCESS_LINES_SCHEMA
from spindle.streaming.tables import AppendTable, Ledger
from spindle.workspace import latest_snapshot, subfolders, write_snapshot

FILES_PER_BATCH = 1000


def line_stream(spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Delivered lines, up to ``files_per_batch`` new files in each micro-batch."""
    return (
        spark.readStream.schema(ACCESS_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def with_fresh_lines(batch: DataFrame, batch_id: int, ledger: Ledger, use: Callable[[DataFrame], None]) -> None:
    """Call ``use`` with the lines of a batch that no earlier batch took, then enter them in the ledger."""
    arrived = F.coalesce(F.to_date("received_at"), F.lit("1970-01-01").cast("date"))
    rows = batch.dropDuplicates(["line_id"]).withColumn("arrival_date", arrived)
    dates = [r[0] for r in batch.select(arrived).distinct().collect()]
    known = ledger.taken(batch.sparkSession, dates, before=batch_id)
    if known is not None:
        rows = rows.join(known, "line_id", "left_anti")
    rows = rows.persist()
    try:
        use(rows.drop("arrival_date"))
        ledger.enter(rows, batch_id)
    finally:
        rows.unpersist()


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append parsed, de-duplicated requests to a table partitioned by event date."""
    table, ledger = AppendTable(f"{table_path}/requests"), Ledger(f"{table_path}/ledger")

    def take(batch: DataFrame, batch_id: int) -> None:
        with_fresh_lines(batch, batch_id, ledger, lambda lines: table.write(
            W.with_log_fields(lines).select(*W.INGEST_COLUMNS), batch_id, ["event_date"]
        ))

    lines = line_stream(spark, source_dir, files_per_batch)
    writer = lines.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(take)
    return _trigger(writer, available_now, interval).start()


def read_ingest_table(spark: SparkSession, table_path: str) -> DataFrame:
    """All requests taken so far."""
    return AppendTable(f"{table_path}/requests").read(spark).select(*W.INGEST_COLUMNS)


@dataclass(frozen=True)
class Measure:
    """A running value: how rows give it, and how two of them combine."""

    of_rows: Column
    combine: Callable[[str], Column]


class RunningTable:
    """Totals per key.  Each batch writes the new totals; the latest batch holds the current ones."""

    def __init__(self, path: str, keys: Sequence[str], measures: dict[str, Measure]):
        self.path, self.ledger = f"{path}/totals", Ledger(f"{path}/ledger")
        self.keys, self.measures = list(keys), measures

    def _latest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        written = [int(name.removeprefix("batch=")) for name in subfolders(spark, self.path)]
        for batch in sorted((b for b in written if before is None or b < before), reverse=True):
            folder = latest_snapshot(spark, f"{self.path}/batch={batch}")
            if folder:
                return spark.read.parquet(folder).select(*self.keys, *self.measures)
        return None

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Add new lines to the totals of the batch before."""
        new = lines.groupBy(*self.keys).agg(*(m.of_rows.alias(name) for name, m in self.measures.items()))
        before = self._latest(lines.sparkSession, before=batch_id)
        if before is not None:
            new = new.union(before).groupBy(*self.keys).agg(*(m.combine(name).alias(name) for name, m in self.measures.items()))
        write_snapshot(new, f"{self.path}/batch={batch_id}")

    def current(self, spark: SparkSession) -> DataFrame:
        return self._latest(spark)


def start_running_aggregate(
    spark: SparkSession,
    source_dir: str,
    table: RunningTable,
    checkpoint_path: str,
    where: Column | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the measures of ``table`` over all distinct lines that fit ``where``."""

    def take(batch: DataFrame, batch_id: int) -> None:
        def add(lines: DataFrame) -> None:
            rows = W.with_log_fields(lines).withColumn("hour", L.utc_hour(F.col("event_time")))
            table.add(rows if where is None else rows.where(where), batch_id)

        with_fresh_lines(batch, batch_id, table.ledger, add)

    lines = line_stream(spark, source_dir, files_per_batch)
    writer = lines.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(take)
    return _trigger(writer, available_now, interval).start()


def _count(condition: Column | None = None) -> Measure:
    return Measure(F.count(F.lit(1)) if condition is None else F.count_if(condition), F.sum)


def _total_bytes() -> Measure:
    # wider than bigint, so that no sum of sizes stops the stream
    return Measure(F.sum(F.col("bytes").cast("decimal(38,0)")), lambda name: F.sum(name).cast("decimal(38,0)"))


def start_status_counts(spark, source_dir, table_path, checkpoint_path, **kw) -> tuple[StreamingQuery, RunningTable]:
    table = RunningTable(table_path, ["status"], {"requests": _count()})
    return start_running_aggregate(spark, source_dir, table, checkpoint_path, **kw), table


def status_counts(spark: SparkSession, table: RunningTable) -> DataFrame:
    return table.current(spark).select("status", "requests")


def start_hourly_traffic(spark, source_dir, table_path, checkpoint_path, **kw) -> tuple[StreamingQuery, RunningTable]:
    table = RunningTable(table_path, ["hour"], {
        "requests": _count(), "bytes": _total_bytes(),
        "errors": _count(F.col("status") != 200), "not_found": _count(F.col("status") == 404),
    })
    return start_running_aggregate(spark, source_dir, table, checkpoint_path, **kw), table


def hourly_traffic(spark: SparkSession, table: RunningTable) -> DataFrame:
    return table.current(spark).select(
        "hour", "requests", F.col("bytes").try_cast("bigint").alias("bytes"), "errors", "not_found"
    )


def start_not_found_path_counts(
    spark, source_dir, table_path, checkpoint_path, status: int = 404, **kw
) -> tuple[StreamingQuery, RunningTable]:
    table = RunningTable(table_path, ["path"], {"not_found": _count()})
    where = F.col("status") == status
    return start_running_aggregate(spark, source_dir, table, checkpoint_path, where=where, **kw), table


def top_not_found_paths(spark: SparkSession, table: RunningTable, limit: int = 20) -> DataFrame:
    counts = table.current(spark).select("path", "not_found")
    return top_k(counts, limit, F.col("not_found").desc(), F.col("path").asc())


def start_content_size_stats(spark, source_dir, table_path, checkpoint_path, **kw) -> tuple[StreamingQuery, RunningTable]:
    table = RunningTable(table_path, [], {
        "min_bytes": Measure(F.min("bytes"), F.min), "max_bytes": Measure(F.max("bytes"), F.max),
        "sum_bytes": _total_bytes(), "lines": _count(),
    })
    return start_running_aggregate(spark, source_dir, table, checkpoint_path, **kw), table


def content_size_stats(spark: SparkSession, table: RunningTable) -> DataFrame:
    average = F.col("sum_bytes").cast("double") / F.col("lines")
    return table.current(spark).select("min_bytes", "max_bytes", average.alias("avg_bytes"))


def start_hourly_traffic_watermark(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    lateness: str = "2 hours",
    files_per_batch: int = 1,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Hourly event-time request counts, each hour emitted once it is closed.

    The watermark on event time trails the newest event seen by ``lateness``;
    an hour is emitted and its state released once the watermark passes its
    end.  A line is dropped as late when it is older than the watermark of the
    previous micro-batch (Spark's rule with chained stateful operators), so a
    line is never dropped while its hour is still open.  Lines without an
    event time are not counted.
    """
    lines = line_stream(spark, source_dir, files_per_batch)
    parsed = lines.withColumn("event_time", L.event_time(L.time_text(F.col("line"))))
    rows = (
        parsed.where(F.col("event_time").isNotNull())
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["line_id"])
    )
    counts = rows.groupBy(F.window("event_time", "1 hour")).agg(F.count(F.lit(1)).alias("requests"))
    out = counts.select(F.col("window.start").alias("hour"), "requests")
    writer = (
        out.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
    )
    return _trigger(writer, available_now, interval).start()
