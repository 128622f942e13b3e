"""Continuous upsert of published price records into the current price table.

The table holds the latest publication per market and week (ties to the larger ``row_id``), in a folder per year.
A batch reads the years that its records touch, merges them and writes these years anew as its own version;
readers take each year's last complete version.  A batch retried after a stop merges into the
versions before it, so nothing is lost or doubled, and an older publication that arrives later never
replaces a newer one.  Records without a valid week go to a quarantine table.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spindle.operators import prices as PR
from spindle.sources import PRICE_WEEKS_SCHEMA
from spindle.streaming.tables import AppendTable
from spindle.workspace import subfolders


def _versions(spark: SparkSession, table: AppendTable, upto: int, years: Collection[int] | None = None) -> list[str]:
    """The folder of each year's last version written by batch ``upto`` or one before."""
    folders = []
    for year in subfolders(spark, table.rows):
        if year.startswith("week_year=") and (years is None or year in {f"week_year={y}" for y in years}):
            written = [int(name.removeprefix("version=")) for name in subfolders(spark, f"{table.rows}/{year}")]
            folders += [f"{table.rows}/{year}/version={v}" for v in sorted(written) if v <= upto][-1:]
    return folders


def merge_batch(batch: DataFrame, batch_id: int, table_path: str, quarantine_path: str) -> None:
    """Upsert the records of a batch into the current table."""
    spark, table = batch.sparkSession, AppendTable(table_path)
    batch = batch.persist()
    try:
        AppendTable(quarantine_path).write(PR.invalid_week_records(batch), batch_id)
        year = F.year("week_date").alias("week_year")
        years = [r[0] for r in PR.with_week_date(batch).where("week_date IS NOT NULL").select(year).distinct().collect()]
        folders = _versions(spark, table, batch_id - 1, years)
        merged = PR.merge_current(table.read(spark, folders) if folders else None, batch)
        table.write(merged.select("*", year, F.lit(batch_id).alias("version")), batch_id, ["week_year", "version"])
    finally:
        batch.unpersist()


def start_price_upsert(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    records = (
        spark.readStream.schema(PRICE_WEEKS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )
    writer = records.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda df, batch_id: merge_batch(df, batch_id, table_path, quarantine_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_current_prices(spark: SparkSession, table_path: str) -> DataFrame:
    """The current table: the latest publication per market and week."""
    table = AppendTable(table_path)
    folders = _versions(spark, table, table.last_batch(spark))
    if not folders:
        return PR.merge_current(None, spark.createDataFrame([], PRICE_WEEKS_SCHEMA))
    return table.read(spark, folders).select(*PR.CURRENT_COLUMNS)


def read_price_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Records that no week could be read from, with the reason."""
    return AppendTable(quarantine_path).read(spark)
