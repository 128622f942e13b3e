"""Published weekly price records: week dates, the current table and audits.

A record is identified by ``row_id``; double loads repeat a whole row, and a
revision publishes the same market and week again under a new ``row_id`` with
a later ``published_at``.  The current table keeps, per market and week, the
record with the latest ``published_at`` (ties to the larger ``row_id``).  It
is an aggregate with a map-side partial step, so a market or week with very
many revisions collapses inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindle.functions.dates import week_date

PRICE_COLUMNS = [
    "exchange_rate_to_eur",
    "unleaded_95",
    "automotive_diesel",
    "heating_gas_oil",
    "fuel_oil_low_sulphur",
]
CURRENT_COLUMNS = ["market", "week_date", "row_id", *PRICE_COLUMNS, "published_at"]
SERIES_COLUMNS = ["exchange_rate_to_eur", "unleaded_95", "automotive_diesel", "heating_gas_oil"]


def with_week_date(records: DataFrame) -> DataFrame:
    return records.withColumn("week_date", week_date(F.col("week")))


def parse_week_dates(records: DataFrame) -> DataFrame:
    """One row per distinct ``row_id``: ``row_id, week, week_date`` (null when invalid)."""
    return (
        records.select("row_id", "week")
        .dropDuplicates(["row_id"])
        .select("row_id", "week", week_date(F.col("week")).alias("week_date"))
    )


def invalid_week_records(records: DataFrame) -> DataFrame:
    """Quarantine: records whose week text is not a valid date, with a reason."""
    return (
        with_week_date(records)
        .where(F.col("week_date").isNull())
        .drop("week_date")
        .dropDuplicates(["row_id"])
        .withColumn("reason", F.lit("invalid_week"))
    )


def latest_per_week(records: DataFrame) -> DataFrame:
    """Current row per ``(market, week_date)``: latest publication, ties to larger row_id.

    ``records`` needs a ``week_date`` column; rows where it is null are left out.
    """
    payload = F.struct(*[F.col(c) for c in CURRENT_COLUMNS if c not in ("market", "week_date")])
    rank = F.struct("published_at", "row_id")
    current = (
        records.where(F.col("week_date").isNotNull())
        .groupBy("market", "week_date")
        .agg(F.max_by(payload, rank).alias("_cur"))
    )
    return current.select("market", "week_date", "_cur.*").select(*CURRENT_COLUMNS)


def merge_current(current: DataFrame | None, records: DataFrame) -> DataFrame:
    """Upsert new records into a current table; an older publication never wins."""
    incoming = with_week_date(records).select(*CURRENT_COLUMNS)
    both = incoming if current is None else current.select(*CURRENT_COLUMNS).unionByName(incoming)
    return latest_per_week(both)


def revision_audit(records: DataFrame) -> DataFrame:
    """Per market: records, double loads, distinct weeks and weeks revised after publication."""
    ids = with_week_date(records).groupBy("market", "week_date", "row_id").agg(
        F.count(F.lit(1)).alias("copies")
    )
    weeks = ids.groupBy("market", "week_date").agg(
        F.sum("copies").alias("records"), F.count(F.lit(1)).alias("ids")
    )
    return weeks.groupBy("market").agg(
        F.sum("records").cast("bigint").alias("records"),
        (F.sum("records") - F.sum("ids")).cast("bigint").alias("double_loads"),
        F.count("week_date").alias("weeks"),
        F.count_if(F.col("week_date").isNotNull() & (F.col("ids") > 1)).alias("revised_weeks"),
    )


def series_rows(current: DataFrame) -> DataFrame:
    """Rows of the current table usable as series rows (no null feature or target)."""
    cond = None
    for c in SERIES_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return current.where(cond)


def order_series(series: DataFrame) -> DataFrame:
    """Add ``position``: 1-based rank by week within each market.

    A market holds one row per distinct week date, so one market's window is
    bounded by the number of weeks in the history, not by the table size.
    """
    w = Window.partitionBy("market").orderBy("week_date")
    return series.withColumn("position", F.row_number().over(w).cast("int"))


def week_gaps(series: DataFrame) -> DataFrame:
    """Per market: first and last week, weeks present, weeks missing on the 7-day grid,
    and the longest run of consecutive missing weeks."""
    bounds = Window.partitionBy("market")
    grid = series.select("market", "week_date").withColumn(
        "_first", F.min("week_date").over(bounds)
    ).withColumn("_offset", F.datediff("week_date", "_first"))
    on_grid = grid.where(F.col("_offset") % 7 == 0).withColumn("_k", (F.col("_offset") / 7).cast("bigint"))
    gaps = on_grid.withColumn(
        "_gap", F.col("_k") - F.lag("_k").over(Window.partitionBy("market").orderBy("_k")) - 1
    )
    grid_stats = gaps.groupBy("market").agg(
        F.count(F.lit(1)).alias("_present_on_grid"),
        F.coalesce(F.max("_gap"), F.lit(0)).alias("_inner_gap"),
        F.max("_k").alias("_max_k"),
    )
    spans = series.groupBy("market").agg(
        F.min("week_date").alias("first_week"),
        F.max("week_date").alias("last_week"),
        F.count(F.lit(1)).alias("weeks_present"),
    )
    out = spans.join(grid_stats, "market")
    grid_len = F.floor(F.datediff("last_week", "first_week") / 7) + 1
    return out.select(
        "market",
        "first_week",
        "last_week",
        F.col("weeks_present").cast("int").alias("weeks_present"),
        (grid_len - F.col("_present_on_grid")).cast("int").alias("weeks_missing"),
        F.greatest(F.col("_inner_gap"), grid_len - 1 - F.col("_max_k")).cast("int").alias("longest_gap"),
    )
