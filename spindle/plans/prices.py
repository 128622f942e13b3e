"""Price-record jobs over the ``price_weeks`` table of a data folder:
the current table, audits, series preparation and training windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindle.operators import prices as PR
from spindle.operators import splits as SP
from spindle.operators import timeseries as TS
from spindle.sources import read_price_weeks
from spindle.workspace import latest_snapshot, materialize, run_dir, write_snapshot

SPLIT_SEED = 42
TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.2


def upsert_price_table(
    spark: SparkSession, records: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Merge ``records`` into the current table at ``table_path``; quarantine bad weeks.

    The newest complete snapshot of the table is merged with the records and
    written as a new snapshot, so the merge never reads what it writes, an
    interrupted run leaves the previous snapshot current, and rerunning with
    the same records gives the same table.
    """
    write_snapshot(PR.invalid_week_records(records), quarantine_path)
    previous = latest_snapshot(spark, table_path)
    current = spark.read.parquet(previous) if previous else None
    folder = write_snapshot(PR.merge_current(current, records), table_path)
    return spark.read.parquet(folder)


def current_prices(records: DataFrame) -> DataFrame:
    """The current table computed directly from all records."""
    return PR.latest_per_week(PR.with_week_date(records))


def price_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all records into a fresh current table (latest publication per market and week)."""
    out = run_dir(spark, "price_history_upsert")
    return upsert_price_table(
        spark, read_price_weeks(spark, data_dir), f"{out}/current", f"{out}/quarantine"
    )


def parse_week_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week text of every record read as a date (null when invalid)."""
    return PR.parse_week_dates(read_price_weeks(spark, data_dir))


def price_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: records, double loads, weeks and weeks revised after publication."""
    return PR.revision_audit(read_price_weeks(spark, data_dir))


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered series rows: current records without a null feature or target."""
    return PR.order_series(PR.series_rows(current_prices(read_price_weeks(spark, data_dir))))


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every series row in its market by week."""
    return series(spark, data_dir).select("market", "week_date", "position")


def price_week_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: first and last week, weeks present and missing, longest gap."""
    return PR.week_gaps(PR.series_rows(current_prices(read_price_weeks(spark, data_dir))))


SCALED_COLUMNS = [*TS.FEATURES, *TS.TARGETS]


def scaled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series rows with feature and target columns min-max scaled per market."""
    return TS.minmax_scale(series(spark, data_dir), SCALED_COLUMNS)


def scale_and_keep(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Scaled series rows, and each market's minimum and maximum per column as a written table."""
    rows = series(spark, data_dir)
    stats = materialize(spark, TS.minmax_stats(rows, SCALED_COLUMNS), "scaling_statistics")
    return TS.minmax_scale(rows, SCALED_COLUMNS).select("market", "week_date", *SCALED_COLUMNS), stats


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled feature and target columns per series row; the statistics for the inverse are written."""
    return scale_and_keep(spark, data_dir)[0]


def minmax_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled values returned to original units with each market's stored min and max."""
    scaled, stats = scale_and_keep(spark, data_dir)
    return TS.minmax_inverse(scaled, stats, SCALED_COLUMNS)


def select_features_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled rows as a feature array and a target array."""
    arrays = TS.feature_target_arrays(scaled_series(spark, data_dir))
    return arrays.select("market", "week_date", "features", "targets")


def _arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.feature_target_arrays(scaled_series(spark, data_dir))


def sliding_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training windows: each row's targets with the previous 30 rows' features."""
    return TS.sliding_windows(_arrays(spark, data_dir))


def future_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs for forecast steps 1 to 365 per market."""
    return TS.future_windows(_arrays(spark, data_dir))


def split_windows(windows: DataFrame) -> DataFrame:
    """'test', 'fit' or 'validation' for each window, reproducibly per market."""
    return SP.holdout_and_validation_split(
        windows, ["market"], ["target_week"], TEST_FRACTION, VALIDATION_FRACTION, SPLIT_SEED
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly ceil(20%) of each market's windows as test, reproducibly shuffled."""
    windows = sliding_sequences(spark, data_dir).select("market", "target_week")
    return SP.holdout_split(windows, ["market"], ["target_week"], TEST_FRACTION, SPLIT_SEED).select(
        "market", "target_week", "split"
    )


def tail_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test as in holdout_split; the rest fit and validation (last 20% in shuffled order)."""
    windows = sliding_sequences(spark, data_dir).select("market", "target_week")
    return split_windows(windows).select("market", "target_week", "split")
