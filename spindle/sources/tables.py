"""Parquet tables delivered by the log shipper and the data publishers.

Every reader passes an explicit schema, so a file with an unexpected layout
fails at read time instead of silently changing types, and Spark never has to
infer anything from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One delivered log line; replays repeat the whole row, line_id included.
ACCESS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# One line of a headerless "label,f1,...,fd" text file.
POINT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# One published weekly price record of a market.
PRICE_WEEKS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("market", T.StringType()),
        T.StructField("week", T.StringType()),
        T.StructField("exchange_rate_to_eur", T.DoubleType()),
        T.StructField("unleaded_95", T.DoubleType()),
        T.StructField("automotive_diesel", T.DoubleType()),
        T.StructField("heating_gas_oil", T.DoubleType()),
        T.StructField("fuel_oil_low_sulphur", T.DoubleType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ACCESS_LINES_SCHEMA).parquet(table_path(data_dir, "access_lines"))


def read_point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(POINT_LINES_SCHEMA).parquet(table_path(data_dir, "point_lines"))


def read_price_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PRICE_WEEKS_SCHEMA).parquet(table_path(data_dir, "price_weeks"))
