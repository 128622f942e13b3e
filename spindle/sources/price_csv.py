"""Weekly price CSV files with human-readable headers.

Publishers write headers such as ``Unleaded 95 (€/1000L) (I)``, and not every
file has the same columns in the same order.  The reader takes each file's own
header, maps it to column names and reads files of equal headers together with
an explicit schema.  Empty cells and columns that a file lacks read as null.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.functions.dates import week_date
from spindle.sources.tables import PRICE_WEEKS_SCHEMA

# Header text written by the publisher for each column of price_weeks.
PRICE_CSV_HEADERS = {
    "Record Id": "row_id",
    "Market Code": "market",
    "Week (d/m/yyyy)": "week",
    "ExchangeRate To € (%)": "exchange_rate_to_eur",
    "Unleaded 95 (€/1000L) (I)": "unleaded_95",
    "Automotive Diesel (€/1000L) (I)": "automotive_diesel",
    "Heating Gas Oil (€/1000L) (II)": "heating_gas_oil",
    "Fuel Oil - Sulphur < 1% (€/1000Kg) (III)": "fuel_oil_low_sulphur",
    "Published At (UTC)": "published_at",
}

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _files_by_header(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """Files grouped by the names in their first line; files without a line are left out.

    Tasks pick the first lines, so a folder of many small files doesn't keep the driver busy file by file.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value", F.monotonically_increasing_id().alias("seq")
    )
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "seq").alias("line"))
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, line in sorted(first.collect()):
        groups.setdefault(tuple(h.strip() for h in next(csv.reader([line.lstrip("\ufeff")]), [])), []).append(unquote(file))
    return groups


def folder_value(file_uri: Column, name: str) -> Column:
    """The text ``v`` of the folder ``name=v`` that a file lies in, exactly as Spark was given it when writing."""
    def unescaped(text: Column) -> Column:
        return F.url_decode(F.regexp_replace(text, r"\+", "%2B"))

    # the file's address escapes the folder's name, which escapes the value
    return unescaped(unescaped(F.regexp_extract(file_uri, f"/{name}=([^/]*)/[^/]*$", 1)))


def scan_price_csv(
    spark: SparkSession,
    folder: str,
    headers: dict[str, str] | None = None,
    schema: T.StructType = PRICE_WEEKS_SCHEMA,
    folder_column: str | None = None,
) -> DataFrame:
    """Read every CSV file of ``folder`` as rows of ``schema``.

    ``headers`` maps header text to column names of ``schema`` (default
    :data:`PRICE_CSV_HEADERS`).  A header that is missing from the map or stands
    twice in a file is an error that names both.  ``folder_column`` is a text column that comes from the
    folder ``<folder_column>=<value>`` of each file instead of its lines.
    """
    headers = headers or PRICE_CSV_HEADERS
    types = {f.name: f.dataType for f in schema.fields}
    parts = []
    for names, files in _files_by_header(spark, folder).items():
        unknown = [h for h in names if h not in headers or names.count(h) > 1]
        if unknown:
            raise ValueError(f"unknown or repeated CSV headers {unknown} in {files[0]}")
        present = [headers[h] for h in names]
        rows = (
            spark.read.schema(T.StructType([T.StructField(c, types[c]) for c in present]))
            .option("header", "true")
            .option("enforceSchema", "true")
            .option("encoding", "UTF-8")
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("mode", "FAILFAST")
            .csv(files)
        )
        if folder_column:
            rows = rows.withColumn(folder_column, folder_value(F.col("_metadata.file_path"), folder_column))
        parts.append(rows.select([
            F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in types.items()
        ]))
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


# Header text of the files that hold one market each.
MARKET_FILE_HEADERS = {
    "Date": "week",
    "ExchangeRateTo €": "exchange_rate_to_eur",
    "Unleaded 95 OCT (€/1000L) (I)": "unleaded_95",
    "Automotive Diesel (€/1000L) (I)": "automotive_diesel",
    "Heating gas oil (€/1000L) (II)": "heating_gas_oil",
    "Fuel oil - Sulphur less than 1% (€/1000Kg) (III)": "fuel_oil_low_sulphur",
}


def load_market_files(spark: SparkSession, folder: str) -> DataFrame:
    """One price table from a folder of files that hold one market each, in ``market=<code>`` folders.

    Every file has its own order of columns.  ``week_date`` is the date of a row, null if it is none.
    """
    schema = T.StructType([PRICE_WEEKS_SCHEMA["market"], *[PRICE_WEEKS_SCHEMA[c] for c in MARKET_FILE_HEADERS.values()]])
    rows = scan_price_csv(spark, folder, MARKET_FILE_HEADERS, schema, folder_column="market")
    return rows.select("market", week_date(F.col("week")).alias("week_date"), *list(MARKET_FILE_HEADERS.values())[1:])
