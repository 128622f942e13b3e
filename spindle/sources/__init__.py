"""Readers with explicit schemas for the raw inputs of the three jobs."""

from spindle.sources.tables import (
    ACCESS_LINES_SCHEMA,
    POINT_LINES_SCHEMA,
    PRICE_WEEKS_SCHEMA,
    read_access_lines,
    read_point_lines,
    read_price_weeks,
    table_path,
)
from spindle.sources.text_files import scan_text_lines
from spindle.sources.price_csv import MARKET_FILE_HEADERS, PRICE_CSV_HEADERS, load_market_files, scan_price_csv

__all__ = [
    "ACCESS_LINES_SCHEMA",
    "POINT_LINES_SCHEMA",
    "PRICE_WEEKS_SCHEMA",
    "MARKET_FILE_HEADERS",
    "PRICE_CSV_HEADERS",
    "load_market_files",
    "read_access_lines",
    "read_point_lines",
    "read_price_weeks",
    "scan_price_csv",
    "scan_text_lines",
    "table_path",
]
