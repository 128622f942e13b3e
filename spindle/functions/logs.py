"""Common Log Format field extraction as Column expressions.

Each field is group 1 of the first match of its own pattern, so one broken
field never hides the others.  Java regular expressions give the intended
rules: ``\\s``/``\\S``/``\\w``/``\\d`` are ASCII classes, ``.`` stops at line
terminators and ``$`` also matches before one final line terminator.  A field
that does not match takes its sentinel: ``'0'`` for text, ``0`` for numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field patterns (group 1 is the value), in log field order.
HOST_PATTERN = r"^(\S+)\s"
TIME_PATTERN = r"^.*\[(\d{2}/\w{3}/\d{4}(?::\d{2}){3} [+-]\d{4})\]"
PATH_PATTERN = r"^.*\"\w+\s+(\S+).*\""
STATUS_PATTERN = r"^.*\"\s+(\S+)"
BYTES_PATTERN = r"\s(\d+)$"

FIELD_PATTERNS = {
    "host": HOST_PATTERN,
    "time": TIME_PATTERN,
    "path": PATH_PATTERN,
    "status": STATUS_PATTERN,
    "bytes": BYTES_PATTERN,
}

TEXT_SENTINEL = "0"
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _group(line: Column, pattern: str) -> Column:
    # regexp_extract gives '' when nothing matches; every group here is non-empty.
    return F.nullif(F.regexp_extract(line, pattern, 1), F.lit(""))


def _stated_integer(text: Column, sql_type: str) -> Column:
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(sql_type))


def _integer(text: Column, sql_type: str) -> Column:
    return F.coalesce(_stated_integer(text, sql_type), F.lit(0).cast(sql_type))


def host(line: Column) -> Column:
    return F.coalesce(_group(line, HOST_PATTERN), F.lit(TEXT_SENTINEL))


def time_text(line: Column) -> Column:
    return F.coalesce(_group(line, TIME_PATTERN), F.lit(TEXT_SENTINEL))


def stated_path(line: Column) -> Column:
    """The requested path; null when the line has none."""
    return _group(line, PATH_PATTERN)


def path(line: Column) -> Column:
    return F.coalesce(stated_path(line), F.lit(TEXT_SENTINEL))


def section(path_col: Column) -> Column:
    """The first folder of a path without its query, or ``/`` for a page at the top; null for no path."""
    bare = F.substring_index(path_col, "?", 1)
    return F.when(bare.rlike("^/[^/]*/"), F.regexp_extract(bare, "^/([^/]*)/", 1)).when(path_col.isNotNull(), F.lit("/"))


def status(line: Column) -> Column:
    """HTTP status as int; 0 when unmatched, not an integer or out of range."""
    # An unmatched pattern extracts '', which is not an integer either.
    return _integer(F.regexp_extract(line, STATUS_PATTERN, 1), "int")


def stated_bytes(line: Column) -> Column:
    """Response size as bigint; null when the line states none that can be read."""
    return _stated_integer(F.regexp_extract(line, BYTES_PATTERN, 1), "bigint")


def content_bytes(line: Column) -> Column:
    """Response size as bigint; 0 when unmatched or out of range."""
    return _integer(F.regexp_extract(line, BYTES_PATTERN, 1), "bigint")


def fails(line: Column, field: str) -> Column:
    """True when ``field``'s pattern finds no match in the line."""
    return ~line.rlike(FIELD_PATTERNS[field])


def event_time(time_text_col: Column) -> Column:
    """The instant a time text names, its UTC offset applied; null if invalid."""
    return F.try_to_timestamp(time_text_col, F.lit(TIME_FORMAT))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_monday(ts: Column) -> Column:
    """The Monday of an instant's week, in UTC."""
    return F.to_date(F.date_trunc("week", utc_date(ts)))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def log_fields(line: Column) -> dict[str, Column]:
    """The five parsed fields of a log line, by output column name."""
    return {
        "host": host(line),
        "time_text": time_text(line),
        "path": path(line),
        "status": status(line),
        "bytes": content_bytes(line),
    }
