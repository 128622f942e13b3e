"""Validation and parsing of comma-separated numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.  Words such as NaN, n/a or ? do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trim_space(text: Column) -> Column:
    """Remove ASCII whitespace at both ends."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def csv_fields(line: Column) -> Column:
    """Trimmed fields of a line: trim, drop one trailing comma, split at commas."""
    body = F.regexp_replace(trim_space(line), r",\z", "")
    return F.transform(F.split(body, ",", -1), trim_space)


def all_decimal(fields: Column) -> Column:
    return F.forall(fields, lambda f: f.rlike(DECIMAL_PATTERN))


def as_doubles(fields: Column) -> Column:
    return F.transform(fields, lambda f: f.try_cast("double"))


def all_finite(values: Column) -> Column:
    return F.forall(
        values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    )
