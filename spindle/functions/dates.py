"""Day-first week text to dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spindle.functions.numbers import trim_space

# Day and month with one or two digits, a four-digit year.
WEEK_TEXT_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def week_date(text: Column) -> Column:
    """``d/M/yyyy`` text (padded or not, whitespace around ignored) as a date; null if invalid."""
    body = trim_space(text)
    return F.when(body.rlike(WEEK_TEXT_PATTERN), F.try_to_date(body, "d/M/yyyy"))
