"""Character k-grams as Column expressions.

One regular-expression scan yields every overlapping substring of ``k`` code
points: a lookahead captures the next ``k`` characters at each position and a
single ``.`` then advances one code point, so surrogate pairs are never split
and the cost is linear in the text length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def kgram_pattern(k: int) -> str:
    if k < 1:
        raise ValueError("k must be at least 1")
    return "(?s)(?=(.{%d}))." % k


def char_kgrams(text: Column, k: int = 2) -> Column:
    """Array of the overlapping length-``k`` substrings of ``text``, in order.

    A non-empty text shorter than ``k`` gives itself as its only gram; an
    empty or null text gives none.
    """
    grams = F.regexp_extract_all(text, F.lit(kgram_pattern(k)), 1)
    n = F.char_length(text)
    return (
        F.when(text.isNull() | (n == 0), F.array().cast("array<string>"))
        .when(n < k, F.array(text))
        .otherwise(grams)
    )
