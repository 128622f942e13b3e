"""Order-dependent sequence operators over keyed tables.

A sequence is the rows of one key ordered by explicit columns.  Keys may be
very unequal in size (one proxy host can send a large share of all requests),
so no operator here puts a whole key into one task:

* ``penultimate_by_key`` is a limited window (``row_number <= 2``), planned
  with a partial group limit before the shuffle.
* ``collapse_runs`` splits each key's sequence into ordered chunks (by a
  caller-supplied monotone bucket, e.g. event hour), works inside each chunk,
  and stitches chunks together with a small per-chunk summary holding the
  chunk's size and last value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindle.functions.text import char_kgrams
from spindle.operators.ranking import top_k


def penultimate_by_key(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The second-to-last row of each key's sequence; keys with one row give none."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    return ranked.where(F.col("_rn") == 2).select(key, *columns)


def collapse_runs(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    chunk: Column,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Drop rows whose ``value`` equals the previous row's value in the key's sequence.

    ``chunk`` must not decrease along ``order`` within a key.  Output keeps
    ``key``, ``position`` (1-based place in the full sequence), ``value`` and
    ``columns``.  Adjacent nulls form one run.

    One shuffle by ``(key, chunk)`` feeds a window that numbers rows inside
    each chunk and marks its last row; the last rows form the chunk summary
    (size and last value, one row per chunk), whose running sums give each
    chunk's offset and predecessor value.
    """
    base = df.withColumn("_chunk", chunk)
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(*order)
    whole_chunk = Window.partitionBy(key, "_chunk")
    local = base.withColumns(
        {
            "_local": F.row_number().over(in_chunk),
            "_prev_local": F.lag(value).over(in_chunk),
            "_n": F.count(F.lit(1)).over(whole_chunk),
        }
    )
    chunks = Window.partitionBy(key).orderBy("_chunk")
    before = chunks.rowsBetween(Window.unboundedPreceding, -1)
    summary = local.where(F.col("_local") == F.col("_n")).select(
        key,
        "_chunk",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.lag(value).over(chunks).alias("_prev_chunk"),
    )
    joined = local.join(summary, [key, "_chunk"])
    position = F.col("_offset") + F.col("_local")
    prev = F.when(F.col("_local") == 1, F.col("_prev_chunk")).otherwise(F.col("_prev_local"))
    kept = joined.withColumn("position", position.cast("bigint")).where(
        (F.col("position") == 1) | ~F.col(value).eqNullSafe(prev)
    )
    return kept.select(key, "position", *columns, value)


def with_next(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str], chunk: Column) -> DataFrame:
    """Add ``next_<column>`` of each row's successor in the key's sequence; null for the last row.

    As in :func:`collapse_runs`, ``chunk`` cuts a sequence into parts that are ordered on their own; the last row of
    each takes its successor from a summary with the first row of every chunk.
    """
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(*order)
    row = F.struct(*columns)
    local = df.withColumn("_chunk", chunk).withColumns({"_next": F.lead(row).over(in_chunk), "_local": F.row_number().over(in_chunk)})
    following = F.lead("_row").over(Window.partitionBy(key).orderBy("_chunk"))
    summary = local.where("_local = 1").select(key, "_chunk", row.alias("_row")).select(key, "_chunk", following.alias("_after"))
    joined = local.join(summary, [key, "_chunk"]).withColumn("_next", F.coalesce("_next", "_after"))
    return joined.withColumns({f"next_{c}": F.col("_next")[c] for c in columns}).drop("_chunk", "_next", "_local", "_after")


def kgrams(df: DataFrame, text: str, k: int = 2, keys: Sequence[str] = ()) -> DataFrame:
    """One row per overlapping length-``k`` substring: ``keys, position, gram``."""
    return df.select(*keys, F.posexplode(char_kgrams(F.col(text), k)).alias("_pos", "gram")).select(
        *keys, (F.col("_pos") + 1).cast("int").alias("position"), "gram"
    )


def most_frequent_kgram(df: DataFrame, text: str, k: int = 2) -> DataFrame:
    """The commonest gram over all texts, counting every overlapping occurrence.

    Texts are counted first and each distinct text is split once, weighted by
    its count, so repeated texts cost one split.  Ties go to the smallest gram.
    """
    weights = df.groupBy(text).agg(F.count(F.lit(1)).alias("_n"))
    grams = weights.select(F.explode(char_kgrams(F.col(text), k)).alias("gram"), "_n")
    counts = grams.groupBy("gram").agg(F.sum("_n").cast("bigint").alias("occurrences"))
    return top_k(counts, 1, F.col("occurrences").desc(), F.col("gram").asc())


def sessionize(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreak: str,
    gap_seconds: int,
    chunk: Column,
) -> DataFrame:
    """Number each key's visits: a new session starts at a key's first row or after
    more than ``gap_seconds`` without a row.  Adds ``session`` (1-based).

    Like :func:`collapse_runs`, each key's sequence is cut into ordered chunks
    (``chunk`` must not decrease with time); one windowed pass per chunk gives
    the chunk summary (first and last time, sessions starting inside it), and
    running sums over the summaries stitch the chunks together.
    """
    gap = gap_seconds * 1_000_000
    base = df.withColumns({"_chunk": chunk, "_t": F.unix_micros(F.col(time_col))})
    in_chunk = Window.partitionBy(key, "_chunk").orderBy("_t", tiebreak)
    whole_chunk = Window.partitionBy(key, "_chunk")
    local = base.withColumns(
        {"_local": F.row_number().over(in_chunk), "_prev_t": F.lag("_t").over(in_chunk)}
    ).withColumn(
        "_inner_start", (F.col("_prev_t").isNotNull() & (F.col("_t") - F.col("_prev_t") > gap)).cast("int")
    ).withColumns(
        {
            "_first_t": F.min("_t").over(whole_chunk),
            "_last_t": F.max("_t").over(whole_chunk),
            "_inner_starts": F.sum("_inner_start").over(whole_chunk),
        }
    )
    chunks = Window.partitionBy(key).orderBy("_chunk")
    before = chunks.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("_last_t").over(chunks)
    summary = (
        local.where(F.col("_local") == 1)
        .select(key, "_chunk", "_first_t", "_last_t", "_inner_starts")
        .withColumn("_first_starts", (prev_last.isNull() | (F.col("_first_t") - prev_last > gap)).cast("int"))
        .withColumn("_chunk_starts", F.col("_first_starts") + F.col("_inner_starts"))
    )
    summary = summary.select(
        key,
        "_chunk",
        "_first_starts",
        F.coalesce(F.sum("_chunk_starts").over(before), F.lit(0)).alias("_offset"),
    )
    joined = local.join(summary, [key, "_chunk"])
    start = F.when(F.col("_local") == 1, F.col("_first_starts")).otherwise(F.col("_inner_start"))
    running = F.sum(start).over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    out = joined.withColumn("session", (F.col("_offset") + running).cast("bigint"))
    return out.drop(
        "_chunk", "_t", "_local", "_prev_t", "_inner_start", "_first_t", "_last_t", "_inner_starts",
        "_first_starts", "_offset",
    )
