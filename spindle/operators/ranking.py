"""Top-k helpers.

``top_k`` is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: every task keeps its own best k rows and only those
reach the final merge, so there is no full sort of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    return df.orderBy(*order).limit(k)


def with_rank(df: DataFrame, k: int, *order: Column, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a gap-free 1-based rank column.

    Ranks are numbered after the cut: the window below sees at most ``k`` rows,
    so its single partition is bounded by ``k`` whatever the input size.
    """
    cut = top_k(df, k, *order)
    return cut.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), *df.columns)


def smallest_distinct(
    df: DataFrame, order: Sequence[str], k: int, group: Sequence[str] = ()
) -> DataFrame:
    """The ``k`` smallest distinct ``order`` tuples (per ``group``), exactly.

    A first pass deals the tuples into hash buckets and keeps the least of each.  The ``k``-th least of these
    bounds the answer, since ``k`` different tuples lie at or below it.  A second pass reads what lies
    within the bound: the answer and few others, whose copies collapse in each task.  Order columns must be
    non-null, and groups few, as their bounds are broadcast; text compares in code-point order.
    """
    group, order = list(group), list(order)
    rows = df.select(*group, *order)
    buckets = 4 * k
    row, bucket = F.struct(*order), F.pmod(F.xxhash64(*order), F.lit(buckets))
    least = F.array_compact(F.array(*(f"_least{i}" for i in range(buckets))))
    bounds = (
        rows.groupBy(*group)
        .agg(*(F.min(F.when(bucket == i, row)).alias(f"_least{i}") for i in range(buckets)))
        .select(*group, F.get(F.sort_array(least), F.lit(k - 1)).alias("_bound"))
    )
    near = rows.join(F.broadcast(bounds), group) if group else rows.crossJoin(F.broadcast(bounds))
    near = near.where(F.col("_bound").isNull() | (row <= F.col("_bound"))).select(*group, *order).distinct()
    if not group:
        return top_k(near, k, *[F.col(c).asc() for c in order])
    w = Window.partitionBy(*group).orderBy(*order)
    return near.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")
