"""Reproducible pseudo-random splits.

A row's uniform number is the first 32 bits of ``md5("<seed>:<key>")`` over
2^32.  It depends only on the seed and the row's key, never on partitioning,
ordering or the run, so a split can be recomputed anywhere (and by any engine
with MD5) with identical membership.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLIT_NAMES = ("train", "validation", "test")


def hash_uniform(seed: int, *keys: Column) -> Column:
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(4294967296.0)


def weighted_split(
    df: DataFrame,
    weights: Sequence[float] = (0.8, 0.1, 0.1),
    names: Sequence[str] = SPLIT_NAMES,
    seed: int = 42,
    key: str = "row_id",
    column: str = "split",
) -> DataFrame:
    """Assign each row to one named split with the given weights."""
    total = float(sum(weights))
    u = hash_uniform(seed, F.col(key))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = None
    for name, bound in zip(names[:-1], bounds):
        expr = F.when(u < bound, F.lit(name)) if expr is None else expr.when(u < bound, F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(column, expr)


def fold_column(df: DataFrame, folds: int = 3, seed: int = 7, key: str = "row_id") -> DataFrame:
    """Integer fold in [0, folds) from a seed independent of the split's."""
    fold = F.least(F.floor(hash_uniform(seed, F.col(key)) * folds), F.lit(folds - 1)).cast("int")
    return df.withColumn("fold", fold)


def _times(count: Column, fraction: float) -> Column:
    """Exact ``count * fraction`` in decimal arithmetic (no binary rounding at the cut)."""
    return count.cast("decimal(20,0)") * F.lit(str(fraction)).cast("decimal(20,10)")


def shuffled_rank(df: DataFrame, group: Sequence[str], keys: Sequence[str], seed: int = 42) -> DataFrame:
    """Per group: ``_rank`` in hash order (ties by keys) and the group size ``_size``."""
    u = hash_uniform(seed, *[F.col(c) for c in (*group, *keys)])
    w = Window.partitionBy(*group).orderBy(u, *keys)
    return df.withColumns(
        {
            "_rank": F.row_number().over(w),
            "_size": F.count(F.lit(1)).over(Window.partitionBy(*group)),
        }
    )


def holdout_split(
    df: DataFrame,
    group: Sequence[str],
    keys: Sequence[str],
    test_fraction: float = 0.2,
    seed: int = 42,
    shuffle: bool = True,
) -> DataFrame:
    """Exactly ceil(test_fraction * n) rows of each group are 'test', the rest 'train'.

    Without ``shuffle`` the test rows are the last ones in the order of ``keys``, so that
    overlapping windows of a series don't mix across the split.
    """
    if shuffle:
        ranked = shuffled_rank(df, group, keys, seed)
    else:
        last_first = Window.partitionBy(*group).orderBy(*[F.col(c).desc() for c in keys])
        size = F.count(F.lit(1)).over(Window.partitionBy(*group))
        ranked = df.withColumns({"_rank": F.row_number().over(last_first), "_size": size})
    n_test = F.ceil(_times(F.col("_size"), test_fraction))
    return ranked.withColumn(
        "split", F.when(F.col("_rank") <= n_test, "test").otherwise("train")
    ).drop("_rank", "_size")


def holdout_and_validation_split(
    df: DataFrame,
    group: Sequence[str],
    keys: Sequence[str],
    test_fraction: float = 0.2,
    validation_fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """'test' as in :func:`holdout_split`; of the other m rows, in the same order,
    the first floor((1 - validation_fraction) * m) are 'fit', the rest 'validation'."""
    ranked = shuffled_rank(df, group, keys, seed)
    n_test = F.ceil(_times(F.col("_size"), test_fraction))
    m = F.col("_size") - n_test
    n_fit = F.floor(_times(m, round(1.0 - validation_fraction, 10)))
    r = F.col("_rank") - n_test
    split = (
        F.when(F.col("_rank") <= n_test, "test").when(r <= n_fit, "fit").otherwise("validation")
    )
    return ranked.withColumn("split", split).drop("_rank", "_size")
