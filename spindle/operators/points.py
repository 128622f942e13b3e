"""Labeled points from headerless ``label,f1,...,fd`` lines.

Each line is classified once.  The expected width ``d`` is the feature count
of the first all-numeric line (smallest ``row_id``); it is a one-row
aggregate joined to every line, so it never travels through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.functions import numbers as N

REASONS = ["empty", "not_numeric", "wrong_width", "valid"]


def classify_lines(lines: DataFrame) -> DataFrame:
    """``row_id, line, label, features, n_features, d, reason`` for every line."""
    fields = N.csv_fields(F.col("line"))
    staged = lines.select(
        "row_id",
        "line",
        (N.trim_space(F.col("line")) == "").alias("_empty"),
        fields.alias("_fields"),
    ).withColumn("_values", N.as_doubles(F.col("_fields")))
    staged = staged.withColumn(
        "_numeric",
        ~F.col("_empty") & N.all_decimal(F.col("_fields")) & N.all_finite(F.col("_values")),
    ).withColumn("n_features", (F.size("_values") - 1).cast("int"))
    width = staged.where("_numeric").agg(F.min_by("n_features", "row_id").alias("d"))
    joined = staged.crossJoin(F.broadcast(width))
    reason = (
        F.when(F.col("_empty"), "empty")
        .when(~F.col("_numeric"), "not_numeric")
        .when(F.col("n_features") != F.col("d"), "wrong_width")
        .otherwise("valid")
    )
    return joined.select(
        "row_id",
        "line",
        F.when(F.col("_numeric"), F.col("_values")[0]).alias("label"),
        F.when(F.col("_numeric"), F.slice("_values", 2, F.col("n_features"))).alias("features"),
        "n_features",
        F.col("d").cast("int").alias("d"),
        reason.alias("reason"),
    )


def valid_points(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason") == "valid").select("row_id", "label", "features")


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantine rows: ``row_id, line, reason`` for every line that is not valid."""
    return classified.where(F.col("reason") != "valid").select("row_id", "line", "reason")


def line_audit(classified: DataFrame) -> DataFrame:
    """Line counts per validation outcome; always one row per reason."""
    counts = classified.agg(
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS],
        F.max("d").alias("d"),
    )
    stack = ", ".join(f"'{r}', `{r}`" for r in REASONS)
    return counts.selectExpr(f"stack({len(REASONS)}, {stack}) as (reason, lines)", "cast(d as int) as d")


def label_range(points: DataFrame) -> DataFrame:
    return points.agg(F.min("label").alias("min_label"), F.max("label").alias("max_label")).select(
        "min_label",
        "max_label",
        (F.col("min_label") - F.col("min_label")).alias("shifted_min"),
        (F.col("max_label") - F.col("min_label")).alias("shifted_max"),
    )


def shift_labels(points: DataFrame) -> DataFrame:
    """Subtract the table-wide minimum label (a one-row aggregate) from every label."""
    low = points.agg(F.min("label").alias("_min"))
    return points.crossJoin(F.broadcast(low)).select(
        "row_id", (F.col("label") - F.col("_min")).alias("label"), "features"
    )


def first_point(points: DataFrame) -> DataFrame:
    return (
        points.orderBy("row_id")
        .limit(1)
        .select("row_id", "label", "features", F.size("features").cast("int").alias("n_features"))
    )


def penultimate_feature(points: DataFrame) -> DataFrame:
    """Feature at position size - 1; null for fewer than two features."""
    return points.select(
        "row_id",
        F.when(F.size("features") >= 2, F.try_element_at("features", F.lit(-2))).alias("penultimate"),
    )


def quadratic_features(points: DataFrame) -> DataFrame:
    """Features replaced by all d*d ordered products x_i * x_j, row-major."""
    x = F.col("features")
    products = F.flatten(F.transform(x, lambda a: F.transform(x, lambda b: a * b)))
    return points.select("row_id", "label", products.alias("features"))
