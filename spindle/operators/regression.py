"""Least-squares models over labeled points (``row_id, label, features``).

Full-batch iterative fits do not re-read the data on every step.  For a
linear model the gradient is ``X'Xw - X'y`` and the squared error is
``w'X'Xw - 2w'X'y + y'y``, so one distributed pass that sums ``n, X'X, X'y,
y'y`` (NumPy on each Arrow batch inside the tasks, then a Spark aggregate over
the per-task partial sums) drives every iteration with the same iterates as a
pass per step.  The cross-validated ridge search solves every fit from such sums
per fold.  The closed-form ridge model and the elastic-net pipeline use
``pyspark.ml``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion, SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.operators.splits import fold_column, hash_uniform


# ---------------------------------------------------------------- scoring


def dot(features: Column, weights: Sequence[float]) -> Column:
    """``w . x`` for a fixed weight vector (a literal array)."""
    w = F.array(*[F.lit(float(v)) for v in weights])
    return F.aggregate(F.zip_with(features, w, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda s, v: s + v)


def linear_score(points: DataFrame, weights: Sequence[float] | None = None, intercept: float = 0.0) -> DataFrame:
    """``row_id, prediction, label`` with prediction ``intercept + w . x``.

    Without ``weights`` every weight is 1, i.e. the feature sum.
    """
    pred = array_sum(F.col("features")) if weights is None else dot(F.col("features"), weights)
    return points.select("row_id", (pred + F.lit(float(intercept))).alias("prediction"), "label")


def rmse(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> Column:
    return F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2)))


def gradient_sum(points: DataFrame, weights: Sequence[float] | None = None) -> DataFrame:
    """``j, gradient``: sum over points of ``(w . x - y) x_j``; zero weights by default.

    The per-row residual is exploded with its features; the partial aggregate
    leaves at most ``d`` rows per task before the shuffle.
    """
    pred = F.lit(0.0) if weights is None else dot(F.col("features"), weights)
    residual = points.select((pred - F.col("label")).alias("r"), F.posexplode("features").alias("i", "x"))
    return (
        residual.groupBy("i")
        .agg(F.sum(F.col("r") * F.col("x")).alias("gradient"))
        .select((F.col("i") + 1).cast("int").alias("j"), "gradient")
    )


# ------------------------------------------------------------ moment sums


@dataclass
class Moments:
    """Sums over points: count, feature sums, label sum, X'X, X'y and y'y."""

    n: int
    sx: np.ndarray
    sy: float
    xtx: np.ndarray
    xty: np.ndarray
    yty: float

    @property
    def d(self) -> int:
        return len(self.sx)


_MOMENT_SCHEMA = "n double, sx array<double>, sy double, xtx array<double>, xty array<double>, yty double"


def _partition_moments(batches):
    import pyarrow as pa

    n, sx, sy, xtx, xty, yty = 0, None, 0.0, None, None, 0.0
    for batch in batches:
        rows = batch.num_rows
        if rows == 0:
            continue
        y = batch.column(1).to_numpy(zero_copy_only=False).astype(np.float64)
        flat = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        x = flat.reshape(rows, -1)
        if sx is None:
            d = x.shape[1]
            sx, xtx, xty = np.zeros(d), np.zeros((d, d)), np.zeros(d)
        n += rows
        sx += x.sum(axis=0)
        sy += float(y.sum())
        xtx += x.T @ x
        xty += x.T @ y
        yty += float(y @ y)
    if sx is None:
        return
    yield pa.RecordBatch.from_pydict(
        {
            "n": [float(n)],
            "sx": [sx.tolist()],
            "sy": [sy],
            "xtx": [xtx.ravel().tolist()],
            "xty": [xty.tolist()],
            "yty": [yty],
        },
        schema=pa.schema(
            [
                ("n", pa.float64()),
                ("sx", pa.list_(pa.float64())),
                ("sy", pa.float64()),
                ("xtx", pa.list_(pa.float64())),
                ("xty", pa.list_(pa.float64())),
                ("yty", pa.float64()),
            ]
        ),
    )


def moments(points: DataFrame, features: str = "features", label: str = "label") -> Moments:
    """Sum the moments in one pass.

    Tasks emit one partial row each; ``Summarizer.sum`` adds those vectors in
    a Spark aggregate, so only the final ``O(d^2)`` sums reach the driver.
    """
    partial = points.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y")).mapInArrow(
        _partition_moments, _MOMENT_SCHEMA
    )
    total = partial.agg(_packed_sum().alias("v"), F.count(F.lit(1)).alias("parts")).first()
    if not total["parts"]:
        raise ValueError("no points")
    return _unpack(total["v"].toArray())


def _fold_moments(batches):
    import pyarrow as pa
    import pyarrow.compute as pc

    for batch in batches:
        for fold in pc.unique(batch["fold"]):
            rows = batch.filter(pc.equal(batch["fold"], fold)).select(["x", "y"])
            for part in _partition_moments([rows]):
                yield pa.RecordBatch.from_arrays([pa.array([fold.as_py()], pa.int32()), *part.columns], ["fold", *part.schema.names])


def moments_by_fold(points: DataFrame) -> list[Moments]:
    """The moments of each ``fold`` that has points, by fold number, in one pass."""
    partial = points.select(
        F.col("features").alias("x"), F.col("label").cast("double").alias("y"), F.col("fold").cast("int").alias("fold")
    ).mapInArrow(_fold_moments, f"fold int, {_MOMENT_SCHEMA}")
    sums = partial.groupBy("fold").agg(_packed_sum().alias("v")).collect()
    return [_unpack(r["v"].toArray()) for r in sorted(sums, key=lambda r: r["fold"])]


def _packed_sum() -> Column:
    """Sum of all moments, packed into one vector."""
    packed = F.concat(F.array("n"), F.col("sx"), F.array("sy"), F.col("xtx"), F.col("xty"), F.array("yty"))
    return Summarizer.sum(array_to_vector(packed))


def _unpack(v: np.ndarray) -> Moments:
    # len(v) = 1 + d + 1 + d*d + d + 1
    d = int(round((-2 + np.sqrt(4 + 4 * (v.size - 3))) / 2))
    o = 0
    n = int(round(v[o]))
    o += 1
    sx = v[o:o + d]
    o += d
    sy = float(v[o])
    o += 1
    xtx = v[o:o + d * d].reshape(d, d)
    o += d * d
    xty = v[o:o + d]
    o += d
    yty = float(v[o])
    return Moments(n, sx, sy, xtx, xty, yty)


# ------------------------------------------------------- gradient descent


@dataclass
class DescentResult:
    weights: np.ndarray
    history: list[tuple[int, float, list[float]]]  # (iteration, rmse, weights)


def gradient_descent(m: Moments, alpha: float = 0.001, iterations: int = 150) -> DescentResult:
    """No-intercept least squares by full-batch descent with step alpha/(n sqrt(i+1)).

    The training RMSE is recorded after each update.
    """
    w = np.zeros(m.d)
    history = []
    for i in range(iterations):
        grad = m.xtx @ w - m.xty
        w = w - alpha / (m.n * np.sqrt(i + 1.0)) * grad
        sse = float(w @ m.xtx @ w - 2.0 * w @ m.xty + m.yty)
        history.append((i + 1, float(np.sqrt(max(sse, 0.0) / m.n)), w.tolist()))
    return DescentResult(w, history)


def descent_history(spark: SparkSession, result: DescentResult) -> DataFrame:
    return spark.createDataFrame(
        [(i, r, w) for i, r, w in result.history], "iteration int, rmse double, weights array<double>"
    )


def minibatch_sgd(
    points: DataFrame,
    step: float = 1e-8,
    iterations: int = 500,
    reg: float = 1e-10,
    batch_fraction: float = 1.0,
    seed: int = 42,
) -> np.ndarray:
    """Least squares by SGD with L2: w <- w(1 - s reg) - s g, s = step/sqrt(t).

    ``g`` is the mean gradient over the batch; there is no intercept and no
    early stop.  With the whole batch, one moment pass serves every
    iteration.  With a fraction, each iteration samples rows by a seeded hash
    and sums that batch's moments; an empty batch leaves w unchanged.
    """
    if batch_fraction >= 1.0:
        m = moments(points)
        w = np.zeros(m.d)
        for t in range(1, iterations + 1):
            s = step / np.sqrt(t)
            g = (m.xtx @ w - m.xty) / m.n
            w = w * (1.0 - s * reg) - s * g
        return w
    w = None
    for t in range(1, iterations + 1):
        batch = points.where(hash_uniform(seed + t, F.col("row_id")) < batch_fraction)
        try:
            m = moments(batch)
        except ValueError:
            continue
        if w is None:
            w = np.zeros(m.d)
        s = step / np.sqrt(t)
        g = (m.xtx @ w - m.xty) / m.n
        w = w * (1.0 - s * reg) - s * g
    if w is None:
        raise ValueError("every batch was empty")
    return w


# ------------------------------------------------------------ ridge (ml)


def with_vector(points: DataFrame, features: str = "features", out: str = "vec") -> DataFrame:
    return points.withColumn(out, array_to_vector(F.col(features)))


def ridge_estimator(reg_param: float = 0.1, max_iter: int = 50) -> LinearRegression:
    """L2 regression with intercept and standardized penalty (normal equations)."""
    return LinearRegression(
        featuresCol="vec",
        labelCol="label",
        predictionCol="prediction",
        regParam=reg_param,
        elasticNetParam=0.0,
        maxIter=max_iter,
        fitIntercept=True,
        standardization=True,
        solver="normal",
    )


def fit_ridge(points: DataFrame, reg_param: float = 0.1) -> LinearRegressionModel:
    return ridge_estimator(reg_param).fit(with_vector(points))


def ridge_terms(spark: SparkSession, model: LinearRegressionModel) -> DataFrame:
    """``term, value`` rows: intercept, x1..xd and the training RMSE."""
    coefs = model.coefficients.toArray().tolist()
    rows = [("intercept", float(model.intercept))]
    rows += [(f"x{i + 1}", float(c)) for i, c in enumerate(coefs)]
    rows.append(("train_rmse", float(model.summary.rootMeanSquaredError)))
    return spark.createDataFrame(rows, "term string, value double")


def ridge_predictions(model: LinearRegressionModel, points: DataFrame) -> DataFrame:
    return model.transform(with_vector(points)).select("row_id", "prediction", "label")


@dataclass
class SearchResult:
    reg_params: list[float]
    avg_rmse: list[float]
    best_reg_param: float
    best_rmse: float
    model: LinearRegressionModel


def cross_validate_ridge(
    train: DataFrame,
    reg_params: Sequence[float] = (1e-10, 1e-5, 1.0),
    folds: int = 3,
    fold_seed: int = 7,
) -> SearchResult:
    """k-fold search over ``regParam`` with reproducible hash folds, then refit on all rows.

    One pass sums the moments of each fold; they give the weights of every fit and its error on the
    fold left out.  ``avg_rmse`` is the mean over folds; the smaller parameter wins a tie.
    """
    parts = moments_by_fold(fold_column(train, folds, fold_seed))
    if len(parts) < 2:
        raise ValueError("points in two folds at least are needed")
    params = [float(r) for r in reg_params]
    metrics = []
    for reg in params:
        errors = []
        for i, held_out in enumerate(parts):
            weights, intercept = ridge_from_moments(parts[:i] + parts[i + 1 :], reg)
            errors.append(rmse_from_moments(held_out, weights, intercept))
        metrics.append(float(np.mean(errors)))
    best = min(range(len(params)), key=lambda i: (metrics[i], params[i]))
    return SearchResult(params, metrics, params[best], metrics[best], fit_ridge(train, params[best]))


def ridge_from_moments(parts: Sequence[Moments], reg_param: float) -> tuple[np.ndarray, float]:
    """Weights and intercept of the same ridge model as :func:`fit_ridge`, over the points of all ``parts``.

    The penalty applies to standardized features and label.  Constant features get weight 0.
    """
    n = sum(m.n for m in parts)
    mean_x, mean_y = sum(m.sx for m in parts) / n, sum(m.sy for m in parts) / n
    cov = sum(m.xtx for m in parts) / n - np.outer(mean_x, mean_x)
    cov_y = sum(m.xty for m in parts) / n - mean_x * mean_y
    std_y = np.sqrt(max(sum(m.yty for m in parts) / n - mean_y**2, 0.0))
    std_x = np.sqrt(np.maximum(np.diag(cov), 0.0))
    weights = np.zeros(len(mean_x))
    varies = std_x > 1e-9 * np.maximum(np.abs(mean_x), 1e-300)
    if std_y > 0 and varies.any():
        scale = std_x[varies]
        system = cov[np.ix_(varies, varies)] / np.outer(scale, scale) + reg_param / std_y * np.eye(len(scale))
        weights[varies] = np.linalg.lstsq(system, cov_y[varies] / (scale * std_y), rcond=None)[0] * std_y / scale
    return weights, float(mean_y - weights @ mean_x)


def rmse_from_moments(m: Moments, weights: np.ndarray, intercept: float) -> float:
    """Root mean squared error of a linear model over the points that ``m`` sums."""
    squares = weights @ m.xtx @ weights + m.n * intercept**2 + m.yty
    mixed = intercept * (weights @ m.sx) - weights @ m.xty - intercept * m.sy
    return float(np.sqrt(max(squares + 2 * mixed, 0.0) / m.n))


def search_table(spark: SparkSession, result: SearchResult) -> DataFrame:
    best = result.best_reg_param
    rows = [(p, m, p == best) for p, m in zip(result.reg_params, result.avg_rmse)]
    return spark.createDataFrame(rows, "reg_param double, avg_rmse double, is_best boolean")


# ------------------------------------------------- polynomial elastic net


def fit_polynomial_elastic_net(
    train: DataFrame, degree: int = 2, reg_param: float = 1e-10, elastic_net: float = 0.2, max_iter: int = 500
) -> PipelineModel:
    """Polynomial expansion followed by elastic-net regression."""
    expand = PolynomialExpansion(degree=degree, inputCol="vec", outputCol="poly")
    lr = LinearRegression(
        featuresCol="poly",
        labelCol="label",
        regParam=reg_param,
        elasticNetParam=elastic_net,
        maxIter=max_iter,
        fitIntercept=True,
    )
    return Pipeline(stages=[expand, lr]).fit(with_vector(train))


def polynomial_elastic_net(train: DataFrame, test: DataFrame, **settings) -> DataFrame:
    """One row with the test RMSE of :func:`fit_polynomial_elastic_net`."""
    scored = fit_polynomial_elastic_net(train, **settings).transform(with_vector(test))
    test_stats = scored.agg(F.count(F.lit(1)).alias("test_rows"), rmse(scored).alias("test_rmse"))
    train_rows = train.agg(F.count(F.lit(1)).alias("train_rows"))
    return train_rows.crossJoin(test_stats).select("train_rows", "test_rows", "test_rmse")


# ---------------------------------------------------------- model choice


def formula_model(expression: str) -> PipelineModel:
    """A model that predicts by a SQL expression over ``features``, saved and loaded like any fitted one."""
    return PipelineModel([SQLTransformer(statement=f"SELECT *, {expression} AS prediction FROM __THIS__")])


def weights_model(weights: Sequence[float], quadratic: bool = False) -> PipelineModel:
    """Weighted sum of the features, or of all their ordered products, without intercept."""
    terms = "flatten(transform(features, x -> transform(features, y -> x * y)))" if quadratic else "features"
    values = ", ".join(f"double('{float(w)!r}')" for w in weights)
    return formula_model(f"aggregate(zip_with({terms}, array({values}), (v, w) -> v * w), double(0), (s, v) -> s + v)")


def compare_models(split_points: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """RMSE of each model on each split, in one pass; ``chosen`` marks the least validation error (ties by name).

    An error is null for a split without points; without validation points no model is chosen.
    """
    scored = with_vector(split_points.select("split", "label", "features"))
    kept = ["split", "label", "features", "vec"]
    for name, model in models.items():
        kept.append(name)
        scored = model.transform(scored).withColumnRenamed("prediction", name).select(*kept)
    splits = ("train", "validation", "test")
    errors = scored.agg(*(
        F.struct(*(
            F.sqrt(F.avg(F.when(F.col("split") == split, F.pow(F.col(name) - F.col("label"), 2)))).alias(f"{split}_rmse")
            for split in splits
        )).alias(name)
        for name in models
    ))
    rows = errors.select(F.inline(F.array(*(F.struct(F.lit(name).alias("model"), f"{name}.*") for name in models))))
    best = F.row_number().over(Window.orderBy(F.col("validation_rmse").asc_nulls_last(), "model")) == 1
    return rows.withColumn("chosen", best & F.col("validation_rmse").isNotNull())


# -------------------------------------------------------------- baseline


def mean_baseline(split_points: DataFrame, train_split: str = "train") -> DataFrame:
    """Predict every point by the mean label of the training split."""
    mean = split_points.where(F.col("split") == train_split).agg(F.avg("label").alias("prediction"))
    return split_points.crossJoin(F.broadcast(mean)).select("row_id", "split", "prediction", "label")


def rmse_by_split(scored: DataFrame) -> DataFrame:
    return scored.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), rmse(scored).alias("rmse"))


def errors_by_decade(scored: DataFrame, first_label: DataFrame) -> DataFrame:
    """Errors of ``prediction`` and ``baseline`` per decade of the label before shifting.

    ``first_label`` is one row with ``shift``, the year that became 0.
    """
    decade = F.floor((F.col("label") + F.col("shift")) / 10) * 10.0
    off = F.col("prediction") - F.col("label")
    return scored.crossJoin(F.broadcast(first_label)).groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("points"), F.avg(off).alias("mean_error"), F.sqrt(F.avg(off * off)).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("baseline") - F.col("label"), 2))).alias("baseline_rmse"),
    )
