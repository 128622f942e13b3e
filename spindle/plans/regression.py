"""The song-year regression jobs over the ``point_lines`` table of a data folder.

Points are the valid parsed lines with labels shifted to start at zero,
assigned to train / validation / test with weights 0.8 / 0.1 / 0.1 and seed 42.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.operators import points as P
from spindle.operators import regression as R
from spindle.operators.splits import weighted_split
from spindle.sources import read_point_lines
from spindle.workspace import materialize, run_dir

SPLIT_SEED = 42
GD_ALPHA = 0.001
GD_ITERATIONS = 150
RIDGE_REG = 0.1
CV_REG_PARAMS = (1e-10, 1e-5, 1.0)
SGD_STEP = 1e-8
SGD_ITERATIONS = 500
SGD_REG = 1e-10


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.classify_lines(read_point_lines(spark, data_dir))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.valid_points(_classified(spark, data_dir))


def _shifted(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.shift_labels(_points(spark, data_dir))


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return weighted_split(_shifted(spark, data_dir), seed=SPLIT_SEED)


def write_points(spark: SparkSession, data_dir: str, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Classify every line once and write two tables: valid points, and the other lines with their reason."""
    out = out or run_dir(spark, "labeled_points")
    _classified(spark, data_dir).write.partitionBy("reason").parquet(f"{out}/lines")
    classified = spark.read.parquet(f"{out}/lines")
    P.rejected_lines(classified).write.parquet(f"{out}/quarantine")
    P.valid_points(classified).write.parquet(f"{out}/points")
    return spark.read.parquet(f"{out}/points"), spark.read.parquet(f"{out}/quarantine")


def parse_labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid points (row_id, label, features), written beside a quarantine of the invalid lines."""
    return write_points(spark, data_dir)[0]


def point_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts per validation outcome, with the expected feature count d."""
    return P.line_audit(_classified(spark, data_dir))


def first_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid point with the smallest row id and its feature count."""
    return P.first_point(_points(spark, data_dir))


def label_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest label, before and after the shift to zero."""
    return P.label_range(_points(spark, data_dir))


def shift_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points with the table-wide minimum label subtracted."""
    return _shifted(spark, data_dir)


def weighted_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shifted point with its split: train, validation or test (0.8 / 0.1 / 0.1, seed 42)."""
    return _split(spark, data_dir).select("row_id", "split", "label", "features")


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split, their total and the number of valid points."""
    split = _split(spark, data_dir)
    return split.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "validation").alias("validation_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    ).crossJoin(_points(spark, data_dir).agg(F.count(F.lit(1)).alias("input_rows")))


def penultimate_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second-to-last feature of every point (null with fewer than two)."""
    return P.penultimate_feature(_points(spark, data_dir))


def quadratic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifted points with features replaced by all d*d ordered products."""
    return P.quadratic_features(_shifted(spark, data_dir))


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point predicted by the training split's mean label."""
    return R.mean_baseline(_split(spark, data_dir))


def baseline_rmse_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the training-mean prediction on each split."""
    return R.rmse_by_split(R.mean_baseline(_split(spark, data_dir)))


def linear_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature sum (all weights 1) as prediction, with the shifted label."""
    return R.linear_score(_shifted(spark, data_dir))


def gradient_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares gradient at zero weights, summed over all points, per feature."""
    return R.gradient_sum(_shifted(spark, data_dir))


def fit_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights and training RMSE after each of 150 descent iterations."""
    result = R.gradient_descent(R.moments(_shifted(spark, data_dir)), GD_ALPHA, GD_ITERATIONS)
    return R.descent_history(spark, result)


def _validation_rmse(points: DataFrame, weights) -> DataFrame:
    scored = R.linear_score(points, weights.tolist())
    return scored.agg(R.rmse(scored).alias("validation_rmse"))


def gd_validation_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation RMSE of descent weights fitted on the train split."""
    split = materialize(spark, _split(spark, data_dir), "gd_validation_rmse")
    result = R.gradient_descent(R.moments(split.where("split = 'train'")), GD_ALPHA, GD_ITERATIONS)
    train_rmse = result.history[-1][1]
    val = _validation_rmse(split.where("split = 'validation'"), result.weights)
    return val.select(F.lit(train_rmse).alias("train_rmse"), "validation_rmse")


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (lambda 0.1) intercept, weights and training RMSE over all points."""
    model = R.fit_ridge(_shifted(spark, data_dir), RIDGE_REG)
    return R.ridge_terms(spark, model)


def ridge_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge fitted on train: predictions for the ten validation points with smallest row id."""
    split = materialize(spark, _split(spark, data_dir), "ridge_predict")
    model = R.fit_ridge(split.where("split = 'train'"), RIDGE_REG)
    val = split.where("split = 'validation'").orderBy("row_id").limit(10)
    return R.ridge_predictions(model, val)


def _search_ridge(spark: SparkSession, split: DataFrame) -> tuple[R.SearchResult, str]:
    """The search over the train split, and the folder in which its best model is saved."""
    result = R.cross_validate_ridge(split.where("split = 'train'"), CV_REG_PARAMS)
    path = f"{run_dir(spark, 'cross_validate_ridge')}/best_model"
    result.model.write().save(path)
    return result, path


def cross_validate_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold mean RMSE of each ridge regParam; the best is refitted and saved."""
    split = materialize(spark, _split(spark, data_dir), "cross_validate_ridge")
    return R.search_table(spark, _search_ridge(spark, split)[0])


def song_year_errors_by_decade(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Errors of a saved ridge model on the test split, decade by decade, next to the mean baseline.

    Without ``model_dir`` the model is first chosen and saved as by :func:`cross_validate_ridge`.
    """
    points = materialize(spark, _points(spark, data_dir), "song_year_points")
    split = materialize(spark, weighted_split(P.shift_labels(points), seed=SPLIT_SEED), "song_year_errors_by_decade")
    model = LinearRegressionModel.load(model_dir or _search_ridge(spark, split)[1])
    mean = split.where("split = 'train'").agg(F.avg("label").alias("baseline"))
    scored = R.ridge_predictions(model, split.where("split = 'test'")).crossJoin(F.broadcast(mean))
    return R.errors_by_decade(scored, points.agg(F.min("label").alias("shift")))


def fit_minibatch_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of least squares on quadratic features after 500 SGD iterations."""
    quad = P.quadratic_features(_shifted(spark, data_dir))
    w = R.minibatch_sgd(quad, SGD_STEP, SGD_ITERATIONS, SGD_REG)
    return spark.createDataFrame([(k + 1, float(v)) for k, v in enumerate(w)], "k int, weight double")


def polynomial_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of degree-two expansion plus elastic net fitted on train."""
    split = materialize(spark, _split(spark, data_dir), "polynomial_elastic_net")
    return R.polynomial_elastic_net(split.where("split = 'train'"), split.where("split = 'test'"))


def song_year_model_choice(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Errors of five models fitted on the train split; the best on the validation split is saved.

    The chosen model goes to ``model_dir`` (a new folder; by default one in the shared folder).
    ``PipelineModel.load(model_dir).transform(with_vector(points))`` predicts shifted years of new songs.
    """
    split = materialize(spark, _split(spark, data_dir), "song_year_model_choice")
    train = split.where("split = 'train'")
    sums = R.moments(train)
    models = {
        "mean_baseline": R.formula_model(f"double('{train.agg(F.avg('label')).first()[0]!r}')"),
        "gradient_descent": R.weights_model(R.gradient_descent(sums, GD_ALPHA, GD_ITERATIONS).weights),
        "ridge": PipelineModel([R.cross_validate_ridge(train, CV_REG_PARAMS).model]),
        "quadratic_sgd": R.weights_model(
            R.minibatch_sgd(P.quadratic_features(train), SGD_STEP, SGD_ITERATIONS, SGD_REG), quadratic=True
        ),
        "polynomial_elastic_net": R.fit_polynomial_elastic_net(train),
    }
    errors = materialize(spark, R.compare_models(split, models), "song_year_model_errors")
    for row in errors.where("chosen").collect():
        models[row["model"]].write().save(model_dir or f"{run_dir(spark, 'song_year_model_choice')}/chosen_model")
    return errors


REPORT_SCHEMA = "stage string, split string, metric string, value double"


def song_year_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regression job end to end, reporting one row per stage, split and metric.

    Rejected lines are written to a quarantine table with their reason, the
    split points are written once and every fit reads them, and the fitted
    weights of each model are written to a model table.
    """
    out = run_dir(spark, "song_year_regression")
    points, _ = write_points(spark, data_dir, out)
    weighted_split(P.shift_labels(points), seed=SPLIT_SEED).write.parquet(f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    train = split.where("split = 'train'")

    rows: list[tuple] = []
    prof = points.agg(F.count(F.lit(1)), F.min("label"), F.max("label")).first()
    rows += [("profile", None, "points", float(prof[0])), ("profile", None, "min_label", float(prof[1])),
             ("profile", None, "max_label", float(prof[2]))]

    base = R.rmse_by_split(R.mean_baseline(split)).collect()
    for r in base:
        rows.append(("split", r["split"], "rows", float(r["rows"])))
        rows.append(("baseline", r["split"], "rmse", float(r["rmse"])))

    gd = R.gradient_descent(R.moments(train), GD_ALPHA, GD_ITERATIONS)
    rows.append(("gradient_descent", "train", "rmse", gd.history[-1][1]))
    val = _validation_rmse(split.where("split = 'validation'"), gd.weights).first()[0]
    rows.append(("gradient_descent", "validation", "rmse", float(val)))

    ridge = R.fit_ridge(train, RIDGE_REG)
    rows.append(("ridge", "train", "rmse", float(ridge.summary.rootMeanSquaredError)))

    search = R.cross_validate_ridge(train, CV_REG_PARAMS)
    rows.append(("cross_validation", None, "best_rmse", search.best_rmse))
    rows.append(("cross_validation", None, "best_reg_param", search.best_reg_param))

    sgd = R.minibatch_sgd(P.quadratic_features(train), SGD_STEP, SGD_ITERATIONS, SGD_REG)

    weights = [("gradient_descent", f"x{i + 1}", float(v)) for i, v in enumerate(gd.weights)]
    weights += [("ridge", "intercept", float(ridge.intercept))]
    weights += [("ridge", f"x{i + 1}", float(v)) for i, v in enumerate(ridge.coefficients.toArray())]
    weights += [("cross_validated_ridge", "intercept", float(search.model.intercept))]
    weights += [
        ("cross_validated_ridge", f"x{i + 1}", float(v))
        for i, v in enumerate(search.model.coefficients.toArray())
    ]
    weights += [("quadratic_sgd", f"z{k + 1}", float(v)) for k, v in enumerate(sgd)]
    spark.createDataFrame(weights, "model string, term string, value double").write.parquet(
        f"{out}/model_weights"
    )
    return spark.createDataFrame(rows, REPORT_SCHEMA)
