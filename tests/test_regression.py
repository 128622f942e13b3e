"""Point parsing, splits and the regression fits."""

import math
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from oracle import assert_same
from spindle.operators import points as P
from spindle.operators import regression as R
from spindle.operators.splits import fold_column, weighted_split
from spindle.plans import regression, regression_sql
from spindle.sources import POINT_LINES_SCHEMA

QUERIES = sorted(n[:-4].lower() for n in dir(regression_sql) if n.endswith("_SQL") and n != "POINTS_CTE")
ALIASES = {"weighted_split": "weighted_split_points"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    fn = getattr(regression, ALIASES.get(name, name))
    assert_same(fn(spark, data_dir), data_dir, getattr(regression_sql, name.upper() + "_SQL"))


def _points(spark, rows):
    return spark.createDataFrame(
        [(i + 1, float(y), [float(v) for v in x]) for i, (y, x) in enumerate(rows)],
        "row_id long, label double, features array<double>",
    )


def test_line_classification(spark):
    # Lines made up for the test: valid, header, junk, wrong width, bad numbers.
    lines = [
        "2003,0.5,0.25", " 2003.0 , 1e-1, .5 ,", "year,t01,t02", "", "   ", "2001,0.1",
        "2001,0.1,NaN", "2001,?,0.2", "2001,0.1,n/a", "2001,0.1,", "2001,0.1,0.2,0.3", "1e999,0.1,0.2",
    ]
    df = spark.createDataFrame(list(enumerate(lines, 1)), POINT_LINES_SCHEMA)
    got = {r["row_id"]: r["reason"] for r in P.classify_lines(df).collect()}
    assert got == {1: "valid", 2: "valid", 3: "not_numeric", 4: "empty", 5: "empty", 6: "wrong_width",
                   7: "not_numeric", 8: "not_numeric", 9: "not_numeric", 10: "wrong_width",
                   11: "wrong_width", 12: "not_numeric"}
    second = [r for r in P.valid_points(P.classify_lines(df)).collect() if r["row_id"] == 2][0]
    assert second["label"] == 2003.0 and second["features"] == [0.1, 0.5]


def test_gradient_sum_examples(spark):
    one = _points(spark, [(2, [3, 1, 4])])
    assert [r["gradient"] for r in R.gradient_sum(one, [1, 1, 1]).orderBy("j").collect()] == [18, 6, 24]
    two = _points(spark, [(3, [-1.4, 4.2, 2.1])])
    got = [r["gradient"] for r in R.gradient_sum(two, [0.24, 1.2, -1.4]).orderBy("j").collect()]
    assert np.allclose(got, [1.7304, -5.1912, -2.5956])


def test_descent_example_and_numpy_agreement(spark, sf001):
    m = R.moments(_points(spark, [(4, [2])]))
    res = R.gradient_descent(m, 0.001, 1)
    assert math.isclose(res.weights[0], 0.008) and math.isclose(res.history[0][1], 3.984)

    shifted = regression.shift_labels(spark, sf001).collect()
    x = np.array([r["features"] for r in shifted])
    y = np.array([r["label"] for r in shifted])
    w = np.zeros(x.shape[1])
    rmses = []
    for i in range(150):
        w = w - 0.001 / (len(y) * np.sqrt(i + 1)) * ((x @ w - y) @ x)
        rmses.append(np.sqrt(np.mean((x @ w - y) ** 2)))
    hist = regression.fit_gradient_descent(spark, sf001).orderBy("iteration").collect()
    assert np.allclose(hist[-1]["weights"], w, rtol=1e-9)
    assert np.allclose([h["rmse"] for h in hist], rmses, rtol=1e-8)


def test_rmse_example(spark):
    df = spark.createDataFrame([(1.0, 2.0), (9.0, 2.0)], "prediction double, label double")
    assert df.agg(R.rmse(df)).first()[0] == 5.0


def _standardized_ridge(x, y, lam):
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    cov = xc.T @ xc / len(y)
    c = xc.T @ yc / len(y)
    s = np.sqrt(np.mean(yc ** 2))
    w = np.linalg.solve(cov + lam / s * np.diag(np.diag(cov)), c)
    return w, ym - w @ xm


def test_ridge_matches_standardized_formula(spark, sf001):
    shifted = regression.shift_labels(spark, sf001).collect()
    x = np.array([r["features"] for r in shifted])
    y = np.array([r["label"] for r in shifted])
    w, b = _standardized_ridge(x, y, 0.1)
    terms = {r["term"]: r["value"] for r in regression.fit_ridge(spark, sf001).collect()}
    assert np.allclose([terms[f"x{i + 1}"] for i in range(len(w))], w, rtol=1e-6, atol=1e-8)
    assert math.isclose(terms["intercept"], b, rel_tol=1e-7)
    assert math.isclose(terms["train_rmse"], np.sqrt(np.mean((x @ w + b - y) ** 2)), rel_tol=1e-7)


def test_cross_validation_laws(spark, sf001):
    rows = regression.cross_validate_ridge(spark, sf001).collect()
    assert sorted(r["reg_param"] for r in rows) == [1e-10, 1e-5, 1.0]
    assert sum(r["is_best"] for r in rows) == 1
    best = min(rows, key=lambda r: (r["avg_rmse"], r["reg_param"]))
    assert best["is_best"]


def test_sgd_matches_numpy_loop(spark):
    rng = np.random.default_rng(3)
    x = rng.random((60, 3))
    y = x @ [1.0, -2.0, 3.0] + 5
    pts = P.quadratic_features(_points(spark, list(zip(y, x.tolist()))))
    w_spark = R.minibatch_sgd(pts, step=0.1, iterations=40, reg=0.01)
    z = np.array([np.outer(r, r).ravel() for r in x])
    w = np.zeros(z.shape[1])
    for t in range(1, 41):
        s = 0.1 / np.sqrt(t)
        w = w * (1 - s * 0.01) - s * ((z @ w - y) @ z) / len(y)
    assert np.allclose(w_spark, w, rtol=1e-9)
    sampled = R.minibatch_sgd(pts, step=0.1, iterations=5, reg=0.01, batch_fraction=0.5)
    assert sampled.shape == (9,) and np.all(np.isfinite(sampled))


def test_quadratic_expansion(spark):
    row = P.quadratic_features(_points(spark, [(1, [2, 3])])).first()
    assert row["features"] == [4.0, 6.0, 6.0, 9.0]


def test_penultimate_feature_null_for_short(spark):
    out = P.penultimate_feature(_points(spark, [(1, [1, 2, 3, 4, 5]), (2, [7])])).orderBy("row_id").collect()
    assert [r["penultimate"] for r in out] == [4.0, None]


def test_split_is_stable_under_repartitioning(spark, sf001):
    pts = regression.shift_labels(spark, sf001)
    a = {r["row_id"]: r["split"] for r in weighted_split(pts).collect()}
    b = {r["row_id"]: r["split"] for r in weighted_split(pts.repartition(7).orderBy(F.rand(1))).collect()}
    assert a == b
    n = len(a)
    for name, w in [("train", 0.8), ("validation", 0.1), ("test", 0.1)]:
        share = sum(v == name for v in a.values()) / n
        assert abs(share - w) <= 0.01 + 3 * math.sqrt(w * (1 - w) / n)


def test_polynomial_net_close_to_least_squares(spark, sf001):
    got = regression.polynomial_elastic_net(spark, sf001).first()
    split = regression.weighted_split_points(spark, sf001).collect()

    def terms(v):
        v = np.array(v)
        quad = [v[i] * v[j] for i in range(len(v)) for j in range(i, len(v))]
        return np.concatenate([[1.0], v, quad])

    tr = [r for r in split if r["split"] == "train"]
    te = [r for r in split if r["split"] == "test"]
    a = np.array([terms(r["features"]) for r in tr])
    coef = np.linalg.lstsq(a, np.array([r["label"] for r in tr]), rcond=None)[0]
    pred = np.array([terms(r["features"]) for r in te]) @ coef
    ols = np.sqrt(np.mean((pred - np.array([r["label"] for r in te])) ** 2))
    assert got["train_rows"] == len(tr) and got["test_rows"] == len(te)
    assert abs(got["test_rmse"] - ols) <= 0.01 * ols


def test_song_year_report_laws(spark, sf001):
    rows = {(r["stage"], r["split"], r["metric"]): r["value"]
            for r in regression.song_year_regression(spark, sf001).collect()}
    lr = regression.label_range(spark, sf001).first()
    assert rows[("profile", None, "min_label")] == lr["min_label"]
    assert sum(rows[("split", s, "rows")] for s in ["train", "validation", "test"]) == rows[("profile", None, "points")]
    assert rows[("ridge", "train", "rmse")] <= rows[("baseline", "train", "rmse")]
    assert all(v >= 0 for k, v in rows.items() if k[2] == "rmse")


def test_cross_validation_matches_a_fit_per_fold(spark):
    rng = np.random.default_rng(11)
    x = np.column_stack([rng.normal(size=(300, 3)) * [1, 5, 0.1], np.full(300, 2.0)])  # the last feature is constant
    y = x @ [3, -1, 20, 0] + 7 + rng.normal(size=300)
    rows = [(i, float(b), a.tolist()) for i, (a, b) in enumerate(zip(x, y))]
    points = spark.createDataFrame(rows, "row_id bigint, label double, features array<double>")
    folded = fold_column(points, 3, 7).toPandas().sort_values("row_id")
    fold = folded["fold"].to_numpy()

    found = R.cross_validate_ridge(points, (1e-10, 2.0), folds=3, fold_seed=7)

    plain, penalized = [], []
    for f in range(3):
        fit, out = fold != f, fold == f
        a = np.column_stack([x[:, :3], np.ones(300)])
        w = np.linalg.lstsq(a[fit], y[fit], rcond=None)[0]
        plain.append(np.sqrt(np.mean((a[out] @ w - y[out]) ** 2)))
        model = R.fit_ridge(fold_column(points, 3, 7).where(f"fold != {f}"), 2.0)
        guess = x[out] @ model.coefficients.toArray() + model.intercept
        penalized.append(np.sqrt(np.mean((guess - y[out]) ** 2)))
    assert np.allclose(found.avg_rmse, [np.mean(plain), np.mean(penalized)], rtol=1e-6)
    assert found.best_reg_param == 1e-10


def test_errors_by_decade_add_up_to_the_test_split(spark, sf001):
    found = regression.song_year_errors_by_decade(spark, sf001).toPandas()
    sizes = regression.split_sizes(spark, sf001).first()
    base = {r.split: r.rmse for r in regression.baseline_rmse_by_split(spark, sf001).collect()}
    assert found.points.sum() == sizes.test_rows and found.decade.is_unique and (found.decade % 10 == 0).all()
    assert np.isclose(np.average(found.baseline_rmse**2, weights=found.points), base["test"] ** 2)
    assert (found.rmse >= found.mean_error.abs() - 1e-9).all()
    assert np.average(found.rmse**2, weights=found.points) < base["test"] ** 2


def test_errors_by_decade(spark):
    scored = spark.createDataFrame([(3.0, 1.0, 2.0), (1.0, 3.0, 2.0), (5.0, 2.0, 2.0)], "prediction double, label double, baseline double")
    shift = spark.createDataFrame([(1997.0,)], "shift double")
    found = {r.decade: tuple(r[1:]) for r in R.errors_by_decade(scored, shift).collect()}
    assert found == {1990.0: (2, 2.5, 6.5**0.5, 0.5**0.5), 2000.0: (1, -2.0, 2.0, 1.0)}


def test_chosen_model_is_the_best_on_validation_points_and_is_saved(spark, sf001, tmp_path):
    folder = str(tmp_path / "chosen")
    errors = {r["model"]: r for r in regression.song_year_model_choice(spark, sf001, folder).collect()}
    assert len(errors) == 5
    chosen = [name for name, r in errors.items() if r["chosen"]]
    assert chosen == [min(errors, key=lambda name: (errors[name]["validation_rmse"], name))]

    for r in regression.baseline_rmse_by_split(spark, sf001).collect():
        assert errors["mean_baseline"][f"{r['split']}_rmse"] == pytest.approx(r["rmse"])
    descent = regression.gd_validation_rmse(spark, sf001).first()
    assert errors["gradient_descent"]["train_rmse"] == pytest.approx(descent["train_rmse"])
    assert errors["gradient_descent"]["validation_rmse"] == pytest.approx(descent["validation_rmse"])
    polynomial = regression.polynomial_elastic_net(spark, sf001).first()
    assert errors["polynomial_elastic_net"]["test_rmse"] == pytest.approx(polynomial["test_rmse"], rel=1e-6)
    assert errors["ridge"]["train_rmse"] <= errors["mean_baseline"]["train_rmse"] + 1e-9

    held_out = regression.weighted_split_points(spark, sf001).where("split = 'test'")
    scored = PipelineModel.load(folder).transform(R.with_vector(held_out))
    assert scored.agg(R.rmse(scored)).first()[0] == pytest.approx(errors[chosen[0]]["test_rmse"])
