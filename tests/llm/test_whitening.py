"""Whitening against an eigendecomposition of the covariance."""

import math

import numpy as np
import pytest

from spindle.llm import whitening

ROWS = "vec_id long, embedding array<float>, component string"


def _expected(vectors, components):
    x = np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 100_000
    centred = x - x.sum(0) / len(x)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    deviation = [sum(int(v) ** 2 for v in row) for row in len(x) * x - x.sum(0)]
    return deviation, centred @ directions / np.sqrt(values), values / np.trace(centred.T @ centred / len(x))


@pytest.mark.parametrize("constant", [False, True])
def test_whitening(spark, constant):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 12)) * np.geomspace(1, 0.01, 12) + 0.3
    if constant:  # one dimension without variance, one that repeats another
        vectors[:, 3], vectors[:, 5] = 0.25, vectors[:, 0]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [1.0] * 11), (1003, [math.nan] * 12), (1004, [None] + [1.0] * 11), (1005, [math.inf] * 12)]
    table = spark.createDataFrame(rows + [(*r, "clash") for r in odd], ROWS).repartition(4)
    found = whitening.whiten(table, whitening.fit_whitening(table)).toPandas().sort_values(["vec_id", "component"])
    deviation, whitened, explained = _expected(vectors, 8)
    assert len(found) == 600 * 8 and found.vec_id.max() == 599 and set(found.n) == {600}
    assert found.deviation.tolist() == np.repeat(deviation, 8).tolist()
    values = found.whitened.to_numpy().reshape(600, 8)
    assert np.allclose(values * np.sign((values * whitened).sum(0)), whitened, atol=1e-8)
    assert np.allclose(found.explained[:8], explained, rtol=1e-10)
    assert found.identity_error.nunique() == 1 and found.identity_error.max() < 1e-9


def test_repeated_rows_and_tables_without_variance(spark):
    same = spark.createDataFrame([(1, [0.5, 1.0], ""), (1, [0.5, 1.0], ""), (None, [0.5, 1.0], "")], ROWS)
    assert whitening.whiten(same, whitening.fit_whitening(same)).isEmpty()
    assert whitening.whiten(same.limit(0), whitening.fit_whitening(same.limit(0))).isEmpty()
    two = same.union(spark.createDataFrame([(None, [1.0, 1.0], "")], ROWS))
    assert whitening.whiten(two, whitening.fit_whitening(two)).count() == 4
