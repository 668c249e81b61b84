"""Trainers: the gradient engine against NumPy, unrolled iterations, and model properties."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidframe.models import gd
from bidframe.models.kernels import row_loss


def _dense_design(spark, X, y, extra=None):
    rows = [(float(y[i]), [float(v) for v in X[i]], *(extra[i] if extra else ())) for i in range(len(y))]
    schema = "label double, x array<double>" + ("".join(f", {n} int" for n in ("flag",)) if extra else "")
    return gd.make_design(spark.createDataFrame(rows, schema), X.shape[1], dense=True)


def test_logistic_pass_matches_numpy(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(size=(300, 4))
    y = (rng.random(300) < 0.4).astype(float)
    W = rng.normal(size=(2, 4))
    b = np.array([0.3, -0.2])
    design = _dense_design(spark, X, y)
    loss, g, gb, n = gd.gradient_pass(design, W, b, [gd.Loss("logistic"), gd.Loss("logistic", target=0.0)])
    for k, yk in enumerate([y, (y == 0).astype(float)]):
        z = X @ W[k] + b[k]
        p = 1 / (1 + np.exp(-z))
        assert loss[k] == pytest.approx(np.mean(np.log1p(np.exp(-z)) + (1 - yk) * z))
        assert g[k] == pytest.approx(X.T @ (p - yk) / len(y))
        assert gb[k] == pytest.approx(np.mean(p - yk))
    assert list(n) == [300, 300]


def test_sparse_pass_broadcast_and_tree_reduction_agree(spark, monkeypatch):
    rows = [(1.0, [0, 3, 3]), (0.0, [2]), (1.0, []), (0.0, [1, 4])]
    df = spark.createDataFrame(rows, "label double, idx array<int>")
    design = gd.make_design(df, 5, dense=False, has_values=False)
    W = np.array([[0.1, -0.2, 0.3, 0.4, -0.5]])
    b = np.array([0.05])
    direct = gd.gradient_pass(design, W, b, [gd.Loss("logistic")])
    monkeypatch.setattr(gd, "CLOSURE_LIMIT", 0)
    monkeypatch.setattr(design, "tasks", 64)
    other = gd.gradient_pass(design, W, b, [gd.Loss("logistic")])
    for a, c in zip(direct, other):
        assert np.allclose(a, c)
    X = np.zeros((4, 5))
    for i, (_, idx) in enumerate(rows):
        for j in idx:
            X[i, j] += 1
    y = np.array([r[0] for r in rows])
    p = 1 / (1 + np.exp(-(X @ W[0] + b[0])))
    assert direct[1][0] == pytest.approx(X.T @ (p - y) / 4)


def test_long_partial_sums_reach_the_driver_once(spark):
    rng = np.random.default_rng(6)
    partials = [(rng.normal(size=2), rng.normal(size=2), rng.normal(size=(2, 7)), rng.normal(size=2)) for _ in range(5)]
    added = gd._added_by_range(spark.sparkContext.parallelize(partials, 5), 3)
    for k, found in enumerate(added):
        assert found.shape == partials[0][k].shape and np.allclose(found, sum(p[k] for p in partials))


def test_tobit_gradient_matches_finite_differences():
    rng = np.random.default_rng(4)
    z = rng.normal(size=50) * 3
    y = rng.normal(size=50)
    flag = rng.random(50) < 0.5
    loss, dz = row_loss("tobit", z, y, flag, 0.7)
    h = 1e-6
    up, _ = row_loss("tobit", z + h, y, flag, 0.7)
    down, _ = row_loss("tobit", z - h, y, flag, 0.7)
    assert np.allclose(dz, (up - down) / (2 * h), rtol=1e-4, atol=1e-6)
    t = (z - y) / 0.7
    lost = ~flag
    assert np.allclose(loss[lost], [-math.log(0.5 * math.erfc(-v / math.sqrt(2))) for v in t[lost]])
    far, _ = row_loss("tobit", np.array([-60.0]), np.array([0.0]), np.array([False]), 1.0)
    assert np.isfinite(far).all() and far[0] > 1000


def test_logistic_gd_unrolled(spark, sf001):
    from bidframe.plans import linear_models
    from bidframe.plans.examples import labeled
    rows = labeled(spark, sf001, "exam_pairs").orderBy("line_id").collect()
    X = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    Z = np.column_stack([(X - X.mean(0)) / X.std(0, ddof=1), np.ones(len(y))])
    w = np.zeros(3)
    for t in range(1, 101):
        p = 1 / (1 + np.exp(-(Z @ w)))
        w = w - (1 / math.sqrt(t)) * Z.T @ (p - y) / len(y)
    got = [r["weight"] for r in linear_models.logistic_gd(spark, sf001).orderBy("index").collect()]
    assert np.allclose(got, w, atol=1e-9)


def test_linear_gd_regression_unrolled(spark, sf001):
    from bidframe.plans import linear_models
    from bidframe.plans.examples import labeled
    rows = labeled(spark, sf001, "housing").collect()
    X = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    Z = np.column_stack([(X - X.mean(0)) / X.std(0, ddof=1), np.ones(len(y))])
    s = y.std(ddof=1)
    w = np.zeros(Z.shape[1])
    for t in range(1, 101):
        w = w - (1 / math.sqrt(t)) * Z.T @ (Z @ w - y / s) / len(y)
    out = {r["index"]: r for r in linear_models.linear_gd_regression(spark, sf001).collect()}
    assert np.allclose([out[i]["weight"] for i in range(Z.shape[1] - 1)] + [out[-1]["weight"]], w)
    assert out[0]["mse"] == pytest.approx(np.mean((s * (Z @ w) - y) ** 2))


def test_model_save_reload_scores_identically(spark, sf001):
    from bidframe.plans import linear_models
    rows = linear_models.model_save_reload(spark, sf001).collect()
    assert rows and all(r["prediction_before"] == r["prediction_after"] for r in rows)


def test_loss_gradient_against_numpy(spark, sf001):
    from bidframe.plans import examples
    rows = examples.labeled(spark, sf001, "tumor").collect()
    X = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    w = 0.01 * np.arange(1, 10)
    z = X @ w
    loss = np.mean(np.logaddexp(0, -z) + (1 - y) * z) + 0.05 * w @ w
    g = X.T @ (1 / (1 + np.exp(-z)) - y) / len(y) + 0.1 * w
    out = sorted(examples.loss_gradient(spark, sf001).collect(), key=lambda r: r["index"])
    assert out[0]["loss"] == pytest.approx(loss)
    assert np.allclose([r["gradient"] for r in out], g)


def test_one_vs_rest_matches_numpy(spark, sf001):
    from bidframe.plans import linear_models
    from bidframe.plans.examples import labeled
    rows = labeled(spark, sf001, "digits").collect()
    X = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    Z = np.column_stack([(X - X.mean(0)) / X.std(0, ddof=1), np.ones(len(y))])
    W = np.zeros((10, Z.shape[1]))
    for t in range(1, 51):
        for c in range(10):
            yc = (y == c + 1).astype(float)
            W[c] -= (1 / math.sqrt(t)) * Z.T @ (1 / (1 + np.exp(-(Z @ W[c]))) - yc) / len(y)
    pred = np.argmax(1 / (1 + np.exp(-(Z @ W.T))), axis=1) + 1
    expect = dict(zip([r["line_id"] for r in rows], pred))
    got = {r["line_id"]: r["prediction"] for r in linear_models.one_vs_rest_logistic(spark, sf001).collect()}
    assert got == {k: float(v) for k, v in expect.items()}
