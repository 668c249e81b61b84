"""Mini-batches and losses that the caller supplies."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidframe.models import gd, kernels
from bidframe.plans import linear_models
from bidframe.plans.examples import labeled


def best_pinball(X, y, share):
    """Least mean pinball loss by reweighted least squares with a shrinking smooth part."""
    A = np.c_[X, np.ones(len(y))]
    w = np.linalg.lstsq(A, y, rcond=None)[0]
    for smooth in np.geomspace(y.std(), 1e-4 * y.std(), 80):
        for _ in range(5):
            d = y - A @ w
            root = np.sqrt(np.where(d > 0, share, 1 - share) / np.maximum(abs(d), smooth))
            w = np.linalg.lstsq(A * root[:, None], y * root, rcond=None)[0]
    d = y - A @ w
    return np.where(d > 0, share * d, (share - 1) * d).mean()


def test_draws_depend_on_key_and_seed_alone(spark):
    rng = np.random.default_rng(3)
    rows = [(i, float(i % 2), [float(v) for v in rng.normal(size=3)]) for i in range(5000)]
    table = spark.createDataFrame(rows, "draw long, label double, x array<double>")

    def asymmetric(z, y):
        return np.abs(z - y), np.where(z > y, 1.0, -0.5)

    fits = [gd.descend(gd.make_design(table.orderBy(F.rand(k)), 3, dense=True, rows_per_partition=size), [gd.Loss(asymmetric)], 8,
                       lambda t: 0.3, fit_intercept=True, fraction=0.2, key="draw", seed=seed)
            for k, size, seed in ((1, 5000, 0), (2, 300, 0), (3, 300, 1))]
    assert np.allclose(fits[0][0], fits[1][0]) and not np.allclose(fits[0][0], fits[2][0])
    keys = np.arange(100_000)
    first, second = (kernels.drawn(keys, 0.2, s) for s in (1, 2))
    assert abs(first.mean() - 0.2) < 0.01 and abs((first & second).mean() - 0.04) < 0.005


def test_sparse_rows_are_drawn_whole():
    block = {"n": 3, "y": np.array([1.0, 2.0, 3.0]), "cols": {}, "idx": np.array([4, 5, 6]), "rows": np.array([0, 2, 2]), "val": np.ones(3)}
    part = kernels.part_of(block, np.array([False, True, True]))
    assert part["n"] == 2 and list(part["idx"]) == [5, 6] and list(part["rows"]) == [1, 1] and list(part["y"]) == [2, 3]


def test_least_squares_and_logistic_models_on_mini_batches(spark, sf001):
    housing = labeled(spark, sf001, "housing")
    whole, part = (linear_models.fit_scaled_least_squares(housing, fraction=f) for f in (1.0, 0.5))
    assert part["mse"] == pytest.approx(whole["mse"], rel=0.1) and part["weights"] != whole["weights"]
    _, full = linear_models.logistic_gd_history(spark, sf001, 30)
    _, half = linear_models.logistic_gd_history(spark, sf001, 30, fraction=0.5)
    assert full[-1] @ half[-1] >= 0.95 * np.linalg.norm(full[-1]) * np.linalg.norm(half[-1]) and not np.allclose(full[-1], half[-1])
