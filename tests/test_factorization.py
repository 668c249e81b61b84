import numpy as np

from bidframe.models import factorization


def test_steps_solve_the_ridge_regressions(spark):
    rng = np.random.default_rng(4)  # made-up ratings: one user with many, most with few, some pairs rated again
    rows = [(0, i, float(rng.integers(1, 6))) for i in range(-3, 27)]
    rows += [(int(u), int(i), float(r)) for u, i, r in zip(rng.integers(0, 40, 300), rng.integers(-3, 27, 300) ** 2 // 27, rng.integers(1, 6, 300))]
    rows += rows[:50]
    ratings = spark.createDataFrame(rows, "user_id int, item_id int, rating double").repartition(3)
    rank, reg = 6, 0.1
    model = factorization.fit(ratings, rank, 11, reg, 5, 4)
    users, items = ({r["id"]: np.array(r["features"]) for r in t.collect()} for t in (model.userFactors, model.itemFactors))
    assert set(users) == {u for u, _, _ in rows} and set(items) == {i for _, i, _ in rows}
    for user, vector in users.items():
        own = [(items[i], r) for u, i, r in rows if u == user]
        x, y = np.array([v for v, _ in own]), np.array([r for _, r in own])
        assert np.allclose(vector, np.linalg.solve(x.T @ x + reg * len(own) * np.eye(rank), x.T @ y), atol=1e-4)
    asked = spark.createDataFrame([(0, 1), (0, 999), (999, 1)], "user_id int, item_id int")
    predicted = model.transform(asked).collect()
    assert [r[:2] for r in predicted] == [(0, 1)] and np.isclose(predicted[0]["prediction"], users[0] @ items[1], atol=1e-4)
