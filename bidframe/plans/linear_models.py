"""Dense linear and logistic models over the labelled training files."""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidframe.functions.vectors import dot_const, log1p_exp, sigmoid
from bidframe.models import gd
from bidframe.models import linear as L
from bidframe.operators import metrics as M
from bidframe.operators import ordering as O
from bidframe.operators.features import append_one, apply_standardizer, fit_standardizer, polynomial_features
from bidframe.plans.examples import labeled
from bidframe.session import cut_lineage, run_dir

GD_ITERATIONS = 100
OVR_ITERATIONS = 50
BALANCED_STEP = 0.1
BALANCED_TOL = 1e-4
BALANCED_MAX_ITERATIONS = 20000
L1_REG = 0.05
L1_ITERATIONS = 20
DIGIT_CLASSES = list(range(1, 11))


# ---------------------------------------------------------------- least squares

def fit_scaled_least_squares(df: DataFrame, iters: int = GD_ITERATIONS, fraction: float = 1.0, key: str = "line_id",
                             seed: int = 0) -> dict:
    """Least squares on z-scored features (sample deviation), a constant 1 and
    the label divided by its sample deviation; ``w ← w − (1/√t)·mean((w·x − y)·x)``.

    One aggregate gives the raw moments; scaling and all iterations are exact
    algebra on the ``d × d`` matrix.  With a ``fraction`` below 1, each
    iteration is a pass over that share of the rows, drawn anew by their ``key``.
    """
    d = len(df.select("features").first()[0])
    m = L.moments(df, "features", "label", d)
    n = m["n"]
    mean, sd = L.standardization_from_moments(m, ddof=1)
    y_sd = float(np.sqrt(max((m["syy"] - m["sy"] ** 2 / n) / max(n - 1, 1), 0.0)))
    scale = y_sd if y_sd > 0 else 1.0
    A, b = L.scaled_moments(m, mean, sd, scale)
    if fraction < 1:
        rows = df.select((F.col("label") / scale).alias("label"), append_one(apply_standardizer("features", mean, sd)).alias("x"),
                         F.xxhash64(key).alias("draw"))
        W, _ = gd.descend(gd.make_design(rows, d + 1, dense=True), [gd.Loss("squared")], iters, L.inverse_sqrt_step(1.0),
                          fraction=fraction, key="draw", seed=seed)
        w = W[0]
    else:
        w = L.least_squares_gd(A, b, n, iters, L.inverse_sqrt_step(1.0))
    mse = (scale ** 2 * (w @ A @ w) - 2 * scale ** 2 * (w @ b) + m["syy"]) / n
    return {"mean": mean.tolist(), "sd": sd.tolist(), "label_scale": scale, "weights": w.tolist(),
            "mse": float(mse)}


def score_scaled_linear(df: DataFrame, model: dict, out: str = "prediction") -> DataFrame:
    z = append_one(apply_standardizer("features", model["mean"], model["sd"]))
    return df.withColumn(out, dot_const(z, model["weights"]) * F.lit(model["label_scale"]))


def linear_gd_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_scaled_least_squares(labeled(spark, data_dir, "housing"))
    w = model["weights"]
    rows = [(i if i < len(w) - 1 else -1, float(v), model["mse"]) for i, v in enumerate(w)]
    return spark.createDataFrame(rows, "index int, weight double, mse double")


def save_linear_model(spark: SparkSession, model: dict, path: str) -> None:
    """Scaler and weights as a one-row Parquet parameter table."""
    spark.createDataFrame([(json.dumps(model),)], "model string").write.mode("overwrite").parquet(path)


def load_linear_model(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.parquet(path).first()["model"])


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores before saving and after reloading in a new session must be equal."""
    housing = labeled(spark, data_dir, "housing")
    model = fit_scaled_least_squares(housing)
    path = f"{run_dir(spark, 'linear_model')}/model"
    save_linear_model(spark, model, path)
    before = score_scaled_linear(housing, model, "prediction_before").select("line_id", "prediction_before")
    fresh = spark.newSession()
    reloaded = load_linear_model(fresh, path)
    again = labeled(fresh, data_dir, "housing")
    after = score_scaled_linear(again, reloaded, "prediction_after").select("line_id", "prediction_after")
    joined = before.join(after.toDF("line_id", "prediction_after"), "line_id")
    return joined.select("line_id", "prediction_before", "prediction_after")


# ---------------------------------------------------------------- logistic

def scaled_with_bias(df: DataFrame, means=None, sds=None, fit_on: DataFrame | None = None) -> tuple[DataFrame, int]:
    if means is None:
        means, sds = fit_standardizer(fit_on if fit_on is not None else df, "features", ddof=1)
    return df.withColumn("x", append_one(apply_standardizer("features", means, sds))), len(means) + 1


def logistic_gd_history(spark: SparkSession, data_dir: str, iters: int = GD_ITERATIONS, fraction: float = 1.0, seed: int = 0):
    """The rows and the weights after every iteration; each iteration may draw a new ``fraction`` of the rows."""
    pairs = labeled(spark, data_dir, "exam_pairs")
    data, d = scaled_with_bias(pairs)
    design = gd.make_design(data.select("line_id", "label", "x"), d, dense=True)
    hist = []
    gd.descend(design, [gd.Loss("logistic")], iters, L.inverse_sqrt_step(1.0),
               on_iteration=lambda t, W, b, loss: hist.append(W[0]), fraction=fraction, key="line_id", seed=seed)
    return design.df, hist


def logistic_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    data, hist = logistic_gd_history(spark, data_dir)
    w = hist[-1]
    data.unpersist()
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(w)], "index int, weight double")


def training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective and AUC after every iteration, from one scoring pass over the rows.

    Each row is scored by every weight version at once (the versions travel
    as one broadcast matrix of iterations × d) and then unstacked to
    ``(iteration, z)`` rows, a per-row expansion bounded by the iteration count.
    """
    design_df, hist = logistic_gd_history(spark, data_dir)
    d = len(hist[0])
    design = gd.Design(design_df, d, dense=True, tasks=design_df.rdd.getNumPartitions())
    names = [f"z{t + 1}" for t in range(len(hist))]
    wide = gd.score(design, np.array(hist), np.zeros(len(hist)), names, ["label"])
    long = wide.select("label", F.explode(F.array(*[
        F.struct(F.lit(t + 1).alias("iteration"), F.col(n).alias("z")) for t, n in enumerate(names)])).alias("s"))
    scored = long.select(F.col("s.iteration").alias("iteration"), "label", F.col("s.z").alias("z"))
    loss = scored.groupBy("iteration").agg(
        F.avg(log1p_exp(-F.col("z")) + (F.lit(1.0) - F.col("label")) * F.col("z")).alias("loss"))
    auc = M.roc_auc(scored.withColumn("score", F.col("z")), "label", "score", group_by=["iteration"])
    return loss.join(auc.select("iteration", "auc"), "iteration").select("iteration", "loss", "auc")


def one_vs_rest_logistic(spark: SparkSession, data_dir: str, iters: int = OVR_ITERATIONS) -> DataFrame:
    """Ten binary models trained together (one aggregate per iteration); highest probability wins."""
    dg = labeled(spark, data_dir, "digits")
    data, d = scaled_with_bias(dg)
    design = gd.make_design(data.select("line_id", "label", "x"), d, dense=True)
    data = design.df
    W, _ = gd.descend(design, [gd.Loss("logistic", target=float(c)) for c in DIGIT_CLASSES], iters,
                      L.inverse_sqrt_step(1.0))
    probs = F.array(*[F.struct(sigmoid(dot_const("x", W[k])).alias("p"), F.lit(-c).alias("neg_class"))
                      for k, c in enumerate(DIGIT_CLASSES)])
    best = F.array_max(probs)
    out = data.select("line_id", "label", (-best["neg_class"]).cast("double").alias("prediction"))
    return out.withColumn("correct", F.col("label") == F.col("prediction"))


def balanced_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    credit = labeled(spark, data_dir, "credit")
    split = O.head_split(credit, ["line_id"], 0.2)
    test = split.where(F.col("part") == "test")
    rest = split.where(F.col("part") == "train")
    train = O.balance_classes(rest, "label", "line_id")
    means, sds = fit_standardizer(train, "features", ddof=1)
    train_x, d = scaled_with_bias(train, means, sds)
    design = gd.make_design(train_x.select("label", "x"), d, dense=True)
    train_x = design.df
    norms = []

    def settled(t, loss, g):
        norms.append(float(np.linalg.norm(g)))
        return len(norms) > 1 and abs(norms[-1] - norms[-2]) <= BALANCED_TOL

    W, _ = gd.descend(design, [gd.Loss("logistic")], BALANCED_MAX_ITERATIONS, L.constant_step(BALANCED_STEP),
                      until=settled)
    w = W[0]
    hist = norms[:-1]
    test_x, _ = scaled_with_bias(test, means, sds)
    pred = test_x.select("label", F.when(dot_const("x", w) >= 0, 1.0).otherwise(0.0).alias("prediction"))
    acc = M.classification_metrics(pred).first()["accuracy"]
    row = (train_x.count(), test.count(), len(hist), acc)
    train_x.unpersist()
    return spark.createDataFrame([row], "train_rows bigint, test_rows bigint, iterations int, test_accuracy double")


def polynomial_l1_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1 logistic model on the 14 z-scored monomials of (x1, x2) up to degree 4.

    The penalty and the reported weights are those of the z-scored features.
    """
    pairs = labeled(spark, data_dir, "exam_pairs")
    poly, terms = polynomial_features(F.col("features")[0], F.col("features")[1], 4)
    raw = pairs.select("label", poly.alias("features"))
    means, sds = fit_standardizer(raw, "features", ddof=1)
    data = raw.select("label", array_to_vector(apply_standardizer("features", means, sds)).alias("features")).cache()
    lr = LogisticRegression(regParam=L1_REG, elasticNetParam=1.0, maxIter=L1_ITERATIONS, standardization=False)
    model = lr.fit(data)
    acc = M.classification_metrics(model.transform(data)).first()["accuracy"]
    coef = model.coefficients.toArray()
    rows = [(a, b, float(coef[i]), acc) for i, (a, b) in enumerate(terms)]
    rows.append((0, 0, float(model.intercept), acc))
    data.unpersist()
    return spark.createDataFrame(rows, "a int, b int, weight double, train_accuracy double")


def plain_logistic_accuracy(spark: SparkSession, data_dir: str) -> float:
    """Training accuracy of an unpenalized logistic model on x1, x2 alone (the comparison point)."""
    pairs = labeled(spark, data_dir, "exam_pairs")
    data = pairs.select("label", array_to_vector("features").alias("features"))
    model = LogisticRegression(maxIter=100).fit(data)
    return M.classification_metrics(model.transform(data)).first()["accuracy"]


def multinomial_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-class logistic model on z-scored digits; predictions for the 20% hold-out."""
    dg = labeled(spark, data_dir, "digits")
    split = O.keyed_split(dg, "line_id", "digits-split", [("train", 0.8), ("test", 0.2)])
    split = cut_lineage(split)
    train = split.where(F.col("part") == "train")
    means, sds = fit_standardizer(train, "features", ddof=1)
    scaled = split.withColumn("features", array_to_vector(apply_standardizer("features", means, sds)))
    model = LogisticRegression(family="multinomial", maxIter=200, regParam=0.0).fit(
        scaled.where(F.col("part") == "train"))
    test = model.transform(scaled.where(F.col("part") == "test"))
    return test.select("line_id", "label", "prediction")


