"""Models over sparse click data: LIBSVM files and open id spaces."""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidframe.functions.vectors import sigmoid
from bidframe.operators import metrics as M
from bidframe.operators.ordering import head_split, keyed_split
from bidframe.plans.examples import examples
from bidframe.session import cut_lineage, run_dir
from bidframe.sources import lines
from bidframe.sources.libsvm import to_ml_vectors
from bidframe.sources.sinks import export_weights

TREE_DEPTH = 5
REPORT_REG = 0.1
REPORT_ITERATIONS = 20
REPORT_TOL = 1e-4
NO_INTERCEPT_REG = 0.01
NO_INTERCEPT_TOL = 1e-10
SGD_ETA = 0.01
SGD_DECAY = 1e-6
SGD_ROUNDS = 10
TOP_WEIGHTS = 10


def _libsvm_split(spark: SparkSession, data_dir: str, dataset: str, salt: str, parts, job: str, folds: int = 0):
    parsed = lines.parse_libsvm(examples(spark, data_dir, dataset))
    size = parsed.select("size").first()["size"] if parsed.take(1) else 0
    split = keyed_split(parsed, "line_id", salt, parts)
    if folds:
        # Cross-validation folds as a keyed function of the line, independent of partitioning.
        split = split.withColumn("fold", F.pmod(F.xxhash64("line_id", F.lit(salt)), F.lit(folds)).cast("int"))
    vecs = to_ml_vectors(spark, split, size, f"{run_dir(spark, job)}/libsvm")
    return vecs, size


def fit_regression_tree(train: DataFrame, max_depth: int = TREE_DEPTH, folds: int = 3, seed: int = 7):
    """Variance regression tree of depth at most ``max_depth``.

    The depth and the minimum leaf size are chosen by k-fold cross-validation
    on the training rows only, so a small training set does not get a tree
    deeper than it supports.
    """
    tree = DecisionTreeRegressor(impurity="variance", seed=seed)
    grid = (ParamGridBuilder().addGrid(tree.maxDepth, list(range(1, max_depth + 1)))
            .addGrid(tree.minInstancesPerNode, [1, 5]).build())
    cv = CrossValidator(estimator=tree, estimatorParamMaps=grid, evaluator=RegressionEvaluator(metricName="mse"),
                        numFolds=folds, seed=seed, parallelism=4)
    if "fold" in train.columns:
        cv = cv.setFoldCol("fold")
    return cv.fit(train).bestModel


def libsvm_regression_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance regression tree (depth at most 5) on a 70% split; error measures on the other 30%."""
    vecs, _ = _libsvm_split(spark, data_dir, "svm_regress", "tree-split", [("train", 0.7), ("test", 0.3)], "svm_tree",
                            folds=3)
    vecs = vecs.cache()
    model = fit_regression_tree(vecs.where(F.col("part") == "train"))
    model.write().overwrite().save(f"{run_dir(spark, 'svm_tree_model')}/model")
    pred = model.transform(vecs.where(F.col("part") == "test"))
    out = M.regression_metrics(pred).withColumnRenamed("n", "test_rows")
    return out.select("test_rows", "mean_error", "mse", "rmse", "half_mse", "mean_root_error")


def _scores(model, df: DataFrame) -> DataFrame:
    return model.transform(df).select("label", "prediction",
                                      vector_to_array("probability")[1].alias("score"))


def confusion_report(scored: DataFrame) -> dict:
    r = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("prediction") == 1) & (F.col("label") == 1)).alias("tp"),
        F.count_if((F.col("prediction") == 1) & (F.col("label") != 1)).alias("fp"),
        F.count_if((F.col("prediction") != 1) & (F.col("label") == 1)).alias("fn"),
        F.count_if((F.col("prediction") != 1) & (F.col("label") != 1)).alias("tn"),
    ).first().asDict()
    n, tp, fp, fn, tn = r["rows"], r["tp"], r["fp"], r["fn"], r["tn"]
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    return {"rows": n, "accuracy": (tp + tn) / n if n else None, "precision": precision, "recall": recall, "f1": f1}


def lbfgs_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic model (L-BFGS, λ = 0.1, intercept) on a 60% split and a report for both splits."""
    vecs, size = _libsvm_split(spark, data_dir, "svm_click", "lbfgs-split", [("train", 0.6), ("test", 0.4)],
                               "lbfgs_click")
    vecs = vecs.cache()
    lr = LogisticRegression(regParam=REPORT_REG, elasticNetParam=0.0, maxIter=REPORT_ITERATIONS, tol=REPORT_TOL,
                            standardization=False, fitIntercept=True)
    model = lr.fit(vecs.where(F.col("part") == "train"))
    rows, report = [], {"intercept": model.intercept, "weights": model.coefficients.toArray().tolist(),
                        "features": size, "splits": {}}
    for part in ("train", "test"):
        scored = _scores(model, vecs.where(F.col("part") == part)).cache()
        c = confusion_report(scored)
        auc = M.roc_auc(scored, "label", "score").first()["auc"]
        pr = M.pr_auc(scored, "label", "score").first()["pr_auc"]
        report["splits"][part] = {**c, "auc": auc, "pr_auc": pr}
        rows.append((part, c["rows"], size, auc, pr, c["accuracy"], c["precision"], c["recall"], c["f1"]))
        scored.unpersist()
    out_dir = run_dir(spark, "lbfgs_click_report")
    spark.createDataFrame([(json.dumps(report),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{out_dir}/report")
    vecs.unpersist()
    return spark.createDataFrame(rows, "split string, rows bigint, features int, auc double, pr_auc double, "
                                       "accuracy double, precision double, recall double, f1 double")


def fit_no_intercept_logistic(train: DataFrame):
    lr = LogisticRegression(regParam=NO_INTERCEPT_REG, elasticNetParam=0.0, tol=NO_INTERCEPT_TOL, maxIter=1000,
                            standardization=False, fitIntercept=False)
    return lr.fit(train)


def distributed_logistic_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    vecs, _ = _libsvm_split(spark, data_dir, "svm_click", "dac-split", [("train", 0.8), ("test", 0.2)], "dac_click")
    vecs = vecs.cache()
    train = vecs.where(F.col("part") == "train")
    model = fit_no_intercept_logistic(train)
    test = _scores(model, vecs.where(F.col("part") == "test"))
    auc = M.roc_auc(test, "label", "score").first()["auc"]
    row = (train.count(), vecs.where(F.col("part") == "test").count(), auc)
    vecs.unpersist()
    return spark.createDataFrame([row], "train_rows bigint, test_rows bigint, auc double")


# ------------------------------------------------------------- open id space

def id_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = lines.parse_feature_ids(examples(spark, data_dir, "click_ids"))
    return head_split(parsed, ["line_id"], 0.8).withColumn(
        "part", F.when(F.col("part") == "test", "train").otherwise("test"))


def line_scores(occurrences: DataFrame, weights: DataFrame, rows: DataFrame) -> DataFrame:
    """sigmoid(sum of weights over each line's id occurrences); unknown ids add 0; empty lines 0.5."""
    sums = occurrences.join(weights, "feature_id", "left").groupBy("line_id").agg(
        F.sum(F.coalesce("weight", F.lit(0.0))).alias("z"))
    return rows.join(sums, "line_id", "left").withColumn("score", sigmoid(F.coalesce("z", F.lit(0.0))))


def sgd_round(weights: DataFrame, occ: DataFrame, rows: DataFrame, eta: float, decay: float) -> DataFrame:
    """One synchronous update: ``w_i ← w_i·(1 − decay) + eta·mean_{rows ∋ i}(y − p)``."""
    p = line_scores(occ, weights, rows)
    err = occ.select("line_id", "feature_id").distinct().join(p.select("line_id", "label", "score"), "line_id")
    grad = err.groupBy("feature_id").agg(F.avg(F.col("label") - F.col("score")).alias("g"))
    new = weights.join(grad, "feature_id", "full_outer").select(
        "feature_id",
        (F.coalesce("weight", F.lit(0.0)) * (1 - decay) + F.lit(eta) * F.coalesce("g", F.lit(0.0))).alias("weight"))
    return cut_lineage(new)


def train_sparse_click(spark: SparkSession, data_dir: str, rounds: int = SGD_ROUNDS, eta: float = SGD_ETA,
                       decay: float = SGD_DECAY):
    """Weights kept as a (feature_id, weight) table; held-out AUC after each round.

    Every round's weight table is kept (each is checkpointed); the held-out
    lines are then scored by all rounds in one join on ``feature_id`` (each
    line repeated once per round, a bounded expansion) and one AUC
    aggregation grouped by round.
    """
    data = cut_lineage(id_lines(spark, data_dir))
    occ = data.select("line_id", "part", F.explode("ids").alias("feature_id"))
    train_rows = data.where(F.col("part") == "train").select("line_id", "label")
    test_rows = data.where(F.col("part") == "test").select("line_id", "label")
    train_occ = occ.where(F.col("part") == "train").drop("part")
    test_occ = occ.where(F.col("part") == "test").drop("part")
    weights = spark.createDataFrame([], "feature_id bigint, weight double")
    n_train = train_rows.count()
    versions = None
    for r in range(1, rounds + 1):
        weights = sgd_round(weights, train_occ, train_rows, eta, decay)
        tagged = weights.withColumn("round", F.lit(r))
        versions = tagged if versions is None else versions.unionByName(tagged)
    sums = test_occ.join(versions, "feature_id").groupBy("round", "line_id").agg(F.sum("weight").alias("z"))
    per_round = test_rows.select("line_id", "label", F.explode(F.sequence(F.lit(1), F.lit(rounds))).alias("round"))
    scored = per_round.join(sums, ["round", "line_id"], "left").withColumn(
        "score", sigmoid(F.coalesce("z", F.lit(0.0))))
    aucs = {r["round"]: r["auc"] for r in M.roc_auc(scored, "label", "score", group_by=["round"]).collect()}
    history = [(r, n_train, aucs.get(r)) for r in range(1, rounds + 1)]
    return weights, history, data


def sparse_click_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    weights, history, _ = train_sparse_click(spark, data_dir)
    out_dir = run_dir(spark, "sparse_click_sgd")
    weights.write.mode("overwrite").parquet(f"{out_dir}/weights")
    export_weights(weights, f"{out_dir}/weights_tsv")
    return spark.createDataFrame(history, "round int, train_rows bigint, test_auc double")


def sparse_click_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    weights, _, data = train_sparse_click(spark, data_dir)
    occ = data.select("line_id", F.explode("ids").alias("feature_id"))
    return line_scores(occ, weights, data.select("line_id", "label")).select("line_id", "label", "score")


def top_feature_weights(spark: SparkSession, data_dir: str, k: int = TOP_WEIGHTS) -> DataFrame:
    weights, _, _ = train_sparse_click(spark, data_dir)
    export_weights(weights, f"{run_dir(spark, 'click_weights')}/weights_tsv")
    top = weights.orderBy(F.desc(F.abs("weight")), F.asc("feature_id")).limit(k).collect()
    rows = [(i + 1, r["feature_id"], r["weight"]) for i, r in enumerate(top)]
    return spark.createDataFrame(rows, "rank int, feature_id bigint, weight double")
