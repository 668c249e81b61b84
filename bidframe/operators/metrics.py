"""Evaluation metrics as single aggregations.

Ranking metrics (ROC and PR areas) are exact: scores are first reduced to one
row per distinct score with positive and negative counts, and the running
counts over the score order come from ``running_sums`` (range-partitioned, no
single-task window).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidframe.operators.ordering import running_sums

LOG_LOSS_EPS = 1e-11


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, mean error, MSE, RMSE, half MSE and mean root absolute error."""
    e = F.col(label) - F.col(prediction)
    return df.agg(
        F.count(F.lit(1)).alias("n"), F.avg(e).alias("mean_error"), F.avg(e * e).alias("mse"),
        F.sqrt(F.avg(e * e)).alias("rmse"), (F.avg(e * e) / 2).alias("half_mse"),
        F.avg(F.sqrt(F.abs(e))).alias("mean_root_error"),
    )


def classification_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Right and wrong counts, accuracy and error rate (null on empty input)."""
    right = F.count_if(F.col(label) == F.col(prediction))
    wrong = F.count_if(F.col(label) != F.col(prediction))
    return df.agg(right.alias("right"), wrong.alias("wrong")).select(
        "right", "wrong",
        F.try_divide(F.col("right").cast("double"), F.col("right") + F.col("wrong")).alias("accuracy"),
        F.try_divide(F.col("wrong").cast("double"), F.col("right") + F.col("wrong")).alias("error_rate"),
    )


def score_counts(df: DataFrame, label: str, score: str, group_by: list[str] | None = None) -> DataFrame:
    g = group_by or []
    return df.groupBy(*g, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).cast("double").alias("pos"),
        F.count_if(F.col(label) != 1).cast("double").alias("neg"),
    )


def roc_auc(df: DataFrame, label: str = "label", score: str = "score", group_by: list[str] | None = None) -> DataFrame:
    """P(random positive outscores random negative), ties counting half.

    For each distinct score: pos · (negatives with a lower score + neg/2).
    """
    g = group_by or []
    counts = score_counts(df, label, score, g)
    cum = running_sums(counts, ["score"], ["neg"], group_by=g, inclusive=False, prefix="below_")
    agg = cum.groupBy(*g).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("below_neg") + F.col("neg") / 2)).alias("_area"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_area") / (F.col("positives") * F.col("negatives")))
    return agg.select(*g, F.col("positives").cast("bigint").alias("positives"),
                      F.col("negatives").cast("bigint").alias("negatives"), auc.alias("auc"))


def pr_auc(df: DataFrame, label: str = "label", score: str = "score", group_by: list[str] | None = None) -> DataFrame:
    """Area under precision-recall, thresholds at distinct scores (descending).

    The curve starts at (recall 0, precision at the first threshold) and the
    area is the trapezoid sum between consecutive points.
    """
    g = group_by or []
    counts = score_counts(df, label, score, g).withColumn("desc_score", -F.col("score"))
    cum = running_sums(counts, ["desc_score"], ["pos", "neg"], group_by=g, inclusive=True, prefix="tp_")
    cum = cum.withColumnRenamed("tp_pos", "tp").withColumnRenamed("tp_neg", "fp")
    if g:
        pts = cum.join(counts.groupBy(*g).agg(F.sum("pos").alias("P")), g)
    else:
        pts = cum.withColumn("P", F.lit(counts.agg(F.sum("pos")).first()[0]).cast("double"))
    pts = pts.where(F.col("P") > 0).select(
        *g, "desc_score", (F.col("tp") / F.col("P")).alias("recall"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("pos") / F.col("P")).alias("d_recall"),
        ((F.col("tp") - F.col("pos")) / F.col("P")).alias("prev_recall"),
        F.try_divide(F.col("tp") - F.col("pos"), F.col("tp") - F.col("pos") + F.col("fp") - F.col("neg")).alias("prev_precision"),
    )
    # The previous point's precision: at the first threshold (nothing before) the
    # curve starts at that threshold's own precision.
    prev_prec = F.coalesce(F.col("prev_precision"), F.col("precision"))
    area = F.col("d_recall") * (F.col("precision") + prev_prec) / 2
    return pts.groupBy(*g).agg(F.sum(area).alias("pr_auc"))


def log_loss(df: DataFrame, label: str = "label", p: str = "p", eps: float = LOG_LOSS_EPS) -> DataFrame:
    """Mean of -ln p (label 1) or -ln(1-p) (label 0); p at exactly 0 or 1 is moved by ``eps``."""
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(log_loss_term(F.col(label), F.col(p), eps)).alias("log_loss"))


def log_loss_term(label: Column, p: Column, eps: float = LOG_LOSS_EPS) -> Column:
    pc = F.when(p <= 0.0, F.lit(eps)).when(p >= 1.0, F.lit(1.0 - eps)).otherwise(p)
    return F.when(label == 1, -F.ln(pc)).otherwise(-F.ln(F.lit(1.0) - pc))


def censored_mae(df: DataFrame, label: str = "label", prediction: str = "prediction", censored: str = "censored") -> DataFrame:
    """Mean |prediction - label|; an overshoot on a censored row leaves sum and count."""
    used = ~(F.col(censored) & (F.col(prediction) > F.col(label)))
    err = F.when(used, F.abs(F.col(prediction) - F.col(label)))
    return df.agg(F.count(err).alias("rows_used"), F.avg(err).alias("mae"))


def rmse_report(pred: DataFrame, actual: DataFrame, keys: list[str], label: str = "rating",
                prediction: str = "prediction") -> DataFrame:
    """RMSE over matched pairs, the count of test rows and matches, and the legacy
    figure that divides the matched squared error by all test rows."""
    j = actual.join(pred, keys, "left")
    se = F.pow(F.col(prediction) - F.col(label), 2)
    agg = j.agg(F.count(F.lit(1)).alias("test_rows"), F.count(F.col(prediction)).alias("matched"),
                F.sum(se).alias("_sse"))
    return agg.select(
        "test_rows", "matched",
        F.sqrt(F.try_divide(F.col("_sse"), F.col("matched").cast("double"))).alias("rmse"),
        F.sqrt(F.try_divide(F.col("_sse"), F.col("test_rows").cast("double"))).alias("legacy_rmse"),
    )
