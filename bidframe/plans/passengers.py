"""Passenger survival: quoted CSV parsing, coded features, a Gini tree and its leaf rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidframe.models import trees
from bidframe.operators.features import bucketize
from bidframe.operators.metrics import classification_metrics as _classification_metrics
from bidframe.operators.ordering import keyed_split
from bidframe.session import run_dir
from bidframe.sources.delimited import PASSENGER_FIELDS, parse_quoted_csv
from bidframe.sources.sinks import write_delimited
from bidframe.sources.tables import read_table

# Age bins (left-closed) used by the survival tree; negative (missing) ages get bin 6.
AGE_EDGES = [0, 10, 16, 24, 36, 60]
MISSING_AGE_BUCKET = 6
TREE_FEATURES = ["pclass_code", "sex_code", "age_bucket"]
TREE_NAMES = ["pClass", "sex", "ageBucket"]
TREE_LEVELS = [3, 2, 7]


def passenger_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_quoted_csv(read_table(spark, data_dir, "passenger_lines"), PASSENGER_FIELDS)


def coded_passengers(fields: DataFrame) -> DataFrame:
    """Coded features with missing age and fare filled with -1."""
    age = F.coalesce(F.col("age").try_cast("double"), F.lit(-1.0))
    fare = F.coalesce(F.col("fare").try_cast("double"), F.lit(-1.0))
    return fields.select(
        "line_no",
        F.col("id").try_cast("bigint").alias("id"),
        F.col("survived").try_cast("double").alias("label"),
        "name",
        (F.col("pclass").try_cast("int") - 1).alias("pclass_code"),
        F.when(F.col("sex") == "female", 0).otherwise(1).alias("sex_code"),
        age.alias("age"),
        fare.alias("fare"),
        bucketize(age, AGE_EDGES, MISSING_AGE_BUCKET).alias("age_bucket"),
    )


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return coded_passengers(passenger_fields(spark, data_dir))


def passenger_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions (0-11) that are empty in at least one line, with the number of such lines."""
    f = passenger_fields(spark, data_dir)
    counts = f.agg(*[F.count_if(F.col(c).isNull()).alias(str(i)) for i, c in enumerate(PASSENGER_FIELDS)])
    stacked = counts.selectExpr(
        "stack(12, " + ", ".join(f"{i}, `{i}`" for i in range(12)) + ") AS (position, empty_lines)"
    )
    return stacked.where(F.col("empty_lines") > 0).select(F.col("position").cast("int"), "empty_lines")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the stand-in rule 'females survive' against the survival labels."""
    p = passenger_features(spark, data_dir)
    pred = p.select("label", F.when(F.col("sex_code") == 0, 1.0).otherwise(0.0).alias("prediction"))
    return _classification_metrics(pred)


def _tree_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    p = passenger_features(spark, data_dir).where(F.col("id").isNotNull() & F.col("label").isNotNull()
                                                  & F.col("pclass_code").between(0, 2))
    split = keyed_split(p, "id", "passenger-split", [("train", 0.7), ("test", 0.3)])
    return trees.nominal_features(split, TREE_FEATURES, TREE_LEVELS, TREE_NAMES)


def train_survival_tree(spark: SparkSession, data_dir: str):
    data = _tree_inputs(spark, data_dir).cache()
    model = trees.fit_tree_classifier(data.where(F.col("part") == "train"), depth=4, bins=32)
    return model, data


def survival_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-4 Gini tree on class, sex and age bucket; id,prediction rows of the 30% hold-out."""
    model, data = train_survival_tree(spark, data_dir)
    out_dir = run_dir(spark, "survival_tree")
    model.write().overwrite().save(f"{out_dir}/model")
    scored = model.transform(data.where(F.col("part") == "test")).select("id", "label", "prediction")
    scored.write.mode("overwrite").parquet(f"{out_dir}/predictions_table")
    scored = spark.read.parquet(f"{out_dir}/predictions_table")
    write_delimited(scored.select("id", F.col("prediction").cast("int").alias("prediction")),
                    f"{out_dir}/predictions_csv", header=True)
    data.unpersist()
    return scored


def survival_tree_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passenger labelled with the readable rule of the tree leaf it reaches."""
    model, data = train_survival_tree(spark, data_dir)
    everyone = passenger_features(spark, data_dir)
    rule = trees.leaf_rule_column(model, TREE_FEATURES, TREE_NAMES)
    out = everyone.select(rule.alias("rule"), "label").groupBy("rule").agg(
        F.count(F.lit(1)).alias("passengers"), F.avg("label").alias("survival_rate"))
    data.unpersist()
    return out


# SQL (DuckDB) stating the parsed passengers, their empty columns and the stand-in metrics.
PASSENGERS_CTE = r"""
WITH raw AS (SELECT line_no, regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS r FROM passenger_lines),
uq AS (SELECT line_no, list_transform(r, lambda x: nullif(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                                            THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END, ''))
                       AS v FROM raw),
pf AS (SELECT line_no, TRY_CAST(v[1] AS BIGINT) AS id, TRY_CAST(v[2] AS DOUBLE) AS label, v[4] AS name,
              TRY_CAST(v[3] AS INTEGER) - 1 AS pclass_code, CASE WHEN v[5] = 'female' THEN 0 ELSE 1 END AS sex_code,
              coalesce(TRY_CAST(v[6] AS DOUBLE), -1.0) AS age, coalesce(TRY_CAST(v[10] AS DOUBLE), -1.0) AS fare
       FROM uq),
passengers AS (SELECT *, CASE WHEN age < 0 THEN 6 WHEN age < 10 THEN 0 WHEN age < 16 THEN 1 WHEN age < 24 THEN 2
                              WHEN age < 36 THEN 3 WHEN age < 60 THEN 4 ELSE 5 END AS age_bucket FROM pf)
"""

PASSENGER_FEATURES_SQL = PASSENGERS_CTE + "SELECT * FROM passengers"

PASSENGER_MISSING_COLUMNS_SQL = PASSENGERS_CTE + """
SELECT CAST(k AS INTEGER) AS position, count(*) AS empty_lines
FROM (SELECT unnest(range(12)) AS k, v FROM uq) WHERE v[k + 1] IS NULL GROUP BY k
"""

CLASSIFICATION_METRICS_SQL = PASSENGERS_CTE + """
SELECT count(*) FILTER (WHERE label = p) AS right, count(*) FILTER (WHERE label <> p) AS wrong,
       count(*) FILTER (WHERE label = p) / nullif(count(*) FILTER (WHERE label = p OR label <> p), 0) AS accuracy,
       count(*) FILTER (WHERE label <> p) / nullif(count(*) FILTER (WHERE label = p OR label <> p), 0) AS error_rate
FROM (SELECT label, CASE WHEN sex_code = 0 THEN 1.0 ELSE 0.0 END AS p FROM passengers)
"""
