"""Parsing and splitting jobs over the landed training files (``example_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidframe.functions.hashing import uniform_sql
from bidframe.functions.vectors import dot_const
from bidframe.models.linear import loss_and_gradient
from bidframe.operators import metrics as M
from bidframe.operators import ordering as O
from bidframe.sources import lines
from bidframe.sources.checks import checked_lines, folder_report
from bidframe.sources.tables import read_table

LABELED_DATASETS = ["tumor", "credit", "digits", "housing", "exam_pairs"]
HEAD_FRACTION = 0.2
LOSS_GRADIENT_REG = 0.1


def examples(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    ex = read_table(spark, data_dir, "example_lines")
    return ex.where(F.col("dataset") == dataset).select("line_id", "line")


def labeled(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return lines.parse_labeled(examples(spark, data_dir, dataset), dataset)


def parse_libsvm_lines(spark: SparkSession, data_dir: str, dataset: str = "svm_regress") -> DataFrame:
    return lines.parse_libsvm(examples(spark, data_dir, dataset))


def parse_feature_id_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.parse_feature_ids(examples(spark, data_dir, "click_ids"))


def parse_labeled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for ds in LABELED_DATASETS:
        part = labeled(spark, data_dir, ds)
        out = part if out is None else out.unionByName(part)
    return out


def training_folder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What can be trained on: usable and unusable lines, widths and labels per data set."""
    return folder_report(checked_lines(read_table(spark, data_dir, "example_lines").select("dataset", "line")))


def head_split(spark: SparkSession, data_dir: str, fraction: float = HEAD_FRACTION) -> DataFrame:
    """The leading fifth of all example lines by line_id is 'test', the rest 'train'."""
    ex = read_table(spark, data_dir, "example_lines").select("line_id")
    return O.head_split(ex, ["line_id"], fraction).select("line_id", "part")


HEAD_SPLIT_SQL = """
SELECT line_id, CASE WHEN row_number() OVER (ORDER BY line_id) - 1 < floor(0.2 * count(*) OVER ())
                     THEN 'test' ELSE 'train' END AS part
FROM example_lines
"""


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    credit = labeled(spark, data_dir, "credit")
    return O.balance_classes(credit, "label", "line_id").select("line_id", "label")


def loss_gradient(spark: SparkSession, data_dir: str, reg: float = LOSS_GRADIENT_REG) -> DataFrame:
    """Mean logistic objective and gradient on the tumor table at weights 0.01·(j+1)."""
    tumor = labeled(spark, data_dir, "tumor")
    w = [0.01 * (j + 1) for j in range(9)]
    loss, grad, _ = loss_and_gradient(tumor, "features", "label", w, reg)
    rows = [(j, float(grad[j]), float(loss)) for j in range(len(w))]
    return spark.createDataFrame(rows, "index int, gradient double, loss double")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error measures of the stand-in predictor 3 + 2·x1 − x2 + 0.5·x3 on the housing rows."""
    h = labeled(spark, data_dir, "housing")
    pred = h.select("label", (F.lit(3.0) + dot_const("features", [2.0, -1.0, 0.5])).alias("prediction"))
    return M.regression_metrics(pred)


# SQL (DuckDB) stating the stand-in regression metrics and the loss/gradient.
REGRESSION_METRICS_SQL = r"""
WITH t AS (SELECT trim(line) AS l FROM example_lines WHERE dataset = 'housing'),
p AS (SELECT list_transform(list_concat([split_part(l, ',', 1)],
                                        regexp_split_to_array(trim(substr(l, length(split_part(l, ',', 1)) + 2)), '\s+')),
                            lambda x: TRY_CAST(x AS DOUBLE)) AS v
      FROM t WHERE length(l) > 0 AND contains(l, ',')),
h AS (SELECT v[1] AS label, 3 + 2 * v[2] - v[3] + 0.5 * v[4] AS prediction FROM p WHERE len(v) > 1 AND list_count(v) = len(v))
SELECT count(*) AS n, avg(label - prediction) AS mean_error, avg((label - prediction) ^ 2) AS mse,
       sqrt(avg((label - prediction) ^ 2)) AS rmse, avg((label - prediction) ^ 2) / 2 AS half_mse,
       avg(sqrt(abs(label - prediction))) AS mean_root_error
FROM h
"""

LOSS_GRADIENT_SQL = r"""
WITH raw AS (SELECT list_transform(string_split(trim(line), ','), lambda x: TRY_CAST(x AS DOUBLE)) AS v
             FROM example_lines WHERE dataset = 'tumor' AND length(trim(line)) > 0),
t AS (SELECT v[1] AS y, v[2:] AS x FROM raw WHERE len(v) > 1 AND list_count(v) = len(v)),
z AS (SELECT y, x, list_sum(list_transform(range(len(x)), lambda j: x[j + 1] * 0.01 * (j + 1))) AS z FROM t),
loss AS (SELECT avg(greatest(-z, 0) + ln(1 + exp(-abs(z))) + (1 - y) * z)
                + 0.05 * (SELECT sum((0.01 * (j + 1)) ^ 2) FROM range(9) r(j)) AS loss FROM z),
cells AS (SELECT unnest(range(len(x))) AS j, unnest(x) AS xj, 1 / (1 + exp(-z)) - y AS e FROM z)
SELECT CAST(j AS INTEGER) AS index, avg(e * xj) + 0.1 * 0.01 * (j + 1) AS gradient, loss.loss
FROM cells, loss GROUP BY j, loss.loss
"""


PARSE_FEATURE_ID_LINES_SQL = r"""
WITH t AS (SELECT line_id, trim(line) AS l FROM example_lines WHERE dataset = 'click_ids'),
p AS (SELECT line_id, regexp_split_to_array(l, '\s+') AS s FROM t WHERE length(l) > 0),
q AS (SELECT line_id, TRY_CAST(s[1] AS DOUBLE) AS label,
             list_transform(s[2:], lambda x: TRY_CAST(split_part(x, ':', 1) AS BIGINT)) AS ids FROM p)
SELECT line_id, label, ids FROM q WHERE label IS NOT NULL AND list_count(ids) = len(ids)
"""


def _labeled_sql(dataset: str, split: str, label_first: bool, shift: float = 0.0) -> str:
    label = "v[1]" if label_first else f"v[len(v)] - {shift}"
    feats = "v[2:]" if label_first else "v[1:len(v) - 1]"
    return f"""
SELECT line_id, '{dataset}' AS dataset, {label} AS label, {feats} AS features
FROM (SELECT line_id, list_transform({split}, lambda x: TRY_CAST(x AS DOUBLE)) AS v
      FROM example_lines WHERE dataset = '{dataset}' AND length(trim(line)) > 0)
WHERE len(v) > 1 AND list_count(v) = len(v)"""


_HOUSING_SPLIT = (r"CASE WHEN contains(trim(line), ',') THEN list_concat([split_part(trim(line), ',', 1)], "
                  r"regexp_split_to_array(trim(substr(trim(line), length(split_part(trim(line), ',', 1)) + 2)), '\s+')) END")

PARSE_LABELED_LINES_SQL = " UNION ALL ".join([
    _labeled_sql("tumor", "string_split(trim(line), ',')", True),
    _labeled_sql("credit", r"regexp_split_to_array(trim(line), '\s+')", False, 1.0),
    _labeled_sql("digits", "string_split(trim(line), ',')", False),
    _labeled_sql("housing", _HOUSING_SPLIT, True),
    _labeled_sql("exam_pairs", "string_split(trim(line), ',')", False),
])

BALANCE_CLASSES_SQL = f"""
WITH credit AS ({_labeled_sql("credit", r"regexp_split_to_array(trim(line), '\s+')", False, 1.0)}),
c AS (SELECT label, count(*) AS n FROM credit GROUP BY label),
small AS (SELECT label, n FROM c ORDER BY n, label LIMIT 1),
large AS (SELECT label FROM c ORDER BY n, label LIMIT 1 OFFSET 1),
big AS (SELECT line_id, label, row_number() OVER (ORDER BY {uniform_sql("line_id", "balance")}, line_id) - 1 AS rk
        FROM credit WHERE label = (SELECT label FROM large))
SELECT line_id, label FROM credit WHERE label = (SELECT label FROM small)
UNION ALL
SELECT line_id, label FROM big WHERE rk < (SELECT n FROM small)
"""


PARSE_LIBSVM_LINES_SQL = r"""
WITH t AS (SELECT line_id, trim(line) AS l FROM example_lines WHERE dataset = 'svm_regress'),
s AS (SELECT line_id, regexp_split_to_array(l, '\s+') AS s FROM t WHERE length(l) > 0 AND NOT starts_with(l, '#')),
p AS (SELECT line_id, TRY_CAST(s[1] AS DOUBLE) AS label,
             list_transform(s[2:], lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER) - 1) AS idx,
             list_transform(s[2:], lambda x: TRY_CAST(regexp_extract(x, '[^:]*$') AS DOUBLE)) AS val FROM s),
ok AS (SELECT * FROM p WHERE label IS NOT NULL AND list_count(idx) = len(idx) AND list_count(val) = len(val)
                         AND coalesce(list_min(idx), 0) >= 0),
z AS (SELECT line_id, label, list_sort(list_transform(range(len(idx)), lambda k: {'i': idx[k + 1], 'v': val[k + 1]})) AS z
      FROM ok)
SELECT line_id, label, CAST((SELECT max(list_max(idx)) FROM ok) + 1 AS INTEGER) AS size,
       list_transform(z, lambda e: e.i) AS indices, list_transform(z, lambda e: e.v) AS values
FROM z
"""
