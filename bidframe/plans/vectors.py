"""Jobs over unlabelled vectors (``shapes``) and the dense ``digits`` table.

Small fixed inputs of these jobs (k centroids, projection vectors, per-column
statistics) are the only things held on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidframe.operators import matrix as MX
from bidframe.operators.features import apply_standardizer, fit_standardizer
from bidframe.operators.ordering import with_row_index
from bidframe.sources import lines
from bidframe.sources.tables import read_table

STAND_IN_CENTROIDS = 5
KMEANS_K = 5
KMEANS_TOL = 0.001
RETAINED_VARIANCE = 0.99


def examples(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    ex = read_table(spark, data_dir, "example_lines")
    return ex.where(F.col("dataset") == dataset).select("line_id", "line")


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.parse_vectors(examples(spark, data_dir, "shapes"))


def digits(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.parse_labeled(examples(spark, data_dir, "digits"), "digits")


def parse_vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return points(spark, data_dir)


def vector_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return MX.coordinate_stats(points(spark, data_dir), "values")


def covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    p = points(spark, data_dir)
    return MX.covariance_entries(p, "values", MX.width(p, "values"))


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    x = digits(spark, data_dir)
    return MX.gram_entries(x, "features", MX.width(x, "features"))


def weighted_column_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    x = digits(spark, data_dir).select("line_id", "features")
    v = digits(spark, data_dir).select("line_id", F.col("label").alias("v"))
    return MX.weighted_column_sums(x, v, "line_id", "features", "v")


def fitted_on_lower_half(df: DataFrame, key: str, col: str) -> tuple[list[float], list[float]]:
    """Mean and sample deviation fitted on rows whose key is below the key's median."""
    n = df.count()
    idx = with_row_index(df.select(key, col), [key], name="_pos")
    return fit_standardizer(idx.where(F.col("_pos") < n // 2), col, ddof=1)


def standardized_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    d = digits(spark, data_dir)
    means, sds = fitted_on_lower_half(d, "line_id", "features")
    return d.select("line_id", apply_standardizer("features", means, sds).alias("scaled"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardized_digits(spark, data_dir)


# Projection vectors: all ones, and alternating +1/-1.
def _projection_vectors(d: int) -> list[list[float]]:
    return [[1.0] * d, [1.0 if i % 2 == 0 else -1.0 for i in range(d)]]


def project_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = points(spark, data_dir)
    return p.select("line_id", MX.project("values", _projection_vectors(MX.width(p, "values"))).alias("projection"))


def concat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    left = standardized_digits(spark, data_dir)
    right = digits(spark, data_dir).select("line_id", "features")
    return MX.concat_vectors(left, right, "line_id", "scaled", "features", "combined")


def edit_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return points(spark, data_dir).select("line_id", *MX.edit_vector("values"))


def earliest_points(p: DataFrame, k: int = STAND_IN_CENTROIDS) -> list[list[float]]:
    """Values of the ``k`` points with the smallest line ids (a top-k, not a full sort)."""
    return [list(r["values"]) for r in p.orderBy("line_id").limit(k).collect()]


def clustering_cost_of(p: DataFrame, centroids) -> DataFrame:
    return p.agg(F.sum(MX.nearest_centroid("values", centroids)["distance"]).alias("cost"))


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    p = points(spark, data_dir)
    return clustering_cost_of(p, earliest_points(p))


def quantize_points(spark: SparkSession, data_dir: str) -> DataFrame:
    p = points(spark, data_dir)
    cents = earliest_points(p)
    table = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in cents])
    near = MX.nearest_centroid("values", cents)
    return p.select("line_id", near["index"].alias("centroid")).select(
        "line_id", "centroid", F.element_at(table, F.col("centroid") + 1).alias("values"))


def fit_kmeans(p: DataFrame, k: int = KMEANS_K, tol: float = KMEANS_TOL, seeds=(1, 2, 3)):
    """Centroids from ``pyspark.ml`` k-means (k-means|| start); the lowest-cost of a few seeds."""
    data = p.select(array_to_vector("values").alias("features")).cache()
    best = None
    for seed in seeds:
        model = KMeans(k=k, tol=tol, seed=seed, maxIter=100).fit(data)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    data.unpersist()
    cents = sorted([list(map(float, c)) for c in best[1].clusterCenters()])
    return cents


def kmeans_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    p = points(spark, data_dir).cache()
    cents = fit_kmeans(p)
    cost = clustering_cost_of(p, cents).first()["cost"]
    rows = [(i, c, float(cost)) for i, c in enumerate(cents)]
    return spark.createDataFrame(rows, "centroid int, values array<double>, cost double")


def _zscores(p: DataFrame):
    means, sds = fit_standardizer(p, "values", ddof=1)
    return p.select("line_id", apply_standardizer("values", means, sds).alias("z")), len(means)


def principal_directions(p: DataFrame):
    """Eigenvalues (descending) and unit eigenvectors of the sample covariance of z-scores.

    The ``d × d`` covariance comes from one aggregate; the eigen-decomposition
    of that small matrix runs on the driver.  Each direction's sign is fixed so
    its largest-magnitude entry is positive.
    """
    z, d = _zscores(p)
    cov = MX.to_matrix(MX.covariance_entries(z, "z", d), d)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for k in range(d):
        if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
            vecs[:, k] = -vecs[:, k]
    return np.clip(vals, 0.0, None), vecs, z


def retained_table(vals: np.ndarray, target: float = RETAINED_VARIANCE):
    total = float(vals.sum())
    cum = np.cumsum(vals) / total if total > 0 else np.ones_like(vals)
    chosen = int(np.argmax(cum >= target - 1e-12)) + 1
    return [(k + 1, float(cum[k]), k + 1 == chosen) for k in range(len(vals))], chosen


def choose_components(spark: SparkSession, data_dir: str) -> DataFrame:
    vals, _, _ = principal_directions(points(spark, data_dir))
    rows, _ = retained_table(vals)
    return spark.createDataFrame(rows, "k int, retained double, chosen boolean")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    vals, vecs, z = principal_directions(points(spark, data_dir))
    _, k = retained_table(vals)
    return z.select("line_id", MX.project("z", [vecs[:, i].tolist() for i in range(k)]).alias("projection"))




# SQL (DuckDB) stating the results of the vector jobs over ``example_lines``.
SHAPES_POINTS_CTE = r"""
WITH raw AS (SELECT line_id, list_transform(regexp_split_to_array(trim(line), '\s+'), lambda x: TRY_CAST(x AS DOUBLE)) AS v
             FROM example_lines WHERE dataset = 'shapes' AND length(trim(line)) > 0),
pts AS (SELECT line_id, v FROM raw WHERE len(v) > 0 AND list_count(v) = len(v)),
cells AS (SELECT line_id, unnest(range(len(v))) AS i, unnest(v) AS x FROM pts)
"""

PARSE_VECTOR_LINES_SQL = SHAPES_POINTS_CTE + "SELECT line_id, v AS values FROM pts"

VECTOR_STATS_SQL = SHAPES_POINTS_CTE + """
SELECT CAST(i AS INTEGER) AS index, avg(x) AS mean, stddev_pop(x) AS stddev FROM cells GROUP BY i
"""

COVARIANCE_MATRIX_SQL = SHAPES_POINTS_CTE + """
SELECT CAST(a.i AS INTEGER) AS i, CAST(b.i AS INTEGER) AS j, covar_samp(a.x, b.x) AS value
FROM cells a JOIN cells b ON a.line_id = b.line_id GROUP BY a.i, b.i
"""

PROJECT_ROWS_SQL = SHAPES_POINTS_CTE + """
SELECT line_id, [list_sum(v), list_sum(list_transform(range(len(v)), lambda k: CASE WHEN k % 2 = 0 THEN v[k + 1]
                                                                             ELSE -v[k + 1] END))] AS projection
FROM pts
"""

EDIT_VECTORS_SQL = SHAPES_POINTS_CTE + """
SELECT line_id, list_append(v, 1.0) AS appended, v[2:] AS dropped, v[3] AS picked FROM pts
"""

_NEAREST = SHAPES_POINTS_CTE + """,
cent AS (SELECT row_number() OVER (ORDER BY line_id) - 1 AS k, v AS c FROM (SELECT * FROM pts ORDER BY line_id LIMIT 5)),
dist AS (SELECT p.line_id, cent.k, cent.c,
                list_sum(list_transform(range(len(p.v)), lambda t: (p.v[t + 1] - cent.c[t + 1]) ^ 2)) AS d
         FROM pts p, cent)
"""

CLUSTERING_COST_SQL = _NEAREST + "SELECT sum(m) AS cost FROM (SELECT line_id, min(d) AS m FROM dist GROUP BY line_id)"

QUANTIZE_POINTS_SQL = _NEAREST + """
SELECT line_id, CAST(first(k ORDER BY d, k) AS INTEGER) AS centroid, first(c ORDER BY d, k) AS values
FROM dist GROUP BY line_id
"""

DIGITS_CTE = r"""
WITH raw AS (SELECT line_id, list_transform(string_split(trim(line), ','), lambda x: TRY_CAST(x AS DOUBLE)) AS v
             FROM example_lines WHERE dataset = 'digits' AND length(trim(line)) > 0),
dg AS (SELECT line_id, v[len(v)] AS label, v[1:len(v) - 1] AS f FROM raw WHERE len(v) > 1 AND list_count(v) = len(v)),
cells AS (SELECT line_id, label, unnest(range(len(f))) AS i, unnest(f) AS x FROM dg)
"""

GRAM_MATRIX_SQL = DIGITS_CTE + """
SELECT CAST(a.i AS INTEGER) AS i, CAST(b.i AS INTEGER) AS j, sum(a.x * b.x) AS value
FROM cells a JOIN cells b ON a.line_id = b.line_id GROUP BY a.i, b.i
"""

WEIGHTED_COLUMN_SUMS_SQL = DIGITS_CTE + """
SELECT CAST(i AS INTEGER) AS j, sum(label * x) AS value FROM cells GROUP BY i
"""


STANDARDIZED_DIGITS_CTE = DIGITS_CTE + """,
k AS (SELECT *, row_number() OVER (ORDER BY line_id) - 1 AS pos, count(*) OVER () AS n FROM dg),
fit AS (SELECT i, avg(x) AS m, stddev_samp(x) AS s
        FROM (SELECT unnest(range(len(f))) AS i, unnest(f) AS x FROM k WHERE pos < n // 2) GROUP BY i),
stats AS (SELECT list(m ORDER BY i) AS m, list(s ORDER BY i) AS s FROM fit),
scaled AS (SELECT line_id, f, list_transform(range(len(f)), lambda t: CASE WHEN s[t + 1] > 0
                                              THEN (f[t + 1] - m[t + 1]) / s[t + 1] ELSE 0.0 END) AS scaled
           FROM dg, stats)
"""

STANDARDIZE_FEATURES_SQL = STANDARDIZED_DIGITS_CTE + "SELECT line_id, scaled FROM scaled"

CONCAT_FEATURES_SQL = STANDARDIZED_DIGITS_CTE + "SELECT line_id, list_concat(scaled, f) AS combined FROM scaled"
