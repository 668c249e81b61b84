"""Rating feed: parsing, profile, RMSE report and ALS factorization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidframe.models import factorization
from bidframe.operators import metrics as M
from bidframe.operators.ordering import with_row_index
from bidframe.operators.ranking import best_unseen
from bidframe.session import cut_lineage, run_dir
from bidframe.sources import lines
from bidframe.sources.tables import read_table

ALS_RANK = 200
ALS_ITERATIONS = 50
ALS_REG = 0.1
TEST_FRACTION = 0.2
RECOMMENDED = 10


def parse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.parse_ratings(read_table(spark, data_dir, "rating_events").select("event_seq", "line"))


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings; the number of skipped lines is written beside the run."""
    raw = read_table(spark, data_dir, "rating_events").select("event_seq", "line")
    parsed = lines.parse_ratings(raw)
    out_dir = run_dir(spark, "rating_lines")
    parsed.write.mode("overwrite").parquet(f"{out_dir}/ratings")
    parsed = spark.read.parquet(f"{out_dir}/ratings")
    skipped = raw.count() - parsed.count()
    spark.createDataFrame([(skipped,)], "skipped_lines bigint").write.mode("overwrite").parquet(f"{out_dir}/skipped")
    return parsed


def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    r = parse_ratings(spark, data_dir)
    return r.agg(F.count(F.lit(1)).alias("ratings"), F.count_distinct("user_id").alias("users"),
                 F.count_distinct("item_id").alias("items"))


def with_position(r: DataFrame) -> tuple[DataFrame, int]:
    n = r.count()
    return cut_lineage(with_row_index(r, ["event_seq"], name="pos")), n


def rating_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in predictions: the mean rating per (user, item) over the first half of events."""
    r, n = with_position(parse_ratings(spark, data_dir))
    half = n // 2
    first = r.where(F.col("pos") < half).groupBy("user_id", "item_id").agg(F.avg("rating").alias("prediction"))
    second = r.where(F.col("pos") >= half).select("user_id", "item_id", "rating")
    return M.rmse_report(first, second, ["user_id", "item_id"])


RATINGS_PER_BLOCK = 200_000


def fit_als(train: DataFrame, rank: int = ALS_RANK, iters: int = ALS_ITERATIONS, reg: float = ALS_REG, seed: int = 11):
    """Explicit ALS; at least one factor block per core, more as ratings grow (one per ~200k)."""
    n = train.count()
    cores = train.sparkSession.sparkContext.defaultParallelism
    return factorization.fit(train, rank, iters, reg, seed, max(cores, -(-n // RATINGS_PER_BLOCK)))


def als_report(model, train: DataFrame, test: DataFrame) -> DataFrame:
    """RMSE over test pairs whose user and item were trained, with coverage and the legacy figure."""
    pred = model.transform(test.select("event_seq", "user_id", "item_id")).select("event_seq", "prediction")
    return M.rmse_report(pred, test.select("event_seq", "rating"), ["event_seq"])


def split_by_position(r: DataFrame, n: int, test_fraction: float = TEST_FRACTION):
    cut = n - int(test_fraction * n)
    return r.where(F.col("pos") < cut), r.where(F.col("pos") >= cut)


def als_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    r, n = with_position(parse_ratings(spark, data_dir))
    train, test = split_by_position(r, n)
    model = fit_als(train.cache())
    model.save(f"{run_dir(spark, 'als_model')}/model")
    return als_report(model, train, test)


def recommend_items(spark: SparkSession, data_dir: str, n: int = RECOMMENDED) -> DataFrame:
    """Per user the items of highest predicted rating among those that the user hasn't rated."""
    ratings = cut_lineage(parse_ratings(spark, data_dir))
    if ratings.isEmpty():
        return spark.createDataFrame([], "user_id int, rank int, item_id int, predicted_rating double")
    model = fit_als(ratings)
    seen = ratings.select(F.col("user_id").alias("user"), F.col("item_id").alias("item"))
    best = best_unseen(model.userFactors, model.itemFactors, seen, n)
    return best.select(F.col("user").alias("user_id"), "rank", F.col("item").alias("item_id"), F.col("score").alias("predicted_rating"))


def training_mean_rmse(train: DataFrame, test: DataFrame) -> float:
    """RMSE of predicting the training mean on the test pairs the model can score."""
    mean = train.agg(F.avg("rating")).first()[0]
    known = test.join(train.select("user_id").distinct(), "user_id", "left_semi").join(
        train.select("item_id").distinct(), "item_id", "left_semi")
    return known.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2)))).first()[0]


# SQL (DuckDB) stating the results of the rating jobs.
PARSED_RATINGS_CTE = r"""
WITH t AS (SELECT event_seq, trim(line) AS l FROM rating_events),
s AS (SELECT event_seq, string_split(l, '::') AS p FROM t WHERE length(l) > 0 AND NOT starts_with(l, '#')),
r AS (SELECT event_seq,
             CASE WHEN regexp_full_match(trim(p[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[1]) AS INTEGER) END AS user_id,
             CASE WHEN regexp_full_match(trim(p[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[2]) AS INTEGER) END AS item_id,
             TRY_CAST(trim(p[3]) AS DOUBLE) AS rating, len(p) AS n FROM s),
ratings AS (SELECT event_seq, user_id, item_id, rating FROM r
            WHERE n = 3 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))
"""

PARSE_RATING_LINES_SQL = PARSED_RATINGS_CTE + "SELECT * FROM ratings"

RATING_PROFILE_SQL = PARSED_RATINGS_CTE + """
SELECT count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items FROM ratings
"""

RATING_RMSE_SQL = PARSED_RATINGS_CTE + """,
pos AS (SELECT *, row_number() OVER (ORDER BY event_seq) - 1 AS k, count(*) OVER () AS n FROM ratings),
first AS (SELECT user_id, item_id, avg(rating) AS prediction FROM pos WHERE k < n // 2 GROUP BY user_id, item_id),
j AS (SELECT s.rating, f.prediction FROM pos s LEFT JOIN first f USING (user_id, item_id) WHERE s.k >= s.n // 2)
SELECT count(*) AS test_rows, count(prediction) AS matched,
       sqrt(sum((prediction - rating) ^ 2) / count(prediction)) AS rmse,
       sqrt(sum((prediction - rating) ^ 2) / count(*)) AS legacy_rmse
FROM j
"""
