"""Grouped analytics: small golden cases, and jobs compared with SQL that states their result."""

import pytest
from pyspark.sql import functions as F

from bidframe.models import trees
from bidframe.operators import analytics as A
from bidframe.plans import  examples, medals, passengers, ratings, text, vectors
from tests.helpers import same_rows


def test_daily_counts_golden(spark):
    df = spark.createDataFrame(
        [("2014-01-06", "xx", 99.38), ("2014-01-06", "xx", 100.0), ("2014-01-06", "yy", 77.0),
         ("2014-02-08", "xx", 59.0), ("2014-02-08", "yy", 37.0)], "date string, user string, amount double")
    out = A.daily_counts(df, F.col("date"), "user", ["xx", "yy"], ["xx", "yy"]).collect()
    assert sorted(tuple(r) for r in out) == [("2014-01-06", 3, 2, 1), ("2014-02-08", 2, 1, 1)]


def test_value_shares_golden(spark):
    df = spark.createDataFrame([("t001", "c001", "5"), ("t001", "c002", "10"), ("t002", "c001", "10")],
                               "t string, c string, value string")
    by_t = A.value_share(df, F.col("t"), F.col("value"), "t")
    by_c = A.value_share(df, F.col("c"), F.col("value"), "c")
    got = sorted((r["key"], r["value"], r["share"]) for r in by_t.unionByName(by_c).collect())
    assert got == sorted([("t001", "5", 0.5), ("t001", "10", 0.5), ("t002", "10", 1.0),
                          ("c001", "5", 0.5), ("c001", "10", 0.5), ("c002", "10", 1.0)])


def test_token_counts_golden(spark):
    df = spark.createDataFrame([(1001, "E$I"), (1001, "E$X$T"), (1002, "I$T")], "k int, items string")
    got = sorted(tuple(r) for r in A.token_counts(df, "k", "items", "$").collect())
    assert got == [(1001, "E", 2), (1001, "I", 1), (1001, "T", 1), (1001, "X", 1), (1002, "I", 1), (1002, "T", 1)]


def test_missing_columns_golden(spark):
    from bidframe.sources.delimited import parse_quoted_csv
    df = spark.createDataFrame([(1, "a,a,,a"), (2, "b,,a,a")], "line_no long, line string")
    f = parse_quoted_csv(df, ["c0", "c1", "c2", "c3"])
    empty = [i for i, c in enumerate(["c0", "c1", "c2", "c3"]) if f.where(F.col(c).isNull()).count() > 0]
    assert empty == [1, 2]


def test_tree_rule_names_match_whole_indices():
    dump = "If (feature 1 in {1.0})\n If (feature 10 <= 2.0)"
    named = trees.feature_names_in_dump(dump, {0: "pClass", 1: "sex", 10: "ten"})
    assert named == "If (sex in {1.0})\n If (ten <= 2.0)"


def test_leaf_rules_cover_each_leaf():
    dump = ("Model\n If (feature 0 in {1.0})\n  Predict: 1.0\n Else (feature 0 not in {1.0})\n"
            "  If (feature 1 <= 3.5)\n   Predict: 0.0\n  Else (feature 1 > 3.5)\n   Predict: 1.0\n")
    rules = trees.leaf_rules(dump)
    assert rules == [[(0, "in", "{1.0}")], [(0, "not in", "{1.0}"), (1, "<=", "3.5")],
                     [(0, "not in", "{1.0}"), (1, ">", "3.5")]]


def test_word_count_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("a  b\nb a ",), ("",)], "text string")
    got = {r["word"]: r["count"] for r in A.word_count(df).collect()}
    assert got == {"a": 2, "b": 2, "": 3}


def test_column_stats_one_pass(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, 2.0)], "x double, y double")
    got = {r["column"]: tuple(r)[1:] for r in A.column_stats(df, ["x", "y"]).collect()}
    assert got["x"] == (2, 2.0, 1.0, 3.0, 2.0, 2.0 ** 0.5)
    assert got["y"][0] == 1 and got["y"][4] is None


EXPECTED_SQL = [
    (medals.medal_totals_by_country, medals.MEDAL_TOTALS_BY_COUNTRY_SQL),
    (medals.best_medal_country, medals.BEST_MEDAL_COUNTRY_SQL),
    (medals.country_best_year, medals.COUNTRY_BEST_YEAR_SQL),
    (medals.countries_below_limit, medals.COUNTRIES_BELOW_LIMIT_SQL),
    (medals.multi_sport_athletes, medals.MULTI_SPORT_ATHLETES_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (examples.head_split, examples.HEAD_SPLIT_SQL),
    (vectors.parse_vector_lines, vectors.PARSE_VECTOR_LINES_SQL),
    (vectors.vector_stats, vectors.VECTOR_STATS_SQL),
    (vectors.covariance_matrix, vectors.COVARIANCE_MATRIX_SQL),
    (vectors.project_rows, vectors.PROJECT_ROWS_SQL),
    (vectors.edit_vectors, vectors.EDIT_VECTORS_SQL),
    (vectors.clustering_cost, vectors.CLUSTERING_COST_SQL),
    (vectors.quantize_points, vectors.QUANTIZE_POINTS_SQL),
    (vectors.gram_matrix, vectors.GRAM_MATRIX_SQL),
    (vectors.weighted_column_sums, vectors.WEIGHTED_COLUMN_SUMS_SQL),
    (ratings.parse_rating_lines, ratings.PARSE_RATING_LINES_SQL),
    (ratings.rating_profile, ratings.RATING_PROFILE_SQL),
    (ratings.rating_rmse, ratings.RATING_RMSE_SQL),
    (examples.regression_metrics, examples.REGRESSION_METRICS_SQL),
    (examples.loss_gradient, examples.LOSS_GRADIENT_SQL),
    (examples.parse_feature_id_lines, examples.PARSE_FEATURE_ID_LINES_SQL),
    (examples.parse_labeled_lines, examples.PARSE_LABELED_LINES_SQL),
    (examples.balance_classes, examples.BALANCE_CLASSES_SQL),
    (vectors.standardize_features, vectors.STANDARDIZE_FEATURES_SQL),
    (vectors.concat_features, vectors.CONCAT_FEATURES_SQL),
    (passengers.passenger_features, passengers.PASSENGER_FEATURES_SQL),
    (passengers.passenger_missing_columns, passengers.PASSENGER_MISSING_COLUMNS_SQL),
    (passengers.classification_metrics, passengers.CLASSIFICATION_METRICS_SQL),
    (examples.parse_libsvm_lines, examples.PARSE_LIBSVM_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", EXPECTED_SQL, ids=[j.__name__ for j, _ in EXPECTED_SQL])
def test_matches_expected_sql(spark, sf001, duck, job, sql):
    assert same_rows(job(spark, sf001).collect(), duck.execute(sql).fetchall())
