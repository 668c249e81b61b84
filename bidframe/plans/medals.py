"""Medal analytics over ``medal_results`` (one athlete's medals at one games).

Countries are compared exactly as stored, repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidframe.operators import analytics as A
from bidframe.sources.tables import read_table

FOCUS_COUNTRY = "Norland"
MEDAL_LIMIT = 200


def _medals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "medal_results")


def medal_totals_by_country(spark: SparkSession, data_dir: str, country: str = FOCUS_COUNTRY) -> DataFrame:
    """Total medals per country, stacked over the per-year totals of one country."""
    m = _medals(spark, data_dir)
    by_country = A.total_by(m, ["country"], "total", "medals").select(
        F.lit("country").alias("scope"), "country", F.lit(None).cast("int").alias("year"), "medals"
    )
    by_year = A.total_by(m.where(F.col("country") == country), ["country", "year"], "total", "medals").select(
        F.lit("year").alias("scope"), "country", "year", "medals"
    )
    return by_country.unionByName(by_year)


MEDAL_TOTALS_BY_COUNTRY_SQL = f"""
SELECT 'country' AS scope, country, CAST(NULL AS INTEGER) AS year, CAST(sum(total) AS BIGINT) AS medals
FROM medal_results GROUP BY country
UNION ALL
SELECT 'year', country, year, CAST(sum(total) AS BIGINT)
FROM medal_results WHERE country = '{FOCUS_COUNTRY}' GROUP BY country, year
"""


def best_medal_country(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _medals(spark, data_dir).where(F.col("country").isNotNull())
    return A.top_group(m, "country", "total", "medals")


BEST_MEDAL_COUNTRY_SQL = """
SELECT country, CAST(sum(total) AS BIGINT) AS medals FROM medal_results
WHERE country IS NOT NULL GROUP BY country ORDER BY medals DESC, country LIMIT 1
"""


def country_best_year(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _medals(spark, data_dir).where(F.col("country").isNotNull())
    return A.best_per_group(m, "country", "year", "total", "medals")


COUNTRY_BEST_YEAR_SQL = """
WITH s AS (SELECT country, year, CAST(sum(total) AS BIGINT) AS medals FROM medal_results
           WHERE country IS NOT NULL GROUP BY country, year)
SELECT country, year, medals FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY medals DESC, year) AS rn FROM s) WHERE rn = 1
"""


def countries_below_limit(spark: SparkSession, data_dir: str, limit: int = MEDAL_LIMIT) -> DataFrame:
    m = _medals(spark, data_dir).where(F.col("country").isNotNull())
    return A.groups_below(m, ["country"], "total", limit, "medals")


COUNTRIES_BELOW_LIMIT_SQL = f"""
SELECT country, CAST(sum(total) AS BIGINT) AS medals FROM medal_results
WHERE country IS NOT NULL GROUP BY country HAVING sum(total) < {MEDAL_LIMIT}
"""


def multi_sport_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.multi_category_keys(_medals(spark, data_dir), "athlete", "sport", "sports")


MULTI_SPORT_ATHLETES_SQL = """
SELECT athlete, count(DISTINCT sport) AS sports FROM medal_results
WHERE sport IS NOT NULL GROUP BY athlete HAVING count(DISTINCT sport) > 1
"""
