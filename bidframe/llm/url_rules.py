"""Allow or block web pages by their address: curated rules first, mined rules for the rest.

An address becomes a set of tokens (scheme, host labels, path parts, query
keys).  FP-growth over the labelled pages finds token combinations that go with
poor or toxic pages.  Combinations on fewer than ``MIN_PAGES`` pages are dropped,
and so are those whose confidence may be down to chance: an exact binomial test,
corrected for the number of rules tested, must place it above ``MIN_CONFIDENCE``.
Each remaining rule is filed under its rarest token, so a page is
compared only with rules that share a token with it.

Defined results: an address that is null or has no ``://`` has an empty host
and path, fits no rule and is allowed; with no labelled page or no rule strong
enough, only the curated rules block.  Extra columns are ignored.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidframe.llm.quality_rules import surely_below
from bidframe.session import cut_lineage
from bidframe.sources.tables import read_table

MIN_SUPPORT = 0.002
MIN_PAGES = 10
MIN_CONFIDENCE = 0.8
ERROR = 0.05
POOR = "=poor"

#: Verdict, host and path of the curated rules.
CURATED = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
           ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def address_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of an address."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def address_tokens(url: Column, host: Column, path: Column) -> Column:
    """The distinct tokens of an address, each marked with the part it comes from."""
    def marked(parts: Column, mark: str) -> Column:
        return F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(mark), x))

    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    return F.array_distinct(F.concat(
        marked(F.array(F.regexp_extract(F.coalesce(url, F.lit("")), r"^([^:/?#]*)://", 1)), "scheme:"),
        marked(F.split(host, r"\."), "host:"), marked(F.split(path, r"[/.]"), "path:"),
        marked(F.transform(F.split(query, "&"), lambda x: F.regexp_extract(x, "^[^=]*", 0)), "query:")))


def mine_rules(pages: DataFrame, labels: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token sets that go with poor pages: ``rule_id``, ``tokens``, ``key`` (the rarest token), ``confidence``, ``support``."""
    poor = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("page_id")).agg(
        F.max(F.expr("coalesce(quality = 0, false) or coalesce(toxic = 1, false)")).alias("poor"))
    baskets = cut_lineage(pages.select("page_id", "tokens").join(poor, "page_id").where(F.size("tokens") > 0).select(
        F.when(F.col("poor"), F.array_append("tokens", F.lit(POOR))).otherwise(F.col("tokens")).alias("items")))
    found = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    total = baskets.count()
    tested = cut_lineage(found.associationRules.where(F.array_contains("consequent", POOR)).select(
        F.array_sort("antecedent").alias("tokens"), "confidence", "support",
        F.round(F.col("support") * total / F.col("confidence")).cast("long").alias("pages"),
        F.round(F.col("support") * total).cast("long").alias("poor")).where(F.col("pages") >= MIN_PAGES))
    error = ERROR / max(1, tested.count())

    @F.pandas_udf("boolean")
    def sure(pages: pd.Series, poor: pd.Series) -> pd.Series:
        return pd.Series([surely_below(n - k, n, 1 - min_confidence, error) for n, k in zip(pages, poor, strict=True)], dtype=bool)

    strong = tested.where(sure("pages", "poor"))
    rarity = found.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("key"), "freq")
    ranked = strong.withColumn("key", F.explode("tokens")).join(rarity, "key")
    return ranked.groupBy("tokens").agg(F.min_by("key", F.struct("freq", "key")).alias("key"), F.first("confidence").alias("confidence"),
                                        F.first("support").alias("support")).withColumn("rule_id", F.xxhash64("tokens"))


def curated_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule for the host or a domain above it whose path starts the page's path: its text and verdict."""
    text = verdict = F.lit(None).cast("string")
    for decision, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        text = F.when(fits, domain + start).otherwise(text)
        verdict = F.when(fits, decision).otherwise(verdict)
    return text, verdict


def judge_pages(pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, the curated ``rule`` that decided, ``verdict`` and how many mined rules fired."""
    host, path = address_parts(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    parsed = cut_lineage(parsed.withColumn("tokens", address_tokens(F.col("url"), F.col("host"), F.col("path")))
                         .withColumn("row", F.monotonically_increasing_id()))
    mined = cut_lineage(mine_rules(parsed, labels))
    fired = (parsed.select("row", "tokens", F.explode("tokens").alias("key"))
             .join(mined.select("key", F.col("tokens").alias("needed")), "key")
             .where(F.size(F.array_except("needed", "tokens")) == 0).groupBy("row").agg(F.count("*").alias("mined_rules")))
    rule, verdict = curated_rule(F.col("host"), F.col("path"), rules)
    return parsed.join(fired, "row", "left").select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("mined_rules") > 0, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("mined_rules", F.lit(0)).alias("mined_rules"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges every page; pages are labelled by the documents made from them."""
    return judge_pages(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "labels"), CURATED)
