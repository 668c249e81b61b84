"""Reports on the bid-response topic: who bids, at what price, and why others do not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidframe.functions.text import number
from bidframe.plans.bidding import FLAT_REQUESTS_CTE, WINS_CTE, accepted_requests, first_valid_wins, parsed_wins
from bidframe.sources.tables import read_table

RESPONSE_SCHEMA = "id string, nbr string, seatbid array<struct<seat string, bid array<struct<price string>>>>"


def response_summary(responses: DataFrame) -> DataFrame:
    """Responses, bids and mean price per seat, and responses per no-bid reason.

    ``responses`` holds the raw messages in ``value``; equal messages count once,
    and values other than a JSON object with an id are left out.  Prices that are
    no number or negative have no part in the mean.  Each response is summed up
    by seat in its own row, so only small partial sums are shuffled.
    """
    seen = responses.select("value").where(F.json_object_keys("value").isNotNull()).distinct()
    parsed = seen.select(F.from_json("value", RESPONSE_SCHEMA).alias("r")).select("r.*").where("id <> ''")
    bidding = F.filter(F.coalesce("seatbid", F.array()), lambda s: F.coalesce(F.size(s["bid"]), F.lit(0)) > 0)
    known = parsed.select("nbr", bidding.alias("entries"))

    name = lambda s: F.coalesce(F.concat(F.lit("="), s["seat"]), F.lit(""))
    names = F.transform("entries", name)
    seats = known.select(F.inline(F.transform("entries", lambda s, i: F.struct(
        s["seat"].alias("seat"), (F.array_position(names, name(s)) == i + 1).alias("first"), s["bid"].alias("bid")))))
    prices = F.filter(F.transform("bid", lambda b: number(b["price"])), lambda p: p >= 0)
    total = F.aggregate(prices, F.lit(0.0), lambda s, p: s + p)
    by_seat = seats.select("seat", "first", F.size("bid").alias("bids"), F.size(prices).alias("priced"), total.alias("total")).groupBy("seat").agg(
        F.count_if("first").alias("responses"), F.sum("bids").alias("bids"), F.try_divide(F.sum("total"), F.sum("priced")).alias("avg_price"))
    by_reason = known.where(F.size("entries") == 0).groupBy(F.col("nbr").try_cast("int").alias("nbr")).agg(F.count("*").alias("responses"))
    return by_seat.select(F.lit("bid").alias("outcome"), "seat", F.lit(None).cast("int").alias("nbr"), "responses", "bids", "avg_price").unionByName(
        by_reason.select(F.lit("no_bid").alias("outcome"), F.lit(None).cast("string").alias("seat"), "nbr", "responses",
                         F.lit(0).cast("long").alias("bids"), F.lit(None).cast("double").alias("avg_price")))


def best_bids(responses: DataFrame) -> DataFrame:
    """The highest price that any bid offers for each auction ``id``; auctions without a usable price are left out."""
    parsed = responses.where(F.json_object_keys("value").isNotNull()).select(F.from_json("value", RESPONSE_SCHEMA).alias("r"))
    bids = F.flatten(F.transform("r.seatbid", lambda s: F.coalesce(s["bid"], F.array())))
    best = F.array_max(F.filter(F.transform(bids, lambda b: number(b["price"])), lambda p: p >= 0))
    return parsed.select("r.id", best.alias("price")).where("id is not null and price is not null").groupBy("id").agg(F.max("price").alias("own_bid"))


def charge_check(wins: DataFrame, requests: DataFrame, bids: DataFrame) -> DataFrame:
    """Sets every win's ``paying_price`` against our own highest bid for the auction.

    ``requests`` holds the auctions that asked for a bid; a charge above the bid counts as excess.
    """
    asked = requests.select("auction_id").distinct().withColumn("_asked", F.lit(True))
    found = wins.join(asked, "auction_id", "left").join(bids.withColumnRenamed("id", "auction_id"), "auction_id", "left")
    over = F.col("paying_price") > F.col("own_bid")
    status = F.when(F.col("_asked").isNull(), "no_request").when(F.col("own_bid").isNull(), "no_bid").when(over, "overcharged").otherwise("ok")
    return found.select("auction_id", "paying_price", "own_bid", status.alias("status")).withColumn(
        "excess", F.when(F.col("status") == "overcharged", F.col("paying_price") - F.col("own_bid")).otherwise(0.0))


def win_charge_check(spark: SparkSession, data_dir: str) -> DataFrame:
    wins = first_valid_wins(parsed_wins(spark, data_dir))
    return charge_check(wins, accepted_requests(spark, data_dir), best_bids(read_table(spark, data_dir, "bid_responses", spread=True)))


WIN_CHARGE_CHECK_SQL = FLAT_REQUESTS_CTE + ", " + WINS_CTE + """,
resp AS (SELECT TRY_CAST(value AS JSON) AS j FROM bid_responses WHERE json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT'),
bids AS (SELECT j->>'id' AS auction_id, unnest(json_extract_string(j, '$.seatbid[*].bid[*].price')) AS price FROM resp),
own AS (SELECT auction_id, max(TRY_CAST(price AS DOUBLE)) AS own_bid FROM bids WHERE TRY_CAST(price AS DOUBLE) >= 0 GROUP BY auction_id)
SELECT *, CASE WHEN status = 'overcharged' THEN paying_price - own_bid ELSE 0 END AS excess
FROM (SELECT w.auction_id, paying_price, own_bid,
             CASE WHEN w.auction_id NOT IN (SELECT auction_id FROM acc) THEN 'no_request' WHEN own_bid IS NULL THEN 'no_bid'
                  WHEN paying_price > own_bid THEN 'overcharged' ELSE 'ok' END AS status
      FROM wins w LEFT JOIN own USING (auction_id))
"""


def bid_response_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return response_summary(read_table(spark, data_dir, "bid_responses", spread=True))
