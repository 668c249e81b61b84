"""The response report and the records kept current, against plain Python and the batch job."""

import json
from collections import defaultdict

from bidframe.plans import  responses
from bidframe.sources.tables import read_table
from tests.helpers import same_rows


def plain_summary(values):
    seats, reasons = defaultdict(lambda: [0, 0, []]), defaultdict(int)
    for value in set(values):
        try:
            r = json.loads(value)
        except (TypeError, ValueError):
            continue
        if not isinstance(r, dict) or not r.get("id"):
            continue
        entries = [s for s in r.get("seatbid") or [] if s.get("bid")]
        if not entries:
            reasons[r.get("nbr")] += 1
        for seat in {s.get("seat") for s in entries}:
            seats[seat][0] += 1
        for s in entries:
            seats[s.get("seat")][1] += len(s["bid"])
            for b in s["bid"]:
                try:
                    price = float(b.get("price"))
                except (TypeError, ValueError):
                    continue
                if price >= 0:
                    seats[s.get("seat")][2].append(price)
    return ([("bid", k, None, n, bids, sum(p) / len(p) if p else None) for k, (n, bids, p) in seats.items()]
            + [("no_bid", None, k, n, 0, None) for k, n in reasons.items()])


def test_response_summary(spark, sf001):
    # made-up responses: repeated seats, odd prices, missing parts, redelivered and broken messages
    made_up = [
        '{"id":"1","seatbid":[{"seat":"a","bid":[{"price":1.5},{"price":"2.5"}]},{"seat":"a","bid":[{"price":-1}]},{"bid":[{"price":"x"}]}]}',
        '{"id":"2","seatbid":[{"seat":"a","bid":[]},{"seat":"b"}],"nbr":3}', '{"id":"3"}', '{"id":"3"}', '{"id":""}', '{"id":null}', "[1]", "", None, "{",
        '{"id":"4","seatbid":[{"seat":"","bid":[{}]},{"seat":"b","bid":[{"price":0}]}]}', '{"id":"5","seatbid":[],"nbr":3}',
    ]
    got = responses.response_summary(spark.createDataFrame([(v,) for v in made_up], "value string")).collect()
    assert same_rows(got, plain_summary(made_up))
    values = [r["value"] for r in read_table(spark, sf001, "bid_responses").collect()]
    assert same_rows(responses.bid_response_summary(spark, sf001).collect(), plain_summary(values))


def test_charge_check_states(spark):
    # made-up wins, requests and bids
    bids = ['{"id":"a","seatbid":[{"bid":[{"price":1},{"price":"1.25"}]},{"seat":"x"},{"bid":[{"price":-9},{"price":"?"}]}]}',
            '{"id":"a","seatbid":[{"bid":[{"price":0.5}]}]}', '{"id":"b","seatbid":[]}', '{"id":"c","seatbid":[{"bid":[{"price":3}]}]}', "", "[]", None]
    wins = spark.createDataFrame([("a", 1.5), ("b", 1.0), ("c", 3.0), ("d", 0.0)], "auction_id string, paying_price double")
    requests = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "auction_id string")
    found = responses.charge_check(wins, requests, responses.best_bids(spark.createDataFrame([(b,) for b in bids], "value string")))
    assert {tuple(r) for r in found.collect()} == {
        ("a", 1.5, 1.25, "overcharged", 0.25), ("b", 1.0, None, "no_bid", 0.0), ("c", 3.0, 3.0, "ok", 0.0), ("d", 0.0, None, "no_request", 0.0)}


def test_charge_check(spark, sf001, duck):
    found = responses.win_charge_check(spark, sf001)
    expected = duck.execute(f"SELECT {', '.join(found.columns)} FROM ({responses.WIN_CHARGE_CHECK_SQL})").fetchall()
    assert len({r[3] for r in expected}) > 1 and same_rows(found.collect(), expected)
