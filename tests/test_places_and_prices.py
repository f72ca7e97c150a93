"""Places, price curves and similar headlines against plain versions."""

import math
from collections import defaultdict

import pytest

from linegrain.operators.bids import co_bidders, expected_prices, price_curves
from linegrain.plans import bid_queries, geo_queries


def test_places_are_the_components_of_the_join(spark, odd):
    place = {(r.side, r.id): (r.side, r.id) for r in geo_queries.geo_current_records(spark, odd).collect()}

    def top(node):
        while place[node] != node:
            node = place[node]
        return node

    for pair in geo_queries.similarity_join(spark, odd).collect():
        first, second = sorted([top(("A", pair.a_id)), top(("B", pair.b_id))])
        place[second] = first
    members = defaultdict(list)
    for node in place:
        members[top(node)].append(node)
    want = {(*node, *first, len(nodes)) for first, nodes in members.items() for node in nodes}
    got = [tuple(r) for r in geo_queries.geo_places_job(spark, odd).collect()]
    assert len(got) == len(want) and set(got) == want


def test_expected_prices_follow_least_squares(spark):
    rows = [("1", "car", 1.0, 2.0), ("2", "car", math.e, 2 * math.e**2), ("3", "pen", 5.0, 1.0), ("4", "pen", 5.0, math.e**2)]
    rows += [("5", "car", 0.0, 9.0), ("6", "car", None, 9.0), ("7", None, 3.0, 4.0), ("8", "car", float("inf"), 9.0)]
    results = spark.createDataFrame(rows, "auction_id string, item_type string, open_bid double, price double")
    curves = {r.item_type: (r.a, r.b) for r in price_curves(results).collect()}
    assert curves["car"] == pytest.approx((math.log(2), 2.0))
    assert curves["pen"] == pytest.approx((1.0, 0.0))
    got = {r.auction_id: r.expected_price for r in expected_prices(results, price_curves(results)).collect()}
    assert got == pytest.approx({"1": 2.0, "2": 2 * math.e**2, "3": math.e, "4": math.e, "7": 4.0})


def test_mean_log_prices_are_kept(spark, sf0001):
    logs = defaultdict(list)
    for r in bid_queries.auction_price_model(spark, sf0001).collect():
        logs[r.item_type].append(math.log(r.price) - math.log(r.expected_price))
    assert logs and all(abs(sum(x) / len(x)) < 1e-9 for x in logs.values())


def test_crowded_auctions_count_for_pairs(spark):
    bids = [(str(a), f"b{b}") for a in range(3) for b in range(12)] + [("9", "b0"), ("9", "b1"), ("9", None)]
    found = co_bidders(spark.createDataFrame(bids, "auction_id string, bidder string")).collect()
    assert len(found) == 66
    assert {(r.n_shared, r.overlap) for r in found if (r.bidder_1, r.bidder_2) == ("b0", "b1")} == {(4, 1.0)}


@pytest.mark.parametrize("busy", [0, 6, 100])
def test_co_bidders_equal_all_comparisons(spark, busy):
    auctions = {f"b{b}": {str(a) for a in range(40) if a * b % 13 < 1 + b % 5 or a == 7} for b in range(1, 30)}
    want = {(x, y, len(auctions[x] & auctions[y])) for x in auctions for y in auctions if x < y and len(auctions[x] & auctions[y]) >= 3}
    bids = spark.createDataFrame([(a, b) for b in auctions for a in auctions[b]], "auction_id string, bidder string")
    found = co_bidders(bids, busy=busy).collect()
    assert len(found) == len(want) and {(r.bidder_1, r.bidder_2, r.n_shared) for r in found} == want
