"""Headline and bid queries on small made-up tables, with results worked out by hand."""

import pytest

from linegrain.plans import bid_queries as B
from linegrain.plans import headline_queries as H
from linegrain.sources.bids import classify_bids
from linegrain.sources.geo import classify_geo

# Made up: "the" is in 5 headlines, "cat" in 4, "dog" in 3, "ant" and "bee" in 2, "elk" in 1.
HEADLINES = [
    "20200101,The cat the dog",
    "20200102,the cat dog",
    "20200301,the cat ant the",
    "20210101,the bee cat",
    "20210105,THE bee ant dog elk",
    "no comma here",
]

# Made up: auction 9 has three bids, 10 and 2 have two each.
BIDS = [
    "9,1.5,0.1,ann,3,1,5,watch,7",
    "9,2,0.2,bob,,1,5,watch,7",
    "9,1d,0.3,,0x1,1,5,watch,7",
    "10,4,0.1,ann,3,1,9,camera,3",
    "10,5,0.1,bob,3,1,9,camera,3",
    "2,7,0.1,ann,3,1,9,camera,3\r",
    "2,8,0.1,ann,3,1,9,camera,3",
    "auctionid,bid,bidtime,bidder,bidderrate,openbid,price,itemtype,dtl",
    "3\r,8,0.1,ann,3,1,9,camera,3",
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("by-hand"))
    for name, lines, time in (("headline_lines", HEADLINES, "loaded_at"), ("bid_lines", BIDS, "received_at")):
        rows = [(i, "made-up.txt", i + 1, line) for i, line in enumerate(lines)]
        df = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
        df.selectExpr("*", f"timestamp'2024-01-01' as {time}").write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_term_frequencies(spark, tables):
    assert dict(rows(H.headline_doc_frequency(spark, tables))) == {"the": 5, "cat": 4, "dog": 3, "ant": 2, "bee": 2, "elk": 1}
    assert [r.term for r in H.stopwords(spark, tables).collect()] == ["the"]
    ranked = sorted(H.topic_terms(spark, tables).collect(), key=lambda r: r["rank"])
    assert [(r["rank"], r.term) for r in ranked] == [(2, "cat"), (3, "dog"), (4, "ant"), (5, "bee"), (6, "elk")]


def test_topic_report_is_ordered_without_merged_partitions(spark, tables):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        found = rows(H.topic_report_lines(spark, tables))
    finally:
        spark.conf.unset(key)
    assert found == [("2020", "2020:3\ncat\t3\ndog\t2\nant\t1"), ("2021", "2021:5\nbee\t2\nant\t1\ncat\t1\ndog\t1\nelk\t1")]


def test_years_of_a_term(spark, tables):
    assert sorted(rows(H.term_year_presence(spark, tables, term="Bee"))) == [("2021", "bee", 2)]
    assert sorted(rows(H.term_year_presence(spark, tables))) == [("2020", "cat", 3), ("2021", "cat", 1)]


def test_auction_answers(spark, tables):
    assert dict(rows(B.bids_per_auction(spark, tables))) == {"9": 3, "10": 2, "2": 2}
    assert [(r.position, r.auction_id, r.n_bids) for r in B.top_auctions(spark, tables).collect()] == [(1, "9", 3), (2, "10", 2), (3, "2", 2)]
    assert dict(rows(B.bids_per_item_type(spark, tables))) == {"watch": 3, "camera": 4}
    assert B.distinct_item_types(spark, tables).first().n_item_types == 2
    assert rows(B.max_auction_by_id(spark, tables)) == [("9", 3)]


def test_only_plain_numbers_are_read(spark):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(BIDS)], "line_id long, line string")
    found = {r.line_id: r for r in classify_bids(df).collect()}
    assert found[2].valid and found[2].bid is None and found[2].bidder_rate is None
    assert found[0].bid == 1.5 and not found[8].valid


def test_stray_carriage_returns_make_geo_lines_malformed(spark):
    lines = ["A1\r#(1,2)#x", "A1#(1,2)\r#x", "A1#(1,2)#x\r", "A01#( 1 , -2.5e1 )#x y x"]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    found = [(r.valid, r.id, r.x, r.y) for r in classify_geo(df, "A").orderBy("line_id").collect()]
    assert found == [(False, None, None, None)] * 2 + [(True, 1, 1.0, 2.0), (True, 1, 1.0, -25.0)]
