"""Physical plan properties the queries rely on at scale."""

import pytest

from linegrain.plans import bid_queries, geo_queries, headline_queries


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

BATCH_QUERIES = [
    headline_queries.topic_terms_by_year,
    headline_queries.top_terms_per_period,
    headline_queries.headline_doc_frequency,
    headline_queries.headline_vocabulary_size,
    geo_queries.geo_current_records,
    geo_queries.similarity_join,
    geo_queries.distance_join,
    geo_queries.candidate_pairs,
    bid_queries.bids_per_auction,
    bid_queries.top_auctions_per_item_type,
    bid_queries.max_auction_by_bids,
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_no_python_and_no_cross_product(spark, sf0001, query):
    text = plan_text(query(spark, sf0001))
    for node in PYTHON_NODES + CROSS_NODES:
        assert node not in text, node


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(headline_queries.topic_terms_by_year(spark, sf0001))
    assert "ReadSchema: struct<line:string>" in text
    text = plan_text(bid_queries.bids_per_auction(spark, sf0001))
    assert "ReadSchema: struct<line:string>" in text
    text = plan_text(geo_queries.geo_current_records(spark, sf0001))
    assert "ReadSchema: struct<line_id:bigint,line:string,loaded_at:timestamp>" in text


def test_hot_keys_are_combined_before_the_shuffle(spark, sf0001):
    text = plan_text(bid_queries.bids_per_auction(spark, sf0001))
    assert "partial_count" in text
    text = plan_text(geo_queries.geo_current_records(spark, sf0001))
    assert "partial_max_by" in text


def test_per_group_top_k_is_limited_before_the_shuffle(spark, sf0001):
    for df in (bid_queries.top_auctions_per_item_type(spark, sf0001), headline_queries.top_terms_per_period(spark, sf0001)):
        text = plan_text(df)
        assert "WindowGroupLimit" in text and "Partial" in text


def test_global_top_k_never_sorts_everything(spark, sf0001):
    text = plan_text(bid_queries.top_auctions(spark, sf0001))
    assert "TakeOrderedAndProject" in text
    text = plan_text(headline_queries.topic_terms(spark, sf0001))
    assert "TakeOrderedAndProject" in text


def test_sketch_uses_arrow_batches_not_row_udfs(spark, sf0001):
    text = plan_text(headline_queries.approx_top_terms(spark, sf0001))
    assert "MapInPandas" in text and "BatchEvalPython" not in text
