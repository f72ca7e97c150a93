"""Approximate answers against exact ones, within their stated bounds."""

import random

from pyspark.sql import functions as F

from linegrain.operators import sketches
from linegrain.plans import bid_queries, headline_queries


def test_heavy_hitters_bound_under_skew(spark):
    rng = random.Random(3)
    # One key holds a third of the rows; the rest are long-tailed.
    keys = ["hot"] * 30000 + [f"k{int(rng.paretovariate(1.2))}" for _ in range(60000)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(7)
    eps = 0.001
    est = {r.key: r.estimate for r in sketches.heavy_hitters(df, "key", eps).collect()}
    exact = {r.key: r["count"] for r in df.groupBy("key").count().collect()}
    n = len(keys)
    for k, true in exact.items():
        e = est.get(k, 0)
        assert true - eps * n <= e <= true
    top = sketches.approx_top(df, "key", 5, eps, "rank", "estimate").collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    assert top[0].key == max(exact, key=lambda k: (exact[k], k))


def test_approx_top_terms_meets_guarantee(spark, sf001):
    n = headline_queries.headline_terms(spark, sf001).count()
    exact = {r.term: r.doc_freq for r in headline_queries.headline_doc_frequency(spark, sf001).collect()}
    got = headline_queries.approx_top_terms(spark, sf001).collect()
    eps = 0.0001
    assert len(got) == 20 and len({r.term for r in got}) == 20
    f20 = sorted(exact.values(), reverse=True)[19]
    for r in got:
        assert abs(r.doc_freq_estimate - exact[r.term]) <= eps * n
        assert exact[r.term] >= f20 - 2 * eps * n
    returned = {r.term for r in got}
    assert all(t in returned for t, c in exact.items() if c > f20 + 2 * eps * n)


def test_approx_bids_top_meets_guarantee(spark, sf001):
    exact = {r.auction_id: r.n_bids for r in bid_queries.bids_per_auction(spark, sf001).collect()}
    n = sum(exact.values())
    got = bid_queries.approx_bids_per_auction_top(spark, sf001).collect()
    f5 = sorted(exact.values(), reverse=True)[4]
    assert [r.position for r in got] == [1, 2, 3, 4, 5]
    for r in got:
        assert abs(r.n_bids_estimate - exact[r.auction_id]) <= 0.00001 * n
        assert exact[r.auction_id] >= f5 - 2 * 0.00001 * n


def test_approx_vocabulary_within_two_percent(spark, sf001):
    exact = headline_queries.headline_vocabulary_size(spark, sf001).first()
    approx = headline_queries.approx_vocabulary_size(spark, sf001).first()
    assert abs(approx.n_terms_estimate - exact.n_terms) <= 0.02 * exact.n_terms
    assert approx.n_headlines == exact.n_headlines
    assert F is not None
