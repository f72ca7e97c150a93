"""Ranked search against a plain scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from linegrain.llm import search

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, k):
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = {}
    for item, text in items:
        scored = []
        for doc, own in counts:
            m = 75 + 25 * own.total() * n_docs // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m))
                for t in plain_terms(text)
                if own[t]
            )
            if score:
                scored.append((-score, doc))
        found[item] = [(r, doc, -s) for r, (s, doc) in enumerate(sorted(scored)[:k], 1)]
    return {item: rows for item, rows in found.items() if rows}


def made_up(seed, n):
    """Texts of made-up words with a long-tailed frequency, some of them repeated, and items taken from them."""
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("Ka", "lo", "mí", "7x") for b in range(200)]
    text = lambda most: rng.choice([" ", ", ", "\n"]).join(words[min(799, int(rng.expovariate(0.02)))] for _ in range(rng.randint(0, most)))
    texts = [text(rng.choice([5, 60, 900])) for _ in range(n)]
    texts[n // 2 : n // 2 + 30] = [texts[0] + " tie"] * 30
    items = [text(30) for _ in range(12)] + ["", None, "tie", "TIE tie", "nowhere", rng.choice(texts)[:200]]
    return list(enumerate(texts)), list(enumerate(items))


@pytest.mark.parametrize("shards", [2, 40])
def test_search_equals_plain_scores(spark, shards):
    docs, items = made_up(1, 600)
    docs += [(5000, None), (5001, "")]
    frame = spark.createDataFrame(docs, DOCS).repartition(shards)
    found = {}
    for r in search.search_documents(frame, spark.createDataFrame(items, ITEMS), k=20).collect():
        found.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
    assert {i: sorted(rows) for i, rows in found.items()} == plain_search(docs, items, 20)


def test_bounds_reject_blocks_before_they_are_read(monkeypatch):
    """A shard's best documents are exact although most blocks of common terms stay compressed."""
    monkeypatch.setattr(search, "BLOCK", 8)
    rng = np.random.default_rng(2)
    docs = 4000
    lengths = rng.integers(50, 500, docs)
    scores = search.Scores(docs, int(lengths.sum()))
    counts = {b"rare": 30, b"some": 300, b"common": 3500}
    lists, plain, item = {}, np.zeros(docs, np.int64), {}
    for term, df in counts.items():
        own = np.sort(rng.choice(docs, df, replace=False))
        tf = rng.integers(1, 300 if term == b"rare" else 4, df)
        lists[term] = search._List(*search._encoded(own, tf, lengths), lengths, scores)
        item[term] = scores.weight(df)
        plain[own] += item[term] * scores.part(tf, lengths[own])
    found, score = search.best_documents(lists, item, docs, 10)
    best = np.lexsort((np.arange(docs), -plain))[:10]
    assert set(best) <= set(found.tolist()) and np.array_equal(score, plain[found])
    assert len(lists[b"common"].read) < 0.2 * len(lists[b"common"].blocks)


def test_search_of_odd_and_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "three Four"), (1, "three Four"), (None, "WORD5 text"), (2, None)], ITEMS)
    rows = search.search_documents(odd_docs, items).collect()
    assert [(r.rank, r.doc_id) for r in rows if r.item_id == 1] == [(1, 1), (2, 1)]
    assert sorted(r.rank for r in rows if r.item_id is None) == list(range(1, 6))
    assert {r.doc_id for r in rows if r.item_id is None} == {1, 5, 6, 7, None}
    assert search.search_documents(no_docs, items).count() == 0
    assert search.search_documents(odd_docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
