"""The prefix trie against one that is built from whole paths. All conversations are made up."""

import random
from collections import defaultdict

import pytest

from linegrain.llm import prefixes

TURNS = "conv_id long, turn long, role string, text string, key string, words int"


def plain_trie(conversations):
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [sum(len(p) == len(q) + 1 and p[: len(q)] == q for p in members) for q in below]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = [c for c in convs if len(conversations[c]) == len(path)]
        parent = members[path[:-1]][0] if path else None
        rows.append((convs[0], len(path), parent, len(convs), children[0], children.count(0), saved, ends))
    return sorted(rows, key=str)


@pytest.mark.parametrize("partitions", [1, 7])
def test_trie_equals_one_of_whole_paths(spark, partitions):
    rng = random.Random(5)
    conversations = {7 * c: [(rng.choice("ua"), rng.choice(["hi", "well then", "a b c"])) for _ in range(rng.choice([0, 1, 3, 6]))] for c in range(120)}
    conversations[7] = [("u", "hi")] * 300  # a long one
    rows = [(c, i, r, t, "k", 0) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
        trie, ends = prefixes.prefix_trie(spark.createDataFrame(rows, TURNS), ids)
        lists = defaultdict(list)
        for r in ends.orderBy("shard").collect():
            lists[bytes(r.key)] += r.ends
        found = [(*r[1:], lists.get(bytes(r.key), [])) for r in trie.collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert sorted(found, key=str) == plain_trie(conversations)


def test_shards_close_between_conversations(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(prefixes, "CONVERSATIONS", 3)
    batch = pa.RecordBatch.from_pydict({"conv_id": [1, 1, 2, 3, 4, 4, 9], "words": [1] * 7, "key": [b"a", b"b", b"a", None, b"a", b"b", b"a"]})
    shards = [b.to_pylist() for b in prefixes._walk_shards(iter([batch]))]
    assert [(s[0]["shard"], s[0]["members"]) for s in shards] == [(1, 3), (4, 2)]


def test_trie_of_odd_and_empty_tables(spark):
    rows = [(1, None, None, None), (1, None, None, None), (1, 0, "u", "x"), (None, 0, "u", "x"), (2, None, "", "")]
    turns = spark.createDataFrame([(*r, None, None) for r in rows], TURNS)
    trie, ends = prefixes.prefix_trie(turns)
    assert sorted((r.depth, r.n_convs, r.n_children) for r in trie.collect()) == [(0, 2, 1), (1, 2, 1), (2, 1, 1), (3, 1, 0)]
    assert sorted(r.ends for r in ends.collect()) == [[1], [2]] and prefixes.ends_digest(ends).count() == 2
    assert prefixes.prefix_trie(turns.limit(0))[0].count() == 0
