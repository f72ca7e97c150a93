"""Prefix trie of conversations, built from vertical bitmaps.

Conversations that begin with the same turns share a path from the root; each node is one
distinct beginning. Conversations are dealt to shards in the order of their ids. A shard
indexes each (position, turn) as a bitmap of the conversations that have that turn there,
and walks its part of the trie depth first: a node's bitmap, intersected with the bitmap of
a member's next turn, is a child. Population counts and the lists of conversations that end
at a node come from the same bitmaps.

The shards' nodes are merged by a hash of their path. For sums over subtrees, each merged
node counts in the one shard that holds its smallest member: all of its ancestors are there
as well, so a shard adds up its own part of every subtree, and the parts are summed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegrain.llm.rows import saved

#: Conversations and turns after which a shard is closed. One conversation is never divided.
CONVERSATIONS, TURNS = 8192, 1 << 20

_ROOT = bytes(16)
_NODES = (
    "shard long, node int, up int, below int, key binary, depth long, words long, members long, least long, ends array<long>"
)
_SUMS = "key binary, conv_id long, depth long, parent_conv_id long, n_convs long, children long, leaves long, saved long"


def _text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def _turn_rows(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, turn, words, key`` in the order of conversations and turns; rows with a null key have no turn."""
    role, text = _text("role"), _text("text")
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", words.alias("words"), key.alias("key"))
    if conversations is not None:
        blank = [F.lit(None).cast(kind).alias(name) for name, kind in rows.dtypes[1:]]
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), *blank))
    rows = rows.filter("conv_id is not null").repartitionByRange("conv_id")
    return rows.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "key")


def _set_bits(bits: int) -> np.ndarray:
    data = np.frombuffer(bits.to_bytes(bits.bit_length() // 8 + 1, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(data, bitorder="little"))


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """The trie of some conversations, depth first: one tuple for each node, as in ``_NODES``.

    ``ids`` ascend; ``turns`` has each conversation's turns as (key, number of words). The
    fields are the shard's name, the node's number, its parent's, the number of nodes in its
    subtree, the hash of its path, its depth, the words of its last turn, the number of its
    members, the smallest one and those that end here.
    """
    index: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for c, own in enumerate(turns):
        ended[len(own)] = ended.get(len(own), 0) | 1 << c
        for depth, (turn, _) in enumerate(own):
            index[depth, turn] = index.get((depth, turn), 0) | 1 << c
    nodes: list[list] = []
    open_ = [((1 << len(ids)) - 1, -1, _ROOT, 0, 0)]
    while open_:
        members, up, key, depth, words = open_.pop()
        here = members & ended.get(depth, 0)
        ends = [ids[c] for c in _set_bits(here)] if here else None
        least = ids[(members & -members).bit_length() - 1]
        number = len(nodes)
        nodes.append([ids[0], number, up, 1, key, depth, words, members.bit_count(), least, ends])
        rest = members ^ here
        while rest:
            turn, size = turns[(rest & -rest).bit_length() - 1][depth]
            child = rest & index[depth, turn]
            rest ^= child
            open_.append((child, number, hashlib.md5(key + turn).digest(), depth + 1, size))
    for node in reversed(nodes[1:]):
        nodes[node[2]][3] += node[3]
    yield from map(tuple, nodes)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _walk_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    long, binary = pa.int64(), pa.binary()
    kinds = [long, pa.int32(), pa.int32(), pa.int32(), binary, long, long, long, long, pa.list_(long)]
    schema = pa.schema([(field.split()[0], kind) for field, kind in zip(_NODES.split(", "), kinds)])
    ids: list[int] = []
    turns: list[list[tuple[bytes, int]]] = []
    size = 0
    for batch in batches:
        for conv, words, key in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "words", "key"))):
            if not ids or ids[-1] != conv:
                if len(ids) >= CONVERSATIONS or size >= TURNS:
                    yield _batch(list(shard_nodes(ids, turns)), schema)
                    ids, turns, size = [], [], 0
                ids.append(conv)
                turns.append([])
            if key is not None:
                turns[-1].append((key, words))
                size += 1
    if ids:
        yield _batch(list(shard_nodes(ids, turns)), schema)


def _subtree_sums(shard: pa.Table) -> pa.Table:
    """What a shard adds to the sums of its nodes."""
    shard = shard.sort_by("node")
    up, below, n, conv, words, inner, least = (
        shard[name].to_numpy() for name in ("up", "below", "n_convs", "conv_id", "words", "inner", "least")
    )
    own = conv == least
    at = np.arange(len(up))

    def subtree(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[at + below] - total[at]

    children = np.bincount(up[1:], own[1:], minlength=len(up)).astype(np.int64)
    parent = pa.array(conv[up], mask=up < 0)
    sums = [children, subtree(own & (inner == 0)), subtree(np.where(own, (n - 1) * words, 0))]
    names = [field.split()[0] for field in _SUMS.split(", ")]
    return pa.Table.from_arrays([shard["key"], conv, shard["depth"], parent, n, *sums], names=names)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the conversations that end at each of them.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name further ``conv_id``,
    which can be without turns. Turns are ordered by ``turn``, null first, equal ones by a hash
    of role and text. A null role or text reads as empty, rows without ``conv_id`` are left out,
    repeated turns stay, and other columns are ignored. Without conversations there are no nodes.

    The nodes are ``key`` (a hash of the path), ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id`` (the parent's ``conv_id``; null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_tokens``. The last two cover the node's subtree: its nodes without
    children, and the words that members need not repeat because they share a node.

    The second table has ``key, shard, ends``: ascending ids, all of them below those of the
    next shard. A node that very many conversations end at has one row in each shard.
    """
    nodes = saved(_turn_rows(turns, conversations).mapInArrow(_walk_shards, _NODES))
    merged = nodes.groupBy("key").agg(
        F.sum("members").alias("n_convs"), F.min("least").alias("conv_id"), F.max((F.col("below") > 1).cast("int")).alias("inner")
    )
    known = nodes.drop("ends", "members").join(merged, "key")
    sums = known.groupBy("shard").applyInArrow(_subtree_sums, _SUMS)
    trie = sums.groupBy("key", "conv_id", "depth", "parent_conv_id", "n_convs").agg(
        F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")
    )
    return trie, nodes.filter("ends is not null").select("key", "shard", "ends")


def ends_digest(ends: DataFrame) -> DataFrame:
    """``key, ends_sha256``: the SHA-256 of each node's ending ids, written in decimal with commas.

    A node's lists are read one after another, so no task holds more than one of them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("key").to_pylist(), batch.column("ends")):
                if key != last:
                    if last is not None:
                        done.append((last, state.hexdigest()))
                    last, state = key, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, ids.as_py())).encode())
            yield _batch(done, schema)
        if last is not None:
            yield _batch([(last, state.hexdigest())], schema)

    schema = pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())])
    rows = ends.repartition("key").sortWithinPartitions("key", "shard")
    return rows.mapInArrow(digest, "key binary, ends_sha256 string")
