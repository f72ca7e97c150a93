"""Exact ranked search over all documents with Block-Max MaxScore.

Documents are indexed where they lie, in shards of a bounded size. A shard has a list of
postings for each term of the query set, in blocks that are compressed one by one; each
block has a bound for what a posting in it can score. A search takes the lists with the
largest bounds first. Once no document outside them can reach the best scores found, the
other lists are non-essential: they only complete candidates, and the bounds of their
blocks reject candidates before a block is decompressed. The best documents of all shards
are then merged.

The index holds no statistics of the whole collection; those are summed from its shards.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linegrain.llm.rows import saved, texts

#: Bytes of text after which a shard is closed, and postings in a block.
SHARD_BYTES, BLOCK = 1 << 24, 128
#: Items that are searched for in one pass over the documents.
ITEMS = 20_000

_INDEX = "shard long, term binary, docs long, occurrences long, ids array<long>, blocks binary, data binary"
_FOUND = "item int, doc_id long, score long"
#: Last document, largest count of the term, fewest terms of a document, end of the data, bytes of a number.
_BLOCKS = np.dtype([("last", "<i8"), ("tf", "<i8"), ("length", "<i8"), ("end", "<i8"), ("width", "<i8")])
#: Letters and digits stay, A-Z in lower case; other ASCII characters end a term.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text: runs of letters, digits and all characters beyond ASCII."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _encoded(docs: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> tuple[bytes, bytes]:
    """Blocks and data of one list of postings: gaps between documents, then counts."""
    gaps = np.diff(docs, prepend=0)
    blocks, data = [], b""
    for at in range(0, len(docs), BLOCK):
        to = slice(at, at + BLOCK)
        values = np.concatenate([gaps[to], counts[to]])
        most = int(values.max())
        width = 1 if most < 1 << 8 else 2 if most < 1 << 16 else 4
        data += values.astype(f"<u{width}").tobytes()
        blocks.append((docs[to][-1], counts[to].max(), lengths[docs[to]].min(), len(data), width))
    return np.array(blocks, _BLOCKS).tobytes(), data


def _shard_rows(number: int, docs: list[tuple[int | None, bytes]], wanted: pa.Array) -> Iterator[tuple]:
    """A row for the documents of a shard and one for each wanted term that they have."""
    docs.sort(key=lambda d: (d[0] is None, d[0] or 0))
    starts = np.cumsum([0, *(len(text) + 1 for _, text in docs)])
    text = np.frombuffer(b" ".join([b"", *(text for _, text in docs), b""]).translate(_TERM_BYTES), np.uint8)
    blank = text == 32
    first = np.flatnonzero(blank[:-1] & ~blank[1:])
    doc = np.searchsorted(starts, first, "right") - 1
    lengths = np.bincount(doc, minlength=len(docs))
    yield number, None, np.count_nonzero(lengths), lengths.sum(), [i for i, _ in docs], None, lengths.astype("<i8").tobytes()
    if not len(first):
        return
    # Each term with the one space after it is a value of a binary array.
    packed = text[1:][~(blank[:-1] & blank[1:])]
    ends = np.flatnonzero(packed == 32).astype(np.int32) + 1
    offsets = np.concatenate([np.zeros(1, np.int32), ends])
    found = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(packed)]).dictionary_encode()
    code, known = found.indices.to_numpy(), pc.is_in(found.dictionary, value_set=wanted).to_numpy(zero_copy_only=False)
    keep = known[code]
    pair, counts = np.unique(code[keep].astype(np.int64) * len(docs) + doc[keep], return_counts=True)
    code, doc = pair // len(docs), pair % len(docs)
    cuts = np.flatnonzero(np.diff(code, prepend=-1)).tolist()
    for a, b in zip(cuts, [*cuts[1:], len(code)]):
        term = found.dictionary[int(code[a])].as_py()[:-1]
        yield number, term, b - a, counts[a:b].sum(), None, *_encoded(doc[a:b], counts[a:b], lengths)


def index_documents(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """The shards of an index of ``docs`` for the terms in ``vocabulary``.

    Returns ``shard, term, docs, occurrences, ids, blocks, data``, one row for each term of a
    shard. The row with a null term describes the shard's documents: how many have terms,
    the number of their terms, and both for each document.
    """
    wanted = sorted(vocabulary)
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
    schema = pa.schema([(field.split()[0], kind) for field, kind in zip(_INDEX.split(", "), kinds)])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array([t + b" " for t in wanted], pa.binary())
        number, held, size = TaskContext.get().partitionId() << 33, [], 0

        def shard() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*_shard_rows(number, held, known)), kinds)], schema=schema)

        for batch in batches:
            for doc, text in zip(*batch.columns):
                held.append((doc.as_py(), text.as_py().encode()))
                size += len(held[-1][1]) + 1
                if size >= SHARD_BYTES:
                    yield shard()
                    number, held, size = number + 1, [], 0
        if held:
            yield shard()

    return texts(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(build, _INDEX)


class Scores:
    """What a posting adds to a document's score, for a collection's number of documents and of terms."""

    def __init__(self, docs: int, occurrences: int):
        self.docs, self.occurrences = docs, max(1, occurrences)

    def weight(self, docs_with_term: int) -> int:
        return math.floor(1000 * math.log((2 * self.docs + 2) / (2 * docs_with_term + 1)))

    def part(self, tf, length):
        """For a term that a document of ``length`` terms has ``tf`` times."""
        m = 75 + 25 * length * self.docs // self.occurrences
        return 1_000_000_000 * tf // (1000 * tf + 12 * m)


class _List:
    """One term's postings in a shard; blocks are decompressed when they are first needed."""

    def __init__(self, blocks: bytes, data: bytes, lengths: np.ndarray, scores: Scores):
        self.blocks, self.data = np.frombuffer(blocks, _BLOCKS), data
        self.lengths, self.scores = lengths, scores
        self.bounds = scores.part(self.blocks["tf"], self.blocks["length"])
        self.largest = int(self.bounds.max())
        self.read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block and their parts."""
        if i not in self.read:
            before, here = (self.blocks[i - 1] if i else None), self.blocks[i]
            width = int(here["width"])
            start = int(before["end"]) if i else 0
            values = np.frombuffer(self.data, f"<u{width}", (int(here["end"]) - start) // width, start).astype(np.int64)
            gaps, tf = np.split(values, 2)
            docs = np.cumsum(gaps) + (int(before["last"]) if i else 0)
            self.read[i] = docs, self.scores.part(tf, self.lengths[docs])
        return self.read[i]


def best_documents(lists: dict[bytes, _List], item: dict[bytes, int], docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of a shard's documents among which its ``k`` best ones are.

    ``item`` has the weight of each term. All documents of equal score with the last of the
    ``k`` are returned too.
    """
    order = sorted(((lists[t].largest * w, t, w) for t, w in item.items() if t in lists and w), reverse=True)
    rest = sum(bound for bound, _, _ in order)
    score = np.zeros(docs, np.int64)
    least, at = 1, 0
    while at < len(order) and rest >= least:  # essential lists
        bound, term, weight = order[at]
        for i in range(len(lists[term].blocks)):
            found, part = lists[term].block(i)
            score[found] += weight * part
        rest, at = rest - bound, at + 1
        if docs > k:
            least = max(least, int(np.partition(score, docs - k)[docs - k]))
    alive = np.flatnonzero(score + rest >= least)
    for bound, term, weight in order[at:]:
        rest -= bound
        own = lists[term]
        block = np.searchsorted(own.blocks["last"], alive)  # the only block that can hold a candidate
        most = weight * np.append(own.bounds, 0)[block]
        possible = score[alive] + most + rest >= least
        alive, block = alive[possible], block[possible]
        for i in np.unique(block[block < len(own.blocks)]).tolist():
            found, part = own.block(i)
            mine = np.isin(found, alive[block == i], assume_unique=True)
            score[found[mine]] += weight * part[mine]
        if len(alive) > k:
            least = max(least, int(np.partition(score[alive], len(alive) - k)[len(alive) - k]))
    alive = alive[score[alive] >= least]
    return alive, score[alive]


def _search(index: DataFrame, items: list[dict[bytes, int]], scores: Scores, k: int) -> DataFrame:
    """``item, doc_id, score``: the ``k`` best documents of every shard for each item."""

    def search(shard: pa.Table) -> pa.Table:
        about = shard.filter(pc.is_null(shard["term"])).to_pylist()[0]
        lengths = np.frombuffer(about["data"], "<i8")
        rows = shard.filter(pc.is_valid(shard["term"])).select(["term", "blocks", "data"]).to_pylist()
        lists = {r["term"]: _List(r["blocks"], r["data"], lengths, scores) for r in rows}
        found: tuple[list, list, list] = ([], [], [])
        for number, item in enumerate(items):
            docs, score = best_documents(lists, item, len(lengths), k)
            first = np.lexsort((docs, -score))[:k]  # documents are numbered in the order of their ids
            found[0].extend([number] * len(first))
            found[1].extend(about["ids"][d] for d in docs[first].tolist())
            found[2].extend(score[first].tolist())
        kinds = (pa.int32(), pa.int64(), pa.int64())
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(found, kinds)], names=["item", "doc_id", "score"])

    return index.groupBy("shard").applyInArrow(search, _FOUND)


def _blocks(rows: Iterator, size: int) -> Iterator[list]:
    while block := list(islice(rows, size)):
        yield block


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest scores for each item.

    A term's weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))``, with ``N`` documents that have
    terms and ``df`` that have this one. Each occurrence of a term in an item adds its weight
    times ``10^9 tf div (1000 tf + 12 m)``, where ``m`` is ``75 + 25 n N div L`` for a document
    of ``n`` terms in a collection of ``L``. Equal scores are ranked by the smaller ``doc_id``,
    null ids last. Documents that score 0 are not returned, so null and empty texts find and
    match nothing. Repeated documents rank one by one. An item that repeats id and text
    counts once; items that share an id only are ranked apart. Items are read in blocks, each
    searched for in one pass over the documents.
    """
    spark = docs.sparkSession
    result = None
    rows = items.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator()
    for block in _blocks(rows, ITEMS):
        wanted = [Counter(terms(r["text"])) for r in block]
        index = saved(index_documents(docs, set().union(*wanted)))
        about = index.filter("term is null").agg(F.sum("docs"), F.sum("occurrences")).first()
        scores = Scores(about[0] or 0, about[1] or 0)
        known = index.filter("term is not null").groupBy("term").agg(F.sum("docs").alias("docs")).toLocalIterator()
        weight = {bytes(r["term"]): scores.weight(r["docs"]) for r in known}
        weighted = [{t: n * weight[t] for t, n in item.items() if t in weight} for item in wanted]
        best = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        found = _search(index, weighted, scores, k).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)], "item int, item_id long")
        found = found.join(names, "item").select("item_id", "rank", "doc_id", "score")
        result = found if result is None else result.union(found)
    return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long") if result is None else result
