"""Find benchmark items inside training documents with a BM25 index of the items.

The items are the indexed side and every passage of every document is a query. The index
stores each word's weight in each item, divided by the item's score for itself, so that 1
means that a passage holds all of the item. Block-max WAND skips blocks of items whose
largest weights cannot reach the threshold; it returns every item that does. Such an item
counts only if the passage also repeats the item's question and its answer.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegrain.llm.rows import KEY, saved, with_key

#: Items in one index. A larger benchmark is searched index by index, so that what every
#: task holds stays bounded.
ITEMS_PER_INDEX = 20_000
#: BM25's saturation and length parameters.
K1, B = 1.2, 0.75
#: Items in a block with a largest weight of its own.
BLOCK = 32
#: A word is rare if at most this many items of an index have it.
RARE = 8
#: Passages of a document that are screened at once.
PASSAGES = 64
#: Share of an item's own BM25 score that a passage must reach.
THRESHOLD = 0.7
#: Words in a shingle, and the share of an item's shingles that a passage must repeat.
SHINGLE, OVERLAP = 5, 0.8

_SIGNS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words(text: str) -> list[bytes]:
    """Lower-cased words without ASCII signs."""
    return (text or "").encode().translate(_SIGNS).lower().split()


def shingles(tokens: list[bytes]) -> set[tuple[bytes, ...]]:
    """Runs of five words; all words where there are fewer."""
    n = min(SHINGLE, len(tokens))
    return set(zip(*(tokens[i:] for i in range(n))))


class Postings:
    """One word's items in ascending order with their weights, and where a search stands."""

    def __init__(self, items: list[int], weights: list[float]):
        self.items, self.weights = items, weights
        self.largest = max(weights)
        self.blocks = [(items[min(i + BLOCK, len(items)) - 1], max(weights[i : i + BLOCK])) for i in range(0, len(items), BLOCK)]

    def cursor(self) -> _Cursor:
        return _Cursor(self)


class _Cursor:
    def __init__(self, postings: Postings):
        self.list, self.at, self.block = postings, 0, 0

    @property
    def item(self) -> int:
        return self.list.items[self.at]

    def block_of(self, item: int) -> tuple[int, float] | None:
        """Last item and largest weight of the block that may hold ``item``."""
        blocks = self.list.blocks
        while self.block < len(blocks) and blocks[self.block][0] < item:
            self.block += 1
        return blocks[self.block] if self.block < len(blocks) else None

    def advance(self, item: int) -> bool:
        """Move to the first posting of ``item`` or a later one; false at the end."""
        if self.block_of(item) is None:
            return False
        self.at = max(self.at, self.block * BLOCK)
        while self.item < item:
            self.at += 1
        return True


class ItemIndex:
    """Inverted index of benchmark items ``(item_id, question, answer)``."""

    def __init__(self, items: Iterable[tuple[int, str, str]]):
        self.ids, self.parts = [], []
        texts = []
        for item, question, answer in items:
            q, a = words(question), words(answer)
            if q or a:
                self.ids.append(item)
                self.parts.append((shingles(q), shingles(a)))
                texts.append(q + a)
        found = [Counter(t) for t in texts]
        df = Counter(w for f in found for w in f)
        mean = sum(map(len, texts)) / max(1, len(texts))
        lists: dict[bytes, tuple[list, list]] = defaultdict(lambda: ([], []))
        for i, (text, count) in enumerate(zip(texts, found)):
            norm = K1 * (1 - B + B * len(text) / mean)
            own = {w: np.log(1 + (len(texts) - df[w] + 0.5) / (df[w] + 0.5)) * n * (K1 + 1) / (n + norm) for w, n in count.items()}
            total = sum(own.values())
            for w, weight in own.items():
                lists[w][0].append(i)
                lists[w][1].append(float(weight / total))
        self.postings = {w: Postings(*x) for w, x in lists.items()}
        rare = [w for w in lists if df[w] <= RARE]
        self.rare = {w: n for n, w in enumerate(rare)}
        self.sizes = np.array([df[w] for w in rare], np.int64)
        self.items = np.array([i for w in rare for i in lists[w][0]], np.int64)
        self.weights = np.array([x for w in rare for x in lists[w][1]])
        self.common = 1 - np.bincount(self.items, self.weights, minlength=len(texts))
        self.longest = max(map(len, texts), default=0)

    def search(self, passage: set[bytes], threshold: float = THRESHOLD) -> list[tuple[int, float]]:
        """Every item whose score for the passage's words reaches ``threshold``."""
        cursors = [self.postings[w].cursor() for w in passage if w in self.postings]
        found = []
        while cursors:
            cursors.sort(key=lambda c: c.item)
            bound, pivot = 0.0, None
            for c in cursors:
                bound += c.list.largest
                if bound >= threshold:
                    pivot = c.item
                    break
            if pivot is None:
                break
            upto = [c for c in cursors if c.item <= pivot]
            blocks = [b for c in upto if (b := c.block_of(pivot))]
            if sum(b[1] for b in blocks) >= threshold:
                if cursors[0].item == pivot:
                    score = sum(c.list.weights[c.at] for c in upto)
                    if score >= threshold:
                        found.append((pivot, score))
                    target = pivot + 1
                else:
                    target = pivot
            else:  # no item before the nearest block end can reach the threshold
                target = min(b[0] for b in blocks) + 1 if blocks else pivot + 1
                later = [c.item for c in cursors if c.item > pivot]
                target = max(pivot + 1, min([target, *later]))
            cursors = [c for c in cursors if c.item >= target or c.advance(target)]
        return found

    def _promising(self, tokens: list[bytes], step: int) -> list[int]:
        """Passages that can reach the threshold for some item.

        An item scores at most its share of common words, plus the weights of the rare
        words that the passage has. Those are added up for many passages at once.
        """
        word = np.fromiter(map(self.rare.get, tokens, repeat(-1)), np.int64, len(tokens))
        last = max(0, -(-len(tokens) // step) - 2)
        first_posting = np.cumsum(self.sizes) - self.sizes
        found = []
        for first in range(0, last + 1, PASSAGES):
            count = min(PASSAGES, last + 1 - first)
            part = word[first * step : (first + count + 1) * step]
            at = np.nonzero(part >= 0)[0]
            size = self.sizes[part[at]]
            posting = np.arange(size.sum()) + np.repeat(first_posting[part[at]] - np.cumsum(size) + size, size)
            cell = np.repeat(at // step, size) * len(self.ids) + self.items[posting]
            halves = np.bincount(cell, self.weights[posting], minlength=(count + 1) * len(self.ids)).reshape(count + 1, -1)
            most = (halves[:-1] + halves[1:] + self.common).max(1, initial=0.0)
            found += (first + np.nonzero(most >= THRESHOLD - 1e-9)[0]).tolist()
        return found

    def leaks(self, text: str) -> dict[int, tuple[float, float, float]]:
        """``{item_id: (score, question overlap, answer overlap)}`` of the items a text repeats.

        Passages are twice as long as the longest item and overlap by half, so that every
        item lies whole in one of them.
        """
        tokens = words(text)
        step = max(1, self.longest)
        result: dict[int, tuple[float, float, float]] = {}
        for i in self._promising(tokens, step):
            passage = tokens[i * step : (i + 2) * step]
            near = self.search(set(passage))
            if not near:
                continue
            have = shingles(passage) if len(passage) >= SHINGLE else set()
            for item, score in near:
                overlap = [_share(part, have, passage) for part in self.parts[item]]
                if min(overlap) >= OVERLAP:
                    key = self.ids[item]
                    result[key] = max(result.get(key, (0.0, 0.0, 0.0)), (score, *overlap))
        return result


def _share(part: set[tuple[bytes, ...]], have: set[tuple[bytes, ...]], passage: list[bytes]) -> float:
    """Share of an item's shingles that a passage repeats; 1 for a part without words."""
    if not part:
        return 1.0
    n = len(next(iter(part)))
    if n < SHINGLE:
        have = set(zip(*(passage[i:] for i in range(n))))
    return len(part & have) / len(part)


def leaks_column(text: Column, index: ItemIndex) -> Column:
    """Array of ``item_id, score, question_overlap, answer_overlap`` for a text column."""

    @F.pandas_udf("array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>")
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("item_id", "score", "question_overlap", "answer_overlap")
        for batch in batches:
            yield pd.Series([[dict(zip(names, (k, *v))) for k, v in sorted(index.leaks(t).items())] for t in batch], dtype=object)

    return leaks(F.coalesce(text, F.lit("")))


def indexes(items: DataFrame, per_index: int = ITEMS_PER_INDEX) -> Iterator[ItemIndex]:
    """Indexes over ``item_id, question, answer``, each of a bounded number of items.

    Items without an id or without words are left out; an empty table has one empty index.
    """
    rows = items.filter("item_id is not null").select("item_id", "question", "answer")
    count = max(1, -(-rows.count() // per_index))
    for i in range(count):
        part = rows.filter(F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(count)) == i)
        yield ItemIndex(part.orderBy("item_id", "question", "answer").toLocalIterator())


def split_items(benchmark: DataFrame) -> DataFrame:
    """``item_id, question, answer`` of items given as one text: the answer is its last sentence."""
    text = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+", " "))
    answer = F.regexp_extract(text, r"[.?!] ([^.?!]+[.?!]*)$", 1)
    question = F.when(F.length(answer) > 0, F.substring(text, F.lit(1), F.length(text) - F.length(answer))).otherwise(text)
    return benchmark.select("item_id", question.alias("question"), answer.alias("answer"))


def with_leaks(docs: DataFrame, items: DataFrame, name: str = "leaks", per_index: int = ITEMS_PER_INDEX) -> DataFrame:
    """``docs`` with an array column of the benchmark items that each text repeats.

    Null and empty texts repeat nothing and have an empty array. All rows and other columns
    stay; a column called ``name`` is replaced. A benchmark of more than ``per_index`` items
    is searched one index after another, each in a pass of its own over the documents, so the
    driver and every task hold one index at a time.
    """
    searches = indexes(items, per_index)
    first, second = next(searches), next(searches, None)
    if second is None:
        return docs.withColumn(name, leaks_column(F.col("text"), first))
    keyed, found = with_key(docs.drop(name)), []
    while first is not None:
        leaks = keyed.select(*KEY, leaks_column(F.col("text"), first).alias(name)).filter(F.size(name) > 0)
        found.append(saved(leaks.dropDuplicates(KEY)))
        first, second = second, next(searches, None)
    leaks = reduce(DataFrame.union, found).groupBy(*KEY).agg(F.array_sort(F.flatten(F.collect_list(name))).alias(name))
    none = F.array().cast(leaks.schema[name].dataType)
    result = keyed.join(leaks, KEY, "left").withColumn(name, F.coalesce(name, none))
    return result.select(*(c for c in docs.columns if c != name), name)
