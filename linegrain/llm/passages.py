"""Remove long passages that occur more than once in a corpus, byte for byte.

In suffix order, equal passages of ``length`` bytes start at neighbouring suffixes. The
nearest smaller position there is the earlier match that a longest-previous-factor array
records, and the nearest larger one is a later match. Only factors of at least ``length``
bytes matter, so suffixes are ordered by a fingerprint of just their first ``length``
bytes: equal passages stay neighbours, and no text has to be shipped to sort it.

Most positions never reach that step. Every window of ``length`` bytes names one anchor,
the byte string of half its length with the smallest hash. Equal windows have equal
anchors, so an anchor seen once rules out all of its windows, and where all windows of an
anchor are alike they are settled together. Where they differ, at the edges of copied text,
the same is done for small blocks of windows, and only what is still open after that is
looked at position by position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegrain.llm.rows import KEY, may_hold, member_filter, saved, stored, with_key

#: Bytes of a document that are fingerprinted at once; it bounds a task's memory.
SEGMENT = 1 << 20

#: Windows in a block.
BLOCK = 16

_BASE = 0x9E3779B97F4A7C15 | 1
_ROW = [*KEY, "id"]
_RUNS = f"{KEY[0]} long, {KEY[1]} int, id long, start long, count long, offset long, anchor long, span long"


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Fingerprints:
    """64-bit fingerprints of any substring of a text, from one pass over it."""

    letters = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    up = down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.up) <= len(data):
            count = 2 * len(data) + 1
            _Fingerprints.up = _powers(_BASE, count)
            _Fingerprints.down = _powers(pow(_BASE, -1, 1 << 64), count)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.letters[data] * self.up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        x = (self.sums[starts + lengths] - self.sums[starts]) * self.down[starts]
        return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)

    def all(self, length: int) -> np.ndarray:
        x = (self.sums[length:] - self.sums[:-length]) * self.down[: len(self.sums) - length]
        return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` values in a row."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])


def _segments(text: str, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text's bytes, so that each passage starts in exactly one of them."""
    data = np.frombuffer(text.encode(), np.uint8)
    for first in range(0, len(data) - length + 1, SEGMENT):
        yield first, data[first : first + SEGMENT + length - 1]


def anchors(text: str, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``start, count, offset, anchor, span`` of each run of windows with the same anchor.

    ``offset`` is the distance from the first window's start to the anchor.

    ``span`` is the fingerprint of all bytes that the run's windows cover.
    """
    half = length // 2
    for first, data in _segments(text, length):
        prints = _Fingerprints(data)
        grams = prints.all(half)
        place = np.arange(len(grams), dtype=np.uint64)
        least = _least((grams & np.uint64(0xFFFFFFFF00000000)) | place, length - half + 1)
        at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = np.concatenate([[0], np.nonzero(np.diff(at))[0] + 1])
        counts = np.diff(np.append(starts, len(at)))
        span = prints.of(starts, counts + length - 1)
        yield first + starts, counts, at[starts] - starts, grams[at[starts]].view(np.int64), span.view(np.int64)


def _runs_table(batch: pd.DataFrame, rows: list[int], sizes: list[int], parts: list) -> pd.DataFrame:
    """Runs of a batch: ``parts`` are their columns, ``sizes`` how many are in each, ``rows`` whose they are."""
    at = np.repeat(rows, sizes)
    names = ["start", "count", "offset", "anchor", "span"]
    return pd.DataFrame({k: batch[k].to_numpy()[at] for k in _ROW} | {n: np.concatenate(c) for n, c in zip(names, zip(*parts))})


def _scan(docs: DataFrame, length: int) -> DataFrame:
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(row, part) for row, text in enumerate(batch["text"]) for part in anchors(text, length)]
            if found:
                rows, parts = zip(*found)
                yield _runs_table(batch, list(rows), [len(p[0]) for p in parts], list(parts))

    return docs.select(*_ROW, "text").mapInPandas(scan, _RUNS)


def blocks(run: dict[str, int], size: int) -> Iterator[tuple[int, int, int]]:
    """``start, count, offset`` of the blocks of a run.

    Blocks end where the distance to the anchor is a multiple of ``size``. So equal windows
    of two documents lie in blocks that are cut alike.
    """
    start, left, offset = run["start"], run["count"], run["offset"]
    while left > 0:
        count = min(left, offset % size + 1)
        yield start, count, offset
        start, left, offset = start + count, left - count, offset - count


def _refined(docs: DataFrame, runs: DataFrame, length: int, size: int) -> DataFrame:
    """The blocks of the given runs in the form of runs.

    A block's anchor is what all windows of a whole block share, and so again a block whose
    anchor is seen once has no equal windows elsewhere.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, rows, sizes = [], [], []
            for row, (text, wanted) in enumerate(zip(batch["text"], batch["runs"])):
                cut = np.array([b for r in wanted for b in blocks(r, size)], np.int64).reshape(-1, 3)
                for first, data in _segments(text, length):
                    start, count, offset = cut[(cut[:, 0] >= first) & (cut[:, 0] <= first + len(data) - length)].T
                    if not len(start):
                        continue
                    prints, at = _Fingerprints(data), start - first
                    last = at + offset % size  # where the block's last window starts, in this run or not
                    shared = np.minimum(last - size + 1 + length, len(data)) - last
                    anchor, span = prints.of(last, shared), prints.of(at, count + length - 1)
                    out.append([start, count, offset, anchor.view(np.int64), span.view(np.int64)])
                    rows.append(row)
                    sizes.append(len(start))
            if out:
                yield _runs_table(batch, rows, sizes, out)

    lists = runs.groupBy(*KEY).agg(F.collect_set(F.struct("start", "count", "offset")).alias("runs"))
    return _holding(docs, runs).join(lists, KEY).select(*_ROW, "text", "runs").mapInPandas(scan, _RUNS)


def _holding(docs: DataFrame, rows: DataFrame, wanted: bool = True) -> DataFrame:
    """The documents that may have ``rows``, or with ``wanted`` false the ones that have none."""
    bits = member_filter(rows, KEY[0])

    @F.pandas_udf("boolean")
    def holds(keys: pd.Series) -> pd.Series:
        return pd.Series(may_hold(bits, keys.to_numpy(np.int64)))

    return docs.filter(holds(KEY[0]) if wanted else ~holds(KEY[0]))


def _settle(runs: DataFrame, length: int, keep_first: bool) -> tuple[DataFrame, DataFrame]:
    """The ranges covered by runs that recur as a whole, and the runs that are still open.

    Of equal runs only the first stays open, for others to be compared with.
    """
    place = F.struct(*[F.col(c) for c in ("id", *KEY, "start")])
    anchors_ = runs.groupBy("anchor").agg(F.count("*").alias("uses"), (F.min("span") < F.max("span")).alias("mixed"))
    shared = runs.join(saved(anchors_.filter("uses > 1").drop("uses")), "anchor")
    with stored(shared) as shared:
        groups = saved(shared.groupBy("anchor", "span").agg(F.count("*").alias("n"), F.min(place).alias("first")))
        known = shared.join(groups, ["anchor", "span"])
        goes = (F.col("n") > 1) & (place > F.col("first") if keep_first else F.lit(True))
        covered = known.filter(goes).select(*KEY, "start", (F.col("count") + length - 1).alias("size"))
        covered = saved(covered.groupBy(*KEY).agg(F.collect_set(F.struct("start", "size")).alias("ranges")))
        still = saved(known.filter(F.col("mixed") & (place == F.col("first"))).select(*_ROW, "start", "count", "offset"))
    return covered, still


def repeated_passages(docs: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """``(key), spans``: byte ranges ``start, size`` that repeated passages cover.

    ``docs`` has the columns of :func:`with_key`, a long ``id`` and a ``text`` without
    nulls. With ``keep_first`` only later copies are covered: those with an earlier match,
    by id and place. Ranges may overlap.
    """
    found = []
    with stored(_scan(docs, length)) as runs:
        covered, still = _settle(runs, length, keep_first)
        found.append(covered)
    for size in (BLOCK, 1):  # a block of one window is open only if it has no equal
        with stored(_refined(docs, still, length, size)) as runs:
            covered, still = _settle(runs, length, keep_first)
            found.append(covered)
    ranges = found[0].union(found[1]).union(found[2])
    return saved(ranges.groupBy(*KEY).agg(F.flatten(F.collect_list("ranges")).alias("spans")))


def cut(data: bytes, spans) -> tuple[bytes, list[dict[str, int]]]:
    """The bytes outside all spans, and the spans merged where they touch."""
    merged: list[list[int]] = []
    for start, stop in sorted((s["start"], s["start"] + s["size"]) for s in spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    ends = [0, *(x for span in merged for x in span), len(data)]
    kept = b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2]))
    return kept, [{"start": a, "size": b - a} for a, b in merged]


def _cut_column(text: Column, spans: Column) -> Column:
    @F.pandas_udf("kept binary, removed array<struct<start:long,size:long>>")
    def cuts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, ranges in batches:
            found = [cut(t.encode(), () if s is None else s) for t, s in zip(texts, ranges)]
            yield pd.DataFrame(found, columns=["kept", "removed"])

    return cuts(text, spans)


def drop_repeated_passages(docs: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """``doc_id, n_bytes, kept, removed`` for every document.

    ``kept`` holds the bytes that are left (a cut may fall inside a character), and
    ``removed`` the maximal byte ranges taken out. Texts are UTF-8; null reads as empty.
    Matches never cross documents, overlap freely, and are judged on the texts as given.
    """
    keyed = with_key(docs).select(*KEY, "doc_id", F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_passages(keyed, length, keep_first)
    columns = ["doc_id", F.octet_length("text").cast("long").alias("n_bytes")]
    touched = _holding(keyed, spans).join(spans, KEY, "left")
    touched = touched.withColumn("cut", _cut_column(F.col("text"), F.col("spans"))).select(*columns, "cut.kept", "cut.removed")
    none = F.array().cast("array<struct<start:long,size:long>>").alias("removed")
    return touched.union(_holding(keyed, spans, wanted=False).select(*columns, F.col("text").cast("binary").alias("kept"), none))
