"""Pack tokenized documents into near-equal windows by multiway differencing.

Documents are packed where they lie, so no token crosses the network. Each task collects
the pieces for a number of windows at a time and spreads them with the method of Karmarkar
and Karp: every piece starts as a partition of its own with one filled window, and the two
partitions with the largest imbalance merge, the fullest windows of one with the emptiest
of the other, until one partition is left. Its windows are nearly equal. If documents may
be cut, what a window has above the capacity fills the windows below it; otherwise the
number of windows rises until all pieces fit.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegrain.llm.rows import texts
from linegrain.llm.tokens import default_tokenizer, encoder

#: Windows and pieces that are balanced at once. The work of one merge grows with the windows.
WINDOWS, PIECES = 128, 4096

_PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: A run of tokens: document id, first token, the tokens as 32-bit integers, tokens of the document.
Piece = tuple[int | None, int, bytes, int]


def differencing(lengths: list[int], windows: int) -> np.ndarray:
    """The window of each length, so that the windows' sums are nearly equal."""
    found = np.zeros(len(lengths), np.int64)
    if windows == 1 or not lengths:
        return found
    # A partition is (imbalance, number, loads from the fullest window down); loads are relative to the emptiest.
    heap = [(-n, i) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    loads: dict[int, np.ndarray] = {}
    merges: list[tuple[int, int, np.ndarray]] = []

    def take(number: int) -> np.ndarray:
        if number < len(lengths):
            alone = np.zeros(windows, np.int64)
            alone[0] = lengths[number]
            return alone
        return loads.pop(number)

    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        both = take(a) + take(b)[::-1]
        order = np.argsort(-both, kind="stable")
        both = both[order]
        both -= both[-1]
        number = len(lengths) + len(merges)
        merges.append((a, b, order.astype(np.int32)))
        loads[number] = both
        heapq.heappush(heap, (-int(both[0]), number))
    places = {heap[0][1]: np.arange(windows)}  # the final window of each place in a partition
    for number in range(len(merges) - 1, -1, -1):
        a, b, order = merges[number]
        final = np.empty(windows, np.int64)
        final[order] = places.pop(len(lengths) + number)
        places[a], places[b] = final, final[::-1]
        for x in (a, b):
            if x < len(lengths):
                found[x] = places.pop(x)[0]
    if len(lengths) == 1:
        found[0] = 0
    return found


def _cut(piece: Piece, at: int) -> tuple[Piece, Piece]:
    doc, start, ids, total = piece
    return (doc, start, ids[: 4 * at], total), (doc, start + at, ids[4 * at :], total)


def _cut_run(pieces: list[Piece], size: int) -> tuple[list[Piece], list[Piece]]:
    """The first ``size`` tokens of a run of pieces, and the rest."""
    for i, piece in enumerate(pieces):
        n = len(piece[2]) // 4
        if size < n:
            if not size:
                return pieces[:i], pieces[i:]
            left, right = _cut(piece, size)
            return [*pieces[:i], left], [right, *pieces[i + 1 :]]
        size -= n
    return pieces, []


def balanced(pieces: list[Piece], capacity: int, cut: bool) -> list[list[Piece]]:
    """Near-equal windows of at most ``capacity`` tokens that hold all pieces."""
    lengths = [len(p[2]) // 4 for p in pieces]
    count = -(-sum(lengths) // capacity)
    while True:
        window = differencing(lengths, count)
        if cut or np.bincount(window, lengths, count).max(initial=0) <= capacity:
            break
        count += 1
    found: list[list[Piece]] = [[] for _ in range(count)]
    for i in np.argsort(lengths, kind="stable").tolist():  # the longest piece comes last, where a cut hits it
        found[window[i]].append(pieces[i])
    if cut:
        spare: list[Piece] = []
        for i, run in enumerate(found):
            found[i], above = _cut_run(run, capacity)
            spare += above
        for run in found:
            if spare:
                more, spare = _cut_run(spare, capacity - sum(len(p[2]) for p in run) // 4)
                run += more
    return [run for run in found if run]


def window_runs(docs: Iterable[tuple[int | None, bytes]], capacity: int, cut: bool = True) -> Iterator[list[Piece]]:
    """The windows of a stream of documents, each a run of pieces.

    Documents longer than ``capacity`` give full windows first. With ``cut`` all windows are
    full but those for the last few tokens, whose sizes are powers of two.
    """
    waiting: list[Piece] = []
    size = 0
    for doc, ids in docs:
        total = len(ids) // 4
        rest: Piece = (doc, 0, ids, total)
        while len(rest[2]) >= 4 * capacity:
            full, rest = _cut(rest, capacity)
            yield [full]
        if rest[2]:
            waiting.append(rest)
            size += len(rest[2]) // 4
        if size >= WINDOWS * capacity or len(waiting) >= PIECES and size >= capacity:
            ready, waiting = _cut_run(waiting, size - size % capacity) if cut else (waiting, [])
            size = size % capacity if cut else 0
            yield from balanced(ready, capacity, cut)
    if cut:
        ready, waiting = _cut_run(waiting, size - size % capacity)
        yield from balanced(ready, capacity, cut)
        for power in range(capacity.bit_length() - 1, -1, -1):
            if size % capacity & 1 << power:
                run, waiting = _cut_run(waiting, 1 << power)
                yield run
    else:
        yield from balanced(waiting, capacity, cut)


def pack_windows(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048, end_id: int = 1, cut: bool = True) -> DataFrame:
    """One row for each piece of a document: its token ids, window and place there.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``. ``ids`` are
    little-endian unsigned 32-bit integers, the document's last one is ``end_id``; ``start``
    counts the document's tokens before the piece, ``doc_tokens`` all of them. A null or
    empty text is the end token alone. Rows that repeat are packed one by one, a null id
    stays null, other columns are ignored, and an empty table gives no rows. Without ``cut``
    only documents longer than ``capacity`` are cut. ``tokenizer_path`` defaults to
    :func:`~linegrain.llm.tokens.default_tokenizer`.
    """
    path = tokenizer_path or default_tokenizer()
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(path)
        first = TaskContext.get().partitionId() << 33
        tokenized = ((doc.as_py(), ids.encode(text.as_py()) + end) for batch in batches for doc, text in zip(*batch.columns))
        rows: list[tuple] = []
        for number, run in enumerate(window_runs(tokenized, capacity, cut), first):
            offset = 0
            for doc, start, data, total in run:
                rows.append((doc, start, len(data) // 4, data, total, number, offset))
                offset += len(data) // 4
            if len(rows) >= PIECES:
                yield _batch(rows)
                rows = []
        yield _batch(rows)

    return texts(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, _PACKED)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in _PACKED.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names=names)
