"""Pack tokenized documents into training sequences of a fixed length.

Documents are tokenized where they lie. Their pieces go to groups of a bounded size, token
ids included, and each group is packed on its own with the sum-of-squares
rule: a piece goes to the open sequence for which the sum over all residual gaps of
(number of open sequences with that gap) squared becomes smallest. That rule keeps many
different gaps open, so that later pieces find one they fill exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegrain.llm.rows import texts
from linegrain.llm.tokens import default_tokenizer, encoder

#: Bytes of text whose tokens one task packs. It bounds the task's memory; the sequences left
#: partly empty at a group's end are few beside the thousands that it fills.
BYTES_PER_GROUP = 1 << 26

_PIECES = "doc_id long, piece int, start long, length long, ids binary"


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Each document as pieces of at most ``capacity`` tokens, its end token included.

    Returns ``doc_id, piece, start, length, ids``; ``ids`` are the piece's token ids as
    little-endian unsigned 32-bit integers. Only documents longer than
    ``capacity`` are cut; their first piece takes the remainder, all others are full.
    Null and empty texts have one piece, the end token.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(tokenizer_path)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = ids.encode(text.as_py()) + end
                n = len(data) // 4
                start, stop = 0, (n - 1) % capacity + 1
                piece = 0
                while start < n:
                    rows.append((doc, piece, start, stop - start, data[4 * start : 4 * stop]))
                    start, stop, piece = stop, stop + capacity, piece + 1
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return texts(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, _PIECES)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset of each length, longest first.

    ``open_[g]`` counts open sequences with ``g`` free tokens. Putting ``n`` tokens into
    such a sequence changes the sum of squares by ``2 * (open_[g - n] - open_[g] + 1)``;
    full sequences do not count. Ties go to the smallest gap.
    """
    sequence = np.zeros(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    open_ = np.zeros(capacity + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    far = np.iinfo(np.int64).max
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        gaps = open_[n:capacity]
        if gaps.size and gaps.any():
            after = open_[: capacity - n]
            cost = np.where(gaps > 0, after - gaps, far)
            gap = n + int(cost.argmin())
            number = waiting[gap].pop()
            open_[gap] -= 1
        else:
            gap, number, made = capacity, made, made + 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > n:
            open_[gap - n] += 1
            waiting[gap - n].append(number)
    return sequence, offset


def pack_pieces(pieces: DataFrame, groups: int, capacity: int = 2048) -> DataFrame:
    """Adds ``sequence_id, offset`` to pieces that have a ``length`` of at most ``capacity``.

    Pieces of a sequence lie one after another from offset 0. Full pieces are sequences
    of their own. Equal rows are packed one by one.
    """

    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        order = pc.sort_indices(rows, sort_keys=[(c, "ascending") for c in ("doc_id", "piece", "ids")]).to_numpy()
        number, place = np.empty((2, len(order)), np.int64)
        number[order], place[order] = sum_of_squares(rows["length"].to_numpy()[order], capacity)
        rows = rows.drop_columns("_lg_group").append_column("sequence_id", pa.array(number * groups + key[0].as_py()))
        return rows.append_column("offset", pa.array(place))

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids"), F.lit(groups)).alias("_lg_group")
    return pieces.select("*", group).groupBy("_lg_group").applyInArrow(pack, f"{_PIECES}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenize ``docs`` and pack them: one row per piece with its token ids, sequence and place.

    The ``ids`` of a sequence's pieces, joined in the order of their ``offset``, are the
    training sequence. ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder
    that the environment variable ``TOKENIZER_DIR`` names. Needs ``doc_id, text``; other
    columns are ignored. An empty table gives no rows. ``docs`` are read twice: their size
    settles the number of groups.
    """
    path = tokenizer_path or default_tokenizer()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return pack_pieces(tokenized_pieces(docs, path, capacity), 1 + size // BYTES_PER_GROUP, capacity)
