"""Small helpers that the corpus operators share: row keys, byte views and checkpoints."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegrain.session import ensure_checkpoint_dir, new_run_dir

#: Together these two hashes of id and text stand for one row of documents. They are
#: never null, and rows that repeat both id and text share them (and their results).
KEY = ["_lg_k1", "_lg_k2"]


def with_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the two key columns; a null id and a null text have keys as well."""
    parts = [F.col(id_col).cast("string"), F.col(text_col)]
    return docs.withColumn(KEY[0], F.xxhash64(*parts)).withColumn(KEY[1], F.hash(*parts, F.lit(1)))


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id, text``, with a null text read as an empty one."""
    return docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


def crc_bucket(id_col: str | Column, buckets: int) -> Column:
    """``crc32`` of the id as text, modulo ``buckets``; a null id counts as empty text."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(F.coalesce(col.cast("string"), F.lit("")).cast("binary")) % F.lit(buckets)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the files, so a lost executor costs a read and no recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def stored(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written once as a Parquet table in the shared folder, for use inside ``with``.

    It takes less room than a checkpoint and reads single columns. The table's folder is
    new, and is removed at the end.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = new_run_dir(spark, "steps")
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


#: Bits of a membership filter, as a power of two; it takes 8 MB.
_FILTER_BITS = 26


def member_filter(keys: DataFrame, name: str) -> np.ndarray:
    """A bit set that holds every hash in a long column, and few others while they are few.

    Its size is fixed, so every task may have it. It only spares a shuffle rows that an
    exact join would drop anyway.
    """
    byte = F.shiftrightunsigned(name, 64 - _FILTER_BITS + 3)
    bit = F.shiftrightunsigned(name, 64 - _FILTER_BITS).bitwiseAND(F.lit(7))
    found = keys.groupBy(byte.alias("byte")).agg(F.bit_or(F.pow(F.lit(2), bit).cast("int")).alias("bits")).toPandas()
    bits = np.zeros(1 << _FILTER_BITS - 3, np.uint8)
    bits[found["byte"]] = found["bits"]
    return bits


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the signed 64-bit hashes the filter may hold."""
    at = hashes.view(np.uint64) >> np.uint64(64 - _FILTER_BITS)
    return bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1


def pack(values: np.ndarray) -> bytes:
    """A numpy array compressed for a binary column.

    Equal bytes of all values lie together, so that the zeros of small numbers take no room.
    """
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, dtype: str, count: int) -> np.ndarray:
    """The array that :func:`pack` was given."""
    width = np.dtype(dtype).itemsize
    plain = pa.decompress(data, decompressed_size=count * width, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(width, count).T).view(dtype).ravel()
