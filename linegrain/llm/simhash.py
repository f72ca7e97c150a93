"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Fingerprints that differ in few bits agree on most blocks of bits, so only fingerprints
that share three blocks are compared. For each fingerprint a table holds its Hamming
distances to a set of reference fingerprints (pivots). Two fingerprints cannot be closer
than the largest difference of their table rows; pairs beyond the limit are discarded by
it, and the rest are verified bit by bit.

A group of near copies can put very many fingerprints into one bucket, where pairs would
grow with its square. Fingerprints of such crowded buckets are linked through the values
one bit away from them instead: two fingerprints at most two bits apart always share one,
and at most 65 fingerprints share any. Both ways find exactly the same links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegrain.llm.rows import KEY, saved, with_key
from linegrain.operators.components import connected_components

SEED = 42
#: Number of reference fingerprints, and so of distances in a table row.
PIVOTS = 16
#: A bucket with more fingerprints than this links them without forming pairs.
CROWDED = 32


def fingerprint(text: str, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    ASCII letters are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; a text without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-shingle].tolist()]
    stops = (ends[shingle - 1 :] - 1).tolist() or [len(joined)]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops)], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint_column(text: Column, shingle: int) -> Column:
    """:func:`fingerprint` of a text column; a null text reads as empty."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return fingerprints(F.coalesce(text, F.lit("")))


def _block_keys(fp: Column, max_bits: int) -> Column:
    """Every choice of three of ``max_bits + 3`` blocks: at least one is free of differences."""
    count = max_bits + 3
    cuts = [64 * i // count for i in range(count + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(cuts, cuts[1:])]
    chosen = [int(np.uint64(sum(three)).astype(np.int64)) for three in combinations(masks, 3)]
    return F.array(
        *[F.struct(F.lit(i).alias("table"), fp.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(chosen)]
    )


def _pivot_table(fp: Column) -> Column:
    """Hamming distances of a fingerprint to the reference fingerprints."""
    rng = np.random.default_rng(SEED)
    pivots = rng.integers(-(2**63), 2**63, PIVOTS, dtype=np.int64).tolist()
    return F.array(*[F.bit_count(fp.bitwiseXOR(F.lit(p))) for p in pivots])


def _one_bit_away(fp: Column) -> list[Column]:
    return [fp.bitwiseXOR(F.lit(1 << b if b < 63 else -(1 << 63))) for b in range(64)]


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct ``fp`` at most ``max_bits`` apart.

    Every such pair is linked, directly or through others that are as close.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    keyed = fingerprints.select("fp", F.explode(_block_keys(F.col("fp"), max_bits)).alias("key"))
    sizes = saved(keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"))
    shared = keyed.join(sizes, "key")

    members = shared.filter(F.col("n") <= CROWDED).select(
        "key", F.struct("fp", _pivot_table(F.col("fp")).alias("to")).alias("m")
    )
    bucket = members.groupBy("key").agg(F.sort_array(F.collect_list("m")).alias("all"))
    first = bucket.select("all", F.posexplode("all").alias("i", "x"))
    pairs = first.select("x", F.explode(F.slice("all", F.lit(1), F.col("i"))).alias("y"))
    far = F.array_max(F.zip_with("x.to", "y.to", lambda p, q: F.abs(p - q)))
    differ = F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp")))
    close = pairs.filter((far <= max_bits) & (differ <= max_bits)).select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b"))

    crowded = shared.filter(F.col("n") > CROWDED).select("fp").distinct()
    near = crowded.select("fp", F.explode(F.array("fp", *_one_bit_away(F.col("fp")))).alias("near"))
    if max_bits == 2:
        through = saved(near.groupBy("near").agg(F.min("fp").alias("least"), F.count("*").alias("n")).filter("n > 1"))
        linked = near.join(through, "near").select("fp", "least")
    else:  # a value one bit away must itself be a fingerprint
        linked = near.join(crowded.select(F.col("fp").alias("near")), "near").select("fp", "near")
    return close.union(linked.filter("fp <> " + linked.columns[1])).distinct()


def _components(found: DataFrame, max_bits: int) -> DataFrame:
    """``fp, component_id, first`` for the fingerprints ``fp`` of documents ``doc_id``.

    ``first`` is the smallest row key of the documents that share ``component_id``.
    """
    distinct = saved(found.groupBy("fp").agg(F.min("doc_id").alias("least"), F.min(_place()).alias("first")))
    nodes = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    named = saved(distinct.join(nodes, "fp", "left").withColumn("component", F.coalesce("component", "fp")))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"), F.min("first").alias("first"))
    return saved(named.select("fp", "component").join(saved(smallest), "component").drop("component"))


def _place() -> Column:
    """Orders documents by id, null ids last, and rows with the same id by their text's hash."""
    return F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), *KEY)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that can be reached over links, the document's own
    included. Null and empty texts have fingerprint zero and link like any others. Null
    ids are never the smallest; a component of null ids alone has a null id.
    """
    found = saved(with_key(docs).select("doc_id", *KEY, fingerprint_column(F.col("text"), shingle).alias("fp")))
    return found.join(_components(found, max_bits), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    All columns stay. Of rows that repeat both id and text one stays.
    """
    keyed = with_key(docs)
    found = saved(keyed.select("doc_id", *KEY, fingerprint_column(F.col("text"), shingle).alias("fp")))
    first = _components(found, max_bits).select("first.*").select(*KEY).distinct()
    return keyed.join(first, KEY, "left_semi").dropDuplicates(KEY).select(docs.columns)
