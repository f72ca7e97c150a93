"""Exact top-k inner products by refining global score histograms.

Every block of queries meets every block of vectors. The first passes keep no scores:
each pair of blocks counts its scores in equal bins, the counts are added up for each
query, and the bin that holds the query's k-th highest score becomes the range of the
next pass. Once the k-th score is known exactly, a last pass keeps only scores that
reach it, and ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linegrain.llm.rows import saved

#: Rows in a block; a task holds two blocks and their scores (512 x 4096 numbers).
QUERIES_PER_BLOCK = 512
VECTORS_PER_BLOCK = 4096
#: Bins of a histogram: a pass narrows a range of scores by this factor.
BINS = 4096

_PAIR = ["dim", "q", "v"]


def quantized(vectors: DataFrame, scale: float, id_col: str, vector_col: str) -> DataFrame:
    """``id, x, dim``: each component as ``floor(scale * component)``.

    Rows without an id, and vectors that are null, empty or hold a null or non-finite
    component, are left out.
    """
    x = F.col(vector_col)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * F.lit(scale)).cast("long"))
    kept = vectors.filter(F.col(id_col).isNotNull() & x.isNotNull() & (F.size(x) > 0) & finite)
    return kept.select(F.col(id_col).cast("long").alias("id"), whole.alias("x"), F.size(x).alias("dim"))


def _scores(queries: pd.DataFrame, vectors: pd.DataFrame) -> np.ndarray:
    """Integer inner products, without each query's own row (marked by the smallest integer)."""
    a = np.array(queries["x"].tolist(), np.int64)
    b = np.array(vectors["x"].tolist(), np.int64)
    largest = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
    exact = largest < 2**53  # then doubles hold every sum exactly, and multiply much faster
    scores = (a.astype(float) @ b.T.astype(float)).astype(np.int64) if exact else a @ b.T
    scores[queries["id"].to_numpy()[:, None] == vectors["id"].to_numpy()] = np.iinfo(np.int64).min
    return scores


def _block(n: int) -> Column:
    """The block of a row, among ``n``."""
    return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")


def _every(n: int) -> Column:
    """A copy of the row for each of ``n`` blocks of the other side."""
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _histogram(width: int, k: int):
    def count(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({"id": [], "bin": [], "n": []})
        scores = _scores(queries, vectors)
        low = queries["low"].to_numpy()[:, None]
        inside = scores >= low
        bins = np.minimum((np.where(inside, scores, low) - low) // width, BINS)  # the last bin: above the range
        row = np.arange(len(queries))[:, None] * (BINS + 1)
        counts = np.bincount((row + bins)[inside], minlength=len(queries) * (BINS + 1)).reshape(len(queries), -1)
        higher = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
        # A bin with k higher scores in this block alone cannot hold the k-th of all.
        i, b = np.nonzero((counts > 0) & (higher < k))
        return pd.DataFrame({"id": queries["id"].to_numpy()[i], "bin": b, "n": counts[i, b]})

    return count


def _best(k: int):
    def keep(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors = vectors.sort_values("id", kind="stable")
        scores, ids = _scores(queries, vectors), vectors["id"].to_numpy()
        found = []
        for query, low, own in zip(queries["id"], queries["low"], scores):
            at = np.nonzero(own >= low)[0]
            at = at[np.argsort(-own[at], kind="stable")[:k]]  # of ties, a block's first k ids are enough
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": own[at]}))
        return pd.concat(found)

    return keep


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: float = 256.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query.

    ``is_query`` picks the queries among the rows of ``vectors``. Returns ``query_id,
    rank, vec_id, score``. A query never meets its own id, and meets only vectors of its
    own dimension; with fewer than ``k`` of them it gets all. Sums must fit into 64 bits.
    Where an id repeats, every row is a candidate, and the smallest vector is the query.
    """
    whole = saved(quantized(vectors, scale, id_col, vector_col))
    asked = quantized(vectors.filter(is_query), scale, id_col, vector_col)
    asked = saved(asked.groupBy("id", "dim").agg(F.min("x").alias("x")).dropDuplicates(["id"]))
    n_q = max(1, -(-asked.count() // QUERIES_PER_BLOCK))
    n_v = max(1, -(-whole.count() // VECTORS_PER_BLOCK))
    right = whole.select("*", _block(n_v).alias("v"), _every(n_q).alias("q")).groupBy(*_PAIR)

    def meet(bounds: DataFrame, function, schema: str) -> DataFrame:
        left = asked.join(bounds, "id").select("*", _block(n_q).alias("q"), _every(n_v).alias("v"))
        return left.groupBy(*_PAIR).cogroup(right).applyInPandas(function, schema)

    size = whole.agg(F.max(F.array_max(F.transform("x", F.abs))), F.max("dim")).first()
    bound = int(size[0] or 0) ** 2 * int(size[1] or 0) + 1  # no score lies farther from 0
    bound = min(bound, 2**62)
    bounds = asked.select("id", F.lit(-bound).cast("long").alias("low"))
    width = 1
    while width * BINS < 2 * bound:
        width *= BINS
    while width:
        counts = meet(bounds, _histogram(width, k), "id long, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        reached = counts.withColumn("n", F.sum("n").over(down)).filter(F.col("n") >= k)
        kth = reached.groupBy("id").agg(F.max("bin").alias("bin"))
        step = F.coalesce(F.col("bin"), F.lit(0)) * F.lit(width)  # fewer than k in all: keep every score
        bounds = saved(bounds.join(kth, "id", "left").select("id", (F.col("low") + step).alias("low")))
        width //= BINS

    best = meet(bounds, _best(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
