"""Approximate aggregates for inputs too large to count exactly.

* Heavy hitters: a Misra-Gries summary of ``capacity`` counters per partition
  (vectorised with pandas inside each task), merged by one shuffle of at most
  ``capacity`` rows per partition. Every estimate is a lower bound that
  undercounts by at most ``N / (capacity + 1)`` (Agarwal et al., "Mergeable
  summaries", PODS 2012), whatever the skew: a key holding a third of all rows is
  simply the largest counter.
* Distinct counts: HyperLogLog++ (``approx_count_distinct``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _misra_gries(key: str, capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for pdf in batches:
            batch = pdf[key].value_counts(dropna=True)
            counters = counters.add(batch, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({key: counters.index.astype(object), "estimate": counters.values.astype("int64")})

    return summarise


def heavy_hitters(df: DataFrame, key: str, eps: float) -> DataFrame:
    """``key, estimate`` for every key that may be frequent.

    ``estimate`` lies in ``[true - eps*N, true]`` for every key (keys not returned
    have ``true <= eps*N``), where N is the number of non-null rows.
    """
    if not 0 < eps < 1:
        raise ValueError("eps must lie in (0, 1)")
    capacity = math.ceil(1 / eps)
    key_type = df.schema[key].dataType
    schema = T.StructType([T.StructField(key, key_type), T.StructField("estimate", T.LongType())])
    summaries = df.select(key).mapInPandas(_misra_gries(key, capacity), schema)
    return summaries.groupBy(key).agg(F.sum("estimate").cast("long").alias("estimate"))


def approx_top(df: DataFrame, key: str, k: int, eps: float, rank_name: str, estimate_name: str) -> DataFrame:
    """The ``k`` keys with the largest heavy-hitter estimates, ranked 1..k (ties by key).

    With F the true k-th largest count, every returned key has a true count of at
    least ``F - 2*eps*N`` and every key above ``F + 2*eps*N`` is returned.
    """
    est = heavy_hitters(df, key, eps)
    order = [F.desc("estimate"), F.asc(key)]
    head = est.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return head.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_name), key, F.col("estimate").alias(estimate_name)
    )


def approx_distinct_terms(docs: DataFrame, rsd: float = 0.005) -> DataFrame:
    """``n_terms_estimate, n_headlines`` in one pass: HyperLogLog++ over the terms, exact document count."""
    exploded = docs.select(F.posexplode_outer("terms").alias("pos", "term"))
    return exploded.agg(
        F.approx_count_distinct("term", rsd).cast("long").alias("n_terms_estimate"),
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), F.lit(1))).cast("long").alias("n_headlines"),
    )
