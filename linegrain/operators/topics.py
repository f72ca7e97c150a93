"""Per-period rankings of terms: topic terms by year and top terms by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linegrain.operators.terms import (
    _check_count,
    doc_frequency_from_period_counts,
    explode_terms,
    keep_terms,
    period_term_counts,
    remove_terms,
    stopwords,
    topic_terms,
)


def period_totals(counts: DataFrame) -> DataFrame:
    """``period, period_total``: the number of distinct terms with a count in each period.

    Counted as rows with a positive count, which reads the count column: the
    aggregate below then stays identical to the one the ranking reads, so both
    share one shuffle.
    """
    return counts.groupBy("period").agg(
        F.count(F.when(F.col("term_count") > 0, F.lit(1))).alias("period_total")
    )


def top_k_per_period(counts: DataFrame, k: int) -> DataFrame:
    """First ``k`` terms of each period by ``term_count`` descending, then term.

    Returns ``period, period_total, rank, term, term_count``; ties at the cut are
    broken by the order, never kept. ``period_total`` counts the terms before the
    cut. The rank filter is planned as a window group limit, which keeps only ``k``
    rows per period in every task before the shuffle, so a period with a huge
    vocabulary never lands whole in one task. The totals (one row per period) are
    joined back on a null-safe key, which adds no inferred filter below the shared
    aggregate.
    """
    _check_count("k", k)
    w = Window.partitionBy("period").orderBy(F.desc("term_count"), F.asc("term"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("long")).filter(F.col("rank") <= k)
    totals = period_totals(counts).withColumnRenamed("period", "_p")
    return ranked.join(totals, ranked["period"].eqNullSafe(totals["_p"])).select(
        "period", "period_total", "rank", "term", "term_count"
    )


def topic_terms_by_period(docs: DataFrame, n: int, m: int, k: int) -> DataFrame:
    """Top ``k`` topic terms of each period, where topic terms are corpus ranks ``n+1..n+m``.

    ``docs`` holds ``period, terms`` (one row per document). The plan makes one pass
    over the documents: counts per (period, term) are aggregated once; the corpus
    frequency is summed from those counts, the ``n+m`` head is picked by a bounded
    top-k, and the topic terms are kept by a broadcast semi join of at most ``m``
    terms. Periods without a topic term are absent.
    """
    for name, v in (("n", n), ("m", m), ("k", k)):
        _check_count(name, v)
    return topic_terms_from_counts(period_term_counts(explode_terms(docs, ("period",)), "term_count"), n, m, k)


def topic_terms_from_counts(counts: DataFrame, n: int, m: int, k: int) -> DataFrame:
    """The same ranking from maintained ``period, term, term_count`` counts."""
    freqs = doc_frequency_from_period_counts(counts, "term_count")
    return top_k_per_period(keep_terms(counts, topic_terms(freqs, n, m)), k)


def top_terms_per_period(docs: DataFrame, n: int, k: int) -> DataFrame:
    """Each period's ``k`` most frequent terms after removing the ``n`` corpus stopwords."""
    _check_count("n", n)
    _check_count("k", k)
    counts = period_term_counts(explode_terms(docs, ("period",)), "term_count")
    freqs = doc_frequency_from_period_counts(counts, "term_count")
    return top_k_per_period(remove_terms(counts, stopwords(freqs, n)), k)
