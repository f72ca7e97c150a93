"""Term-level operators: exploding term sets, document frequency, stopwords, topic terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linegrain.functions.text import explode_values


def _check_count(name: str, value: int) -> None:
    if not isinstance(value, int) or value < 0:
        raise ValueError(f"{name} must be a non-negative integer, got {value!r}")


def explode_terms(docs: DataFrame, keep: Sequence[str] = ("line_id", "period"), terms_col: str = "terms") -> DataFrame:
    """One row per (document, distinct term): ``keep... , term``."""
    return explode_values(docs, terms_col, keep, "term")


def doc_frequency(term_rows: DataFrame) -> DataFrame:
    """``term, doc_freq``: the number of documents whose term set holds the term.

    Input rows are (document, distinct term) pairs. Partial aggregation combines
    counts before the shuffle, so a term in every document costs no more than a
    rare one.
    """
    return term_rows.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))


def frequency_order():
    """Corpus order: frequency descending, then term ascending by code point."""
    return [F.desc("doc_freq"), F.asc("term")]


def top_terms(freqs: DataFrame, first: int, count: int) -> DataFrame:
    """``rank, term, doc_freq`` at positions ``first..first+count-1`` of the corpus order.

    A bounded top-(first+count) per partition (``TakeOrderedAndProject``) feeds one
    small window; the vocabulary is never sorted as a whole.
    """
    _check_count("count", count)
    if first < 1:
        raise ValueError("first must be at least 1")
    last = first + count - 1
    head = freqs.orderBy(*frequency_order()).limit(last)
    # At most `last` rows reach this window, whatever the vocabulary size.
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*frequency_order())).cast("long"))
    return ranked.filter(F.col("rank") >= first).select("rank", "term", "doc_freq")


def stopwords(freqs: DataFrame, n: int) -> DataFrame:
    """The ``n`` most frequent terms, ties broken by term; ``rank`` 1..n."""
    _check_count("n", n)
    if n == 0:
        return top_terms(freqs, 1, 1).limit(0)
    return top_terms(freqs, 1, n)


def topic_terms(freqs: DataFrame, n: int, m: int) -> DataFrame:
    """The ``m`` terms after the ``n`` stopwords: ranks ``n+1..n+m`` of the same order."""
    _check_count("n", n)
    _check_count("m", m)
    if m == 0:
        return top_terms(freqs, n + 1, 1).limit(0)
    return top_terms(freqs, n + 1, m)


def term_list(terms: DataFrame) -> DataFrame:
    """Fold a term table into one row holding the sorted, distinct list (empty if none)."""
    return terms.agg(F.sort_array(F.collect_set("term")).alias("terms"))


def remove_terms(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows whose ``term`` is not in ``terms``, a small set bounded by a parameter (the stopwords).

    Written as a broadcast outer join plus a null test rather than an anti join:
    the optimizer pushes anti and semi joins below aggregates, which would split
    one aggregation over the corpus into two scans; this form keeps the shared
    aggregate (and its shuffle) reusable.
    """
    hits = F.broadcast(terms.select("term", F.lit(True).alias("_hit")))
    return rows.join(hits, "term", "left").filter(F.col("_hit").isNull()).drop("_hit")


def keep_terms(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows whose ``term`` is in ``terms``, a small duplicate-free set bounded by a parameter.

    An inner broadcast join, which equals the semi join on a duplicate-free set and,
    unlike it, is not pushed below the aggregate that produced ``rows``.
    """
    return rows.join(F.broadcast(terms.select("term")), "term", "inner")


def period_term_counts(term_rows: DataFrame, name: str = "term_count") -> DataFrame:
    """``period, term, <name>``: documents of each period holding each term."""
    return term_rows.groupBy("period", "term").agg(F.count(F.lit(1)).alias(name))


def doc_frequency_from_period_counts(counts: DataFrame, count_col: str = "n_headlines") -> DataFrame:
    """Corpus document frequency summed from per-period counts (a document has one period)."""
    return counts.groupBy("term").agg(F.sum(count_col).cast("long").alias("doc_freq"))
