"""Text forms of the results: the yearly topic report and the similarity report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegrain.functions.format import six_decimals
from linegrain.operators.ranking import ranked_parts, with_global_position
from linegrain.sources.lines import file_count


def topic_report_nested(ranked: DataFrame) -> DataFrame:
    """``period, period_total, terms``: each period's kept terms as (term, term_count) in rank order.

    A period's list is bounded by the top-k cut that produced ``ranked``.
    """
    grouped = ranked.groupBy("period").agg(
        F.max("period_total").alias("period_total"),
        F.sort_array(F.collect_list(F.struct("rank", "term", "term_count"))).alias("_r"),
    )
    return grouped.select(
        "period",
        "period_total",
        F.transform("_r", lambda e: F.struct(e["term"].alias("term"), e["term_count"].alias("term_count"))).alias(
            "terms"
        ),
    )


def topic_report_lines(ranked: DataFrame) -> DataFrame:
    """``period, value``: ``PERIOD:TOTAL`` then one ``TERM<TAB>COUNT`` line per kept term.

    Lines inside a value are joined by a line feed with none at the end; the report
    file is these values in period order, each followed by a line feed.
    """
    nested = topic_report_nested(ranked)
    term_lines = F.transform(
        "terms", lambda e: F.concat(e["term"], F.lit("\t"), e["term_count"].cast("string"))
    )
    header = F.concat(F.col("period"), F.lit(":"), F.col("period_total").cast("string"))
    return nested.select("period", F.array_join(F.concat(F.array(header), term_lines), "\n").alias("value")).orderBy("period")


def match_line(a_id: str = "a_id", b_id: str = "b_id", distance: str = "distance", similarity: str = "similarity"):
    """``(A<a_id>,B<b_id>):<distance>,<similarity>`` with six decimals, rounded half-to-even."""
    return F.concat(
        F.lit("(A"),
        F.col(a_id).cast("string"),
        F.lit(",B"),
        F.col(b_id).cast("string"),
        F.lit("):"),
        six_decimals(F.col(distance)),
        F.lit(","),
        six_decimals(F.col(similarity)),
    )


def similarity_report_parts(pairs: DataFrame, num_parts: int | None = None) -> DataFrame:
    """The report lines range-partitioned by ``(a_id, b_id)``, sorted and materialised.

    Columns ``a_id, b_id, value, _part, _row``; partition ``i`` holds the ``i``-th
    slice of the report.
    """
    lines = pairs.select("a_id", "b_id", match_line().alias("value"))
    return ranked_parts(lines, ["a_id", "b_id"], num_parts if num_parts is None else file_count(num_parts))


def similarity_report_lines(pairs: DataFrame, num_parts: int | None = None) -> DataFrame:
    """``sort_key, a_id, b_id, value``: one line per pair in numeric id order (9 before 11)."""
    parts = similarity_report_parts(pairs, num_parts)
    return with_global_position(parts, "sort_key").select("sort_key", "a_id", "b_id", "value")
