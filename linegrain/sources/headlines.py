"""Headline lines ``YYYYMMDD,headline text`` into (period, term set)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegrain.functions.text import strip_cr, term_set, year_of


def classify_headlines(lines: DataFrame) -> DataFrame:
    """Adds ``value`` (line without its CR), ``valid`` (has a comma), ``period`` and ``terms``.

    The date is the text before the **first** comma and is not validated; the period
    is its first four characters. Terms are the distinct lower-cased white-space
    tokens of the rest, punctuation kept, sorted by code point.
    """
    value = strip_cr("line")
    comma = F.instr(F.col("value"), ",")
    return (
        lines.withColumn("value", value)
        .withColumn("_comma", comma)
        .withColumn("valid", F.coalesce(F.col("_comma") > 0, F.lit(False)))
        .withColumn(
            "period",
            F.when(F.col("valid"), year_of(F.col("value").substr(F.lit(1), F.col("_comma") - 1))),
        )
        .withColumn(
            "terms",
            F.when(
                F.col("valid"),
                term_set(F.expr("substring(value, _comma + 1)"), lowercase=True),
            ),
        )
        .drop("_comma")
    )


def parse_headlines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parsed headlines ``line_id, [keep...], period, terms``; lines with no comma are dropped."""
    return (
        classify_headlines(lines)
        .filter(F.col("valid"))
        .select("line_id", *keep, "period", "terms")
    )


def headline_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: ``line_id, file_name, value`` of every line with no comma (empty lines too)."""
    return classify_headlines(lines).filter(~F.col("valid")).select("line_id", "file_name", "value")
