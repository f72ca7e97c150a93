"""Geo-text lines ``<tag><id>#(<x>,<y>)#<terms>`` into typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linegrain.functions.text import WHITESPACE_CLASS, evaluate_once, strip_cr, term_set, trim_whitespace

# A coordinate: an optionally signed decimal number, possibly with an exponent,
# possibly surrounded by white space. nan and inf do not match.
_NUMBER = (
    f"^{WHITESPACE_CLASS}*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?{WHITESPACE_CLASS}*\\z"
)
# The first field: one tag character, then the decimal id.
_TAG_AND_ID = r"(?s)^.([0-9]+)\z"


def _coordinate(text):
    num = trim_whitespace(text).try_cast("double")
    ok = text.rlike(_NUMBER) & ~F.isnan(num) & (F.abs(num) < F.lit(float("inf")))
    return F.when(F.coalesce(ok, F.lit(False)), num)


def classify_geo(lines: DataFrame, side: str) -> DataFrame:
    """Adds ``side``, ``value``, ``valid``, ``id``, ``x``, ``y`` and ``terms`` to raw geo lines.

    A line (one trailing CR removed, then trimmed) is valid when it splits at ``#``
    into exactly three fields; the first is one tag character and an all-digit id
    (leading zeros allowed); the second, without the parentheses of either kind at
    both of its ends, is two finite numbers separated by one comma; the third holds
    the terms, which keep their case. The side comes from the table, never from the tag. ``reason``
    names the first rule a malformed line breaks: ``empty``, ``field_count``,
    ``id`` or ``coordinates`` (not two finite numbers).
    """
    fields = F.split(trim_whitespace(F.col("value")), "#", -1)
    f1 = F.get(fields, 0)
    f2 = F.get(fields, 1)
    f3 = F.get(fields, 2)
    id_text = F.regexp_extract(f1, _TAG_AND_ID, 1)
    xy = F.split(F.btrim(f2, F.lit("()")), ",", -1)
    df = (
        lines.withColumn("side", F.lit(side))
        .withColumn("value", strip_cr("line"))
        .withColumn("_blank", F.coalesce(trim_whitespace(F.col("value")) == "", F.lit(True)))
        .withColumn("_n_fields", F.size(fields))
        .withColumn("_id", F.when(id_text != "", id_text.try_cast("long")))
        .withColumn("_n_xy", F.size(xy))
        .withColumn("_x", _coordinate(F.get(xy, 0)))
        .withColumn("_y", _coordinate(F.get(xy, 1)))
    )
    valid = (
        F.col("value").isNotNull()
        & (F.col("_n_fields") == 3)
        & F.col("_id").isNotNull()
        & (F.col("_n_xy") == 2)
        & F.col("_x").isNotNull()
        & F.col("_y").isNotNull()
    )
    out = (
        df.withColumn("valid", F.coalesce(valid, F.lit(False)))
        .withColumn("id", F.when(F.col("valid"), F.col("_id")))
        .withColumn("x", F.when(F.col("valid"), F.col("_x")))
        .withColumn("y", F.when(F.col("valid"), F.col("_y")))
        .withColumn("terms", F.when(F.col("valid"), term_set(f3, lowercase=False)))
        .withColumn(
            "reason",
            F.when(F.col("valid"), F.lit(None).cast("string"))
            .when(F.col("_blank"), F.lit("empty"))
            .when(F.col("_n_fields") != 3, F.lit("field_count"))
            .when(F.col("_id").isNull(), F.lit("id"))
            .otherwise(F.lit("coordinates")),
        )
        .drop("_blank", "_n_fields", "_id", "_n_xy", "_x", "_y")
    )
    return evaluate_once(out, ["value", "valid", "id", "x", "y", "terms", "reason"])


def _both_sides(a_lines: DataFrame, b_lines: DataFrame) -> DataFrame:
    cols = ["line_id", "line", "loaded_at"]
    return classify_geo(a_lines.select(*cols), "A").unionByName(classify_geo(b_lines.select(*cols), "B"))


def parse_geo_records(a_lines: DataFrame, b_lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Valid lines of both sides: ``side, line_id, id, x, y, terms, loaded_at``.

    ``on_error='drop'`` leaves malformed lines to :func:`geo_rejects`;
    ``on_error='fail'`` stops the job at the first one.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    df = _both_sides(a_lines, b_lines)
    if on_error == "fail":
        df = df.withColumn(
            "valid",
            F.when(F.col("valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("malformed geo line "), F.col("line_id").cast("string")))
            ),
        )
    return df.filter(F.col("valid")).select("side", "line_id", "id", "x", "y", "terms", "loaded_at")


def geo_rejects(a_lines: DataFrame, b_lines: DataFrame) -> DataFrame:
    """Quarantine: ``side, line_id, value`` of every malformed line of either side."""
    return _both_sides(a_lines, b_lines).filter(~F.col("valid")).select("side", "line_id", "value")


def geo_reject_reasons(a_lines: DataFrame, b_lines: DataFrame) -> DataFrame:
    """``side, line_id, reason, value`` of every malformed line: the quarantine with its cause."""
    return _both_sides(a_lines, b_lines).filter(~F.col("valid")).select("side", "line_id", "reason", "value")


def current_records(parsed: DataFrame) -> DataFrame:
    """One current version per ``(side, id)``: the latest ``loaded_at``, then the larger ``line_id``.

    Written as a ``max_by`` aggregate so that partial aggregation collapses the
    versions of a hot id before the shuffle; no group is ever gathered whole.
    """
    version = F.struct(F.col("loaded_at").alias("t"), F.col("line_id").alias("l"))
    payload = F.struct("x", "y", "terms", "line_id")
    return (
        parsed.groupBy("side", "id")
        .agg(F.max_by(payload, version).alias("r"))
        .select("side", "id", "r.x", "r.y", "r.terms", "r.line_id")
    )


def record_history(parsed: DataFrame) -> DataFrame:
    """``side, id, version, x, y, terms, valid_from, valid_to``: every version of each record.

    A line starts a version if its values differ from those of the line loaded before it; of
    lines loaded at the same time the one with the largest ``line_id`` counts. The current
    version has no ``valid_to``. Repeated loads fold before the shuffle.
    """
    loads = parsed.groupBy("side", "id", "loaded_at").agg(F.max_by(F.struct("x", "y", "terms"), "line_id").alias("r"))
    in_time = Window.partitionBy("side", "id").orderBy("loaded_at")
    starts = loads.withColumn("_before", F.lag("r").over(in_time)).filter(~F.col("r").eqNullSafe(F.col("_before")))
    return starts.select(
        "side",
        "id",
        F.row_number().over(in_time).alias("version"),
        "r.*",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_time).alias("valid_to"),
    )
