"""Auction bid CSV lines into typed nine-field rows.

The files have no quoting convention, so a line is split at every comma; a
quoted bidder containing a comma makes a ten-field line, which is not a bid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linegrain.functions.text import evaluate_once, strip_cr

#: The declared nine-field bid schema, in file order.
BID_SCHEMA = T.StructType(
    [
        T.StructField("auction_id", T.StringType()),
        T.StructField("bid", T.DoubleType()),
        T.StructField("bid_time", T.DoubleType()),
        T.StructField("bidder", T.StringType()),
        T.StructField("bidder_rate", T.IntegerType()),
        T.StructField("open_bid", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("item_type", T.StringType()),
        T.StructField("days_to_live", T.IntegerType()),
    ]
)
BID_COLUMNS = [f.name for f in BID_SCHEMA.fields]

#: How numbers are written; a cast alone would also read forms such as ``1d`` and ``0x1p3``.
_NUMBERS = {
    "double": r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*\z",
    "integer": r"^\s*[+-]?[0-9]+\s*\z",
}


def classify_bids(lines: DataFrame) -> DataFrame:
    """Adds ``value``, ``n_fields``, ``valid`` and the nine typed bid fields.

    A bid is a line (one trailing CR removed) of exactly nine fields whose first
    field is all ASCII digits. Auction id and item type stay text exactly as
    written; an empty bidder is null; an empty or unreadable number is null and the
    bid still counts.
    """
    fields = F.split(F.col("value"), ",", -1)
    df = (
        lines.withColumn("value", strip_cr("line"))
        .withColumn("_f", fields)
        .withColumn("n_fields", F.size(F.col("_f")).cast("int"))
    )
    valid = (F.col("n_fields") == 9) & F.get(F.col("_f"), 0).rlike(r"^[0-9]+\z")
    df = df.withColumn("valid", F.coalesce(valid, F.lit(False)))
    typed = []
    for i, field in enumerate(BID_SCHEMA.fields):
        raw = F.get(F.col("_f"), i)
        if field.name == "bidder":
            val = F.when(raw != "", raw)
        elif isinstance(field.dataType, T.StringType):
            val = raw
        else:
            val = F.when(raw.rlike(_NUMBERS[field.dataType.typeName()]), raw.try_cast(field.dataType))
        typed.append(F.when(F.col("valid"), val).cast(field.dataType).alias(field.name))
    return evaluate_once(df.select("*", *typed).drop("_f"), ["value", "n_fields", "valid", *BID_COLUMNS])


def read_bids(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed bids ``line_id, [keep...], <nine fields>``; every bid line counts, repeats included."""
    return classify_bids(lines).filter(F.col("valid")).select("line_id", *keep, *BID_COLUMNS)


def bid_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: ``line_id, file_name, n_fields, value`` of headers, empty, cut and long lines."""
    return classify_bids(lines).filter(~F.col("valid")).select("line_id", "file_name", "n_fields", "value")
