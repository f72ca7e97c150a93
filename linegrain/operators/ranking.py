"""Global positions in a sort order without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linegrain.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def ranked_parts(df: DataFrame, order_by: Sequence[str | Column], num_parts: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order_by``, materialised once.

    The result is checkpointed in the shared checkpoint folder, so that every later
    use (numbering, writing files) sees the same rows in the same partitions, and a
    lost executor costs a re-read rather than a recomputation. Adds ``_part`` (the
    partition number) and ``_row`` (0-based row within it).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _order(order_by)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ordered = ordered.checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    return ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", mid - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    )


def with_global_position(parts: DataFrame, name: str = "position", base: int = 1) -> DataFrame:
    """Adds the global position (``base``-based) to the output of :func:`ranked_parts`.

    Only the per-partition row counts (one row per partition, a bounded table) are
    combined in order; each row then adds its partition's offset to its row number.
    """
    counts = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        parts.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_row") + F.lit(base))
        .drop("_offset")
    )


def dense_positions(df: DataFrame, order_by: Sequence[str | Column], name: str, base: int = 0) -> DataFrame:
    """``df`` with a gap-free position in ``order_by`` order (the order must be total)."""
    return with_global_position(ranked_parts(df, order_by), name, base).drop("_part", "_row")
