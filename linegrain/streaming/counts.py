"""Running counts kept current as line files arrive.

A stateful streaming aggregation holds one running count per key in the state
store (checkpointed, so a restart resumes from saved state); partial aggregation
before the state shuffle folds a hot key inside each task. Each micro-batch's
changed counts are appended to a change log, and the current result is the
latest entry of every key. No watermark is set, so late and back-catalogue lines
always count for their own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linegrain.functions.text import explode_values
from linegrain.operators.topics import topic_terms_from_counts
from linegrain.session import new_run_dir
from linegrain.sources.bids import classify_bids
from linegrain.sources.headlines import classify_headlines
from linegrain.streaming.sources import table_glob, append_batch, latest_per_key, read_change_log, read_line_stream


def maintain_counts(
    rows: DataFrame, keys: list[str], count_name: str, log_path: str, checkpoint_path: str
) -> None:
    """Count streaming ``rows`` per ``keys`` into the change log at ``log_path``; runs to the end of input."""
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: append_batch(batch, log_path, batch_id))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_counts(spark: SparkSession, log_path: str, key_schema: T.StructType, count_name: str) -> DataFrame:
    """The maintained counts: the latest logged count of every key."""
    schema = T.StructType(list(key_schema.fields) + [T.StructField(count_name, T.LongType())])
    log = read_change_log(spark, log_path, schema)
    return latest_per_key(log, [f.name for f in key_schema.fields], [count_name])


def headline_term_rows(lines: DataFrame) -> DataFrame:
    """``period, term`` of every parsed headline line in a stream."""
    parsed = classify_headlines(lines).filter(F.col("valid"))
    return explode_values(parsed, "terms", ["period"], "term")


def bid_rows(lines: DataFrame) -> DataFrame:
    """Typed bid rows of a stream of bid lines; other lines count nothing."""
    return classify_bids(lines).filter(F.col("valid"))


_TERM = T.StructType([T.StructField("term", T.StringType())])
_PERIOD_TERM = T.StructType([T.StructField("period", T.StringType()), T.StructField("term", T.StringType())])
_AUCTION = T.StructType([T.StructField("auction_id", T.StringType())])
_ITEM_TYPE = T.StructType([T.StructField("item_type", T.StringType())])


def doc_frequency_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, doc_freq`` kept current over the headline line files."""
    run = new_run_dir(spark, "doc_frequency_streaming")
    rows = headline_term_rows(read_line_stream(spark, table_glob(tables_dir, "headline_lines"), "loaded_at"))
    maintain_counts(rows.select("term"), ["term"], "doc_freq", f"{run}/log", f"{run}/checkpoint")
    return current_counts(spark, f"{run}/log", _TERM, "doc_freq")


def topic_terms_streaming(
    spark: SparkSession, tables_dir: str, n: int = 1, m: int = 5, k: int = 5
) -> DataFrame:
    """Yearly topic terms from (period, term) counts kept current over the headline files."""
    run = new_run_dir(spark, "topic_terms_streaming")
    rows = headline_term_rows(read_line_stream(spark, table_glob(tables_dir, "headline_lines"), "loaded_at"))
    maintain_counts(rows, ["period", "term"], "term_count", f"{run}/log", f"{run}/checkpoint")
    return topic_terms_from_counts(current_counts(spark, f"{run}/log", _PERIOD_TERM, "term_count"), n, m, k)


def bids_per_auction_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``auction_id, n_bids`` kept current over the bid line files."""
    run = new_run_dir(spark, "bids_per_auction_streaming")
    rows = bid_rows(read_line_stream(spark, table_glob(tables_dir, "bid_lines"), "received_at"))
    maintain_counts(rows.select("auction_id"), ["auction_id"], "n_bids", f"{run}/log", f"{run}/checkpoint")
    return current_counts(spark, f"{run}/log", _AUCTION, "n_bids")


def with_type_count(per_type: DataFrame) -> DataFrame:
    """Adds ``n_item_types``, the number of rows, to every row of a per-type count table."""
    total = per_type.agg(F.count(F.lit(1)).alias("n_item_types")).withColumn("_k", F.lit(1))
    # `total` is one row (a global aggregate), so broadcasting it is bounded.
    return per_type.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").drop("_k")


def bids_per_item_type_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item_type, n_bids, n_item_types`` kept current over the bid line files."""
    run = new_run_dir(spark, "bids_per_item_type_streaming")
    rows = bid_rows(read_line_stream(spark, table_glob(tables_dir, "bid_lines"), "received_at"))
    maintain_counts(rows.select("item_type"), ["item_type"], "n_bids", f"{run}/log", f"{run}/checkpoint")
    return with_type_count(current_counts(spark, f"{run}/log", _ITEM_TYPE, "n_bids")).select(
        "item_type", "n_bids", "n_item_types"
    )
