"""Incremental ingest of delivered line files into stored typed tables with quarantines.

Each output is its own Structured Streaming query with a Parquet file sink and a
checkpoint: the sink's commit log makes every input line land exactly once across
stops and restarts, and readers of the sink folder see only committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegrain.session import new_run_dir
from linegrain.sources.bids import BID_COLUMNS, classify_bids
from linegrain.sources.headlines import classify_headlines
from linegrain.streaming.sources import table_glob, read_line_stream


def _sink(df: DataFrame, path: str, checkpoint: str):
    return (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(path)
    )


def ingest_headlines(
    spark: SparkSession,
    source: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every headline file now under ``source`` that earlier runs have not.

    Parsed rows ``line_id, file_name, loaded_at, period, terms`` are appended to
    ``table_path``; lines without a comma go to ``quarantine_path``.
    """
    lines = read_line_stream(spark, source, "loaded_at", max_files_per_trigger)
    classified = classify_headlines(lines)
    parsed = classified.filter(F.col("valid")).select("line_id", "file_name", "loaded_at", "period", "terms")
    rejects = classified.filter(~F.col("valid")).select("line_id", "file_name", "value")
    queries = [
        _sink(parsed, table_path, f"{checkpoint_path}/table"),
        _sink(rejects, quarantine_path, f"{checkpoint_path}/quarantine"),
    ]
    for q in queries:
        q.awaitTermination()


def ingest_bids(
    spark: SparkSession,
    source: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every bid file now under ``source`` that earlier runs have not.

    Typed bids (the declared nine-field schema plus ``line_id, file_name,
    received_at``) are appended to ``table_path``; headers, empty, cut and long
    lines go to ``quarantine_path``.
    """
    lines = read_line_stream(spark, source, "received_at", max_files_per_trigger)
    classified = classify_bids(lines)
    bids = classified.filter(F.col("valid")).select("line_id", "file_name", "received_at", *BID_COLUMNS)
    rejects = classified.filter(~F.col("valid")).select("line_id", "file_name", "n_fields", "value")
    queries = [
        _sink(bids, table_path, f"{checkpoint_path}/table"),
        _sink(rejects, quarantine_path, f"{checkpoint_path}/quarantine"),
    ]
    for q in queries:
        q.awaitTermination()


def headline_ingest_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored parsed-headline table after ingesting the headline line files."""
    run = new_run_dir(spark, "headline_ingest")
    ingest_headlines(
        spark, table_glob(tables_dir, "headline_lines"), f"{run}/table", f"{run}/quarantine", f"{run}/checkpoint"
    )
    return spark.read.parquet(f"{run}/table")


def bid_ingest_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored typed bid table after ingesting the bid line files."""
    run = new_run_dir(spark, "bid_ingest")
    ingest_bids(spark, table_glob(tables_dir, "bid_lines"), f"{run}/table", f"{run}/quarantine", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table")
