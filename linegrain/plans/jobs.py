"""End-to-end jobs: read delivered lines, quarantine bad ones, compute, write the outputs.

Every job stages its output beside the target and publishes it with one rename, so
a stopped run leaves nothing behind and a rerun writes the same result. Each job
returns a DataFrame of what it wrote, read from the materialised result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegrain.operators.bids import (
    auction_results,
    expected_prices,
    max_auction_by_bids,
    max_auction_by_id,
    price_curves,
    top_auctions,
)
from linegrain.operators.components import connected_components
from linegrain.operators.ranking import ranked_parts, with_global_position
from linegrain.operators.simjoin import check_thresholds, similarity_join
from linegrain.operators.terms import _check_count
from linegrain.operators.topics import topic_terms_by_period
from linegrain.plans.reports import similarity_report_parts, topic_report_lines
from linegrain.session import ensure_checkpoint_dir
from linegrain.sources.bids import BID_COLUMNS, classify_bids
from linegrain.sources.geo import classify_geo, current_records, geo_rejects, parse_geo_records
from linegrain.sources.headlines import parse_headlines
from linegrain.sources.lines import commit_folder, list_files, part_index, path_exists, staging_folder, write_lines


def topic_terms_job(
    lines: DataFrame, output_path: str, n: int = 1, m: int = 5, k: int = 5, overwrite: bool = False
) -> DataFrame:
    """Yearly topic-term report written as one ordered text file.

    ``lines`` are raw headline lines (``line_id, line``). Lines without a comma are
    dropped; repeated lines count as separate headlines. For each period in
    ascending order the file holds ``PERIOD:TOTAL`` and then ``TERM<TAB>COUNT`` per
    kept term. Returns ``line_no, value`` of the written file.
    """
    for name, v in (("n", n), ("m", m), ("k", k)):
        _check_count(name, v)
    spark = lines.sparkSession
    if path_exists(spark, output_path) and not overwrite:
        raise FileExistsError(f"output already exists: {output_path}")
    ranked = topic_terms_by_period(parse_headlines(lines), n, m, k)
    report = topic_report_lines(ranked)
    file_lines = report.select("period", F.posexplode(F.split("value", "\n")).alias("pos", "value"))
    parts = ranked_parts(file_lines, ["period", "pos"])
    write_lines(parts, output_path, ["period", "pos"], single_file=True, overwrite=overwrite, presorted=True)
    return with_global_position(parts, "line_no").select("line_no", "value")


def similarity_join_job(
    a_lines: DataFrame,
    b_lines: DataFrame,
    output_path: str,
    d: float = 100.0,
    s: float = 0.5,
    num_parts: int | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Spatial-textual similarity join of two geo line tables, written as a sorted text report.

    Below ``output_path`` lie ``report`` and ``rejects``, published together with one
    rename: a stopped run leaves neither, and can be run again. Malformed lines go to the
    Parquet quarantine ``rejects`` (``side, line_id, file_name, value``) instead of failing the job;
    the latest loaded version of each record id is joined. The report is range-ordered
    part files whose names sort into report order (by numeric a id, then b id). Returns
    ``line_no, value`` of the written report.
    """
    check_thresholds(d, s)
    spark = a_lines.sparkSession
    if path_exists(spark, output_path) and not overwrite:
        raise FileExistsError(f"output already exists: {output_path}")
    cols = ["line_id", "file_name", "line", "loaded_at"]
    classified = classify_geo(a_lines.select(*cols), "A").unionByName(classify_geo(b_lines.select(*cols), "B"))
    staging = staging_folder(output_path)
    classified.filter(~F.col("valid")).select("side", "line_id", "file_name", "value").write.parquet(f"{staging}/rejects")
    valid = classified.filter(F.col("valid")).select("side", "line_id", "id", "x", "y", "terms", "loaded_at")
    pairs = similarity_join(current_records(valid), d, s)
    parts = similarity_report_parts(pairs, num_parts)
    write_lines(parts, f"{staging}/report", ["a_id", "b_id"], single_file=False, presorted=True)
    commit_folder(spark, staging, output_path, overwrite)
    return with_global_position(parts, "line_no").select("line_no", "value")


def written_parts(parts: DataFrame, folder: str) -> DataFrame:
    """``file_name, line_no, value`` for a report written from ``ranked_parts`` output.

    Partition ``i`` was written to the one file named ``part-i...``; the small map
    from partition to file name (one entry per file) is broadcast.
    """
    spark = parts.sparkSession
    names = [(part_index(f), f) for f in list_files(spark, folder)]
    files = spark.createDataFrame(names, "_part int, file_name string")
    return parts.join(F.broadcast(files), "_part").select(
        "file_name", (F.col("_row") + F.lit(1)).alias("line_no"), "value"
    )


def bid_summary_job(lines: DataFrame, output_path: str, top_n: int = 5, overwrite: bool = False) -> DataFrame:
    """The four auction answers, each written as its own named Parquet output.

    Outputs below ``output_path``: ``distinct_item_types``, ``bids_per_item_type``,
    ``max_auction_by_id``, ``max_auction_by_bids``, ``top_auctions`` and the
    quarantine ``rejects``. Both count tables come from one pass over the bids
    (grouping sets), materialised once; the answers are derived from them. Returns
    ``answer, position, item, n``.
    """
    if top_n < 0:
        raise ValueError("top_n must be non-negative")
    spark = lines.sparkSession
    if path_exists(spark, output_path) and not overwrite:
        raise FileExistsError(f"output already exists: {output_path}")
    ensure_checkpoint_dir(spark)
    classified = classify_bids(lines)
    bids = classified.filter(F.col("valid")).select("line_id", *BID_COLUMNS)
    counts = (
        bids.groupingSets([["item_type"], ["auction_id"]], "item_type", "auction_id")
        .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_g"))
        .checkpoint(eager=True)
    )
    # grouping_id 1: grouped by item_type only; 2: by auction_id only.
    per_type = counts.filter(F.col("_g") == 1).select("item_type", F.col("n").alias("n_bids"))
    per_auction = counts.filter(F.col("_g") == 2).select("auction_id", F.col("n").alias("n_bids"))

    def answer(df: DataFrame, name: str, position, item, n) -> DataFrame:
        return df.select(
            F.lit(name).alias("answer"), position.cast("int").alias("position"), item.alias("item"), n.cast("long").alias("n")
        )

    null_int = F.lit(None).cast("int")
    answers = {
        "distinct_item_types": answer(
            per_type.agg(F.count(F.lit(1)).alias("n")), "distinct_item_types", F.lit(1), F.lit(None).cast("string"), F.col("n")
        ),
        "bids_per_item_type": answer(per_type, "bids_per_item_type", null_int, F.col("item_type"), F.col("n_bids")),
        "max_auction_by_id": answer(
            max_auction_by_id(per_auction), "max_auction_by_id", F.lit(1), F.col("auction_id"), F.col("n_bids")
        ),
        "max_auction_by_bids": answer(
            max_auction_by_bids(per_auction), "max_auction_by_bids", F.lit(1), F.col("auction_id"), F.col("n_bids")
        ),
        "top_auctions": answer(
            top_auctions(per_auction, top_n), "top_auctions", F.col("position"), F.col("auction_id"), F.col("n_bids")
        ),
    }
    staging = staging_folder(output_path)
    for name, df in answers.items():
        df.write.parquet(f"{staging}/{name}")
    classified.filter(~F.col("valid")).select("line_id", "file_name", "n_fields", "value").write.parquet(
        f"{staging}/rejects"
    )
    commit_folder(spark, staging, output_path, overwrite)
    out = None
    for name in answers:
        df = spark.read.parquet(f"{output_path}/{name}")
        out = df if out is None else out.unionByName(df)
    return out


def auction_results_job(lines: DataFrame, output_path: str, overwrite: bool = False) -> DataFrame:
    """Settle every auction; returns the ``results`` written below ``output_path``.

    Beside ``results`` lie the quarantine ``rejects``, ``price_curves`` (the fitted price curve
    of each item type) and ``expected_prices``. All four are published with one rename.
    """
    spark = lines.sparkSession
    if path_exists(spark, output_path) and not overwrite:
        raise FileExistsError(f"output already exists: {output_path}")
    staging = staging_folder(output_path)
    classified = classify_bids(lines)
    classified.filter(~F.col("valid")).select("line_id", "file_name", "n_fields", "value").write.parquet(f"{staging}/rejects")
    auction_results(classified.filter("valid")).write.parquet(f"{staging}/results")
    results = spark.read.parquet(f"{staging}/results")
    price_curves(results).write.parquet(f"{staging}/price_curves")
    expected_prices(results, spark.read.parquet(f"{staging}/price_curves")).write.parquet(f"{staging}/expected_prices")
    commit_folder(spark, staging, output_path, overwrite)
    return spark.read.parquet(f"{output_path}/results")


def geo_places_job(
    a_lines: DataFrame, b_lines: DataFrame, output_path: str, d: float = 100.0, s: float = 0.5, overwrite: bool = False
) -> DataFrame:
    """Resolve the current records of both sources into places; returns the ``records`` written.

    Records that the similarity join links, directly or through others, are one place, named
    by its first record (side A before B, then the smallest id). Below ``output_path`` lie
    ``records`` (``side, id, place_side, place_id, n_records``), ``places`` (one row each) and the
    quarantine ``rejects``, published with one rename.
    """
    check_thresholds(d, s)
    spark = a_lines.sparkSession
    if path_exists(spark, output_path) and not overwrite:
        raise FileExistsError(f"output already exists: {output_path}")
    ensure_checkpoint_dir(spark)
    staging = staging_folder(output_path)
    geo_rejects(a_lines, b_lines).write.parquet(f"{staging}/rejects")
    records = current_records(parse_geo_records(a_lines, b_lines)).checkpoint()
    name = lambda side, id_: F.struct(side.alias("side"), id_.alias("id"))
    links = similarity_join(records, d, s).select(
        name(F.lit("A"), F.col("a_id")).alias("a"), name(F.lit("B"), F.col("b_id")).alias("b")
    )
    placed = records.select("side", "id", name(F.col("side"), F.col("id")).alias("node"))
    placed = placed.join(connected_components(links), "node", "left").withColumn("place", F.coalesce("component", "node")).checkpoint()
    places = placed.groupBy("place").agg(F.count(F.lit(1)).alias("n_records"))
    columns = [F.col("place.side").alias("place_side"), F.col("place.id").alias("place_id"), "n_records"]
    places.select(*columns).write.parquet(f"{staging}/places")
    placed.join(places.checkpoint(), "place").select("side", "id", *columns).write.parquet(f"{staging}/records")
    commit_folder(spark, staging, output_path, overwrite)
    return spark.read.parquet(f"{output_path}/records")
