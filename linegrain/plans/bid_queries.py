"""Auction bid queries over a folder of tables, as ``(spark, tables_dir)`` functions.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linegrain.operators import bids as B
from linegrain.operators import sketches
from linegrain.plans import jobs
from linegrain.session import new_run_dir
from linegrain.sources.bids import bid_rejects as _bid_rejects
from linegrain.sources.bids import classify_bids
from linegrain.sources.bids import read_bids as _read_bids
from linegrain.sources.lines import read_table

TOP_N = 5
TOP_PER_TYPE = 3


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bid_lines")


def _bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_bids(_lines(spark, tables_dir))


def read_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id`` and the nine typed fields of every bid line."""
    return _bids(spark, tables_dir)


def bid_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, file_name, n_fields, value`` of every line that is not a bid."""
    return _bid_rejects(_lines(spark, tables_dir))


def distinct_item_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_item_types``: exact number of distinct item-type texts."""
    return B.distinct_item_types(_bids(spark, tables_dir))


def bids_per_item_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item_type, n_bids``."""
    return B.bids_per_item_type(_bids(spark, tables_dir))


def bids_per_auction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``auction_id, n_bids``."""
    return B.bids_per_auction(_bids(spark, tables_dir))


def max_auction_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``auction_id, n_bids`` of the greatest auction id as text."""
    return B.max_auction_by_id(B.bids_per_auction(_bids(spark, tables_dir)))


def max_auction_by_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``auction_id, n_bids`` of the busiest auction, ties to the smallest id."""
    return B.max_auction_by_bids(B.bids_per_auction(_bids(spark, tables_dir)))


def top_auctions(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """``position, auction_id, n_bids`` of the ``n`` busiest auctions."""
    return B.top_auctions(B.bids_per_auction(_bids(spark, tables_dir)), n)


def top_auctions_per_item_type(spark: SparkSession, tables_dir: str, n: int = TOP_PER_TYPE) -> DataFrame:
    """``item_type, position, auction_id, n_bids``: the ``n`` busiest auctions of each type."""
    return B.top_auctions_per_item_type(_bids(spark, tables_dir), n)


def approx_bids_per_auction_top(
    spark: SparkSession, tables_dir: str, k: int = TOP_N, eps: float = 0.00001
) -> DataFrame:
    """``position, auction_id, n_bids_estimate`` from a heavy-hitter summary of the bids."""
    top = sketches.approx_top(_bids(spark, tables_dir), "auction_id", k, eps, "position", "n_bids_estimate")
    return top.select(F.col("position").cast("int"), "auction_id", "n_bids_estimate")


def bid_rejects_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, n_lines, n_bids, n_headers, n_rejects``: how clean each delivered bid file is."""
    classified = classify_bids(_lines(spark, tables_dir))
    header = F.split(F.col("value"), ",", 2).getItem(0) == "auctionid"
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("valid"), F.lit(1))).alias("n_bids"),
        F.count(F.when(~F.col("valid") & header, F.lit(1))).alias("n_headers"),
        F.count(F.when(~F.col("valid"), F.lit(1))).alias("n_rejects"),
    )


def top_bidders(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """``position, bidder, n_bids``: the ``n`` bidder handles with most bids, ties by handle."""
    bids = _bids(spark, tables_dir).filter(F.col("bidder").isNotNull())
    per_bidder = bids.groupBy("bidder").agg(F.count(F.lit(1)).alias("n_bids"))
    order = [F.desc("n_bids"), F.asc("bidder")]
    # At most n rows reach the window.
    return per_bidder.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "bidder", "n_bids"
    )


def top_bidders_per_item_type(spark: SparkSession, tables_dir: str, n: int = TOP_PER_TYPE) -> DataFrame:
    """``item_type, position, bidder, n_bids``: the ``n`` busiest bidder handles of each item type."""
    return B.top_bidders_per_item_type(_bids(spark, tables_dir), n)


def bid_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``answer, position, item, n``: the four auction answers, each written as its own output."""
    out = new_run_dir(spark, "bid_summary_job") + "/summary"
    return jobs.bid_summary_job(_lines(spark, tables_dir), out, TOP_N)


def auction_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per auction: its winner, winning bid and number of bids and bidders."""
    out = new_run_dir(spark, "auction_results_job") + "/auctions"
    return jobs.auction_results_job(_lines(spark, tables_dir), out)


def auction_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``auction_id, item_type, price, expected_price``: closing prices beside those their opening bids suggest."""
    out = new_run_dir(spark, "auction_price_model") + "/auctions"
    jobs.auction_results_job(_lines(spark, tables_dir), out)
    return spark.read.parquet(f"{out}/expected_prices")


def co_bidding_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``bidder_1, bidder_2, n_shared, overlap`` of bidders who met in three auctions or more."""
    return B.co_bidders(_bids(spark, tables_dir), 3)


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, over views named like the tables.

BIDS_SQL = """
cleaned AS (
  SELECT line_id, file_name,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS value
  FROM bid_lines),
fields AS (SELECT *, string_split(value, ',') AS f FROM cleaned),
classified AS (SELECT *, coalesce(len(f) = 9 AND regexp_matches(f[1], '^[0-9]+$'), false) AS valid FROM fields),
bids AS (
  SELECT line_id, f[1] AS auction_id, TRY_CAST(f[2] AS DOUBLE) AS bid, TRY_CAST(f[3] AS DOUBLE) AS bid_time,
         nullif(f[4], '') AS bidder, TRY_CAST(f[5] AS INTEGER) AS bidder_rate, TRY_CAST(f[6] AS DOUBLE) AS open_bid,
         TRY_CAST(f[7] AS DOUBLE) AS price, f[8] AS item_type, TRY_CAST(f[9] AS INTEGER) AS days_to_live
  FROM classified WHERE valid),
per_auction AS (SELECT auction_id, count(*) AS n_bids FROM bids GROUP BY auction_id)"""


def _with(body: str) -> str:
    return f"WITH {BIDS_SQL}\n{body}"


READ_BIDS_SQL = _with("SELECT * FROM bids")
BID_REJECTS_SQL = _with("SELECT line_id, file_name, len(f)::INTEGER AS n_fields, value FROM classified WHERE NOT valid")
DISTINCT_ITEM_TYPES_SQL = _with("SELECT count(DISTINCT item_type) AS n_item_types FROM bids")
BIDS_PER_ITEM_TYPE_SQL = _with("SELECT item_type, count(*) AS n_bids FROM bids GROUP BY item_type")
BIDS_PER_AUCTION_SQL = _with("SELECT auction_id, n_bids FROM per_auction")
MAX_AUCTION_BY_ID_SQL = _with("SELECT auction_id, n_bids FROM per_auction ORDER BY auction_id DESC LIMIT 1")
MAX_AUCTION_BY_BIDS_SQL = _with("SELECT auction_id, n_bids FROM per_auction ORDER BY n_bids DESC, auction_id LIMIT 1")
TOP_AUCTIONS_SQL = _with(
    "SELECT row_number() OVER (ORDER BY n_bids DESC, auction_id)::INTEGER AS position, auction_id, n_bids "
    f"FROM per_auction ORDER BY n_bids DESC, auction_id LIMIT {TOP_N}"
)
TOP_AUCTIONS_PER_ITEM_TYPE_SQL = _with(
    "SELECT item_type, position, auction_id, n_bids FROM ("
    "SELECT item_type, auction_id, n_bids, "
    "row_number() OVER (PARTITION BY item_type ORDER BY n_bids DESC, auction_id)::INTEGER AS position "
    "FROM (SELECT item_type, auction_id, count(*) AS n_bids FROM bids GROUP BY item_type, auction_id) c) r "
    f"WHERE position <= {TOP_PER_TYPE}"
)
BID_SUMMARY_JOB_SQL = _with(
    "SELECT 'distinct_item_types' AS answer, 1 AS position, NULL::VARCHAR AS item, count(DISTINCT item_type) AS n FROM bids "
    "UNION ALL SELECT 'bids_per_item_type', NULL, item_type, count(*) FROM bids GROUP BY item_type "
    "UNION ALL SELECT * FROM (SELECT 'max_auction_by_id', 1, auction_id, n_bids FROM per_auction ORDER BY auction_id DESC LIMIT 1) "
    "UNION ALL SELECT * FROM (SELECT 'max_auction_by_bids', 1, auction_id, n_bids FROM per_auction ORDER BY n_bids DESC, auction_id LIMIT 1) "
    "UNION ALL SELECT * FROM (SELECT 'top_auctions', row_number() OVER (ORDER BY n_bids DESC, auction_id), auction_id, n_bids "
    f"FROM per_auction ORDER BY n_bids DESC, auction_id LIMIT {TOP_N})"
)
BID_INGEST_INCREMENTAL_SQL = _with(
    "SELECT b.line_id, l.file_name, l.received_at, b.auction_id, b.bid, b.bid_time, b.bidder, b.bidder_rate, "
    "b.open_bid, b.price, b.item_type, b.days_to_live FROM bids b JOIN bid_lines l USING (line_id)"
)
BIDS_PER_AUCTION_STREAMING_SQL = BIDS_PER_AUCTION_SQL
BIDS_PER_ITEM_TYPE_STREAMING_SQL = _with(
    "SELECT item_type, count(*) AS n_bids, (SELECT count(DISTINCT item_type) FROM bids) AS n_item_types "
    "FROM bids GROUP BY item_type"
)
BID_REJECTS_PER_FILE_SQL = _with(
    "SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE valid) AS n_bids, "
    "count(*) FILTER (WHERE NOT valid AND f[1] = 'auctionid') AS n_headers, "
    "count(*) FILTER (WHERE NOT valid) AS n_rejects FROM classified GROUP BY file_name"
)
TOP_BIDDERS_SQL = _with(
    "SELECT row_number() OVER (ORDER BY n_bids DESC, bidder)::INTEGER AS position, bidder, n_bids FROM "
    "(SELECT bidder, count(*) AS n_bids FROM bids WHERE bidder IS NOT NULL GROUP BY bidder) "
    "ORDER BY n_bids DESC, bidder LIMIT 10"
)
TOP_BIDDERS_PER_ITEM_TYPE_SQL = _with(
    "SELECT item_type, position, bidder, n_bids FROM ("
    "SELECT item_type, bidder, n_bids, "
    "row_number() OVER (PARTITION BY item_type ORDER BY n_bids DESC, bidder)::INTEGER AS position "
    "FROM (SELECT item_type, bidder, count(*) AS n_bids FROM bids WHERE bidder IS NOT NULL GROUP BY item_type, bidder) c) r "
    f"WHERE position <= {TOP_PER_TYPE}"
)
AUCTION_RESULTS_JOB_SQL = _with(
    "SELECT auction_id, n_bids, n_bidders, w.bidder AS winner, w.bid AS winning_bid, w.bid_time AS won_at, w.item_type, "
    "w.open_bid, w.price FROM (SELECT auction_id, count(*) AS n_bids, count(DISTINCT bidder) AS n_bidders FROM bids GROUP BY auction_id) n "
    "LEFT JOIN (SELECT * FROM bids WHERE bid IS NOT NULL QUALIFY row_number() OVER "
    "(PARTITION BY auction_id ORDER BY bid DESC, bid_time NULLS LAST, line_id) = 1) w USING (auction_id)"
)
CO_BIDDING_PAIRS_SQL = _with(
    ", part AS (SELECT DISTINCT auction_id, bidder FROM bids WHERE bidder IS NOT NULL), "
    "n AS (SELECT bidder, count(*) AS n FROM part GROUP BY bidder) "
    "SELECT s.*, n_shared / (n1.n + n2.n - n_shared)::DOUBLE AS overlap FROM ("
    "SELECT p.bidder AS bidder_1, q.bidder AS bidder_2, count(*) AS n_shared FROM part p JOIN part q "
    "ON p.auction_id = q.auction_id AND p.bidder < q.bidder GROUP BY ALL HAVING count(*) >= 3) s "
    "JOIN n n1 ON n1.bidder = bidder_1 JOIN n n2 ON n2.bidder = bidder_2"
)
