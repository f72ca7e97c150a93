"""Auction bid aggregates.

All counts are plain aggregates, so partial aggregation folds the bids of the hot
auction inside each task before the shuffle; no answer depends on keys being
spread evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linegrain.operators.skew import salted_join
from linegrain.session import ensure_checkpoint_dir

#: Bidders in at most so many auctions carry the list of them in each row.
BUSY = 100


def distinct_item_types(bids: DataFrame) -> DataFrame:
    """``n_item_types``: exact number of distinct item-type texts ('' counts, null does not)."""
    return bids.agg(F.count_distinct("item_type").alias("n_item_types"))


def bids_per_item_type(bids: DataFrame) -> DataFrame:
    """``item_type, n_bids`` for every item-type text, compared exactly."""
    return bids.groupBy("item_type").agg(F.count(F.lit(1)).alias("n_bids"))


def bids_per_auction(bids: DataFrame) -> DataFrame:
    """``auction_id, n_bids`` for every auction id text."""
    return bids.groupBy("auction_id").agg(F.count(F.lit(1)).alias("n_bids"))


def max_auction_by_id(per_auction: DataFrame) -> DataFrame:
    """The greatest auction id in code-point string order, with its count (one row)."""
    top = per_auction.agg(F.max(F.struct("auction_id", "n_bids")).alias("m"))
    return top.filter(F.col("m").isNotNull()).select("m.auction_id", "m.n_bids")


def top_auctions(per_auction: DataFrame, n: int = 5) -> DataFrame:
    """``position, auction_id, n_bids``: the ``n`` busiest auctions, ties by id ascending."""
    if n < 0:
        raise ValueError("n must be non-negative")
    order = [F.desc("n_bids"), F.asc("auction_id")]
    head = per_auction.orderBy(*order).limit(n)
    # At most n rows reach this window.
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "auction_id", "n_bids"
    )


def max_auction_by_bids(per_auction: DataFrame) -> DataFrame:
    """The auction with the most bids, ties to the smallest id (one row)."""
    return top_auctions(per_auction, 1).select("auction_id", "n_bids")


def top_auctions_per_item_type(bids: DataFrame, n: int = 3) -> DataFrame:
    """``item_type, position, auction_id, n_bids``: the ``n`` busiest auctions of each item type.

    The rank filter is planned as a window group limit that keeps ``n`` rows per
    item type in each task before the shuffle, so the number of auctions per type
    never reaches one task whole.
    """
    counts = bids.groupBy("item_type", "auction_id").agg(F.count(F.lit(1)).alias("n_bids"))
    w = Window.partitionBy("item_type").orderBy(F.desc("n_bids"), F.asc("auction_id"))
    return (
        counts.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= n)
        .select("item_type", "position", "auction_id", "n_bids")
    )


def top_bidders_per_item_type(bids: DataFrame, n: int = 3) -> DataFrame:
    """``item_type, position, bidder, n_bids``: the ``n`` busiest bidder handles of each item type.

    Empty handles form no bidder; ties are cut by handle. Planned as a window group
    limit, so only ``n`` rows per item type leave each task.
    """
    counts = (
        bids.filter(F.col("bidder").isNotNull())
        .groupBy("item_type", "bidder")
        .agg(F.count(F.lit(1)).alias("n_bids"))
    )
    w = Window.partitionBy("item_type").orderBy(F.desc("n_bids"), F.asc("bidder"))
    return (
        counts.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= n)
        .select("item_type", "position", "bidder", "n_bids")
    )


def auction_results(bids: DataFrame) -> DataFrame:
    """One row per auction: ``auction_id, n_bids, n_bidders`` and the winning bid's fields.

    The highest bid wins; ties go to the earliest bid time (unknown times last), then the
    smallest line id. The winning fields are null where no bid has an amount.
    """
    rank = F.struct(-F.col("bid"), F.col("bid_time").isNull(), "bid_time", "line_id")
    fields = F.struct("bidder", "bid", "bid_time", "item_type", "open_bid", "price")
    results = bids.groupBy("auction_id").agg(
        F.count(F.lit(1)).alias("n_bids"),
        F.count_distinct("bidder").alias("n_bidders"),
        F.min_by(fields, F.when(F.col("bid").isNotNull(), rank)).alias("w"),
    )
    return results.select(
        "auction_id",
        "n_bids",
        "n_bidders",
        F.col("w.bidder").alias("winner"),
        F.col("w.bid").alias("winning_bid"),
        F.col("w.bid_time").alias("won_at"),
        "w.item_type",
        "w.open_bid",
        "w.price",
    )


def _priced(results: DataFrame) -> DataFrame:
    usable = [(F.col(c) > 0) & (F.col(c) < float("inf")) for c in ("open_bid", "price")]
    return results.filter(usable[0] & usable[1])


def price_curves(results: DataFrame) -> DataFrame:
    """``item_type, a, b``: least squares of ``ln(price) = a + b * ln(open_bid)`` for each item type.

    Every auction with a positive opening bid and price weighs the same. Where all opening
    bids are equal, ``b`` is 0.
    """
    x, y = F.log("open_bid"), F.log("price")
    fits = _priced(results).groupBy("item_type").agg(
        F.avg(x).alias("x"), F.avg(y).alias("y"), F.regr_slope(y, x).alias("slope"), (F.min("open_bid") == F.max("open_bid")).alias("flat")
    )
    b = F.when(F.col("flat"), F.lit(0.0)).otherwise(F.col("slope"))
    return fits.select("item_type", (F.col("y") - b * F.col("x")).alias("a"), b.alias("b"))


def expected_prices(results: DataFrame, curves: DataFrame) -> DataFrame:
    """``auction_id, item_type, price, expected_price`` by the curve of each auction's item type."""
    known = curves.withColumnRenamed("item_type", "_type")
    fitted = _priced(results).join(known, F.col("item_type").eqNullSafe(F.col("_type")))
    return fitted.select("auction_id", "item_type", "price", F.exp(F.col("a") + F.col("b") * F.log("open_bid")).alias("expected_price"))


def co_bidders(bids: DataFrame, min_shared: int = 3, busy: int = BUSY) -> DataFrame:
    """``bidder_1, bidder_2, n_shared, overlap`` of bidders who meet in ``min_shared`` auctions or more.

    With a bidder's auctions ordered from the fewest bidders to the most, two such bidders
    share an auction that is not among the last ``min_shared - 1`` of either. Only those
    auctions form pairs, so the most crowded ones mostly form none; all of them count.
    Bidders carry their auctions with them, so a pair is counted where it first meets and
    no other pairs are written. Pairs with a bidder in more than ``busy`` auctions are
    counted meeting by meeting.
    """
    ensure_checkpoint_dir(bids.sparkSession)
    part = bids.filter(F.col("bidder").isNotNull()).select("auction_id", "bidder").distinct()
    active = part.groupBy("bidder").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_shared).checkpoint()
    part = part.join(active, "bidder").checkpoint()
    crowds = part.groupBy("auction_id").agg(F.count(F.lit(1)).alias("crowd")).filter("crowd > 1")
    crowds = crowds.withColumn("auction", F.monotonically_increasing_id()).checkpoint()
    part = part.join(crowds, "auction_id").select("auction", "crowd", "bidder", "n").checkpoint()

    in_order = F.sort_array(F.collect_list(F.struct("crowd", "auction")))["auction"]
    calm = part.filter(F.col("n") <= busy).groupBy("bidder", "n").agg(in_order.alias("auctions"))
    early = F.slice("auctions", 1, F.size("auctions") - (min_shared - 1))
    early = calm.filter(F.size("auctions") >= min_shared).withColumn("auction", F.explode(early)).checkpoint()
    one, two = (early.select("auction", *[F.col(c).alias(f"{c}_{i}") for c in ("bidder", "n", "auctions")]) for i in (1, 2))
    met = salted_join(one, two, ["auction"], "bidder_1", "bidder_2").filter("bidder_1 < bidder_2")
    both = F.explode(F.array(F.array_intersect("auctions_1", "auctions_2")))  # exploded, so that it is computed once
    met = met.select("bidder_1", "bidder_2", "n_1", "n_2", "auction", both.alias("both")).filter(F.col("both")[0] == F.col("auction"))
    shared = met.select("bidder_1", "bidder_2", "n_1", "n_2", F.size("both").cast("long").alias("n_shared"))

    one, two = (part.select("auction", F.col("bidder").alias(f"b_{i}"), F.col("n").alias(f"n_{i}")) for i in (1, 2))
    met = salted_join(one.filter(F.col("n_1") > busy), two, ["auction"], "b_1", "b_2")
    met = met.filter((F.col("b_1") < F.col("b_2")) | (F.col("b_1") > F.col("b_2")) & (F.col("n_2") <= busy))
    met = met.groupBy("b_1", "b_2", "n_1", "n_2").agg(F.count(F.lit(1)).alias("n_shared"))
    shared = shared.union(met.select(F.least("b_1", "b_2"), F.greatest("b_1", "b_2"), "n_1", "n_2", "n_shared"))
    n = F.col("n_shared")
    return shared.filter(n >= min_shared).select(
        "bidder_1", "bidder_2", "n_shared", (n / (F.col("n_1") + F.col("n_2") - n)).alias("overlap")
    )
