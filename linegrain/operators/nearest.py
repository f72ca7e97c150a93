"""The nearest related records of another source, however far away.

Each record is looked up once for every term it has, among the records of the other source
with that term. Where very many share a term, a part of them first shows how far the nearest
can be; then only the areas within that distance are searched. So a record takes part only a
few times for each of its terms, however common they are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linegrain.functions.geo import squared_distance
from linegrain.operators.skew import keys_to_split, parts_for
from linegrain.session import ensure_checkpoint_dir

#: Records of one source that a task searches at once.
GROUP = 50_000
#: Records with a frequent term that show where to part its area.
SEEN = 5_000
#: Neighbouring points that are compared together.
BLOCK = 32

_FOUND = "a_id long, b_id long, distance double"
_MAX = np.finfo("float64").max
_BOX = ["x0", "x1", "y0", "y1"]


def _length(dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
    return np.sqrt(dx * dx + dy * dy)


def _blocks(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the points, in blocks of neighbours: up one stripe and down the next."""
    stripe = np.empty(len(x), "int64")
    stripe[np.argsort(x)] = np.arange(len(x)) * math.ceil(math.sqrt(len(x) / BLOCK)) // len(x)
    return np.split(np.lexsort((np.where(stripe % 2, -y, y), stripe)), range(BLOCK, len(x), BLOCK))


def _closest(ax: np.ndarray, ay: np.ndarray, reach: np.ndarray, bx: np.ndarray, by: np.ndarray, k: int) -> list[tuple]:
    """Rows of A, rows of B and distances: up to ``k`` for each A within its reach, ties to the first row of B."""
    blocks, found = _blocks(bx, by), []
    order, starts = np.concatenate(blocks), np.arange(0, len(bx), BLOCK)
    x0, y0 = (np.minimum.reduceat(c[order], starts) for c in (bx, by))
    x1, y1 = (np.maximum.reduceat(c[order], starts) for c in (bx, by))
    some = 2 + k // BLOCK  # blocks that hold at least k points
    for a in _blocks(ax, ay):
        px, py, limit = ax[a, None], ay[a, None], reach[a].max()
        gap = _length(np.maximum(0, np.maximum(x0 - px.max(), px.min() - x1)), np.maximum(0, np.maximum(y0 - py.max(), py.min() - y1)))
        if len(blocks) > some:
            first = np.concatenate([blocks[i] for i in np.argpartition(gap, some)[:some]])
            limit = min(limit, np.partition(_length(px - bx[first], py - by[first]), k - 1)[:, k - 1].max())
        near = [blocks[i] for i in np.flatnonzero(gap <= limit)]
        if not near:
            continue
        b, each = np.sort(np.concatenate(near)), np.arange(len(a))
        # Distances too large for a number still come before those already taken.
        apart = np.minimum(_length(px - bx[b], py - by[b]), _MAX)
        for _ in range(min(k, len(b))):
            best = apart.argmin(axis=1)
            distance = np.where(apart[each, best] < _MAX, apart[each, best], np.inf)
            within = distance <= reach[a]
            found.append((a[within], b[best[within]], distance[within]))
            apart[each, best] = np.inf
    return found


def _search(a: DataFrame, b: DataFrame, key: list[str], k: int) -> DataFrame:
    """The ``k`` nearest B postings with the same term for each A posting, among those with the same key."""

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        terms = pa.chunked_array([*left["term"].chunks, *right["term"].chunks], left["term"].type)
        codes = terms.combine_chunks().dictionary_encode().indices.to_numpy()
        a_term, b_term = codes[: len(left)], codes[len(left) :]
        a_rows, b_rows = np.argsort(a_term, kind="stable"), np.lexsort((right["id"].to_numpy(), b_term))
        both = np.intersect1d(a_term, b_term)
        a_ends, b_ends = (
            np.stack([np.searchsorted(codes[rows], both, side) for side in ("left", "right")], axis=1)
            for codes, rows in ((a_term, a_rows), (b_term, b_rows))
        )
        a_id, ax, ay, reach = (left[c].to_numpy()[a_rows] for c in ("id", "x", "y", "reach"))
        b_id, bx, by = (right[c].to_numpy()[b_rows] for c in ("id", "x", "y"))
        found = [(np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0))]
        with np.errstate(over="ignore"):
            for (i, j), (m, n) in zip(a_ends, b_ends):
                for rows, others, distance in _closest(ax[i:j], ay[i:j], reach[i:j], bx[m:n], by[m:n], k):
                    found.append((a_id[i:j][rows], b_id[m:n][others], distance))
        return pa.table([np.concatenate(column) for column in zip(*found)], ["a_id", "b_id", "distance"])

    columns = list(dict.fromkeys([*key, "term", "id", "x", "y"]))
    a, b = a.select(*columns, "reach"), b.select(*columns)
    b = b.toDF(*columns)  # own columns, as both sides come from one table
    return a.groupBy(*key).cogroup(b.groupBy(*key)).applyInArrow(search, _FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of all that were found. A pair may come once for each shared term; equal ranks keep those together."""
    order = Window.partitionBy("a_id").orderBy("distance", "b_id")
    return found.withColumn("position", F.dense_rank().over(order)).filter(F.col("position") <= k).distinct()


def _one_in(total: Column, wanted: int) -> Column:
    """Whether a record is among about ``wanted`` of ``total``, chosen by its id."""
    return F.pmod(F.xxhash64("id", F.lit("some")), F.lit(1_000_000)) * total <= F.lit(1_000_000 * wanted)


def _areas(b: DataFrame, most: int, group: int) -> DataFrame:
    """B postings of frequent terms with their ``column`` and ``row``: areas of at most about ``group`` each.

    A term's area is cut into columns and these into rows, at quantiles of some of its records.
    """
    most = math.ceil(math.sqrt(most / group))
    b = b.withColumn("cuts", F.ceil(F.sqrt(F.col("b") / F.lit(group))).cast("int"))
    shares = [i / most for i in range(1, most)]
    for key, coord, name in ((["term"], "x", "column"), (["term", "column"], "y", "row")):
        ends = b.filter(_one_in(F.col("b"), SEEN)).groupBy(*key).agg(F.percentile_approx(coord, shares).alias("ends"), F.first("cuts").alias("cuts"))
        chosen = F.expr(f"transform(sequence(1, cuts - 1), i -> element_at(ends, cast(i * {most} div cuts as int)))")
        b = b.join(F.broadcast(ends.select(*key, chosen.alias("ends"))), key, "left")
        passed = F.size(F.filter("ends", lambda end: end <= F.col(coord)))
        b = b.withColumn(name, F.when(F.col("ends").isNull(), 0).otherwise(passed)).drop("ends")
    return b


def _frequent(records: DataFrame, b: DataFrame, best: DataFrame, most: int, k: int, group: int) -> DataFrame:
    """What the B postings of frequent terms add to the ``best`` found so far."""
    b = _areas(b, most, group)
    area = ["term", "column", "row"]
    boxes = b.groupBy(*area).agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
    reach = best.filter(F.col("position") == k).select(F.col("a_id").alias("id"), F.col("distance").alias("reach"))
    a = records.filter("side = 'A'").join(reach, "id", "left").withColumn("reach", F.coalesce("reach", F.lit(float("inf"))))
    a = a.select("id", "x", "y", "reach", F.explode("terms").alias("term"))
    gaps = [F.greatest(F.col(f"{c}0") - F.col(c), F.col(c) - F.col(f"{c}1"), F.lit(0.0)) for c in "xy"]
    zero = F.lit(0.0)
    a = a.join(F.broadcast(boxes), "term").filter(F.sqrt(squared_distance(gaps[0], gaps[1], zero, zero)) <= F.col("reach"))
    a = a.drop(*_BOX).checkpoint(eager=True)
    # Of the records with a term at one point, only the k smallest ids can be an answer.
    at_point = Window.partitionBy("term", "x", "y").orderBy("id")
    b = b.withColumn("_n", F.row_number().over(at_point)).filter(F.col("_n") <= k)

    counts = a.groupBy(*area).agg(F.count(F.lit(1)).alias("a")).withColumn("one", F.lit(1))
    busy = F.broadcast(keys_to_split(counts, area, "a", "one", group).drop("right_parts"))
    parts = F.coalesce("left_parts", F.lit(1))
    a = a.join(busy, area, "left").withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
    b = b.join(busy, area, "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return _search(a, b, [*area, "part"], k)


def nearest_related(records: DataFrame, k: int = 3, group: int = GROUP) -> DataFrame:
    """``a_id, position, b_id, distance, n_shared``: the ``k`` nearest B records of each A record.

    ``records`` are ``side, id, x, y, terms`` with finite coordinates. Only B records that
    share a term count; ties in distance go to the smaller id. A records without any such
    neighbour have no row. ``group`` is the number of records that a task searches at once;
    it does not change the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ensure_checkpoint_dir(records.sparkSession)
    records = records.select("side", "id", "x", "y", "terms").checkpoint(eager=True)
    postings = records.select("side", "id", "x", "y", F.explode("terms").alias("term"))
    counts = postings.groupBy("term").agg(F.count_if(F.col("side") == "A").alias("a"), F.count_if(F.col("side") == "B").alias("b"))
    counts = counts.filter("a > 0 and b > 0").checkpoint(eager=True)
    total, most = counts.agg(F.sum(F.greatest("a", "b")), F.max("b")).first()
    # At most one of these for every ``group`` postings.
    busy = F.broadcast(counts.filter(F.greatest("a", "b") > group).withColumn("parts", parts_for("a", group)))

    # Rare terms share a task; a busy one has tasks of its own.
    postings = postings.join(busy, "term", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    shared = F.pmod(F.xxhash64("term"), F.lit(1 + (total or 0) // group))
    task = F.when(F.col("b").isNull(), shared).otherwise(F.xxhash64("term", "part"))
    a, b = (postings.filter(F.col("side") == side) for side in "AB")
    a = a.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).withColumn("reach", F.lit(float("inf")))
    some = b.filter(F.col("b").isNull() | _one_in(F.col("b"), group)).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    best = _best(_search(a.withColumn("task", task), some.withColumn("task", task), ["task"], k), k)
    if (most or 0) > group:
        best = best.checkpoint(eager=True)
        more = _frequent(records, b.filter(F.col("b") > group), best, most, k, group)
        best = _best(best.drop("position").unionByName(more), k)

    terms = {s: records.filter(F.col("side") == s).select(F.col("id").alias(f"{s.lower()}_id"), F.col("terms").alias(f"_{s}")) for s in "AB"}
    found = best.join(terms["A"], "a_id").join(terms["B"], "b_id")
    shared = F.size(F.array_intersect("_A", "_B")).cast("long")
    return found.select("a_id", "position", "b_id", "distance", shared.alias("n_shared"))
