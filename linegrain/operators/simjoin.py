"""Spatial-textual similarity join of two record sets, A and B.

A pair (a, b) qualifies when ``distance(a, b) <= d`` and ``jaccard(Ta, Tb) >= s``,
both inclusive. Two filters keep the join away from the cross product, and neither
loses a pair:

* **Grid.** With cells of side ``d``, points within distance ``d`` lie in the same
  or adjacent cells; one side is replicated into the 3x3 block around its cell and
  equi-joined on the cell with the other.
* **Prefix.** Sort every term set by one global order, rarest first. Two sets with
  similarity at least ``s`` share a term among the first ``n - ceil(n*s) + 1``
  terms of each (Chaudhuri, Ganti and Kaushik, ICDE 2006), so the prefix term is
  part of the join key too.

Records carry their terms, as numbers, into the join. There distance, sizes and the
exact similarity are checked, at the first prefix term that a pair shares, so only
results leave it. Input records are ``side, id, x, y, terms`` with ``side`` 'A' or 'B'
and ids unique per side.

The records are checkpointed once. One small job over them picks the side to
replicate (the smaller total prefix length). Keys in dense areas, which would put a
large share of the rows into one task, are split across tasks (see
:mod:`linegrain.operators.skew`).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linegrain.functions.geo import as_fraction, euclidean, grid_cell, jaccard, length_compatible, prefix_length
from linegrain.functions.text import explode_values
from linegrain.operators.skew import ROWS_PER_TASK, keys_to_split, salted_join
from linegrain.session import ensure_checkpoint_dir

# Cells used inside the join are this much wider than d, so that rounding in
# x / d can never put two points at distance <= d two cells apart.
CELL_PAD = 1e-9

#: Records of up to so many terms carry all of them through the similarity join.
CARRIED = 64
#: Numbers of 64 bits in the sketch of a larger record.
SKETCH = 16
#: Width of the similarity join's cells, in distances. Wide cells need few copies of records at their borders.
CELLS_WIDE = 2
#: The same for the approximate join, whose keys are rarer: few records meet even in wider cells.
APPROX_CELLS_WIDE = 3


def check_thresholds(d: float, s: float) -> None:
    """``d`` must be finite and positive, ``s`` within [0, 1]."""
    if d is None or not math.isfinite(float(d)) or float(d) <= 0:
        raise ValueError(f"distance threshold must be finite and positive, got {d!r}")
    if s is None or not (0.0 <= float(s) <= 1.0) or math.isnan(float(s)):
        raise ValueError(f"similarity threshold must lie in [0, 1], got {s!r}")


def joint_doc_frequency(records: DataFrame) -> DataFrame:
    """``term, doc_freq`` over the records of both sides taken as one bag."""
    return (
        explode_values(records, "terms", [], "term")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
    )


def term_order(freqs: DataFrame) -> DataFrame:
    """``term, doc_freq, term_rank``: gap-free 0-based rank by frequency, then term.

    The vocabulary is range-partitioned and numbered from per-partition counts, so
    it is never sorted in one task.
    """
    from linegrain.operators.ranking import dense_positions

    return dense_positions(freqs, ["doc_freq", "term"], "term_rank", base=0).select("term", "doc_freq", "term_rank")


def record_term_order(records: DataFrame, freqs: DataFrame | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """``side, id, [carry...], n_terms, ordered_terms``: each record's terms, rarest first, then by term.

    One shuffle attaches each term's frequency, a second regroups a record's terms
    (carrying the ``carry`` columns along); a record's list is bounded by its own
    term count. Records with no terms keep a row with an empty list.
    """
    freqs = _materialise(joint_doc_frequency(records) if freqs is None else freqs)
    exploded = records.select("side", "id", *carry, F.explode_outer("terms").alias("term"))
    with_freq = exploded.join(freqs, "term", "left")
    entry = F.when(F.col("term").isNotNull(), F.struct("doc_freq", "term"))
    grouped = with_freq.groupBy("side", "id").agg(
        *[F.first(c).alias(c) for c in carry], F.sort_array(F.collect_list(entry)).alias("_e")
    )
    return grouped.select(
        "side",
        "id",
        *carry,
        F.size("_e").cast("int").alias("n_terms"),
        F.transform("_e", lambda e: e["term"]).alias("ordered_terms"),
    )


def record_prefixes(ordered: DataFrame, s: float) -> DataFrame:
    """``side, id, [other columns...], prefix_len, prefix``: the first ``n - ceil(n*s) + 1`` ordered terms."""
    plen = prefix_length(F.col("n_terms"), s)
    keep = [c for c in ordered.columns if c != "ordered_terms"]
    return ordered.withColumn("prefix_len", plen).select(
        *keep,
        "prefix_len",
        F.when(F.col("prefix_len") > 0, F.slice("ordered_terms", 1, F.greatest(F.col("prefix_len"), F.lit(1))))
        .otherwise(F.array().cast("array<string>"))
        .alias("prefix"),
    )


def grid_cells(records: DataFrame, d: float) -> DataFrame:
    """``side, id, cell_x, cell_y`` for cells of side ``d``."""
    return records.select("side", "id", grid_cell(F.col("x"), d).alias("cell_x"), grid_cell(F.col("y"), d).alias("cell_y"))


_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def _neighbour_cells() -> Column:
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _OFFSETS])


def replicate_to_neighbours(postings: DataFrame) -> DataFrame:
    """Each posting once in every cell of the 3x3 block around its cell."""
    return postings.withColumn("_o", F.explode(_neighbour_cells())).withColumn(
        "cell_x", F.col("cell_x") + F.col("_o.dx")
    ).withColumn("cell_y", F.col("cell_y") + F.col("_o.dy")).drop("_o")


def prefixed_records(records: DataFrame, s: float, cell_size: float) -> DataFrame:
    """Records with ``x, y, cell_x, cell_y, n_terms, prefix_len, prefix`` (one regrouping shuffle)."""
    cells = records.select(
        "side",
        "id",
        "x",
        "y",
        "terms",
        grid_cell(F.col("x"), cell_size).alias("cell_x"),
        grid_cell(F.col("y"), cell_size).alias("cell_y"),
    )
    ordered = record_term_order(cells, joint_doc_frequency(records), carry=("x", "y", "cell_x", "cell_y"))
    return record_prefixes(ordered, s)


def prefix_postings(records: DataFrame, s: float, cell_size: float) -> DataFrame:
    """Home postings straight from records: ``side, id, term, cell_x, cell_y, x, y, n_terms, at``.

    ``at`` is the term's place in the record's order, from 1.

    Each (record, term) row gets the term's corpus frequency (one shuffle on the
    term) and its position in the record's rarest-first order from a window over
    the record's own rows (one shuffle on the record); rows past the prefix length
    are dropped. No per-record arrays are built, sorted or exploded again.
    """
    cells = records.select(
        "side",
        "id",
        "x",
        "y",
        "terms",
        F.size("terms").alias("n_terms"),
        grid_cell(F.col("x"), cell_size).alias("cell_x"),
        grid_cell(F.col("y"), cell_size).alias("cell_y"),
    )
    rows = explode_values(cells, "terms", ["side", "id", "x", "y", "n_terms", "cell_x", "cell_y"], "term")
    # From files, the frequencies let Spark split the join where one term is in very many records.
    ranked = rows.join(_materialise(joint_doc_frequency(records)), "term")
    order = Window.partitionBy("side", "id").orderBy("doc_freq", "term")
    return (
        ranked.withColumn("at", F.row_number().over(order))
        .filter(F.col("at") <= prefix_length(F.col("n_terms"), s))
        .select("side", "id", "term", "cell_x", "cell_y", "x", "y", "n_terms", "at")
    )


def home_postings(prefixed: DataFrame) -> DataFrame:
    """One posting per record and prefix term, in the record's own cell."""
    return explode_values(prefixed, "prefix", ["side", "id", "cell_x", "cell_y", "x", "y", "n_terms"], "term")


def prefix_volume(prefixes: DataFrame) -> DataFrame:
    """``side, prefix_total, replicated``: A is replicated only when its total is strictly smaller."""
    totals = prefixes.agg(
        F.coalesce(F.sum(F.when(F.col("side") == "A", F.col("prefix_len"))), F.lit(0)).cast("long").alias("a"),
        F.coalesce(F.sum(F.when(F.col("side") == "B", F.col("prefix_len"))), F.lit(0)).cast("long").alias("b"),
    )
    return totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("A").alias("side"), F.col("a").alias("prefix_total"), (F.col("a") < F.col("b")).alias("replicated")),
                F.struct(F.lit("B").alias("side"), F.col("b").alias("prefix_total"), (~(F.col("a") < F.col("b"))).alias("replicated")),
            )
        ).alias("r")
    ).select("r.side", "r.prefix_total", "r.replicated")


def choose_replicated(records: DataFrame, s: float, replicate: str = "auto") -> str:
    """The side to copy into neighbour cells: the one with the smaller total prefix length.

    A prefix length depends only on a record's number of terms, so the choice is
    one small aggregate over the records, without the term order.
    """
    if replicate in ("A", "B"):
        return replicate
    if replicate != "auto":
        raise ValueError("replicate must be 'auto', 'A' or 'B'")
    lengths = records.select("side", prefix_length(F.size("terms"), s).alias("prefix_len"))
    return prefix_volume(lengths).filter("replicated").first()["side"]


def cell_loads(records: DataFrame, s: float, cell_size: float) -> DataFrame:
    """Per grid cell: records of each side in it (``a_home``, ``b_home``), records of each side
    in the 3x3 block around it (``a_near``, ``b_near``), and each side's prefix lengths in it.

    One pass over the records (the block counts replicate each record nine times, as
    the join would), partially aggregated before the shuffle.
    """
    base = records.select(
        "side",
        grid_cell(F.col("x"), cell_size).alias("cell_x"),
        grid_cell(F.col("y"), cell_size).alias("cell_y"),
        prefix_length(F.size("terms"), s).alias("plen"),
    )
    is_a = (F.col("side") == "A").cast("long")
    is_b = (F.col("side") == "B").cast("long")
    zero = F.lit(0).cast("long")
    home = base.select(
        "cell_x", "cell_y", is_a.alias("a_home"), is_b.alias("b_home"), zero.alias("a_near"), zero.alias("b_near"),
        (is_a * F.col("plen")).alias("a_plen"), (is_b * F.col("plen")).alias("b_plen"),
    )
    near = replicate_to_neighbours(base).select(
        "cell_x", "cell_y", zero.alias("a_home"), zero.alias("b_home"), is_a.alias("a_near"), is_b.alias("b_near"),
        zero.alias("a_plen"), zero.alias("b_plen"),
    )
    cols = ["a_home", "b_home", "a_near", "b_near", "a_plen", "b_plen"]
    return home.unionByName(near).groupBy("cell_x", "cell_y").agg(*[F.sum(c).cast("long").alias(c) for c in cols])


def join_layout(
    records: DataFrame, s: float, cell_size: float, replicate: str = "auto", rows_per_task: int = ROWS_PER_TASK
) -> tuple[str, DataFrame]:
    """Plan the candidate join with one small pass over the records.

    Returns the side to replicate and the cells whose records need several tasks, with
    the number of parts of each side there: replicated records that land in the cell on
    the left, home records of the other side on the right. Every hot (cell, term) key lies
    in such a cell. With ``s`` of 0 sides are compared by records, not prefix lengths.
    """
    if replicate not in ("auto", "A", "B"):
        raise ValueError("replicate must be 'auto', 'A' or 'B'")
    per_cell = _materialise(cell_loads(records, s, cell_size))
    side = replicate
    if replicate == "auto":
        size = "plen" if s > 0 else "home"
        totals = per_cell.agg(F.sum(f"a_{size}").alias("a"), F.sum(f"b_{size}").alias("b")).first()
        side = "A" if (totals.a or 0) < (totals.b or 0) else "B"
    left, right = ("a_near", "b_home") if side == "A" else ("b_near", "a_home")
    return side, keys_to_split(per_cell, ["cell_x", "cell_y"], left, right, rows_per_task)


def _side(df: DataFrame, side: str, prefix: str, cols: list[str]) -> DataFrame:
    return df.filter(F.col("side") == side).select(*[F.col(c).alias(f"{prefix}{c}") for c in cols])


def _pairs_from_postings(
    home: DataFrame, key: list[str], replicated_side: str, hot_cells: DataFrame, d: float | None, s: float | None
) -> DataFrame:
    """Distinct (a_id, b_id, distance) of postings sharing ``key`` in neighbouring cells.

    With ``d`` and ``s`` given, distance and the length filter are tested inside the join,
    before de-duplication. ``hot_cells`` are split across tasks.

    Postings with ``at``, a term's place in its record's order, drop pairs that cannot
    reach ``s`` as well: no term before the first that a pair shares is in both records,
    so what follows it in the shorter rest bounds the overlap.
    """
    other = "B" if replicated_side == "A" else "A"
    placed = s is not None and "at" in home.columns
    cols = ["id", "x", "y", "n_terms", *(["at"] if placed else [])]
    rep = replicate_to_neighbours(home.filter(F.col("side") == replicated_side)).select(
        *key, *[F.col(c).alias(f"r_{c}") for c in cols]
    )
    hom = home.filter(F.col("side") == other).select(*key, *[F.col(c).alias(f"h_{c}") for c in cols])
    joined = salted_join(rep, hom, key, "r_id", "h_id", hot=hot_cells, hot_key=["cell_x", "cell_y"])
    ra, rb = ("r_", "h_") if replicated_side == "A" else ("h_", "r_")
    dist = euclidean(F.col(f"{ra}x"), F.col(f"{ra}y"), F.col(f"{rb}x"), F.col(f"{rb}y"))
    joined = joined.select(
        F.col(f"{ra}id").alias("a_id"),
        F.col(f"{rb}id").alias("b_id"),
        dist.alias("distance"),
        F.col(f"{ra}n_terms").alias("_na"),
        F.col(f"{rb}n_terms").alias("_nb"),
        *([F.col(f"{ra}at").alias("_at_a"), F.col(f"{rb}at").alias("_at_b")] if placed else []),
    )
    if d is not None:
        joined = joined.filter(F.col("distance") <= F.lit(float(d)))
    if s is not None:
        joined = joined.filter(length_compatible(F.col("_na"), F.col("_nb"), s))
    if placed:
        most = F.least(F.col("_na") - F.col("_at_a"), F.col("_nb") - F.col("_at_b")) + 1
        first = F.min(F.struct("_at_a", (most / (F.col("_na") + F.col("_nb") - most)).alias("similarity"))).alias("_first")
        met = joined.groupBy("a_id", "b_id").agg(F.first("distance").alias("distance"), first)
        return met.filter(F.col("_first.similarity") >= F.lit(float(s))).select("a_id", "b_id", "distance")
    pairs = joined.select("a_id", "b_id", "distance")
    # Keyed by cell alone, a pair meets once: the home record has one cell.
    return pairs if key == ["cell_x", "cell_y"] else pairs.dropDuplicates(["a_id", "b_id"])


def _with_similarity(pairs: DataFrame, records: DataFrame) -> DataFrame:
    a_terms = _side(records, "A", "a_", ["id", "terms"])
    b_terms = _side(records, "B", "b_", ["id", "terms"])
    return (
        pairs.join(a_terms, "a_id")
        .join(b_terms, "b_id")
        .select("a_id", "b_id", "distance", jaccard(F.col("a_terms"), F.col("b_terms")).alias("similarity"))
    )


def candidate_pairs(records: DataFrame, d: float, s: float, replicate: str = "B") -> DataFrame:
    """Pairs in neighbouring cells of side ``d`` whose prefixes share a term, with both scores.

    These are the candidates the filtered join verifies; no threshold is applied.
    """
    check_thresholds(d, s)
    records = _materialise(records.select("side", "id", "x", "y", "terms"))
    side, hot_cells = join_layout(records, s, d, replicate)
    pairs = _pairs_from_postings(prefix_postings(records, s, d), ["cell_x", "cell_y", "term"], side, hot_cells, None, None)
    return _with_similarity(pairs, records)


def distance_join(records: DataFrame, d: float, replicate: str = "auto", rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """All pairs within distance ``d`` whatever their terms: the ``s = 0`` join.

    Uses the grid alone; empty term sets are included (two empty sets score 1.0). Only ids
    and coordinates pass through the join, and terms are attached to the pairs it finds.
    """
    check_thresholds(d, 0.0)
    cell = d * (1 + CELL_PAD)
    records = _materialise(records.select("side", "id", "x", "y", "terms"))
    side, hot_cells = join_layout(records, 0.0, cell, replicate, rows_per_task)
    points = records.select(
        "side", "id", "x", "y", F.size("terms").alias("n_terms"),
        grid_cell(F.col("x"), cell).alias("cell_x"), grid_cell(F.col("y"), cell).alias("cell_y"),
    )
    return _with_similarity(_pairs_from_postings(points, ["cell_x", "cell_y"], side, hot_cells, d, None), records)


def _materialise(records: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder.

    The join plans from them (one small job) and then reads them several times;
    reading a materialised copy avoids parsing and de-duplicating the input lines
    again for each use, and cuts the lineage for recovery from lost executors.
    """
    ensure_checkpoint_dir(records.sparkSession)
    return records.checkpoint(eager=True)


def _in_reach(home: DataFrame, d: float, width: float) -> DataFrame:
    """Each row once in every cell that has points within ``d`` of it."""
    far = d * (1 + CELL_PAD)
    for cell, at in (("cell_x", F.col("x")), ("cell_y", F.col("y"))):
        home = home.withColumn(cell, F.explode(F.sequence(grid_cell(at - far, width), grid_cell(at + far, width))))
    return home


def _near_pairs(home: DataFrame, key: list[str], side: str, carry: list[str], d: float, s: float, rows_per_task: int, cells_wide: int = CELLS_WIDE) -> DataFrame:
    """``key..., distance`` and both sides' ``id, n_terms, carry...`` (as ``a_id, b_id, ...``) of rows that share ``key``.

    ``home`` has ``side, id, x, y, n_terms``. Rows of ``side`` are copied to the cells in reach.
    Pairs farther apart than ``d`` or of sizes that rule out ``s`` are dropped inside the join.
    """
    width = cells_wide * d
    a, b = (
        home.filter(F.col("side") == name).withColumn("cell_x", grid_cell(F.col("x"), width)).withColumn("cell_y", grid_cell(F.col("y"), width))
        if name != side else _in_reach(home.filter(F.col("side") == name), d, width)
        for name in "AB"
    )
    key, cols = ["cell_x", "cell_y", *key], ["id", "x", "y", "n_terms", *carry]
    a, b = (rows.select(*key, *[F.col(c).alias(f"{name}_{c}") for c in cols]) for name, rows in (("a", a), ("b", b)))
    distance = euclidean(F.col("a_x"), F.col("a_y"), F.col("b_x"), F.col("b_y"))
    met = salted_join(a, b, key, "a_id", "b_id", rows_per_task=rows_per_task)
    met = met.filter(distance <= F.lit(float(d))).filter(length_compatible(F.col("a_n_terms"), F.col("b_n_terms"), s))
    return met.withColumn("distance", distance)


def _scored_at_first(met: DataFrame, first: str, s: float) -> DataFrame:
    """Pairs with their similarity, each where ``first`` holds, from the ``codes`` that both sides carry."""
    # Exploded, so that it is computed once.
    met = met.withColumn("both", F.explode(F.array(F.array_intersect("a_codes", "b_codes")))).filter(first)
    shared = F.size("both")
    similarity = shared.cast("double") / (F.col("a_n_terms") + F.col("b_n_terms") - shared).cast("double")
    return met.select("a_id", "b_id", "distance", similarity.alias("similarity")).filter(F.col("similarity") >= F.lit(float(s)))


def coded_records(records: DataFrame) -> DataFrame:
    """``side, id, x, y, n_terms, codes``: terms as numbers, rarest first by one order of all terms."""
    freqs = _materialise(joint_doc_frequency(records).withColumn("code", F.monotonically_increasing_id()))
    rows = records.withColumn("_row", F.monotonically_increasing_id())
    own = ["_row", "side", "id", "x", "y"]
    rows = explode_values(rows, "terms", own, "term").join(freqs, "term")
    codes = F.sort_array(F.collect_list(F.struct("doc_freq", "code")))["code"]
    return rows.groupBy(*own).agg(codes.alias("codes")).withColumn("n_terms", F.size("codes")).drop("_row")


def _sketch(terms: Column) -> Column:
    """A bit for the hash of each term, in ``SKETCH`` numbers of 64 bits."""

    @F.pandas_udf("array<long>")
    def bits(hashes: pd.Series) -> pd.Series:
        found = np.zeros((len(hashes), SKETCH * 64), np.uint8)
        for row, values in enumerate(hashes):
            found[row, np.asarray(values, np.int64) % (SKETCH * 64)] = 1
        return pd.Series(list(np.packbits(found, axis=1).view(np.int64)))

    return bits(F.transform(terms, lambda t: F.xxhash64(t)))


def _bit_set(terms: Column) -> Column:
    """The same in a single number of 64 bits, for small records."""
    bit = lambda t: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(t), F.lit(64)))
    return F.aggregate(terms, F.lit(0).cast("long"), lambda bits, t: bits.bitwiseOR(bit(t)))


def _may_reach(bits: list[str], s: float) -> Column:
    """Whether the sketches ``a_<bits>`` and ``b_<bits>`` of a pair allow for ``s``.

    A bit that just one of two sketches has stands for a term that the other record lacks.
    """
    q = as_fraction(s)
    lacking = [sum(F.bit_count(F.col(f"{x}_{b}").bitwiseAND(F.bitwise_not(f"{y}_{b}"))) for b in bits) for x, y in ("ab", "ba")]
    most = F.least(F.col("a_n_terms") - lacking[0], F.col("b_n_terms") - lacking[1])
    # The overlap that s asks for, as whole numbers.
    return most * F.lit(q.numerator + q.denominator) >= (F.col("a_n_terms") + F.col("b_n_terms")) * F.lit(q.numerator)


def _large_pairs(live: DataFrame, side: str, d: float, s: float, rows_per_task: int) -> DataFrame:
    """The pairs in which a record has more than ``CARRIED`` terms.

    Terms are compared only where the sketches allow for ``s``.
    """
    q = as_fraction(s)
    large = live.filter(F.size("terms") * F.lit(q.denominator) >= F.lit(CARRIED * q.numerator)).select(
        "side", "id", "x", "y", "terms", F.size("terms").alias("n_terms"), _sketch(F.col("terms")).alias("bits")
    )
    bits = [f"bits_{i}" for i in range(SKETCH)]
    large = _materialise(large.select("*", *[F.col("bits")[i].alias(name) for i, name in enumerate(bits)]).drop("bits"))
    met = _near_pairs(large, [], side, ["terms", *bits], d, s, rows_per_task).filter(F.greatest("a_n_terms", "b_n_terms") > CARRIED)
    similarity = F.explode(F.array(jaccard(F.col("a_terms"), F.col("b_terms"))))  # exploded, so that it is computed once
    scored = met.filter(_may_reach(bits, s)).select("a_id", "b_id", "distance", similarity.alias("similarity"))
    return scored.filter(F.col("similarity") >= F.lit(float(s)))


def similarity_join(
    records: DataFrame,
    d: float,
    s: float,
    replicate: str = "auto",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Exact ``a_id, b_id, distance, similarity`` of all pairs with distance <= d and Jaccard >= s.

    Equals the plain cross join with both predicates. Records with empty term sets
    never match when ``s > 0``; ``s = 0`` is the distance join. ``replicate`` picks
    the side copied into neighbour cells: 'auto' copies the side with the smaller
    total prefix length (one small aggregate), 'A' or 'B' skips that job.

    Records of up to ``CARRIED`` terms carry them through the join, so a pair is scored
    where it first meets and no candidates are written. All carry a sketch too, which rules
    out most pairs before their terms are compared.
    """
    check_thresholds(d, s)
    if float(s) == 0.0:
        return distance_join(records, d, replicate, rows_per_task)
    live = _materialise(records.filter(F.size("terms") > 0).select("side", "id", "x", "y", "terms"))
    side = choose_replicated(live, s, replicate)
    small = coded_records(live.filter(F.size("terms") <= CARRIED))
    prefix = F.slice("codes", F.lit(1), prefix_length(F.col("n_terms"), s))
    postings = small.withColumn("bits", _bit_set(F.col("codes"))).withColumn("code", F.explode(prefix))
    met = _near_pairs(postings, ["code"], side, ["codes", "bits"], d, s, rows_per_task)
    pairs = _scored_at_first(met.filter(_may_reach(["bits"], s)), "both[0] = code", s)
    if live.filter(F.size("terms") > CARRIED).isEmpty():
        return pairs
    return pairs.union(_large_pairs(live, side, d, s, rows_per_task))


def minhash_bands(terms: Column, n_bands: int) -> Column:
    """``n_bands`` hashes of a term set, each of two MinHash values: equal sets have equal bands."""
    least = lambda seed: F.array_min(F.transform(terms, lambda t: F.xxhash64(F.lit(seed), t)))
    return F.array(*[F.xxhash64(least(2 * i), least(2 * i + 1)) for i in range(n_bands)])


def approx_similarity_join(
    records: DataFrame, d: float, s: float, n_bands: int = 16, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Like :func:`similarity_join`, but candidates share two MinHash values instead of a prefix term.

    Each record posts ``n_bands`` keys however large its term set. A qualifying pair with
    similarity ``J`` is missed with probability about ``(1 - J**2) ** n_bands`` (1% at
    J = 0.5 with 16 bands); every reported pair is verified exactly, so none is wrong. Small
    sketches of the terms rule out most other pairs where they meet, before they are written.
    """
    check_thresholds(d, s)
    if n_bands < 1:
        raise ValueError("n_bands must be positive")
    live = _materialise(records.filter(F.size("terms") > 0).select("side", "id", "x", "y", "terms"))
    home = live.select(
        "side", "id", "x", "y", F.size("terms").alias("n_terms"), _bit_set(F.col("terms")).alias("bits"),
        F.explode(minhash_bands(F.col("terms"), n_bands)).alias("band"),
    )
    met = _near_pairs(home, ["band"], choose_replicated(live, s), ["bits"], d, s, rows_per_task, APPROX_CELLS_WIDE)
    # A pair may meet in several bands.
    pairs = met.filter(_may_reach(["bits"], s)).select("a_id", "b_id", "distance").dropDuplicates(["a_id", "b_id"])
    return _with_similarity(pairs, live).filter(F.col("similarity") >= F.lit(float(s)))
