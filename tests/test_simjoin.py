"""The similarity join against a brute-force cross join, on hand-made and random records."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from linegrain.operators import simjoin as J

SCHEMA = "side string, id long, x double, y double, terms array<string>"


def brute_force(records, d, s, empty_match=False):
    a = [r for r in records if r[0] == "A"]
    b = [r for r in records if r[0] == "B"]
    out = set()
    for _, ia, xa, ya, ta in a:
        for _, ib, xb, yb, tb in b:
            dx, dy = xa - xb, ya - yb
            dist = math.sqrt(dx * dx + dy * dy)
            if dist > d:
                continue
            sa, sb = set(ta), set(tb)
            union = len(sa | sb)
            sim = 1.0 if union == 0 else len(sa & sb) / union
            if not empty_match and (not sa or not sb):
                continue
            if sim >= s:
                out.add((ia, ib, dist, sim))
    return out


def run(spark, records, d, s, **kw):
    df = spark.createDataFrame(records, SCHEMA)
    return {tuple(r) for r in J.similarity_join(df, d, s, **kw).collect()}


def test_inclusive_bounds(spark):
    recs = [("A", 1, 0.0, 0.0, ["p", "q"]), ("B", 2, 3.0, 4.0, ["p"])]
    assert run(spark, recs, 5.0, 0.5) == {(1, 2, 5.0, 0.5)}


def test_negative_cells_match(spark):
    recs = [("A", 1, -0.5, 0.0, ["p"]), ("B", 2, 0.4, 0.0, ["p"])]
    assert run(spark, recs, 1.0, 0.5) == {(1, 2, 0.9, 1.0)}


def test_prefix_rounding_at_seven_twenty_fifths(spark):
    terms = [f"t{i:02d}" for i in range(25)]
    recs = [("A", 1, 0.0, 0.0, terms), ("B", 2, 0.0, 0.0, terms[:7])]
    assert run(spark, recs, 1.0, 0.28) == {(1, 2, 0.0, 0.28)}


def test_empty_sets_never_match_above_zero(spark):
    recs = [("A", 1, 0.0, 0.0, []), ("B", 2, 0.0, 0.0, [])]
    assert run(spark, recs, 1.0, 0.5) == set()


def test_zero_threshold_is_the_distance_join(spark):
    recs = [("A", 1, 0.0, 0.0, ["a"]), ("B", 2, 0.5, 0.0, ["b"]), ("A", 3, 0.0, 0.0, []), ("B", 4, 0.0, 0.0, [])]
    got = run(spark, recs, 1.0, 0.0)
    assert got == {(1, 2, 0.5, 0.0), (1, 4, 0.0, 0.0), (3, 2, 0.5, 0.0), (3, 4, 0.0, 1.0)}


def test_cell_rounding_near_the_boundary(spark):
    recs = [("A", 1, -1e-17, 0.0, ["p"]), ("B", 2, 1.0, 0.0, ["p"])]
    assert run(spark, recs, 1.0, 0.5) == {(1, 2, 1.0, 1.0)}


def test_several_shared_prefix_terms_give_one_row(spark):
    t = ["a", "b", "c", "d"]
    recs = [("A", 1, 0.0, 0.0, t), ("B", 2, 0.0, 0.0, t)]
    assert run(spark, recs, 1.0, 0.5) == {(1, 2, 0.0, 1.0)}


@pytest.mark.parametrize("replicate", ["A", "B", "auto"])
def test_bad_thresholds_rejected(spark, replicate):
    df = spark.createDataFrame([], SCHEMA)
    for d, s in [(0.0, 0.5), (-1.0, 0.5), (float("inf"), 0.5), (float("nan"), 0.5), (1.0, 1.5), (1.0, -0.1)]:
        with pytest.raises(ValueError):
            J.similarity_join(df, d, s, replicate=replicate)


def _random_records(seed, n, spread, vocab, max_terms):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(vocab)] + ["W0", "w0-x"]
    recs = []
    for side in ("A", "B"):
        for i in range(n):
            k = rng.choice([0] + [rng.randint(1, max_terms)] * 9)
            recs.append(
                (
                    side,
                    i if rng.random() < 0.7 else i + 1000,
                    rng.choice([round(rng.uniform(-spread, spread), 3), float(rng.randint(-spread, spread))]),
                    round(rng.uniform(-spread, spread), 6),
                    sorted(set(rng.choice(words) for _ in range(k))),
                )
            )
    # ids unique within each side
    seen, out = set(), []
    for r in recs:
        if (r[0], r[1]) not in seen:
            seen.add((r[0], r[1]))
            out.append(r)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("replicate", ["A", "B", "auto"])
@pytest.mark.parametrize("rows_per_task", [20, 20_000])
def test_random_records_equal_cross_join(spark, seed, replicate, rows_per_task):
    recs = _random_records(seed, 150, 30, 12, 8)
    for d, s in [(5.0, 0.5), (8.0, 0.3), (3.0, 0.8), (4.0, 0.0)]:
        got = run(spark, recs, d, s, replicate=replicate, rows_per_task=rows_per_task)
        assert got == brute_force(recs, d, s, empty_match=(s == 0.0)), (d, s)


def test_a_cell_gets_as_many_tasks_as_its_load_needs(spark):
    # Two thirds of the made-up records lie in one cell.
    recs = [(side, i, 0.5 if i % 3 else 50.0 * i, 0.5, ["p"]) for side in "AB" for i in range(300)]
    live = spark.createDataFrame(recs, SCHEMA)
    assert J.join_layout(live, 0.5, 10.0)[1].count() == 0
    side, hot = J.join_layout(live, 0.5, 10.0, "A", rows_per_task=50)
    parts = {(r.cell_x, r.cell_y): (r.left_parts, r.right_parts) for r in hot.collect()}
    assert side == "A" and parts[(0, 0)] == (5, 5)
    assert run(spark, recs, 10.0, 0.5, rows_per_task=50) == brute_force(recs, 10.0, 0.5)


def test_far_coordinates_do_not_overflow_cells(spark):
    recs = [("A", 1, 1e30, -1e300, ["p"]), ("B", 1, 1e30, -1e300, ["p"]), ("A", 2, 1.0, 0.0, ["p"]), ("B", 2, 1.0, 1.0, ["p"])]
    for s in (0.5, 0.0):
        assert run(spark, recs, 5.0, s) == {(1, 1, 0.0, 1.0), (2, 2, 1.0, 1.0)}


def test_a_term_of_every_record_is_split_across_tasks(spark):
    recs = [("A", i, float(i), 0.0, ["common", f"t{i}"]) for i in range(4000)]
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        records = spark.createDataFrame(recs, SCHEMA).repartition(8)
        for df in (J.prefix_postings(records, 0.5, 10.0), J.record_term_order(records)):
            df.collect()
            assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_swapped_sides_give_swapped_pairs(spark):
    recs = _random_records(5, 120, 20, 10, 6)
    swapped = [("B" if r[0] == "A" else "A", *r[1:]) for r in recs]
    got = run(spark, recs, 6.0, 0.4)
    got_swapped = run(spark, swapped, 6.0, 0.4)
    assert {(b, a, dist, sim) for a, b, dist, sim in got_swapped} == got


def test_approximate_join_is_a_subset_with_high_recall(spark):
    recs = _random_records(11, 300, 25, 15, 8)
    df = spark.createDataFrame(recs, SCHEMA)
    exact = brute_force(recs, 6.0, 0.5)
    approx = {tuple(r) for r in J.approx_similarity_join(df, 6.0, 0.5, rows_per_task=50).collect()}
    assert approx <= exact
    assert len(approx) >= 0.95 * len(exact)


def test_approximate_join_drops_unlike_pairs_where_they_meet(spark, monkeypatch):
    # Each pair shares two of its ten terms, so that about half of all pairs meet in a band.
    recs = [(side, i, 0.1 * i, 0.0, ["p", "q", *(f"{side}{i}{n}" for n in range(4))]) for side in "AB" for i in range(100)]
    compared = []
    attach = J._with_similarity
    monkeypatch.setattr(J, "_with_similarity", lambda pairs, records: compared.append(pairs.count()) or attach(pairs, records))
    assert J.approx_similarity_join(spark.createDataFrame(recs, SCHEMA), 20.0, 0.5).count() == 0
    assert compared[0] < 1000


def test_candidate_pairs_contain_every_match(spark):
    recs = _random_records(4, 150, 30, 12, 8)
    df = spark.createDataFrame(recs, SCHEMA)
    cands = {(r.a_id, r.b_id): (r.distance, r.similarity) for r in J.candidate_pairs(df, 5.0, 0.5).collect()}
    for a, b, dist, sim in brute_force(recs, 5.0, 0.5):
        assert cands[(a, b)] == (dist, sim)


def test_prefix_volume_picks_strictly_smaller_side(spark):
    rows = [("A", 1, 3), ("A", 2, 2), ("B", 3, 5)]
    df = spark.createDataFrame(rows, "side string, id long, prefix_len int")
    got = {r.side: (r.prefix_total, r.replicated) for r in J.prefix_volume(df).collect()}
    assert got == {"A": (5, False), "B": (5, True)}
    df = spark.createDataFrame([("B", 3, 5)], "side string, id long, prefix_len int")
    got = {r.side: (r.prefix_total, r.replicated) for r in J.prefix_volume(df).collect()}
    assert got == {"A": (0, True), "B": (5, False)}


def test_term_order_is_rarest_first(spark):
    recs = [("A", 1, 0.0, 0.0, ["c", "a", "b"]), ("B", 2, 0.0, 0.0, ["a", "b"]), ("B", 3, 0.0, 0.0, ["a"])]
    df = spark.createDataFrame(recs, SCHEMA)
    got = {(r.side, r.id): r.ordered_terms for r in J.record_term_order(df).collect()}
    assert got == {("A", 1): ["c", "b", "a"], ("B", 2): ["b", "a"], ("B", 3): ["a"]}
    pre = {(r.side, r.id): (r.prefix_len, r.prefix) for r in J.record_prefixes(J.record_term_order(df), 0.5).collect()}
    assert pre[("A", 1)] == (2, ["c", "b"])
    assert Fraction("0.5") == Fraction(1, 2)


def test_join_plan_has_no_cross_product_or_python(spark):
    recs = _random_records(9, 50, 10, 8, 5)
    df = spark.createDataFrame(recs, SCHEMA)
    plan = J.similarity_join(df, 3.0, 0.5, replicate="A")._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert F is not None


def test_term_order_breaks_ties_by_term(spark):
    freqs = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1)], "term string, doc_freq long")
    got = sorted(tuple(r) for r in J.term_order(freqs).collect())
    assert got == [("a", 2, 1), ("b", 2, 2), ("c", 1, 0)]


def test_large_and_small_sets_match_across_cells(spark):
    rng = random.Random(11)
    words = [f"w{i:03d}" for i in range(160)]
    recs = [
        (side, i, rng.uniform(-9, 9), rng.uniform(-9, 9), sorted(rng.sample(words[: size * 4 // 3], size)))
        for side in "AB" for i, size in enumerate([30, 40, 60, 64, 65, 70, 90, 110, 120] * 3)
    ]
    want = brute_force(recs, 5.0, 0.5)
    assert any(len(recs[a][4]) <= J.CARRIED < len(recs[b][4]) for a, b, *_ in want)
    for side in "AB":
        assert run(spark, recs, 5.0, 0.5, replicate=side) == want


def test_terms_are_compared_only_where_sketches_allow(spark):
    recs = _random_records(9, 50, 10, 8, 5)
    plan = J.similarity_join(spark.createDataFrame(recs, SCHEMA), 3.0, 0.5)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("array_intersect") < plan.index("bit_count")  # a plan lists its last step first


def test_records_given_twice_lose_no_pair(spark):
    recs = [("A", 1, 0.0, 0.0, ["a", "b", "c", "d"]), ("B", 2, 1.0, 0.0, ["a", "x", "c", "d"]), ("B", 3, 1.0, 0.0, ["a", "b"])]
    found = J.similarity_join(spark.createDataFrame(recs + recs, SCHEMA), 5.0, 0.5).collect()
    assert len(found) == 8 and {(r.a_id, r.b_id) for r in found} == {(1, 2), (1, 3)}
