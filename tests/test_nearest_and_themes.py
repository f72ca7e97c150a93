"""Nearest related records against all comparisons, and themes of an invented vocabulary."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from linegrain.operators import nearest
from linegrain.operators.nearest import nearest_related

RECORDS = "side string, id long, x double, y double, terms array<string>"


def _all_comparisons(rows):
    want = set()
    for side, a, x, y, terms in rows:
        related = [(math.hypot(x - r[2], y - r[3]), r[1], len({*terms} & {*r[4]})) for r in rows if side == "A" and r[0] == "B" and {*terms} & {*r[4]}]
        want |= {(a, n, b, shared) for n, (_, b, shared) in enumerate(sorted(related)[:3], 1)}
    return want


def test_nearest_related_equals_all_comparisons(spark):
    rng = random.Random(3)
    rows = [(s, i, rng.gauss(0, 40), rng.gauss(0, 4000), rng.sample("abcdefgh", 2)) for s in "AB" for i in range(60)]
    rows += [("B", 100 + i, 7.0, -7.0, ["a", "b"]) for i in range(9)]  # many at one point
    rows += [("A", 200, 1e30, -1e30, ["a"]), ("A", 201, 3e9, 0.0, ["b"]), ("B", 202, -1e13, 5.0, ["z"])]
    rows += [("A", 203, 0.0, 0.0, ["z", "y"]), ("A", 204, 0.0, 0.0, []), ("A", 205, 0.0, 0.0, ["unknown"])]
    want = _all_comparisons(rows)
    got = nearest_related(spark.createDataFrame(rows, RECORDS)).collect()
    assert len(got) == len(want) and {(r.a_id, r.position, r.b_id, r.n_shared) for r in got} == want


@pytest.mark.parametrize("group", [7, 100])
def test_nearest_related_searches_frequent_terms_by_area(spark, group):
    rng = random.Random(4)
    rows = [(s, i, float(rng.randrange(60)), float(rng.randrange(60)), rng.sample("aaabcdefgh", 2)) for s in "AB" for i in range(400)]
    rows = [(*r[:4], sorted({*r[4]})) for r in rows]
    rows += [("B", 500 + i, 7.0, 7.0, ["a", "b"]) for i in range(50)]  # many at one point
    rows += [("A", 500 + i, 1e5 + i, 0.0, ["a", "h"]) for i in range(30)] + [("A", 600, 1e200, -1e200, ["a"])]
    got = nearest_related(spark.createDataFrame(rows, RECORDS), group=group).collect()
    want = _all_comparisons(rows)
    assert len(got) == len(want) and {(r.a_id, r.position, r.b_id, r.n_shared) for r in got} == want


def test_records_are_searched_few_times_for_each_term(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(s, i, rng.gauss(0, 900), rng.gauss(0, 900), ["all", f"t{i % 50}"]) for s in "AB" for i in range(1000)]
    sent, search = [], nearest._search
    monkeypatch.setattr(nearest, "_search", lambda a, b, key, k: sent.append(a.count() + b.count()) or search(a, b, key, k))
    assert nearest_related(spark.createDataFrame(rows, RECORDS), group=200).count() == 3000
    assert len(sent) == 2 and sum(sent) < 3 * 2 * len(rows)


def test_no_records_have_no_neighbours(spark):
    assert nearest_related(spark.createDataFrame([], RECORDS)).count() == 0
    with pytest.raises(ValueError):
        nearest_related(spark.createDataFrame([], RECORDS), k=0)
