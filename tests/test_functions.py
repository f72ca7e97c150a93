import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from linegrain.functions import jaccard, prefix_length, six_decimals, strip_cr, term_set
from linegrain.functions.geo import grid_cell, length_compatible


def _collect_one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_six_decimals_matches_python_half_even_on_exact_binary_value(spark):
    rng = random.Random(7)
    values = [1 / 128, 0.0000025, 0.5, 0.0, 2.5e-7, 3.5e-7, 0.1234565, 55.5643515, 1.0, 99.9999995, 1e-9]
    values += [k / 2**20 for k in range(0, 4000, 37)]
    values += [round(rng.uniform(0, 200), 7) for _ in range(3000)]
    values += [rng.uniform(0, 1) for _ in range(3000)]
    # Doubles just beside six-decimal ties, where shortest-form rounding goes wrong.
    for _ in range(2000):
        tie = (rng.randrange(0, 10**8) + 0.5) / 1e6
        bits = struct.unpack("<q", struct.pack("<d", tie))[0]
        values.append(struct.unpack("<d", struct.pack("<q", bits + rng.choice([-1, 0, 1])))[0])
    got = _collect_one(spark, [(v,) for v in values], "v double", six_decimals(F.col("v")))
    want = ["%.6f" % v for v in values]
    bad = [(v, g, w) for v, g, w in zip(values, got, want) if g != w]
    assert not bad, bad[:10]


def test_six_decimals_null_and_negative(spark):
    got = _collect_one(spark, [(None,), (-1.5,), (-0.0000001,)], "v double", six_decimals(F.col("v")))
    assert got == [None, "-1.500000", "0.000000"]


def test_strip_cr_removes_exactly_one(spark):
    rows = [("a\r",), ("a\r\r",), ("a",), ("",), ("\r",), ("a\rb",)]
    got = _collect_one(spark, rows, "line string", strip_cr("line"))
    assert got == ["a", "a\r", "a", "", "", "a\rb"]


def test_term_set_splits_on_unicode_white_space_like_python(spark):
    # Made-up headline text with every kind of separator the files may carry.
    texts = [
        "Rain  rain\twind, hail",
        "",
        "  lead and trail  ",
        "nbsp ideographic　sep\x1cunit\x1fend",
        "Ünïcode ÉCOLE école",
        None,
    ]
    got = _collect_one(spark, [(t,) for t in texts], "t string", term_set("t", lowercase=True))
    want = [sorted(set((t or "").lower().split())) for t in texts]
    assert got == want
    assert got[0] == ["hail", "rain", "wind,"]


def test_term_set_keeps_case_for_geo_terms(spark):
    got = _collect_one(spark, [("kavo Kavo KAVO kavo",)], "t string", term_set("t", lowercase=False))
    assert got == [["KAVO", "Kavo", "kavo"]]


@pytest.mark.parametrize("s", [0.5, 0.28, 0.3, 0.8, 1.0, 0.0, 0.33])
def test_prefix_length_is_exact(spark, s):
    from fractions import Fraction

    ns = list(range(0, 60))
    got = _collect_one(spark, [(n,) for n in ns], "n int", prefix_length(F.col("n"), s))
    q = Fraction(str(s))
    want = [0 if n == 0 else min(n, n - math.ceil(n * q) + 1) for n in ns]
    assert got == want
    if s == 0.28:
        assert got[25] == 19


def test_jaccard_edges(spark):
    rows = [(["p", "q"], ["p"]), ([], []), (["a"], ["b"]), (["a", "b"], ["a", "b"])]
    got = _collect_one(spark, rows, "a array<string>, b array<string>", jaccard(F.col("a"), F.col("b")))
    assert got == [0.5, 1.0, 0.0, 1.0]


def test_grid_cell_floors_toward_minus_infinity(spark):
    got = _collect_one(spark, [(-0.5,), (0.4,), (-100.0,), (99.99,)], "x double", grid_cell(F.col("x"), 100.0))
    assert got == [-1, 0, -1, 0]
    got = _collect_one(spark, [(-0.5,), (0.4,)], "x double", grid_cell(F.col("x"), 1.0))
    assert got == [-1, 0]


def test_length_filter_is_lossless(spark):
    rows = [(n1, n2) for n1 in range(1, 30) for n2 in range(1, 30)]
    got = _collect_one(spark, rows, "a int, b int", length_compatible(F.col("a"), F.col("b"), 0.28))
    from fractions import Fraction

    want = [min(a, b) >= Fraction(7, 25) * max(a, b) for a, b in rows]
    assert got == want
