"""Column expressions for planar points and term-set similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def euclidean(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Planar distance ``sqrt(dx*dx + dy*dy)`` in double precision."""
    return F.sqrt(squared_distance(x1, y1, x2, y2))


def squared_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Planar distance without the root, for cheap comparisons."""
    dx = x1 - x2
    dy = y1 - y2
    return dx * dx + dy * dy


def jaccard(terms1: Column, terms2: Column) -> Column:
    """|T1 ∩ T2| / |T1 ∪ T2| of two duplicate-free arrays; 1.0 if both are empty."""
    n1 = F.size(terms1)
    n2 = F.size(terms2)
    shared = F.size(F.array_intersect(terms1, terms2))
    union = n1 + n2 - shared
    return F.when(union == 0, F.lit(1.0)).otherwise(shared.cast("double") / union.cast("double"))


def grid_cell(coord: Column, cell_size: float) -> Column:
    """Cell number ``floor(coord / cell_size)``; floor rounds toward minus infinity.

    Coordinates too large for a cell number share the last cell of their direction, whose
    neighbours still have numbers.
    """
    last = float(2**62)
    inside = F.greatest(F.least(coord / F.lit(float(cell_size)), F.lit(last)), F.lit(-last))
    return F.floor(inside).cast("long")


def as_fraction(s: float) -> Fraction:
    """A threshold as the exact rational number it is written as (0.28 is 7/25)."""
    return Fraction(str(s))


def prefix_length(n_terms: Column, s: float) -> Column:
    """``n - ceil(n*s) + 1`` with ``n*s`` exact, clipped to ``[0, n]``.

    Under one global term order, two sets with Jaccard similarity at least ``s``
    share a term among the first ``prefix_length`` terms of each (prefix filtering).
    """
    q = as_fraction(s)
    num, den = q.numerator, q.denominator
    n = n_terms.cast("long")
    ceil_ns = F.floor((n * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("long")
    plen = n - ceil_ns + F.lit(1)
    return F.when(n <= 0, F.lit(0)).otherwise(F.least(plen, n)).cast("int")


def length_compatible(n1: Column, n2: Column, s: float) -> Column:
    """``min(n1, n2) >= s * max(n1, n2)``, exact: a pair failing it cannot reach ``s``."""
    q = as_fraction(s)
    lo = F.least(n1, n2).cast("long")
    hi = F.greatest(n1, n2).cast("long")
    return lo * F.lit(q.denominator) >= hi * F.lit(q.numerator)
