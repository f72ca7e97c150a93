"""Exact fixed-point formatting of doubles as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def six_decimals(v: Column) -> Column:
    """``v`` printed with exactly six decimals, rounded half-to-even from its exact
    binary value, like Python's ``'%.6f' % v`` (so 1/128 prints ``0.007812``).

    ``format_string('%.6f')`` rounds half-up from the shortest decimal form, and
    ``bround`` rounds the shortest decimal form, so both differ from the exact
    binary value on near-ties. Here ``v * 10**6`` is taken exactly as ``p + err``
    (Veltkamp split; 10**6 is exact), which decides the rounding direction without
    a Python function. Valid for ``|v| < 2**33``; null stays null.
    """
    a = F.abs(v)
    scale = F.lit(1e6)
    c = F.lit(_SPLITTER) * a
    hi = c - (c - a)
    lo = a - hi
    p = a * scale
    err = (hi * scale - p) + lo * scale
    f = F.floor(p)
    g = (p - f) - F.lit(0.5)
    f_long = f.cast("long")
    up = (g > 0) | ((g == 0) & (err > 0)) | ((g == 0) & (err == 0) & (f_long % 2 == 1))
    n = f_long + F.when(up, F.lit(1)).otherwise(F.lit(0))
    int_part = (n / F.lit(1000000)).cast("long")
    frac_part = F.lpad((n % F.lit(1000000)).cast("string"), 6, "0")
    sign = F.when((v < 0) & (n > 0), F.lit("-")).otherwise(F.lit(""))
    text = F.concat(sign, int_part.cast("string"), F.lit("."), frac_part)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(text)
