"""Column expressions for raw lines and term sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for splitting words: the Unicode White_Space characters plus the
# four information separators U+001C-U+001F, the same set Python's str.split()
# uses. The class is written so that both Java regular expressions (Spark) and
# RE2 (DuckDB) read it the same way.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"
# The same characters as a plain string, for btrim.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


_OTHER_WHITESPACE = WHITESPACE_CHARS.replace(" ", "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: Column | str) -> Column:
    """The line without exactly one trailing carriage return, if it has one."""
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def trim_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space of the class above (``trim`` keeps tabs)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def term_set(text: Column | str, lowercase: bool) -> Column:
    """Distinct white-space-separated tokens, punctuation kept, sorted by code point.

    Headlines are lower-cased first; geo terms keep their case. A null or blank text
    gives an empty array.
    """
    c = _col(text)
    if lowercase:
        c = F.lower(c)
    # Map every white-space character to a plain space, then split on that one
    # character (a fast path with no regular expression); runs leave empty pieces.
    spaced = F.translate(F.coalesce(c, F.lit("")), _OTHER_WHITESPACE, " " * len(_OTHER_WHITESPACE))
    pieces = F.split(spaced, " ")
    return F.sort_array(F.array_distinct(F.array_remove(pieces, "")))


def explode_values(df, array_col: str, keep, name: str):
    """One row per element of ``array_col`` (empty and null arrays give none).

    Written as ``explode_outer`` plus a null filter: a plain ``explode`` makes the
    optimizer add a ``size(array) > 0`` filter below it, which recomputes the whole
    array expression (a tokenizer, say) a second time.
    """
    return df.select(*keep, F.explode_outer(array_col).alias(name)).filter(F.col(name).isNotNull())


def evaluate_once(df, derived):
    """``df`` with the ``derived`` columns computed once per row, behind an optimizer barrier.

    A filter on a parsed column would otherwise be pushed below the projection that
    computes it, and the optimizer would copy the whole parsing expression into the
    filter, parsing every line twice or more. Columns produced by a generator are
    not pushed through, so the derived columns are passed through a one-element
    ``inline_outer``, which costs one struct per row.
    """
    keep = [c for c in df.columns if c not in derived]
    return df.select(*keep, F.inline_outer(F.array(F.struct(*derived))))


def year_of(date: Column | str) -> Column:
    """First four characters of the date text, unvalidated (fewer if it is shorter)."""
    return F.substring(_col(date), 1, 4)
