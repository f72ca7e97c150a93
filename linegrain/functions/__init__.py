"""Column-level building blocks: text, geometry, similarity and formatting."""

from linegrain.functions.format import six_decimals
from linegrain.functions.geo import (
    as_fraction,
    euclidean,
    grid_cell,
    jaccard,
    length_compatible,
    prefix_length,
    squared_distance,
)
from linegrain.functions.text import (
    WHITESPACE_CLASS,
    WHITESPACE_RUN,
    strip_cr,
    term_set,
    trim_whitespace,
    year_of,
)

__all__ = [
    "WHITESPACE_CLASS",
    "WHITESPACE_RUN",
    "as_fraction",
    "euclidean",
    "grid_cell",
    "jaccard",
    "length_compatible",
    "prefix_length",
    "six_decimals",
    "squared_distance",
    "strip_cr",
    "term_set",
    "trim_whitespace",
    "year_of",
]
