"""Readers of delivered line tables and text files, parsers with quarantines, and writers."""

from linegrain.sources.bids import BID_SCHEMA, bid_rejects, classify_bids, read_bids
from linegrain.sources.geo import classify_geo, current_records, geo_rejects, parse_geo_records
from linegrain.sources.headlines import classify_headlines, headline_rejects, parse_headlines
from linegrain.sources.lines import clean_lines, read_table, read_text_lines, write_lines

__all__ = [
    "BID_SCHEMA",
    "bid_rejects",
    "classify_bids",
    "classify_geo",
    "classify_headlines",
    "clean_lines",
    "current_records",
    "geo_rejects",
    "headline_rejects",
    "parse_geo_records",
    "parse_headlines",
    "read_bids",
    "read_table",
    "read_text_lines",
    "write_lines",
]
