"""linegrain: DataFrame jobs over delivered text-line files.

Three workloads, each written as Spark DataFrame plans:

* headline topic terms: stopwords and topic terms of a headline corpus, ranked per year;
* spatial-textual similarity join: exact pairs of geo-tagged term records within a
  distance and above a Jaccard similarity, found without comparing every pair;
* auction bid summaries: counts per item type and per auction, and the busiest auctions.

Each workload has a reader with a quarantine for bad lines, typed operators, report
writers, approximate variants for very large inputs and incremental (streaming) forms.
"""

__version__ = "0.1.0"
