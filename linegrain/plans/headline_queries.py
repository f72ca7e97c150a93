"""Headline queries over a folder of tables, each a function of ``(spark, tables_dir)``.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
like the tables; the tests compare each query with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegrain.functions.text import WHITESPACE_RUN
from linegrain.operators import sketches, trends
from linegrain.operators import terms as T
from linegrain.operators.similar_sets import similar_pairs
from linegrain.operators.themes import headline_themes
from linegrain.operators.topics import period_totals, top_terms_per_period as _top_terms_per_period
from linegrain.operators.topics import topic_terms_by_period
from linegrain.plans import jobs, reports
from linegrain.session import new_run_dir
from linegrain.sources.headlines import classify_headlines
from linegrain.sources.headlines import headline_rejects as _headline_rejects
from linegrain.sources.headlines import parse_headlines as _parse_headlines
from linegrain.sources.lines import read_table

N_STOPWORDS = 1
N_TOPICS = 5
TOP_K = 5


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "headline_lines")


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parse_headlines(_lines(spark, tables_dir))


def _term_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.explode_terms(_parsed(spark, tables_dir), ("line_id", "period"))


def _freqs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.doc_frequency(_term_rows(spark, tables_dir))


def parse_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, period, terms`` of every headline line with a comma."""
    return _parsed(spark, tables_dir)


def headline_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, file_name, value`` of every headline line with no comma."""
    return _headline_rejects(_lines(spark, tables_dir))


def headline_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, period, term``: one row per headline and distinct term."""
    return _term_rows(spark, tables_dir)


def headline_doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, doc_freq``: headlines containing each term."""
    return _freqs(spark, tables_dir)


def headline_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_terms, n_headlines``: distinct terms and parsed headlines, in one aggregate."""
    exploded = _parsed(spark, tables_dir).select(F.posexplode_outer("terms").alias("pos", "term"))
    return exploded.agg(
        F.count_distinct("term").cast("long").alias("n_terms"),
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), F.lit(1))).cast("long").alias("n_headlines"),
    )


def stopwords(spark: SparkSession, tables_dir: str, n: int = N_STOPWORDS) -> DataFrame:
    """``rank, term, doc_freq`` of the ``n`` most frequent terms."""
    return T.stopwords(_freqs(spark, tables_dir), n)


def topic_terms(spark: SparkSession, tables_dir: str, n: int = N_STOPWORDS, m: int = N_TOPICS) -> DataFrame:
    """``rank, term, doc_freq`` at corpus ranks ``n+1..n+m``."""
    return T.topic_terms(_freqs(spark, tables_dir), n, m)


def stopword_set(spark: SparkSession, tables_dir: str, n: int = N_STOPWORDS) -> DataFrame:
    """``terms``: the stopwords as one sorted list."""
    return T.term_list(T.stopwords(_freqs(spark, tables_dir), n))


def headline_terms_without_stopwords(spark: SparkSession, tables_dir: str, n: int = N_STOPWORDS) -> DataFrame:
    """Headline term rows whose term is not a stopword."""
    rows = _term_rows(spark, tables_dir)
    return T.remove_terms(rows, T.stopwords(T.doc_frequency(rows), n)).select("line_id", "period", "term")


def doc_frequency_without_stopwords(spark: SparkSession, tables_dir: str, n: int = N_STOPWORDS) -> DataFrame:
    """``term, doc_freq`` of every term that is not a stopword."""
    freqs = _freqs(spark, tables_dir)
    return T.remove_terms(freqs, T.stopwords(freqs, n)).select("term", "doc_freq")


def headline_topic_term_rows(
    spark: SparkSession, tables_dir: str, n: int = N_STOPWORDS, m: int = N_TOPICS
) -> DataFrame:
    """Headline term rows whose term is a topic term."""
    rows = _term_rows(spark, tables_dir)
    return T.keep_terms(rows, T.topic_terms(T.doc_frequency(rows), n, m)).select("line_id", "period", "term")


def _topic_counts(spark: SparkSession, tables_dir: str, n: int, m: int) -> DataFrame:
    counts = T.period_term_counts(T.explode_terms(_parsed(spark, tables_dir), ("period",)), "term_count")
    freqs = T.doc_frequency_from_period_counts(counts, "term_count")
    return T.keep_terms(counts, T.topic_terms(freqs, n, m))


def year_topic_term_counts(spark: SparkSession, tables_dir: str, n: int = N_STOPWORDS, m: int = N_TOPICS) -> DataFrame:
    """``period, term, term_count`` for topic terms, before any top-k cut."""
    return _topic_counts(spark, tables_dir, n, m).select("period", "term", "term_count")


def year_topic_totals(spark: SparkSession, tables_dir: str, n: int = N_STOPWORDS, m: int = N_TOPICS) -> DataFrame:
    """``period, period_total``: distinct topic terms of each period."""
    return period_totals(_topic_counts(spark, tables_dir, n, m))


def topic_terms_by_year(
    spark: SparkSession, tables_dir: str, n: int = N_STOPWORDS, m: int = N_TOPICS, k: int = TOP_K
) -> DataFrame:
    """``period, period_total, rank, term, term_count``: top ``k`` topic terms per year."""
    return topic_terms_by_period(_parsed(spark, tables_dir), n, m, k)


def topic_report_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``period, period_total, terms``: kept topic terms per year as a ranked list."""
    return reports.topic_report_nested(topic_terms_by_year(spark, tables_dir))


def topic_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``period, value``: the text block of each year in the topic report."""
    return reports.topic_report_lines(topic_terms_by_year(spark, tables_dir))


def distinct_year_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``period, term, n_headlines`` for every distinct (year, term)."""
    rows = T.explode_terms(_parsed(spark, tables_dir), ("period",))
    return T.period_term_counts(rows, "n_headlines")


def term_year_presence(
    spark: SparkSession, tables_dir: str, n: int = N_STOPWORDS, m: int = N_TOPICS, term: str | None = None
) -> DataFrame:
    """``period, term, n_headlines`` of ``term``, per year it occurs in.

    Without ``term`` it is the first topic term (corpus rank n+1).
    """
    counts = T.period_term_counts(T.explode_terms(_parsed(spark, tables_dir), ("period",)), "n_headlines")
    if term is not None:
        return counts.filter(F.col("term") == term.lower()).select("period", "term", "n_headlines")
    freqs = T.doc_frequency_from_period_counts(counts, "n_headlines")
    first_topic = T.topic_terms(freqs, n, m).filter(F.col("rank") == n + 1)
    return T.keep_terms(counts, first_topic).select("period", "term", "n_headlines")


def top_terms_per_period(spark: SparkSession, tables_dir: str, n: int = N_STOPWORDS, k: int = TOP_K) -> DataFrame:
    """``period, period_total, rank, term, term_count``: top ``k`` non-stopword terms per year."""
    return _top_terms_per_period(_parsed(spark, tables_dir), n, k)


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_terms_estimate, n_headlines``: HyperLogLog++ vocabulary size, exact headline count."""
    return sketches.approx_distinct_terms(_parsed(spark, tables_dir))


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = 20, eps: float = 0.0001) -> DataFrame:
    """``rank, term, doc_freq_estimate``: the ``k`` most frequent terms from a heavy-hitter summary."""
    top = sketches.approx_top(_term_rows(spark, tables_dir), "term", k, eps, "rank", "doc_freq_estimate")
    return top.select(F.col("rank").cast("long"), "term", "doc_freq_estimate")


def headline_rejects_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, loaded_at, n_lines, n_rejects``: lines without a comma per delivered file."""
    classified = classify_headlines(_lines(spark, tables_dir))
    return classified.groupBy("file_name").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~F.col("valid"), F.lit(1))).alias("n_rejects"),
    )


def topic_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_no, value`` of the yearly topic report written as one file (n=1, m=5, k=5)."""
    out = new_run_dir(spark, "topic_terms_job") + "/report"
    return jobs.topic_terms_job(_lines(spark, tables_dir), out, N_STOPWORDS, N_TOPICS, TOP_K)


def term_trends(spark: SparkSession, tables_dir: str, terms: tuple[str, ...] = ("Council", "coronavirus", "COUNCIL")) -> DataFrame:
    """``term, period, n_headlines, period_headlines, share`` of the named terms and the topic terms."""
    topics = [row.term for row in topic_terms(spark, tables_dir).collect()]  # at most N_TOPICS
    return trends.term_trends(_parsed(spark, tables_dir), [*terms, *topics])


def rising_terms_per_year(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """``period, position, term, share, share_before, rise``: what became news in each year."""
    return trends.rising_terms(_parsed(spark, tables_dir), k)


def topic_term_companions(
    spark: SparkSession, tables_dir: str, n: int = N_STOPWORDS, m: int = N_TOPICS, k: int = TOP_K
) -> DataFrame:
    """``term, position, companion, n_headlines``: the terms that most often go with each topic term."""
    freqs = _freqs(spark, tables_dir)
    return trends.companions(_parsed(spark, tables_dir), T.topic_terms(freqs, n, m), T.stopwords(freqs, n), k)


def headline_topic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, theme, share, theme_terms``: each headline's main theme, learned from shared words."""
    return headline_themes(_parsed(spark, tables_dir))


def similar_headlines(spark: SparkSession, tables_dir: str, s: float = 0.5) -> DataFrame:
    """``line_id_1, line_id_2, similarity`` of all headlines that share at least half of their terms."""
    return similar_pairs(_parsed(spark, tables_dir), s)


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, over views named like the tables.

PARSED_HEADLINES_SQL = f"""
cleaned AS (
  SELECT line_id, file_name,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS v
  FROM headline_lines),
parsed AS (
  SELECT line_id,
         left(left(v, strpos(v, ',') - 1), 4) AS period,
         list_sort(list_distinct(list_filter(
           regexp_split_to_array(lower(substr(v, strpos(v, ',') + 1)), '{WHITESPACE_RUN}'),
           lambda t: t <> ''))) AS terms
  FROM cleaned WHERE strpos(v, ',') > 0),
term_rows AS (SELECT line_id, period, unnest(terms) AS term FROM parsed),
freqs AS (SELECT term, count(*) AS doc_freq FROM term_rows GROUP BY term),
ordered AS (SELECT term, doc_freq, row_number() OVER (ORDER BY doc_freq DESC, term) AS rank FROM freqs)"""


def _with(body: str) -> str:
    return f"WITH {PARSED_HEADLINES_SQL}\n{body}"


PARSE_HEADLINES_SQL = _with("SELECT line_id, period, terms FROM parsed")
HEADLINE_REJECTS_SQL = _with("SELECT line_id, file_name, v AS value FROM cleaned WHERE strpos(v, ',') = 0")
HEADLINE_TERMS_SQL = _with("SELECT line_id, period, term FROM term_rows")
HEADLINE_DOC_FREQUENCY_SQL = _with("SELECT term, doc_freq FROM freqs")
HEADLINE_VOCABULARY_SIZE_SQL = _with(
    "SELECT (SELECT count(*) FROM freqs) AS n_terms, (SELECT count(*) FROM parsed) AS n_headlines"
)
STOPWORDS_SQL = _with(f"SELECT rank, term, doc_freq FROM ordered WHERE rank <= {N_STOPWORDS}")
TOPIC_TERMS_SQL = _with(
    f"SELECT rank, term, doc_freq FROM ordered WHERE rank > {N_STOPWORDS} AND rank <= {N_STOPWORDS + N_TOPICS}"
)
STOPWORD_SET_SQL = _with(
    f"SELECT coalesce(list_sort(list(term) FILTER (WHERE rank <= {N_STOPWORDS})), []) AS terms FROM ordered"
)
HEADLINE_TERMS_WITHOUT_STOPWORDS_SQL = _with(
    f"SELECT line_id, period, term FROM term_rows WHERE term NOT IN (SELECT term FROM ordered WHERE rank <= {N_STOPWORDS})"
)
DOC_FREQUENCY_WITHOUT_STOPWORDS_SQL = _with(f"SELECT term, doc_freq FROM ordered WHERE rank > {N_STOPWORDS}")
_TOPIC_SET = f"(SELECT term FROM ordered WHERE rank > {N_STOPWORDS} AND rank <= {N_STOPWORDS + N_TOPICS})"
HEADLINE_TOPIC_TERM_ROWS_SQL = _with(f"SELECT line_id, period, term FROM term_rows WHERE term IN {_TOPIC_SET}")
YEAR_TOPIC_TERM_COUNTS_SQL = _with(
    f"SELECT period, term, count(*) AS term_count FROM term_rows WHERE term IN {_TOPIC_SET} GROUP BY period, term"
)
YEAR_TOPIC_TOTALS_SQL = _with(
    f"SELECT period, count(DISTINCT term) AS period_total FROM term_rows WHERE term IN {_TOPIC_SET} GROUP BY period"
)
_RANKED_PERIOD_TERMS = """
SELECT period, period_total, rank, term, term_count FROM (
  SELECT period, term, term_count,
         count(*) OVER (PARTITION BY period) AS period_total,
         row_number() OVER (PARTITION BY period ORDER BY term_count DESC, term) AS rank
  FROM ({counts}) c) r
WHERE rank <= {k}"""
TOPIC_TERMS_BY_YEAR_SQL = _with(
    _RANKED_PERIOD_TERMS.format(
        counts=f"SELECT period, term, count(*) AS term_count FROM term_rows WHERE term IN {_TOPIC_SET} GROUP BY period, term",
        k=TOP_K,
    )
)
TOP_TERMS_PER_PERIOD_SQL = _with(
    _RANKED_PERIOD_TERMS.format(
        counts=(
            "SELECT period, term, count(*) AS term_count FROM term_rows WHERE term NOT IN "
            f"(SELECT term FROM ordered WHERE rank <= {N_STOPWORDS}) GROUP BY period, term"
        ),
        k=TOP_K,
    )
)
DISTINCT_YEAR_TERMS_SQL = _with("SELECT period, term, count(*) AS n_headlines FROM term_rows GROUP BY period, term")
TERM_YEAR_PRESENCE_SQL = _with(
    "SELECT period, term, count(*) AS n_headlines FROM term_rows "
    f"WHERE term = (SELECT term FROM ordered WHERE rank = {N_STOPWORDS + 1}) GROUP BY period, term"
)
TOPIC_REPORT_LINES_SQL = _with(
    "SELECT period, period || ':' || period_total::VARCHAR || "
    "string_agg(chr(10) || term || chr(9) || term_count::VARCHAR, '' ORDER BY rank) AS value FROM ("
    + _RANKED_PERIOD_TERMS.format(
        counts=f"SELECT period, term, count(*) AS term_count FROM term_rows WHERE term IN {_TOPIC_SET} GROUP BY period, term",
        k=TOP_K,
    )
    + ") t GROUP BY period, period_total"
)
TOPIC_REPORT_NESTED_SQL = _with(
    "SELECT period, period_total, list({'term': term, 'term_count': term_count} ORDER BY rank) AS terms FROM ("
    + _RANKED_PERIOD_TERMS.format(
        counts=f"SELECT period, term, count(*) AS term_count FROM term_rows WHERE term IN {_TOPIC_SET} GROUP BY period, term",
        k=TOP_K,
    )
    + ") t GROUP BY period, period_total"
)
TOPIC_TERMS_JOB_SQL = (
    f"WITH {PARSED_HEADLINES_SQL},\nr AS ("
    + _RANKED_PERIOD_TERMS.format(
        counts=f"SELECT period, term, count(*) AS term_count FROM term_rows WHERE term IN {_TOPIC_SET} GROUP BY period, term",
        k=TOP_K,
    )
    + ")\nSELECT row_number() OVER (ORDER BY period, pos) AS line_no, value FROM ("
    "SELECT DISTINCT period, 0 AS pos, period || ':' || period_total::VARCHAR AS value FROM r "
    "UNION ALL SELECT period, rank AS pos, term || chr(9) || term_count::VARCHAR FROM r) l"
)
HEADLINE_INGEST_INCREMENTAL_SQL = (
    f"WITH {PARSED_HEADLINES_SQL}\n"
    "SELECT p.line_id, h.file_name, h.loaded_at, p.period, p.terms FROM parsed p JOIN headline_lines h USING (line_id)"
)
DOC_FREQUENCY_STREAMING_SQL = HEADLINE_DOC_FREQUENCY_SQL
TOPIC_TERMS_STREAMING_SQL = TOPIC_TERMS_BY_YEAR_SQL
HEADLINE_REJECTS_PER_FILE_SQL = _with(
    "SELECT c.file_name, max(h.loaded_at) AS loaded_at, count(*) AS n_lines, "
    "count(*) FILTER (WHERE strpos(c.v, ',') = 0) AS n_rejects "
    "FROM cleaned c JOIN headline_lines h USING (line_id) GROUP BY c.file_name"
)
TERM_TRENDS_SQL = _with(
    f", wanted AS (SELECT 'council' AS term UNION SELECT 'coronavirus' UNION SELECT term FROM {_TOPIC_SET}), "
    "totals AS (SELECT period, count(*) AS total FROM parsed GROUP BY period), "
    "counts AS (SELECT period, term, count(*) AS n FROM term_rows GROUP BY period, term) "
    "SELECT term, period, coalesce(n, 0) AS n_headlines, total AS period_headlines, coalesce(n, 0) / total::DOUBLE AS share "
    "FROM wanted CROSS JOIN totals LEFT JOIN counts USING (term, period)"
)
RISING_TERMS_PER_YEAR_SQL = _with(
    ", totals AS (SELECT period, count(*) AS total FROM parsed WHERE regexp_full_match(period, '[0-9]{4}') GROUP BY period), "
    "shares AS (SELECT period, term, count(*) / any_value(total)::DOUBLE AS share FROM term_rows JOIN totals USING (period) GROUP BY period, term), "
    "rises AS (SELECT s.period, s.term, s.share, coalesce(b.share, 0) AS share_before, round(s.share - coalesce(b.share, 0), 9) AS rise "
    "FROM shares s JOIN totals t ON t.period::INT = s.period::INT - 1 LEFT JOIN shares b ON b.period = t.period AND b.term = s.term) "
    "SELECT period, row_number() OVER (PARTITION BY period ORDER BY rise DESC, term) AS position, term, share, share_before, rise "
    f"FROM rises WHERE rise > 0 QUALIFY position <= {TOP_K}"
)
TOPIC_TERM_COMPANIONS_SQL = _with(
    f", counts AS (SELECT t.term, o.term AS companion, count(*) AS n FROM term_rows t JOIN term_rows o USING (line_id) "
    f"WHERE t.term IN {_TOPIC_SET} AND o.term <> t.term AND o.term NOT IN (SELECT term FROM ordered WHERE rank <= {N_STOPWORDS}) "
    "GROUP BY t.term, o.term) "
    "SELECT term, row_number() OVER (PARTITION BY term ORDER BY n DESC, companion) AS position, companion, n AS n_headlines "
    f"FROM counts QUALIFY position <= {TOP_K}"
)
SIMILAR_HEADLINES_SQL = _with(
    ", shared AS (SELECT a.line_id AS l1, b.line_id AS l2, count(*) AS n FROM term_rows a JOIN term_rows b "
    "ON a.term = b.term AND a.line_id < b.line_id GROUP BY a.line_id, b.line_id) "
    "SELECT l1 AS line_id_1, l2 AS line_id_2, n / (len(a.terms) + len(b.terms) - n)::DOUBLE AS similarity "
    "FROM shared JOIN parsed a ON a.line_id = l1 JOIN parsed b ON b.line_id = l2 "
    "WHERE n / (len(a.terms) + len(b.terms) - n)::DOUBLE >= 0.5"
)
