"""Geo-record and similarity-join queries over a folder of tables, as ``(spark, tables_dir)`` functions.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named like
the tables; the join statements are plain cross joins with both predicates, so
they share no pruning logic with the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linegrain.functions.text import WHITESPACE_CLASS, WHITESPACE_RUN
from linegrain.operators import simjoin as J
from linegrain.operators.nearest import nearest_related
from linegrain.plans import jobs, reports
from linegrain.session import new_run_dir
from linegrain.sources.geo import current_records, geo_rejects as _geo_rejects
from linegrain.sources.geo import parse_geo_records as _parse_geo_records
from linegrain.sources.geo import record_history
from linegrain.sources.lines import read_table, write_lines

DISTANCE = 100.0
SIMILARITY = 0.5
NEAR_DISTANCE = 10.0


def _sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "geo_a_lines"), read_table(spark, tables_dir, "geo_b_lines")


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_records(_parse_geo_records(*_sides(spark, tables_dir)))


def parse_geo_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``side, line_id, id, x, y, terms, loaded_at`` of every valid geo line."""
    return _parse_geo_records(*_sides(spark, tables_dir))


def geo_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``side, line_id, value`` of every malformed geo line."""
    return _geo_rejects(*_sides(spark, tables_dir))


def geo_reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``side, line_id, reason, value``: each malformed geo line with the first rule it breaks."""
    from linegrain.sources.geo import geo_reject_reasons as _reasons

    return _reasons(*_sides(spark, tables_dir))


def geo_current_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``side, id, x, y, terms, line_id``: the latest loaded valid version of each record."""
    return _current(spark, tables_dir)


def geo_joint_doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, doc_freq`` over the current records of both sides."""
    return J.joint_doc_frequency(_current(spark, tables_dir))


def geo_term_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, doc_freq, term_rank``: gap-free 0-based rank, rarest first, then by term."""
    return J.term_order(J.joint_doc_frequency(_current(spark, tables_dir)))


def geo_record_term_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``side, id, n_terms, ordered_terms``: each record's terms rarest first."""
    return J.record_term_order(_current(spark, tables_dir))


def geo_record_prefixes(spark: SparkSession, tables_dir: str, s: float = SIMILARITY) -> DataFrame:
    """``side, id, prefix_len, prefix`` for threshold ``s``."""
    return J.record_prefixes(J.record_term_order(_current(spark, tables_dir)), s).select(
        "side", "id", "prefix_len", "prefix"
    )


def geo_grid_cells(spark: SparkSession, tables_dir: str, d: float = DISTANCE) -> DataFrame:
    """``side, id, cell_x, cell_y`` for cells of side ``d``."""
    return J.grid_cells(_current(spark, tables_dir), d)


def geo_home_postings(spark: SparkSession, tables_dir: str, d: float = DISTANCE, s: float = SIMILARITY) -> DataFrame:
    """``side, id, term, cell_x, cell_y``: one posting per prefix term in the record's cell."""
    prefixed = J.prefixed_records(_current(spark, tables_dir), s, d)
    return J.home_postings(prefixed).select("side", "id", "term", "cell_x", "cell_y")


def geo_neighbour_postings(
    spark: SparkSession, tables_dir: str, d: float = DISTANCE, s: float = SIMILARITY
) -> DataFrame:
    """``side, id, term, cell_x, cell_y``: each home posting in all nine cells around it."""
    return J.replicate_to_neighbours(geo_home_postings(spark, tables_dir, d, s))


def prefix_volume(spark: SparkSession, tables_dir: str, s: float = SIMILARITY) -> DataFrame:
    """``side, prefix_total, replicated``: which side to copy into neighbour cells."""
    return J.prefix_volume(geo_record_prefixes(spark, tables_dir, s))


def candidate_pairs(spark: SparkSession, tables_dir: str, d: float = DISTANCE, s: float = SIMILARITY) -> DataFrame:
    """``a_id, b_id, distance, similarity`` of pairs in neighbouring cells sharing a prefix term."""
    return J.candidate_pairs(_current(spark, tables_dir), d, s)


def similarity_join(spark: SparkSession, tables_dir: str, d: float = DISTANCE, s: float = SIMILARITY) -> DataFrame:
    """``a_id, b_id, distance, similarity``: exact pairs within ``d`` with Jaccard at least ``s``."""
    return J.similarity_join(_current(spark, tables_dir), d, s)


def distance_join(spark: SparkSession, tables_dir: str, d: float = NEAR_DISTANCE) -> DataFrame:
    """``a_id, b_id, distance, similarity`` of all pairs within ``d``, whatever their terms."""
    return J.distance_join(_current(spark, tables_dir), d)


def approx_similarity_join(
    spark: SparkSession, tables_dir: str, d: float = DISTANCE, s: float = SIMILARITY
) -> DataFrame:
    """Verified pairs of a MinHash-keyed join: never wrong, rarely missing one."""
    return J.approx_similarity_join(_current(spark, tables_dir), d, s)


def similarity_join_hot_cells(
    spark: SparkSession, tables_dir: str, d: float = DISTANCE, s: float = SIMILARITY, k: int = 20
) -> DataFrame:
    """``rank, cell_x, cell_y, a_records, b_records, a_nearby, b_nearby, load``: the ``k`` busiest cells.

    Over current records with terms and cells of side ``d``: records of each side in
    the cell and in the 3x3 block around it; ``load`` is their sum, the postings the
    join sees there. Ranked by load descending, then cell; sizes the skew handling.
    """
    live = _current(spark, tables_dir).filter(F.size("terms") > 0)
    per_cell = J.cell_loads(live, s, d)
    load = F.col("a_home") + F.col("b_home") + F.col("a_near") + F.col("b_near")
    order = [F.desc("load"), F.asc("cell_x"), F.asc("cell_y")]
    top = per_cell.withColumn("load", load).orderBy(*order).limit(k)
    # At most k rows reach the window.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "cell_x",
        "cell_y",
        F.col("a_home").alias("a_records"),
        F.col("b_home").alias("b_records"),
        F.col("a_near").alias("a_nearby"),
        F.col("b_near").alias("b_nearby"),
        "load",
    )


def similarity_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``sort_key, a_id, b_id, value``: the text report of the similarity join."""
    return reports.similarity_report_lines(similarity_join(spark, tables_dir))


def similarity_report_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, line_no, value`` of the report written as range-ordered part files."""
    parts = reports.similarity_report_parts(similarity_join(spark, tables_dir))
    out = new_run_dir(spark, "similarity_report_parts") + "/report"
    write_lines(parts, out, ["a_id", "b_id"], single_file=False, presorted=True)
    return jobs.written_parts(parts, out)


def similarity_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_no, value`` of the end-to-end join report (d=100, s=0.5)."""
    run = new_run_dir(spark, "similarity_join_job")
    a, b = _sides(spark, tables_dir)
    return jobs.similarity_join_job(a, b, f"{run}/join", DISTANCE, SIMILARITY)


def geo_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each record with the time span in which it held."""
    return record_history(_parse_geo_records(*_sides(spark, tables_dir)))


def nearest_related_records(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest B records that share a term with each A record, however far away."""
    return nearest_related(_current(spark, tables_dir), k)


def geo_places_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``side, id, place_side, place_id, n_records``: the place that each current record observes."""
    run = new_run_dir(spark, "geo_places_job")
    return jobs.geo_places_job(*_sides(spark, tables_dir), f"{run}/places", DISTANCE, SIMILARITY)


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, over views named like the tables.

_NUMBER = f"^{WHITESPACE_CLASS}*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?{WHITESPACE_CLASS}*$"
_TRIM = f"'^{WHITESPACE_RUN}|{WHITESPACE_RUN}$', '', 'g'"

GEO_SQL = f"""
cleaned AS (
  SELECT 'A' AS side, line_id, loaded_at,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS value
  FROM geo_a_lines
  UNION ALL
  SELECT 'B', line_id, loaded_at,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END
  FROM geo_b_lines),
fields AS (
  SELECT *, string_split(regexp_replace(value, {_TRIM}), '#') AS f FROM cleaned),
parts AS (
  SELECT *,
         CASE WHEN len(f) = 3 AND regexp_matches(f[1], '(?s)^.[0-9]+$') THEN TRY_CAST(substr(f[1], 2) AS BIGINT) END AS pid,
         string_split(trim(f[2], '()'), ',') AS xy
  FROM fields),
typed AS (
  SELECT *,
         CASE WHEN len(xy) = 2 AND regexp_matches(xy[1], '{_NUMBER}')
              THEN TRY_CAST(regexp_replace(xy[1], {_TRIM}) AS DOUBLE) END AS px,
         CASE WHEN len(xy) = 2 AND regexp_matches(xy[2], '{_NUMBER}')
              THEN TRY_CAST(regexp_replace(xy[2], {_TRIM}) AS DOUBLE) END AS py
  FROM parts),
classified AS (
  SELECT *, coalesce(len(f) = 3 AND pid IS NOT NULL AND isfinite(px) AND isfinite(py), false) AS valid FROM typed),
parsed AS (
  SELECT side, line_id, pid AS id, px AS x, py AS y,
         list_sort(list_distinct(list_filter(regexp_split_to_array(f[3], '{WHITESPACE_RUN}'), lambda t: t <> ''))) AS terms,
         loaded_at
  FROM classified WHERE valid),
cur AS (
  SELECT side, id, x, y, terms, line_id FROM parsed
  QUALIFY row_number() OVER (PARTITION BY side, id ORDER BY loaded_at DESC, line_id DESC) = 1),
freqs AS (SELECT term, count(*) AS doc_freq FROM (SELECT unnest(terms) AS term FROM cur) GROUP BY term)"""


def _with(body: str) -> str:
    return f"WITH {GEO_SQL}\n{body}"


PARSE_GEO_RECORDS_SQL = _with("SELECT side, line_id, id, x, y, terms, loaded_at FROM parsed")
GEO_REJECTS_SQL = _with("SELECT side, line_id, value FROM classified WHERE NOT valid")
GEO_CURRENT_RECORDS_SQL = _with("SELECT side, id, x, y, terms, line_id FROM cur")
GEO_JOINT_DOC_FREQUENCY_SQL = _with("SELECT term, doc_freq FROM freqs")
GEO_TERM_ORDER_SQL = _with(
    "SELECT term, doc_freq, row_number() OVER (ORDER BY doc_freq, term) - 1 AS term_rank FROM freqs"
)
GEO_GRID_CELLS_SQL = _with(
    f"SELECT side, id, floor(x / {DISTANCE})::BIGINT AS cell_x, floor(y / {DISTANCE})::BIGINT AS cell_y FROM cur"
)
_NEAR_PAIRS = """
near AS (
  SELECT a.id AS a_id, b.id AS b_id, a.terms AS ta, b.terms AS tb,
         sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
  FROM cur a, cur b
  WHERE a.side = 'A' AND b.side = 'B'
    AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= {d}),
scored AS (
  SELECT a_id, b_id, distance, len(ta) AS na, len(tb) AS nb, len(list_intersect(ta, tb)) AS shared FROM near),
pairs AS (
  SELECT a_id, b_id, distance, na, nb,
         CASE WHEN na + nb - shared = 0 THEN 1.0 ELSE shared / (na + nb - shared)::DOUBLE END AS similarity
  FROM scored)"""


def _pairs_with(d: float, body: str) -> str:
    return f"WITH {GEO_SQL},{_NEAR_PAIRS.format(d=d)}\n{body}"


_MATCHES = f"SELECT a_id, b_id, distance, similarity FROM pairs WHERE na > 0 AND nb > 0 AND similarity >= {SIMILARITY}"
SIMILARITY_JOIN_SQL = _pairs_with(DISTANCE, _MATCHES)
DISTANCE_JOIN_SQL = _pairs_with(NEAR_DISTANCE, "SELECT a_id, b_id, distance, similarity FROM pairs")
SIMILARITY_REPORT_LINES_SQL = _pairs_with(
    DISTANCE,
    "SELECT row_number() OVER (ORDER BY a_id, b_id) AS sort_key, a_id, b_id, "
    f"printf('(A%d,B%d):%.6f,%.6f', a_id, b_id, distance, similarity) AS value FROM ({_MATCHES}) m",
)

# Rarest-first order, prefixes and postings for s = 0.5: prefix_len = n - ceil(n/2) + 1.
_PREFIX_SQL = f"""
ordered AS (
  SELECT c.side, c.id, len(c.terms)::INTEGER AS n_terms,
         coalesce((SELECT list(u.term ORDER BY f.doc_freq, u.term)
                   FROM (SELECT unnest(c.terms) AS term) u JOIN freqs f USING (term)), []) AS ordered_terms
  FROM cur c),
prefixes AS (
  SELECT side, id, n_terms, ordered_terms,
         CASE WHEN n_terms = 0 THEN 0 ELSE n_terms - ceil(n_terms * {SIMILARITY})::INTEGER + 1 END::INTEGER AS prefix_len
  FROM ordered),
home AS (
  SELECT p.side, p.id, unnest(p.ordered_terms[1:p.prefix_len]) AS term,
         floor(c.x / {DISTANCE})::BIGINT AS cell_x, floor(c.y / {DISTANCE})::BIGINT AS cell_y
  FROM prefixes p JOIN cur c USING (side, id) WHERE p.prefix_len > 0)"""


def _prefix_with(body: str) -> str:
    return f"WITH {GEO_SQL},{_PREFIX_SQL}\n{body}"


GEO_RECORD_TERM_ORDER_SQL = _prefix_with("SELECT side, id, n_terms, ordered_terms FROM ordered")
GEO_RECORD_PREFIXES_SQL = _prefix_with(
    "SELECT side, id, prefix_len, CASE WHEN prefix_len = 0 THEN [] ELSE ordered_terms[1:prefix_len] END AS prefix FROM prefixes"
)
GEO_HOME_POSTINGS_SQL = _prefix_with("SELECT side, id, term, cell_x, cell_y FROM home")
GEO_NEIGHBOUR_POSTINGS_SQL = _prefix_with(
    "SELECT side, id, term, cell_x + dx AS cell_x, cell_y + dy AS cell_y FROM home, "
    "(SELECT unnest([-1, 0, 1]) AS dx), (SELECT unnest([-1, 0, 1]) AS dy)"
)
PREFIX_VOLUME_SQL = _prefix_with(
    "SELECT s.side, coalesce(t.total, 0)::BIGINT AS prefix_total, "
    "CASE WHEN s.side = 'A' THEN coalesce(a.total, 0) < coalesce(b.total, 0) "
    "ELSE NOT (coalesce(a.total, 0) < coalesce(b.total, 0)) END AS replicated "
    "FROM (SELECT unnest(['A', 'B']) AS side) s "
    "LEFT JOIN (SELECT side, sum(prefix_len) AS total FROM prefixes GROUP BY side) t USING (side), "
    "(SELECT sum(prefix_len) AS total FROM prefixes WHERE side = 'A') a, "
    "(SELECT sum(prefix_len) AS total FROM prefixes WHERE side = 'B') b"
)
CANDIDATE_PAIRS_SQL = _prefix_with(
    """
SELECT a_id, b_id, distance,
       CASE WHEN na + nb - shared = 0 THEN 1.0 ELSE shared / (na + nb - shared)::DOUBLE END AS similarity
FROM (
  SELECT k.a_id, k.b_id,
         sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance,
         len(a.terms) AS na, len(b.terms) AS nb, len(list_intersect(a.terms, b.terms)) AS shared
  FROM (SELECT DISTINCT ha.id AS a_id, hb.id AS b_id
        FROM home ha JOIN home hb
          ON ha.side = 'A' AND hb.side = 'B' AND ha.term = hb.term
         AND abs(ha.cell_x - hb.cell_x) <= 1 AND abs(ha.cell_y - hb.cell_y) <= 1) k
  JOIN cur a ON a.side = 'A' AND a.id = k.a_id
  JOIN cur b ON b.side = 'B' AND b.id = k.b_id) s"""
)
SIMILARITY_JOIN_JOB_SQL = _pairs_with(
    DISTANCE,
    "SELECT row_number() OVER (ORDER BY a_id, b_id) AS line_no, "
    f"printf('(A%d,B%d):%.6f,%.6f', a_id, b_id, distance, similarity) AS value FROM ({_MATCHES}) m",
)
GEO_RECORDS_UPSERT_SQL = GEO_CURRENT_RECORDS_SQL
SIMILARITY_JOIN_INCREMENTAL_SQL = SIMILARITY_JOIN_SQL
GEO_REJECT_REASONS_SQL = _with(
    "SELECT side, line_id, CASE "
    f"WHEN value IS NULL OR regexp_replace(value, {_TRIM}) = '' THEN 'empty' "
    "WHEN len(f) <> 3 THEN 'field_count' WHEN pid IS NULL THEN 'id' ELSE 'coordinates' END AS reason, value "
    "FROM classified WHERE NOT valid"
)
SIMILARITY_JOIN_HOT_CELLS_SQL = _with(
    """
, live AS (SELECT side, floor(x / {d})::BIGINT AS cx, floor(y / {d})::BIGINT AS cy FROM cur WHERE len(terms) > 0),
home AS (SELECT cx, cy, count(*) FILTER (WHERE side = 'A') AS a_home, count(*) FILTER (WHERE side = 'B') AS b_home
         FROM live GROUP BY cx, cy),
near AS (SELECT cx + dx AS cx, cy + dy AS cy, count(*) FILTER (WHERE side = 'A') AS a_near,
                count(*) FILTER (WHERE side = 'B') AS b_near
         FROM live, (SELECT unnest([-1, 0, 1]) AS dx), (SELECT unnest([-1, 0, 1]) AS dy) GROUP BY 1, 2),
per AS (SELECT cx, cy, coalesce(a_home, 0) AS a_home, coalesce(b_home, 0) AS b_home,
               coalesce(a_near, 0) AS a_near, coalesce(b_near, 0) AS b_near
        FROM home FULL OUTER JOIN near USING (cx, cy))
SELECT row_number() OVER (ORDER BY a_home + b_home + a_near + b_near DESC, cx, cy)::INTEGER AS rank,
       cx AS cell_x, cy AS cell_y, a_home AS a_records, b_home AS b_records, a_near AS a_nearby, b_near AS b_nearby,
       a_home + b_home + a_near + b_near AS load
FROM per ORDER BY load DESC, cx, cy LIMIT 20""".replace("{d}", str(DISTANCE))
)
GEO_RECORD_HISTORY_SQL = _with(
    ", loads AS (SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY side, id, loaded_at ORDER BY line_id DESC) = 1), "
    "starts AS (SELECT * FROM loads WINDOW w AS (PARTITION BY side, id ORDER BY loaded_at) "
    "QUALIFY lag(row(x, y, terms)) OVER w IS DISTINCT FROM row(x, y, terms)) "
    "SELECT side, id, row_number() OVER w AS version, x, y, terms, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to "
    "FROM starts WINDOW w AS (PARTITION BY side, id ORDER BY loaded_at)"
)
NEAREST_RELATED_RECORDS_SQL = _with(
    ", related AS (SELECT a.id AS a_id, b.id AS b_id, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance, "
    "len(list_intersect(a.terms, b.terms)) AS n_shared "
    "FROM cur a JOIN cur b ON a.side = 'A' AND b.side = 'B' AND list_has_any(a.terms, b.terms)) "
    "SELECT a_id, row_number() OVER w::INTEGER AS position, b_id, distance, n_shared FROM related "
    "WINDOW w AS (PARTITION BY a_id ORDER BY distance, b_id) QUALIFY row_number() OVER w <= 3"
)
