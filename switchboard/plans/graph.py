"""Contact-network jobs over the edge table ``voice_cnt`` and seed list ``id_table``.

Each job is ``job(spark, tables_dir) -> DataFrame``; the ``*_SQL`` constant
beside it states the same result in DuckDB SQL for tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators import circles, maintenance, network, records
from switchboard.plans.sql_common import CALL_EDGES_CTE, GRAPH_CTE, LEGS_CTE, graph_cte
from switchboard.session import work_path
from switchboard.sources import read_table, versioned


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "voice_cnt")


def _seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "id_table")


def _with(select: str) -> str:
    return "WITH" + GRAPH_CTE + "\n" + select


def network_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship report: every caller's direct contacts, two-call reach with and
    without direct contacts, mutual and overlapping contacts."""
    return network.network_profile(_edges(spark, tables_dir))


NETWORK_PROFILE_SQL = _with("""
SELECT a AS calling_party_number, one AS cnt_one_hop, two AS cnt_two_hop_any,
       strict AS cnt_two_hop_strict, one + strict AS cnt_hop, mutual AS cnt_double,
       overlap AS cnt_1_2
FROM measures""")


def one_hop_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree of every caller, repeated edges counted."""
    return network.one_hop_count(_edges(spark, tables_dir))


ONE_HOP_COUNT_SQL = _with("SELECT a AS calling_party_number, one AS cnt_one_hop FROM measures")


def two_hop_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every number each caller reaches by a walk of two calls."""
    return network.two_hop_pairs(_edges(spark, tables_dir))


TWO_HOP_PAIRS_SQL = _with("SELECT a AS calling_party_number, c AS called_party_number FROM walks")


def two_hop_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct numbers reached in two calls, direct contacts included."""
    return network.two_hop_count(_edges(spark, tables_dir))


TWO_HOP_COUNT_SQL = _with(
    "SELECT a AS calling_party_number, two AS cnt_two_hop FROM measures WHERE two > 0")


def two_hop_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers reached in two calls but never called directly."""
    return network.two_hop_strict(_edges(spark, tables_dir))


TWO_HOP_STRICT_SQL = _with(
    "SELECT a AS calling_party_number, strict AS cnt_two_hop FROM measures WHERE strict > 0")


def mutual_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts who call back, weighted by repeated edges."""
    return network.mutual_count(_edges(spark, tables_dir))


MUTUAL_COUNT_SQL = _with(
    "SELECT a AS calling_party_number, mutual AS cnt_double FROM measures WHERE mutual > 0")


def mutual_count_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutual count with zeros, for callers with any two-call walk."""
    return network.mutual_count_zero(_edges(spark, tables_dir))


MUTUAL_COUNT_ZERO_SQL = _with("""
SELECT ms.a AS calling_party_number, ms.mutual AS cnt_double FROM measures ms
WHERE EXISTS (SELECT 1 FROM pairs p JOIN pairs q ON p.b = q.a WHERE p.a = ms.a)""")


def overlap_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct contacts also reached through another contact."""
    return network.overlap_count(_edges(spark, tables_dir))


OVERLAP_COUNT_SQL = _with(
    "SELECT a AS calling_party_number, overlap AS cnt_1_2 FROM measures WHERE overlap > 0")


def overlap_count_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap count with zeros, for callers that reach anyone in two calls."""
    return network.overlap_count_zero(_edges(spark, tables_dir))


OVERLAP_COUNT_ZERO_SQL = _with(
    "SELECT a AS calling_party_number, overlap AS cnt_1_2 FROM measures WHERE two > 0")


def profile_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of callers that reach someone new in two calls."""
    return network.profile_inner(_edges(spark, tables_dir))


PROFILE_INNER_SQL = _with("""
SELECT a AS calling_party_number, one AS cnt_one_hop, one + strict AS cnt_hop,
       mutual AS cnt_double, overlap AS cnt_1_2
FROM measures WHERE strict > 0""")


def profile_chained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every caller where a zero measure blanks the later ones."""
    return network.profile_chained(_edges(spark, tables_dir))


PROFILE_CHAINED_SQL = _with("""
SELECT a AS calling_party_number, one AS cnt_one_hop,
       CASE WHEN strict > 0 THEN one + strict END AS cnt_hop,
       CASE WHEN strict > 0 AND mutual > 0 THEN mutual END AS cnt_double,
       CASE WHEN strict > 0 AND mutual > 0 AND overlap > 0 THEN overlap END AS cnt_1_2
FROM measures""")


def profile_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged profile: reach includes direct contacts, blanks cascade."""
    return network.profile_staged(_edges(spark, tables_dir))


PROFILE_STAGED_SQL = _with("""
SELECT a AS calling_party_number, one AS cnt_one_hop,
       CASE WHEN two > 0 THEN two END AS cnt_two_hop,
       CASE WHEN two > 0 AND mutual > 0 AND overlap > 0 THEN one + two - overlap END AS cnt_hop,
       CASE WHEN two > 0 AND mutual > 0 THEN mutual END AS cnt_double,
       CASE WHEN two > 0 AND mutual > 0 AND overlap > 0 THEN overlap END AS cnt_1_2
FROM measures""")


def seed_one_hop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree of the callers on the seed list."""
    return network.seed_one_hop(_edges(spark, tables_dir), _seeds(spark, tables_dir))


SEED_ONE_HOP_SQL = _with("""
SELECT m.a AS calling_party_number, m.one AS cnt_one_hop
FROM measures m WHERE m.a IN (SELECT node FROM seed_match)""")


def seed_two_hop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict two-call reach of seed callers."""
    return network.seed_two_hop(_edges(spark, tables_dir), _seeds(spark, tables_dir))


SEED_TWO_HOP_SQL = _with("""
SELECT m.a AS calling_party_number, m.strict AS cnt_two_hop
FROM measures m WHERE m.a IN (SELECT node FROM seed_match) AND m.strict > 0""")


def seed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree, strict reach and their sum for seed callers that reach someone new."""
    return network.seed_profile(_edges(spark, tables_dir), _seeds(spark, tables_dir))


SEED_PROFILE_SQL = _with("""
SELECT m.a AS calling_party_number, m.one AS cnt_one_hop, m.strict AS cnt_two_hop,
       m.one + m.strict AS cnt_hop
FROM measures m WHERE m.a IN (SELECT node FROM seed_match) AND m.strict > 0""")


def seed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every seed with its direct and strict reach, silent seeds kept."""
    return network.seed_coverage(_edges(spark, tables_dir), _seeds(spark, tables_dir))


SEED_COVERAGE_SQL = _with("""
SELECT i.number, s.node AS calling_party_number, m.one AS cnt_one_hop,
       m.strict AS cnt_two_hop_strict
FROM id_table i LEFT JOIN seed_match s ON s.number = i.number
LEFT JOIN measures m ON m.a = s.node""")


def silent_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeds that never appear as a caller."""
    return network.silent_seeds(_edges(spark, tables_dir), _seeds(spark, tables_dir))


SILENT_SEEDS_SQL = _with(
    "SELECT number FROM id_table WHERE number NOT IN (SELECT number FROM seed_match)")


def seed_reach_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breadth-first reach from the seeds: numbers within three calls with hops."""
    return network.seed_reach_levels(_edges(spark, tables_dir), _seeds(spark, tables_dir), 3)


SEED_REACH_LEVELS_SQL = "WITH" + GRAPH_CTE + """,
reach AS (
  SELECT s.number, p1.b AS reached, 1 AS hops FROM seed_match s JOIN pairs p1 ON p1.a = s.node
  UNION ALL
  SELECT s.number, p2.b, 2 FROM seed_match s JOIN pairs p1 ON p1.a = s.node
    JOIN pairs p2 ON p2.a = p1.b
  UNION ALL
  SELECT s.number, p3.b, 3 FROM seed_match s JOIN pairs p1 ON p1.a = s.node
    JOIN pairs p2 ON p2.a = p1.b JOIN pairs p3 ON p3.a = p2.b
)
SELECT r.number, r.reached, min(r.hops)::INT AS hops FROM reach r
WHERE NOT EXISTS (SELECT 1 FROM seed_match s WHERE s.number = r.number AND s.node = r.reached)
GROUP BY r.number, r.reached"""


def split_two_hop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Walks whose first call is an even-keyed edge and second an odd-keyed one."""
    edges = _edges(spark, tables_dir)
    part1 = edges.where(F.col("row_number") % 2 == 0)
    part2 = edges.where(F.col("row_number") % 2 == 1)
    return network.split_two_hop(part1, part2)


SPLIT_TWO_HOP_SQL = """
SELECT e1.calling_party_number, e2.called_party_number
FROM voice_cnt e1 JOIN voice_cnt e2 ON e1.called_party_number = e2.calling_party_number
WHERE e1.row_number % 2 = 0 AND e2.row_number % 2 = 1"""


def high_indegree_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hub numbers called by at least 100 distinct callers."""
    return network.high_indegree_numbers(_edges(spark, tables_dir), 100)


HIGH_INDEGREE_NUMBERS_SQL = """
SELECT called_party_number, count(DISTINCT calling_party_number) AS n_callers,
       sum(cnt_call)::BIGINT AS total_calls, sum(cnt_duration)::DECIMAL(20,2) AS total_duration
FROM voice_cnt GROUP BY called_party_number
HAVING count(DISTINCT calling_party_number) >= 100"""


def top_callers_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks 101 to 150 of callers by total calls."""
    return network.top_callers_page(_edges(spark, tables_dir), offset=100, limit=50)


TOP_CALLERS_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_calls DESC, total_duration DESC,
                            calling_party_number ASC)::BIGINT AS rank,
         calling_party_number, total_calls, total_duration
  FROM (SELECT calling_party_number, sum(cnt_call)::BIGINT AS total_calls,
               sum(cnt_duration)::DECIMAL(20,2) AS total_duration
        FROM voice_cnt GROUP BY 1))
WHERE rank BETWEEN 101 AND 150"""


def _profile_from_calls(spark: SparkSession, cdr: DataFrame, root: str, where=None) -> DataFrame:
    """Publish the call records' edge table under ``root``, then its contact
    profile; returns the profile read back."""
    versioned.publish(spark, maintenance.edge_rows(cdr, where), f"{root}/edges")
    versioned.publish(spark, network.network_profile(versioned.read_current(spark, f"{root}/edges")), f"{root}/profile")
    return versioned.read_current(spark, f"{root}/profile")


def sms_network_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contact profile of the SMS network: one edge per pair with an SMS
    leg (written once), profiled like the voice edge table."""
    root = work_path(spark, "sms_network_profile")
    records.sms_pairs(read_table(spark, tables_dir, "cdr")).write.parquet(f"{root}/edges")
    edges = spark.read.parquet(f"{root}/edges")
    network.network_profile(edges).write.parquet(f"{root}/profile")
    return spark.read.parquet(f"{root}/profile")


SMS_NETWORK_PROFILE_SQL = (
    "WITH" + LEGS_CTE + """,
sms_pairs AS (
  SELECT calling_party_number, called_party_number FROM legs
  WHERE kind IN ('SMSMO', 'SMSMT')
    AND calling_party_number IS NOT NULL AND called_party_number IS NOT NULL
  GROUP BY 1, 2
),""" + graph_cte("sms_pairs") + "\n" + """
SELECT a AS calling_party_number, one AS cnt_one_hop, two AS cnt_two_hop_any,
       strict AS cnt_two_hop_strict, one + strict AS cnt_hop, mutual AS cnt_double,
       overlap AS cnt_1_2
FROM measures""")


def network_profile_from_cdr(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """End to end: raw call legs to per-pair edges (written once) to the
    contact profile of every caller (written)."""
    return _profile_from_calls(spark, read_table(spark, tables_dir, "cdr"), out or work_path(spark, "network_profile_from_cdr"))


NETWORK_PROFILE_FROM_CDR_SQL = (
    "WITH" + LEGS_CTE + "," + CALL_EDGES_CTE.replace("__DAYS__", "true") + ","
    + graph_cte("call_edges") + "\n" + """
SELECT a AS calling_party_number, one AS cnt_one_hop, two AS cnt_two_hop_any,
       strict AS cnt_two_hop_strict, one + strict AS cnt_hop, mutual AS cnt_double,
       overlap AS cnt_1_2
FROM measures""")


def rolling_network_profile(spark: SparkSession, tables_dir: str,
                            last_day: dt.date = dt.date(2026, 9, 30),
                            days: int = 7, out: str | None = None) -> DataFrame:
    """Contact profile over the charge days last_day - days + 1 to last_day,
    rebuilt from call legs and published as the table of its last day."""
    first_day = last_day - dt.timedelta(days=days - 1)
    window = F.col("day").between(F.lit(first_day), F.lit(last_day))
    root = f"{out or work_path(spark, 'rolling_profile')}/last_day={last_day.isoformat()}"
    return _profile_from_calls(spark, read_table(spark, tables_dir, "cdr"), root, window)


ROLLING_NETWORK_PROFILE_SQL = (
    "WITH" + LEGS_CTE + ","
    + CALL_EDGES_CTE.replace("__DAYS__", "day BETWEEN DATE '2026-09-24' AND DATE '2026-09-30'")
    + "," + graph_cte("call_edges") + "\n" + """
SELECT a AS calling_party_number, one AS cnt_one_hop, two AS cnt_two_hop_any,
       strict AS cnt_two_hop_strict, one + strict AS cnt_hop, mutual AS cnt_double,
       overlap AS cnt_1_2
FROM measures""")


def similar_callers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of numbers that call much the same people."""
    return circles.similar_callers(_edges(spark, tables_dir))


SIMILAR_CALLERS_SQL = """
WITH pairs AS (SELECT DISTINCT calling_party_number AS a, called_party_number AS b FROM voice_cnt),
sizes AS (SELECT a, count(*) AS n FROM pairs GROUP BY a),
shared AS (
  SELECT p.a AS number_a, q.a AS number_b, count(*) AS shared
  FROM pairs p JOIN pairs q ON p.b = q.b AND p.a < q.a GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT number_a, number_b, shared::BIGINT AS shared, shared / (x.n + y.n - shared)::DOUBLE AS similarity
FROM shared JOIN sizes x ON x.a = number_a JOIN sizes y ON y.a = number_b
WHERE shared / (x.n + y.n - shared)::DOUBLE >= 0.25"""


def contact_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central every number is: called by many numbers that are themselves central."""
    return circles.contact_rank(_edges(spark, tables_dir))


def contact_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circles of subscribers linked by calls in both directions."""
    return circles.contact_groups(_edges(spark, tables_dir))


def circle_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each subscriber's contacts are in contact with each other."""
    return circles.circle_density(_edges(spark, tables_dir))


CIRCLE_DENSITY_SQL = """
WITH links AS (
  SELECT calling_party_number AS a, called_party_number AS b FROM voice_cnt WHERE a <> b
  UNION SELECT called_party_number, calling_party_number FROM voice_cnt WHERE calling_party_number <> called_party_number
),
degrees AS (SELECT a, count(*) AS n FROM links GROUP BY a),
triangles AS (
  SELECT p.a, count(*) AS n FROM links p JOIN links q ON p.a = q.a AND p.b < q.b JOIN links r ON r.a = p.b AND r.b = q.b GROUP BY p.a
)
SELECT a AS number, d.n::BIGINT AS contacts, coalesce(t.n, 0)::BIGINT AS linked_pairs,
       CASE WHEN d.n > 1 THEN coalesce(t.n, 0) / (d.n * (d.n - 1) / 2)::DOUBLE END AS density
FROM degrees d LEFT JOIN triangles t USING (a)"""
