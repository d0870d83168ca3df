"""Shared pieces of the reference SQL that states what the jobs return.

The statements are DuckDB SQL over the input tables registered as views
under their own names.  They restate each job's definition directly, with
none of the job's execution tricks, and the tests compare the two.
"""

# First received copy of each call-record id, with the typed columns:
# kind (normalised service type), dur (parsed duration in seconds),
# day (charge date), hour (hour value 0-23).
LEGS_CTE = r"""
legs AS (
  SELECT * EXCLUDE (rn, number),
         upper(trim(service_type)) AS kind,
         CASE WHEN duration IS NULL THEN NULL
              WHEN number = '' THEN 0 ELSE CAST(number AS DOUBLE) END AS dur,
         CASE WHEN regexp_full_match(trim(date_start_charge), '[0-9]{8}')
              THEN TRY_CAST(try_strptime(trim(date_start_charge), '%Y%m%d') AS DATE) END AS day,
         CASE WHEN regexp_full_match(hour_id, '[0-9]{1,2}') AND TRY_CAST(hour_id AS INT) <= 23
              THEN TRY_CAST(hour_id AS INT) END AS hour
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at) AS rn,
               regexp_extract(duration, '^\s*([+-]?[0-9]+(\.[0-9]+)?)', 1) AS number FROM cdr)
  WHERE rn = 1
)"""

# Unique pairs of the edge table and the five contact measures per caller,
# each written straight from its definition.
GRAPH_CTE_TEMPLATE = r"""
pairs AS (
  SELECT calling_party_number AS a, called_party_number AS b, count(*) AS m
  FROM __EDGES__ GROUP BY 1, 2
),
walks AS (
  SELECT DISTINCT p.a, q.b AS c FROM pairs p JOIN pairs q ON p.b = q.a WHERE q.b <> p.a
),
g_one AS (SELECT a, sum(m) AS one FROM pairs GROUP BY a),
g_two AS (SELECT a, count(*) AS two FROM walks GROUP BY a),
g_strict AS (
  SELECT w.a, count(*) AS strict FROM walks w
  WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.a = w.a AND p.b = w.c)
  GROUP BY w.a
),
g_mutual AS (
  SELECT p.a, sum(p.m * q.m) AS mutual FROM pairs p JOIN pairs q ON p.a = q.b AND p.b = q.a
  GROUP BY p.a
),
g_overlap AS (
  SELECT p.a, sum(p.m) AS overlap FROM pairs p JOIN walks w ON w.a = p.a AND w.c = p.b
  GROUP BY p.a
),
measures AS (
  SELECT g_one.a,
         g_one.one::BIGINT AS one,
         coalesce(two, 0)::BIGINT AS two,
         coalesce(strict, 0)::BIGINT AS strict,
         coalesce(mutual, 0)::BIGINT AS mutual,
         coalesce(overlap, 0)::BIGINT AS overlap
  FROM g_one
  LEFT JOIN g_two USING (a) LEFT JOIN g_strict USING (a)
  LEFT JOIN g_mutual USING (a) LEFT JOIN g_overlap USING (a)
),
seed_match AS (
  SELECT i.number, c.a AS node
  FROM id_table i
  JOIN (SELECT DISTINCT calling_party_number AS a FROM __EDGES__) c
    ON regexp_full_match(c.a, '[0-9]+') AND TRY_CAST(c.a AS BIGINT) = i.number
)"""


def graph_cte(edges: str) -> str:
    """The graph measures over the edge relation named ``edges``."""
    return GRAPH_CTE_TEMPLATE.replace("__EDGES__", edges)


GRAPH_CTE = graph_cte("voice_cnt")

# Unique voice calls of the call records, as edges (one row per non-NULL
# pair with a positive-duration call), optionally restricted by charge day.
CALL_EDGES_CTE = """
calls AS (
  SELECT DISTINCT calling_party_number, called_party_number, dur,
                  trim(date_start_charge) AS day_text, hour, day
  FROM legs WHERE kind IN ('MOC', 'MTC')
),
call_edges AS (
  SELECT calling_party_number, called_party_number FROM calls
  WHERE dur > 0 AND calling_party_number IS NOT NULL AND called_party_number IS NOT NULL
    AND __DAYS__
  GROUP BY 1, 2
)"""
