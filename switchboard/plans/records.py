"""Call-record jobs: edges from legs, and same-cell traffic.

Each job is ``job(spark, tables_dir) -> DataFrame``; the ``*_SQL`` constant
beside it states the same result in DuckDB SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchboard.operators import records
from switchboard.plans.sql_common import LEGS_CTE
from switchboard.sources import read_table


def _cdr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cdr")


def _with(*ctes_and_select: str) -> str:
    *ctes, select = ctes_and_select
    return "WITH" + ",".join([LEGS_CTE, *ctes]) + "\n" + select


def voice_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voice totals per pair and leg type, type dropped, identical rows removed."""
    return records.voice_edges(_cdr(spark, tables_dir))


VOICE_EDGES_SQL = _with("""
SELECT DISTINCT calling_party_number, called_party_number,
       fsum(dur)::DOUBLE AS cnt_duration, count(*)::BIGINT AS cnt_call
FROM legs WHERE kind IN ('MOC', 'MTC') AND dur > 0
GROUP BY calling_party_number, called_party_number, kind""")


def voice_edges_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per pair; the two legs of one call count once."""
    return records.voice_edges_dedup(_cdr(spark, tables_dir))


VOICE_EDGES_DEDUP_SQL = _with("""
calls AS (
  SELECT DISTINCT calling_party_number, called_party_number, dur,
                  trim(date_start_charge) AS day_text, hour
  FROM legs WHERE kind IN ('MOC', 'MTC')
)""", """
SELECT calling_party_number, called_party_number, fsum(dur)::DOUBLE AS cnt_duration,
       count(*)::BIGINT AS cnt_call
FROM calls WHERE dur > 0 GROUP BY 1, 2""")


def sms_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SMS legs per pair and leg type, type dropped, identical rows removed."""
    return records.sms_edges(_cdr(spark, tables_dir))


SMS_EDGES_SQL = _with("""
SELECT DISTINCT calling_party_number, called_party_number, count(*)::BIGINT AS cnt_sms
FROM legs WHERE kind IN ('SMSMO', 'SMSMT')
GROUP BY calling_party_number, called_party_number, kind""")


def earliest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten records by charge date."""
    return records.earliest_records(_cdr(spark, tables_dir), 10)


EARLIEST_RECORDS_SQL = _with("""
SELECT calling_party_number, called_party_number, date_start_charge FROM legs
ORDER BY trim(date_start_charge) ASC NULLS FIRST, id ASC LIMIT 10""")


def same_cell_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calling cell, voice legs that ended in the same cell."""
    return records.same_cell_calls(_cdr(spark, tables_dir))


def _same_cell_sql(mo: str, mt: str, name: str) -> str:
    return _with(f"""
SELECT o.calling_number_lac_new, o.calling_number_ci_new, count(*)::BIGINT AS {name}
FROM legs o
WHERE o.kind = '{mo}' AND EXISTS (
  SELECT 1 FROM legs t
  WHERE t.kind = '{mt}'
    AND t.calling_party_number = o.calling_party_number
    AND t.called_party_number = o.called_party_number
    AND t.dt_id = o.dt_id AND t.hour = o.hour
    AND t.called_number_lac_new = o.calling_number_lac_new
    AND t.called_number_ci_new = o.calling_number_ci_new)
GROUP BY 1, 2""")


SAME_CELL_CALLS_SQL = _same_cell_sql("MOC", "MTC", "call_isd_cnt")


def same_cell_sms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calling cell, SMS legs delivered in the same cell."""
    return records.same_cell_sms(_cdr(spark, tables_dir))


SAME_CELL_SMS_SQL = _same_cell_sql("SMSMO", "SMSMT", "msg_isd_cnt")


def cell_reach_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calling cell, distinct voice callers and the pairs of them that call each other."""
    return records.cell_reach(_cdr(spark, tables_dir))


CELL_REACH_PROFILE_SQL = _with("""
members AS (
  SELECT DISTINCT calling_number_lac_new AS lac, calling_number_ci_new AS ci,
                  calling_party_number AS a
  FROM legs
  WHERE kind = 'MOC' AND calling_number_lac_new IS NOT NULL
    AND calling_number_ci_new IS NOT NULL AND calling_party_number IS NOT NULL
),
calls AS (
  SELECT DISTINCT calling_party_number AS a, called_party_number AS b FROM legs
  WHERE kind IN ('MOC', 'MTC') AND dur > 0
    AND calling_party_number IS NOT NULL AND called_party_number IS NOT NULL
),
pairs AS (
  SELECT x.lac, x.ci, count(*) AS n
  FROM members x JOIN members y ON x.lac = y.lac AND x.ci = y.ci AND x.a < y.a
  WHERE EXISTS (SELECT 1 FROM calls c WHERE c.a = x.a AND c.b = y.a)
    AND EXISTS (SELECT 1 FROM calls c WHERE c.a = y.a AND c.b = x.a)
  GROUP BY 1, 2
)""", """
SELECT m.lac AS calling_number_lac_new, m.ci AS calling_number_ci_new,
       count(*)::BIGINT AS callers, coalesce(any_value(p.n), 0)::BIGINT AS mutual_pairs
FROM members m LEFT JOIN pairs p ON p.lac = m.lac AND p.ci = m.ci
GROUP BY 1, 2""")
