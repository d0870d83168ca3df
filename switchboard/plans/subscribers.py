"""Jobs about single subscribers: fraud alerts, plans, churn and erasure.

Each job is ``job(spark, tables_dir) -> DataFrame`` with its parameters as
keyword defaults; the ``*_SQL`` constant beside it states the same result in
DuckDB SQL for tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from switchboard.operators import churn, erasure, fraud, history
from switchboard.plans.sql_common import LEGS_CTE
from switchboard.session import work_path
from switchboard.sources import read_table, versioned


def cloned_sim_alerts(spark: SparkSession, tables_dir: str, min_km: float = 150.0) -> DataFrame:
    """Numbers used within one hour in radio cells too far apart for a single phone."""
    return fraud.cloned_sim_alerts(read_table(spark, tables_dir, "cdr"), read_table(spark, tables_dir, "cells"), min_km)


CLONED_SIM_ALERTS_SQL = "WITH" + LEGS_CTE + """,
position AS (
  SELECT DISTINCT ON (lac, ci) lac, ci, radians(lat) AS lat, radians(lon) AS lon FROM cells
  ORDER BY lac, ci, opened_on DESC, cell_id DESC
),
placed AS (
  SELECT calling_party_number AS number, day, hour, calling_number_lac_new AS lac, calling_number_ci_new AS ci
  FROM legs WHERE kind IN ('MOC', 'SMSMO')
  UNION
  SELECT called_party_number, day, hour, called_number_lac_new, called_number_ci_new FROM legs WHERE kind IN ('MTC', 'SMSMT')
),
seen AS (SELECT * FROM placed JOIN position USING (lac, ci) WHERE number IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL)
SELECT p.number, p.day AS charge_date, p.hour, count(DISTINCT (p.lac, p.ci))::BIGINT AS cells,
       max(2 * 6371 * asin(sqrt(sin((p.lat - q.lat) / 2) ** 2 + cos(p.lat) * cos(q.lat) * sin((p.lon - q.lon) / 2) ** 2))) AS max_km
FROM seen p JOIN seen q ON p.number = q.number AND p.day = q.day AND p.hour = q.hour
GROUP BY 1, 2, 3 HAVING max_km >= 150"""


def scam_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When a message begun by the listed numbers could first have reached each other number."""
    return fraud.scam_spread(read_table(spark, tables_dir, "cdr"), read_table(spark, tables_dir, "id_table"))


def plan_usage(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Daily usage per tariff plan, from the account history, which is written first."""
    root = out or work_path(spark, "account_history")
    versioned.publish(spark, history.account_history(read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "account_edits")), root)
    return history.plan_usage(read_table(spark, tables_dir, "cdr"), versioned.read_current(spark, root))


def churn_scores(spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2026, 9, 24)) -> DataFrame:
    """Probability that each active subscriber falls silent in the week from ``first_day``."""
    return churn.churn_scores(read_table(spark, tables_dir, "cdr"), first_day)


def subscriber_erasure(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write all tables that name subscribers without the listed ones, as
    ``<out>/<table>.parquet``, and report the rows erased per number and table."""
    root = out or work_path(spark, "subscriber_erasure")
    tables = {name: read_table(spark, tables_dir, name) for name in erasure.ERASED_TABLES}
    kept, report = erasure.erase_subscribers(tables, read_table(spark, tables_dir, "id_table"))
    for name, rows in kept.items():
        rows.write.parquet(f"{root}/{name}.parquet")
    return report


SUBSCRIBER_ERASURE_SQL = r"""
WITH named AS (
  SELECT 'cdr' AS table_name, row_number() OVER () AS row, [calling_party_number, called_party_number] AS texts FROM cdr
  UNION ALL SELECT 'voice_cnt', row_number, [calling_party_number, called_party_number] FROM voice_cnt
  UNION ALL SELECT 'accounts', account_id, [msisdn] FROM accounts
  UNION ALL SELECT 'account_edits', row_number() OVER (), [msisdn] FROM account_edits JOIN accounts USING (account_id)
  UNION ALL SELECT 'tickets', ticket_id,
    [msisdn] || regexp_extract_all(coalesce(subject, ''), '[0-9]+') || regexp_extract_all(coalesce(body, ''), '[0-9]+') FROM tickets
),
hits AS (
  SELECT DISTINCT table_name, row, TRY_CAST(regexp_extract(text, '^\s*([0-9]+)\s*$', 1) AS BIGINT) AS number
  FROM (SELECT table_name, row, unnest(texts) AS text FROM named)
)
SELECT i.number, t.table_name, count(h.row)::BIGINT AS erased_rows
FROM id_table i CROSS JOIN (SELECT DISTINCT table_name FROM named) t LEFT JOIN hits h ON h.number = i.number AND h.table_name = t.table_name
GROUP BY 1, 2"""
