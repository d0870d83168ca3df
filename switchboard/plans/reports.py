"""Report jobs over call records, cells, tickets, accounts and the edge table.

Each job is ``job(spark, tables_dir) -> DataFrame`` with its parameters as
keyword defaults; the ``*_SQL`` constant beside it states the same result in
DuckDB SQL for tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators import monthly, network, reports
from switchboard.plans.sql_common import CALL_EDGES_CTE, LEGS_CTE, graph_cte
from switchboard.session import work_path
from switchboard.sources import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _with(*ctes_and_select: str) -> str:
    *ctes, select = ctes_and_select
    return "WITH" + ",".join([LEGS_CTE, *ctes]) + "\n" + select


# Own side of a leg: calling for originating types, called otherwise.
_OWN_SIDE = """
own AS (
  SELECT kind,
         CASE WHEN kind IN ('MOC', 'SMSMO') THEN calling_number_lac_new ELSE called_number_lac_new END AS lac,
         CASE WHEN kind IN ('MOC', 'SMSMO') THEN calling_number_ci_new ELSE called_number_ci_new END AS ci,
         CASE WHEN kind IN ('MOC', 'SMSMO') THEN calling_number_bts ELSE called_number_bts END AS bts
  FROM legs WHERE kind IN ('MOC', 'MTC', 'SMSMO', 'SMSMT')
)"""


def missing_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per leg type, legs missing their own side's cell or station."""
    return reports.missing_cell_counts(_t(spark, tables_dir, "cdr"))


MISSING_CELL_COUNTS_SQL = _with(_OWN_SIDE, """
SELECT kind AS service_type, count(*)::BIGINT AS legs,
       count(*) FILTER (WHERE lac IS NULL OR ci IS NULL)::BIGINT AS without_cell,
       count(*) FILTER (WHERE bts IS NULL)::BIGINT AS without_station
FROM own GROUP BY kind""")


def station_cell_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per leg type, legs whose station label disagrees with their cell columns."""
    return reports.station_cell_mismatch(_t(spark, tables_dir, "cdr"))


STATION_CELL_MISMATCH_SQL = _with(_OWN_SIDE, """
SELECT kind AS service_type, count(*)::BIGINT AS legs,
       count(*) FILTER (WHERE bts IS NOT NULL AND lac IS NOT NULL AND ci IS NOT NULL)::BIGINT AS checked,
       count(*) FILTER (WHERE bts IS NOT NULL AND lac IS NOT NULL AND ci IS NOT NULL
                        AND bts <> lac || '-' || ci)::BIGINT AS mismatched
FROM own GROUP BY kind""")


def number_pattern_search(spark: SparkSession, tables_dir: str,
                          pattern: str = "%0100") -> DataFrame:
    """Called numbers matching a wildcard pattern, with their leg counts."""
    return reports.number_pattern_search(_t(spark, tables_dir, "cdr"), pattern)


NUMBER_PATTERN_SEARCH_SQL = _with("""
SELECT called_party_number, count(*)::BIGINT AS legs FROM legs
WHERE called_party_number LIKE '%0100' GROUP BY 1""")


def daily_traffic(spark: SparkSession, tables_dir: str,
                  day: dt.date = dt.date(2026, 9, 15)) -> DataFrame:
    """Legs per hour and leg type for one charge day."""
    return reports.daily_traffic(_t(spark, tables_dir, "cdr"), day)


DAILY_TRAFFIC_SQL = _with("""
SELECT hour, kind AS service_type, count(*)::BIGINT AS legs FROM legs
WHERE day = DATE '2026-09-15' GROUP BY 1, 2""")


def monthly_usage(spark: SparkSession, tables_dir: str, year: int = 2026,
                  month: int = 9) -> DataFrame:
    """Per subscriber: calls made, seconds talked and messages sent in a month."""
    return reports.monthly_usage(_t(spark, tables_dir, "cdr"), year, month)


MONTHLY_USAGE_SQL = _with("""
SELECT calling_party_number,
       count(*) FILTER (WHERE kind = 'MOC' AND dur > 0)::BIGINT AS moc_calls,
       coalesce(fsum(dur) FILTER (WHERE kind = 'MOC' AND dur > 0), 0)::DOUBLE AS moc_seconds,
       count(*) FILTER (WHERE kind = 'SMSMO')::BIGINT AS sms_sent
FROM legs
WHERE year(day) = 2026 AND month(day) = 9 AND calling_party_number IS NOT NULL
  AND kind IN ('MOC', 'SMSMO')
GROUP BY 1""")


def subscriber_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calling subscriber: legs, durations, contacts, active days, seconds."""
    return reports.subscriber_activity(_t(spark, tables_dir, "cdr"))


SUBSCRIBER_ACTIVITY_SQL = _with("""
SELECT calling_party_number, count(*)::BIGINT AS legs,
       count(duration)::BIGINT AS legs_with_duration,
       count(DISTINCT called_party_number)::BIGINT AS distinct_callees,
       count(DISTINCT day)::BIGINT AS active_days,
       coalesce(fsum(dur) FILTER (WHERE kind = 'MOC' AND dur > 0), 0)::DOUBLE AS voice_seconds
FROM legs WHERE calling_party_number IS NOT NULL GROUP BY 1""")


def cell_hour_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Originating legs per inventory cell and hour, zeros included."""
    return reports.cell_hour_grid(_t(spark, tables_dir, "cells"), _t(spark, tables_dir, "cdr"))


CELL_HOUR_GRID_SQL = _with("""
counts AS (
  SELECT calling_number_lac_new AS lac, calling_number_ci_new AS ci, hour, count(*) AS legs
  FROM legs WHERE kind IN ('MOC', 'SMSMO') GROUP BY 1, 2, 3
)""", """
SELECT g.lac, g.ci, h.hour, coalesce(c.legs, 0)::BIGINT AS legs
FROM (SELECT DISTINCT lac, ci FROM cells) g
CROSS JOIN (SELECT range::INT AS hour FROM range(24)) h
LEFT JOIN counts c ON c.lac = g.lac AND c.ci = g.ci AND c.hour = h.hour""")


def contact_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs in contact by voice or SMS, with the channels used."""
    return reports.contact_union(_t(spark, tables_dir, "cdr"))


CONTACT_UNION_SQL = _with("""
flagged AS (
  SELECT calling_party_number, called_party_number,
         coalesce(kind IN ('MOC', 'MTC') AND dur > 0, false) AS v,
         coalesce(kind IN ('SMSMO', 'SMSMT'), false) AS s
  FROM legs WHERE calling_party_number IS NOT NULL AND called_party_number IS NOT NULL
)""", """
SELECT calling_party_number, called_party_number,
       count(*) FILTER (WHERE v) > 0 AS has_voice, count(*) FILTER (WHERE s) > 0 AS has_sms,
       count(*) FILTER (WHERE v)::BIGINT AS voice_legs, count(*) FILTER (WHERE s)::BIGINT AS sms_legs
FROM flagged WHERE v OR s GROUP BY 1, 2""")


def top_callees(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most called numbers by legs, with ranks."""
    return reports.top_callees(_t(spark, tables_dir, "cdr"), k)


TOP_CALLEES_SQL = _with("""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY legs DESC, called_party_number ASC)::BIGINT AS rank,
         called_party_number, legs
  FROM (SELECT called_party_number, count(*)::BIGINT AS legs FROM legs
        WHERE called_party_number IS NOT NULL GROUP BY 1))
WHERE rank <= 20""")


def ticket_call_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket's subscriber calling activity in the seven days before it."""
    return reports.ticket_call_context(_t(spark, tables_dir, "tickets"),
                                       _t(spark, tables_dir, "cdr"), 7)


TICKET_CALL_CONTEXT_SQL = _with("""
SELECT t.ticket_id, count(l.id)::BIGINT AS moc_legs,
       count(l.id) FILTER (WHERE l.dur IS NULL OR l.dur <= 0)::BIGINT AS zero_duration_legs,
       coalesce(fsum(l.dur) FILTER (WHERE l.dur > 0), 0)::DOUBLE AS moc_seconds
FROM tickets t
LEFT JOIN legs l ON l.kind = 'MOC' AND l.calling_party_number = t.msisdn
  AND l.day >= CAST(t.opened_at AS DATE) - 7 AND l.day < CAST(t.opened_at AS DATE)
WHERE t.msisdn IS NOT NULL
GROUP BY t.ticket_id""")


def cdr_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of raw rows with each kind of defect.

    The counts are written with the run time to a report folder and the
    written rows are returned; the input is only read.
    """
    counts = reports.cdr_quality_report(_t(spark, tables_dir, "cdr"))
    path = work_path(spark, "cdr_quality_report")
    (counts.withColumn("run_at", F.current_timestamp())
     .coalesce(1).write.mode("error").parquet(path))
    return spark.read.parquet(path).select("issue", "rows")


CDR_QUALITY_REPORT_SQL = r"""
WITH raw AS (
  SELECT *, upper(trim(service_type)) AS kind,
         regexp_full_match(trim(duration), '[+-]?[0-9]+(\.[0-9]+)?') AS is_number,
         CASE WHEN regexp_full_match(trim(date_start_charge), '[0-9]{8}')
              THEN TRY_CAST(try_strptime(trim(date_start_charge), '%Y%m%d') AS DATE) END AS day
  FROM cdr
),
c AS (
  SELECT
    count(*) FILTER (WHERE kind IS NULL OR kind NOT IN ('MOC', 'MTC', 'SMSMO', 'SMSMT')) AS unknown_service_type,
    count(*) FILTER (WHERE calling_party_number IS NULL OR called_party_number IS NULL) AS null_number,
    count(*) FILTER (WHERE duration IS NOT NULL AND NOT is_number) AS unparsed_duration,
    count(*) FILTER (WHERE is_number AND TRY_CAST(trim(duration) AS DOUBLE) < 0) AS negative_duration,
    count(*) FILTER (WHERE day IS NULL) AS bad_charge_date,
    count(*) FILTER (WHERE NOT coalesce(regexp_full_match(hour_id, '[0-9]{1,2}')
                                        AND TRY_CAST(hour_id AS INT) <= 23, false)) AS bad_hour,
    count(*) FILTER (WHERE regexp_full_match(hour_id, '0[0-9]')) AS padded_hour,
    count(*) - count(DISTINCT id) AS redelivered,
    count(*) FILTER (WHERE day IS NOT NULL AND received_at >= day::TIMESTAMP + INTERVAL 2 DAY) AS late_arrival
  FROM raw
)
SELECT issue, rows::BIGINT AS rows FROM c
UNPIVOT (rows FOR issue IN (unknown_service_type, null_number, unparsed_duration,
                            negative_duration, bad_charge_date, bad_hour, padded_hour,
                            redelivered, late_arrival))"""


def cell_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-cell call and SMS counts per cell, named from the inventory."""
    return reports.cell_traffic_report(_t(spark, tables_dir, "cdr"), _t(spark, tables_dir, "cells"))


def _same_cell_cte(name: str, mo: str, mt: str) -> str:
    return f"""
{name} AS (
  SELECT o.calling_number_lac_new AS lac, o.calling_number_ci_new AS ci, count(*) AS n
  FROM legs o
  WHERE o.kind = '{mo}' AND EXISTS (
    SELECT 1 FROM legs t
    WHERE t.kind = '{mt}'
      AND t.calling_party_number = o.calling_party_number
      AND t.called_party_number = o.called_party_number
      AND t.dt_id = o.dt_id AND t.hour = o.hour
      AND t.called_number_lac_new = o.calling_number_lac_new
      AND t.called_number_ci_new = o.calling_number_ci_new)
  GROUP BY 1, 2
)"""


CELL_TRAFFIC_REPORT_SQL = _with(
    _same_cell_cte("calls", "MOC", "MTC"), _same_cell_cte("sms", "SMSMO", "SMSMT"), """
names AS (
  SELECT lac, ci, site_name FROM (
    SELECT lac, ci, site_name,
           row_number() OVER (PARTITION BY lac, ci ORDER BY opened_on DESC, cell_id DESC) AS rn
    FROM cells) WHERE rn = 1
)""", """
SELECT coalesce(c.lac, s.lac) AS lac, coalesce(c.ci, s.ci) AS ci, nm.site_name,
       coalesce(c.n, 0)::BIGINT AS call_isd_cnt, coalesce(s.n, 0)::BIGINT AS msg_isd_cnt
FROM calls c FULL JOIN sms s ON c.lac = s.lac AND c.ci = s.ci
LEFT JOIN names nm ON nm.lac = coalesce(c.lac, s.lac) AND nm.ci = coalesce(c.ci, s.ci)""")


def parameterized_report(spark: SparkSession, tables_dir: str,
                         first_day: dt.date = dt.date(2026, 9, 8),
                         last_day: dt.date = dt.date(2026, 9, 14),
                         types: tuple[str, ...] = ("MOC", "SMSMO")) -> DataFrame:
    """Legs and callers per location area for a date range and leg types."""
    return reports.parameterized_report(spark, _t(spark, tables_dir, "cdr"),
                                        first_day, last_day, list(types))


PARAMETERIZED_REPORT_SQL = _with("""
SELECT calling_number_lac_new, count(*)::BIGINT AS legs,
       count(DISTINCT calling_party_number)::BIGINT AS callers
FROM legs WHERE day BETWEEN DATE '2026-09-08' AND DATE '2026-09-14' AND kind IN ('MOC', 'SMSMO')
GROUP BY 1""")


def view_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily voice legs by direction through nested named views."""
    return reports.view_query(spark, _t(spark, tables_dir, "cdr"))


VIEW_QUERY_SQL = _with("""
daily AS (SELECT day AS charge_date, kind AS service_type, count(*) AS legs FROM legs GROUP BY 1, 2)""",
                       """
SELECT charge_date,
       coalesce(sum(legs) FILTER (WHERE service_type = 'MOC'), 0)::BIGINT AS moc_legs,
       coalesce(sum(legs) FILTER (WHERE service_type = 'MTC'), 0)::BIGINT AS mtc_legs
FROM daily WHERE service_type IN ('MOC', 'MTC') GROUP BY charge_date""")


def account_name_lookup(spark: SparkSession, tables_dir: str,
                        name: str = "helene gruber") -> DataFrame:
    """Accounts by holder name ignoring case, accents and trailing spaces."""
    return reports.account_name_lookup(_t(spark, tables_dir, "accounts"), name)


ACCOUNT_NAME_LOOKUP_SQL = """
SELECT account_id, holder_name FROM accounts
WHERE lower(strip_accents(rtrim(holder_name, ' '))) = 'helene gruber'"""


def constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows violating each key, not-null and reference constraint."""
    return reports.constraint_check(*[_t(spark, tables_dir, n) for n in
                                      ("cdr", "voice_cnt", "id_table", "accounts", "account_edits")])


def _pk_sql(table: str, key: str, constraint: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{constraint}' AS constraint_name,
       coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0)::BIGINT AS violating_rows
FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY 1)"""


CONSTRAINT_CHECK_SQL = "\nUNION ALL".join([
    _pk_sql("cdr", "id", "id_primary_key"),
    _pk_sql("voice_cnt", "row_number", "row_number_primary_key"),
    """
SELECT 'voice_cnt', 'endpoints_not_null',
       count(*) FILTER (WHERE calling_party_number IS NULL OR called_party_number IS NULL)::BIGINT
FROM voice_cnt""",
    """
SELECT 'voice_cnt', 'totals_not_null',
       count(*) FILTER (WHERE cnt_duration IS NULL OR cnt_call IS NULL)::BIGINT FROM voice_cnt""",
    _pk_sql("id_table", "number", "number_primary_key"),
    _pk_sql("accounts", "account_id", "account_id_primary_key"),
    """
SELECT 'account_edits', 'account_reference', count(*)::BIGINT FROM account_edits e
WHERE coalesce(lower(trim(e.op)) <> 'insert', true)
  AND (e.account_id IS NULL OR e.account_id NOT IN (SELECT account_id FROM accounts
                                                    WHERE account_id IS NOT NULL))""",
])


def approx_cell_daily_callers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct callers per radio cell and day."""
    return reports.approx_cell_daily_callers(_t(spark, tables_dir, "cdr"))


def approx_two_hop_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct numbers each caller reaches in two calls."""
    return network.approx_two_hop_reach(_t(spark, tables_dir, "voice_cnt"))


def leg_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per charge day and channel, calls and messages with both legs and with one missing."""
    return reports.leg_reconciliation(_t(spark, tables_dir, "cdr"))


LEG_RECONCILIATION_SQL = "WITH" + LEGS_CTE + """,
numbered AS (
  SELECT day, kind LIKE 'SMS%' AS sms, kind IN ('MOC', 'SMSMO') AS sent, calling_party_number AS a, called_party_number AS b, hour,
         row_number() OVER (PARTITION BY kind, a, b, day, hour) AS n
  FROM legs WHERE kind IN ('MOC', 'MTC', 'SMSMO', 'SMSMT')
),
matched AS (
  SELECT *, EXISTS (SELECT 1 FROM numbered o WHERE o.sms = l.sms AND o.sent <> l.sent AND o.a = l.a AND o.b = l.b
                    AND o.day = l.day AND o.hour = l.hour AND o.n = l.n) AS paired
  FROM numbered l
)
SELECT day AS charge_date, CASE WHEN sms THEN 'sms' ELSE 'voice' END AS channel,
       count(*) FILTER (WHERE sent AND paired)::BIGINT AS paired,
       count(*) FILTER (WHERE sent AND NOT paired)::BIGINT AS no_terminating,
       count(*) FILTER (WHERE NOT sent AND NOT paired)::BIGINT AS no_originating
FROM matched GROUP BY 1, 2"""


def home_work_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers per pair of evening cell and daytime cell."""
    return reports.home_work_flows(_t(spark, tables_dir, "cdr"))


HOME_WORK_FLOWS_SQL = "WITH" + LEGS_CTE + """,
placed AS (
  SELECT calling_party_number AS number, calling_number_lac_new AS lac, calling_number_ci_new AS ci, hour
  FROM legs WHERE kind IN ('MOC', 'SMSMO')
  UNION ALL
  SELECT called_party_number, called_number_lac_new, called_number_ci_new, hour FROM legs WHERE kind IN ('MTC', 'SMSMT')
),
ranked AS (
  SELECT number, lac, ci, hour BETWEEN 9 AND 16 AS work,
         row_number() OVER (PARTITION BY number, hour BETWEEN 9 AND 16 ORDER BY count(*) DESC, lac, ci) AS place
  FROM placed
  WHERE number IS NOT NULL AND lac IS NOT NULL AND ci IS NOT NULL AND (hour BETWEEN 9 AND 16 OR hour >= 20 OR hour <= 5)
  GROUP BY number, lac, ci, work
)
SELECT h.lac AS home_lac, h.ci AS home_ci, w.lac AS work_lac, w.ci AS work_ci, count(*)::BIGINT AS subscribers
FROM ranked h JOIN ranked w USING (number)
WHERE h.place = 1 AND w.place = 1 AND NOT h.work AND w.work
GROUP BY 1, 2, 3, 4"""


def monthly_subscriber_report(spark: SparkSession, tables_dir: str, year: int = 2026, month: int = 9,
                              out: str | None = None) -> DataFrame:
    """Month-end report: per subscriber number, balance, usage, contact network and complaints."""
    root = out or work_path(spark, "monthly_subscriber_report")
    monthly.write_month(_t(spark, tables_dir, "cdr"), root, year, month)
    return monthly.monthly_subscriber_report(spark, root, _t(spark, tables_dir, "accounts"), _t(spark, tables_dir, "tickets"), year, month)


MONTHLY_SUBSCRIBER_REPORT_SQL = ("WITH" + LEGS_CTE + "," + CALL_EDGES_CTE.replace("__DAYS__", "day BETWEEN '2026-09-01' AND '2026-09-30'")
                                 + "," + graph_cte("call_edges") + """,
usage AS (
  SELECT calling_party_number AS msisdn, count(*) FILTER (WHERE kind = 'MOC' AND dur > 0) AS calls,
         fsum(dur) FILTER (WHERE kind = 'MOC' AND dur > 0) AS seconds, count(*) FILTER (WHERE kind = 'SMSMO') AS sms
  FROM legs WHERE day BETWEEN '2026-09-01' AND '2026-09-30' GROUP BY 1
),
holders AS (SELECT msisdn, count(*) AS n, sum(balance) AS balance FROM accounts WHERE msisdn IS NOT NULL GROUP BY 1)
SELECT h.msisdn, h.n::BIGINT AS accounts, h.balance::DECIMAL(22,2) AS balance, coalesce(calls, 0)::BIGINT AS moc_calls,
       coalesce(seconds, 0)::DOUBLE AS moc_seconds, coalesce(sms, 0)::BIGINT AS sms_sent, coalesce(one, 0)::BIGINT AS cnt_one_hop,
       coalesce(strict, 0)::BIGINT AS cnt_two_hop_strict, coalesce(mutual, 0)::BIGINT AS cnt_double,
       (SELECT count(*) FROM tickets t WHERE t.msisdn = h.msisdn AND opened_at >= '2026-09-01' AND opened_at < '2026-10-01')::BIGINT AS tickets
FROM holders h LEFT JOIN usage u USING (msisdn) LEFT JOIN measures m ON m.a = h.msisdn""")
