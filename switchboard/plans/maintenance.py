"""Table maintenance jobs: typed ingest, edge tables, account changes, merges
and clustered rewrites.

Each job is ``job(spark, tables_dir) -> DataFrame``.  Jobs that write put
their output in a fresh folder under the session's shared checkpoint folder
and return what they wrote, read back; inputs are never changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators import leg_table, records
from switchboard.operators import maintenance as mt
from switchboard.plans.sql_common import LEGS_CTE
from switchboard.session import work_path
from switchboard.sources import read_table, versioned


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def cdr_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Raw call legs to a typed table partitioned by charge day, one row per
    id, unknown service types quarantined."""
    root = out or work_path(spark, "cdr_ingest")
    return leg_table.cdr_ingest(_t(spark, tables_dir, "cdr"), root)


CDR_INGEST_SQL = "WITH" + LEGS_CTE + """
SELECT id, kind AS service_type, calling_party_number, called_party_number,
       dur::DOUBLE AS duration_s, day AS charge_date, hour,
       calling_number_lac_new, calling_number_ci_new, called_number_lac_new,
       called_number_ci_new, received_at
FROM legs WHERE kind IN ('MOC', 'MTC', 'SMSMO', 'SMSMT')"""


def edge_table_build(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Build, publish and read back the edge table with keys 1..n."""
    root = out or work_path(spark, "edge_table")
    versioned.publish(spark, mt.edge_table_build(_t(spark, tables_dir, "cdr")), root)
    return versioned.read_current(spark, root).select(*mt.EDGE_COLUMNS)


def edge_table_merge(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Upsert the call records into the current edge table as a new version.

    A table that does not exist yet starts as a copy of ``voice_cnt``; the
    merged table becomes the next version only after it is fully written,
    and the previous version stays readable."""
    root = out or work_path(spark, "edge_table")
    if versioned.current_version(spark, root) is None:
        versioned.publish(spark, _t(spark, tables_dir, "voice_cnt"), root)
    current = versioned.read_current(spark, root)
    merged = mt.edge_table_merge(current, _t(spark, tables_dir, "cdr"))
    versioned.publish(spark, merged, root)
    return versioned.read_current(spark, root).select(*mt.EDGE_COLUMNS)


# The edge table with SMS counts: every column but the keys and numbers has a default.
EDGE_TABLE_DDL = """row_number BIGINT, calling_party_number STRING, called_party_number STRING,
cnt_duration DECIMAL(10,2) DEFAULT 0, cnt_call INT DEFAULT 0, cnt_sms INT DEFAULT 0"""


def insert_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare an edge table with defaults, insert the voice edges, then
    append one row per SMS pair naming only the keys, numbers and
    ``cnt_sms``; the call columns of those rows take their defaults.  SMS
    rows are keyed after the largest voice key, in order of the pair."""
    name = f"edges_{uuid.uuid4().hex[:12]}"
    mt.create_table(spark, name, EDGE_TABLE_DDL, work_path(spark, "insert_rows"))
    edges = _t(spark, tables_dir, "voice_cnt")
    mt.insert_rows(spark, name, edges.select(*mt.EDGE_COLUMNS))
    last = edges.agg(F.max("row_number")).first()[0] or 0
    sms = records.sms_pairs(_t(spark, tables_dir, "cdr"))
    keyed = mt.keyed_after(sms, "row_number", last + 1, [mt.CALLER, mt.CALLEE])
    mt.insert_rows(spark, name, keyed.select("row_number", mt.CALLER, mt.CALLEE, "cnt_sms"))
    return spark.table(name)


INSERT_ROWS_SQL = "WITH" + LEGS_CTE + """,
sms AS (
  SELECT calling_party_number, called_party_number, count(*) AS n FROM legs
  WHERE kind IN ('SMSMO', 'SMSMT')
    AND calling_party_number IS NOT NULL AND called_party_number IS NOT NULL
  GROUP BY 1, 2
)
SELECT row_number, calling_party_number, called_party_number, cnt_duration, cnt_call,
       0 AS cnt_sms
FROM voice_cnt
UNION ALL
SELECT (SELECT coalesce(max(row_number), 0) FROM voice_cnt)
         + row_number() OVER (ORDER BY calling_party_number, called_party_number),
       calling_party_number, called_party_number, 0::DECIMAL(10,2), 0, n
FROM sms"""


def update_rows(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Normalise plan text, published as a new version of the accounts table."""
    root = out or work_path(spark, "accounts")
    versioned.publish(spark, mt.normalise_plan(_t(spark, tables_dir, "accounts")), root)
    return versioned.read_current(spark, root).select(*mt.ACCOUNT_COLUMNS)


UPDATE_ROWS_SQL = """
SELECT account_id, msisdn, holder_name, city,
       CASE WHEN plan <> lower(trim(plan)) THEN lower(trim(plan)) ELSE plan END AS plan,
       balance, version, updated_at
FROM accounts"""


def delete_rows(spark: SparkSession, tables_dir: str, city: str = "Arvel") -> DataFrame:
    """Delete negative-balance accounts of one city into a new location."""
    path = work_path(spark, "delete_rows")
    mt.delete_where_negative(_t(spark, tables_dir, "accounts"), city).write.parquet(path)
    return spark.read.parquet(path).select(*mt.ACCOUNT_COLUMNS)


DELETE_ROWS_SQL = """
SELECT * FROM accounts WHERE NOT coalesce(balance < 0 AND city = 'Arvel', false)"""


def alter_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Publish the accounts table under its new schema, keeping the old
    version (schema and data) readable as the backup."""
    root = out or work_path(spark, "accounts")
    accounts = _t(spark, tables_dir, "accounts")
    backup = versioned.publish(spark, accounts, root, label="schema1")
    versioned.publish(spark, mt.altered_accounts(spark.read.parquet(backup)), root, label="schema2")
    spark.read.parquet(backup).createOrReplaceTempView("accounts_backup")
    current = versioned.read_current(spark, root)
    current.createOrReplaceTempView("accounts")
    return current


ALTER_TABLE_SQL = """
SELECT account_id, msisdn AS number, holder_name, city, plan, balance,
       version::BIGINT AS version, 'active' AS status
FROM accounts"""


def apply_changes(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Apply the normalised edit log to accounts; write the change log and
    the new accounts table as new versions."""
    root = out or work_path(spark, "apply_changes")
    table, log = mt.apply_changes(_t(spark, tables_dir, "accounts"),
                                  _t(spark, tables_dir, "account_edits"))
    versioned.publish(spark, log, f"{root}/change_log")
    versioned.publish(spark, table, f"{root}/accounts")
    return versioned.read_current(spark, f"{root}/accounts").select(*mt.ACCOUNT_COLUMNS)


def three_way_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the crm-edited and billing-edited copies of accounts."""
    return mt.three_way_merge(_t(spark, tables_dir, "accounts"),
                              _t(spark, tables_dir, "account_edits"))


def versioned_update(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Compare-and-set updates; the updated accounts are written and the
    outcome per update edit is returned."""
    outcome, updated = mt.versioned_update(_t(spark, tables_dir, "accounts"),
                                           _t(spark, tables_dir, "account_edits"))
    root = out or work_path(spark, "accounts")
    versioned.publish(spark, updated, root)
    return outcome


VERSIONED_UPDATE_SQL = """
WITH ups AS (
  SELECT DISTINCT ON (edit_id) * FROM account_edits WHERE lower(trim(op)) = 'update'
),
c AS (
  SELECT u.edit_id, u.account_id, u.edit_ts,
         coalesce(u.expected_version IS NOT NULL AND u.expected_version = a.version, false) AS ok
  FROM ups u LEFT JOIN accounts a USING (account_id)
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, ok ORDER BY edit_ts, edit_id) AS rn FROM c
)
SELECT edit_id, account_id, CASE WHEN ok AND rn = 1 THEN 'applied' ELSE 'rejected' END AS outcome
FROM r"""


def cluster_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite call legs into sorted, non-overlapping files by (day, caller, id)."""
    path = work_path(spark, "cdr_clustered")
    return mt.cluster_table(_t(spark, tables_dir, "cdr"), path,
                            ["dt_id", "calling_party_number", "id"])


CLUSTER_TABLE_SQL = "SELECT * FROM cdr"
