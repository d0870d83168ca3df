"""Message-log and request-log jobs, batch form over the whole tables.

Each job is ``job(spark, tables_dir) -> DataFrame``; the ``*_SQL`` constant
beside it states the same result in DuckDB SQL for tests.  The streaming
forms live in :mod:`switchboard.streaming.messages`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators import messaging as mg
from switchboard.session import work_path
from switchboard.sources import read_table

# First received copy of each message.
UNIQUE_MESSAGES_CTE = """
um AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY received_at) AS rn FROM messages)
  WHERE rn = 1
)"""

# Sessions per client: a silence of 90 s or more starts a new one.
SESSIONS_CTE = UNIQUE_MESSAGES_CTE + """,
flagged AS (
  SELECT client_id, sent_at, kind, msg_id,
         CASE WHEN lag(sent_at) OVER w IS NULL
                OR sent_at - lag(sent_at) OVER w >= INTERVAL 90 SECOND THEN 1 ELSE 0 END AS nw
  FROM um WINDOW w AS (PARTITION BY client_id ORDER BY sent_at, msg_id)
),
numbered AS (
  SELECT *, sum(nw) OVER (PARTITION BY client_id ORDER BY sent_at, msg_id
                          ROWS UNBOUNDED PRECEDING) AS sid
  FROM flagged
),
sessions AS (
  SELECT client_id, min(sent_at) AS session_start, max(sent_at) AS last_seen,
         count(*)::BIGINT AS messages,
         first(kind ORDER BY sent_at DESC, msg_id DESC) AS last_kind
  FROM numbered GROUP BY client_id, sid
)"""


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message, written partitioned by sent day and read back."""
    path = work_path(spark, "messages_dedup")
    (mg.dedup_messages(_t(spark, tables_dir, "messages"))
     .withColumn("sent_day", F.to_date("sent_at"))
     .repartitionByRange("sent_day", "msg_id")
     .write.partitionBy("sent_day").parquet(path))
    return spark.read.parquet(path).select(*mg.MESSAGE_COLUMNS)


DEDUP_MESSAGES_SQL = "WITH" + UNIQUE_MESSAGES_CTE + "\nSELECT * FROM um"


def latest_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retained message of each topic."""
    return mg.latest_per_topic(_t(spark, tables_dir, "messages"))


LATEST_PER_TOPIC_SQL = "WITH" + UNIQUE_MESSAGES_CTE + """
SELECT topic, msg_id, payload, sent_at FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY sent_at DESC, msg_id DESC) AS r
  FROM um WHERE kind = 'publish' AND retain)
WHERE r = 1"""


def heartbeat_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online periods per client; 90 s of silence ends one."""
    return mg.heartbeat_sessions(_t(spark, tables_dir, "messages"))


HEARTBEAT_SESSIONS_SQL = "WITH" + SESSIONS_CTE + """
SELECT client_id, session_start, last_seen, messages FROM sessions"""


def abnormal_disconnects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions that ended without a disconnect message."""
    return mg.abnormal_disconnects(_t(spark, tables_dir, "messages"))


ABNORMAL_DISCONNECTS_SQL = "WITH" + SESSIONS_CTE + """
SELECT client_id, session_start, last_seen, last_kind FROM sessions
WHERE last_kind IS DISTINCT FROM 'disconnect'"""


def topic_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each published message delivered to every covering subscription."""
    return mg.topic_fanout(_t(spark, tables_dir, "messages"), _t(spark, tables_dir, "subscriptions"))


TOPIC_FANOUT_SQL = "WITH" + UNIQUE_MESSAGES_CTE + """
SELECT m.msg_id, s.sub_id, s.subscriber
FROM um m JOIN subscriptions s
  ON m.topic = s.topic_filter OR starts_with(m.topic, s.topic_filter || '/')
WHERE m.kind = 'publish'"""


def topic_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published messages per site and minute."""
    return mg.topic_minute_counts(_t(spark, tables_dir, "messages"))


TOPIC_MINUTE_COUNTS_SQL = "WITH" + UNIQUE_MESSAGES_CTE + """
SELECT split_part(topic, '/', 2) AS site, date_trunc('minute', sent_at) AS window_start,
       count(*)::BIGINT AS messages
FROM um WHERE kind = 'publish' GROUP BY 1, 2"""


def response_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request labelled ok, early, late, reset or omitted."""
    return mg.response_outcomes(_t(spark, tables_dir, "requests"),
                                _t(spark, tables_dir, "responses"), 2, 120, 300)


RESPONSE_OUTCOMES_SQL = """
WITH c AS (
  SELECT r.request_id, r.sent_at, s.received_at, s.code,
         row_number() OVER (PARTITION BY r.request_id ORDER BY s.received_at, s.response_id) AS rn
  FROM requests r LEFT JOIN responses s
    ON s.request_id = r.request_id AND s.received_at >= r.sent_at
   AND s.received_at <= r.sent_at + INTERVAL 300 SECOND
),
f AS (
  SELECT *, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS lat FROM c WHERE rn = 1
)
SELECT request_id,
       CASE WHEN received_at IS NULL THEN 'omitted'
            WHEN lower(trim(code)) = 'reset' THEN 'reset'
            WHEN lat < 2 THEN 'early' WHEN lat > 120 THEN 'late' ELSE 'ok' END AS outcome,
       lat AS latency_s
FROM f"""


def request_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and tail latency of answered requests per path."""
    return mg.request_latency_quantiles(_t(spark, tables_dir, "requests"),
                                        _t(spark, tables_dir, "responses"), 300)


def outcome_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per path and send day, requests and their counts of each outcome."""
    return mg.outcome_rates(_t(spark, tables_dir, "requests"),
                            _t(spark, tables_dir, "responses"), 2, 120, 300)


OUTCOME_RATES_SQL = """
WITH c AS (
  SELECT r.request_id, r.uri_path, r.sent_at, s.received_at, s.code,
         row_number() OVER (PARTITION BY r.request_id, r.uri_path, r.sent_at
                            ORDER BY s.received_at, s.response_id) AS rn
  FROM requests r LEFT JOIN responses s
    ON s.request_id = r.request_id AND s.received_at >= r.sent_at
   AND s.received_at <= r.sent_at + INTERVAL 300 SECOND
),
f AS (
  SELECT *, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS lat FROM c WHERE rn = 1
),
o AS (
  SELECT uri_path, CAST(sent_at AS DATE) AS sent_day,
         CASE WHEN received_at IS NULL THEN 'omitted'
              WHEN lower(trim(code)) = 'reset' THEN 'reset'
              WHEN lat < 2 THEN 'early' WHEN lat > 120 THEN 'late' ELSE 'ok' END AS outcome
  FROM f
)
SELECT uri_path, sent_day, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE outcome = 'ok')::BIGINT AS ok,
       count(*) FILTER (WHERE outcome = 'early')::BIGINT AS early,
       count(*) FILTER (WHERE outcome = 'late')::BIGINT AS late,
       count(*) FILTER (WHERE outcome = 'reset')::BIGINT AS reset,
       count(*) FILTER (WHERE outcome = 'omitted')::BIGINT AS omitted
FROM o GROUP BY 1, 2"""


def device_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and clock hour, how long it was online and how often its connection dropped."""
    return mg.device_availability(_t(spark, tables_dir, "messages"))


DEVICE_AVAILABILITY_SQL = "WITH" + SESSIONS_CTE + """,
grid AS (
  SELECT client_id, unnest(generate_series(date_trunc('hour', min(session_start)), date_trunc('hour', max(last_seen)),
                                           INTERVAL 1 HOUR)) AS hour_start
  FROM sessions GROUP BY client_id
)
SELECT g.client_id, g.hour_start,
       coalesce(sum(epoch_us(least(last_seen, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(session_start, hour_start)))
                FILTER (WHERE s.client_id IS NOT NULL), 0) / 1000000.0::DOUBLE AS online_s,
       count(s.client_id)::BIGINT AS sessions,
       (count(*) FILTER (WHERE s.client_id IS NOT NULL AND last_kind IS DISTINCT FROM 'disconnect'
                         AND last_seen < hour_start + INTERVAL 1 HOUR))::BIGINT AS dropped
FROM grid g LEFT JOIN sessions s
  ON s.client_id = g.client_id AND session_start < hour_start + INTERVAL 1 HOUR AND last_seen >= hour_start
GROUP BY g.client_id, g.hour_start"""
