"""Streaming jobs fed file by file, with restarts, end equal to the batch jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from switchboard.operators import  messaging, network
from switchboard.sources import read_table
from switchboard.sources.tables import CDR, REQUESTS, RESPONSES
from switchboard.streaming import messages as msg_stream
from switchboard.streaming import requests as req_stream

T0 = dt.datetime(2026, 9, 10, 8, 0, 0)


def leg(i, kind, a, b, dur="30", day="20260910 ", hour="8", cell=("L", "x"), received=T0):
    norm = (kind or "").strip().upper()
    calling = cell if norm in ("MOC", "SMSMO") else (None, None)
    called = cell if norm in ("MTC", "SMSMT") else (None, None)
    return (i, kind, a, b, dur, day, hour,
            "-".join(calling) if calling[0] else None, "-".join(called) if called[0] else None,
            day.strip() if day else None, *calling, *called, received)


# Made-up call legs arriving in three drops; the third repeats the second.
DROPS = [
    [leg(1, "MOC", "a", "b"), leg(3, "GPRS", "a", "b"), leg(5, "SMSMO", "a", "c", dur="0")],
    [leg(2, "MTC", "a", "b", received=T0 + dt.timedelta(hours=1)),
     leg(1, "MOC", "a", "b", received=T0 + dt.timedelta(hours=2)),
     leg(4, " moc", "a", "d", dur="12s", day="20260904 ", received=T0 + dt.timedelta(days=1)),
     leg(6, "MTC", "a", "d", dur="12s", day="20260904 ", received=T0 + dt.timedelta(days=1)),
     leg(7, None, "x", "y", received=T0 + dt.timedelta(days=1))],
]
DROPS.append(DROPS[1])


def run_drops(spark, landing, start, drops):
    for rows in drops:
        spark.createDataFrame(rows, CDR).write.mode("append").parquet(landing)
        start().awaitTermination()


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_message_streams_equal_batch(spark, sf001, scratch_dir):
    messages = read_table(spark, sf001, "messages")
    subs = read_table(spark, sf001, "subscriptions")
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/store"
    lo, hi = messages.agg(F.min("received_at"), F.max("received_at")).first()
    cuts = [lo + (hi - lo) * i / 3 for i in range(1, 3)]
    parts = [messages.where(F.col("received_at") < cuts[0]),
             messages.where((F.col("received_at") >= cuts[0]) & (F.col("received_at") < cuts[1])),
             messages.where(F.col("received_at") >= cuts[1])]
    for part in parts:
        part.write.mode("append").parquet(landing)
        msg_stream.stream_messages(spark, landing, root, f"{scratch_dir}/ck").awaitTermination()
    log, found = msg_stream.message_log(spark, root), msg_stream.sessions(spark, root)
    for got, job in ((log, messaging.dedup_messages), (messaging.online_periods(found), messaging.heartbeat_sessions),
                     (messaging.lost_connections(found), messaging.abnormal_disconnects),
                     (msg_stream.retained_messages(spark, root), messaging.latest_per_topic),
                     (msg_stream.minute_counts(spark, root), messaging.topic_minute_counts)):
        assert rows_of(got) == rows_of(job(messages)), job.__name__
    assert rows_of(messaging.topic_fanout(log, subs)) == rows_of(messaging.topic_fanout(messages, subs))


# Made-up copies whose charge day, type or cell day changed on the way, each row in a batch of its own.
CHANGED_COPIES = [
    leg(1, "MOC", "a", "b"), leg(1, "MOC", "a", "b", day=None, received=T0 + dt.timedelta(days=2)),
    leg(2, "MTC", "a", "b", day=""), leg(2, None, "a", "b", received=T0 + dt.timedelta(days=1)),
    leg(3, "MOC", "a", "b", day=""), leg(4, "GPRS", "a", "b"),
    leg(5, "MOC", "c", "d", received=T0 + dt.timedelta(days=1)), leg(5, "MOC", "c", "d", day="20260909 "),
]


def _at(text):
    if not text:
        return None
    return dt.datetime.fromisoformat(text if "-" in text else f"2026-09-10 {text}")


def _req(i, sent):
    return (i, f"dev-{i}", "get", f"/s/{i % 3}", "00ff00ff", _at(sent))


def _rsp(i, req, code, received):
    return (i, req, code, _at(received))


# Made-up device traffic: hour-crossing replies, a reply exactly at the
# horizon and one just past it, a reply before its request was sent, two
# replies of one request, a tie on receive time, an unknown request, a NULL
# send time, and replies that land two drops before their request, one of
# them after midnight.
EXCHANGE_DROPS = [
    ([_req(1, "09:58:00"), _req(2, "09:59:59")],
     [_rsp(109, 9, "2.05", "11:00:05"), _rsp(101, 1, "2.05", "10:01:30"),
      _rsp(102, 2, "2.05", "10:00:00.500000"), _rsp(112, 12, "2.05", "2026-09-11 00:01:00")]),
    ([_req(3, "10:00:10"), _req(4, "10:10:00"), _req(5, "10:20:00"), _req(6, None),
      _req(7, "10:30:00"), _req(10, "10:40:00"), _req(11, "10:50:00")],
     [_rsp(103, 3, " 2.05", "10:00:40"), _rsp(104, 3, "RESET ", "10:00:20"),
      _rsp(105, 4, "5.03", "10:15:00"), _rsp(106, 5, "2.05", "10:25:00.000001"),
      _rsp(107, 99, "2.05", "10:30:00"), _rsp(108, 10, "2.05", "10:39:00"),
      _rsp(121, 11, "reset", "10:50:10"), _rsp(120, 11, "5.03", "10:50:10")]),
    ([_req(9, "11:00:00"), _req(12, "23:58:00")], []),
]
EXCHANGE_DROPS.append(EXCHANGE_DROPS[1])


def test_response_outcome_stream_equals_batch(spark, scratch_dir):
    req_dir, rsp_dir, root = f"{scratch_dir}/req", f"{scratch_dir}/rsp", f"{scratch_dir}/state"
    for reqs, rsps in EXCHANGE_DROPS:
        spark.createDataFrame(reqs, REQUESTS).write.mode("append").parquet(req_dir)
        spark.createDataFrame(rsps, RESPONSES).write.mode("append").parquet(rsp_dir)
        req_stream.stream_exchanges(spark, req_dir, rsp_dir, root, f"{scratch_dir}/ck").awaitTermination()
    all_reqs = spark.createDataFrame([r for d in EXCHANGE_DROPS for r in d[0]], REQUESTS)
    all_rsps = spark.createDataFrame([r for d in EXCHANGE_DROPS for r in d[1]], RESPONSES)
    got = rows_of(req_stream.current_outcomes(spark, root))
    assert got == rows_of(messaging.response_outcomes(all_reqs, all_rsps, 2, 120, 300))
    assert {r[0]: r[1] for r in got} == {
        1: "late", 2: "early", 3: "reset", 4: "late", 5: "omitted", 6: "omitted",
        7: "omitted", 9: "ok", 10: "omitted", 11: "ok", 12: "late"}
