"""Analytics over the publish/subscribe message log and device requests.

Batch forms over whole tables; :mod:`switchboard.streaming.messages` runs the
incremental forms whose final results equal these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchboard.operators.legs import first_copies

MESSAGE_COLUMNS = ["msg_id", "client_id", "topic", "kind", "qos", "retain", "payload",
                   "sent_at", "received_at"]
SESSION_GAP_SECONDS = 90


def unique_messages(messages: DataFrame, columns=None) -> DataFrame:
    """One row per msg_id: the copy received first."""
    cols = columns or [c for c in MESSAGE_COLUMNS if c not in ("msg_id", "received_at")]
    return first_copies(messages, cols, key="msg_id", order="received_at")


def dedup_messages(messages: DataFrame) -> DataFrame:
    return unique_messages(messages).select(*MESSAGE_COLUMNS)


def latest_per_topic(messages: DataFrame) -> DataFrame:
    """The retained message of each topic: the newest retained publish
    (greatest sent_at, then msg_id)."""
    pubs = unique_messages(messages, ["topic", "kind", "retain", "payload", "sent_at"])
    newest = F.max_by(F.struct("msg_id", "payload", "sent_at"), F.struct("sent_at", "msg_id"))
    return (pubs.where((F.col("kind") == "publish") & F.col("retain"))
            .groupBy("topic").agg(newest.alias("m"))
            .select("topic", "m.msg_id", "m.payload", "m.sent_at"))


def _seconds_between(a: F.Column, b: F.Column) -> F.Column:
    return F.timestamp_diff("MICROSECOND", a, b) / F.lit(1_000_000.0)


def session_segments(msgs: DataFrame, chunk: F.Column,
                     gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of unique messages within (client, chunk) segments.

    ``msgs`` has msg_id, client_id, kind and sent_at.  Returns one row per
    segment: client_id, chunk, first, last, n and tail (kind and msg_id of
    the segment's last message).
    """
    msgs = msgs.withColumn("chunk", chunk)
    w = Window.partitionBy("client_id", "chunk").orderBy("sent_at", "msg_id")
    gap = _seconds_between(F.lag("sent_at").over(w), F.col("sent_at"))
    starts = F.when(gap.isNull() | (gap >= gap_seconds), 1).otherwise(0)
    return (msgs.withColumn("_new", starts)
            .withColumn("_seg", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("client_id", "chunk", "_seg")
            .agg(F.min("sent_at").alias("first"), F.max("sent_at").alias("last"),
                 F.count(F.lit(1)).alias("n"),
                 F.max_by(F.struct("kind", "msg_id"), F.struct("sent_at", "msg_id")).alias("tail"))
            .drop("_seg"))


def stitch_sessions(segments: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Join consecutive segments of a client whose gap is below ``gap_seconds``.

    Returns client_id, session_start, last_seen, messages and last_kind.
    """
    w = Window.partitionBy("client_id").orderBy("first", "last")
    gap = _seconds_between(F.lag("last").over(w), F.col("first"))
    starts = F.when(gap.isNull() | (gap >= gap_seconds), 1).otherwise(0)
    return (segments.withColumn("_new", starts)
            .withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("client_id", "_sid")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("last_seen"),
                 F.sum("n").cast("long").alias("messages"),
                 F.max_by(F.col("tail.kind"), F.struct("last", F.col("tail.msg_id"))).alias("last_kind"))
            .drop("_sid"))


def sessions(messages: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per client, periods without a silence of ``gap_seconds`` or more.

    Returns client_id, session_start, last_seen, messages and last_kind (the
    kind of the message with the greatest sent_at, then msg_id).

    Two passes keep a very busy client from landing in one task: messages
    are first sessionised within (client, hour) segments, then the segments
    -- far fewer rows -- are stitched per client wherever the gap across an
    hour boundary is shorter than ``gap_seconds``.
    """
    msgs = unique_messages(messages, ["client_id", "kind", "sent_at"])
    segments = session_segments(msgs, F.date_trunc("hour", "sent_at"), gap_seconds)
    return stitch_sessions(segments, gap_seconds)


def heartbeat_sessions(messages: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    return online_periods(sessions(messages, gap_seconds))


def online_periods(found: DataFrame) -> DataFrame:
    return found.select("client_id", "session_start", "last_seen", "messages")


def abnormal_disconnects(messages: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions whose last message is not a disconnect, as a will message
    would announce them."""
    return lost_connections(sessions(messages, gap_seconds))


def lost_connections(found: DataFrame) -> DataFrame:
    return (found.where(~F.coalesce(F.col("last_kind") == "disconnect", F.lit(False)))
            .select("client_id", "session_start", "last_seen", "last_kind"))


def topic_prefixes(topic: F.Column) -> F.Column:
    """Every prefix of a topic's '/'-separated levels, the topic included."""
    levels = F.split(topic, "/")
    return F.transform(F.sequence(F.lit(1), F.size(levels)),
                       lambda i: F.array_join(F.slice(levels, 1, i), "/"))


def topic_fanout(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One row per published message and subscription whose filter is the
    topic or a prefix of its levels.

    Each message is exploded into its topic prefixes (a handful per topic)
    and equi-joined with the filters, instead of comparing every message
    with every subscription.
    """
    pubs = unique_messages(messages, ["topic", "kind"]).where(F.col("kind") == "publish")
    keys = pubs.select("msg_id", F.explode(topic_prefixes(F.col("topic"))).alias("topic_filter"))
    return (keys.join(subscriptions.select("sub_id", "subscriber", "topic_filter"), "topic_filter")
            .select("msg_id", "sub_id", "subscriber"))


def topic_minute_counts(messages: DataFrame) -> DataFrame:
    """Published messages per site (second topic level) and minute of send time."""
    pubs = unique_messages(messages, ["topic", "kind", "sent_at"]).where(F.col("kind") == "publish")
    return (pubs.groupBy(F.split_part("topic", F.lit("/"), F.lit(2)).alias("site"),
                         F.window("sent_at", "1 minute").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("messages")))


def matched_responses(requests: DataFrame, responses: DataFrame,
                      horizon_seconds: int = 300) -> DataFrame:
    """Per request, the first response (by received_at, then response_id)
    received within ``horizon_seconds`` of sending; requests without one
    keep NULLs."""
    r = requests.select("request_id", "uri_path", "sent_at")
    s = responses.select("request_id", "response_id", "code", F.col("received_at").alias("rcv"))
    cond = ((r["request_id"] == s["request_id"]) & (s["rcv"] >= r["sent_at"])
            & (s["rcv"] <= r["sent_at"] + F.make_dt_interval(secs=F.lit(horizon_seconds))))
    first = F.min(F.struct("rcv", "response_id", "code"))
    return (r.join(s, cond, "left").drop(s["request_id"])
            .groupBy("request_id", "uri_path", "sent_at").agg(first.alias("f"))
            .select("request_id", "uri_path", "sent_at",
                    F.col("f.rcv").alias("received_at"), F.col("f.code").alias("code")))


def response_outcomes(requests: DataFrame, responses: DataFrame, earliest: float = 2,
                      latest: float = 120, horizon: int = 300,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Label each request ok, early, late, reset or omitted.

    ``keep`` names request columns (``uri_path``, ``sent_at``) to carry
    along after the three result columns.
    """
    m = matched_responses(requests, responses, horizon)
    latency = _seconds_between(F.col("sent_at"), F.col("received_at"))
    outcome = (F.when(F.col("received_at").isNull(), "omitted")
               .when(F.lower(F.trim("code")) == "reset", "reset")
               .when(latency < earliest, "early")
               .when(latency > latest, "late")
               .otherwise("ok"))
    return m.select("request_id", outcome.alias("outcome"), latency.alias("latency_s"), *keep)


def request_latency_quantiles(requests: DataFrame, responses: DataFrame,
                              horizon: int = 300, accuracy: int = 10_000) -> DataFrame:
    """Per path: answered requests and approximate p50, p95, p99 latency.

    ``percentile_approx`` keeps a bounded summary per path, merged across
    tasks, so a busy path never needs its latencies sorted in one place; the
    rank error is at most 1/accuracy of the path's count.
    """
    m = matched_responses(requests, responses, horizon).where(F.col("received_at").isNotNull())
    latency = _seconds_between(F.col("sent_at"), F.col("received_at"))
    q = F.percentile_approx(latency, [0.5, 0.95, 0.99], accuracy)
    return (m.groupBy("uri_path").agg(F.count(F.lit(1)).alias("answered"), q.alias("q"))
            .select("uri_path", "answered", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")))


OUTCOMES = ("ok", "early", "late", "reset", "omitted")


def outcome_rates(requests: DataFrame, responses: DataFrame, earliest: float = 2,
                  latest: float = 120, horizon: int = 300) -> DataFrame:
    """Per path and send day: requests and how many ended in each outcome.

    The counts are plain conditional counts, combined map-side before the
    shuffle, so a busy path never gathers its requests in one task.
    """
    return rates_of(response_outcomes(requests, responses, earliest, latest, horizon, keep=("uri_path", "sent_at")))


def rates_of(outcomes: DataFrame) -> DataFrame:
    return (outcomes.groupBy("uri_path", F.to_date("sent_at").alias("sent_day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 *[F.count_if(F.col("outcome") == k).alias(k) for k in OUTCOMES]))


def device_availability(messages: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per client and clock hour: seconds online, sessions and dropped
    connections, for every hour from its first message to its last.

    Sessions are split at full hours.  The empty hours come from each client's
    first and last hour alone, so no message is read twice.
    """
    found = sessions(messages, gap_seconds)
    hour, one_hour = lambda c: F.date_trunc("hour", c).cast("timestamp_ntz"), F.expr("INTERVAL '1' HOUR")
    hours_between = lambda first, last: F.explode(F.sequence(hour(first), hour(last), one_hour)).alias("hour_start")
    split = found.select("client_id", "session_start", "last_seen", "last_kind", hours_between("session_start", "last_seen"))
    online = F.timestamp_diff("MICROSECOND", F.greatest("session_start", "hour_start"), F.least(F.col("last_seen"), F.col("hour_start") + one_hour))
    dropped = ~F.coalesce(F.col("last_kind") == "disconnect", F.lit(False)) & (hour("last_seen") == F.col("hour_start"))
    no = F.lit(0).cast("long")
    used = split.select("client_id", "hour_start", online.alias("online"), F.lit(1).alias("session"), F.when(dropped, 1).otherwise(0).alias("dropped"))
    empty = (found.groupBy("client_id").agg(F.min("session_start").alias("first"), F.max("last_seen").alias("last"))
             .select("client_id", hours_between("first", "last"), no.alias("online"), F.lit(0).alias("session"), F.lit(0).alias("dropped")))
    return (used.unionByName(empty).groupBy("client_id", "hour_start")
            .agg((F.sum("online") / 1_000_000.0).alias("online_s"), F.sum("session").alias("sessions"), F.sum("dropped").alias("dropped")))
