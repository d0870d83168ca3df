"""Streaming form of the message-log jobs.

The at-least-once log arrives as a file stream.  Messages are kept once each, by
the day they were sent, and results are kept per day beside them: a late or
repeated message changes the results of its day only.  What spans days, as
sessions do, is put together from the days' results when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from switchboard.operators import messaging as mg
from switchboard.operators.arrivals import add_first_copies, store_stream
from switchboard.sources.days import DayTable, refresh_days
from switchboard.sources.tables import MESSAGES

#: The tables under the store's folder and their columns beside the day.
TABLES = {
    "log": ("msg_id long, client_id string, topic string, kind string, qos int, retain boolean, payload string, "
            "sent_at timestamp_ntz, received_at timestamp_ntz"),
    "minutes": "site string, window_start timestamp_ntz, messages long",
    "retained": "topic string, msg_id long, payload string, sent_at timestamp_ntz",
    "segments": "client_id string, first timestamp_ntz, last timestamp_ntz, n long, tail struct<kind: string, msg_id: long>",
}


def _table(spark: SparkSession, root: str, name: str) -> DayTable:
    return DayTable(spark, f"{root}/{name}", f"{TABLES[name]}, sent_day date", "sent_day")


def add_messages(batch: DataFrame, root: str) -> None:
    """Add arrived messages to the log and refresh the results of the days they were sent."""
    spark = batch.sparkSession
    day = lambda moment: F.to_date(moment).alias("sent_day")
    log = _table(spark, root, "log")
    add_first_copies(batch, log, "msg_id", F.to_date("sent_at"), lambda rows: mg.unique_messages(rows).select("*", day("sent_at")))
    refresh_days(_table(spark, root, "minutes"), log, lambda rows: mg.topic_minute_counts(rows).select("*", day("window_start")))
    refresh_days(_table(spark, root, "retained"), log, lambda rows: mg.latest_per_topic(rows).select("*", day("sent_at")))
    refresh_days(_table(spark, root, "segments"), log,
                 lambda rows: mg.session_segments(rows, F.date_trunc("hour", "sent_at")).select("*", day("first")))


def stream_messages(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keep the message log under ``root`` and its results current."""
    return store_stream(spark.readStream.schema(MESSAGES).parquet(source_dir),
                        lambda batch: add_messages(batch, root), checkpoint, available_now)


def message_log(spark: SparkSession, root: str) -> DataFrame:
    """Every message so far, once: the input of any job in ``operators.messaging``."""
    return _table(spark, root, "log").read().select(*mg.MESSAGE_COLUMNS)


def minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Published messages so far per site and minute."""
    return _table(spark, root, "minutes").read().drop("sent_day")


def retained_messages(spark: SparkSession, root: str) -> DataFrame:
    """The retained message of each topic: the newest of its days' newest."""
    newest = F.max_by(F.struct("msg_id", "payload", "sent_at"), F.struct("sent_at", "msg_id")).alias("m")
    return _table(spark, root, "retained").read().groupBy("topic").agg(newest).select("topic", "m.*")


def sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions so far, stitched from the segments of each hour."""
    return mg.stitch_sessions(_table(spark, root, "segments").read())
