"""Streaming form of the request outcomes.

Requests and responses arrive as two file streams, read as one stream whose
rows name their side.  Each side is kept by day.  Outcomes are kept by the day
of the request, and only days that a new request or response can change are
worked out again, so a day's counts settle as late replies arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from switchboard.operators import messaging as mg
from switchboard.operators.arrivals import store_stream
from switchboard.sources.days import DayTable, distinct_days, refresh_days
from switchboard.sources.tables import REQUESTS, RESPONSES

#: The column that dates each table's rows, and its columns beside the day.
TABLES = {
    "requests": "request_id long, client_id string, method string, uri_path string, token string, sent_at timestamp_ntz",
    "responses": "response_id long, request_id long, code string, received_at timestamp_ntz",
    "outcomes": "request_id long, outcome string, latency_s double, uri_path string, sent_at timestamp_ntz",
    "rates": "uri_path string, requests long, ok long, early long, late long, reset long, omitted long",
}


def _table(spark: SparkSession, root: str, name: str) -> DayTable:
    return DayTable(spark, f"{root}/{name}", f"{TABLES[name]}, day date", "day")


def exchange_stream(spark: SparkSession, requests_dir: str, responses_dir: str) -> DataFrame:
    """Both sides as one stream; a row holds either a request or a response."""
    req = spark.readStream.schema(REQUESTS).parquet(requests_dir)
    rsp = spark.readStream.schema(RESPONSES).parquet(responses_dir)
    return req.select(F.struct("*").alias("request")).unionByName(
        rsp.select(F.struct("*").alias("response")), allowMissingColumns=True)


def _refresh_outcomes(spark: SparkSession, root: str) -> None:
    """Work out the outcomes of the days on which a changed request was sent or a changed response may have been awaited."""
    requests, responses, outcomes = (_table(spark, root, name) for name in ("requests", "responses", "outcomes"))
    written, now = outcomes.writes(), [len(requests.writes()), len(responses.writes())]
    done = written[-1]["source"] if written else [0, 0]
    if done == now:
        return
    one_day, answered = dt.timedelta(days=1), responses.days_since(done[1])
    days = requests.days_since(done[0]) | answered | {d - one_day for d in answered if d}
    replies = responses.read(days | {d + one_day for d in days if d}, now[1])
    found = mg.response_outcomes(requests.read(days, now[0]), replies, keep=("uri_path", "sent_at"))
    outcomes.replace(found.withColumn("day", F.to_date("sent_at")), days, source=now)


def add_exchanges(spark: SparkSession, root: str, batch: DataFrame) -> None:
    """Add arrived requests and responses, each different row once, and refresh the outcomes they change."""
    for side, moment in (("request", "sent_at"), ("response", "received_at")):
        table = _table(spark, root, f"{side}s")
        rows = batch.where(F.col(side).isNotNull()).select(f"{side}.*").withColumn("day", F.to_date(moment))
        if days := distinct_days(rows, "day"):
            table.replace(table.read(days).unionByName(rows).distinct(), days)
    _refresh_outcomes(spark, root)
    refresh_days(_table(spark, root, "rates"), _table(spark, root, "outcomes"),
                 lambda outcomes: mg.rates_of(outcomes).withColumnRenamed("sent_day", "day"))


def stream_exchanges(spark: SparkSession, requests_dir: str, responses_dir: str, root: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep requests, responses, outcomes and daily rates under ``root`` current."""
    return store_stream(exchange_stream(spark, requests_dir, responses_dir),
                        lambda batch: add_exchanges(spark, root, batch), checkpoint, available_now)


def current_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The outcome of every request seen so far."""
    return _table(spark, root, "outcomes").read().select("request_id", "outcome", "latency_s")


def current_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per path and send day, requests so far and how many ended in each outcome."""
    return _table(spark, root, "rates").read().select("uri_path", F.col("day").alias("sent_day"), "requests", *mg.OUTCOMES)
