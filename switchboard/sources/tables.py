"""Declared schemas of the input tables and their readers.

Schemas are declared, never inferred: a file that does not match fails the
read instead of silently changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from switchboard.session import table_path

_S, _L, _I, _B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
_TS, _D, _DBL = T.TimestampNTZType(), T.DateType(), T.DoubleType()


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CDR = _schema(
    ("id", _L), ("service_type", _S),
    ("calling_party_number", _S), ("called_party_number", _S),
    ("duration", _S), ("date_start_charge", _S), ("hour_id", _S),
    ("calling_number_bts", _S), ("called_number_bts", _S), ("dt_id", _S),
    ("calling_number_lac_new", _S), ("calling_number_ci_new", _S),
    ("called_number_lac_new", _S), ("called_number_ci_new", _S),
    ("received_at", _TS),
)

VOICE_CNT = _schema(
    ("row_number", _L), ("calling_party_number", _S),
    ("called_party_number", _S), ("cnt_duration", T.DecimalType(10, 2)),
    ("cnt_call", _I),
)

ID_TABLE = _schema(("number", _L))

CELLS = _schema(
    ("cell_id", _L), ("lac", _S), ("ci", _S), ("site_name", _S),
    ("lat", _DBL), ("lon", _DBL), ("band", _S), ("opened_on", _D),
)

ACCOUNTS = _schema(
    ("account_id", _L), ("msisdn", _S), ("holder_name", _S), ("city", _S),
    ("plan", _S), ("balance", T.DecimalType(12, 2)), ("version", _I),
    ("updated_at", _TS),
)

ACCOUNT_EDITS = _schema(
    ("edit_id", _L), ("account_id", _L), ("op", _S), ("source", _S),
    ("holder_name", _S), ("city", _S), ("plan", _S),
    ("balance", T.DecimalType(12, 2)), ("expected_version", _I),
    ("edit_ts", _TS),
)

MESSAGES = _schema(
    ("msg_id", _L), ("client_id", _S), ("topic", _S), ("kind", _S),
    ("qos", _I), ("retain", _B), ("payload", _S), ("sent_at", _TS),
    ("received_at", _TS),
)

SUBSCRIPTIONS = _schema(
    ("sub_id", _L), ("subscriber", _S), ("topic_filter", _S), ("qos", _I),
    ("created_at", _TS),
)

REQUESTS = _schema(
    ("request_id", _L), ("client_id", _S), ("method", _S), ("uri_path", _S),
    ("token", _S), ("sent_at", _TS),
)

RESPONSES = _schema(
    ("response_id", _L), ("request_id", _L), ("code", _S), ("received_at", _TS),
)

TICKETS = _schema(
    ("ticket_id", _L), ("msisdn", _S), ("opened_at", _TS), ("channel", _S),
    ("lang", _S), ("subject", _S), ("body", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "cdr": CDR,
    "voice_cnt": VOICE_CNT,
    "id_table": ID_TABLE,
    "cells": CELLS,
    "accounts": ACCOUNTS,
    "account_edits": ACCOUNT_EDITS,
    "messages": MESSAGES,
    "subscriptions": SUBSCRIPTIONS,
    "requests": REQUESTS,
    "responses": RESPONSES,
    "tickets": TICKETS,
}


#: Options with which Spark's CSV writer and reader give every value back: missing and empty texts stay apart, and
#: white space, quotes, commas, backslashes and line breaks stay as they are.
EXACT_CSV = {"header": "true", "quoteAll": "true", "escape": '"', "multiLine": "true", "nullValue": "\x00", "emptyValue": "",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``tables_dir`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_path(spark: SparkSession, path: str, name: str, file_format: str = "parquet",
              columns: list[str] | None = None, **options: str) -> DataFrame:
    r"""Read files at ``path`` under the declared schema of table ``name``.

    ``file_format`` and ``options`` are those of Spark's reader.  For CSV written
    with :data:`EXACT_CSV`, the same options read it back unchanged; other CSV
    needs a ``nullValue`` to keep empty texts apart from missing ones.  Formats
    that give columns by place need ``columns`` if their order is another one.
    """
    schema = SCHEMAS[name]
    if columns:
        schema = T.StructType([schema[c] for c in columns])
    return spark.read.schema(schema).format(file_format).options(**options).load(path)
