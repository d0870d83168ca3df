"""Streaming ingest of call legs and the results kept current from them.

Raw legs arrive as files.  Every micro-batch updates the stored legs, the daily
call totals and, if wanted, the contact profiles (:mod:`switchboard.operators.daily`):
a leg that comes days late changes its day only, and a re-delivered copy is
recognised whatever else has changed in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from switchboard.operators import daily, records
from switchboard.operators.arrivals import store_stream
from switchboard.operators.leg_table import stored_legs
from switchboard.sources.tables import CDR


def leg_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw legs arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(CDR)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def stream_legs(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                available_now: bool = True, with_profiles: bool = False) -> StreamingQuery:
    """Keep the tables under ``root`` current; :mod:`.leg_table` and :mod:`.daily` read them."""
    def update(batch: DataFrame) -> None:
        daily.upsert_batch(spark, root, batch)
        if with_profiles:
            daily.refresh_profiles(spark, root)

    return store_stream(leg_stream(spark, source_dir), update, checkpoint, available_now)


def same_cell_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current same-cell call counts per calling cell."""
    return records.same_cell_calls(stored_legs(spark, root))
