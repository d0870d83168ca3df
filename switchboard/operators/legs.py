"""One row per call-record id, and the typed columns derived from raw legs.

The switch re-delivers records: a later copy carries the same id.  Every
job counts an id once, as the copy received first.  The de-duplication is a
single aggregation keyed on id (partial aggregation on the map side, one
shuffle) over only the columns a job needs, so the scan stays pruned.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard import functions as sf

RAW_COLUMNS = (
    "service_type", "calling_party_number", "called_party_number", "duration",
    "date_start_charge", "hour_id", "calling_number_bts", "called_number_bts",
    "dt_id", "calling_number_lac_new", "calling_number_ci_new",
    "called_number_lac_new", "called_number_ci_new",
)


def first_copies(cdr: DataFrame, columns: Iterable[str] = RAW_COLUMNS,
                 key: str = "id", order: str = "received_at") -> DataFrame:
    """Keep, per ``key``, the copy with the smallest ``order`` value.

    Copies with equal ``key`` and ``order`` are identical, so the minimum of
    the struct (``order`` first) picks one well-defined copy.  Returns
    ``key``, ``order`` and ``columns``.
    """
    cols = [c for c in columns if c not in (key, order)]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in cols])).alias("_first")
    return (cdr.select(key, order, *cols)
            .groupBy(key).agg(first)
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in [order, *cols]]))


def unique_legs(cdr: DataFrame, columns: Iterable[str] = RAW_COLUMNS) -> DataFrame:
    """First copies of each id with the typed helper columns added.

    Adds ``kind`` (normalised service type), ``dur`` (parsed duration in
    seconds), ``day`` (charge date) and ``hour`` when their source
    columns are requested.

    ``cdr`` may also be the stored table (:func:`.leg_table.stored_legs`), which
    has unique ids and typed columns already, or its typed columns alone; a filter on ``day`` then reads
    only the folders of those days.  It holds known service types only.
    """
    cols = list(columns)
    if "charge_date" in cdr.columns:
        return cdr.select("id", "received_at", *(c for c in cols if c in cdr.columns and c != "service_type"), F.col("service_type").alias("kind"),
                          F.col("duration_s").alias("dur"), F.col("charge_date").alias("day"), "hour")
    legs = first_copies(cdr, cols)
    extra = {}
    if "service_type" in cols:
        extra["kind"] = sf.service_type("service_type")
    if "duration" in cols:
        extra["dur"] = sf.duration_seconds("duration")
    if "date_start_charge" in cols:
        extra["day"] = sf.charge_date("date_start_charge")
    if "hour_id" in cols:
        extra["hour"] = sf.hour_value("hour_id")
    return legs.withColumns(extra) if extra else legs
