"""Call records to edges, and same-cell traffic.

Every function takes the raw call-record table (``cdr`` schema) and returns a
lazy DataFrame.  Each starts from :func:`unique_legs` over only the columns
it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.functions import SMS_TYPES, VOICE_TYPES, total_seconds
from switchboard.operators.legs import unique_legs

CALLER, CALLEE = "calling_party_number", "called_party_number"


def _totals(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(total_seconds(F.col("dur")).alias("cnt_duration"),
                                 F.count(F.lit(1)).alias("cnt_call"))


def voice_edges(cdr: DataFrame) -> DataFrame:
    """Voice legs with a positive duration summed per pair and leg type; the
    type is then dropped and identical rows removed, so a pair keeps two rows
    when its originating and terminating totals differ."""
    legs = unique_legs(cdr, ["service_type", CALLER, CALLEE, "duration"])
    per_type = _totals(legs.where(F.col("kind").isin(*VOICE_TYPES) & (F.col("dur") > 0)),
                       [CALLER, CALLEE, "kind"])
    return per_type.select(CALLER, CALLEE, "cnt_duration", "cnt_call").distinct()


def collapsed_voice_legs(cdr: DataFrame, where: F.Column | None = None) -> DataFrame:
    """Voice legs collapsed on numbers, parsed duration, charge day text and
    hour value, whatever their type; only positive durations are kept.

    The originating and terminating legs of one call collapse into one row.
    ``where`` restricts the legs (after de-duplication by id) and may use the
    typed columns ``kind``, ``dur``, ``day`` and ``hour``.
    """
    legs = unique_legs(cdr, ["service_type", CALLER, CALLEE, "duration",
                             "date_start_charge", "hour_id"])
    if where is not None:
        legs = legs.where(where)
    return (legs.where(F.col("kind").isin(*VOICE_TYPES))
            .select(CALLER, CALLEE, "dur",
                    F.trim("date_start_charge").alias("day_text"), "day", "hour")
            .dropDuplicates([CALLER, CALLEE, "dur", "day_text", "hour"])
            .where(F.col("dur") > 0))


def voice_edges_dedup(cdr: DataFrame) -> DataFrame:
    """One row per pair: total duration and number of distinct calls."""
    calls = collapsed_voice_legs(cdr)
    return _totals(calls, [CALLER, CALLEE])


def sms_edges(cdr: DataFrame) -> DataFrame:
    """SMS legs counted per pair and leg type; type dropped, identical rows removed."""
    legs = unique_legs(cdr, ["service_type", CALLER, CALLEE])
    return (legs.where(F.col("kind").isin(*SMS_TYPES))
            .groupBy(CALLER, CALLEE, "kind").agg(F.count(F.lit(1)).alias("cnt_sms"))
            .select(CALLER, CALLEE, "cnt_sms")
            .distinct())


def earliest_records(cdr: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` records by trimmed charge-date text (NULL first), then id."""
    legs = unique_legs(cdr, [CALLER, CALLEE, "date_start_charge"])
    return (legs.orderBy(F.trim("date_start_charge").asc_nulls_first(), F.col("id").asc())
            .limit(n)
            .select(CALLER, CALLEE, "date_start_charge"))


_CELL_COLUMNS = [CALLER, CALLEE, "dt_id", "hour_id", "service_type",
                 "calling_number_lac_new", "calling_number_ci_new",
                 "called_number_lac_new", "called_number_ci_new"]


def same_cell_counts(legs: DataFrame, originating: str, terminating: str, name: str,
                     by: tuple[str, ...] = ()) -> DataFrame:
    """Count originating legs that have a terminating leg with equal numbers,
    dt_id and hour whose called cell is the originating leg's calling cell.

    ``legs`` hold one row per id with ``kind`` and ``hour``; ``by`` adds
    grouping columns (such as dt_id) in front of the cell columns.
    """
    keys = [CALLER, CALLEE, "dt_id", "hour", "lac", "ci"]
    starts = F.col("kind") == originating
    own_cell = lambda part: F.when(starts, F.col(f"calling_number_{part}_new")).otherwise(F.col(f"called_number_{part}_new")).alias(part)
    # One pass over both kinds of legs: those with equal keys meet in one group,
    # which counts if it has a terminating leg.
    met = (legs.where(F.col("kind").isin(originating, terminating))
           .select(*keys[:4], own_cell("lac"), own_cell("ci"), starts.alias("starts")).dropna(subset=keys)
           .groupBy(*keys).agg(F.count_if("starts").alias("started"), F.bool_or(~F.col("starts")).alias("ended")))
    matched = met.where("started > 0 AND ended")
    return (matched.groupBy(*by, "lac", "ci").agg(F.sum("started").alias(name))
            .select(*by, F.col("lac").alias("calling_number_lac_new"),
                    F.col("ci").alias("calling_number_ci_new"), name))


def _same_cell(cdr: DataFrame, originating: str, terminating: str, name: str) -> DataFrame:
    return same_cell_counts(unique_legs(cdr, _CELL_COLUMNS), originating, terminating, name)


def same_cell_calls(cdr: DataFrame) -> DataFrame:
    """Per calling cell, originating voice legs whose terminating leg ended in that cell."""
    return _same_cell(cdr, "MOC", "MTC", "call_isd_cnt")


def same_cell_sms(cdr: DataFrame) -> DataFrame:
    """Per calling cell, originating SMS legs delivered in that same cell."""
    return _same_cell(cdr, "SMSMO", "SMSMT", "msg_isd_cnt")


def sms_pairs(cdr: DataFrame) -> DataFrame:
    """One row per non-NULL pair with at least one SMS leg, and its number of
    SMS legs: the SMS network as an edge table."""
    legs = unique_legs(cdr, ["service_type", CALLER, CALLEE])
    return (legs.where(F.col("kind").isin(*SMS_TYPES))
            .dropna(subset=[CALLER, CALLEE])
            .groupBy(CALLER, CALLEE).agg(F.count(F.lit(1)).alias("cnt_sms")))


def cell_reach(cdr: DataFrame) -> DataFrame:
    """Per calling cell: the distinct callers with an originating voice leg
    there, and how many unordered pairs of those callers call each other
    (each has a positive-duration voice leg to the other, in any cell).

    The mutual pairs are found once over the whole network and then joined
    to cell membership at both ends, so the work grows with mutual pairs
    times cells per number; a crowded cell never pairs up its callers.
    """
    legs = unique_legs(cdr, ["service_type", CALLER, CALLEE, "duration",
                             "calling_number_lac_new", "calling_number_ci_new"])
    members = (legs.where(F.col("kind") == "MOC")
               .select(F.col("calling_number_lac_new").alias("lac"),
                       F.col("calling_number_ci_new").alias("ci"), F.col(CALLER).alias("a"))
               .dropna().distinct())
    calls = (legs.where(F.col("kind").isin(*VOICE_TYPES) & (F.col("dur") > 0))
             .select(F.col(CALLER).alias("a"), F.col(CALLEE).alias("b")).dropna().distinct())
    called_back = calls.select(F.col("b").alias("a"), F.col("a").alias("b"))
    mutual = calls.where(F.col("a") < F.col("b")).join(called_back, ["a", "b"], "left_semi")
    in_cell = (mutual.join(members, "a")
               .join(members.withColumnRenamed("a", "b"), ["lac", "ci", "b"], "left_semi")
               .groupBy("lac", "ci").agg(F.count(F.lit(1)).alias("mutual_pairs")))
    callers = members.groupBy("lac", "ci").agg(F.count(F.lit(1)).alias("callers"))
    return (callers.join(in_cell, ["lac", "ci"], "left")
            .select(F.col("lac").alias("calling_number_lac_new"),
                    F.col("ci").alias("calling_number_ci_new"), "callers",
                    F.coalesce("mutual_pairs", F.lit(0)).alias("mutual_pairs")))
