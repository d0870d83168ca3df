"""Relational reports over call records, cells, tickets and accounts.

Each function takes raw input DataFrames and returns a lazy DataFrame.  Call
records are first reduced to one row per id (:func:`unique_legs`) over only
the columns the report reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard import functions as sf
from switchboard.functions import KNOWN_TYPES, ORIGINATING_TYPES, SMS_TYPES, VOICE_TYPES
from switchboard.operators.legs import unique_legs
from switchboard.operators.records import same_cell_calls, same_cell_sms

CALLER, CALLEE = "calling_party_number", "called_party_number"


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


def _positive_seconds(condition) -> F.Column:
    return sf.total_seconds(F.when(condition, F.col("dur")))


def missing_cell_counts(cdr: DataFrame) -> DataFrame:
    """Per known leg type: legs, legs missing their own side's cell code,
    legs missing their own side's station."""
    legs = unique_legs(cdr, ["service_type", "calling_number_lac_new", "calling_number_ci_new",
                             "called_number_lac_new", "called_number_ci_new",
                             "calling_number_bts", "called_number_bts"])
    kind = F.col("kind")
    lac = sf.own_side(kind, F.col("calling_number_lac_new"), F.col("called_number_lac_new"))
    ci = sf.own_side(kind, F.col("calling_number_ci_new"), F.col("called_number_ci_new"))
    bts = sf.own_side(kind, F.col("calling_number_bts"), F.col("called_number_bts"))
    return (legs.where(kind.isin(*KNOWN_TYPES))
            .groupBy(kind.alias("service_type"))
            .agg(_count("legs"),
                 F.count_if(lac.isNull() | ci.isNull()).alias("without_cell"),
                 F.count_if(bts.isNull()).alias("without_station")))


def station_cell_mismatch(cdr: DataFrame) -> DataFrame:
    """Per known leg type: legs, legs whose own-side station and cell columns
    are all set, and those whose station label is not ``lac-ci``."""
    legs = unique_legs(cdr, ["service_type", "calling_number_lac_new", "calling_number_ci_new",
                             "called_number_lac_new", "called_number_ci_new",
                             "calling_number_bts", "called_number_bts"])
    kind = F.col("kind")
    lac = sf.own_side(kind, F.col("calling_number_lac_new"), F.col("called_number_lac_new"))
    ci = sf.own_side(kind, F.col("calling_number_ci_new"), F.col("called_number_ci_new"))
    bts = sf.own_side(kind, F.col("calling_number_bts"), F.col("called_number_bts"))
    checked = bts.isNotNull() & lac.isNotNull() & ci.isNotNull()
    return (legs.where(kind.isin(*KNOWN_TYPES))
            .groupBy(kind.alias("service_type"))
            .agg(_count("legs"), F.count_if(checked).alias("checked"),
                 F.count_if(checked & (bts != F.concat(lac, F.lit("-"), ci))).alias("mismatched")))


def number_pattern_search(cdr: DataFrame, pattern: str) -> DataFrame:
    """Called numbers matching a LIKE pattern ('%' any run, '_' one
    character, anything else itself), with their leg counts over all service
    types."""
    legs = unique_legs(cdr, [CALLEE])
    return (legs.where(F.col(CALLEE).like(pattern.replace("\\", "\\\\")))
            .groupBy(CALLEE).agg(_count("legs")))


def daily_traffic(cdr: DataFrame, day: dt.date) -> DataFrame:
    """Legs per hour and normalised service type on one charge day."""
    legs = unique_legs(cdr, ["service_type", "date_start_charge", "hour_id"])
    return (legs.where(F.col("day") == F.lit(day))
            .groupBy("hour", F.col("kind").alias("service_type")).agg(_count("legs")))


def monthly_usage(cdr: DataFrame, year: int, month: int) -> DataFrame:
    """Per calling number: calls made with a positive duration, their seconds,
    and messages sent, in one calendar month.  Terminating legs never count."""
    first = dt.date(year, month, 1)
    last = (dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1))
    legs = unique_legs(cdr, ["service_type", CALLER, "duration", "date_start_charge"])
    kind, dur = F.col("kind"), F.col("dur")
    voice = (kind == "MOC") & (dur > 0)
    return (legs.where(F.col("day").between(F.lit(first), F.lit(last))
                       & F.col(CALLER).isNotNull() & kind.isin(*ORIGINATING_TYPES))
            .groupBy(CALLER)
            .agg(F.count_if(voice).alias("moc_calls"),
                 _positive_seconds(voice).alias("moc_seconds"),
                 F.count_if(kind == "SMSMO").alias("sms_sent")))


def subscriber_activity(cdr: DataFrame) -> DataFrame:
    """Per calling number: legs, legs with a duration, distinct callees,
    active charge days and voice seconds of originating calls.

    Legs are first rolled up per callee and day, so the distinct counts see
    one row for each instead of every leg.
    """
    legs = unique_legs(cdr, ["service_type", CALLER, CALLEE, "duration", "date_start_charge"])
    voice = (F.col("kind") == "MOC") & (F.col("dur") > 0)
    daily = (legs.where(F.col(CALLER).isNotNull())
             .groupBy(CALLER, CALLEE, "day")
             .agg(_count("n"), F.count("duration").alias("n_duration"),
                  _positive_seconds(voice).alias("secs")))
    return (daily.groupBy(CALLER)
            .agg(F.sum("n").alias("legs"),
                 F.sum("n_duration").alias("legs_with_duration"),
                 F.count_distinct(CALLEE).alias("distinct_callees"),
                 F.count_distinct("day").alias("active_days"),
                 sf.total_seconds(F.col("secs")).alias("voice_seconds")))


def cell_hour_grid(cells: DataFrame, cdr: DataFrame) -> DataFrame:
    """Originating legs per inventory cell and hour of day, zeros included.

    The grid is generated from the cell inventory (cells x 24 hours), and the
    leg counts are aggregated before the join, so the join carries one row
    per cell-hour rather than one per leg.
    """
    grid = (cells.select("lac", "ci").distinct()
            .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))))
    legs = unique_legs(cdr, ["service_type", "hour_id", "calling_number_lac_new",
                             "calling_number_ci_new"])
    counts = (legs.where(F.col("kind").isin(*ORIGINATING_TYPES))
              .groupBy(F.col("calling_number_lac_new").alias("lac"),
                       F.col("calling_number_ci_new").alias("ci"), "hour")
              .agg(_count("legs")))
    return (grid.join(counts, ["lac", "ci", "hour"], "left")
            .select("lac", "ci", "hour", F.coalesce("legs", F.lit(0)).alias("legs")))


def contact_union(cdr: DataFrame) -> DataFrame:
    """Every pair in contact by voice (positive duration) or SMS, with the
    channels used and leg counts of each."""
    legs = unique_legs(cdr, ["service_type", CALLER, CALLEE, "duration"])
    voice = F.col("kind").isin(*VOICE_TYPES) & (F.col("dur") > 0)
    sms = F.col("kind").isin(*SMS_TYPES)
    return (legs.where(F.col(CALLER).isNotNull() & F.col(CALLEE).isNotNull() & (voice | sms))
            .groupBy(CALLER, CALLEE)
            .agg(F.count_if(voice).alias("voice_legs"), F.count_if(sms).alias("sms_legs"))
            .select(CALLER, CALLEE, (F.col("voice_legs") > 0).alias("has_voice"),
                    (F.col("sms_legs") > 0).alias("has_sms"), "voice_legs", "sms_legs"))


def top_callees(cdr: DataFrame, k: int) -> DataFrame:
    """The ``k`` most called numbers by legs, ranked; ties by number."""
    legs = unique_legs(cdr, [CALLEE])
    order = [F.col("legs").desc(), F.col(CALLEE).asc()]
    head = (legs.where(F.col(CALLEE).isNotNull())
            .groupBy(CALLEE).agg(_count("legs"))
            .orderBy(*order).limit(k))
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                       CALLEE, "legs")


def ticket_call_context(tickets: DataFrame, cdr: DataFrame, days: int = 7) -> DataFrame:
    """Per ticket with a number: originating calls of that number in the
    ``days`` charge days before the ticket's day.

    Legs are first rolled up per (number, day), so the range join carries at
    most one row per subscriber-day instead of every leg.
    """
    legs = unique_legs(cdr, ["service_type", CALLER, "duration", "date_start_charge"])
    dur = F.col("dur")
    daily = (legs.where((F.col("kind") == "MOC") & F.col(CALLER).isNotNull()
                        & F.col("day").isNotNull())
             .groupBy(CALLER, "day")
             .agg(_count("n"),
                  F.count_if(dur.isNull() | (dur <= 0)).alias("n_zero"),
                  _positive_seconds(dur > 0).alias("secs")))
    t = (tickets.where(F.col("msisdn").isNotNull())
         .select("ticket_id", "msisdn", F.to_date("opened_at").alias("opened_day")))
    cond = ((t["msisdn"] == daily[CALLER])
            & (daily["day"] >= F.date_sub(t["opened_day"], days))
            & (daily["day"] < t["opened_day"]))
    return (t.join(daily, cond, "left")
            .groupBy("ticket_id")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("moc_legs"),
                 F.coalesce(F.sum("n_zero"), F.lit(0)).cast("long").alias("zero_duration_legs"),
                 sf.total_seconds(F.col("secs")).alias("moc_seconds")))


QUALITY_ISSUES = ("unknown_service_type", "null_number", "unparsed_duration",
                  "negative_duration", "bad_charge_date", "bad_hour", "padded_hour",
                  "redelivered", "late_arrival")


def cdr_quality_report(cdr: DataFrame) -> DataFrame:
    """One row per defect kind with the number of raw rows (copies included)
    showing it; all kinds are always present."""
    kind = sf.service_type("service_type")
    dur_text = F.trim("duration")
    is_number = sf.duration_is_decimal("duration")
    day = sf.charge_date("date_start_charge")
    late = F.col("received_at") >= F.date_add(day, 2).cast("timestamp_ntz")
    counts = cdr.agg(
        F.count_if(~F.coalesce(kind.isin(*KNOWN_TYPES), F.lit(False))).alias("unknown_service_type"),
        F.count_if(F.col(CALLER).isNull() | F.col(CALLEE).isNull()).alias("null_number"),
        F.count_if(F.col("duration").isNotNull() & ~is_number).alias("unparsed_duration"),
        F.count_if(is_number & (sf.duration_seconds("duration") < 0)).alias("negative_duration"),
        F.count_if(day.isNull()).alias("bad_charge_date"),
        F.count_if(sf.hour_value("hour_id").isNull()).alias("bad_hour"),
        F.count_if(F.col("hour_id").rlike(r"^0[0-9]$")).alias("padded_hour"),
        (F.count(F.lit(1)) - F.count_distinct("id")).alias("redelivered"),
        F.count_if(day.isNotNull() & late).alias("late_arrival"))
    pairs = ", ".join(f"'{name}', {name}" for name in QUALITY_ISSUES)
    return counts.selectExpr(f"stack({len(QUALITY_ISSUES)}, {pairs}) AS (issue, rows)")


def cell_site_names(cells: DataFrame) -> DataFrame:
    """Site name per (lac, ci): the inventory row opened last, ties by the
    larger cell id (re-homed cells are listed twice)."""
    return (cells.groupBy("lac", "ci")
            .agg(F.max_by("site_name", F.struct("opened_on", "cell_id")).alias("site_name")))


def cell_traffic_report(cdr: DataFrame, cells: DataFrame) -> DataFrame:
    """Same-cell call and SMS counts per calling cell, named from the inventory."""
    calls = same_cell_calls(cdr)
    sms = same_cell_sms(cdr)
    keys = ["calling_number_lac_new", "calling_number_ci_new"]
    both = calls.join(sms, keys, "full")
    names = cell_site_names(cells)
    return (both.select(F.col(keys[0]).alias("lac"), F.col(keys[1]).alias("ci"),
                        F.coalesce("call_isd_cnt", F.lit(0)).alias("call_isd_cnt"),
                        F.coalesce("msg_isd_cnt", F.lit(0)).alias("msg_isd_cnt"))
            .join(names, ["lac", "ci"], "left")
            .select("lac", "ci", "site_name", "call_isd_cnt", "msg_isd_cnt"))


def register_call_legs(spark: SparkSession, cdr: DataFrame, name: str = "call_legs") -> str:
    """Register one row per id with typed columns as a temporary view."""
    unique_legs(cdr).createOrReplaceTempView(name)
    return name


def parameterized_report(spark: SparkSession, cdr: DataFrame, first_day: dt.date,
                         last_day: dt.date, types: list[str]) -> DataFrame:
    """Legs and distinct callers per calling location area for a date range
    and leg types given as SQL parameters, so one statement serves any
    parameter values."""
    view = register_call_legs(spark, cdr)
    return spark.sql(
        f"""SELECT calling_number_lac_new, count(*) AS legs,
                   count(DISTINCT calling_party_number) AS callers
            FROM {view}
            WHERE day BETWEEN :first_day AND :last_day AND array_contains(:types, kind)
            GROUP BY calling_number_lac_new""",
        args={"first_day": first_day, "last_day": last_day,
              "types": F.array(*[F.lit(t) for t in types])})


def view_query(spark: SparkSession, cdr: DataFrame) -> DataFrame:
    """Daily originating and terminating voice legs through two nested views.

    ``daily_legs`` counts legs per charge day and type; ``voice_days`` keeps
    the voice types and sorts ascending; the outer query's descending order
    is the one that holds.
    """
    view = register_call_legs(spark, cdr)
    spark.sql(f"""CREATE OR REPLACE TEMP VIEW daily_legs AS
                  SELECT day AS charge_date, kind AS service_type, count(*) AS legs
                  FROM {view} GROUP BY day, kind""")
    spark.sql("""CREATE OR REPLACE TEMP VIEW voice_days AS
                 SELECT * FROM daily_legs WHERE service_type IN ('MOC', 'MTC')
                 ORDER BY charge_date ASC""")
    return spark.sql("""
        SELECT charge_date,
               coalesce(sum(legs) FILTER (WHERE service_type = 'MOC'), 0) AS moc_legs,
               coalesce(sum(legs) FILTER (WHERE service_type = 'MTC'), 0) AS mtc_legs
        FROM voice_days GROUP BY charge_date
        ORDER BY charge_date DESC NULLS LAST""")


def account_name_lookup(accounts: DataFrame, name: str) -> DataFrame:
    """Accounts whose holder name equals ``name`` ignoring case, accents and
    trailing spaces."""
    target = sf.fold_name_text(name)
    # Plain ASCII names fold by lower-casing alone; only the others and the matches go through Python.
    plain = F.lower(F.rtrim("holder_name"))
    return (accounts.where(F.col("holder_name").rlike(r"[^\x00-\x7F]") | (plain == F.lit(target)))
            .where(sf.fold_name(F.col("holder_name")) == F.lit(target))
            .select("account_id", "holder_name"))


def _key_violations(df: DataFrame, key: str) -> DataFrame:
    per_key = df.groupBy(key).agg(_count("n"))
    bad = F.col(key).isNull() | (F.col("n") > 1)
    return per_key.agg(F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).cast("long")
                       .alias("violating_rows"))


def constraint_check(cdr: DataFrame, voice_cnt: DataFrame, id_table: DataFrame,
                     accounts: DataFrame, account_edits: DataFrame) -> DataFrame:
    """Rows breaking each declared key, not-null and reference constraint.
    Read-only: the checked tables are never modified."""
    def tag(df: DataFrame, table: str, constraint: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"),
                         F.lit(constraint).alias("constraint_name"), "violating_rows")

    def rows_where(df: DataFrame, cond) -> DataFrame:
        return df.agg(F.count_if(cond).alias("violating_rows"))

    op = F.lower(F.trim(account_edits["op"]))
    non_inserts = account_edits.where(~F.coalesce(op == "insert", F.lit(False)))
    dangling = (non_inserts.join(accounts.select("account_id").distinct(), "account_id", "left_anti")
                .agg(_count("violating_rows")))
    parts = [
        tag(_key_violations(cdr.select("id"), "id"), "cdr", "id_primary_key"),
        tag(_key_violations(voice_cnt.select("row_number"), "row_number"),
            "voice_cnt", "row_number_primary_key"),
        tag(rows_where(voice_cnt, F.col(CALLER).isNull() | F.col(CALLEE).isNull()),
            "voice_cnt", "endpoints_not_null"),
        tag(rows_where(voice_cnt, F.col("cnt_duration").isNull() | F.col("cnt_call").isNull()),
            "voice_cnt", "totals_not_null"),
        tag(_key_violations(id_table.select("number"), "number"), "id_table", "number_primary_key"),
        tag(_key_violations(accounts.select("account_id"), "account_id"),
            "accounts", "account_id_primary_key"),
        tag(dangling, "account_edits", "account_reference"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys]) if how not in ("left_semi", "left_anti") else joined


# HyperLogLog sketches with 2^14 buckets: about 0.8% relative standard error.
# Small groups stay in the sketch's compact exact-coupon mode, so a sketch
# per group costs bytes, not the full bucket array.
SKETCH_LG_K = 14


def estimated_distinct(df: DataFrame, keys: list[str], value: str, exact_below: int,
                       lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Distinct non-NULL ``value`` per group, estimated with mergeable
    HyperLogLog sketches and made exact where the estimate is small.

    Sketches are built map-side and merged, so large groups never shuffle
    their individual values.  Groups whose estimate is at most twice
    ``exact_below`` are recounted exactly from their own rows only.
    """
    est = df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias("est"))
    small = est.where(F.col("est") <= 2 * exact_below).select(*keys)
    exact = (_null_safe_join(df, small, keys, "left_semi")
             .groupBy(*keys).agg(F.count_distinct(value).alias("exact")))
    return (_null_safe_join(est, exact, keys, "left")
            .select(*keys, F.coalesce("exact", "est").cast("long").alias("estimate")))


def approx_cell_daily_callers(cdr: DataFrame) -> DataFrame:
    """Estimated distinct callers per charge day and calling cell; exact for
    small cells."""
    legs = unique_legs(cdr, ["service_type", CALLER, "date_start_charge",
                             "calling_number_lac_new", "calling_number_ci_new"])
    base = (legs.where(F.col("kind").isin(*ORIGINATING_TYPES) & F.col("day").isNotNull())
            .select(F.col("day").alias("charge_date"), "calling_number_lac_new",
                    "calling_number_ci_new", CALLER))
    keys = ["charge_date", "calling_number_lac_new", "calling_number_ci_new"]
    return (estimated_distinct(base, keys, CALLER, exact_below=50)
            .withColumnRenamed("estimate", "est_callers"))


def leg_reconciliation(cdr: DataFrame) -> DataFrame:
    """Per charge day and channel: calls or messages with both legs, and legs
    whose other side is missing.

    Legs pair up one to one where numbers, day and hour agree, so the pairs of
    such a group are the smaller of its two leg counts; no leg is ever joined
    with another.  A leg with an unknown number, day or hour stays alone.
    """
    legs = unique_legs(cdr, ["service_type", CALLER, CALLEE, "date_start_charge", "hour_id"])
    kind, keys = F.col("kind"), [CALLER, CALLEE, "day", "hour"]
    groups = (legs.where(kind.isin(*KNOWN_TYPES))
              .groupBy(F.when(kind.isin(*VOICE_TYPES), "voice").otherwise("sms").alias("channel"), *keys)
              .agg(F.count_if(kind.isin(*ORIGINATING_TYPES)).alias("sent"), F.count_if(~kind.isin(*ORIGINATING_TYPES)).alias("received")))
    known = F.lit(True)
    for key in keys:
        known = known & F.col(key).isNotNull()
    groups = groups.withColumn("pairs", F.when(known, F.least("sent", "received")).otherwise(F.lit(0)))
    return (groups.groupBy(F.col("day").alias("charge_date"), "channel")
            .agg(F.sum("pairs").alias("paired"), F.sum(F.col("sent") - F.col("pairs")).alias("no_terminating"),
                 F.sum(F.col("received") - F.col("pairs")).alias("no_originating")))


HOME_HOURS, WORK_HOURS = (*range(20, 24), *range(6)), tuple(range(9, 17))


def home_work_flows(cdr: DataFrame) -> DataFrame:
    """How many subscribers have their evening and night cell here and their
    daytime cell there.

    A leg places the subscriber on its own side in that side's cell.  Legs are
    counted per subscriber, cell and time of day first; the most used cell is
    then the least of (negative count, lac, ci), which settles ties and merges
    before the shuffle like any minimum.
    """
    legs = unique_legs(cdr, ["service_type", CALLER, CALLEE, "hour_id", "calling_number_lac_new", "calling_number_ci_new",
                             "called_number_lac_new", "called_number_ci_new"])
    own = lambda calling, called: sf.own_side(F.col("kind"), F.col(calling), F.col(called))
    placed = legs.where(F.col("kind").isin(*KNOWN_TYPES)).select(
        own(CALLER, CALLEE).alias("number"), own("calling_number_lac_new", "called_number_lac_new").alias("lac"),
        own("calling_number_ci_new", "called_number_ci_new").alias("ci"),
        F.when(F.col("hour").isin(*HOME_HOURS), "home").when(F.col("hour").isin(*WORK_HOURS), "work").alias("time")).dropna()
    cells = placed.groupBy("number", "time", "lac", "ci").agg(F.struct((-F.count("*")).alias("legs"), "lac", "ci").alias("cell"))
    most_used = lambda time: F.min(F.when(F.col("time") == time, F.col("cell"))).alias(time)
    return (cells.groupBy("number").agg(most_used("home"), most_used("work")).where("home IS NOT NULL AND work IS NOT NULL")
            .groupBy(F.col("home.lac").alias("home_lac"), F.col("home.ci").alias("home_ci"),
                     F.col("work.lac").alias("work_lac"), F.col("work.ci").alias("work_ci"))
            .agg(_count("subscribers")))
