"""Every earlier version of the accounts, and usage under the plan of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchboard import functions as sf
from switchboard.functions import ORIGINATING_TYPES
from switchboard.operators.legs import unique_legs
from switchboard.operators.maintenance import ACCOUNT_COLUMNS, normalise_edits, replay_edits

CALLER = "calling_party_number"
STATE = ACCOUNT_COLUMNS[1:]


def account_history(accounts: DataFrame, edits: DataFrame) -> DataFrame:
    """Every version of each account with the period in which it was valid.

    ``valid_from`` is the time of the edit that made the version (null for the
    state before the first edit), ``valid_to`` that of the edit that ended it
    (null while it lasts).  A version replaced at the same instant keeps its
    row with an empty period.  A deleted account has no version until it is
    inserted again.
    """
    steps = replay_edits(accounts, normalise_edits(edits)).where("applied")
    first = accounts.select("account_id", *STATE, F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                            F.lit(None).cast("long").alias("edit_id"), F.lit(True).alias("present"))
    later = steps.select("account_id", *[F.col(f"new_{c}").alias(c) for c in STATE], F.col("edit_ts").alias("valid_from"),
                         "edit_id", F.col("present_after").alias("present"))
    order = Window.partitionBy("account_id").orderBy(F.col("valid_from").asc_nulls_first(), F.col("edit_id").asc_nulls_first())
    return (first.unionByName(later).withColumn("valid_to", F.lead("valid_from").over(order)).where("present")
            .select(*ACCOUNT_COLUMNS, "valid_from", "valid_to"))


def daily_plans(history: DataFrame) -> DataFrame:
    """(number, account_id, plan, first_day, last_day): the plan each account
    with a number had at the start of the days from first to last, null being
    open.  Versions that no midnight saw are left out, so however often an
    account is edited, one row at most holds on any day."""
    return (history.where(F.col("msisdn").isNotNull())
            .select(F.col("msisdn").alias("number"), "account_id", F.lower(F.trim("plan")).alias("plan"),
                    F.date_add(F.to_date("valid_from"), 1).alias("first_day"), F.to_date("valid_to").alias("last_day"))
            .where("first_day IS NULL OR last_day IS NULL OR first_day <= last_day"))


def plan_usage(cdr: DataFrame, history: DataFrame) -> DataFrame:
    """Calls, seconds and messages per charge day and tariff plan, each under
    the plan the caller's account had at the start of that day.

    Where a number has several accounts, that with the smallest id decides; a
    number without one counts under the null plan.  Legs are summed per day and
    number before they meet the accounts, so a busy number is one row a day.
    """
    legs = unique_legs(cdr, ["service_type", CALLER, "duration", "date_start_charge"])
    kind = F.col("kind")
    call = (kind == "MOC") & (F.col("dur") > 0)
    daily = (legs.where(kind.isin(*ORIGINATING_TYPES) & F.col(CALLER).isNotNull() & F.col("day").isNotNull())
             .groupBy(F.col("day").alias("charge_date"), F.col(CALLER).alias("number"))
             .agg(F.count_if(call).alias("calls"), sf.total_seconds(F.when(call, F.col("dur"))).alias("seconds"),
                  F.count_if(kind == "SMSMO").alias("messages")))
    plans = daily_plans(history).withColumnRenamed("number", "msisdn")
    valid = (F.coalesce(F.col("first_day") <= F.col("charge_date"), F.lit(True))
             & F.coalesce(F.col("last_day") >= F.col("charge_date"), F.lit(True)))
    usage = ["calls", "seconds", "messages"]
    return (daily.join(plans, (F.col("number") == F.col("msisdn")) & valid, "left")
            .groupBy("charge_date", "number", *usage).agg(F.min(F.struct("account_id", "plan"))["plan"].alias("plan"))
            .groupBy("charge_date", "plan")
            .agg(F.count("*").alias("subscribers"), F.sum("calls").alias("moc_calls"), sf.total_seconds(F.col("seconds")).alias("moc_seconds"),
                 F.sum("messages").alias("sms_sent")))
