"""Which subscribers are about to fall silent."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.operators.legs import unique_legs
from switchboard.session import materialize

CALLER = "calling_party_number"
OBSERVED_DAYS, SILENT_DAYS = 14, 7
SIGNS = ("log_legs", "log_recent_legs", "active_days", "idle_days")


def _week_ahead(daily: DataFrame, first_day: dt.date) -> DataFrame:
    """Per number active in the 14 days before ``first_day``: the signs of its
    activity in them, and whether it has no leg in the 7 days from then on."""
    ago = F.datediff(F.lit(first_day), "day")
    before = ago.between(1, OBSERVED_DAYS)
    legs = lambda days: F.log1p(F.coalesce(F.sum(F.when(ago.between(1, days), F.col("legs"))), F.lit(0)).cast("double"))
    return (daily.where(ago.between(1 - SILENT_DAYS, OBSERVED_DAYS)).groupBy(CALLER)
            .agg(legs(OBSERVED_DAYS).alias("log_legs"), legs(OBSERVED_DAYS // 2).alias("log_recent_legs"),
                 F.count_if(before).cast("double").alias("active_days"), F.min(F.when(before, ago)).cast("double").alias("idle_days"),
                 (F.count_if(~before) == 0).alias("silent"))
            .where("active_days > 0"))


def churn_scores(cdr: DataFrame, first_day: dt.date) -> DataFrame:
    """For each number active in the 14 days before ``first_day``, the
    probability that it makes no call and sends no message in the week from
    then on, and whether that came true.

    The model is a logistic regression learned on the week before
    ``first_day``, so nothing from that day on can change a probability.  It
    sees a number's legs, its legs of the last 7 days, its active days and the
    days since its last leg.  Legs are summed per number and day first.  If no
    number was active early enough to learn from, every probability is 0.5;
    if all of those behaved alike, it is 0 or 1 as they did.
    """
    legs = unique_legs(cdr, [CALLER, "service_type", "date_start_charge", "duration", "hour_id"])
    earliest = first_day - dt.timedelta(days=OBSERVED_DAYS + SILENT_DAYS)
    latest = first_day + dt.timedelta(days=SILENT_DAYS - 1)
    daily = materialize(legs.where(F.col(CALLER).isNotNull() & F.col("day").between(F.lit(earliest), F.lit(latest)))
                        .groupBy(CALLER, "day").agg(F.count("*").alias("legs")), "daily-legs")
    current = _week_ahead(daily, first_day)
    past = _week_ahead(daily, first_day - dt.timedelta(days=SILENT_DAYS))
    if past.isEmpty():
        return current.select(CALLER, "silent", F.lit(0.5).alias("p_silent"))
    signs = VectorAssembler(inputCols=list(SIGNS), outputCol="signs")
    learned = LogisticRegression(featuresCol="signs", labelCol="label", regParam=1e-4).fit(
        signs.transform(past.withColumn("label", F.col("silent").cast("double"))))
    # Worked out from the coefficients: the model itself carries the session it was learned in, which cannot always be sent to tasks.
    # With a single outcome to learn from, the intercept is infinite.
    odds = F.lit(float(learned.intercept))
    for sign, weight in zip(SIGNS, learned.coefficients.toArray()):
        odds += F.col(sign) * float(weight)
    return current.select(CALLER, "silent", (1 / (1 + F.exp(-odds))).alias("p_silent"))
