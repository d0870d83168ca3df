"""Fraud reports over call records: cloned SIM cards and messages passed from contact to contact."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard import functions as sf
from switchboard.functions import KNOWN_TYPES, SMS_TYPES, VOICE_TYPES
from switchboard.operators.legs import unique_legs
from switchboard.session import held_by, materialize

CALLER, CALLEE = "calling_party_number", "called_party_number"
EARTH_RADIUS_KM = 6371.0


# --- cloned SIM cards ---------------------------------------------------------

def cell_positions(cells: DataFrame) -> DataFrame:
    """One position per (lac, ci): that of the row opened last, then of the largest id.

    Positions are points [x, y, z] on a sphere of radius 1, where the straight
    line between two points grows with the way along the surface.
    """
    newest = cells.groupBy("lac", "ci").agg(F.max(F.struct("opened_on", "cell_id", "lat", "lon")).alias("c"))
    lat, lon = F.radians("c.lat"), F.radians("c.lon")
    return newest.select("lac", "ci", F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)).alias("at"))


def _longest_line(points: np.ndarray) -> float:
    """The greatest distance between two of the points.

    With a line of length d between two points, and every point within r of its
    middle, no point nearer to the middle than d - r can belong to a longer
    line, so only the others are compared with each other.
    """
    lengths = lambda start: np.sqrt(((points - start) ** 2).sum(axis=1))
    one = points[lengths(points[0]).argmax()]
    from_one = lengths(one)
    from_middle = lengths((one + points[from_one.argmax()]) / 2)
    points = points[from_middle >= from_one.max() - from_middle.max() - 1e-9]
    return max(float(lengths(point).max()) for point in points)


def _longest_lines(lists: pd.Series) -> pd.Series:
    return lists.map(lambda points: _longest_line(np.stack(points)))


def cloned_sim_alerts(cdr: DataFrame, cells: DataFrame, min_km: float = 150.0) -> DataFrame:
    """Numbers placed within one clock hour in cells at least ``min_km`` apart.

    A leg places the subscriber on its own side in that side's cell; legs with
    an unknown number, cell, day or hour, and cells outside the inventory,
    place nobody.  Legs shrink to distinct (number, hour, cell) rows before
    anything is gathered, so the list of an hour never holds more than the
    cell inventory, however busy the number is.
    """
    columns = [CALLER, CALLEE, "calling_number_lac_new", "calling_number_ci_new", "called_number_lac_new", "called_number_ci_new"]
    legs = unique_legs(cdr, ["service_type", "date_start_charge", "hour_id", *columns])
    own = lambda calling, called: sf.own_side(F.col("kind"), F.col(calling), F.col(called))
    placed = (legs.where(F.col("kind").isin(*KNOWN_TYPES))
              .select(own(CALLER, CALLEE).alias("number"), F.col("day").alias("charge_date"), "hour",
                      own("calling_number_lac_new", "called_number_lac_new").alias("lac"),
                      own("calling_number_ci_new", "called_number_ci_new").alias("ci"))
              .dropna().distinct())
    seen = (placed.join(cell_positions(cells), ["lac", "ci"]).groupBy("number", "charge_date", "hour")
            .agg(F.count("*").alias("cells"), F.collect_list("at").alias("points")).where("cells > 1"))
    # Called non-deterministic, so that the filter below does not make Spark work every line out twice.
    longest = F.pandas_udf(_longest_lines, "double").asNondeterministic()("points")
    return (seen.select("number", "charge_date", "hour", "cells",
                        (2 * EARTH_RADIUS_KM * F.asin(F.least(longest / 2, F.lit(1.0)))).alias("max_km"))
            .where(F.col("max_km") >= min_km))


# --- messages passed on -------------------------------------------------------

HOURS_FROM = "1970-01-01"
FROM_THE_OUTSET = -(2 ** 62)


def hourly_contacts(cdr: DataFrame) -> DataFrame:
    """Distinct (source, target, at) of voice calls with a duration and of
    messages, ``at`` being the clock hour counted since 1970."""
    legs = unique_legs(cdr, ["service_type", CALLER, CALLEE, "duration", "date_start_charge", "hour_id"])
    contact = (F.col("kind").isin(*VOICE_TYPES) & (F.col("dur") > 0)) | F.col("kind").isin(*SMS_TYPES)
    at = F.datediff("day", F.lit(HOURS_FROM).cast("date")).cast("long") * 24 + F.col("hour")
    return legs.where(contact).select(F.col(CALLER).alias("source"), F.col(CALLEE).alias("target"), at.alias("at")).dropna().distinct()


def scam_spread(cdr: DataFrame, seeds: DataFrame) -> DataFrame:
    """When a message begun by the seed numbers could first have reached each
    other number, and who passed it on.

    A number passes the message on in any clock hour after the one in which it
    got it.  Instead of going through the hours one by one, every round
    takes the numbers whose earliest hour has just improved and offers it to
    their later contacts; it ends when nothing improves.  A chain of k contacts
    is settled after k rounds, whatever the time it spans.  Only the earliest
    offer per number is kept, and it is found before the shuffle; the contacts
    stay where they are from round to round.

    Without contacts or seeds among them the result is empty.
    """
    contacts = materialize(hourly_contacts(cdr), "contacts")
    numbers = contacts.select(F.explode(F.array("source", "target")).alias("number")).distinct()
    starts = (numbers.withColumn("key", sf.numeric_key("number"))
              .join(seeds.select(F.col("number").alias("key")).distinct(), "key", "left_semi"))
    reached = materialize(starts.select("number", F.lit(FROM_THE_OUTSET).alias("at"), F.lit(True).alias("improved")), "reached")
    with held_by(contacts, "source") as held:
        while not reached.where("improved").isEmpty():
            sources = reached.where("improved").select(F.col("number").alias("source"), F.col("at").alias("since"))
            offers = (held.join(sources, "source").where("at > since").groupBy(F.col("target").alias("number"))
                      .agg(F.min("at").alias("offer")))
            known = reached.select("number", "at", F.lit(None).cast("long").alias("offer"))
            both = known.unionByName(offers.withColumn("at", F.lit(None).cast("long"))).groupBy("number").agg(F.min("at").alias("at"), F.min("offer").alias("offer"))
            reached = materialize(both.select("number", F.least("at", "offer").alias("at"),
                                              F.coalesce(F.col("offer") < F.coalesce("at", F.lit(2 ** 62)), F.lit(False)).alias("improved")), "reached")
    got = reached.where(F.col("at") > FROM_THE_OUTSET).select(F.col("number").alias("target"), "at")
    passed = (contacts.join(got, ["target", "at"])
              .join(reached.select(F.col("number").alias("source"), F.col("at").alias("since")), "source").where("at > since"))
    begin = F.timestamp_add("HOUR", F.col("at"), F.lit(HOURS_FROM).cast("timestamp_ntz"))
    return (passed.groupBy("target", "at").agg(F.min("source").alias("passed_by"))
            .select(F.col("target").alias("number"), begin.alias("reached_at"), "passed_by"))
