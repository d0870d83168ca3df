"""Erase subscribers from every table that names them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CALLER, CALLEE = "calling_party_number", "called_party_number"
ERASED_TABLES = ("cdr", "voice_cnt", "accounts", "account_edits", "tickets")


def named_number(text: str) -> Column:
    """The number a text names: ASCII digits between optional white space; null for any other text."""
    return F.regexp_extract(text, r"^\s*([0-9]+)\s*\z", 1).try_cast("long")


def numbers_within(text: str) -> Column:
    """Every number written as a run of digits anywhere in a text."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("([0-9]+)")), lambda run: run.try_cast("long"))


def _count_named(rows: DataFrame, numbers: Column, listed: DataFrame) -> DataFrame:
    """(number, erased_rows) of the listed numbers; a row counts once for each number it names."""
    return (rows.select(F.explode(F.array_distinct(numbers)).alias("number")).groupBy("number").agg(F.count("*").alias("erased_rows"))
            .join(listed, "number", "left_semi"))


def erase_subscribers(tables: dict[str, DataFrame], numbers: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Drop all rows that name a number of ``numbers`` from the tables of :data:`ERASED_TABLES`.

    Call legs and edges name a subscriber on either side; accounts and tickets
    by their number, tickets also within subject or body; edits belong to the
    account they change.  Rows that name nobody listed stay as they are.

    Returns the remaining rows of each table, and one row (number, table_name,
    erased_rows) per listed number and table, zeros included.  Rows are counted
    per number before they meet the list, and the list is joined like any other
    table, so it may be long.
    """
    listed = numbers.select("number").where("number IS NOT NULL").distinct()
    kept, counts = {}, {}
    for name in ("cdr", "voice_cnt"):
        rows = tables[name]
        kept[name] = rows
        for side in (CALLER, CALLEE):
            kept[name] = kept[name].join(listed, named_number(side) == listed["number"], "left_anti")
        counts[name] = _count_named(rows, F.array(named_number(CALLER), named_number(CALLEE)), listed)

    accounts, edits, tickets = tables["accounts"], tables["account_edits"], tables["tickets"]
    kept["accounts"] = accounts.join(listed, named_number("msisdn") == listed["number"], "left_anti")
    counts["accounts"] = _count_named(accounts, F.array(named_number("msisdn")), listed)

    owned = accounts.select("account_id", named_number("msisdn").alias("number")).join(listed, "number", "left_semi").distinct()
    kept["account_edits"] = edits.join(owned, "account_id", "left_anti")
    counts["account_edits"] = (edits.groupBy("account_id").agg(F.count("*").alias("n")).join(owned, "account_id")
                               .groupBy("number").agg(F.sum("n").alias("erased_rows")))

    named = F.concat(F.array(named_number("msisdn")), numbers_within("subject"), numbers_within("body"))
    hits = (tickets.select("ticket_id", F.explode(F.array_distinct(named)).alias("number")).join(listed, "number", "left_semi")
            .select("ticket_id").distinct())
    kept["tickets"] = tickets.join(hits, "ticket_id", "left_anti")
    counts["tickets"] = _count_named(tickets, named, listed)

    found = None
    for name in ERASED_TABLES:
        part = counts[name].select("number", F.lit(name).alias("table_name"), "erased_rows")
        found = part if found is None else found.unionByName(part)
    grid = listed.select("number", F.explode(F.array(*map(F.lit, ERASED_TABLES))).alias("table_name"))
    report = grid.join(found, ["number", "table_name"], "left").select("number", "table_name", F.coalesce("erased_rows", F.lit(0)).alias("erased_rows"))
    return {name: kept[name].select(*tables[name].columns) for name in ERASED_TABLES}, report
