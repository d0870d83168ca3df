"""Reports without a reference statement, checked against brute force."""

from __future__ import annotations

import math
import os
import re
import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F

from switchboard.functions import fold_name_text
from switchboard.operators import messaging, reports, search
from switchboard.sources import SCHEMAS, read_path, read_table


def test_approx_cell_daily_callers_error_bounds(spark, sf001):
    cdr = read_table(spark, sf001, "cdr")
    keys = ["charge_date", "calling_number_lac_new", "calling_number_ci_new"]
    approx = {tuple(r[k] for k in keys): r.est_callers
              for r in reports.approx_cell_daily_callers(cdr).collect()}
    legs = reports.unique_legs(cdr, ["service_type", "calling_party_number", "date_start_charge",
                                     "calling_number_lac_new", "calling_number_ci_new"])
    exact_df = (legs.where(legs.kind.isin("MOC", "SMSMO") & legs.day.isNotNull())
                .groupBy(legs.day.alias("charge_date"), "calling_number_lac_new",
                         "calling_number_ci_new")
                .agg(F.count_distinct("calling_party_number")))
    exact = {tuple(r[:3]): r[3] for r in exact_df.collect()}
    assert approx.keys() == exact.keys()
    for k, true in exact.items():
        assert abs(approx[k] - true) <= 0.1 * true
        if true <= 50:
            assert approx[k] == true


def test_latency_quantiles_rank_error(spark, sf001):
    req = read_table(spark, sf001, "requests")
    res = read_table(spark, sf001, "responses")
    got = {r.uri_path: r for r in messaging.request_latency_quantiles(req, res).collect()}
    lat = (messaging.response_outcomes(req, res).where("latency_s IS NOT NULL")
           .join(req.select("request_id", "uri_path"), "request_id").toPandas())
    for path, group in lat.groupby("uri_path"):
        values = sorted(group.latency_s)
        n = len(values)
        assert got[path].answered == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = getattr(got[path], col)
            ranks = [i for i, x in enumerate(values, start=1) if math.isclose(x, v, abs_tol=1e-9)]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_name_folding_laws():
    assert fold_name_text("Hélène Grüber  ") == fold_name_text("helene gruber")
    assert fold_name_text("HELENE GRUBER") == "helene gruber"
    assert fold_name_text(" helene gruber") != fold_name_text("helene gruber")
    assert fold_name_text("Bjørn") != fold_name_text("Bjorn")
    assert fold_name_text(None) is None


def test_account_name_lookup(spark, sf001):
    acc = pd.read_parquet(os.path.join(sf001, "accounts.parquet"))
    want = set(acc[acc.holder_name.map(lambda s: s is not None and fold_name_text(s)
                                       == "helene gruber")].account_id)
    got = {r.account_id for r in
           reports.account_name_lookup(read_table(spark, sf001, "accounts"), "Helene Gruber").collect()}
    assert got == want


# Made-up complaint tickets for the search tests.
TICKETS = [
    (1, "No service", "no   service again; NO\tservice!"),
    (2, "Dropped call", "signal dropped, signal weak"),
    (3, "Billing", None),
    (4, "无服务", "服务中断 no-service"),
    (5, "service no", "no service"),
]


def tickets_frame(spark):
    import datetime as dt

    rows = [(i, "555", dt.datetime(2026, 9, 1), "web", "en", s, b) for i, s, b in TICKETS]
    return spark.createDataFrame(
        rows, "ticket_id bigint, msisdn string, opened_at timestamp_ntz, channel string, "
              "lang string, subject string, body string")


def toks(text):
    return [] if text is None else [t for t in re.findall(r"\w+", text.lower())
                                    if not any(unicodedata.category(c) == "Pc" for c in t)]


def test_postings_and_phrase_search_brute_force(spark):
    df = tickets_frame(spark)
    postings = {(r.term, r.ticket_id, r.column_name): (r.tf, list(r.positions))
                for r in search.ticket_postings(df).collect()}
    want = {}
    for tid, subject, body in TICKETS:
        for col, text in (("subject", subject), ("body", body)):
            for pos, term in enumerate(toks(text)):
                tf, positions = want.get((term, tid, col), (0, []))
                want[(term, tid, col)] = (tf + 1, positions + [pos])
    assert postings == want
    hits = {r.ticket_id: r.hits for r in search.ticket_phrase_search(df, "No Service").collect()}
    brute = {}
    for tid, subject, body in TICKETS:
        n = sum(1 for text in (subject, body) for i, t in enumerate(toks(text))
                if toks(text)[i:i + 2] == ["no", "service"])
        if n:
            brute[tid] = n
    assert hits == brute == {1: 3, 4: 1, 5: 1}


def test_ticket_search_scores(spark):
    df = tickets_frame(spark)
    got = [(r.ticket_id, r.score) for r in search.ticket_search(df, "signal dropped", 10).collect()]
    n = len(TICKETS)
    # Ticket 2: "dropped" twice, "signal" twice; each term occurs in one ticket.
    assert got == [(2, pytest.approx(2 * math.log(1 + n / 1) * 2, rel=1e-12))]


def test_estimated_distinct_on_large_groups(spark):
    sizes = {"a": 10, "b": 50, "c": 80, "d": 3000, "e": 40000}
    df = spark.createDataFrame([(k, n) for k, n in sizes.items()], "g string, n int")
    values = df.select("g", F.explode(F.sequence(F.lit(1), "n")).alias("v"))
    # Every value appears twice, so only distinct values count.
    values = values.unionByName(values).withColumn("v", F.concat(F.lit("x"), F.col("v").cast("string")))
    got = {r.g: r.estimate for r in reports.estimated_distinct(values, ["g"], "v", 50).collect()}
    for g, n in sizes.items():
        assert abs(got[g] - n) <= 0.02 * n
        if n <= 50:
            assert got[g] == n


def test_searches_read_only_their_terms_of_a_written_index(spark, sf0001, scratch_dir):
    tickets = read_table(spark, sf0001, "tickets")
    search.write_index(search.ticket_postings(tickets), search.token_counts(tickets), scratch_dir)
    postings, counts = search.read_index(spark, scratch_dir)
    rows = lambda df: sorted(map(tuple, df.collect()))
    found = search.ticket_search(counts, "dropped signal", 10, postings)
    assert rows(found) == rows(search.ticket_search(tickets, "dropped signal", 10)) != []
    assert "PushedFilters: [In(term, [dropped,signal])" in found._jdf.queryExecution().toString()
    assert rows(search.ticket_phrase_search(counts, "no service no", postings)) == rows(search.ticket_phrase_search(tickets, "no service no"))


def test_call_legs_from_csv_files(spark, scratch_dir):
    # Made up for the test: a leg with a padded type, an empty duration and no cells.
    with open(os.path.join(scratch_dir, "legs.csv"), "w", encoding="utf-8") as out:
        out.write(",".join(SCHEMAS["cdr"].names) + "\n")
        out.write('7, moc,0551,552,"",20260910 ,08,,,20260910,,,,,2026-09-10T08:00:00\n')
    row = read_path(spark, scratch_dir, "cdr", "csv", header="true", nullValue=r"\N").first()
    assert (row.id, row.service_type, row.calling_party_number, row.duration) == (7, " moc", "0551", "")
    assert row.date_start_charge == "20260910 " and row.calling_number_bts is None and row.received_at.hour == 8
