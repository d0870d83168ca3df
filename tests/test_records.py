"""Call-record cleaning, edges and same-cell counts on small built inputs.

All call records here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from switchboard import functions as sf
from switchboard.operators import records, reports
from switchboard.sources.tables import CDR

T0 = dt.datetime(2026, 9, 1, 3, 0, 0)
COLS = [f.name for f in CDR.fields]


def leg(i, kind, a, b, dur="5", day="20260901 ", hour="2", lac_a=None, ci_a=None,
        lac_b=None, ci_b=None, received=None, dt_id="20260901"):
    bts_a = f"{lac_a}-{ci_a}" if lac_a else None
    bts_b = f"{lac_b}-{ci_b}" if lac_b else None
    return (i, kind, a, b, dur, day, hour, bts_a, bts_b, dt_id, lac_a, ci_a, lac_b, ci_b,
            received or T0 + dt.timedelta(seconds=i))


def frame(spark, rows):
    return spark.createDataFrame(rows, CDR)


def test_duration_parsing(spark):
    rows = [("12s",), (" 1.5",), ("-3",), ("n/a",), ("",), (None,), ("\t7.25x",), ("+4",)]
    df = spark.createDataFrame(rows, "duration string")
    got = [r[0] for r in df.select(sf.duration_seconds("duration")).collect()]
    assert got == [12.0, 1.5, -3.0, 0.0, 0.0, None, 7.25, 4.0]


def test_dates_hours_and_types(spark):
    rows = [("20260915 ", "07", " moc"), ("2026-09-15", "24", "Mtc "), (None, None, None),
            ("20260931", "5", "GPRS"), ("  20260901", "007", "smsmo")]
    df = spark.createDataFrame(rows, "d string, h string, t string")
    got = [tuple(r) for r in df.select(sf.charge_date("d"), sf.hour_value("h"),
                                       sf.service_type("t")).collect()]
    assert got == [(dt.date(2026, 9, 15), 7, "MOC"), (None, None, "MTC"), (None, None, None),
                   (None, 5, "GPRS"), (dt.date(2026, 9, 1), None, "SMSMO")]


def test_numeric_key(spark):
    df = spark.createDataFrame([("0555",), ("555",), ("55a",), ("",), (None,), (" 5",)], "n string")
    assert [r[0] for r in df.select(sf.numeric_key("n")).collect()] == [555, 555, None, None, None, None]


def test_two_legs_of_one_call_and_repeats(spark):
    # Two 5-second originating legs and one 5-second terminating leg of one
    # pair, hour and cell; a re-delivered copy of leg 1 arrives later.
    rows = [leg(1, "MOC", "a", "b", lac_a="L", ci_a="x"),
            leg(2, "MOC", "a", "b", lac_a="L", ci_a="x"),
            leg(3, "MTC", "a", "b", lac_b="L", ci_b="x"),
            leg(1, "MOC", "a", "b", lac_a="L", ci_a="x", received=T0 + dt.timedelta(days=2))]
    cdr = frame(spark, rows)
    c1 = sorted(tuple(r) for r in records.voice_edges(cdr).collect())
    assert c1 == [("a", "b", 5.0, 1), ("a", "b", 10.0, 2)]
    assert [tuple(r) for r in records.voice_edges_dedup(cdr).collect()] == [("a", "b", 5.0, 1)]
    assert [tuple(r) for r in records.same_cell_calls(cdr).collect()] == [("L", "x", 2)]


def test_same_cell_matches_once_and_never_on_nulls(spark):
    rows = [leg(1, "MOC", "a", "b", lac_a="L", ci_a="x"),
            leg(2, "MTC", "a", "b", lac_b="L", ci_b="x"),
            leg(3, "MTC", "a", "b", lac_b="L", ci_b="x"),
            leg(4, "MOC", "c", "d", lac_a=None, ci_a=None),
            leg(5, "MTC", "c", "d", lac_b=None, ci_b=None),
            leg(6, "MOC", "e", "f", lac_a="L", ci_a="y", hour="07"),
            leg(7, "MTC", "e", "f", lac_b="L", ci_b="y", hour="7")]
    got = sorted(tuple(r) for r in records.same_cell_calls(frame(spark, rows)).collect())
    assert got == [("L", "x", 1), ("L", "y", 1)]


def test_same_cell_legs_meet_in_one_pass(spark):
    rows = [leg(1, "MOC", "a", "b", lac_a="L", ci_a="x"), leg(2, "MOC", "a", "b", lac_a="L", ci_a="x"), leg(3, "MOC", "a", "c", lac_a="L", ci_a="x"),
            *(leg(i, "MTC", "a", "b", lac_b="L", ci_b="x") for i in (4, 5, 6)), leg(7, "MTC", "a", "c", lac_b="L", ci_b="y"),
            leg(8, "SMSMT", "a", "c", lac_b="L", ci_b="x")]
    counts = records.same_cell_calls(frame(spark, rows))
    assert [tuple(r) for r in counts.collect()] == [("L", "x", 2)]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("LogicalRDD") == 1


def test_sms_edges_keep_both_types_when_counts_differ(spark):
    rows = [leg(1, "SMSMO", "a", "b", dur="0"), leg(2, "SMSMO", "a", "b", dur="0"),
            leg(3, "smsmt ", "a", "b", dur="0"), leg(4, "SMSMO", "c", None, dur="0"),
            leg(5, "SMSMT", "c", None, dur="0")]
    got = sorted(tuple(r) for r in records.sms_edges(frame(spark, rows)).collect())
    assert got == [("a", "b", 1), ("a", "b", 2), ("c", None, 1)]


def test_earliest_records_orders_nulls_first_then_id(spark):
    rows = [leg(5, "MOC", "a", "b", day="20260902"), leg(3, "GPRS", "c", "d", day=None),
            leg(4, "MOC", "e", "f", day=" 20260901 "), leg(2, "MOC", "g", "h", day="20260901")]
    got = [tuple(r) for r in records.earliest_records(frame(spark, rows), 3).collect()]
    assert got == [("c", "d", None), ("g", "h", "20260901"), ("e", "f", " 20260901 ")]


def test_first_copy_wins(spark):
    # A later copy of id 1 carries another callee; the first received counts.
    rows = [leg(1, "MOC", "a", "late", received=T0 + dt.timedelta(hours=5)),
            leg(1, "MOC", "a", "first", received=T0)]
    got = records.voice_edges_dedup(frame(spark, rows)).select("called_party_number").collect()
    assert [r[0] for r in got] == ["first"]


def _cell_reach_model(rows):
    """Brute force over first copies: members per cell, then every pair of them."""
    first = {}
    for r in sorted(rows, key=lambda r: r[-1]):
        first.setdefault(r[0], r)
    legs = [(sf_kind.strip().upper() if sf_kind else None, a, b, dur, lac, ci)
            for (_, sf_kind, a, b, dur, _, _, _, _, _, lac, ci, _, _, _) in first.values()]
    cells = {}
    for kind, a, _, _, lac, ci in legs:
        if kind == "MOC" and a is not None and lac is not None and ci is not None:
            cells.setdefault((lac, ci), set()).add(a)
    def seconds(text):
        found = re.match(r"\s*([+-]?[0-9]+(\.[0-9]+)?)", text or "")
        return float(found.group(1)) if found else 0.0

    calls = {(a, b) for kind, a, b, dur, _, _ in legs
             if kind in ("MOC", "MTC") and a is not None and b is not None and seconds(dur) > 0}
    return sorted((lac, ci, len(m), sum(1 for x in m for y in m
                                       if x < y and (x, y) in calls and (y, x) in calls))
                  for (lac, ci), m in cells.items())


def test_cell_reach_counts_mutual_pairs_within_cells(spark):
    # Cell L/x holds a, b, c, d; a<->b and a<->c call both ways, c->d one way,
    # b<->d only with a zero-length call back, e<->a are mutual but e is in
    # another cell, f calls itself, and leg 1 is re-delivered from cell L/z.
    rows = [leg(1, "MOC", "a", "b", lac_a="L", ci_a="x"),
            leg(2, "MOC", "b", "a", lac_a="L", ci_a="x"),
            leg(3, "MTC", "a", "c", lac_b="L", ci_b="x"),
            leg(4, " moc", "c", "a", lac_a="L", ci_a="x"),
            leg(5, "MOC", "c", "d", lac_a="L", ci_a="x"),
            leg(6, "MOC", "d", "b", lac_a="L", ci_a="x"),
            leg(7, "MOC", "b", "d", dur="0", lac_a="L", ci_a="y"),
            leg(8, "MOC", "e", "a", lac_a="M", ci_a="y"),
            leg(9, "MTC", "a", "e", lac_b="M", ci_b="y"),
            leg(10, "MOC", "f", "f", lac_a="L", ci_a="x"),
            leg(11, "SMSMO", "g", "a", lac_a="L", ci_a="x"),
            leg(12, "MOC", "h", "a", lac_a=None, ci_a=None),
            leg(1, "MOC", "a", "b", lac_a="L", ci_a="z", received=T0 + dt.timedelta(days=1))]
    got = sorted(tuple(r) for r in records.cell_reach(frame(spark, rows)).collect())
    assert got == _cell_reach_model(rows)
    assert got == [("L", "x", 5, 2), ("L", "y", 1, 0), ("M", "y", 1, 0)]


_people = st.sampled_from(["a", "b", "c", "d", None])
_cells = st.sampled_from([("L", "x"), ("L", "y"), (None, "x"), (None, None)])
_legs = st.lists(st.tuples(st.integers(1, 12), st.sampled_from(["MOC", "MTC", " moc", "SMSMO"]),
                           _people, _people, st.sampled_from(["5", "0", "12s", "n/a"]), _cells),
                 min_size=1, max_size=30)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(_legs)
def test_cell_reach_on_random_legs(spark, picks):
    # Random made-up legs; repeated ids are re-deliveries received later.
    rows = [leg(i, kind, a, b, dur=dur, lac_a=lac, ci_a=ci,
                received=T0 + dt.timedelta(minutes=n))
            for n, (i, kind, a, b, dur, (lac, ci)) in enumerate(picks)]
    got = sorted(tuple(r) for r in records.cell_reach(frame(spark, rows)).collect())
    assert got == _cell_reach_model(rows)


def test_plans_stay_on_the_jvm(spark, sf001):
    """No Python UDF, Cartesian product or nested-loop join in the record and
    graph jobs."""
    from switchboard.plans import graph, records as record_jobs

    jobs = [record_jobs.voice_edges, record_jobs.voice_edges_dedup, record_jobs.same_cell_calls,
            graph.network_profile, graph.seed_profile, graph.two_hop_pairs]
    for job in jobs:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "NestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)
    scan = graph.network_profile(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "cnt_duration" not in scan.split("ReadSchema")[1].split("\n")[0]


def test_raw_text_rules(spark):
    number = "1" * 33
    tiny = "0.0000000000000004"
    rows = [(tiny,), (number,), ("-" + number,), ("0.0",), ("n/a",), (None,), ("555\n",)]
    df = spark.createDataFrame(rows, "duration string").select("duration", sf.duration_seconds("duration").alias("dur"), sf.numeric_key("duration").alias("key"))
    got = {r.duration: r for r in df.collect()}
    assert got[tiny].dur == float(tiny) and got[number].dur == float(number) == -got["-" + number].dur
    assert got["0.0"].dur == got["n/a"].dur == 0 and got[None].dur is None
    assert got["555\n"].key is None
    total = lambda *found: df.where(F.col("duration").isin(*found)).agg(sf.total_seconds(F.col("dur"))).first()[0]
    assert total(number, "0.0") == float(number) and total(tiny) == float(tiny) and total("none") == 0
    words = spark.createDataFrame([("\u0130stanbul ABC-d1",)], "t string").select(sf.tokens("t").alias("w")).first().w
    assert words == ["i\u0307stanbul", "abc", "d1"]


def test_a_pattern_takes_backslashes_as_they_are(spark):
    rows = [dict(zip(COLS, [None] * len(COLS))) | {"id": i, "called_party_number": n} for i, n in enumerate(["a\\b", "a\\bc", "ab", "axb"])]
    legs = spark.createDataFrame([tuple(r.values()) for r in rows], CDR)
    assert [r.called_party_number for r in reports.number_pattern_search(legs, "a\\b").collect()] == ["a\\b"]
    assert reports.number_pattern_search(legs, "a_b").count() == 2
