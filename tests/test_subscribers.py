"""Fraud, plan, churn and erasure jobs against plain models over the tables.

Call legs and tickets made up for a test are marked as such.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from switchboard.operators import churn, erasure, fraud
from switchboard.operators.legs import unique_legs
from switchboard.plans import subscribers
from switchboard.sources import SCHEMAS, read_table
from test_accounts import load, replay

MIDNIGHT = dt.time()


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such table copy")
    return path


def made_up_legs(spark, legs):
    """Call legs made up for a test: (caller, callee, day of September, hour, cells of both sides)."""
    rows = [(i, "MOC", a, b, "10", f"202609{day:02}", str(hour), None, None, None, "1", str(cell), "1", str(cell), dt.datetime(2026, 9, 1))
            for i, (a, b, day, hour, cell) in enumerate(legs)]
    return spark.createDataFrame(rows, SCHEMAS["cdr"])


def spread(contacts, starts):
    """Hour by hour: who has the message, since when and from whom."""
    got = {s: (None, None) for s in starts}
    by_hour = defaultdict(list)
    for source, target, at in contacts:
        by_hour[at].append((source, target))
    for at in sorted(by_hour):
        new = defaultdict(list)
        for source, target in by_hour[at]:
            if source in got and target not in got:
                new[target].append(source)
        got |= {target: (at, min(sources)) for target, sources in new.items()}
    return {n: v for n, v in got.items() if v[0] is not None}


def _begin(at):
    return dt.datetime(1970, 1, 1) + dt.timedelta(hours=at)


def test_scam_spread_equals_going_hour_by_hour(spark, tables):
    contacts = [tuple(r) for r in fraud.hourly_contacts(read_table(spark, tables, "cdr")).collect()]
    listed = {r.number for r in read_table(spark, tables, "id_table").collect()}
    digits = lambda text: text.isascii() and text.isdigit()
    starts = {n for c in contacts for n in c[:2] if digits(n) and int(n) in listed}
    want = {(n, _begin(at), by) for n, (at, by) in spread(contacts, starts).items()}
    got = [tuple(r) for r in subscribers.scam_spread(spark, tables).collect()]
    assert set(got) == want and len(got) == len(want)


def test_scam_spread_follows_long_chains_and_no_hour_twice(spark):
    chain = [(str(i), str(i + 1), 1 + (i + 18) // 24, (i + 18) % 24, 1) for i in range(12)]
    same_hour = [("1", "x", 1, 18, 1), ("2", "y", 1, 19, 1), ("0", "z", 3, 5, 1), ("11", "z", 3, 5, 1)]
    seeds = spark.createDataFrame([(0,), (99,)], SCHEMAS["id_table"])
    got = {r.number: (r.reached_at, r.passed_by) for r in fraud.scam_spread(made_up_legs(spark, chain + same_hour), seeds).collect()}
    assert got["12"] == (dt.datetime(2026, 9, 2, 5), "11") and got["z"] == (dt.datetime(2026, 9, 3, 5), "0")
    assert set(got) == {str(i) for i in range(1, 13)} | {"z"}
    assert fraud.scam_spread(made_up_legs(spark, chain), seeds.limit(0)).count() == 0


def test_cells_of_a_busy_number_are_compared_in_full(spark):
    """A number in 400 cells within one hour, on a grid and all around the globe."""
    rng = random.Random(3)
    for spread_degrees in (1.0, 80.0):
        places = [(rng.uniform(-1, 1) * spread_degrees, rng.uniform(-2, 2) * spread_degrees) for _ in range(400)]
        cells = spark.createDataFrame([(i, "1", str(i), None, lat, lon, "b", dt.date(2026, 1, 1)) for i, (lat, lon) in enumerate(places)], SCHEMAS["cells"])
        legs = made_up_legs(spark, [("hub", "n", 1, 7, i) for i in range(400)] + [("still", "n", 1, 7, 5)] * 3 + [("lost", "n", 1, 7, 999)])

        def km(p, q):
            (a, b), (c, d) = (tuple(map(math.radians, x)) for x in (p, q))
            return 2 * 6371 * math.asin(math.sqrt(math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2))

        [row] = fraud.cloned_sim_alerts(legs, cells).collect()
        assert (row.number, row.hour, row.cells) == ("hub", 7, 400)
        assert row.max_km == pytest.approx(max(km(p, q) for p in places for q in places), rel=1e-9)


def test_plan_usage_equals_replaying_the_edits_of_each_day(spark, tables, scratch_dir):
    accounts, edits = load(tables)
    legs = unique_legs(read_table(spark, tables, "cdr"), ["service_type", "calling_party_number", "duration", "date_start_charge"])
    usage = defaultdict(lambda: [set(), 0, 0.0, 0])
    by_day = defaultdict(list)
    for r in legs.where("kind IN ('MOC', 'SMSMO') AND day IS NOT NULL AND calling_party_number IS NOT NULL").collect():
        by_day[r.day].append(r)
    for day, rows in by_day.items():
        state = replay(accounts, [e for e in edits if e["edit_ts"] < dt.datetime.combine(day, MIDNIGHT)])
        plans = {a["msisdn"]: a["plan"] for _, a in sorted(state.items(), reverse=True)}
        for r in rows:
            plan = plans.get(r.calling_party_number)
            row = usage[day, plan.strip(" ").lower() if plan is not None else None]
            row[0].add(r.calling_party_number)
            if r.kind == "SMSMO":
                row[3] += 1
            elif r.dur is not None and r.dur > 0:
                row[1] += 1
                row[2] += r.dur
    got = {(r.charge_date, r.plan): tuple(r[2:]) for r in subscribers.plan_usage(spark, tables, f"{scratch_dir}/history").collect()}
    assert got.keys() == usage.keys()
    for key, (numbers, calls, seconds, messages) in usage.items():
        assert got[key] == (len(numbers), calls, pytest.approx(seconds), messages)


def test_erased_numbers_are_gone_and_all_else_is_unchanged(spark, tables, scratch_dir):
    subscribers.subscriber_erasure(spark, tables, scratch_dir)
    left = {name: read_table(spark, scratch_dir, name) for name in erasure.ERASED_TABLES}
    numbers = read_table(spark, tables, "id_table")
    _, again = erasure.erase_subscribers(left, numbers)
    assert again.count() == 5 * numbers.where("number IS NOT NULL").distinct().count() and again.where("erased_rows <> 0").isEmpty()
    listed = {r.number for r in numbers.collect()}
    names = lambda text: text is not None and text.strip().isascii() and text.strip().isdigit() and int(text) in listed
    cdr = read_table(spark, tables, "cdr")
    want = [r for r in cdr.collect() if not names(r.calling_party_number) and not names(r.called_party_number)]
    assert sorted(map(repr, left["cdr"].collect())) == sorted(map(repr, want))
    assert left["account_edits"].exceptAll(read_table(spark, tables, "account_edits")).isEmpty()


def test_numbers_in_ticket_texts(spark):
    """Tickets made up for the test; only whole runs of digits name a number."""
    texts = ["call 0555 now", "id 15551", "555", None, "5.55", "tel:+555, 555"]
    rows = [(i, None, None, "web", "en", "s", text) for i, text in enumerate(texts)] + [(9, " 0555\t", None, "web", "en", "555", "")]
    tickets = spark.createDataFrame(rows, SCHEMAS["tickets"])
    empty = {name: spark.createDataFrame([], SCHEMAS[name]) for name in erasure.ERASED_TABLES}
    kept, report = erasure.erase_subscribers(empty | {"tickets": tickets}, spark.createDataFrame([(555,)], SCHEMAS["id_table"]))
    assert sorted(r.ticket_id for r in kept["tickets"].collect()) == [1, 3, 4]
    assert {r.table_name: r.erased_rows for r in report.collect()} == dict.fromkeys(erasure.ERASED_TABLES, 0) | {"tickets": 4}


def _ranks_above(rows, score):
    """How often a random silent number scores higher than a random other one, ties counting half."""
    ranked, below, wins = sorted((score(r), r.silent) for r in rows), 0, 0.0
    groups = defaultdict(lambda: [0, 0])
    for value, silent in ranked:
        groups[value][silent] += 1
    for value in sorted(groups):
        others, silent = groups[value]
        wins += silent * (below + others / 2)
        below += others
    return wins / (below * (len(ranked) - below))


def test_churn_scores(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    first_day = dt.date(2026, 9, 24)
    cdr = read_table(spark, tables, "cdr")
    legs = unique_legs(cdr, ["calling_party_number", "date_start_charge"]).where("calling_party_number IS NOT NULL").cache()
    days = lambda start, end: F.col("day").between(F.lit(start), F.lit(end))
    counts = {r[0]: r[1] for r in legs.where(days(dt.date(2026, 9, 10), dt.date(2026, 9, 23))).groupBy("calling_party_number").count().collect()}
    later = {r[0] for r in legs.where(days(first_day, dt.date(2026, 9, 30))).select("calling_party_number").distinct().collect()}
    rows = churn.churn_scores(cdr, first_day).collect()
    assert {r[0]: r.silent for r in rows} == {n: n not in later for n in counts} and len(rows) == len(counts)
    assert _ranks_above(rows, lambda r: r.p_silent) >= _ranks_above(rows, lambda r: -counts[r[0]]) - 0.02
    past = churn.churn_scores(cdr, dt.date(2026, 9, 17)).agg(F.avg(F.col("silent").cast("int"))).first()[0]
    assert abs(sum(r.p_silent for r in rows) / len(rows) - past) < 0.05
    known = legs.where(F.col("day") < F.lit(first_day)).select("id")
    before = {r[0]: r.p_silent for r in churn.churn_scores(cdr.join(known, "id", "left_semi"), first_day).collect()}
    assert before == pytest.approx({r[0]: r.p_silent for r in rows}, abs=1e-6)


def test_churn_scores_with_little_to_learn_from(spark):
    legs = made_up_legs(spark, [("a", "b", 23, 1, 1), ("c", "b", 20, 1, 1), ("c", "b", 25, 1, 1)])
    assert {tuple(r) for r in churn.churn_scores(legs, dt.date(2026, 9, 24)).collect()} == {("a", True, 0.5), ("c", False, 0.5)}
    assert churn.churn_scores(legs.limit(0), dt.date(2026, 9, 24)).count() == 0
    alike = made_up_legs(spark, [("a", "b", 10, 1, 1), ("a", "b", 20, 1, 1), ("c", "b", 11, 1, 1), ("c", "b", 21, 1, 1)])
    assert all(r.p_silent < 0.01 for r in churn.churn_scores(alike, dt.date(2026, 9, 24)).collect())


def test_churn_scores_in_a_session_that_has_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*").alias("rows")).collect()
    legs = made_up_legs(spark, [("a", "b", 10, 1, 1), ("a", "b", 18, 1, 1), ("c", "b", 11, 1, 1), ("c", "b", 12, 1, 1), ("d", "b", 23, 1, 1)])
    scores = {r[0]: r.p_silent for r in churn.churn_scores(legs, dt.date(2026, 9, 24)).collect()}
    assert scores.keys() == {"a", "c", "d"} and all(0 < p < 1 for p in scores.values())
