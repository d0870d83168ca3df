"""Contact-network measures against a plain Python model of their definitions."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from switchboard.operators import network
from switchboard.session import held_by

A, B = "calling_party_number", "called_party_number"
EDGE_SCHEMA = "calling_party_number string, called_party_number string, cnt_duration decimal(10,2), cnt_call int, row_number bigint"


def model(edges):
    """one, two, strict, mutual, overlap per caller, straight from the definitions."""
    m = Counter(edges)
    out = defaultdict(set)
    for a, b in m:
        out[a].add(b)
    result = {}
    for a, direct in out.items():
        reach = {c for b in direct for c in out.get(b, ()) if c != a}
        result[a] = (sum(m[(a, b)] for b in direct), len(reach), len(reach - direct),
                     sum(m[(a, b)] * m.get((b, a), 0) for b in direct),
                     sum(m[(a, b)] for b in direct if b in reach))
    return result


def edge_frame(spark, edges):
    rows = [(a, b, Decimal("40.00"), 1, i + 1) for i, (a, b) in enumerate(edges)]
    return spark.createDataFrame(rows, EDGE_SCHEMA)


def profile(spark, edges, **kw):
    df = network.network_profile(edge_frame(spark, edges), **kw)
    return {r[A]: (r.cnt_one_hop, r.cnt_two_hop_any, r.cnt_two_hop_strict, r.cnt_double, r.cnt_1_2)
            for r in df.collect()}


# A made-up graph with one caller for each case: "p" and "q" call each other, "p" reaches "r" directly and through
# "q", "s" calls itself, "t" calls "p" twice, "end" never calls, and everyone who calls "hub" reaches all it calls.
CASE_EDGES = [("p", "q"), ("q", "p"), ("p", "r"), ("q", "r"), ("r", "end"), ("s", "s"), ("s", "end"), ("t", "p"), ("t", "p"),
              *((f"in{i}", "hub") for i in range(6)), *(("hub", f"out{i}") for i in range(5)), ("hub", "in0"), ("out0", "hub")]


def test_case_graph(spark):
    expected = model(CASE_EDGES)
    assert profile(spark, CASE_EDGES) == expected
    assert expected["p"] == (2, 2, 1, 1, 1) and expected["t"] == (2, 2, 2, 0, 0) and expected["in3"] == (1, 6, 6, 0, 0)


def test_report_variants(spark):
    edges = edge_frame(spark, CASE_EDGES)
    chained = {r[A]: tuple(r)[1:] for r in network.profile_chained(edges).collect()}
    staged = {r[A]: tuple(r)[1:] for r in network.profile_staged(edges).collect()}
    inner = {r[A]: tuple(r)[1:] for r in network.profile_inner(edges).collect()}
    for a, (one, two, strict, mutual, overlap) in model(CASE_EDGES).items():
        assert inner.get(a) == ((one, one + strict, mutual, overlap) if strict else None)
        assert chained[a] == (one, one + strict if strict else None, mutual if strict and mutual else None,
                              overlap if strict and mutual and overlap else None)
        full = two and mutual and overlap
        assert staged[a] == (one, two or None, one + two - overlap if full else None, mutual if two and mutual else None, overlap if full else None)


def test_seed_report(spark):
    seeds = spark.createDataFrame([(7,), (8,)], "number bigint")
    edges = [("7", "1"), ("1", "2"), ("07", "1"), ("8", "2"), ("7\n", "1")]
    assert {tuple(r) for r in network.seed_profile(edge_frame(spark, edges), seeds).collect()} == {("7", 1, 1, 2), ("07", 1, 1, 2)}


# Smaller cases: caller "a"'s (one, two, strict, mutual, overlap).
CASES = {
    "dead end": ([("a", "b")], (1, 0, 0, 0, 0)),
    "isolated pair": ([("a", "b"), ("b", "a")], (1, 0, 0, 1, 0)),
    "shortcut": ([("a", "b"), ("a", "c"), ("b", "c"), ("b", "d")], (2, 2, 1, 0, 1)),
    "diamond": ([("a", "b"), ("a", "c"), ("b", "d"), ("c", "d")], (2, 1, 1, 0, 0)),
    "self-call": ([("a", "a"), ("a", "b")], (2, 1, 0, 1, 1)),
    "duplicates": ([("a", "b"), ("a", "b"), ("b", "a"), ("b", "a"), ("a", "c"), ("c", "b")],
                   (3, 1, 0, 4, 2)),
}


def test_small_cases(spark):
    for name, (edges, expected) in CASES.items():
        assert model(edges)["a"] == expected, name
        assert profile(spark, edges)["a"] == expected, name


def test_leading_zero_numbers_stay_distinct(spark):
    edges = [("0555", "1"), ("555", "1"), ("1", "0555")]
    assert profile(spark, edges) == model(edges)
    seeds = spark.createDataFrame([(555,)], "number bigint")
    got = network.seed_one_hop(edge_frame(spark, edges), seeds).collect()
    assert sorted(r[A] for r in got) == ["0555", "555"]


def test_splitting_hubs_changes_no_answer(spark):
    hubs = [e for h in range(3) for e in [*((f"c{i}", f"hub{h}") for i in range(30)), *((f"hub{h}", f"d{j}") for j in range(20 + h))]]
    edges = hubs + [("c1", "d1"), ("d1", "c1"), ("c2", "c2")]
    assert profile(spark, edges, walk_budget=10) == profile(spark, edges) == model(edges)
    frame = edge_frame(spark, edges)
    walks = lambda **kw: Counter(map(tuple, network.split_two_hop(frame, frame, **kw).collect()))
    assert walks(walk_budget=10) == walks() == Counter((a, d) for a, b in edges for c, d in edges if b == c)


numbers = st.sampled_from(["1", "2", "3", "4", "5", "01", "6"])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(numbers, numbers), min_size=1, max_size=25))
def test_random_multigraphs(spark, edges):
    assert profile(spark, edges) == model(edges)


def test_tasks_grow_with_the_walks(spark, monkeypatch):
    """Each number of a ring calls the next three, so ten times the numbers have ten times the walks."""
    monkeypatch.setattr(network, "WALKS_PER_TASK", 100)
    for size, tasks in ((40, 7), (400, 61)):
        measures = network.contact_measures(edge_frame(spark, [(f"{i:03}", f"{(i + k) % size:03}") for i in range(size) for k in (1, 2, 3)]))
        plan = measures._jdf.queryExecution().toString()
        assert "hashpartitioning(x#" in plan and f", {tasks}), REPARTITION_BY_NUM" in plan
        assert {tuple(r)[1:] for r in measures.collect()} == {(3, 5, 3, 0, 2)}


def test_rows_move_once_before_walks_are_joined(spark):
    """Every task knows the busy middle numbers, so rows are neither moved nor sorted to look them up."""
    rows = [(i, i % 10) for i in range(100)]
    walks = network.two_step_walks(spark.createDataFrame(rows, "a long, mid long"), spark.createDataFrame(rows, "c long, mid long"), 16, tasks=3)
    plan = walks._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and plan.count("SortMergeJoin") == 1
    assert walks.count() == 1000


def test_held_rows_stay_where_they_are(spark):
    rows = spark.range(1000).selectExpr("id % 10 AS key", "id AS value")
    with held_by(rows, "key", rows_per_task=100) as held:
        joined = held.join(spark.range(10).withColumnRenamed("id", "key").hint("merge"), "key")
        assert joined._jdf.queryExecution().executedPlan().toString().count("ENSURE_REQUIREMENTS") == 1
        assert joined.count() == 1000


def test_seed_reach_levels(spark):
    edges = [("1", "2"), ("2", "3"), ("3", "4"), ("4", "5"), ("01", "9"), ("9", "1"), ("2", "1")]
    seeds = spark.createDataFrame([(1,), (7,)], "number bigint")
    got = {(r.number, r.reached, r.hops) for r in
           network.seed_reach_levels(edge_frame(spark, edges), seeds, 3).collect()}
    # Seed 1 matches the caller texts "1" and "01"; neither is reported.
    assert got == {(1, "2", 1), (1, "9", 1), (1, "3", 2), (1, "4", 3)}


def test_approx_two_hop_reach_is_exact_for_small_reach(spark, sf001):
    from switchboard.sources import read_table

    edges = read_table(spark, sf001, "voice_cnt")
    exact = {r[A]: r.cnt_two_hop for r in network.two_hop_count(edges).collect()}
    approx = {r[A]: r.est_two_hop for r in network.approx_two_hop_reach(edges).collect()}
    assert approx.keys() == exact.keys()
    within = sum(abs(approx[a] - exact[a]) <= 0.05 * exact[a] for a in exact)
    assert within >= 0.95 * len(exact)
    for a, true in exact.items():
        assert abs(approx[a] - true) <= 0.2 * true
        if true <= 100:
            assert approx[a] == true
