"""Similar callers, central numbers and circles on a built network, against plain models.

The network is made up: random calls, numbers that thousands call, a chain of
mutual calls, twins with nearly equal contacts, calls to oneself and repeats.
"""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from switchboard.operators import circles

SCHEMA = "calling_party_number string, called_party_number string, cnt_call int"


@pytest.fixture(scope="module")
def calls():
    rng = random.Random(12)
    found = set()
    for i in range(3000):
        found |= {(f"n{i}", "hub-1"), (f"n{i}", "hub-2")} | ({("hub-1", f"n{i}")} if i % 3 == 0 else set())
    for i in range(400):
        found |= {(f"n{i}", f"n{rng.randrange(60)}") for _ in range(rng.randrange(1, 9))}
    for i in range(50):
        shared = {f"s{rng.randrange(200)}" for _ in range(rng.randrange(2, 12))}
        for twin in (f"t{i}", f"n{i}"):
            found |= {(twin, s) for s in shared} | {(twin, f"x{twin}{k}") for k in range(rng.randrange(4))}
    for i in range(200):
        found |= {(f"c{i:03}", f"c{i + 1:03}"), (f"c{i + 1:03}", f"c{i:03}")}
    return sorted(found | {("n1", "n1"), ("self", "self")})


@pytest.fixture(scope="module")
def edges(spark, calls):
    rows = [(a, b, 1) for a, b in calls] + [(a, b, 2) for a, b in calls[::7]] + [(None, "n1", 1), ("n1", None, 1)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("walk_budget", [10_000, 20_000_000])
@pytest.mark.parametrize("min_shared,min_similarity", [(3, 0.25), (2, 0.6)])
def test_similar_callers_equal_comparing_all(edges, calls, min_shared, min_similarity, walk_budget):
    lists = defaultdict(set)
    for a, b in calls:
        lists[a].add(b)
    want = {}
    for a, b in combinations(sorted(x for x in lists if len(lists[x]) >= min_shared), 2):
        shared = len(lists[a] & lists[b])
        similarity = shared / len(lists[a] | lists[b])
        if shared >= min_shared and similarity >= min_similarity:
            want[a, b] = (shared, similarity)
    assert len(want) > 20
    got = circles.similar_callers(edges, min_shared, min_similarity, walk_budget).collect()
    assert {(r.number_a, r.number_b): (r.shared, r.similarity) for r in got} == want and len(got) == len(want)


def test_popular_numbers_do_not_pair_up_their_callers(edges, calls):
    lists = circles._contact_lists(edges, 3, 0.25)
    rare = lists.where("place <= size - needed + 1 AND callee LIKE 'hub%'")
    assert rare.count() < 50


def test_contact_rank_is_near_the_exact_solution(edges, calls):
    numbers = sorted({x for pair in calls for x in pair})
    at = {x: i for i, x in enumerate(numbers)}
    n, out = len(numbers), defaultdict(list)
    for a, b in calls:
        out[at[a]].append(at[b])
    ranks = np.ones(n)
    for _ in range(300):
        received = np.zeros(n)
        for a, called in out.items():
            np.add.at(received, called, ranks[a] / len(called))
        silent = sum(r for i, r in enumerate(ranks) if i not in out)
        ranks = 0.15 + 0.85 * (received + silent / n)
    got = {r.number: r["rank"] for r in circles.contact_rank(edges).collect()}
    assert set(got) == set(numbers)
    assert max(abs(got[x] / ranks[at[x]] - 1) for x in numbers) < 0.01
    assert sum(got.values()) == pytest.approx(n, rel=0.01)
    assert circles.contact_rank(edges.limit(0)).count() == 0


def test_contact_groups_equal_union_find(edges, calls):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    both = set(calls)
    for a, b in calls:
        if a != b and (b, a) in both:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    members = defaultdict(list)
    for x in root:
        members[find(x)].append(x)
    want = {(x, group, len(found)) for group, found in members.items() for x in found}
    assert max(m for *_, m in want) > 900
    got = circles.contact_groups(edges).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("walk_budget", [1_000, 20_000_000])
def test_circle_density_counts_every_triangle(edges, calls, walk_budget):
    near = defaultdict(set)
    for a, b in calls:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    want = {}
    for x, known in near.items():
        linked = sum(len(near[y] & known) for y in known) // 2
        want[x] = (len(known), linked, linked / (len(known) * (len(known) - 1) / 2) if len(known) > 1 else None)
    got = circles.circle_density(edges, walk_budget).collect()
    assert {r.number: tuple(r[1:]) for r in got} == want and len(got) == len(want)


def test_given_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root, folder, "voice_cnt.parquet")
        if os.path.exists(path):
            edges = spark.read.parquet(path)
            groups = {r.number: r.group_number for r in circles.contact_groups(edges).collect()}
            assert all(groups[g] == g for g in groups.values())
