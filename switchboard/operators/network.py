"""Contact-network measures over a caller-to-callee edge table.

Edges are rows ``(calling_party_number, called_party_number, ...)``; numbers
compare exactly as stored.  For a caller ``a``:

* ``m(a, b)``  -- number of edge rows from a to b (repeats count);
* ``N(a)``     -- the b with m(a, b) > 0;
* ``R(a)``     -- the c other than a reached by a walk a -> b -> c.

Measures: ``one`` = sum of m(a, b); ``two`` = |R(a)|; ``strict`` = members of
R(a) outside N(a); ``mutual`` = sum of m(a, b) * m(b, a); ``overlap`` = sum of
m(a, b) over b in R(a).

All five come from one expansion.  The edges are grouped into unique pairs,
the pairs are self-joined once on the middle number, and the walk ends are
unioned with the forward and reversed pairs into a *pair table* keyed on
(x, y).  One aggregation per caller then yields every measure; the report
variants are filters and masks over that result.  No pairwise comparison or
neighbour list is ever collected: the only heavy step is the self-join,
whose hot middle numbers are split across tasks by :func:`two_step_walks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchboard.functions import numeric_key
from switchboard.session import materialize

A, B = "calling_party_number", "called_party_number"

# A join task produces about this many two-step walks through one number at
# most.
WALK_BUDGET = 20_000_000

# Walks that one task finds, and later sorts out, on average.
WALKS_PER_TASK = 500_000


def pair_counts(edges: DataFrame) -> DataFrame:
    """Unique pairs with their multiplicity ``m`` (edge rows per pair).

    Edge rows with a NULL endpoint are left out: a NULL number is never a
    contact.  Every measure reads this one aggregate (forward, reversed and
    both sides of the walk join); because all uses keep the same columns,
    Spark shares a single scan and shuffle of the edge table among them.
    """
    known = edges.where(F.col(A).isNotNull() & F.col(B).isNotNull())
    return known.groupBy(A, B).agg(F.count(F.lit(1)).alias("m"))


def _fans(first: DataFrame, second: DataFrame) -> DataFrame:
    """How many rows of ``first`` come to each middle number, and how many of ``second`` go from it."""
    counted = lambda side, came, went: side.select("mid", F.lit(came).alias("came"), F.lit(went).alias("went"))
    return (counted(first, 1, 0).unionByName(counted(second, 0, 1))
            .groupBy("mid").agg(F.sum("came").alias("came"), F.sum("went").alias("went")).where("came > 0"))


def _grids(first: DataFrame, second: DataFrame, side: int) -> DataFrame:
    """For each middle number with more than ``side`` rows on a side, into how
    many parts either side is cut.  Other numbers have no row."""
    parts = lambda rows: F.ceil(F.col(rows) / side).cast("int")
    return (_fans(first, second).where("went > 0")
            .select("mid", parts("came").alias("rows"), parts("went").alias("cols")).where("rows > 1 OR cols > 1"))


def tasks_for_walks(first: DataFrame, pairs: DataFrame) -> int:
    """Into how many tasks to cut the walks from ``first`` on through ``pairs``.

    Pairs are few and walks are many, so the size of the pairs, by which Spark
    would choose, says little about the memory a task needs.
    """
    fans = _fans(first.select(F.col(B).alias("mid")), pairs.select(F.col(A).alias("mid")))
    walks = F.sum(F.col("came") * (F.col("went") + 2).cast("double"))
    return 1 + int((fans.agg(walks).first()[0] or 0) / WALKS_PER_TASK)


def two_step_walks(first: DataFrame, second: DataFrame,
                   walk_budget: int = WALK_BUDGET, tasks: int | None = None) -> DataFrame:
    """Join ``first(a, mid)`` with ``second(mid, c)`` on ``mid``.

    Adaptive skew handling only sees the sizes of a join's inputs, while a hub
    with modest inputs can have a huge output.  So both sides of each middle
    number are cut into parts of about sqrt(``walk_budget``) rows, and every
    pair of parts is a join key of its own.  A row is copied once per part of
    the other side; numbers with few rows have one part and are not copied.
    Numbers with more are few, so every task gets their list, and the rows move
    only once they are cut.
    The join runs in ``tasks`` tasks, or in as many as Spark chooses.
    """
    grids = F.broadcast(_grids(first, second, max(1, int(walk_budget ** 0.5))))

    def cut(side: DataFrame, key: str, own: str, other: str) -> DataFrame:
        parts = lambda name: F.coalesce(F.col(name), F.lit(1))
        return (side.join(grids, "mid", "left")
                .withColumn(f"{own}_part", F.pmod(F.xxhash64(key), parts(own)).cast("int"))
                .withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0), parts(other) - 1)))
                .select("mid", "rows_part", "cols_part", key))

    on = ["mid", "rows_part", "cols_part"]
    sides = [cut(first, "a", "rows", "cols"), cut(second, "c", "cols", "rows")]
    if tasks:
        sides = [side.repartition(tasks, *on) for side in sides]
    return sides[0].join(sides[1], on).select("a", "mid", "c")


def walk_ends(pairs: DataFrame, starts: DataFrame | None = None,
              walk_budget: int = WALK_BUDGET, tasks: int | None = None) -> DataFrame:
    """``(a, c)`` for every two-step walk a -> b -> c with c != a.

    ``pairs`` are unique pairs with their multiplicity ``m``; the result is
    not de-duplicated.  With ``starts`` (one column ``calling_party_number``)
    only walks starting there are produced; the second step may use any
    pair.  Both sides keep ``m`` (every pair has m >= 1) so their input is
    the very aggregate the other measures read, and its shuffle is reused.
    """
    first = pairs if starts is None else pairs.join(starts, A, "left_semi")
    walks = two_step_walks(
        first.where(F.col("m") > 0).select(F.col(A).alias("a"), F.col(B).alias("mid")),
        pairs.where(F.col("m") > 0).select(F.col(A).alias("mid"), F.col(B).alias("c")),
        walk_budget, tasks)
    return walks.where(F.col("a") != F.col("c")).select("a", "c")


def contact_measures(edges: DataFrame, starts: DataFrame | None = None,
                     walk_budget: int = WALK_BUDGET) -> DataFrame:
    """Per number ``x``: one, two, strict, mutual and overlap (all bigint).

    Numbers that only receive calls appear with ``one`` = 0.  With ``starts``
    the rows are restricted to those callers.

    The unique pairs are written first, so that the walks can be counted and
    cut into tasks of a steady size, however large the network is.
    """
    return pair_measures(materialize(pair_counts(edges), "pairs"), starts, walk_budget)


def pair_measures(pairs: DataFrame, starts: DataFrame | None = None,
                  walk_budget: int = WALK_BUDGET) -> DataFrame:
    """:func:`contact_measures` of a written table of unique pairs with their multiplicity ``m``."""
    zero = F.lit(0).cast("long")
    first = pairs if starts is None else pairs.join(starts, A, "left_semi")
    tasks = tasks_for_walks(first, pairs)
    forward = first.select(F.col(A).alias("x"), F.col(B).alias("y"),
                           "m", zero.alias("r"), zero.alias("h"))
    reverse = pairs.select(F.col(B).alias("x"), F.col(A).alias("y"),
                           zero.alias("m"), F.col("m").alias("r"), zero.alias("h"))
    if starts is not None:
        reverse = reverse.join(starts.select(F.col(A).alias("x")), "x", "left_semi")
    ends = (walk_ends(pairs, starts, walk_budget, tasks)
            .select(F.col("a").alias("x"), F.col("c").alias("y"),
                    zero.alias("m"), zero.alias("r"), F.lit(1).cast("long").alias("h")))
    table = (forward.unionByName(reverse).unionByName(ends)
             .repartition(tasks, "x", "y").groupBy("x", "y")
             .agg(F.max("m").alias("m"), F.max("r").alias("r"), F.max("h").alias("h")))
    return (table.groupBy(F.col("x").alias(A))
            .agg(F.sum("m").alias("one"),
                 F.sum("h").alias("two"),
                 F.count_if((F.col("h") == 1) & (F.col("m") == 0)).alias("strict"),
                 F.sum(F.col("m") * F.col("r")).alias("mutual"),
                 F.sum(F.col("m") * F.col("h")).alias("overlap")))


# --- single measures ---------------------------------------------------------

def one_hop_count(edges: DataFrame) -> DataFrame:
    """Out-degree per caller, repeated edges counted."""
    return edges.groupBy(A).agg(F.count(F.lit(1)).alias("cnt_one_hop"))


def two_hop_pairs(edges: DataFrame, walk_budget: int = WALK_BUDGET) -> DataFrame:
    """One row per caller a and member c of R(a)."""
    pairs = materialize(pair_counts(edges), "pairs")
    tasks = tasks_for_walks(pairs, pairs)
    return (walk_ends(pairs, walk_budget=walk_budget, tasks=tasks)
            .repartition(tasks, "a", "c").distinct()
            .select(F.col("a").alias(A), F.col("c").alias(B)))


def two_hop_count(edges: DataFrame) -> DataFrame:
    """|R(a)| for callers with R(a) non-empty; direct contacts included."""
    return (contact_measures(edges).where(F.col("two") > 0)
            .select(A, F.col("two").alias("cnt_two_hop")))


def two_hop_strict(edges: DataFrame) -> DataFrame:
    """Members of R(a) outside N(a), where that count is positive."""
    return (contact_measures(edges).where(F.col("strict") > 0)
            .select(A, F.col("strict").alias("cnt_two_hop")))


def mutual_count(edges: DataFrame) -> DataFrame:
    """Sum of m(a, b) * m(b, a), where positive.  Needs no expansion: the
    pairs are joined with themselves reversed on both numbers."""
    pairs = pair_counts(edges)
    back = pairs.select(F.col(B).alias(A), F.col(A).alias(B), F.col("m").alias("r"))
    return (pairs.join(back, [A, B])
            .groupBy(A).agg(F.sum(F.col("m") * F.col("r")).alias("cnt_double")))


def mutual_count_zero(edges: DataFrame) -> DataFrame:
    """Mutual count, zeros included, for callers with any two-step walk.

    A walk a -> b -> x exists exactly when R(a) is non-empty or a walk
    returns to a, which implies a mutual contact; so the rows are those with
    two > 0 or mutual > 0.
    """
    return (contact_measures(edges)
            .where((F.col("two") > 0) | (F.col("mutual") > 0))
            .select(A, F.col("mutual").alias("cnt_double")))


def overlap_count(edges: DataFrame) -> DataFrame:
    """Sum of m(a, b) over b in R(a), where positive."""
    return (contact_measures(edges).where(F.col("overlap") > 0)
            .select(A, F.col("overlap").alias("cnt_1_2")))


def overlap_count_zero(edges: DataFrame) -> DataFrame:
    """Overlap count, zeros included, for callers with R(a) non-empty."""
    return (contact_measures(edges).where(F.col("two") > 0)
            .select(A, F.col("overlap").alias("cnt_1_2")))


# --- profiles -----------------------------------------------------------------

def _positive(c: str):
    return F.col(c) > 0


def network_profile(edges: DataFrame, walk_budget: int = WALK_BUDGET) -> DataFrame:
    """Every caller with all five measures; absent quantities are 0."""
    return profile_columns(contact_measures(edges, walk_budget=walk_budget))


def profile_columns(measures: DataFrame) -> DataFrame:
    """The measures of :func:`contact_measures` under the names of the profile, for callers only."""
    return measures.where(_positive("one")).select(
        A, F.col("one").alias("cnt_one_hop"), F.col("two").alias("cnt_two_hop_any"), F.col("strict").alias("cnt_two_hop_strict"),
        (F.col("one") + F.col("strict")).alias("cnt_hop"), F.col("mutual").alias("cnt_double"), F.col("overlap").alias("cnt_1_2"))


def profile_inner(edges: DataFrame) -> DataFrame:
    """Callers with strict > 0: degree, degree + strict, mutual, overlap."""
    m = contact_measures(edges).where(_positive("one") & _positive("strict"))
    return m.select(A, F.col("one").alias("cnt_one_hop"),
                    (F.col("one") + F.col("strict")).alias("cnt_hop"),
                    F.col("mutual").alias("cnt_double"),
                    F.col("overlap").alias("cnt_1_2"))


def profile_chained(edges: DataFrame) -> DataFrame:
    """Every caller; a zero strict, mutual or overlap blanks the later columns.

    This reproduces a chain of left joins each keyed on the previous table.
    """
    m = contact_measures(edges).where(_positive("one"))
    s, mu, ov = _positive("strict"), _positive("mutual"), _positive("overlap")
    return m.select(A, F.col("one").alias("cnt_one_hop"),
                    F.when(s, F.col("one") + F.col("strict")).alias("cnt_hop"),
                    F.when(s & mu, F.col("mutual")).alias("cnt_double"),
                    F.when(s & mu & ov, F.col("overlap")).alias("cnt_1_2"))


def profile_staged(edges: DataFrame) -> DataFrame:
    """Every caller; two-hop reach includes direct contacts and a zero two,
    mutual or overlap blanks the later columns."""
    m = contact_measures(edges).where(_positive("one"))
    t, mu, ov = _positive("two"), _positive("mutual"), _positive("overlap")
    full = t & mu & ov
    return m.select(A, F.col("one").alias("cnt_one_hop"),
                    F.when(t, F.col("two")).alias("cnt_two_hop"),
                    F.when(full, F.col("one") + F.col("two") - F.col("overlap")).alias("cnt_hop"),
                    F.when(t & mu, F.col("mutual")).alias("cnt_double"),
                    F.when(full, F.col("overlap")).alias("cnt_1_2"))


# --- seeds --------------------------------------------------------------------

def seed_callers(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(number, calling_party_number)`` for caller texts whose digits equal
    a seed number; '0555' matches 555, non-digit text matches nothing."""
    callers = edges.select(A).distinct().withColumn("number", numeric_key(A))
    return (callers.where(F.col("number").isNotNull())
            .join(seeds.select("number").distinct(), "number"))


def seed_one_hop(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    starts = seed_callers(edges, seeds).select(A)
    return one_hop_count(edges.join(starts, A, "left_semi"))


def _seed_measures(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    starts = seed_callers(edges, seeds).select(A)
    return contact_measures(edges, starts=starts).where(_positive("one"))


def seed_two_hop(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Strict two-hop reach for seed callers, where positive.  Only the first
    step must start at a seed caller; the second may be any edge."""
    return (_seed_measures(edges, seeds).where(_positive("strict"))
            .select(A, F.col("strict").alias("cnt_two_hop")))


def seed_profile(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Degree, strict reach and their sum for seed callers with strict > 0."""
    return (_seed_measures(edges, seeds).where(_positive("strict"))
            .select(A, F.col("one").alias("cnt_one_hop"),
                    F.col("strict").alias("cnt_two_hop"),
                    (F.col("one") + F.col("strict")).alias("cnt_hop")))


def seed_coverage(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Every seed with each matching caller text and its reach; a seed no
    caller matches keeps one row with NULL caller and measures."""
    matches = seed_callers(edges, seeds)
    measures = contact_measures(edges, starts=matches.select(A))
    per_caller = matches.join(measures, A).select(
        "number", A, F.col("one").alias("cnt_one_hop"),
        F.col("strict").alias("cnt_two_hop_strict"))
    return seeds.select("number").join(per_caller, "number", "left")


def silent_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Seeds that no caller text matches."""
    keys = (edges.select(numeric_key(A).alias("number"))
            .where(F.col("number").isNotNull()).distinct())
    return seeds.select("number").join(keys, "number", "left_anti")


def seed_reach_levels(edges: DataFrame, seeds: DataFrame, depth: int = 3,
                      checkpoint: bool = True, walk_budget: int = WALK_BUDGET) -> DataFrame:
    """Breadth-first reach from each seed's caller texts: every number within
    ``depth`` calls with its hop distance.

    Each level joins the frontier with the unique pairs, removes numbers
    already reached for that seed and checkpoints the visited set, so the
    plan does not grow with the depth.
    """
    pairs = edges.select(A, B).distinct()
    visited = (seed_callers(edges, seeds)
               .select("number", F.col(A).alias("reached"), F.lit(0).alias("hops")))
    frontier = visited.select("number", "reached")
    for hop in range(1, depth + 1):
        step = (two_step_walks(frontier.select(F.col("number").alias("a"), F.col("reached").alias("mid")),
                               pairs.select(F.col(A).alias("mid"), F.col(B).alias("c")), walk_budget)
                .select(F.col("a").alias("number"), F.col("c").alias("reached")).distinct()
                .join(visited.select("number", "reached"), ["number", "reached"], "left_anti"))
        visited = visited.unionByName(step.withColumn("hops", F.lit(hop)))
        if checkpoint:
            visited = visited.checkpoint()
        frontier = visited.where(F.col("hops") == hop).select("number", "reached")
    return visited.where(F.col("hops") > 0).select("number", "reached", "hops")


# --- other edge-table reports -------------------------------------------------

def split_two_hop(part1: DataFrame, part2: DataFrame, walk_budget: int = WALK_BUDGET) -> DataFrame:
    """Every walk whose first step is in ``part1`` and second in ``part2``;
    repeats and walks back to the start are kept."""
    first = part1.select(F.col(A).alias("a"), F.col(B).alias("mid"))
    second = part2.select(F.col(A).alias("mid"), F.col(B).alias("c"))
    return two_step_walks(first, second, walk_budget).select(F.col("a").alias(A), F.col("c").alias(B))


def high_indegree_numbers(edges: DataFrame, k: int = 100) -> DataFrame:
    """Called numbers with at least ``k`` distinct callers and their totals.

    Two-level aggregation (pair, then callee) instead of a distinct count, so
    a hub callee is combined map-side rather than in one task.
    """
    per_pair = edges.groupBy(B, A).agg(F.sum("cnt_call").alias("calls"),
                                       F.sum("cnt_duration").alias("duration"))
    return (per_pair.groupBy(B)
            .agg(F.count(F.lit(1)).alias("n_callers"),
                 F.sum("calls").cast("long").alias("total_calls"),
                 F.sum("duration").cast("decimal(20,2)").alias("total_duration"))
            .where(F.col("n_callers") >= k))


def top_callers_page(edges: DataFrame, offset: int = 100, limit: int = 50) -> DataFrame:
    """Callers ranked by total calls, total duration (both descending) and
    number; ranks ``offset + 1`` to ``offset + limit``.

    Only the first ``offset + limit`` callers are ordered globally (a top-k),
    so the ranking never runs in a single task over all callers.
    """
    totals = edges.groupBy(A).agg(F.sum("cnt_call").cast("long").alias("total_calls"),
                                  F.sum("cnt_duration").cast("decimal(20,2)").alias("total_duration"))
    order = [F.col("total_calls").desc(), F.col("total_duration").desc(), F.col(A).asc()]
    head = totals.orderBy(*order).limit(offset + limit)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") > offset).select("rank", A, "total_calls", "total_duration")


def approx_two_hop_reach(edges: DataFrame, exact_below: int = 100, lg_k: int = 14,
                         walk_budget: int = WALK_BUDGET) -> DataFrame:
    """Estimated |R(a)| for every caller with R(a) non-empty.

    Walk ends are folded into mergeable HyperLogLog sketches (2^lg_k
    buckets, about 0.8% error at 14) map-side, so the large reach sets are
    never shuffled value by value.  Callers whose estimate is
    at most twice ``exact_below`` are recounted exactly from walks that start
    at them only, which makes small reaches exact.
    """
    pairs = pair_counts(edges)
    est = (walk_ends(pairs, walk_budget=walk_budget)
           .groupBy("a").agg(F.hll_sketch_estimate(F.hll_sketch_agg("c", lg_k)).alias("est")))
    small = est.where(F.col("est") <= 2 * exact_below).select(F.col("a").alias(A))
    exact = (walk_ends(pairs, starts=small, walk_budget=walk_budget).distinct()
             .groupBy("a").agg(F.count(F.lit(1)).alias("exact")))
    return (est.join(exact, "a", "left")
            .select(F.col("a").alias(A),
                    F.coalesce("exact", "est").cast("long").alias("est_two_hop")))
