"""Who belongs together in the contact network: similar callers, central
numbers and groups in mutual contact.

Edges are rows ``(calling_party_number, called_party_number, ...)``; numbers
compare exactly as stored, repeated rows count once, and rows with a NULL
number are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from switchboard.operators.components import connected_components
from switchboard.operators.network import WALK_BUDGET, A, B, two_step_walks
from switchboard.session import held_by, materialize


def contacts(edges: DataFrame) -> DataFrame:
    """Distinct ``(caller, callee)`` pairs."""
    return edges.select(F.col(A).alias("caller"), F.col(B).alias("callee")).dropna().distinct()


# --- similar callers ----------------------------------------------------------

def _contact_lists(edges: DataFrame, min_shared: int, min_similarity: float) -> DataFrame:
    """Contacts of callers that may have a partner, with the list's ``size``,
    how many contacts a partner must share (``needed``) and each contact's
    ``place`` when the rarest comes first."""
    pairs = materialize(contacts(edges), "contacts")
    sizes = pairs.groupBy("caller").agg(F.count("*").alias("size")).where(F.col("size") >= min_shared)
    callers = pairs.groupBy("callee").agg(F.count("*").alias("callers"))
    rarest_first = Window.partitionBy("caller").orderBy("callers", "callee")
    needed = F.greatest(F.lit(min_shared), F.ceil(min_similarity * F.col("size") - 1e-9))
    return pairs.join(sizes, "caller").join(callers, "callee").select(
        "caller", "callee", "size", needed.alias("needed"), F.row_number().over(rarest_first).alias("place"))


def similar_callers(edges: DataFrame, min_shared: int = 3, min_similarity: float = 0.25,
                    walk_budget: int = WALK_BUDGET) -> DataFrame:
    """Pairs of callers that share at least ``min_shared`` contacts and whose
    contacts overlap by ``min_similarity`` (shared contacts / all contacts).

    Pairing up all callers of every number would take the square of the
    callers of a popular one.  But two callers that share enough contacts
    share one of their rarest: if ``needed`` must be shared, leaving out all but
    ``needed - 1`` of either list still leaves one in common.  So only these rare
    contacts pair callers up, and a number everyone calls is hardly ever among
    them.  Pairs whose lists differ too much in length, or have too little left
    behind the contact that pairs them, are dropped at once.  The rest is
    counted exactly.
    """
    lists = materialize(_contact_lists(edges, min_shared, min_similarity), "contact-lists")
    rare = lists.where(F.col("place") <= F.col("size") - F.col("needed") + 1)
    side = F.struct("caller", "size", "place")
    met = two_step_walks(rare.select(side.alias("a"), F.col("callee").alias("mid")),
                         rare.select(F.col("callee").alias("mid"), side.alias("c")), walk_budget)
    a, c = F.col("a"), F.col("c")
    # With this contact the first they share, at most the shorter rest of either list can follow.
    most = 1 + F.least(a["size"] - a["place"], c["size"] - c["place"])
    enough = F.greatest(F.lit(min_shared), F.ceil(min_similarity / (1 + min_similarity) * (a["size"] + c["size"]) - 1e-9))
    candidates = materialize(met.where((a["caller"] < c["caller"]) & (most >= enough)).select(
        a["caller"].alias("number_a"), c["caller"].alias("number_b"), (a["size"] + c["size"]).alias("sizes")).distinct(), "candidates")

    partner = F.struct("number_b", "sizes")
    shared = (two_step_walks(candidates.select(partner.alias("a"), F.col("number_a").alias("mid")),
                             lists.select(F.col("caller").alias("mid"), F.col("callee").alias("c")), walk_budget)
              .select(F.col("mid").alias("number_a"), F.col("a.number_b").alias("caller"), "a.sizes", F.col("c").alias("callee"))
              .join(lists.select("caller", "callee"), ["caller", "callee"], "left_semi")
              .groupBy("number_a", F.col("caller").alias("number_b"), "sizes").agg(F.count("*").alias("shared")))
    return (shared.select("number_a", "number_b", "shared", (F.col("shared") / (F.col("sizes") - F.col("shared"))).alias("similarity"))
            .where((F.col("shared") >= min_shared) & (F.col("similarity") >= min_similarity)))


# --- central numbers ----------------------------------------------------------

def contact_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3, most_rounds: int = 200) -> DataFrame:
    """Score every number by the scores of those who call it.

    A number's rank is ``1 - damping`` plus ``damping`` times what it receives:
    each caller hands its rank out in equal parts to its contacts, and numbers
    that call nobody hand theirs to everyone.  Ranks add up to the count of
    numbers.

    Rounds repeat until no rank changes by more than ``tolerance`` of itself.
    Changes shrink by ``damping`` or faster, so what is missing then is at most
    damping / (1 - damping) times as much: 0.6% with the defaults.  Ranks are
    written after every round, so the plan does not grow.  A number called by
    many is summed up before the shuffle.  To move little in each round, short ids
    stand for the numbers, and the contacts stay where they are.
    """
    pairs = materialize(contacts(edges), "contacts")
    ends = pairs.select(F.explode(F.array(F.struct(F.col("caller").alias("number"), F.lit(1).alias("calls")),
                                          F.struct(F.col("callee").alias("number"), F.lit(0).alias("calls")))).alias("end"))

    def written(ranks: DataFrame) -> tuple[DataFrame, dict]:
        """Ranks on disk, and how many there are, what silent numbers hold and the largest change, as seen while writing."""
        seen = Observation()
        silent = F.coalesce(F.sum(F.when(F.col("contacts") == 0, F.col("rank"))), F.lit(0.0))
        observed = ranks.observe(seen, F.count("*").alias("numbers"), silent.alias("silent"), F.max("change").alias("change"))
        return materialize(observed.drop("change"), "ranks"), seen.get

    numbers = materialize(ends.groupBy("end.number").agg(F.sum("end.calls").alias("contacts"))
                          .withColumn("id", F.monotonically_increasing_id()), "numbers")
    id_of = lambda name: numbers.select(F.col("number").alias(name), F.col("id").alias(f"{name}_id"))
    links = materialize(pairs.join(id_of("caller"), "caller").join(id_of("callee"), "callee").select("caller_id", "callee_id"), "links")
    ranks, state = written(numbers.select("id", "contacts", F.lit(1.0).alias("rank"), F.lit(1.0).alias("change")))
    with held_by(links, "caller_id") as held:
        for _ in range(most_rounds):
            if not state["numbers"] or state["change"] <= tolerance:
                return numbers.select("id", "number").join(ranks, "id").select("number", "rank")
            parts = ranks.where("contacts > 0").select(F.col("id").alias("caller_id"), (F.col("rank") / F.col("contacts")).alias("part"))
            handed = (held.join(parts, "caller_id")
                      .groupBy(F.col("callee_id").alias("id")).agg(F.sum("part").alias("received")))
            rank = 1 - damping + damping * (F.coalesce("received", F.lit(0.0)) + state["silent"] / state["numbers"])
            ranks, state = written(ranks.join(handed, "id", "left").select(
                "id", "contacts", rank.alias("rank"), (F.abs(rank - F.col("rank")) / F.col("rank")).alias("change")))
    raise RuntimeError(f"ranks still change after {most_rounds} rounds")


# --- groups -------------------------------------------------------------------

def contact_groups(edges: DataFrame) -> DataFrame:
    """Circles of numbers that call each other, directly or through others.

    Two numbers are linked when each has called the other.  Every linked number
    gets the smallest number of its circle and the circle's size.
    """
    pairs = contacts(edges)
    back = pairs.select(F.col("callee").alias("caller"), F.col("caller").alias("callee"))
    links = pairs.where(F.col("caller") < F.col("callee")).join(back, ["caller", "callee"], "left_semi")
    found = connected_components(links).select(F.col("node").alias("number"), F.col("root").alias("group_number"))
    groups = found.groupBy("group_number").agg((F.count("*") + 1).alias("members"))
    first = groups.select(F.col("group_number").alias("number"), "group_number", "members")
    return found.join(groups, "group_number").select("number", "group_number", "members").unionByName(first)


def circle_density(edges: DataFrame, walk_budget: int = WALK_BUDGET) -> DataFrame:
    """How many of a number's contacts are in contact with each other.

    Contacts are undirected here.  Every triangle is found once, from its number
    with the fewest contacts: links point from the number with fewer contacts to
    that with more, so nobody has many outgoing ones and the pairs to test stay
    few, however popular a number is.
    """
    pairs = contacts(edges).where(F.col("caller") != F.col("callee"))
    links = materialize(pairs.select(F.least("caller", "callee").alias("a"), F.greatest("caller", "callee").alias("b")).distinct(), "undirected")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degrees = materialize(both.groupBy("a").agg(F.count("*").alias("contacts")), "degrees")
    degree = lambda name: degrees.select(F.col("a").alias(name), F.struct("contacts", "a").alias(f"{name}_rank"))
    ranked = links.join(degree("a"), "a").join(degree("b"), "b")
    upward = F.col("a_rank") < F.col("b_rank")
    out = materialize(ranked.select(F.when(upward, F.col("a")).otherwise(F.col("b")).alias("low"),
                                    F.when(upward, F.col("b_rank")).otherwise(F.col("a_rank")).alias("high")), "upward-links")
    forks = two_step_walks(out.select(F.col("high").alias("a"), F.col("low").alias("mid")),
                           out.select(F.col("low").alias("mid"), F.col("high").alias("c")), walk_budget).where("a < c")
    triangles = forks.select("mid", F.col("a.a").alias("low"), F.col("c").alias("high")).join(out, ["low", "high"], "left_semi")
    corners = (triangles.select(F.explode(F.array("mid", "low", F.col("high.a"))).alias("a"))
               .groupBy("a").agg(F.count("*").alias("linked_pairs")))
    linked = F.coalesce("linked_pairs", F.lit(0).cast("long"))
    return degrees.join(corners, "a", "left").select(
        F.col("a").alias("number"), "contacts", linked.alias("linked_pairs"),
        F.when(F.col("contacts") > 1, linked / (F.col("contacts") * (F.col("contacts") - 1) / 2)).alias("density"))
