"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.session import materialize


def _edge_digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` holds pairs of nodes (numbers or texts) in its first two columns,
    in any direction; pairs with a null side and pairs of a node with itself
    are ignored.  The result has one row (node, root) per node whose root is
    another node, so a node without a row is its own root.

    Each pass hangs every node's larger neighbours on its smallest neighbour,
    then its smaller ones.  Minima are pre-aggregated before the shuffle and
    neighbours are never gathered into a list, so a hub costs no more than its
    share of the edges.
    """
    a, b = links.columns[:2]
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"), F.col(a).isNull().alias("x"),
                          F.col(b).isNull().alias("y"))
             .where("NOT x AND NOT y AND node <> root").select("node", "root").distinct())
    edges = materialize(edges, "links")
    digest = _edge_digest(edges)
    while digest[0]:
        both = edges.union(edges.select("root", "node"))
        smallest = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (both.join(smallest, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.least("low", "node").alias("root")).distinct())
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(lowest, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                                           F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("e"))
                 .select("e.*").where("node <> root").distinct())
        edges = materialize(small, "links")
        before, digest = digest, _edge_digest(edges)
        if digest == before:
            break
    return edges
