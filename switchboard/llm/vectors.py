"""Near-duplicate vectors by search in a robust-pruned neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.operators.components import connected_components
from switchboard.llm.storage import materialize

#: Neighbours kept for each vector in a shard, and the slack of the pruning rule.  The rule compares squared lengths,
#: and members of a cluster of copies are about twice as far, by these, from each other as from its centre; so 2 keeps them linked.
DEGREE, ALPHA = 24, 2.0
#: Vectors kept in view while walking towards a query.
BEAM = 32
#: Rows compared at a time.
BLOCK = 512
#: Links of a vector up to which its group counts as small in the audit.
FEW_LINKS = 10


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack(vectors.to_numpy()).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def prune(unit: np.ndarray, node: int, pool: np.ndarray) -> np.ndarray:
    """Robust pruning: keep the nearest of the pool, drop what is clearly nearer to it than to the node, repeat."""
    distance = 1.0 - unit[pool] @ unit[node]
    order = np.argsort(distance, kind="stable")
    pool, distance = pool[order], distance[order]
    between = 1.0 - unit[pool] @ unit[pool].T
    kept, alive = [], np.ones(len(pool), bool)
    while alive.any() and len(kept) < DEGREE:
        nearest = int(alive.argmax())
        kept.append(pool[nearest])
        alive &= ALPHA * between[nearest] > distance
        alive[nearest] = False
    return np.array(kept, np.int64)


def build_graph(unit: np.ndarray, seed: int = 0) -> list[np.ndarray]:
    """The pruned neighbours of every vector of a shard, with links in both directions.

    A vector's pool holds its nearest vectors and a few others drawn at random,
    which keep far groups connected.
    """
    n, rng = len(unit), np.random.default_rng(seed)
    near = min(2 * DEGREE, n - 1)
    out: list[np.ndarray] = []
    for start in range(0, n, BLOCK):
        likeness = unit[start : start + BLOCK] @ unit.T
        likeness[np.arange(len(likeness)), np.arange(start, start + len(likeness))] = -np.inf
        nearest = np.argpartition(-likeness, near - 1, axis=1)[:, :near] if near else np.empty((len(likeness), 0), np.int64)
        others = rng.integers(0, n, (len(likeness), 8))
        for i, pool in enumerate(np.concatenate([nearest, others], axis=1), start):
            pool = np.unique(pool)
            out.append(prune(unit, i, pool[pool != i]))
    back: list[list[int]] = [[] for _ in range(n)]
    for i, kept in enumerate(out):
        for k in kept:
            back[k].append(i)
    for i in range(n):
        pool = np.union1d(out[i], np.array(back[i], np.int64))
        out[i] = pool if len(pool) <= DEGREE else prune(unit, i, pool)
    return out


def search_graph(unit: np.ndarray, neighbours: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Find, for each vector of a shard, the others with a cosine of at least ``least``.

    ``neighbours`` has one row per vector, padded with -1.  All queries of a
    block walk together: from the medoid towards the query, always expanding
    the best vector in view, until none is left.  Then the range expands: the
    neighbours of everything within range are looked at until nothing new is.
    As every query is indexed itself, its own node is a second start.  Each
    cosine is computed from the vectors before a pair is reported.
    """
    n = len(unit)
    medoid = int((unit @ unit.mean(axis=0)).argmax())
    for start in range(0, n, BLOCK):
        queries = np.arange(start, min(n, start + BLOCK))
        rows = np.arange(len(queries))
        likeness = np.full((len(queries), n), -2.0)
        expanded = np.zeros((len(queries), n), bool)

        def look(row: np.ndarray, node: np.ndarray) -> None:
            valid = node >= 0
            row, node = row[valid], node[valid]
            new = likeness[row, node] == -2.0
            row, node = row[new], node[new]
            for at in range(0, len(row), 65_536):
                r, k = row[at : at + 65_536], node[at : at + 65_536]
                likeness[r, k] = np.einsum("ij,ij->i", unit[queries[r]], unit[k])

        look(rows, np.full(len(rows), medoid))
        look(rows, queries)
        walking = rows
        while len(walking):
            view = min(BEAM, n)
            best = np.argpartition(-likeness[walking], view - 1, axis=1)[:, :view]
            value = np.take_along_axis(likeness[walking], best, axis=1)
            value[np.take_along_axis(expanded[walking], best, axis=1) | (value == -2.0)] = -np.inf
            pick = value.argmax(axis=1)
            on = value[np.arange(len(walking)), pick] > -np.inf
            walking, node = walking[on], best[np.arange(len(best)), pick][on]
            expanded[walking, node] = True
            look(np.repeat(walking, neighbours.shape[1]), neighbours[node].ravel())
        while True:
            row, node = np.nonzero((likeness >= least) & ~expanded)
            if not len(row):
                break
            row, node = row[:65_536], node[:65_536]
            expanded[row, node] = True
            look(np.repeat(row, neighbours.shape[1]), neighbours[node].ravel())
        row, node = np.nonzero(likeness >= least)
        other = queries[row] != node
        yield queries[row[other]], node[other]


def _nearest_pivots(unit: np.ndarray, pivots: np.ndarray, overlap: int) -> np.ndarray:
    likeness = unit @ pivots.T
    count = min(overlap, len(pivots))
    return np.sort(np.argpartition(-likeness, count - 1, axis=1)[:, :count], axis=1)


def _apart(unit: np.ndarray, most_alike: float = 0.9) -> np.ndarray:
    """Leave out pivots that are nearly equal to an earlier one, so that a group of copies has one nearest pivot."""
    kept: list[int] = []
    for i, likeness in enumerate(unit):
        if not kept or (unit[kept] @ likeness).max() < most_alike:
            kept.append(i)
    return unit[kept]


def _cluster(classes: DataFrame, overlap: int, cluster_rows: int, most_pivots: int) -> DataFrame:
    """Give each vector the numbers of its nearest pivots among those of its label.

    Pivots are drawn by a hash of the id, about one for ``cluster_rows`` vectors
    of a label and at most about ``most_pivots`` in all, which bounds what every
    task holds.
    """
    sizes = classes.groupBy("label", "dim").agg(F.count("*").alias("rows"))
    total = max(1, classes.count())
    every = max(cluster_rows, total // most_pivots)
    drawn = classes.join(sizes.where(F.col("rows") > every), ["label", "dim"]).where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0)
    pivots = {key: _apart(_unit(group["embedding"])) for key, group in drawn.select("label", "dim", "id", "embedding").orderBy("id").toPandas().groupby(["label", "dim"])}
    held = classes.sparkSession.sparkContext.broadcast(pivots)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            clusters = pd.Series([[0]] * len(batch), index=batch.index, dtype=object)
            for key, group in batch.groupby(["label", "dim"]):
                if key in held.value:
                    clusters[group.index] = pd.Series(list(_nearest_pivots(_unit(group["embedding"]), held.value[key], overlap)), index=group.index)
            yield batch.assign(clusters=clusters)

    return classes.mapInPandas(assign, f"{_ddl(classes)}, clusters array<int>")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def _deal(clustered: DataFrame, shard_rows: int) -> DataFrame:
    """Deal clusters into shards of a bounded size.

    A cluster of more than ``shard_rows`` vectors is cut into blocks, and each
    pair of its blocks makes a shard, so that any two of its vectors still meet.
    """
    rows = clustered.withColumn("cluster", F.explode("clusters"))
    blocks = rows.groupBy("label", "dim", "cluster").agg(F.ceil(F.count("*") / (shard_rows / 2)).cast("int").alias("blocks"))
    blocks = blocks.withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")))
    return (rows.join(blocks, ["label", "dim", "cluster"])
            .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("shard", F.concat_ws("/", "label", "dim", "cluster", F.least("block", "other"), F.greatest("block", "other")))
            .select("shard", "id", "copies", "embedding", "clusters", "cluster", "block"))


def _build_shard(group: pd.DataFrame) -> pd.DataFrame:
    ids = group["id"].to_numpy()
    graph = build_graph(_unit(group["embedding"]))
    return pd.DataFrame({"id": ids, "neighbours": [ids[kept] for kept in graph]})


def _search_shard(group: pd.DataFrame, least: float) -> pd.DataFrame:
    group = group.sort_values("id", ignore_index=True)
    ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
    unit = _unit(group["embedding"])
    adjacent = np.full((len(ids), max(map(len, group["neighbours"]))), -1, np.int64) if len(ids) else np.empty((0, 0), np.int64)
    for i, listed in enumerate(group["neighbours"]):
        at = np.minimum(np.searchsorted(ids, listed), len(ids) - 1)
        at = at[ids[at] == listed]
        adjacent[i, : len(at)] = at
    # A pair that meets in several shards is counted where it shares its first cluster, and within one block in the block's own shard.
    clusters = np.full((len(ids), max(map(len, group["clusters"]))), -1)
    for i, listed in enumerate(group["clusters"]):
        clusters[i, : len(listed)] = listed
    here, block = group["cluster"].iloc[0], group["block"].to_numpy()
    mixed = block.min() != block.max()
    n_links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for a, b in search_graph(unit, adjacent, least):
        shared = (clusters[a][:, :, None] == clusters[b][:, None, :]) & (clusters[a][:, :, None] >= 0)
        earlier = (shared.any(axis=2) & (clusters[a] < here)).any(axis=1)
        counted = ~earlier & ~(mixed & (block[a] == block[b]))
        np.add.at(n_links, a[counted], copies[b[counted]])
        while True:
            low = np.minimum(root[a], root[b])
            if (root[a] == low).all() and (root[b] == low).all():
                break
            held = root.copy()
            np.minimum.at(root, held[a], low)
            np.minimum.at(root, held[b], low)
            while (root[root] != root).any():
                root = root[root]
    return pd.DataFrame({"id": ids, "n_links": n_links, "root": ids[root]})


def find_links(classes: DataFrame, least: float, overlap: int, cluster_rows: int = 400, shard_rows: int = 2000, most_pivots: int = 10_000) -> DataFrame:
    """For each distinct vector (id, n_links, root): how many others are linked, and one with which it is connected, per shard."""
    shards = materialize(_deal(_cluster(classes, overlap, cluster_rows, most_pivots), shard_rows), "vector-shards")
    graph = (shards.groupBy("shard").applyInPandas(_build_shard, "id long, neighbours array<long>")
             .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")))
    return materialize(shards.join(graph, "id").groupBy("shard").applyInPandas(
        lambda group: _search_shard(group, least), "id long, n_links long, root long"), "vector-links")


def audit_recall(classes: DataFrame, found: DataFrame, least: float, queries: int = 1024) -> tuple[float, float]:
    """How much was found for about ``queries`` vectors, compared with all others of their label.

    Returns the recall overall and that of vectors with few links, each the mean
    over the vectors that have links.  The first is the share of all true links
    if that is smaller, so that neither large nor small groups hide a loss.
    """
    every = max(1, classes.count() // queries)
    drawn = classes.where(F.pmod(F.xxhash64("id", F.lit("audit")), F.lit(every)) == 0).limit(4 * queries).toPandas()
    if drawn.empty:
        return 1.0, 1.0
    held = classes.sparkSession.sparkContext.broadcast({k: (g["id"].to_numpy(), _unit(g["embedding"])) for k, g in drawn.groupby(["label", "dim"])})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, group in batch.groupby(["label", "dim"]):
                if key in held.value:
                    ids, unit = held.value[key]
                    near = (unit @ _unit(group["embedding"]).T >= least) & (ids[:, None] != group["id"].to_numpy())
                    yield pd.DataFrame({"id": ids, "n": (near * group["copies"].to_numpy()).sum(axis=1)})

    true = classes.mapInPandas(compare, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    hit = F.least("n", "n_links")
    by_link, by_vector, small = true.where("n > 0").join(links, "id").agg(
        F.sum(hit) / F.sum("n"), F.avg(hit / F.col("n")), F.avg(F.when(F.col("n") <= FEW_LINKS, hit / F.col("n")))).first()
    return (1.0 if by_link is None else min(by_link, by_vector)), (1.0 if small is None else small)


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", least_recall: float = 0.95) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``.

    Returns (id, n_links, component_id, recall, small_recall) with one row per
    input row: the number of other vectors linked directly, the smallest id that
    can be reached by links, and the recall in an audit by brute force, overall
    and in small groups.  A search stays within a shard, so two vectors that
    share no cluster are not compared.  If the audit finds less than
    ``least_recall`` in either, the search is repeated with vectors in twice as
    many cluster shards, until they are in all of their label.

    Vectors that are null, empty or zero, hold null or non-finite components or
    have no label link with nothing; so do vectors of different lengths.  Equal
    vectors are searched for once.  Rows that repeat an id count as one vertex.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = materialize(rows.withColumn("usable", usable), "vectors")
    classes = materialize(rows.where("usable").groupBy("label", "embedding").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                          .withColumn("dim", F.size("embedding")), "distinct-vectors")
    overlap, most_clusters = 2, classes.count()
    while True:
        found = find_links(classes, least, overlap)
        recall, small_recall = audit_recall(classes, found, least)
        if min(recall, small_recall) >= least_recall or overlap >= most_clusters:
            break
        overlap *= 2
    roots = connected_components(found.where("id <> root").select("id", "root"))
    summed = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    named = (classes.select("label", "embedding", "copies", "id").join(summed, "id").join(roots, F.col("id") == F.col("node"), "left")
             .select("label", "embedding", (F.col("n_links") + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id")))
    linked = rows.where("usable").join(named, ["label", "embedding"]).select("id", "n_links", "component_id")
    alone = rows.where("NOT usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).withColumns({"recall": F.lit(recall), "small_recall": F.lit(small_recall)})
