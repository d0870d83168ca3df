"""Shards of near-equal size, cut along document metadata by a K-d tree."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from switchboard.llm.storage import materialize
from switchboard.session import work_path

#: Bits of an axis value that hold the metadata coordinate; the rest separate rows that share it.
COORDINATE_BITS, TIE_BITS = 32, 30


@dataclass(frozen=True)
class Split:
    """Rows of ``node`` whose value on ``axis`` exceeds ``value`` go to the right child."""

    node: int
    axis: int
    value: int


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text (none for null) plus one."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _axis(coordinate: Column, tie: Column) -> Column:
    """A coordinate from 0 to 1 as a long, followed by bits that separate equal coordinates."""
    top = F.floor(F.coalesce(coordinate, F.lit(0.0)) * (2**COORDINATE_BITS - 1)).cast("long")
    return F.shiftleft(top, TIE_BITS).bitwiseOR(F.pmod(tie, F.lit(2**TIE_BITS)))


def metadata_axes(docs: DataFrame, id_col: str, text_col: str, label_cols: list[str]) -> list[Column]:
    """Axes of the tree: the id, the logarithm of the size and a hash of each label."""
    low, high = docs.agg(F.min(id_col).cast("double"), F.max(id_col).cast("double")).first()
    span = max((high or 0.0) - (low or 0.0), 1.0)
    tie = F.xxhash64(F.col(id_col), F.crc32(F.coalesce(F.col(text_col), F.lit(""))))
    coordinates = [(F.col(id_col).cast("double") - F.lit(low or 0.0)) / span,
                   F.least(F.log2(text_size(F.col(text_col)).cast("double")) / 40, F.lit(1.0)),
                   *(F.crc32(F.col(c).cast("string")) / F.lit(float(2**32)) for c in label_cols)]
    return [_axis(c, tie) for c in coordinates]


def _descend(splits: list[Split], axes: list[Column], named: dict[int, int] | None = None) -> Column:
    """The leaf of a row, or its name: children of node n are 2n and 2n + 1, the root is 1."""
    by_node = {s.node: s for s in splits}

    def below(node: int) -> Column:
        s = by_node.get(node)
        if s is None:
            return F.lit((named or {}).get(node, node))
        return F.when(axes[s.axis] > F.lit(s.value), below(2 * node + 1)).otherwise(below(2 * node))

    return below(1)


def _weighted_cuts(rows: DataFrame, shares: dict[int, float], n_axes: int, buckets: int, tolerance: float) -> list[Split]:
    """Cut each node along its widest axis where the rows on the left hold the wanted share of its bytes.

    The cut is a weighted median found by narrowing: sum the bytes of equal
    slices of the axis, keep the slice in which the wanted share is reached,
    and slice that again until what it holds is within the tolerance.
    """
    ends = [f(f"a{i}").alias(f"{name}{i}") for i in range(n_axes) for f, name in ((F.min, "low"), (F.max, "high"))]
    found = rows.groupBy("node").agg(F.sum("size").alias("bytes"), *ends).collect()
    if not found:
        return []
    axis, low, high, total = {}, {}, {}, {}
    for r in found:
        n = r["node"]
        axis[n] = max(range(n_axes), key=lambda i: ((r[f"high{i}"] >> TIE_BITS) - (r[f"low{i}"] >> TIE_BITS), -i))
        low[n], high[n], total[n] = r[f"low{axis[n]}"], r[f"high{axis[n]}"], r["bytes"]
    left, cuts = dict.fromkeys(axis, 0), {}
    values = F.array(*(f"a{i}" for i in range(n_axes)))
    while len(cuts) < len(axis):
        live = [n for n in axis if n not in cuts]
        step = {n: (high[n] - low[n]) // buckets + 1 for n in live}
        sought = rows.sparkSession.createDataFrame([(n, axis[n], low[n], high[n], step[n]) for n in live],
                                                   "node int, axis int, low long, high long, step long")
        slices = (rows.join(F.broadcast(sought), "node").select("node", "size", "low", "high", "step", F.get(values, F.col("axis")).alias("value"))
                  .where("value BETWEEN low AND high").groupBy("node", F.expr("(value - low) DIV step").alias("slice"))
                  .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect())
        for n in live:
            before, wanted = left[n], shares[n] * total[n]
            for number, held, count in sorted((r["slice"], r["bytes"], r["rows"]) for r in slices if r["node"] == n):
                if before + held >= wanted:
                    break
                before += held
            first = low[n] + number * step[n]
            if step[n] == 1 or count == 1 or held <= tolerance * total[n]:
                cuts[n] = first - 1 if wanted - before < before + held - wanted else first + step[n] - 1
            else:
                low[n], high[n], left[n] = first, min(high[n], first + step[n] - 1), before
    return [Split(n, axis[n], cut) for n, cut in cuts.items()]


def plan_shards(rows: DataFrame, n_axes: int, shards: int, buckets: int = 4096, tolerance: float = 0.0005) -> tuple[list[Split], dict[int, int]]:
    """Split rows (size, a0, a1, ...) into ``shards`` leaves; returns the splits and the shard of each leaf.

    A node that is to become m shards is cut so that its left child holds
    floor(m / 2) of m parts of its bytes.  Each level of the tree takes a few
    aggregations over all rows, whose results hold at most ``buckets`` sums per
    node; a cut is off by at most ``tolerance`` of its node's bytes, or one row.
    """
    splits: list[Split] = []
    axes = [F.col(f"a{i}") for i in range(n_axes)]
    open_nodes, leaves = {1: shards}, {}
    while open_nodes:
        leaves |= {n: m for n, m in open_nodes.items() if m == 1}
        open_nodes = {n: m for n, m in open_nodes.items() if m > 1}
        if not open_nodes:
            break
        level = rows.withColumn("node", _descend(splits, axes)).where(F.col("node").isin(list(open_nodes)))
        cuts = _weighted_cuts(level, {n: (m // 2) / m for n, m in open_nodes.items()}, n_axes, buckets, tolerance)
        splits += cuts
        cut = {s.node for s in cuts}
        # A node without rows cannot be cut; its first shard stands for it and the others stay empty.
        leaves |= {n: 1 for n in open_nodes if n not in cut}
        open_nodes = {c: part for n, m in open_nodes.items() if n in cut for c, part in ((2 * n, m // 2), (2 * n + 1, m - m // 2))}
    return splits, {leaf: shard for shard, leaf in enumerate(sorted(leaves))}


def write_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                 label_cols: tuple[str, ...] = ("source", "lang")) -> str:
    """Write ``docs`` as ``shards`` folders of near-equal bytes and return their parent folder.

    The folder holds ``shard=N`` parts whose rows carry the document in a
    struct ``doc``, so that its column names cannot clash.  Rows that are equal
    in id and text go to one shard; null ids and labels count as the lowest
    value.  With fewer distinct rows than shards some shards stay empty.

    The tree is planned over ids, sizes and labels alone.  The texts move once,
    to their shard, and a large shard is written by several tasks.
    """
    axes = metadata_axes(docs, id_col, text_col, list(label_cols))
    rows = materialize(docs.select(text_size(F.col(text_col)).alias("size"), *(a.alias(f"a{i}") for i, a in enumerate(axes))), "shard-plan")
    splits, shard_of = plan_shards(rows, len(axes), shards)
    shard = _descend(splits, [F.col(f"a{i}") for i in range(len(axes))], shard_of)
    placed = docs.select(F.struct("*").alias("doc"), *(a.alias(f"a{i}") for i, a in enumerate(axes))).select(
        "doc", shard.alias("shard"))
    path = work_path(docs.sparkSession, "shards")
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return path


def read_shards(docs: DataFrame, path: str) -> DataFrame:
    """Read written shards back as (shard, slot, doc); slots number the rows of a shard from 0 without gaps.

    ``docs`` only lends its schema.  A row's slot is its place in its file plus
    the rows of the files before it, so nothing is sorted; the table of these
    counts has one row per file and is broadcast, so no text moves again.
    """
    schema = docs.select(F.struct("*").alias("doc"), F.lit(0).alias("shard")).schema
    rows = docs.sparkSession.read.schema(schema).parquet(path).select(
        "shard", "doc", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"))
    before = (rows.groupBy("shard", "file").count()
              .select("shard", "file", (F.sum("count").over(W.partitionBy("shard").orderBy("file")) - F.col("count")).alias("before")))
    return rows.join(F.broadcast(before), ["shard", "file"]).select("shard", (F.col("before") + F.col("place")).alias("slot"), "doc")
