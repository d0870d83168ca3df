"""Mixtures of sources with given weights, drawn by balanced sampling.

The cube method starts from each document's inclusion probability and moves
the probabilities within the null space of the balancing constraints until
they are 0 or 1, so the totals of documents and of words stay where the
probabilities put them.  With two constraints, any three undecided documents
allow such a move; what is left undecided is two documents per source.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from switchboard.llm.storage import materialize

SETTLED = 1e-9


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], total_share: float, most: float) -> DataFrame:
    """Share out words among sources by weight.

    ``sizes`` has columns source and source_size.  Sources in code point order,
    null last, take the weights in turn.  Together they get ``total_share`` of
    all words, none more than ``most`` times its own; what a source cannot take
    goes to the others by weight.  The table of sources is one row per source,
    so it is ordered in one task.
    """
    by_name, by_need = W.orderBy(F.col("source").asc_nulls_last()), W.orderBy("fill", "place")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.col("place"), F.lit(len(weights))) + 1).cast("int"))
    ranked = (sizes.withColumn("place", F.row_number().over(by_name) - 1).withColumn("weight", weight)
              .withColumn("cap", most * F.col("source_size")).withColumn("fill", F.col("cap") / F.col("weight")))
    # With the sources in the order in which they fill up, the level of the first that is not filled holds for the rest.
    above, from_here = by_need.rowsBetween(W.unboundedPreceding, -1), by_need.rowsBetween(0, W.unboundedFollowing)
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    level = (total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(above), F.lit(0.0))) / F.sum("weight").over(from_here)
    levelled = ranked.withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "place", "level"))).over(everything)["level"])
    return levelled.select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))


def flight(chance: np.ndarray, size: np.ndarray, draw: Callable[[], float]) -> np.ndarray:
    """Settle all but two of the chances, keeping their sum and their sum weighted by size."""
    p, s = chance.tolist(), size.tolist()
    open_: list[int] = []
    for i in range(len(p)):
        if SETTLED < p[i] < 1 - SETTLED:
            open_.append(i)
        if len(open_) < 3:
            continue
        a, b, c = open_
        u = (s[b] - s[c], s[c] - s[a], s[a] - s[b])
        if not any(u):
            u = (1.0, -1.0, 0.0)
        up = min((1 - p[k]) / x if x > 0 else -p[k] / x for k, x in zip(open_, u) if x)
        down = min(p[k] / x if x > 0 else (p[k] - 1) / x for k, x in zip(open_, u) if x)
        move = up if draw() * (up + down) < down else -down
        for k, x in zip(open_, u):
            p[k] += move * x
        open_ = [k for k in open_ if SETTLED < p[k] < 1 - SETTLED]
    return np.array(p)


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Settle the last two chances so that the words taken are nearest to what they promised."""
    p = chance.copy()
    left = np.flatnonzero((p > SETTLED) & (p < 1 - SETTLED))
    wanted = float((p[left] * size[left]).sum())
    picks = [np.array([(n >> k) & 1 for k in range(len(left))], float) for n in range(2 ** len(left))]
    p[left] = min(picks, key=lambda pick: (abs(float((pick * size[left]).sum()) - wanted), *pick))
    return p


def _settle(rows: DataFrame, last: bool, ties: list[str]) -> DataFrame:
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["order", "size", *ties], kind="stable")
        draws = np.random.default_rng([int(group["block"].iloc[0]), len(group), int(group["size"].sum())])
        chance, size = group["chance"].to_numpy(float), group["size"].to_numpy(float)
        chance = flight(chance, size, draws.random)
        return group.assign(chance=land(chance, size) if last else chance)

    return rows.groupBy("source", "block").applyInPandas(run, rows.schema)


def draw_mixture(docs: DataFrame, weights: list[float], total_share: float = 1.5, most: int = 2, id_col: str = "doc_id",
                 text_col: str = "text", source_col: str = "source", block_rows: int = 5_000) -> DataFrame:
    """Decide how often each document enters the mixture.

    Returns (id, size, source, source_size, target, copies).  A source whose
    target is r times its words gives each document floor(r) or one more
    copies, at most ``most``; which ones get one more is decided by the cube
    method, balancing the numbers of documents and of words.  A source's words
    in the mixture differ from its target by less than its two largest documents.

    The flight runs in blocks of about ``block_rows`` documents, so a large
    source is spread over many tasks; each block hands on at most two undecided
    documents, which are settled in further rounds.  Order and random numbers
    depend on ids and sizes alone, so a rerun draws the same mixture.  Null
    texts count as empty and null sources form one source; rows that repeat an
    id are drawn one by one.
    """
    return _draw(_sizes(docs, F.col(id_col), F.col(text_col), F.col(source_col)), weights, total_share, most, block_rows)


def _sizes(docs: DataFrame, id_: Column, text: Column, source: Column, *others: Column) -> DataFrame:
    return docs.select(id_.alias("id"), source.cast("string").alias("source"), count_words(text).alias("size"), *others)


def _draw(sizes: DataFrame, weights: list[float], total_share: float = 1.5, most: int = 2, block_rows: int = 5_000) -> DataFrame:
    """The draw over (id, source, size); further columns order rows of equal id and size, and are returned last."""
    rows, others = materialize(sizes, "mixture-sizes"), sizes.columns[3:]
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    targets = source_targets(totals.select("source", "source_size"), weights, total_share, most)
    sources = materialize(
        targets.join(totals.select(F.col("source").alias("name"), "source_rows"), F.expr("source <=> name")).drop("name")
        .withColumn("ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("whole", F.floor(F.col("ratio") + SETTLED)), "mixture-sources")
    named = sources.withColumnRenamed("source", "name")
    order = F.xxhash64("id", "size")
    undecided = (rows.join(named, F.expr("source <=> name"))
                 .select("id", "source", "size", "source_size", "target", "whole",
                         F.greatest(F.col("ratio") - F.col("whole"), F.lit(0.0)).alias("chance"), order.alias("order"),
                         F.pmod(order, F.ceil(F.col("source_rows") / block_rows)).alias("block"), *others))
    blocks = -(-(sources.agg(F.max("source_rows")).first()[0] or 0) // block_rows)
    decided = None
    while True:
        last = blocks <= 1
        settled = materialize(_settle(undecided, last, others), "mixture")
        is_open = F.col("chance").between(SETTLED, 1 - SETTLED)
        done = settled.where(~is_open)
        decided = done if decided is None else decided.unionByName(done)
        if last:
            break
        blocks = -(-blocks // (block_rows // 2))
        undecided = settled.where(is_open).withColumn("block", F.floor(F.col("block") / (block_rows // 2)))
    return decided.select("id", "size", "source", "source_size", "target", (F.col("whole") + F.round("chance")).cast("int").alias("copies"), *others)


def _with_place(docs: DataFrame) -> DataFrame:
    """``docs`` as (doc, file, place), where file and place name one row and are the same at every read.

    Rows read from files are named by their place there.  Others, and rows that
    a join or an array has multiplied, are written once to give them a place.
    """
    def placed(rows: DataFrame, doc: Column) -> DataFrame:
        return rows.select(doc.alias("doc"), F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))

    try:
        stored = placed(docs, F.struct("*"))
        if stored.groupBy("file", "place").count().where("count > 1").isEmpty():
            return stored
    except AnalysisException:
        pass
    return placed(materialize(docs.select(F.struct("*").alias("doc")), "mixture-documents"), F.col("doc"))


def mix_documents(docs: DataFrame, weights: list[float], id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  **options) -> DataFrame:
    """The mixture itself: each document as many times as it was drawn, with all its columns.

    Documents are told apart by their place in their files, so those without an
    id and those that share one each get their own number of copies.
    """
    rows, doc = _with_place(docs), F.col("doc")
    sizes = _sizes(rows, doc[id_col], doc[text_col], doc[source_col], F.xxhash64(doc[text_col]).alias("text_hash"), F.col("file"), F.col("place"))
    drawn = _draw(sizes, weights, **options).where("copies > 0").select("file", "place", "copies")
    return rows.join(drawn, ["file", "place"]).select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
