"""Exact duplicates of texts, with frequent texts handled apart from the rest."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.llm.storage import materialize


def text_digest(text: Column) -> Column:
    """SHA-256 of a text whose runs of ASCII white space count as one space; null counts as empty."""
    one_spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(F.encode(one_spaced, "UTF-8"), 256)


def row_key(id_: Column, digest: Column) -> Column:
    """One string for the id and the text of a row; the id may be null."""
    return F.concat(digest, F.lit(":"), F.coalesce(id_.cast("string"), F.lit("")))


def frequent_items(batches: Iterator[pd.DataFrame], counters: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one partition: at most ``counters`` values with lower bounds of their counts.

    Every value that makes up more than 1/(counters + 1) of the rows is among them.
    """
    held: Counter = Counter()
    for batch in batches:
        held.update(batch.iloc[:, 0].value_counts().to_dict())
        if len(held) > counters:
            cut = held.most_common(counters + 1)[-1][1]
            held = Counter({value: n - cut for value, n in held.items() if n > cut})
    yield pd.DataFrame({"digest": list(held.keys()), "n": list(held.values())}).astype({"digest": object, "n": "int64"})


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = 1000) -> DataFrame:
    """Find the row that stays for every group of equal texts.

    Returns (id, digest, keep_id, group_size, kept) with one row per input row.
    The smallest id of a group stays.  A Misra-Gries summary proposes the
    digests that may be frequent; their exact counts and smallest ids, at most
    ``counters`` rows, are broadcast, so that copies of a frequent text are
    settled where they are read.  All other digests go through a shuffle, in
    which none of them can make up more than 2 rows in ``counters``.

    Null and empty texts are equal.  A null id never stays where its group has
    another id.  Rows that repeat one id share its decision.  Other columns are
    ignored, whatever their names.
    """
    hashed = materialize(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")), "digests")
    proposed = (hashed.select("digest").mapInPandas(lambda b: frequent_items(b, counters), "digest string, n long")
                .groupBy("digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "digest").limit(counters))
    group = [F.min("id").alias("keep_id"), F.count("*").alias("group_size")]
    winners = materialize(hashed.join(F.broadcast(proposed.select("digest")), "digest").groupBy("digest").agg(*group)
                          .where("group_size > 1"), "frequent")
    frequent = hashed.join(F.broadcast(winners), "digest")
    rest = hashed.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
    settled = rest.join(rest.groupBy("digest").agg(*group), "digest")
    return (frequent.unionByName(settled)
            .select("id", "digest", "keep_id", "group_size", F.expr("id <=> keep_id").alias("kept")))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one per group of equal texts, with all their columns.

    Rows that repeat the id and text of a row that stays are dropped as well.
    """
    stay = (duplicate_groups(docs, id_col, text_col).where("kept")
            .select(row_key(F.col("id"), F.col("digest")).alias("row_key")).distinct())
    rows = docs.select(F.struct("*").alias("doc"), row_key(F.col(id_col), text_digest(F.col(text_col))).alias("row_key"))
    return rows.join(stay, "row_key", "left_semi").dropDuplicates(["row_key"]).select("doc.*")
