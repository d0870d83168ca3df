"""Near-duplicate texts by SimHash fingerprints and a Gray-ordered hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.operators.components import connected_components
from switchboard.llm.exact_dedup import row_key, text_digest
from switchboard.llm.storage import materialize

LOWER_CASE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
ALL_BITS = (1 << 64) - 1
HASHES_AT_ONCE = 65_536


def simhash(text: str | None, shingle_words: int, seed: int) -> int:
    """The 64-bit SimHash of all word shingles of a text, repeats included.

    A bit is 1 if it is set in over half of the shingles' XXH64 hashes.  A text
    with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER_CASE).split()
    if not words:
        return 0
    shingles = zip(*(islice(words, k, None) for k in range(min(shingle_words, len(words)))))
    ones, total = np.zeros(64, np.int64), 0
    while hashes := [xxhash.xxh64_intdigest(b" ".join(s), seed) for s in islice(shingles, HASHES_AT_ONCE)]:
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int, seed: int = 42) -> Column:
    """The SimHash of each text as a long with the same 64 bits."""
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words, seed) for t in texts], np.uint64).view(np.int64))

    return run(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def near_pairs(codes: np.ndarray, most_bits: int, leaf: int = 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions whose codes differ in at most ``most_bits`` bits, in chunks.

    ``codes`` are in Gray order, so neighbours share most bits.  The index is a
    binary tree over runs of them; a node keeps the bits on which all its codes
    agree.  Two nodes are compared by those bits, and a pair of groups that
    already differs too much is dropped whole.
    """
    runs = np.arange(0, len(codes), leaf)
    levels = [(np.bitwise_and.reduceat(codes, runs), np.bitwise_or.reduceat(codes, runs))]
    while len(levels[-1][0]) > 1:
        all_set, any_set = levels[-1]
        pairs = np.arange(0, len(all_set), 2)
        levels.append((np.bitwise_and.reduceat(all_set, pairs), np.bitwise_or.reduceat(any_set, pairs)))
    left = right = np.zeros(1, np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        all_set, any_set = levels[depth]
        # A bit differs for certain where all codes on one side have it and none on the other.
        differ = (all_set[left] & ~any_set[right]) | (all_set[right] & ~any_set[left])
        near = np.bitwise_count(differ) <= most_bits
        left, right = left[near], right[near]
        if depth:
            below = len(levels[depth - 1][0])
            left, right = (np.concatenate([2 * side + k for k in ks]) for side, ks in ((left, (0, 0, 1, 1)), (right, (0, 1, 0, 1))))
            valid = (left <= right) & (right < below)
            left, right = left[valid], right[valid]
    within = np.arange(leaf)
    for start in range(0, len(left), 4096):
        a = (left[start : start + 4096, None, None] * leaf + within[:, None])
        b = (right[start : start + 4096, None, None] * leaf + within)
        a, b = np.broadcast_arrays(a, b)
        valid = (a < b) & (b < len(codes))
        a, b = a[valid], b[valid]
        near = np.bitwise_count(codes[a] ^ codes[b]) <= most_bits
        yield a[near], b[near]


def _roots(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest position connected with each position."""
    root = np.arange(size)
    for a, b in pairs:
        while True:
            low = np.minimum(root[a], root[b])
            before = root.copy()
            np.minimum.at(root, before[a], low)
            np.minimum.at(root, before[b], low)
            while (root[root] != root).any():
                root = root[root]
            if (root[a] == root[b]).all():
                break
    return root


def _link_groups(batches: Iterator[pd.DataFrame], most_bits: int) -> Iterator[pd.DataFrame]:
    """Link each fingerprint to one that is connected with it in its group; rows come sorted by group."""
    def link(group: pd.DataFrame) -> pd.DataFrame:
        codes = group["code"].to_numpy().view(np.uint64)
        order = np.argsort(gray_rank(codes))
        root = _roots(len(codes), near_pairs(codes[order], most_bits))
        ids = group["id"].to_numpy()[order]
        return pd.DataFrame({"a": ids, "b": ids[root]})[root != np.arange(len(root))]

    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if rows.empty:
            continue
        mask, pattern = rows["mask"].to_numpy(), rows["pattern"].to_numpy()
        starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])])
        ends = np.r_[starts[1:], len(rows)]
        held = rows.iloc[starts[-1] :]
        found = [link(rows.iloc[s:e]) for s, e in zip(starts[:-1], ends[:-1]) if e - s > 1]
        if found:
            yield pd.concat(found)
    if held is not None and len(held) > 1:
        yield link(held)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _parts(mask: int, count: int) -> list[int]:
    """The masks that fix ``mask`` and one of ``count`` near-equal runs of the other bits."""
    free = [b for b in range(63, -1, -1) if not mask >> b & 1]
    cuts = [len(free) * k // count for k in range(count + 1)]
    return [mask | sum(1 << b for b in free[x:y]) for x, y in zip(cuts, cuts[1:])]


def _pattern_groups(codes: DataFrame, most_bits: int, largest: int) -> DataFrame:
    """Group fingerprints by shared masked bit patterns, so that any near pair meets in a group.

    These are the upper nodes of the index.  Of most_bits + 1 runs of bits, a
    near pair agrees on one, so one group per run holds every pair.  A group of
    more than ``largest`` fingerprints is split again by runs of its free bits.
    As fingerprints are distinct, few free bits leave few members, so every
    group ends up small.
    """
    masks, open_, settled = [0], codes.withColumn("mask", F.lit(0).cast("long")), None
    while True:
        finer = {m: _parts(m, most_bits + 1) for m in masks}
        split = F.coalesce(*(F.when(F.col("mask") == _signed(m), F.array(*(F.lit(_signed(x)) for x in parts))) for m, parts in finer.items()))
        rows = open_.withColumn("mask", F.explode(split)).withColumn("pattern", F.col("code").bitwiseAND(F.col("mask")))
        masks = sorted({x for parts in finer.values() for x in parts})
        free = 64 - min(m.bit_count() for m in masks)
        sizes = rows.groupBy("mask", "pattern").count()
        pairs = rows.join(sizes.where(F.col("count").between(2, largest)).select("mask", "pattern"), ["mask", "pattern"])
        large = materialize(sizes.where(F.col("count") > largest).select("mask", "pattern"), "large-patterns")
        settled = pairs if settled is None else settled.unionByName(pairs)
        if large.isEmpty():
            return settled
        if free <= most_bits + 1:
            return settled.unionByName(rows.join(large, ["mask", "pattern"]))
        open_ = materialize(rows.join(large, ["mask", "pattern"]).select("id", "code", "mask"), "large-groups")


def _components(prints: DataFrame, most_bits: int, largest: int = 4096) -> DataFrame:
    """For each distinct fingerprint (code, component): the component is one of the fingerprints linked with it, the same for all of them."""
    codes = materialize(prints.select("code").distinct(), "distinct-fingerprints")
    groups = _pattern_groups(codes.withColumn("id", F.col("code")), most_bits, largest)
    links = (groups.select("mask", "pattern", "code", "id").repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
             .mapInPandas(lambda batches: _link_groups(batches, most_bits), "a long, b long"))
    roots = connected_components(links)
    return codes.join(roots, codes["code"] == roots["node"], "left").select("code", F.coalesce("root", "code").alias("component"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, most_bits: int = 2, id_col: str = "doc_id",
                          text_col: str = "text", largest: int = 4096) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Two fingerprints are linked if they differ in at most ``most_bits`` bits.
    Returns (id, fingerprint, component_id) with one row per input row; the
    fingerprint is a long, component_id the smallest id that can be reached.

    Each distinct fingerprint is searched for once, so copies cost nothing
    there.  Null texts count as empty; texts without words have fingerprint 0
    and are linked like others.  Documents without an id link others as well;
    if no document of a component has an id, its component_id is null.  Rows
    that repeat an id are judged by their own texts.
    """
    prints = materialize(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("code")), "fingerprints")
    members = materialize(prints.groupBy("code").agg(F.min("id").alias("id")).join(_components(prints, most_bits, largest), "code"), "components")
    smallest = materialize(members.groupBy("component").agg(F.min("id").alias("component_id")), "smallest-ids")
    named = members.join(smallest, "component").select("code", "component_id")
    return prints.join(named, "code").select("id", F.col("code").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, most_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group, that with the smallest id, with all its columns.

    A row without an id stays only where no row of its group has one.  Of rows
    that share the smallest id, or have none, that with the smallest digest of
    its text stays.
    """
    text = F.col(text_col)
    prints = materialize(docs.select(F.col(id_col).alias("id"), text_digest(text).alias("digest"), fingerprint(text, shingle_words).alias("code")), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "digest")).alias("first")
    stay = (prints.groupBy("code").agg(first).join(_components(prints, most_bits), "code").groupBy("component").agg(F.min("first").alias("first"))
            .select(row_key(F.col("first.id"), F.col("first.digest")).alias("row_key")))
    rows = docs.select(F.struct("*").alias("doc"), row_key(F.col(id_col), text_digest(text)).alias("row_key"))
    return rows.join(stay, "row_key", "left_semi").dropDuplicates(["row_key"]).select("doc.*")
