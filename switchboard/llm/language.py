"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Characters counted at a time; a longer text is cut between words.
PIECE_CHARS = 1_000_000


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three characters of a text as codes, ascending, with their counts.

    A code holds 21 bits for each code point.  Letters are lower-cased; anything
    between words counts as one space, which is part of the n-grams that begin
    or end a word but is none by itself.  A word of over a million letters
    counts as several.
    """
    if len(text) <= PIECE_CHARS:
        return _count_piece(text)
    parts = [_count_piece(piece) for piece in _pieces(text)]
    grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)


def _pieces(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        end = start + PIECE_CHARS
        if end < len(text):
            while end > start + PIECE_CHARS // 2 and text[end - 1].isalpha():
                end -= 1
        yield text[start:end]
        start = end


def _count_piece(text: str) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    is_letter = _letters()[codes]
    if not is_letter.any():
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    codes = np.where(is_letter, codes, 32).astype(np.uint64)
    first_gap = is_letter | np.concatenate([[True], is_letter[:-1]])
    codes = np.concatenate([[np.uint64(32)], codes[first_gap], [np.uint64(32)]])
    pairs = codes[:-1] << np.uint64(21) | codes[1:]
    threes = pairs[:-1] << np.uint64(21) | codes[2:]
    # An inner space joins two words; only n-grams within one word count.
    inner = codes[1:-1] != 32
    grams = [codes[codes != 32], pairs[(codes[:-1] != 32) | (codes[1:] != 32)], threes[inner]]
    return np.unique(np.concatenate(grams), return_counts=True)


def top_grams(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams in rank order; equal counts rank by code."""
    if len(grams) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        kept = counts >= least
        grams, counts = grams[kept], counts[kept]
    return grams[np.argsort(-counts, kind="stable")[:size]]


class RankProfiles:
    """Profiles of all languages, ready to be compared with documents."""

    def __init__(self, ranked: dict[str, list[int]], size: int):
        self.languages, self.size = sorted(ranked), size
        self.grams = np.unique(np.array([g for grams in ranked.values() for g in grams], np.uint64))
        # The last row stands for n-grams in no profile; a missing n-gram is out of place by the profile's size.
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1, np.int32)
        for column, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, np.array(ranked[language], np.uint64)), column] = np.arange(len(ranked[language]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the smallest out-of-place distance, and how near it is, from 0 to 1."""
        top = top_grams(*gram_counts(text or ""), self.size)
        if not len(top) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, top)
        at[(at == len(self.grams)) | (self.grams[np.minimum(at, len(self.grams) - 1)] != top)] = len(self.grams)
        ranks = self.ranks[at]
        distance = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], 1.0 - float(distance[best]) / (self.size * len(top))


def _partial_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            piece = (texts.str.len().cumsum() // PIECE_CHARS).to_numpy()
            for _, some in texts.groupby(piece):
                grams, counts = gram_counts("\n".join(some))
                yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": counts})


def learn_profiles(docs: DataFrame, text_col: str, lang_col: str, id_col: str, size: int = 400,
                   rows_per_language: int = 5000) -> RankProfiles:
    """Learn the profile of every language from about ``rows_per_language`` of its rows.

    The rows are those with the smallest hashes of their ids, or of their texts
    where they have no id, so the choice is
    the same in every run.  Rows without a text or a language teach nothing.
    The row counts of the languages are broadcast, as they are fewer than the
    profiles that are returned; so only the drawn texts leave the scan.
    """
    draw = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), draw.alias("draw")).where(
        "text IS NOT NULL AND lang IS NOT NULL")
    per_language = known.groupBy("lang").agg(F.count("*").alias("rows"))
    share = F.lit(float(rows_per_language)) / F.col("rows")
    drawn = known.join(F.broadcast(per_language), "lang").where((F.col("draw") / 2.0**64 + 0.5) < share)
    counts = drawn.select("lang", "text").mapInPandas(_partial_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = counts.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "gram"))).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in ranked.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return RankProfiles(profiles, size)


def has_letter(text: Column) -> Column:
    """Whether a text has a letter; false for null."""
    @F.pandas_udf("boolean")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)

    return find(text)


def predicted_language(profiles: RankProfiles, text: Column) -> Column:
    """A struct (lang, score) for each text.

    A null text and one without a letter have the language ``und`` and score 0,
    and so has every text if no language was learned.  Texts as near to one
    language as to another get the alphabetically first.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)
