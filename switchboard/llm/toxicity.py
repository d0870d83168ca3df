"""Toxicity of documents by a recurrent network over word windows.

A word enters the network by its own evidence and by that of its letters:
how much more often it, and each of its letter groups, occurs in toxic
training documents than expected.  So a spelling never seen before is known by
its stem.  Every document is read whole, in overlapping windows, and is as toxic
as its worst window.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from switchboard.llm.recurrent import WindowClassifier

WINDOW_WORDS, STRIDE = 48, 36
GROUP_LETTERS = 5
#: Evidence below this many standard deviations is noise, and is left out.
LEAST_EVIDENCE = 3.5
#: Whether there is a word, its evidence, and that of its three most telling letter groups.
FEATURES = 5
WINDOWS_AT_ONCE = 4096


def letter_groups(word: str) -> list[str]:
    """Groups of neighbouring letters; the word's edges count as letters."""
    marked = f"<{word}>"
    return [marked[i : i + GROUP_LETTERS] for i in range(max(1, len(marked) - GROUP_LETTERS + 1))]


def plain_word(word: str) -> str:
    return word.lower().strip(string.punctuation)


def _evidence(found: Iterable[set[str]], toxic: np.ndarray) -> dict[str, float]:
    """For each item of the documents' sets, by how many standard deviations it is more frequent in toxic ones, between -1 and 1."""
    counts: dict[str, list[int]] = {}
    for items, label in zip(found, toxic.tolist()):
        for item in items:
            counts.setdefault(item, [0, 0])[label] += 1
    share = toxic.mean()
    scores = ((item, (hits - share * (hits + rest)) / (share * (hits + rest) + 1) ** 0.5) for item, (rest, hits) in counts.items())
    return {item: float(np.tanh(score / 12)) for item, score in scores if abs(score) >= LEAST_EVIDENCE}


class ToxicityModel:
    """The evidence of words and letter groups, and the network that reads it."""

    def __init__(self, words: dict[str, float], groups: dict[str, float], most_words: int = 500_000):
        self.words, self.groups, self.most_words = words, groups, most_words
        self.network = WindowClassifier(FEATURES)
        self.trained = False
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        #: Most words have no evidence, so few different inputs serve them all.  Row 0 is a place without a word.
        self.kinds: dict[tuple[float, ...], int] = {(0.0,) * FEATURES: 0}
        self.inputs = np.zeros((1, FEATURES), np.float32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("rows", "kinds", "inputs")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self._forget()

    def _learn(self, word: str) -> int:
        plain = plain_word(word)
        row = self.rows.get(plain)
        if row is None:
            evidence = sorted([0.0, 0.0, *(self.groups.get(g, 0.0) for g in letter_groups(plain))])
            row = self.rows[plain] = self.kinds.setdefault((1.0, self.words.get(plain, 0.0), *evidence[-3:]), len(self.kinds))
        self.rows[word] = row
        return row

    def windows(self, text: str | None) -> np.ndarray:
        """The rows of ``inputs`` for each overlapping window of a text; one empty window if it has no words."""
        known, learn = self.rows.get, self._learn
        rows = np.array([known(w) or learn(w) for w in (text or "").split()], np.int32)
        count = max(1, -(-(len(rows) - WINDOW_WORDS) // STRIDE) + 1)
        if len(self.inputs) < len(self.kinds):
            self.inputs = np.array(list(self.kinds), np.float32)
        padded = np.zeros((count - 1) * STRIDE + WINDOW_WORDS, np.int32)
        padded[: len(rows)] = rows
        return np.lib.stride_tricks.sliding_window_view(padded, WINDOW_WORDS)[::STRIDE]

    def window_scores(self, windows: np.ndarray) -> np.ndarray:
        parts = (windows[i : i + WINDOWS_AT_ONCE] for i in range(0, len(windows), WINDOWS_AT_ONCE))
        return np.concatenate([self.network.score(self.inputs[part]) for part in parts])

    def scores(self, texts: Iterable[str | None]) -> Iterator[float]:
        """The toxicity of each text, from 0 to 1."""
        held, size = [], 0

        def flush() -> Iterator[float]:
            starts = np.cumsum([0, *(len(w) for w in held[:-1])])
            yield from np.maximum.reduceat(self.window_scores(np.concatenate(held)), starts).tolist()

        for text in texts:
            if not self.trained:
                yield 0.0
                continue
            held.append(self.windows(text))
            size += len(held[-1])
            if size >= WINDOWS_AT_ONCE:
                yield from flush()
                held, size = [], 0
                if len(self.rows) > self.most_words:
                    self._forget()
        if held:
            yield from flush()


def train_model(texts: list[str | None], toxic: list[int], rounds: int = 3, steps: int = 120) -> ToxicityModel:
    """Learn from labelled texts.

    A label holds for a whole document, but only some of its windows show why.
    So each round trains on the window of every document that is most toxic so
    far, first by the evidence of its words, then by the network itself.
    """
    label = np.array(toxic, np.int64)
    found = [{plain_word(w) for w in (text or "").split()} for text in texts]
    if len(set(toxic)) < 2:
        return ToxicityModel({}, {})
    groups_of = {word: letter_groups(word) for word in set().union(*found)}
    model = ToxicityModel(_evidence(found, label), _evidence((set().union(*(groups_of[w] for w in words)) for words in found), label))
    windows = [model.windows(text) for text in texts]
    starts, every = np.cumsum([0, *map(len, windows)]), np.concatenate(windows)
    suspicion = model.inputs[every][..., 1:].max(axis=(1, 2))
    nothing = np.zeros((1, WINDOW_WORDS), np.int32)
    rng = np.random.default_rng(0)
    for turn in range(rounds):
        worst = [a + int(np.argmax(suspicion[a:b])) for a, b in zip(starts, starts[1:])]
        clean = [int(rng.integers(a, b)) for a, b, toxic_ in zip(starts, starts[1:], label) if not toxic_]
        inputs = model.inputs[np.concatenate([every[worst], every[clean], nothing])]
        labels = np.concatenate([label, np.zeros(len(clean) + 1, np.int64)]).astype(np.float32)
        # Once more without the evidence of whole words, which new words lack.
        by_letters = inputs * np.array([1, 0, 1, 1, 1], np.float32)
        model.network.train(np.concatenate([inputs, by_letters]), np.concatenate([labels, labels]), steps, seed=turn)
        suspicion = model.window_scores(every)
    model.trained = True
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   rows_per_label: int = 1_000, most_chars: int = 50_000_000) -> ToxicityModel:
    """Train on the documents whose ids ``labels`` marks as toxic (1) or not (0); other labels and null ids are left out.

    The training set is bounded: ids are drawn by their hash, then at most
    ``rows_per_label`` documents of each label are taken, and of these as many as
    have ``most_chars`` characters together.  Texts are used whole.  Without
    documents of both labels nothing is learned, and every text scores 0.

    The drawn ids, about twice ``rows_per_label`` for each label, are broadcast,
    so no other text leaves the scan.
    """
    label = F.col(label_col).cast("int")
    known = labels.where(label.isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), label.alias("label")).distinct()
    rows_of = dict(known.groupBy("label").count().collect())
    share = [F.when(F.col("label") == k, F.lit(2.0 * rows_per_label / n)) for k, n in rows_of.items()] or [F.lit(0.0)]
    drawn = known.where(F.xxhash64("id") / 2.0**64 + 0.5 < F.coalesce(*share))
    place = F.row_number().over(W.partitionBy("label").orderBy("draw"))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")
            .select("label", F.xxhash64("id", "text").alias("draw"), "text").withColumn("place", place).where(F.col("place") <= rows_per_label))
    so_far = F.sum(F.length(F.coalesce("text", F.lit("")))).over(W.orderBy("place", "label"))
    sample = rows.withColumn("so_far", so_far).where(F.col("so_far") <= most_chars).select("text", "label").collect()
    return train_model([r.text for r in sample], [r.label for r in sample])


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The toxicity of each text, from 0 to 1; null texts count as empty."""
    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(model.scores(texts)), dtype=float)

    return run(text)
