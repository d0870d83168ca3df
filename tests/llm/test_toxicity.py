"""The toxicity network: its gradient, what it learns from built texts, and odd texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from conftest import made_up_text
from pyspark.sql import functions as F

from switchboard.llm import toxicity
from switchboard.llm.recurrent import WindowClassifier

SCHEMA = "doc_id long, text string, toxic int, score double, label string"


def test_gradient_equals_small_differences():
    rng = np.random.default_rng(2)
    x, label = rng.normal(size=(6, 7, 3)), rng.integers(0, 2, 6).astype(float)
    network = WindowClassifier(3, states=3, attention=2)
    network.weights = {k: v.astype(float) + rng.normal(0, 0.3, v.shape) for k, v in network.weights.items()}
    _, gradient = network.gradient(x, label)
    for name, weight in network.weights.items():
        assert gradient[name].shape == weight.shape
        for at in list(np.ndindex(weight.shape))[::5]:
            kept, losses = weight[at], []
            for move in (1e-5, -1e-5):
                weight[at] = kept + move
                losses.append(network.gradient(x, label)[0])
            weight[at] = kept
            assert gradient[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, abs=1e-7), name


def built_texts(rng, count):
    """Made-up documents; every fourth holds a made-up insult with a random ending, once or more, somewhere."""
    for i in range(count):
        words = made_up_text(rng, rng.randrange(1, 300)).split()
        if toxic := i % 4 == 0:
            for _ in range(1 + len(words) // 60):
                words.insert(rng.randrange(len(words) + 1), rng.choice(["blorvak", "Zwurgh", "zwurgh,"]) + rng.choice(["", "s", "ish", "ly!"]))
        yield " ".join(words), int(toxic)


@pytest.fixture(scope="module")
def labelled(spark):
    texts = list(built_texts(random.Random(6), 800)) + [(None, 0), ("", 0), ("not labelled", None), ("labelled twice", 0), ("labelled twice", 0), ("no such label", 7)]
    return spark.createDataFrame([(i if i % 50 else None, t, y, -1.0, "x") for i, (t, y) in enumerate(texts)], SCHEMA)


def test_held_out_documents_are_told_apart(spark, labelled):
    model = toxicity.learn_toxicity(labelled, labelled)
    texts = list(built_texts(random.Random(7), 400)) + [(None, 0), ("", 0), (" \n", 0), (made_up_text(random.Random(8), 30_000), 0),
                                                        (made_up_text(random.Random(9), 30_000) + " zwurghdom", 1)]
    rows = spark.createDataFrame([(i, t, y, -1.0, "x") for i, (t, y) in enumerate(texts)], SCHEMA)
    judged = rows.select("doc_id", "toxic", toxicity.toxicity(model, F.col("text")).alias("found")).collect()
    assert len(judged) == len(texts) and all(0 <= r.found <= 1 for r in judged)
    assert sum((r.found >= 0.7) == bool(r.toxic) for r in judged) >= 0.97 * len(judged)
    assert all((r.found >= 0.7) == bool(r.toxic) for r in judged[-5:])


def test_nothing_is_toxic_without_labels_of_both_kinds(spark, labelled):
    for some in (labelled.limit(0), labelled.where("toxic = 0")):
        model = toxicity.learn_toxicity(labelled, some)
        assert {r.s for r in labelled.select(toxicity.toxicity(model, F.col("text")).alias("s")).collect()} == {0.0}


def test_windows_overlap_and_cover_every_word():
    model = toxicity.train_model([], [])
    for count in (0, 1, 47, 48, 49, 84, 85, 500):
        windows = model.windows(" ".join(f"word{i}" for i in range(count)))
        assert windows.shape[1] == toxicity.WINDOW_WORDS
        assert (windows > 0).sum() >= count and (count <= 48) == (len(windows) == 1)
