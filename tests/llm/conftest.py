from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size long, id long, kept boolean"


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdeghilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up documents with null, empty, very long, equal and repeated texts, and columns named like results."""
    rng = random.Random(7)
    texts = [made_up_text(rng, rng.randint(3, 60)) for _ in range(60)]
    texts += [texts[0]] * 20 + [texts[1].replace(" ", " \n\t"), None, None, "", "   ", "...", made_up_text(rng, 20_000), "Z", "two words"]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, -1, -2, None) for i, t in enumerate(texts)]
    return rows + [rows[3], (None, "no id", "en", None, 0, 0, True)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
