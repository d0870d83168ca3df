"""Fill-in-the-middle examples against a plain cut of the matched lines."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from switchboard.llm import infill

LINE = re.compile(r"[^\n]*\n|[^\n]+")


def plain_example(doc_id, text, percent=100):
    text = text or ""
    lines = LINE.findall(text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
        return doc_id, len(lines), "plain", None, None, text
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    form = "spm" if h4 % 100 < 50 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(lines), form, len(prefix), len(middle), output


@pytest.fixture(scope="module")
def lined_docs():
    """Made-up texts of short and long lines with marks, accents and shared passages."""
    rng = random.Random(2)
    line = lambda: "".join(rng.choice("ab cé漢😀\r\t") for _ in range(rng.choice([0, 1, 9, 80]))) + "\n"
    passage = "".join(line() for _ in range(400))
    texts = [None, "", "\n", "\n\n", "x", "no newline", "a<P>b\nc", "only <S>\n", "a" * 50_000, "b\n" * 30_000, passage[:-1], passage * 9]
    texts += ["".join(line() for _ in range(rng.randrange(40))) + rng.choice(["", passage, "end"]) for _ in range(200)]
    return [(i, t, "x", None) for i, t in enumerate(texts)] + [(None, "no\nid\nhere", "x", None), (5, "no newline", "x", None), (5, "no newline", "x", None)]


SCHEMA = "doc_id long, text string, id string, output long"


@pytest.mark.parametrize("percent", [100, 40])
def test_examples_equal_plain_cuts_and_give_their_texts_back(spark, lined_docs, percent):
    docs = spark.createDataFrame(lined_docs, SCHEMA)
    made = infill.fill_in_middle(docs, percent=percent)
    assert Counter(map(tuple, made.collect())) == Counter(plain_example(i, t, percent) for i, t, *_ in lined_docs)
    back = made.select("id", infill.original_text(F.col("form"), F.col("output")))
    assert Counter(map(tuple, back.collect())) == Counter((i, t or "") for i, t, *_ in lined_docs)


def test_no_documents_give_no_examples(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shared_passages_fall_into_the_same_chunks():
    rng = random.Random(3)
    shared = rng.randbytes(50_000)
    chunks = []
    for before in (b"", rng.randbytes(777)):
        text = before + shared
        ends = infill.chunk_ends(text)
        assert ends == sorted(set(ends)) and ends[-1] == len(text)
        chunks.append({text[a:b] for a, b in zip([0, *ends], ends)})
    assert len(chunks[0] & chunks[1]) >= len(chunks[0]) - 1 > 20


def test_a_full_memory_of_chunks_changes_nothing(lined_docs):
    small, large = infill.LineCounter(most_bytes=100), infill.LineCounter()
    for doc_id, text, *_ in lined_docs:
        make = lambda counter: infill.rearrange((text or "").encode(), doc_id, 7, 100, 50, counter)
        assert make(small) == make(large)
