"""Exact and near duplicates, languages, mixtures and shards of documents, against plain models on built rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from switchboard.llm import exact_dedup, language, mixing, shards, simhash
from switchboard.session import work_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()


@pytest.mark.parametrize("counters", [1, 3, 1000])
def test_exact_groups(odd_docs, odd_rows, counters):
    groups = defaultdict(list)
    for row in odd_rows:
        groups[digest(row[1])].append(row[0])
    want = Counter()
    for d, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want.update((i, d, keep, len(ids), i == keep) for i in ids)
    assert Counter(map(tuple, exact_dedup.duplicate_groups(odd_docs, counters=counters).collect())) == want


def test_exact_copies_are_dropped_once(odd_docs, odd_rows, no_docs):
    left = exact_dedup.drop_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(digest(r.text) for r in left.collect()) == sorted({digest(r[1]) for r in odd_rows})
    assert exact_dedup.drop_duplicates(no_docs).count() == 0


def plain_simhash(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(codes, ids, most):
    root = {i: i for i in range(len(codes))}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(range(len(codes)), 2):
        if (codes[a] ^ codes[b]).bit_count() <= most:
            root[max(find(a), find(b))] = min(find(a), find(b))
    members = defaultdict(list)
    for i in range(len(codes)):
        members[find(i)].append(i)
    return {i: min((ids[k] for k in group if ids[k] is not None), default=None) for group in members.values() for i in group}


def test_near_groups_of_odd_documents(odd_docs, odd_rows, no_docs):
    codes = [plain_simhash(r[1]) for r in odd_rows]
    found = components(codes, [r[0] for r in odd_rows], 2)
    got = simhash.near_duplicate_groups(odd_docs).collect()
    assert Counter((r.id, r.fingerprint % 2**64, r.component_id) for r in got) == Counter(
        (row[0], codes[i], found[i]) for i, row in enumerate(odd_rows))
    assert simhash.near_duplicate_groups(no_docs).count() == 0
    assert simhash.drop_near_duplicates(odd_docs).columns == odd_docs.columns


def test_documents_without_an_id_link_others(spark):
    rng = random.Random(11)
    # Made-up texts, each one word away from the one before; the outer two are linked only through the middle one.
    while True:
        words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
        texts = [" ".join(words[:399 - k]) for k in range(0, 9)]
        codes = [plain_simhash(t) for t in texts]
        chains = [c for c in combinations(range(9), 3) if (codes[c[0]] ^ codes[c[2]]).bit_count() > 2
                  and all(0 < (codes[a] ^ codes[b]).bit_count() <= 2 for a, b in (c[:2], c[1:]))]
        if chains:
            break
    first, middle, last = (texts[i] for i in chains[0])
    df = spark.createDataFrame([(8, first), (None, middle), (5, last)], "doc_id long, text string")
    assert {(r.id, r.component_id) for r in simhash.near_duplicate_groups(df).collect()} == {(8, 5), (None, 5), (5, 5)}


def test_one_document_of_each_near_group_stays(spark, odd_docs, odd_rows):
    # Made-up texts: equal and different ones without an id, and different ones that share an id.
    rows = odd_rows + [(i, t, "en", None, 0, 0, None) for i, t in [
        (None, odd_rows[4][1]), (None, "clean and alone"), (None, "another lone text"), (None, "another  lone text"),
        (7, "a text of its own"), (900, odd_rows[5][1]), (900, "shares its id only"), (901, "said twice"), (901, "said twice")]]
    codes = [plain_simhash(r[1]) for r in rows]
    groups = defaultdict(list)
    for i, first in components(codes, range(len(rows)), 2).items():
        groups[first].append((rows[i][0] is None, rows[i][0] or 0, digest(rows[i][1])))
    want = Counter((None if no_id else i, d) for no_id, i, d in map(min, groups.values()))
    got = simhash.drop_near_duplicates(spark.createDataFrame(rows, odd_docs.schema)).collect()
    assert Counter((r.doc_id, digest(r.text)) for r in got) == want


@pytest.mark.parametrize("largest", [4, 64])
def test_dense_fingerprints_split_into_small_groups_lose_no_link(spark, largest):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    codes = {centre ^ (1 << a) ^ (1 << b) for a, b in ((rng.randrange(64), rng.randrange(64)) for _ in range(150))}
    codes = sorted(codes | {rng.getrandbits(64) for _ in range(100)})
    df = spark.createDataFrame([(c - 2**64 if c >> 63 else c, i) for i, c in enumerate(codes)], "code long, id long")
    groups = simhash._pattern_groups(df, 2, largest)
    met = defaultdict(set)
    for r in groups.collect():
        met[r["mask"], r["pattern"]].add(r["id"])
    assert max(map(len, met.values())) <= max(largest, 8)
    together = {pair for ids in met.values() for pair in combinations(sorted(ids), 2)}
    assert {(a, b) for a, b in combinations(range(len(codes)), 2) if (codes[a] ^ codes[b]).bit_count() <= 2} <= together


def test_gray_index_finds_the_same_pairs_as_comparing_all():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 2**64, 300, np.uint64)
    codes = np.unique(np.concatenate([codes, codes[:100] ^ np.uint64(1 << 40), codes[:50] ^ np.uint64(0b101)]))
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    got = {(int(a), int(b)) for x, y in simhash.near_pairs(codes, 2) for a, b in zip(x, y)}
    assert got == {(a, b) for a, b in combinations(range(len(codes)), 2) if int(codes[a] ^ codes[b]).bit_count() <= 2}


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.col("doc_id") % 4 == 2
    profiles = language.learn_profiles(docs.where(~held), "text", "lang", "doc_id")
    judged = docs.where(held).select("lang", language.predicted_language(profiles, F.col("text")).alias("p")).select("lang", "p.lang", "p.score").collect()
    assert sum(a == b for a, b, _ in judged) >= 0.97 * len(judged)
    assert all(0 <= s <= 1 for *_, s in judged)


def test_language_of_odd_documents(odd_docs, no_docs):
    profiles = language.learn_profiles(odd_docs, "text", "lang", "doc_id")
    for r in odd_docs.select("text", language.predicted_language(profiles, F.col("text")).alias("p")).collect():
        assert r.p.lang == ("en" if re.search("[a-zA-Z]", r.text or "") else "und")
    nothing = language.learn_profiles(no_docs, "text", "lang", "doc_id")
    assert nothing.predict("some words") == ("und", 0.0)


def test_documents_without_an_id_teach_their_language(spark):
    # Made-up texts, more than are drawn.
    docs = spark.range(3000).select(F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("the word "), "id").alias("text"), F.lit("en").alias("lang"))
    assert language.learn_profiles(docs, "text", "lang", "doc_id", rows_per_language=500).predict("the word")[0] == "en"


def test_documents_stay_where_no_language_is_named(spark, odd_docs, odd_rows):
    want = Counter((r[0], r[1]) for r in odd_rows if re.search("[a-zA-Z]", r[1] or ""))
    for docs in (odd_docs, odd_docs.withColumn("lang", F.lit(None).cast("string"))):
        left = corpus_pipeline.keep_known_languages(spark, docs, "")
        assert left.columns == docs.columns
        assert Counter((r.doc_id, r.text) for r in left.collect()) == want


def test_a_text_counted_in_pieces_has_the_same_grams(monkeypatch):
    text = "one two three\nfour five " * 50
    whole = language.gram_counts(text)
    monkeypatch.setattr(language, "PIECE_CHARS", 100)
    assert all((a == b).all() for a, b in zip(whole, language.gram_counts(text)))


def plain_targets(sizes, weights, share, most):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), share * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = [s for s in open_ if level * weight[s] > most * sizes[s]]
        for s in over or list(open_):
            target[s] = most * sizes[s] if over else level * weight[s]
            left -= target[s]
            open_.remove(s)
        if not over:
            break
    return target


@pytest.mark.parametrize("block_rows", [6, 20_000])
def test_mixture_meets_its_targets(odd_docs, odd_rows, no_docs, block_rows):
    drawn = mixing.draw_mixture(odd_docs, [5, 2, 1], block_rows=block_rows).collect()
    assert Counter((r.id, r.size) for r in drawn) == Counter((r[0], len(WORD.findall(r[1] or ""))) for r in odd_rows)
    sizes, taken, largest = Counter(), Counter(), defaultdict(int)
    for r in drawn:
        assert 0 <= r.copies <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        largest[r.source] = max(largest[r.source], r.size)
    target = plain_targets(sizes, [5, 2, 1], 1.5, 2)
    for r in drawn:
        assert r.target == pytest.approx(target[r.source]) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - target[s]) <= 2 * largest[s] for s in sizes)
    again = mixing.draw_mixture(odd_docs.repartition(5), [5, 2, 1], block_rows=block_rows)
    assert Counter(map(tuple, drawn)) == Counter(map(tuple, again.collect()))
    assert mixing.mix_documents(odd_docs, [5, 2, 1]).columns == odd_docs.columns
    assert mixing.draw_mixture(no_docs, [5, 2, 1]).count() == 0


def test_each_document_enters_the_mixture_as_often_as_drawn(spark, odd_docs, odd_rows):
    # Made-up documents, most without an id or with a shared one.
    rows = odd_rows + [(None if i % 2 else 5, f"some {'more ' * (i % 9)}words {i}", "en", f"s{i % 3}", 0, 0, None) for i in range(90)]
    docs = spark.createDataFrame(rows, odd_docs.schema)
    want = Counter()
    for r in mixing.draw_mixture(docs, [5, 2, 1]).collect():
        want[r.id, r.size, r.source] += r.copies
    mixed = mixing.mix_documents(docs, [5, 2, 1]).collect()
    assert Counter((r.doc_id, len(WORD.findall(r.text or "")), r.source) for r in mixed) == +want
    assert Counter(mixed) == Counter(mixing.mix_documents(docs.repartition(5), [5, 2, 1]).collect())
    # Read from files, and with every row multiplied after the read.
    path = work_path(spark, "mixture-test")
    docs.repartition(3).write.parquet(path)
    stored = spark.read.parquet(path)
    assert Counter(mixed) == Counter(mixing.mix_documents(stored, [5, 2, 1]).collect())
    twice = stored.crossJoin(spark.range(2).select(F.col("id").alias("copy")))
    again = mixing.mix_documents(twice, [5, 2, 1])
    want = sum(r.size * r.copies for r in mixing.draw_mixture(twice, [5, 2, 1]).collect())
    assert sum(len(WORD.findall(r.text or "")) for r in again.collect()) == want


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(5)
    chance, size = np.full(500, 0.37), rng.integers(0, 900, 500).astype(float)
    settled = mixing.flight(chance, size, rng.random)
    assert ((settled > 1e-9) & (settled < 1 - 1e-9)).sum() <= 2
    assert settled.sum() == pytest.approx(chance.sum()) and (settled * size).sum() == pytest.approx((chance * size).sum())


def test_shards_are_near_equal_and_gapless(spark, sf001, odd_docs, odd_rows, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = shards.read_shards(docs, shards.write_shards(docs, 8)).select("shard", "slot", "doc.*").collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(map(tuple, docs.select("doc_id", "text").collect()))
    held, slots = Counter(), defaultdict(list)
    for r in rows:
        held[r.shard] += len(r.text.encode()) + 1
        slots[r.shard].append(r.slot)
    longest = max(len(r.text.encode()) for r in rows)
    assert len(held) == 8 and max(held.values()) - min(held.values()) <= 3 * longest
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    odd = shards.read_shards(odd_docs, shards.write_shards(odd_docs, 4)).select("doc.*").collect()
    assert Counter(zlib.crc32(repr(tuple(r)).encode()) for r in odd) == Counter(zlib.crc32(repr(tuple(r)).encode()) for r in odd_rows)
    assert shards.read_shards(no_docs, shards.write_shards(no_docs, 4)).count() == 0
