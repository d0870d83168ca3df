"""Archives, packed token ids, pieces, URL rules and vectors, against round trips and plain models."""

from __future__ import annotations

import io
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from switchboard.llm import packed_ids, pieces, url_rules, vectors, warc
from switchboard.llm.word_tokens import WordEncoder

ODD_TEXTS = ["", " ", "a  b", "   x \n\n  y ", "日本 語", "\n", "é" * 50, "x" * 3000, "İstanbul ΣΑΣ.", "it's 12,5%", "a\x1cb c", "<|endoftext|> end", "e\u0301t."]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_archives_give_back_every_page(spark):
    rows = [(i, f"http://h/{i}\n", "<p>" + "word " * (i % 7) * 40) for i in range(300)]
    rows += [(900, None, None), (901, "u", ""), (5, "again", rows[5][2]), (None, "no id", "<p>lone"), (902, "long", "é" * 400_000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    groups = defaultdict(list)
    for i, _, html in rows:
        groups[html or ""].append(i)
    want = Counter()
    for i, _, html in rows:
        first = max((k for k in groups[html or ""] if k is not None), default=None)
        want[str(i), None if i == first or i is None else str(first), warc.payload_digest((html or "").encode()), len((html or "").encode())] += 1
    found = warc.read_archives(warc.write_archives(pages)).collect()
    assert Counter((r.id, None if r.refers_to == "None" else r.refers_to, r.payload_digest, r.payload_bytes) for r in found) == want
    assert all((r.record_type == "revisit") == (r.payload is None) for r in found)
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_damaged_archives_are_refused():
    out = io.BytesIO()
    warc.write_archive(iter([(warc.record(1, "u", b"abc"), b"abc")]), out)
    assert [warc.parse_record(r)["payload"] for r in warc.read_archive(io.BytesIO(out.getvalue()))] == [b"abc"]
    with pytest.raises(ValueError):
        list(warc.read_archive(io.BytesIO(out.getvalue()[:-5])))
    with pytest.raises(ValueError):
        warc.parse_record(warc.record(1, "u", b"abc").replace(b"abc", b"abd"))
    with pytest.raises(ValueError):
        warc.parse_record(warc.record(1, "u", b"abc") + b"x")


def test_records_made_by_other_archivers():
    """Records made up in the forms that other tools write."""
    def made(kind, block, *fields):
        head = "".join(f"{line}\r\n" for line in ("WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:12-ab>", "WARC-Date: 2026-01-01T00:00:00Z",
                                                 f"Content-Length: {len(block)}", *fields))
        return warc.parse_record(head.encode() + b"\r\n" + block + b"\r\n\r\n")

    info = made("warcinfo", b"software: x\r\n\r\nformat: WARC")
    assert (info["id"], info["record_type"], info["payload"]) == ("urn:uuid:12-ab", "warcinfo", b"software: x\r\n\r\nformat: WARC")
    bare = made("response", b"HTTP/1.1 200 OK\r\n\r\nabc")
    assert (bare["payload"], bare["payload_bytes"], bare["payload_digest"]) == (b"abc", 3, warc.payload_digest(b"abc"))
    chunks = b"4\r\nab\r\n\r\n3;x=1\r\ncde\r\n0\r\n\r\n"
    for digest in (chunks, b"ab\r\ncde"):
        sent = made("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunks, f"WARC-Payload-Digest: sha1:{warc.payload_digest(digest)}")
        assert (sent["payload"], sent["payload_bytes"]) == (b"ab\r\ncde", 7)
    with pytest.raises(ValueError):
        made("response", b"HTTP/1.1 200 OK\r\nContent-Length: 4\r\n\r\nabc")
    again = made("revisit", b"", "WARC-Refers-To: <urn:uuid:9>")
    assert (again["refers_to"], again["payload"], again["payload_digest"]) == ("urn:uuid:9", None, None)


@pytest.mark.parametrize("top", [2, 1000, 2**16, 2**31, 2**63])
def test_packed_blocks_round_trip(top):
    rng = np.random.default_rng(top % 97)
    for n in (0, 1, 61, 5000):
        ids = rng.integers(0, top, n, np.uint64) >> rng.integers(0, 20, n, np.uint64)
        assert (packed_ids.unpack(packed_ids.pack(ids)) == ids).all()


def test_documents_cross_blocks_of_a_file():
    rng = np.random.default_rng(2)
    docs = [(i if i else None, rng.integers(0, 50_000, n, np.uint32)) for i, n in enumerate([0, 3, 200_000, 1, 65_536, 0, 10])]
    out = io.BytesIO()
    packed_ids.write_file(iter(docs), out)
    back = list(packed_ids.read_file(pa.BufferReader(out.getvalue())))
    assert [i for i, _ in back] == [i for i, _ in docs] and all((a == b).all() for (_, a), (_, b) in zip(back, docs))


def test_word_encoder_equals_encoding_whole_texts(spark, sf001):
    path = tokenizer("word_bpe_49k.json")
    whole, words = Tokenizer.from_file(path), WordEncoder(path, most_words=500)
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(300).collect()]
    for text in texts:
        assert words.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, text[:50]


def test_token_files_are_in_order(spark, odd_docs, odd_rows, no_docs):
    path = tokenizer("word_bpe_49k.json")
    read = lambda docs: packed_ids.read_ids(packed_ids.write_ids(docs, lambda: WordEncoder(path).encode, 1), lambda ids: ids.tolist()[-1], "long")
    rows = sorted(read(odd_docs).collect(), key=lambda r: r.start)
    whole, start = Tokenizer.from_file(path), 0
    sizes = Counter((r[0], len(whole.encode(r[1] or "", add_special_tokens=False).ids) + 1) for r in odd_rows)
    assert Counter((r.id, r.n_ids) for r in rows) == sizes
    assert [r.id for r in rows] == sorted((r.id for r in rows), key=lambda i: (i is not None, i or 0))
    for r in rows:
        assert r.start == start and r.digest == 1
        start += r.n_ids
    assert read(no_docs).count() == 0


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel(tokenizer("piece_bpe_32k.model"))


def best_path(model, text):
    """The whole search at once, with all positions kept."""
    score, came = [0.0] + [-np.inf] * len(text), [0] * (len(text) + 1)
    for at in range(len(text)):
        for end in range(at + 1, min(len(text), at + model.longest) + 1):
            step = model.steps.get(text[at:end], model.unknown if end == at + 1 else -np.inf)
            if score[at] + step > score[end]:
                score[end], came[end] = score[at] + step, at
    out, end = [], len(text)
    while end:
        part = text[came[end] : end]
        out = ([model.ids[part]] if part in model.ids else [model.bytes[b] for b in part.encode()]) + out
        end = came[end]
    return out


def test_streaming_search_finds_the_best_path(model):
    rng = random.Random(4)
    texts = ODD_TEXTS[1:] + ["".join(rng.choice("theandinorse,. é") for _ in range(n)) for n in (5, 70, 400, 3000)]
    for text in texts:
        marked = "▁" + text.replace(" ", "▁")
        assert list(model.stream(marked)) == best_path(model, marked) == model.encode(text).tolist(), text[:40]
        assert model.decode(model.encode(text)) == text


def test_ids_leave_before_the_text_ends(model):
    seen = []

    class Watched(str):
        def __getitem__(self, key):
            seen.append(key.stop)
            return str.__getitem__(self, key)

    next(model.stream(Watched("▁" + "the▁and▁" * 5000)))
    assert max(seen) < 1000


def test_every_document_survives_pieces(odd_docs, odd_rows, no_docs):
    rows = pieces.encode_texts(odd_docs, tokenizer("piece_bpe_32k.model")).collect()
    assert len(rows) == len(odd_rows) and all(r.decoded_equal and r.n_ids == len(r.ids) for r in rows)
    assert pieces.encode_texts(no_docs, tokenizer("piece_bpe_32k.model")).count() == 0


def test_longest_rule_wins(spark):
    rng = random.Random(9)
    hosts = ["org", "example.org", "a.example.org", "ample.org", "com", "x.com", "net", ""]
    paths = ["/", "/e", "/en/", "/en/1", ""]
    rules = sorted({(rng.choice(hosts[:6]), rng.choice(paths), rng.choice(["allow", "block"])) for _ in range(14)})
    rules = list({(h, p): (h, p, v) for h, p, v in rules}.values())
    urls = [f"{rng.choice(['http', 'x'])}://{rng.choice(['', 'www.', 'A.'])}{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q=/en/', '#f', '12'])}" for _ in range(400)]
    urls += [None, "", "no scheme/en/", "http://", "http://org", "a://b://c"]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.id: r for r in url_rules.judge_urls(df, spark.createDataFrame(rules, "host string, path string, verdict string"), "page_id", "url").collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        want = max(fits)[2:] if fits else (None, "allow")
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, *want), url
    assert url_rules.judge_urls(df.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string"), "page_id", "url").count() == 0


@pytest.mark.parametrize("shard_rows", [60, 4000])
def test_vector_links_match_brute_force(spark, shard_rows, monkeypatch):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 16))
    made = [centres[k] + rng.normal(size=16) * 0.03 for k in rng.integers(0, 12, 300)] + list(centres) + list(rng.normal(size=(200, 16)))
    rows = [(i, v.astype(np.float32).tolist(), i % 2) for i, v in enumerate(made)]
    rows += [(1000, rows[0][1], 0), (1001, None, 0), (1002, [0.0] * 16, 0), (1003, [float("nan")] * 16, 0), (1004, rows[0][1], None), (1005, [], 1), (1006, [1.0, 2.0], 1)]
    df = spark.createDataFrame([(*r, 3) for r in rows], "vec_id long, embedding array<float>, label int, n_links int")
    find = vectors.find_links
    monkeypatch.setattr(vectors, "find_links", lambda *a: find(*a, cluster_rows=80, shard_rows=shard_rows))
    got = {r.id: r for r in vectors.near_duplicate_vectors(df).collect()}
    assert len(got) == len(rows)
    links, true = defaultdict(set), 0
    usable = [(i, np.array(v, float), lab) for i, v, lab in rows if v and lab is not None and np.isfinite(v).all() and any(v)]
    for a, (i, v, lab) in enumerate(usable):
        for j, w, other in usable[a + 1 :]:
            if lab == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                links[i].add(j), links[j].add(i)
    true = sum(map(len, links.values()))
    assert true > 500 and all(got[i].n_links <= len(links[i]) for i in got)
    assert sum(r.n_links for r in got.values()) >= 0.95 * true
    assert all(r.component_id <= r.id for r in got.values()) and got[1000].component_id == got[0].component_id
    assert vectors.near_duplicate_vectors(df.limit(0)).count() == 0


def test_a_large_group_does_not_hide_lost_pairs(spark, monkeypatch):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(11, 16))
    made = [centres[0] + rng.normal(size=16) * 0.01 for _ in range(150)] + [c + rng.normal(size=16) * 0.01 for c in centres[1:] for _ in range(2)]
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(made)], "vec_id long, embedding array<double>, label int")
    find = vectors.find_links

    def lose_pairs(classes, least, overlap):
        """A search that finds the pairs only when vectors are in 32 clusters."""
        found = find(classes, least, overlap)
        lost = (found["id"] >= 150) & (overlap < 32)
        return found.select("id", F.when(lost, 0).otherwise(found["n_links"]).alias("n_links"), F.when(lost, found["id"]).otherwise(found["root"]).alias("root"))

    monkeypatch.setattr(vectors, "find_links", lose_pairs)
    got = {r.id: r for r in vectors.near_duplicate_vectors(df).collect()}
    assert all(got[i].n_links == 1 and got[i].component_id == i - i % 2 for i in range(150, 170))
    assert got[0].small_recall == 1.0
