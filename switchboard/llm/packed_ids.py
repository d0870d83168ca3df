"""Token ids of documents in word-aligned Simple-8b files.

A file holds blocks of up to ``BLOCK_IDS`` ids, followed by an index.  A block
packs its ids into 64-bit words: the top four bits of a word select how many
ids it holds and in how many bits each.  An id of over 60 bits is an escape:
its word holds the selector alone, and the id stands at the end of the block.
The index has the offset of every block and the id and length of every
document, so any part can be read and a block is decoded with array operations.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from switchboard.llm.storage import materialize, shared_files
from switchboard.session import work_path

#: (ids in a word, bits of each) by selector; the last selector is the escape.
PACKINGS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
ESCAPE = len(PACKINGS)
BLOCK_IDS = 65_536
MAGIC = b"S8IDS001"
BLOCK_HEAD, TAIL = struct.Struct("<III"), struct.Struct("<QQQ8s")


def pack(ids: np.ndarray) -> bytes:
    """One block: counts of ids, words and escapes, the words, then the escaped ids."""
    n = len(ids)
    padded = np.concatenate([ids.astype(np.uint64), np.zeros(PACKINGS[0][0], np.uint64)])
    chosen = np.full(n, ESCAPE, np.uint8)
    widest, span = padded[:n].copy(), 1
    # Try the packings from one id a word upwards; once one fits nowhere, none with more ids can.
    for selector in range(ESCAPE - 1, -1, -1):
        count, bits = PACKINGS[selector]
        for k in range(span, count):
            np.maximum(widest, padded[k : k + n], out=widest)
        span = count
        fits = widest < np.uint64(1 << bits)
        if not fits.any():
            break
        chosen[fits] = selector
    steps = np.array([count for count, _ in PACKINGS] + [1])[chosen].tolist()
    at, starts = 0, []
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    selectors = chosen[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors[selectors < ESCAPE]):
        count, bits = PACKINGS[selector]
        rows = np.flatnonzero(selectors == selector)
        for k in range(count):
            words[rows] |= padded[starts[rows] + k] << np.uint64(k * bits)
    escaped = padded[starts[selectors == ESCAPE]]
    return BLOCK_HEAD.pack(n, len(words), len(escaped)) + words.astype("<u8").tobytes() + escaped.astype("<u8").tobytes()


def unpack(block: bytes) -> np.ndarray:
    """The ids of a block."""
    n, n_words, n_escaped = BLOCK_HEAD.unpack_from(block)
    words = np.frombuffer(block, "<u8", n_words, BLOCK_HEAD.size)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(np.array([count for count, _ in PACKINGS] + [1])[selectors])
    out = np.empty(int(ends[-1]) if n_words else 0, np.uint64)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            out[ends[rows] - 1] = np.frombuffer(block, "<u8", n_escaped, BLOCK_HEAD.size + 8 * n_words)
            continue
        count, bits = PACKINGS[selector]
        for k in range(count):
            out[ends[rows] - count + k] = words[rows] >> np.uint64(k * bits) & np.uint64((1 << bits) - 1)
    return out[:n]


def write_file(documents: Iterator[tuple[int | None, np.ndarray]], out) -> tuple[int, int]:
    """Write (id, token ids) pairs to a binary stream; returns the numbers of documents and token ids."""
    out.write(MAGIC)
    offset, offsets, ids, lengths = len(MAGIC), [], [], []
    held, size = [], 0

    def flush(least: int) -> None:
        nonlocal held, size, offset
        if size < least or not size:
            return
        flat = np.concatenate(held)
        whole = size if least == 1 else size - size % BLOCK_IDS
        for start in range(0, whole, BLOCK_IDS):
            block = pack(flat[start : min(whole, start + BLOCK_IDS)])
            out.write(block)
            offsets.append(offset)
            offset += len(block)
        held, size = [flat[whole:]], size - whole

    for doc_id, tokens in documents:
        ids.append(doc_id)
        lengths.append(len(tokens))
        held.append(tokens)
        size += len(tokens)
        flush(BLOCK_IDS)
    flush(1)
    named = np.array([i is not None for i in ids], np.uint8)
    out.write(np.array(offsets, "<u8").tobytes() + np.array(lengths, "<u8").tobytes()
              + np.array([i or 0 for i in ids], "<i8").tobytes() + named.tobytes())
    out.write(TAIL.pack(len(offsets), len(ids), offset, MAGIC))
    return len(ids), sum(lengths)


def read_file(file) -> Iterator[tuple[int | None, np.ndarray]]:
    """The (id, token ids) pairs of a seekable binary file, holding one document and one block at a time."""
    file.seek(file.size() - TAIL.size)
    n_blocks, n_docs, index, magic = TAIL.unpack(file.read(TAIL.size))
    if magic != MAGIC:
        raise ValueError("not a file of packed token ids")
    file.seek(index)
    offsets = [*np.frombuffer(file.read(8 * n_blocks), "<u8").tolist(), index]
    lengths = np.frombuffer(file.read(8 * n_docs), "<u8").tolist()
    ids = np.frombuffer(file.read(8 * n_docs), "<i8").tolist()
    named = file.read(n_docs)
    file.seek(len(MAGIC))
    blocks = (unpack(file.read(end - start)) for start, end in zip(offsets, offsets[1:]))
    rest = np.empty(0, np.uint64)
    for doc_id, has_id, length in zip(ids, named, lengths):
        parts, missing = [rest[:length]], length - len(rest)
        rest = rest[length:]
        while missing > 0:
            block = next(blocks)
            parts.append(block[:missing])
            rest, missing = block[missing:], missing - len(block)
        yield doc_id if has_id else None, np.concatenate(parts) if len(parts) > 1 else parts[0]


def write_ids(docs: DataFrame, encoder: Callable[[], Callable[[str | None], np.ndarray]], end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and write the ids, each document's followed by ``end_id``, in ascending order of document ids.

    ``encoder`` is called once per task and returns the function from text to
    ids.  The result is the manifest of the files in that order (path,
    documents, ids, start), where start counts the ids of the files before it.
    Null document ids come first; a null text has only the end id.
    """
    root = work_path(docs.sparkSession, "token-ids")
    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((None if pd.isna(i) else int(i), t) for batch in batches for i, t in zip(batch["id"], batch["text"]))
        if (first := next(rows, None)) is None:
            return
        encode, end = encoder(), np.array([end_id], np.uint32)

        def documents() -> Iterator[tuple[int | None, np.ndarray]]:
            yield first[0], np.concatenate([encode(first[1]), end])
            for doc_id, text in rows:
                yield doc_id, np.concatenate([encode(text), end])

        files, folder = shared_files(root)
        files.create_dir(folder, recursive=True)
        name = f"{uuid.uuid4().hex}.s8"
        with files.open_output_stream(f"{folder}/{name}") as out:
            n_docs, n_ids = write_file(documents(), out)
        yield pd.DataFrame({"path": [f"{root}/{name}"], "first_id": [first[0]], "documents": [n_docs], "ids": [n_ids]}).astype({"first_id": "Int64"})

    files = materialize(ordered.mapInPandas(write, "path string, first_id long, documents long, ids long"), "token-id-manifest")
    # One row per file: small enough to be ordered in one task.
    before = W.orderBy(F.col("first_id").asc_nulls_first(), "path").rowsBetween(W.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_ids(manifest: DataFrame, digest: Callable[[np.ndarray], object], digest_type: str) -> DataFrame:
    """Read the files back as (id, start, n_ids, digest), where ``digest`` sees the ids of one document."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["id", "start", "n_ids", "digest"]
        for path, start, documents in (row for batch in batches for row in zip(batch["path"], batch["start"], batch["documents"])):
            files, name = shared_files(path)
            held, count = [], 0
            with files.open_input_file(name) as file:
                for doc_id, ids in read_file(file):
                    held.append((doc_id, start, len(ids), digest(ids)))
                    start, count = start + len(ids), count + 1
                    if len(held) == 10_000:
                        yield pd.DataFrame(held, columns=columns).astype({"id": "Int64"})
                        held = []
            if count != documents:
                raise ValueError(f"{path} holds {count} documents instead of {documents}")
            yield pd.DataFrame(held, columns=columns).astype({"id": "Int64"})

    files = manifest.select("path", "start", "documents")
    return files.repartition(max(1, manifest.count()), "path").mapInPandas(read, f"id long, start long, n_ids long, digest {digest_type}")
