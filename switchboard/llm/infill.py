"""Fill-in-the-middle examples: documents cut in three at line ends and put in another order.

To cut a document its lines must be counted.  Texts are split into chunks where
a rolling hash of the last bytes says so, hence passages that documents share
fall into the same chunks.  What a chunk adds to the counts is remembered for
its exact bytes, and the sums over a document's chunks lead to the chunk that
holds a cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
NEWLINE = 10
#: Chunks end where this many bits of the hash of the last 32 bytes are 0, so after about 1024 bytes.
CHUNK_BITS = 10
LONGEST_KEPT = 1 << 14


class Cut(NamedTuple):
    """A place in a text: the bytes and the characters before it."""
    byte: int
    char: int


def _characters(text: bytes) -> int:
    """UTF-8 characters, by the bytes that start one."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def chunk_ends(text: bytes, bits: int = CHUNK_BITS) -> list[int]:
    """Where the chunks of a text end; this depends only on the 33 bytes before each end."""
    codes = np.random.default_rng(1).integers(0, 1 << 32, 256, np.uint32)
    rolling = codes[np.frombuffer(text, np.uint8)]
    for width in (1, 2, 4, 8, 16):
        rolling[width:] += rolling[:-width] << np.uint32(width)
    low = rolling >> np.uint32(32 - bits) == 0
    # In a run of equal bytes every place or none would do: only the first counts.
    ends = (np.flatnonzero(low[1:] & ~low[:-1]) + 2).tolist()
    return ends if ends and ends[-1] == len(text) else [*ends, len(text)]


class LineCounter:
    """Counts lines and finds line ends, remembering what each chunk holds."""

    def __init__(self, most_bytes: int = 1 << 26):
        self.most_bytes, self.held = most_bytes, 0
        self.known: dict[bytes, tuple[int, int]] = {}

    def _summary(self, chunk: bytes) -> tuple[int, int]:
        """The newlines and characters of a chunk.  Looking a chunk up compares all its bytes, not only its hash."""
        found = self.known.get(chunk)
        if found is None:
            found = chunk.count(b"\n"), _characters(chunk)
            if len(chunk) <= LONGEST_KEPT:
                if self.held > self.most_bytes:
                    self.known, self.held = {}, 0
                self.known[chunk] = found
                self.held += len(chunk)
        return found

    def lines(self, text: bytes) -> LinedText:
        ends = chunk_ends(text)
        starts = [0, *ends[:-1]]
        counts = np.array([self._summary(text[a:b]) for a, b in zip(starts, ends)], np.int64)
        return LinedText(text, starts, ends, counts.cumsum(axis=0))


class LinedText(NamedTuple):
    """A text with the newlines and characters up to the end of each chunk."""
    text: bytes
    starts: list[int]
    ends: list[int]
    sums: np.ndarray

    @property
    def count(self) -> int:
        """Lines, the last of which may lack its newline."""
        return int(self.sums[-1, 0]) + (len(self.text) > 0 and self.text[-1] != NEWLINE)

    def after(self, lines: int) -> Cut:
        """The place after so many lines."""
        if lines == 0:
            return Cut(0, 0)
        if lines > self.sums[-1, 0]:
            return Cut(len(self.text), int(self.sums[-1, 1]))
        at = int(np.searchsorted(self.sums[:, 0], lines))
        lines_before, characters = self.sums[at - 1] if at else (0, 0)
        chunk = self.text[self.starts[at] : self.ends[at]]
        length = int(np.flatnonzero(np.frombuffer(chunk, np.uint8) == NEWLINE)[lines - lines_before - 1]) + 1
        return Cut(self.starts[at] + length, int(characters) + _characters(chunk[:length]))


@cache
def _line_counter() -> LineCounter:
    """The counter that all tasks of a worker process share."""
    return LineCounter()


class Example(NamedTuple):
    lines: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: bytes


def rearrange(text: bytes, doc_id: object, seed: int, percent: int, suffix_first_percent: int, counter: LineCounter) -> Example:
    """The example of one document; see :func:`fill_in_middle`."""
    draws = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    first, second, taken, order = (int.from_bytes(draws[k : k + 4], "big") for k in (0, 4, 8, 12))
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    if not text:
        return Example(0, "plain", None, None, text)
    lined = counter.lines(text)
    if taken % 100 >= percent or any(m in text for m in marks):
        return Example(lined.count, "plain", None, None, text)
    start, end = (lined.after(k) for k in sorted((first % (lined.count + 1), second % (lined.count + 1))))
    prefix, middle, suffix = text[: start.byte], text[start.byte : end.byte], text[end.byte :]
    suffix_first = order % 100 < suffix_first_percent
    parts = (marks[1], suffix, marks[0], prefix) if suffix_first else (marks[0], prefix, marks[1], suffix)
    return Example(lined.count, "spm" if suffix_first else "psm", start.char, end.char - start.char, b"".join((*parts, marks[2], middle)))


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Turn documents into examples from which a model learns to fill a gap.

    Returns (id, lines, form, prefix_chars, middle_chars, output), one row per
    document.  A text is cut at two line ends drawn from its id and ``seed``.
    Form ``psm`` puts the prefix first and the middle last, ``spm`` the suffix
    first; each part follows its mark.  ``plain`` texts stay as they are, with
    null lengths: empty and null ones, those that hold a mark themselves, and
    all but ``percent`` in a hundred.  Documents without an id are all cut by
    the same draw, each at its own lines; repeated rows give repeated examples.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _line_counter()
        for batch in batches:
            held, size = [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_id = doc_id.as_py()
                found = rearrange(text.as_py() or b"", doc_id, seed, percent, suffix_first_percent, counter)
                held.append((doc_id, *found))
                size += len(found.output)
                if size > 1 << 24:
                    yield _examples(held, batch.schema.field(0).type)
                    held, size = [], 0
            if held:
                yield _examples(held, batch.schema.field(0).type)

    rows = docs.select(F.col(id_col).alias("id"), F.encode(text_col, "UTF-8").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, lines long, form string, prefix_chars long, middle_chars long, output string")


def _examples(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = {"id": id_type, "lines": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.binary()}
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), types.values())]
    return pa.RecordBatch.from_arrays([*columns[:-1], columns[-1].cast(pa.string())], list(types))


def original_text(form: Column, output: Column) -> Column:
    """The document that an example was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
