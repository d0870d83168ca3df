"""Web archives in Zstandard frames: one frame per record, and a dictionary in a leading skippable frame."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.llm.storage import materialize, shared_files
from switchboard.session import work_path

#: Magic numbers of the skippable frame that holds the dictionary, and of a record's frame.
DICTIONARY_FRAME, RECORD_FRAME = b"\x5d\x2a\x4d\x18", b"\x28\xb5\x2f\xfd"
#: Payloads from which an archive's dictionary is trained, their bytes at most, and the size of the dictionary.
TRAINING_PAYLOADS, TRAINING_BYTES, DICTIONARY_BYTES = 200, 4_000_000, 65_536
READ_BYTES = 1_000_000
MANIFEST = "path string, records long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def record(record_id: object, url: str | None, payload: bytes, refers_to: object = None, date: str = "2026-01-01T00:00:00Z") -> bytes:
    """One WARC 1.1 record of an HTTP response; with ``refers_to`` a revisit record without the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{record_id}>"), ("WARC-Date", date),
              ("WARC-Target-URI", re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or "")), ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def _train(payloads: list[bytes]) -> bytes:
    """A dictionary for these payloads; none if they are too few or too short to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, payloads).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(records: Iterator[tuple[bytes, bytes]], out) -> int:
    """Write (record, payload) pairs to a binary stream; returns how many."""
    first, size = [], 0
    for pair in records:
        first.append(pair)
        size += len(pair[1])
        if len(first) >= TRAINING_PAYLOADS or size >= TRAINING_BYTES:
            break
    dictionary = _train([payload for _, payload in first if payload])
    out.write(DICTIONARY_FRAME + struct.pack("<I", len(dictionary)) + dictionary)
    packer = zstandard.ZstdCompressor(level=3, write_checksum=True, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    count = 0
    for count, (whole, _) in enumerate(chain(first, records), 1):
        out.write(packer.compress(whole))
    return count


def read_archive(stream) -> Iterator[bytes]:
    """The records of an archive, one frame at a time."""
    head = stream.read(8)
    if head[:4] != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    dictionary = stream.read(struct.unpack("<I", head[4:])[0])
    if dictionary[:4] == RECORD_FRAME:
        dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    held = b""
    while held := held or stream.read(READ_BYTES):
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not held and not (held := stream.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(held))
            held = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def _unchunked(body: bytes) -> bytes:
    """The content of a body sent in chunks."""
    parts, at = [], 0
    while True:
        size, line_end, _ = body[at:at + 1_000].partition(b"\r\n")
        length = int(size.split(b";")[0], 16) if line_end else 0
        if not length:
            return b"".join(parts)
        at += len(size) + 2
        parts.append(body[at:at + length])
        at += length + 2


def parse_record(whole: bytes) -> dict:
    """Check a record's form, lengths and digest and return what it holds.

    Any record type is read.  The payload is the content of an HTTP message,
    joined if it was sent in chunks, and the whole block of other records.  A
    length or digest is checked where the record states one, and worked out
    where it does not.  Ids of pages are bare numbers, others are kept whole.
    """
    head, gap, rest = whole.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not gap or not version.startswith("WARC/1."):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys():
        raise ValueError(f"{fields.get('warc-record-id')}: no {', '.join(sorted(missing))}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: the block has not the {length} bytes announced")
    kind, http, payload = fields["warc-type"], b"", rest[:length]
    if payload.startswith(b"HTTP/") and kind in ("response", "revisit"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    digests = {payload_digest(payload)} if kind != "revisit" else set()
    if kind == "response" and re.search(rb"(?im)^transfer-encoding:.*chunked", http):
        payload, stated = _unchunked(payload), None
        digests.add(payload_digest(payload))
    size = int(stated[1]) if stated else len(payload)
    digest = fields.get("warc-payload-digest", "")
    digest = digest.removeprefix("sha1:") if digest.startswith("sha1:") else None
    if kind == "response" and (len(payload) != size or digest and digest not in digests):
        raise ValueError(f"{fields['warc-record-id']}: the payload does not match its length or digest")
    page = lambda name: re.sub(r"^<(?:urn:page:)?(.*)>$", r"\1", fields.get(name, "<urn:page:None>"))
    return {"id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "payload_bytes": size,
            "payload_digest": digest or (payload_digest(payload) if kind != "revisit" else None),
            "record_type": kind, "refers_to": page("warc-refers-to"), "payload": payload if kind != "revisit" else None}


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", smallest: int = 0) -> DataFrame:
    """Write every page as a WARC record and return the manifest (path, records) of the archives.

    Of the pages whose payloads are equal and have at least ``smallest`` bytes,
    that with the largest id is written as a response and the others as revisits
    of it.  A null payload is an empty one.  Pages without an id are responses,
    and so are all rows that repeat the largest id of their group.

    Each task writes one archive under a name of its own.  Only the archives
    of tasks that succeeded are in the manifest, so what a lost task left
    behind is never read.
    """
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = rows.where(F.octet_length("payload") >= smallest).groupBy("digest").agg(F.max("id").alias("response"), F.count("*").alias("n")).where("n > 1")
    # Only payloads that repeat need the largest id, so most rows pass the join without a partner.
    joined = rows.join(first.select("digest", "response"), "digest", "left")
    root = work_path(pages.sparkSession, "archives")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, folder = shared_files(root)
        records = ((record("None" if pd.isna(i) else int(i), None if pd.isna(url) else url, bytes(payload),
                           None if pd.isna(r) or pd.isna(i) or r == i else int(r)), bytes(payload))
                   for batch in batches for i, url, payload, r in zip(batch["id"], batch["url"], batch["payload"], batch["response"]))
        if (one := next(records, None)) is None:
            return
        files.create_dir(folder, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        with files.open_output_stream(f"{folder}/{name}") as out:
            count = write_archive(chain([one], records), out)
        yield pd.DataFrame({"path": [f"{root}/{name}"], "records": [count]})

    return materialize(joined.select("id", "url", "payload", "response").mapInPandas(write, MANIFEST), "archive-manifest")


RECORD = "id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary"


def read_archives(manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read all records of the archives in a manifest, checking each one.

    A record that breaks the format, or an archive that holds other than the
    announced number of records, fails the job.
    """
    columns = [c.split()[0] for c in RECORD.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, records in ((p, n) for batch in batches for p, n in zip(batch["path"], batch["records"])):
            files, name = shared_files(path)
            held, size, count = [], 0, 0
            with files.open_input_stream(name) as stream:
                for whole in read_archive(stream):
                    found = parse_record(whole)
                    count += 1
                    size += len(found["payload"] or b"") if with_payload else 1_000
                    held.append(found if with_payload else found | {"payload": None})
                    if size > 8_000_000:
                        yield pd.DataFrame(held, columns=columns)
                        held, size = [], 0
            if count != records:
                raise ValueError(f"{path} holds {count} records instead of {records}")
            yield pd.DataFrame(held, columns=columns)

    archives = manifest.select("path", "records").repartition(max(1, manifest.count()), "path")
    return archives.mapInPandas(read, RECORD)
