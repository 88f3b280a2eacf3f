"""Web archives (WARC 1.1): written with one gzip member per record, read back record by record.

Pages with equal payloads are stored once.  The one with the largest page_id
becomes a ``response`` record with the payload; the others become ``revisit``
records that name it and keep only their headers.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.llm.common import Scratch, start
from airloom.sources.documents import read_table

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = 31  # zlib's window bits for a gzip member
_CHUNK = 1 << 16
# Bytes of records handed back to Spark at once.
_OUT_BYTES = 8 << 20

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
)


def digest(data: bytes) -> str:
    """Bare upper-case base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def pack_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str, level: int) -> bytes:
    """One record as a gzip member; with ``refers_to``, a revisit record without the payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = ["WARC/1.1", f"WARC-Record-ID: {page_urn(page_id)}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is None:
        head.append("WARC-Type: response")
        block += payload
    else:
        head += ["WARC-Type: revisit", f"WARC-Profile: {_REVISIT_PROFILE}", f"WARC-Refers-To: {page_urn(refers_to)}"]
    head += [f"WARC-Block-Digest: sha1:{digest(block)}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    member = zlib.compressobj(level, wbits=_GZIP)
    return member.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + member.flush()


def members(data: bytes) -> Iterator[Iterator[bytes]]:
    """The gzip members of an archive in order, each as a stream of decompressed pieces."""
    view, at = memoryview(data), 0
    while at < len(view):
        unzip = zlib.decompressobj(wbits=_GZIP)

        def pieces():
            nonlocal at
            while not unzip.eof:
                chunk = view[at : at + _CHUNK]
                if not chunk:
                    raise ValueError("archive ends inside a gzip member")
                piece = unzip.decompress(chunk)
                at += len(chunk) - len(unzip.unused_data)
                yield piece

        member = pieces()
        yield member
        for _ in member:  # what the caller left unread
            pass


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_record(member: Iterable[bytes]) -> dict | None:
    """Frame one record by its Content-Length and verify both digests; None for an empty member."""
    got, pieces = bytearray(), iter(member)

    def until(enough) -> None:
        while not enough():
            piece = next(pieces, None)
            if piece is None:
                raise ValueError("record ends early")
            got.extend(piece)

    first = next((p for p in pieces if p), None)
    if first is None:
        return None
    got.extend(first)
    until(lambda: b"\r\n\r\n" in got)
    end = got.index(b"\r\n\r\n")
    head = _headers(bytes(got[:end]))
    del got[: end + 4]
    length = int(head["content-length"])
    until(lambda: len(got) >= length + 4)
    for piece in pieces:
        got.extend(piece)
    if got[length:] != b"\r\n\r\n":
        raise ValueError(f"record {head.get('warc-record-id')} doesn't have its stated length")
    block = bytes(got[:length])
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = head["warc-type"] == "revisit"
    if head["warc-block-digest"] != f"sha1:{digest(block)}" or not revisit and head["warc-payload-digest"] != f"sha1:{digest(payload)}":
        raise ValueError(f"record {head.get('warc-record-id')} doesn't match its digest")
    return {
        "page_id": page_of(head["warc-record-id"]),
        "url": head.get("warc-target-uri"),
        "record_type": head["warc-type"],
        "refers_to": page_of(head.get("warc-refers-to")),
        "payload_digest": head["warc-payload-digest"].removeprefix("sha1:"),
        "payload_bytes": int(_headers(http)["content-length"]),
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z", level: int = 4) -> None:
    """Write ``pages`` (page_id, url, html; other columns are ignored) as archives under ``path``.

    NULL html counts as empty.  Rows that repeat the largest page_id of a
    payload are all responses.  A row without page_id refers to the largest
    page_id of its payload, or is a response when no equal page has one.

    Spark's text writer stores the files, so ``path`` may be in any store that
    Spark reaches.  It puts a separator after each value.  A gzip member ends
    with the high byte of its length, 0 below 16 MiB: that zero is the
    separator.  A longer record gets an empty member after it, which ends in 0
    as well and which readers skip.
    """
    body = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    body = body.withColumn("same", F.sha1("payload"))
    kept = body.groupBy("same").agg(F.max("page_id").alias("kept"))
    empty = zlib.compressobj(wbits=_GZIP).flush()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, held = [], 0
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "kept")), strict=True):
                page_id, url, payload, keeper = (v.as_py() for v in row)
                record = pack_record(page_id, url, payload, None if keeper == page_id else keeper, date, level)
                record = record if record[-1] == 0 else record + empty
                out.append(record[:-1])
                held += len(record)
                if held > _OUT_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])
                    out, held = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    records = body.join(kept, "same").drop("same").mapInArrow(pack, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", "\0").text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of the archives under ``path``, read in sequence and verified.

    ``payload`` is NULL for revisits, and for all records without
    ``payloads``.  A cut-off archive, a wrong length or a wrong digest raises.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
            + [("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
        )
        for batch in batches:
            for content in batch.column(0):
                out, held = [], 0
                for record in filter(None, map(read_record, members(content.as_buffer()))):
                    if not payloads:
                        record["payload"] = None
                    out.append(record)
                    held += 500 + len(record["payload"] or b"")
                    if held > _OUT_BYTES:
                        yield pa.RecordBatch.from_pylist(out, schema)
                        out, held = [], 0
                yield pa.RecordBatch.from_pylist(out, schema)

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    return files.select("content").mapInArrow(unpack, RECORD_SCHEMA)


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, then list the records as read back from the archives."""
    scratch = Scratch(start(spark), "archives")
    write_archives(read_table(spark, sf_dir, "pages"), f"{scratch.root}/warc")
    return read_archives(spark, f"{scratch.root}/warc", payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
