"""Web archives (WARC 1.1): writing pages as records, and reading archives back whole.

A page's record holds an HTTP response with its payload in chunked transfer framing. A record longer
than ``SEGMENT_BYTES`` is written as segments: the first keeps the record's type, the others are
continuation records that name it as their origin. A payload that another page has too is stored once;
later pages get a revisit record.

Reading takes records apart by their stated lengths, groups segments by origin, orders them by number,
checks that none is missing and the total length is right, and decodes the framing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.sources.workspace import stored

SEGMENT_BYTES = 16_384
CHUNK_BYTES = 8_192
#: Bounds the size of an archive file, which one task reads as a whole.
RECORDS_PER_FILE = 10_000
_END = b"\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """A record without the two line ends that close it."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode() + _END + block


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = (payload[k : k + CHUNK_BYTES] for k in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; extensions and trailers are passed over."""
    parts, at = [], 0
    while True:
        line_end = body.index(b"\r\n", at)
        size = int(body[at:line_end].split(b";")[0], 16)
        at = line_end + 2
        if size == 0:
            return b"".join(parts)
        if body[at + size : at + size + 2] != b"\r\n":
            raise ValueError("a chunk doesn't end where it should")
        parts.append(body[at : at + size])
        at += size + 2


def page_records(key: int | None, url: str | None, payload: bytes, refers_to: int | None, when: str) -> Iterator[bytes]:
    """The records of a page: a revisit, or a response in as many segments as it takes."""
    origin = f"<urn:uuid:{uuid.uuid4()}>"
    target = url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    fields = {
        "WARC-Type": "response", "WARC-Record-ID": origin, "WARC-Date": when, "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http; msgtype=response",
        "Page-ID": key,
    }
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": _REVISIT, "Refers-To-Page-ID": refers_to}
        yield _record(fields, http + b"Content-Length: %d" % len(payload) + _END)
        return
    block = http + b"Transfer-Encoding: chunked" + _END + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        yield _record(fields, block)
        return
    for number, at in enumerate(range(0, len(block), SEGMENT_BYTES), 1):
        if number > 1:
            fields = {
                "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": when,
                "WARC-Target-URI": target, "WARC-Segment-Origin-ID": origin,
            }
        last = at + SEGMENT_BYTES >= len(block)
        total = len(block) if last else None
        part = block[at : at + SEGMENT_BYTES]
        yield _record(fields | {"WARC-Segment-Number": number, "WARC-Segment-Total-Length": total}, part)


def write_archives(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html", revisit_from: int = 0
) -> None:
    """Write every page to gzipped archives in a new folder.

    Of pages with equal payloads of ``revisit_from`` bytes or more, the one with the smallest id is
    stored and the others refer to it. A null payload is empty. A row with a null id is always stored,
    and so is each row that repeats the smallest id.
    """
    rows = pages.select(
        F.col(key).cast("bigint").alias("key"), F.col(url).alias("url"),
        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload"),
    )
    rows = rows.withColumn("digest", F.sha1("payload"))
    long_enough = rows.where(F.octet_length("payload") >= revisit_from)
    first = long_enough.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n"))
    rows = rows.join(first.where("n > 1").drop("n"), "digest", "left")
    rows = rows.select("key", "url", "payload", F.when(F.col("key") > F.col("first"), F.col("first")).alias("refers_to"))
    when = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 256):
                rows = zip(*(c.to_pylist() for c in batch.slice(low, 256).columns), strict=True)
                found = [record for row in rows for record in page_records(*row, when)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["record"])

    # A text file keeps bytes as they are; what it puts after each line is what closes a record.
    records = rows.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", _END.decode()).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(path)


def parse(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields, in lower case, and block of each record."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record begins with {line[:40]!r}")
        fields = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        block = archive.read(size)
        if len(block) < size:
            raise ValueError("an archive ends within a record")
        yield fields, block


def payload_of(block: bytes) -> tuple[bytes, int]:
    """Payload of an HTTP response and the length it is said to have."""
    head, _, body = block.partition(_END)
    names = dict(line.lower().split(b":", 1) for line in head.split(b"\r\n")[1:] if b":" in line)
    if names.get(b"transfer-encoding", b"").strip() == b"chunked":
        body = unchunked(body)
    return body, int(names.get(b"content-length", len(body)))


_PAGE = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"


def _page(fields: tuple, block: bytes, with_payload: bool) -> tuple:
    key, url, kind, refers_to, stated = fields
    payload, size = payload_of(block)
    if kind != "revisit":
        stated = digest(payload)
    return key, url, kind, refers_to, stated, size, payload if with_payload else None


def _batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_schema

    kinds = to_arrow_schema(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), kinds, strict=True)], schema=kinds)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """A row for each response and revisit record in a folder of archives, segments put together.

    Columns: page_id, url, record_type, refers_to, payload_digest (computed from the payload; for a
    revisit, as stated), payload_bytes, payload and ``complete``. A record with a segment missing or a
    wrong total length has ``complete`` false and no payload, digest or length. Other kinds of records
    are passed over. ``with_payload`` false leaves payloads null.
    """
    schema = T._parse_datatype_string(f"{_PAGE}, origin string, number int, total bigint, block binary")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                raw = content.as_buffer()
                archive = io.BufferedReader(pa.BufferReader(raw))
                if raw[:2].to_pybytes() == b"\x1f\x8b":
                    archive = io.BufferedReader(gzip.GzipFile(fileobj=archive))
                rows, held = [], 0
                for fields, block in parse(archive):
                    kind, number = fields.get("warc-type"), fields.get("warc-segment-number")
                    if kind not in ("response", "revisit", "continuation"):
                        continue
                    key, refers_to = (int(v) if (v := fields.get(n)) else None for n in ("page-id", "refers-to-page-id"))
                    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    known = (key, fields.get("warc-target-uri"), kind, refers_to, stated)
                    if number is None:
                        rows.append((*_page(known, block, with_payload), None, None, None, None))
                    else:
                        total = fields.get("warc-segment-total-length")
                        origin = fields.get("warc-segment-origin-id") or fields["warc-record-id"]
                        rows.append((*known, None, None, origin, int(number), total and int(total), block))
                    held += len(block)
                    if held > 1 << 22:
                        yield _batch(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    found = stored(files.mapInArrow(records, schema), "archive-records")
    whole = found.where("number is null").drop("origin", "number", "total", "block").withColumn("complete", F.lit(True))

    head = F.struct("page_id", "url", "record_type", "refers_to", "payload_digest")
    parts = found.where("number is not null").groupBy("origin").agg(
        F.max(F.when(F.col("number") == 1, head)).alias("head"), F.max("total").alias("total"),
        F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"),
    )
    out = T._parse_datatype_string(f"{_PAGE}, complete boolean")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                head, total, parts = (batch.column(c)[k].as_py() for c in range(3))
                known = tuple((head or dict.fromkeys(("page_id", "url", "record_type", "refers_to", "payload_digest"))).values())
                block = b"".join(p["block"] for p in parts)
                if head and [p["number"] for p in parts] == list(range(1, len(parts) + 1)) and len(block) == total:
                    yield _batch([(*_page(known, block, with_payload), True)], out)
                else:
                    yield _batch([(*known[:4], None, None, None, False)], out)

    return whole.unionByName(parts.select("head", "total", "parts").mapInArrow(joined, out))
