"""WARC archives: writing pages as records and salvaging damaged archives.

Archives are gzip files with one member per record. The reader checks every
record. Where a check fails, it searches for the next valid member (or, in
plain archives, the next version line that begins a valid record), goes on
from there and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.textblocks import blocks

PAGE_URN = "urn:x-page:"
# Spark's text writer puts a separator after each row. An empty gzip member
# unpacks to nothing, so the files stay valid archives.
SEPARATOR = gzip.compress(b"", mtime=0)
CHUNK = 1 << 20
MAGIC = b"\x1f\x8b\x08"
MARK = re.compile(re.escape(MAGIC) + rb"|WARC/")


class DamagedRecord(ValueError):
    """What begins at the offset is not a whole, valid record."""


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, date: str, payload: bytes | None, size: int, sha1: str,
            refers_to: int | None) -> bytes:
    """One record; a revisit (``refers_to`` given) leaves out the payload."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"" if refers_to is None else b"")
    name = "none" if page_id is None else page_id
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"{PAGE_URN}{name}")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{PAGE_URN}{name}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {target}", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{sha1}", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{PAGE_URN}{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_pages(pages: DataFrame, path: str, *, page_id: str = "page_id", url: str = "url", html: str = "html",
                date: str = "2026-03-01T00:00:00Z") -> None:
    """Write one record per row to new archives in the folder ``path``.

    Of pages with the same payload, the one with the largest id is a response
    and the others are revisits that refer to it; rows that repeat that id are
    responses too. A null html is an empty payload. Pages without an id get the
    record name ``none`` and, if no page of the same payload has an id, are
    responses.
    """
    def add_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            sums = [digest(t.as_buffer() if t.is_valid else b"") for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.string())],
                                             names=["page_id", "url", "html", "sha1"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2), 8 << 20):
                ids, urls, sums, last = (batch.column(c).slice(block.first, len(block)).to_pylist()
                                         for c in (0, 1, 3, 4))
                made = []
                for i, (own, address, sha1, response) in enumerate(zip(ids, urls, sums, last, strict=True)):
                    payload = block.data[block.bounds[i]:block.bounds[i + 1]].tobytes()
                    refers_to = None if own == response else response
                    made.append(gzip.compress(
                        _record(own, address, date, payload, len(payload), sha1, refers_to), 5, mtime=0))
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], names=["member"])

    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        F.col(html).alias("html")).mapInArrow(
        add_digest, "page_id long, url string, html string, sha1 string")
    narrow = pages.select(F.col(page_id).cast("long").alias("page_id"), F.lit(None).cast("string").alias("url"),
                          F.col(html).alias("html")).mapInArrow(
        add_digest, "page_id long, url string, html string, sha1 string")
    responses = narrow.groupBy("sha1").agg(F.max("page_id").alias("response"))
    members = (rows.join(responses, "sha1").select("page_id", "url", "html", "sha1", "response")
               .mapInArrow(pack, "member binary"))
    (members.select(F.col("member").cast("string")).write.mode("errorifexists")
     .option("encoding", "ISO-8859-1").option("lineSep", SEPARATOR.decode("latin-1")).text(path))


class Record(NamedTuple):
    """A valid record, or with ``problem`` a gap of quarantined bytes."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes
    problem: str | None = None


class _File:
    """Random reads through one remembered chunk."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size, self.at, self.chunk = file, file.size(), 0, b""

    def read(self, offset: int, n: int) -> bytes:
        if not self.at <= offset <= offset + n <= self.at + len(self.chunk):
            self.at, self.chunk = offset, self.file.read_at(max(n, CHUNK), offset)
        return self.chunk[offset - self.at:offset - self.at + n]

    def next_mark(self, start: int) -> int:
        """Where the next member or version line may begin, or the size."""
        while start < self.size:
            part = self.read(start, min(CHUNK, self.size - start))
            if found := MARK.search(part):
                return start + found.start()
            start += max(len(part) - 4, 1)
        return self.size


def _unpack(file: _File, start: int) -> tuple[bytes, int]:
    """Content of the gzip member at ``start``, and the offset after it."""
    stream, parts, at = zlib.decompressobj(wbits=31), [], start
    while not stream.eof:
        part = file.read(at, min(CHUNK // 16, file.size - at))
        if not part:
            raise DamagedRecord("the gzip member is cut off")
        try:
            parts.append(stream.decompress(part))
        except zlib.error as error:
            raise DamagedRecord(f"the gzip member is damaged ({error})") from None
        at += len(part)
    return b"".join(parts), at - len(stream.unused_data)


def _parse(read, start: int, size: int) -> Record:
    """The record at ``start`` of a source with ``size`` bytes, checked."""
    head, span = b"", 4096
    while b"\r\n\r\n" not in head:
        # A header may be of any length, but all its lines name a field.
        if len(head) == size - start or any(b":" not in line for line in head.split(b"\r\n")[1:-1]):
            raise DamagedRecord("the record's header has no end")
        head = read(start, min(span, size - start))
        span *= 4
        if not head.startswith(b"WARC/"):
            raise DamagedRecord("the record's header is damaged")
    head = head[:head.index(b"\r\n\r\n")]
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not re.fullmatch(r"WARC/\d\.\d", version) or not all(":" in line for line in lines):
        raise DamagedRecord("the record's header is damaged")
    headers = {k.strip().lower(): v.strip() for k, v in (line.split(":", 1) for line in lines)}
    length = headers.get("content-length", "")
    if not re.fullmatch(r"\d{1,18}", length):
        raise DamagedRecord("the record has no length")
    begin = start + len(head) + 4
    end = begin + int(length) + 4
    if end > size:
        raise DamagedRecord("the record is cut off")
    body = read(begin, int(length) + 4)
    if body[-4:] != b"\r\n\r\n":
        raise DamagedRecord("the record's length is wrong")
    record = Record(start, end, headers, body[:-4])
    wanted = headers.get("warc-payload-digest", "")
    if (headers.get("warc-type") == "response" and wanted.startswith("sha1:")
            and digest(payload(record)) != wanted[5:]):
        raise DamagedRecord("the payload does not have its digest")
    return record


def payload(record: Record) -> bytes:
    """The block without the HTTP header."""
    return record.block.partition(b"\r\n\r\n")[2]


def _member_records(content: bytes) -> tuple[list[Record], str | None]:
    """Valid records of an unpacked gzip member, and the first problem met."""
    found, problem, at = [], None, 0
    while at < len(content):
        try:
            found.append(_parse(lambda o, n: content[o:o + n], at, len(content)))
            at = found[-1].end
        except DamagedRecord as error:
            problem = problem or str(error)
            at = content.find(b"WARC/", at + 1)
            if at < 0:
                break
    return found, problem


def salvage(source: pa.NativeFile) -> Iterator[Record]:
    """All valid records of an archive in order, and the gaps between them.

    Memory is bounded by the largest record or gzip member. Positions are those in
    the file. Records of one gzip member share its place; if some of it is damaged,
    a gap with the same place follows its valid records.
    """
    file = _File(source)
    at, gap, problem = 0, None, None
    while at < file.size:
        packed = file.read(at, 3) == MAGIC
        try:
            if packed:
                content, end = _unpack(file, at)
                records, inner = _member_records(content)
                if inner and not records:
                    raise DamagedRecord(inner)
                records = [r._replace(start=at, end=end) for r in records]
                if inner:
                    records.append(Record(at, end, {}, b"", inner))
            else:
                records = [_parse(file.read, at, file.size)]
                end = records[0].end
        except DamagedRecord as error:
            if gap is None:
                gap, problem = at, str(error)
            at = file.next_mark(at + 1)
            continue
        if gap is not None:
            yield Record(gap, at, {}, b"", problem)
            gap = None
        yield from records
        at = end
    if gap is not None:
        yield Record(gap, file.size, {}, b"", problem)


def read_archives(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """Read all archives under ``path``, one row per record or gap.

    Gaps have ``problem`` set and nothing but their place. ``payload_bytes``
    and ``payload_digest`` are those of the full payload, which a revisit names
    but does not hold. A file is read by one task from front to back, in small
    pieces, so archives may be of any size; the store must be one that pyarrow
    opens. An archive without any record gives no row.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                            ("problem", pa.string()), ("record_type", pa.string()), ("record_id", pa.string()),
                            ("target_uri", pa.string()), ("refers_to", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary())])
        rows, held = [], 0
        for batch in batches:
            for name in batch.column(0).to_pylist():
                store, inner = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", name))
                with store.open_input_file(inner) as source:
                    for r in salvage(source):
                        length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", r.block.partition(b"\r\n\r\n")[0])
                        h, body = r.headers, payload(r)
                        full = h.get("warc-type") != "revisit"
                        rows.append((name, r.start, r.end, r.problem, h.get("warc-type"),
                                     h.get("warc-record-id", "").strip("<>") or None, h.get("warc-target-uri"),
                                     h.get("warc-refers-to", "").strip("<>") or None,
                                     None if r.problem else len(body) if full else int(length[1]) if length else None,
                                     None if r.problem else digest(body) if full
                                     else h.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                                     body if payloads and full and not r.problem else None))
                        held += len(body) if payloads else 200
                        if held > CHUNK * 4:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema)
                            rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema)

    return (spark.read.format("binaryFile").load(path).select("path")
            .mapInArrow(read, "path string, start long, end long, problem string, record_type string, "
                              "record_id string, target_uri string, refers_to string, payload_bytes long, "
                              "payload_digest string, payload binary"))


def page_of(record_id: str) -> Column:
    """The page id in a record's name, null where there is none."""
    return F.regexp_extract(record_id, f"^{PAGE_URN}(-?\\d+)$", 1).try_cast("long")
