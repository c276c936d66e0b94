"""Web pages in WARC files that are packaged as ZIP, as web archives exchange them.

A package holds ``archive/*.warc.gz`` and ``indexes/*.cdxj`` as stored members, so
that a reader finds every record from the ZIP directory and the index and reads
only its bytes.  Nothing is extracted.

Packages are written and read by the tasks themselves.  So they have to lie where
Python reaches them on every machine: a shared folder or an object store that
``pyarrow.fs`` knows by its address.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.common import spread
from ..sources.files import shared_store
from .common import Scratch

PACKAGE_BYTES = 256 << 20  # payloads in a package, about
RANGE_BYTES = 4 << 20      # bytes of an archive that are read at a time
SHORTEST_REPEAT = 1000     # shorter payloads are written again
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PACKAGES = "path string, bytes bigint, records bigint"
RECORDS = pa.schema([
    ("path", pa.string()), ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
    ("date", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("intact", pa.bool_()), ("payload", pa.binary())])


# Writing

def with_repeats(pages: DataFrame, page_id: str, url: str, html: str) -> DataFrame:
    """Pages with payload, digest and, for repeated payloads, the page that holds it for all others."""
    rows = pages.select(F.col(f"`{page_id}`").cast("long").alias("page_id"), F.col(f"`{url}`").cast("string").alias("url"),
                        F.coalesce(F.col(f"`{html}`").cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    holders = (rows.where(F.octet_length("payload") >= SHORTEST_REPEAT).groupBy("digest")
               .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("copies"))
               .where("copies > 1").drop("copies"))
    found = rows.join(holders, "digest", "left")
    return found.select("page_id", "url", "payload", "digest", F.when(
        F.col("page_id").isNull() | (F.col("page_id") != F.col("holder")), F.col("holder")).alias("refers_to"))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a repeated page has the head of the response only."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + payload if refers_to is None else head
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date,
              "WARC-Target-URI": url and safe(url),
              "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
              "WARC-Profile": refers_to is not None and PROFILE,
              "WARC-Refers-To": refers_to is not None and f"<urn:page:{refers_to}>",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def safe(url: str) -> str:
    """The address with control characters and spaces escaped, so that it stays on its line."""
    return quote(url, safe="".join(chr(c) for c in range(0x21, 0x7F)), errors="replace")


def index_key(url: str | None) -> str:
    """Address with the host's parts turned round, so that pages of a site lie together in the index."""
    try:
        parts = urlsplit(safe(url or ""))
        return f"{','.join(reversed((parts.hostname or '').split('.')))}){parts.path}{'?' * bool(parts.query)}{parts.query}"
    except ValueError:  # not a valid address
        return safe(url or "")


def write_package(path: str, pages: Iterable[tuple], date: str) -> dict:
    """Write pages as one package; returns what is known of it."""
    store, place = shared_store(path)
    stamp = "".join(c for c in date if c.isdigit())
    index, offset = [], 0
    with store.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open("archive/data.warc.gz", "w", force_zip64=True) as archive:
            for page in pages:
                data = gzip.compress(record(*page, date), 6, mtime=0)
                archive.write(data)
                index.append(f"{index_key(page[1])} {stamp} " + json.dumps(
                    {"url": page[1], "digest": f"sha1:{page[3]}", "offset": offset, "length": len(data),
                     "filename": "data.warc.gz"}))
                offset += len(data)
        with package.open("indexes/index.cdxj", "w", force_zip64=True) as lines:
            for line in sorted(index):
                lines.write(f"{line}\n".encode())
    return {"path": path, "bytes": store.get_file_info(place).size, "records": len(index)}


def write_packages(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write every page as a WARC record into new packages in ``folder``; returns their path, bytes and records.

    Of pages with equal payloads of at least 1,000 bytes that with the largest
    id holds the payload, and the others refer to it.  A null text is an empty
    payload.  A page without an id or address gets a record without one.  Repeated
    rows get a record each.  No pages give no package.  Other columns play no part.

    Only the packages in the result are complete: a task that was lost may have
    left others in the folder.
    """
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for first in rows:
            def some(row: tuple = first) -> Iterator[tuple]:
                size = len(row[2])
                yield row
                while size < PACKAGE_BYTES and (row := next(rows, None)):
                    size += len(row[2])
                    yield row
            yield pa.RecordBatch.from_pylist([write_package(f"{folder}/pages-{uuid.uuid4().hex}.wacz", some(), now)])

    store, place = shared_store(folder)
    store.create_dir(place, recursive=True)
    written = with_repeats(spread(pages), page_id, url, html).mapInArrow(write, PACKAGES)
    return Scratch(pages.sparkSession, "web-packages").save(written, "packages")


# Reading

@dataclass
class Member:
    """A file in a package: where its header lies, and its size there."""
    name: str
    header: int
    size: int
    stored: bool


def directory(file: pa.NativeFile) -> list[Member]:
    """The members that the package's central directory lists, in the ZIP or the ZIP64 format."""
    length = file.size()
    start = max(0, length - 0xFFFF - 22)  # a comment of up to 65,535 bytes may follow the end record
    tail = file.read_at(length - start, start)
    at = tail.rfind(b"PK\5\6")
    while at >= 0 and at + 22 + int.from_bytes(tail[at + 20:at + 22], "little") != len(tail):
        at = tail.rfind(b"PK\5\6", 0, at)
    if at < 0:
        raise ValueError("no ZIP directory found")
    count, size, offset = struct.unpack_from("<HII", tail, at + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (size, offset):
        kind, place = struct.unpack("<I4xQ4x", file.read_at(20, start + at - 20))
        if kind == 0x07064B50:
            count, size, offset = struct.unpack_from("<QQQ", file.read_at(56, place), 32)
    entries, at, members = file.read_at(size, offset), 0, []
    for _ in range(count):
        if entries[at:at + 4] != b"PK\1\2":
            raise ValueError("damaged ZIP directory")
        method, packed, whole, *sizes, header = struct.unpack_from("<10xH8xIIHHH8xI", entries, at)
        names = at + 46
        extra, end = names + sizes[0], names + sizes[0] + sizes[1]
        name = entries[names:extra].decode("utf-8", "replace")
        while extra + 4 <= end:
            kind, long = struct.unpack_from("<HH", entries, extra)
            if kind == 1:  # 64-bit values of those fields that are too large for their place
                values = iter(struct.unpack_from(f"<{long // 8}Q", entries, extra + 4))
                whole, packed, header = (next(values) if x == 0xFFFFFFFF else x for x in (whole, packed, header))
            extra += 4 + long
        members.append(Member(name, header, packed, method == 0))
        at = end + sizes[2]
    return members


def contents(file: pa.NativeFile, member: Member) -> int:
    """Where a member's bytes start, behind its own header."""
    kind, name, extra = struct.unpack("<I22xHH", file.read_at(30, member.header))
    if kind != 0x04034B50:
        raise ValueError(f"damaged ZIP header of {member.name}")
    return member.header + 30 + name + extra


class Part(io.RawIOBase):
    """A stretch of a file, read in order."""

    def __init__(self, file: pa.NativeFile, start: int, length: int):
        self.file, self.at, self.end = file, start, start + length

    def readable(self) -> bool:
        return True

    def readinto(self, into: memoryview) -> int:
        data = self.file.read_at(min(len(into), self.end - self.at), self.at)
        into[:len(data)] = data
        self.at += len(data)
        return len(data)


def ranges(path: str) -> Iterator[dict]:
    """Stretches of whole records in the archives of a package, cut where its indexes say that a record starts."""
    store, place = shared_store(path)
    with store.open_input_file(place) as file:
        members = directory(file)
        archives = {m.name.rpartition("/")[2]: m for m in members if m.name.endswith((".warc", ".warc.gz"))}
        starts: dict[str, set[int]] = {name: {0} for name in archives}
        for member in members:
            if member.name.endswith(".cdxj") and member.stored:
                for line in io.BufferedReader(Part(file, contents(file, member), member.size), 1 << 20):
                    entry = json.loads(line[line.index(b"{"):]) if b"{" in line else {}
                    if entry.get("filename", "").rpartition("/")[2] in starts:
                        starts[entry["filename"].rpartition("/")[2]].add(int(entry["offset"]))
        for name, member in archives.items():
            if not member.stored:
                raise ValueError(f"{path}: {member.name} is compressed by ZIP, so its records can't be read by range")
            first, begin = contents(file, member), 0
            for start in [*sorted(starts[name]), member.size]:
                if start > begin and (start - begin >= RANGE_BYTES or start == member.size):
                    yield {"path": path, "start": first + begin, "length": start - begin}
                    begin = start


def records(stream: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record, gzipped or not."""
    if stream.peek(2)[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        fields: dict[str, str] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        block = stream.read(size := int(fields["content-length"]))
        if len(block) < size:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def as_hex(digest: str | None) -> str | None:
    """A ``sha1:`` digest in base 32 or hexadecimal digits as the latter; other kinds of digest as they are."""
    kind, _, value = (digest or "").rpartition(":")
    return base64.b32decode(value.upper()).hex() if kind.lower() == "sha1" and len(value) == 32 else value.lower() or None


def described(path: str, fields: dict[str, str], block: bytes) -> dict:
    """A row of the result for one record."""
    kind, digest, size = fields.get("warc-type"), as_hex(fields.get("warc-payload-digest")), None
    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        sizes = [line.partition(b":")[2] for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        size = int(sizes[0]) if sizes else None
    whole = kind != "revisit"
    own = hashlib.sha1(payload).hexdigest() if whole else digest
    return {"path": path, "record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": kind,
            "url": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_bytes": len(payload) if whole else size, "payload_digest": own,
            "intact": digest is None or len(digest) != 40 or own == digest, "payload": payload if whole else None}


def read_packages(packages: DataFrame, path: str = "path") -> DataFrame:
    """Every record of the archives in ZIP packages, whose paths or addresses are in the column ``path``.

    Returns path, record_id, record_type, url, date, refers_to, payload_bytes,
    payload_digest (SHA-1 in hexadecimal digits), intact (whether the payload has the
    digest that its record names) and payload.  A revisit has no payload; its size and
    digest are those of the response that it refers to.  Null and repeated paths
    count not at all and once; no packages give an empty result.

    One task reads a package's directory and indexes.  Its records are then read by
    many tasks, in ranges of about four megabytes.  An archive without an index in
    the CDXJ format is read in one piece.  A damaged package raises an error.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pylist(list(ranges(one)), pa.schema(
                    [("path", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in batch.to_pylist():
                store, place = shared_store(one["path"])
                rows, size = [], 0
                with store.open_input_file(place) as file:
                    part = io.BufferedReader(Part(file, one["start"], one["length"]), 1 << 20)
                    for fields, block in records(part):
                        rows.append(described(one["path"], fields, block))
                        size += len(block)
                        if size > RANGE_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, RECORDS)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    spark = packages.sparkSession
    paths = packages.select(F.col(f"`{path}`").alias("path")).where("path IS NOT NULL").distinct()
    found = Scratch(spark, "web-archives").save(
        paths.mapInArrow(locate, "path string, start bigint, length bigint"), "ranges")
    columns = {pa.string(): "string", pa.int64(): "bigint", pa.bool_(): "boolean", pa.binary(): "binary"}
    tasks = max(spark.sparkContext.defaultParallelism, found.count() // 16)
    return found.repartition(tasks, "path", "start").mapInArrow(
        read, ", ".join(f"`{field.name}` {columns[field.type]}" for field in RECORDS))
