"""Web archives: WARC records packed in ZIP files, written once and read by byte ranges."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.llm.batches import small_batches
from surveyspark.session import save_table, scratch_path

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
READ_BYTES = 64 << 10
ARCHIVE_BYTES = 128 << 20
RANGE_BYTES = 8 << 20

_END, _END_64, _AT_64, _ENTRY, _LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file named as Spark names it."""
    if path.startswith("file:"):
        path = "file:///" + path.removeprefix("file:").lstrip("/")
    if path.startswith(("s3a:", "s3n:")):
        path = "s3:" + path[4:]
    return fs.FileSystem.from_uri(path)


# Writing ------------------------------------------------------------------------------


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(
    pages: DataFrame, folder: str | None = None, least_bytes: int = 0,
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per page and return the archives: (path, records).

    The payload is the page in UTF-8; null counts as empty. Of pages with equal payloads of at
    least `least_bytes`, the one with the smallest id is a response and the others are revisits that
    refer to it. Each task writes its own archives below `folder` (a new shared folder by
    default), and the returned table lists those of successful tasks only, so a repeated task
    adds nothing. Ids must be unique and not null. A null or odd url is escaped. An empty table
    gives no archive.
    """
    spark = pages.sparkSession
    folder = folder or scratch_path(spark, "archives")
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = small_batches(pages).select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), html.alias("html"))
    keyed = rows.select("id", F.sha1("html").alias("sha1"), F.octet_length("html").alias("bytes"))
    keyed = keyed.where(F.col("bytes") >= least_bytes)
    firsts = keyed.groupBy("sha1", "bytes").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    revisits = keyed.join(firsts.where("n > 1"), ["sha1", "bytes"]).where("id <> first").select("id", "first")
    revisits = save_table(revisits, "revisits")

    def write(batches):
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        archive = None
        for batch in batches:
            for record in zip(*(c.to_pylist() for c in batch.columns)):
                archive = archive or _Archive(store, f"{base}/{uuid.uuid4().hex}.wacz")
                archive.add(*record)
                if archive.size >= ARCHIVE_BYTES:
                    yield archive.close()
                    archive = None
        if archive:
            yield archive.close()

    written = rows.join(revisits, "id", "left").mapInArrow(write, "name string, records bigint")
    manifest = save_table(written, "archive-list")
    return manifest.select(F.concat(F.lit(folder.rstrip("/") + "/"), "name").alias("path"), "records")


class _Archive:
    """A ZIP file with stored WARC records and their index, written front to back."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.name, self.size, self.lines = path.rpartition("/")[2], 0, []
        self.stream = store.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True)

    def add(self, page: int, url: str | None, html: str, first: int | None) -> None:
        url = quote(url or f"urn:page:{page}", safe="%/:=&?~#+!$,;'@()*[]")
        record = gzip.compress(_record(page, url, html.encode("utf-8"), first), 6, mtime=0)
        self.member.write(record)
        place = {"url": url, "offset": str(self.size), "length": str(len(record)), "filename": RECORDS.rpartition("/")[2]}
        self.lines.append(f"{url} 19700101000000 {json.dumps(place)}\n")
        self.size += len(record)

    def close(self) -> pa.RecordBatch:
        self.member.close()
        self.zip.writestr(zipfile.ZipInfo(INDEX), "".join(self.lines))
        self.zip.close()
        self.stream.close()
        return pa.RecordBatch.from_pydict({"name": [self.name], "records": [len(self.lines)]})


def _record(page: int, url: str, payload: bytes, first: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if first is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first is not None:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{first}>",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


# Reading ------------------------------------------------------------------------------


class Member(NamedTuple):
    name: str
    method: int
    offset: int
    size: int


def zip_members(file: BinaryIO, size: int) -> list[Member]:
    """Where a ZIP file's members begin and how long they are, from its central directory.

    Reads the end of the file, the directory and each member's short local header, never the
    content. Handles ZIP64 counts, sizes and offsets.
    """

    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    tail_at = max(0, size - 65_557 - 20)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, at = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == _AT_64:
        (at_64,) = struct.unpack_from("<Q", tail, end - 12)
        record = read(at_64, 56)
        if record[:4] != _END_64:
            raise ValueError("damaged ZIP64 end of central directory")
        count, length, at = struct.unpack_from("<QQQ", record, 32)
    directory, members, place = read(at, length), [], 0
    for _ in range(count):
        if directory[place : place + 4] != _ENTRY:
            raise ValueError("damaged central directory")
        (method,) = struct.unpack_from("<H", directory, place + 10)
        packed, full, names, extras, notes = struct.unpack_from("<IIHHH", directory, place + 20)
        (local,) = struct.unpack_from("<I", directory, place + 42)
        name = directory[place + 46 : place + 46 + names].decode("utf-8", "replace")
        extra = directory[place + 46 + names : place + 46 + names + extras]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # holds, in this order, only the values that did not fit above
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + n :]
        header = read(local, 30)
        if header[:4] != _LOCAL:
            raise ValueError(f"damaged local header of {name}")
        members.append(Member(name, method, local + 30 + sum(struct.unpack_from("<HH", header, 26)), packed))
        place += 46 + names + extras + notes
    return members


def read_archives(archives: DataFrame) -> DataFrame:
    """Responses and revisits of the archives in the column `path`.

    Columns: record_id, url, record_type, refers_to (a record id), payload_digest, payload_bytes (of the
    full payload, also for revisits that state it), payload (null for revisits). An archive
    is a ZIP file with stored (not compressed) members: gzipped WARC files below archive/, and indexes below
    indexes/ whose lines end in a JSON object with offset, length and filename, plain or gzipped. The
    indexes give byte ranges of a few megabytes, which tasks then read on their own; a WARC file
    that no index covers is one range. Nothing is unpacked to disk. A response whose
    payload does not match its SHA-1 digest is an error, as is a compressed member.
    """

    def locate(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    ranges = list(_archive_ranges(file))
                yield pa.RecordBatch.from_pydict(
                    {"path": [path] * len(ranges), "at": [r[0] for r in ranges], "size": [r[1] for r in ranges]}
                )

    def read(batches):
        for batch in batches:
            for path, at, size in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = open_store(path)
                rows, held = [], 0
                with store.open_input_file(name) as file:
                    for content in _members_of_gzip(file, at, size):
                        row = _parse(content)
                        if row:
                            rows.append(row)
                            held += len(content)
                        if held > RANGE_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_SCHEMA)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_SCHEMA)

    places = archives.select("path").mapInArrow(locate, "path string, at bigint, size bigint")
    # A fixed number of partitions: the few bytes that name the ranges would otherwise end in one task.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return save_table(places, "record-ranges").repartition(tasks).mapInArrow(
        read,
        "record_id string, url string, record_type string, refers_to string, payload_digest string, "
        "payload_bytes bigint, payload binary",
    )


_RECORD_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
    ]
)


def _archive_ranges(file: BinaryIO) -> Iterator[tuple[int, int]]:
    """Byte ranges of an archive that hold whole records."""
    members = [m for m in zip_members(file, file.size()) if m.name.startswith(("archive/", "indexes/")) and m.size]
    if any(m.method for m in members):
        raise ValueError("members must be stored, not compressed")
    records: dict[str, list[tuple[int, int]]] = {}
    for index in (m for m in members if m.name.startswith("indexes/")):
        file.seek(index.offset)
        content = file.read(index.size)
        for line in (gzip.decompress(content) if index.name.endswith(".gz") else content).splitlines():
            entry = json.loads(line[line.index(b"{") :]) if b"{" in line else {}
            if {"offset", "length", "filename"} <= entry.keys():
                records.setdefault(entry["filename"], []).append((int(entry["offset"]), int(entry["length"])))
    for member in (m for m in members if m.name.startswith("archive/")):
        entries = records.get(member.name.removeprefix("archive/"), [(0, member.size)])
        yield from _ranges(entries, member.offset)


def _ranges(entries: list[tuple[int, int]], base: int) -> Iterator[tuple[int, int]]:
    """Join neighbouring records into ranges of about `RANGE_BYTES`."""
    start, length = None, 0
    for offset, size in sorted(entries):
        if start is not None and (offset != start + length or length + size > RANGE_BYTES):
            yield base + start, length
            start, length = None, 0
        start = offset if start is None else start
        length += size
    if start is not None:
        yield base + start, length


def _members_of_gzip(file: BinaryIO, at: int, size: int) -> Iterator[bytes]:
    """Content of each gzip member in a byte range, one at a time."""
    file.seek(at)
    ahead, parts, unpacker = b"", [], zlib.decompressobj(31)
    while size or ahead:
        if not ahead:
            ahead = file.read(min(size, READ_BYTES))
            size = size - len(ahead) if ahead else 0
        parts.append(unpacker.decompress(ahead))
        ahead = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            parts, unpacker = [], zlib.decompressobj(31)
    if parts:
        raise ValueError("the last record of a range is cut off")


def _headers(content: bytes, at: int) -> tuple[dict[str, str], int]:
    end = content.index(b"\r\n\r\n", at)
    pairs = (line.partition(":") for line in content[at:end].decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, end + 4


def _parse(content: bytes) -> dict | None:
    """The row of a WARC record; none for other records than responses and revisits."""
    head, block = _headers(content, 0)
    kind = head["warc-type"]
    if kind not in ("response", "revisit"):
        return None
    end = block + int(head["content-length"])
    is_http = head.get("content-type", "").startswith("application/http") and end > block
    http, body = _headers(content, block) if is_http else ({}, block)
    payload = content[body:end] if kind == "response" else None
    method, _, named = head.get("warc-payload-digest", "").partition(":")
    if payload is not None and method == "sha1" and digest(payload) != named:
        raise ValueError(f"payload of {head['warc-record-id']} does not match its digest")
    stated = http.get("content-length")
    return {
        "record_id": head["warc-record-id"].strip("<>"),
        "url": head.get("warc-target-uri"),
        "record_type": kind,
        "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
        "payload_digest": named or None,
        "payload_bytes": len(payload) if payload is not None else int(stated) if stated else None,
        "payload": payload,
    }
