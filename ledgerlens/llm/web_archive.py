"""Web pages as WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. After the last
frame, a bundle holds a map from record identifiers to frame and offset inside
it, and a seek table with the size of every frame; both stand in skippable frames,
so any Zstandard tool still reads the whole archive. A page whose payload an
earlier record has already is written as a revisit of that record.
"""

from __future__ import annotations

import json
import re
import struct

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of records in a frame and in a bundle (one record more at most).
FRAME_BYTES, BUNDLE_BYTES = 1 << 18, 1 << 24
# Shorter payloads are written again rather than referred to.
LEAST_SHARED = 100
SKIPPED, SEEK_TABLE, SEEK_END = 0x184D2A50, 0x184D2A5E, b"\xb1\xea\x92\x8f"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PREFIX = "urn:page:"


def warc_record(page: str, url: str | None, payload: bytes, digest: str, first: str | None, date: str) -> bytes:
    """A response with its payload, or a revisit of page ``first`` without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first is None else b"")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <{PREFIX}{page}>",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', url)}"] if url else []),
        f"WARC-Payload-Digest: sha256:{digest}",
        *([f"WARC-Refers-To: <{PREFIX}{first}>", f"WARC-Profile: {IDENTICAL}"] if first is not None else []),
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class Bundle:
    """An archive under construction."""

    def __init__(self) -> None:
        self.frames, self.sizes, self.places = [], [], []
        self.open, self.length, self.total = [], 0, 0
        self.compress = zstandard.ZstdCompressor().compress

    def add(self, page: str, record: bytes) -> None:
        self.places.append((page, len(self.frames), self.length, len(record)))
        self.open.append(record)
        self.length += len(record)
        self.total += len(record)
        if self.length >= FRAME_BYTES:
            self._close_frame()

    def _close_frame(self) -> None:
        self.frames.append(self.compress(b"".join(self.open)))
        self.sizes.append((len(self.frames[-1]), self.length))
        self.open, self.length = [], 0

    def finished(self) -> bytes:
        """The archive's bytes."""
        if self.open:
            self._close_frame()
        places = self.compress(json.dumps(self.places).encode())
        self.frames.append(struct.pack("<II", SKIPPED, len(places)) + places)
        self.sizes.append((len(self.frames[-1]), 0))
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IB", len(self.sizes), 0) + SEEK_END
        return b"".join(self.frames) + struct.pack("<II", SEEK_TABLE, len(table)) + table


def frame_places(archive: bytes) -> list[tuple[int, int]]:
    """Start and end of every frame, from the seek table."""
    count, _, end = struct.unpack("<IB4s", archive[-9:])
    if end != SEEK_END:
        raise ValueError("the archive has no seek table")
    start, out = 0, []
    for size, _ in struct.iter_unpack("<II", archive[-9 - 8 * count : -9]):
        out.append((start, start + size))
        start += size
    return out


def record_places(archive: bytes) -> list[tuple[str, int, int, int]]:
    """Page, frame, offset inside the decompressed frame and length of each record."""
    start, end = frame_places(archive)[-1]
    return [tuple(p) for p in json.loads(zstandard.decompress(archive[start + 8 : end]))]


def record_at(archive: bytes, frame: int, offset: int, length: int) -> bytes:
    """One record; only its frame is decompressed."""
    start, end = frame_places(archive)[frame]
    return zstandard.decompress(archive[start:end])[offset : offset + length]


def with_first_copies(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page``, ``payload``, its ``digest``, and ``first``: the smallest page id
    with an equal payload, null where that is the page itself, the payload is
    short, or the row has no id."""
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    every = pages.select("*", F.col(id_col).alias("_page"), payload.alias("_payload")).withColumn("_digest", F.sha2("_payload", 256))
    narrow = every.where(F.length("_payload") >= LEAST_SHARED).select("_page", "_digest")
    firsts = narrow.groupBy("_digest").agg(F.min("_page").alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    copies = narrow.join(firsts, "_digest").where("_page > _first").select("_page", "_digest", "_first").distinct()
    return every.join(copies, ["_page", "_digest"], "left")


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write one record per page row into archives below the new folder ``path``.

    A null payload is empty, a null address is left out. Rows that repeat the
    smallest id of a payload are all responses.
    """

    def bundled(batches):
        bundle, count, task = Bundle(), 0, TaskContext.get().partitionId()
        for batch in batches:
            for page, url, payload, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
                bundle.add(page, warc_record(page, url, payload, digest, first, date))
                if bundle.total >= BUNDLE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([f"{task}-{count}"]), pa.array([bundle.finished()])], ["bundle", "archive"])
                    bundle, count = Bundle(), count + 1
        if bundle.places:
            yield pa.RecordBatch.from_arrays([pa.array([f"{task}-{count}"]), pa.array([bundle.finished()])], ["bundle", "archive"])

    rows = with_first_copies(pages, id_col, html_col).select(
        F.coalesce(F.col("_page").cast("string"), F.lit("")).alias("page"), F.col(url_col).cast("string").alias("url"),
        "_payload", "_digest", F.col("_first").cast("string"),
    )
    bundles = rows.mapInArrow(bundled, "bundle string, archive binary")
    # One archive per file, written by Spark's own committer: a line is an archive
    # without its last four bytes, and the line separator is those bytes.
    body = F.expr(f"substring(archive, 1, length(archive) - {len(SEEK_END)})").cast("string")
    bundles.select("bundle", body.alias("archive")).write.partitionBy("bundle").option("encoding", "ISO-8859-1").option(
        "lineSep", SEEK_END.decode("ISO-8859-1")
    ).text(path)


def _archives(spark: SparkSession, path: str) -> DataFrame:
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return spark.read.schema(schema).format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "part-*").load(path)


def record_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each record is: ``page``, archive ``path``, ``frame``, ``offset``, ``length``."""

    def indexed(batches):
        for batch in batches:
            for name, archive in zip(*(c.to_pylist() for c in batch.columns)):
                pages, *numbers = zip(*record_places(archive))
                columns = [pa.array(pages), pa.array([name] * len(pages)), *(pa.array(n, pa.int64()) for n in numbers)]
                yield pa.RecordBatch.from_arrays(columns, ["page", "path", "frame", "offset", "length"])

    schema = "page string, path string, frame bigint, offset bigint, length bigint"
    return _archives(spark, path).select("path", "content").mapInArrow(indexed, schema)


_FIELDS = ("page", "record_type", "url", "refers_to", "payload_digest", "payload_bytes", "payload")


def parsed_record(record: bytes) -> tuple:
    """The fields of a record as ``read_records`` returns them."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    name = lambda key: headers[key][1 + len(PREFIX) : -1] if key in headers else None
    full = int(re.search(rb"Content-Length: (\d+)", http)[1])
    kind = headers["WARC-Type"]
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    return name("WARC-Record-ID"), kind, headers.get("WARC-Target-URI"), name("WARC-Refers-To"), digest, full, payload if kind == "response" else None


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record below ``path``: ``page``, ``record_type``, ``url``,
    ``refers_to``, the stated ``payload_digest`` and ``payload_bytes``, and the
    ``payload`` (null for revisits)."""

    def read(batches):
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                frames, places = frame_places(archive), record_places(archive)
                k = 0
                while k < len(places):
                    frame, rows = places[k][1], []
                    content = zstandard.decompress(archive[slice(*frames[frame])])
                    while k < len(places) and places[k][1] == frame:
                        _, _, offset, length = places[k]
                        rows.append(parsed_record(content[offset : offset + length]))
                        k += 1
                    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], list(_FIELDS))

    schema = "page string, record_type string, url string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
    return _archives(spark, path).select("content").mapInArrow(read, schema)
