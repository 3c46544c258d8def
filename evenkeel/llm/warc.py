"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is one WARC file: records are grouped into frames that are compressed on their own, and a
last frame, which decoders skip, lists the sizes of all others (the Zstandard seekable format). A
record is found by its bundle, its frame and its offset in the decompressed frame, so reading one
record decompresses one frame. Any Zstandard tool reads a bundle from start to end.

Bundles are rows of a table, ``name``, ``content`` and ``records`` (the map from identifiers to
places), because Spark writes tables, and only tables, to any store and commits them whole. Pages
with equal content keep it once: one record is the response, the others revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of records in a frame, and compressed bytes in a bundle, from which a new one begins.
FRAME = 1 << 18
BUNDLE = 1 << 20

#: Bundles in a Parquet row group: what a writer or reader holds at once.
GROUP = 32

#: Numbers of the Zstandard seekable format: a frame to skip, and the end of its seek table.
SKIPPED_FRAME = 0x184D2A5E
SEEK_TABLE = 0x8F92EAB1

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"

BUNDLES = (
    "name string, content binary, "
    "records array<struct<record_id:bigint,frame:int,offset:int,length:int>>"
)
RECORDS = (
    "record_id bigint, record_type string, url string, payload_digest string, "
    "payload_bytes bigint, refers_to bigint, payload binary"
)


class Record(NamedTuple):
    """A page as it is stored. A revisit has no ``payload`` of its own; its ``payload_bytes`` and
    ``payload_digest`` (SHA-1 in base32) are those of the record that it ``refers_to``."""

    record_id: int | None
    record_type: str
    url: str | None
    payload_digest: str
    payload_bytes: int
    refers_to: int | None
    payload: bytes | None


def write_record(record: Record, date: str) -> bytes:
    """The record as WARC/1.1. Characters that a header cannot hold are percent-encoded in URLs."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
        f"Content-Length: {record.payload_bytes}\r\n\r\n"
    ).encode()
    headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": RECORD_ID.format("" if record.record_id is None else record.record_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(record.payload or b""),
    }
    if record.url is not None:
        headers["WARC-Target-URI"] = quote(record.url, safe="".join(map(chr, range(0x21, 0x7F))))
    if record.record_type == "revisit":
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = RECORD_ID.format(record.refers_to)
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", http, record.payload or b"", b"\r\n\r\n"])


def _headers(text: bytes) -> dict[str, str]:
    lines = text.decode().split("\r\n")[1:]
    return {name.lower(): value for name, value in (line.split(": ", 1) for line in lines)}


def _number(record_id: str | None) -> int | None:
    digits = (record_id or "").rpartition(":")[2].rstrip(">")
    return int(digits) if digits else None


def read_record(data: bytes, at: int = 0) -> tuple[Record, int]:
    """The record that begins at ``at``, and where the next one begins. A response whose content
    does not have its digest fails."""
    start = data.index(b"\r\n\r\n", at)
    headers = _headers(data[at:start])
    end = start + 4 + int(headers["content-length"])
    split = data.index(b"\r\n\r\n", start + 4, end) + 4
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    payload = data[split:end] if headers["warc-type"] == "response" else None
    if payload is not None and payload_digest(hashlib.sha1(payload).digest()) != digest:
        raise ValueError(f"the content of {headers['warc-record-id']} does not have its digest")
    return Record(
        _number(headers["warc-record-id"]), headers["warc-type"], headers.get("warc-target-uri"),
        digest, int(_headers(data[start + 4 : split - 4])["content-length"]),
        _number(headers.get("warc-refers-to")), payload,
    ), end + 4


def payload_digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The frame that lists the compressed and the decompressed size of every frame before it."""
    entries = b"".join(struct.pack("<II", *size) for size in sizes)
    footer = struct.pack("<IBI", len(sizes), 0, SEEK_TABLE)
    return struct.pack("<II", SKIPPED_FRAME, len(entries) + len(footer)) + entries + footer


def frame_places(bundle: bytes) -> list[tuple[int, int]]:
    """Begin and compressed size of every frame of records, from the bundle's seek table."""
    count, flags, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEK_TABLE:
        raise ValueError("not a seekable bundle")
    step = 12 if flags & 0x80 else 8  # entries may carry checksums
    begin, out = 0, []
    for n in range(count):
        at = len(bundle) - 9 - (count - n) * step
        size = struct.unpack("<I", bundle[at : at + 4])[0]
        out.append((begin, size))
        begin += size
    return out


def read_frame(bundle: bytes, place: tuple[int, int]) -> bytes:
    begin, size = place
    return zstandard.ZstdDecompressor().decompress(bundle[begin : begin + size])


class _Bundle:
    """A bundle while records are added to it."""

    def __init__(self) -> None:
        self.content, self.sizes, self.places = io.BytesIO(), [], []
        self._frame = io.BytesIO()

    def add(self, record_id: int | None, data: bytes) -> None:
        self.places.append({
            "record_id": record_id, "frame": len(self.sizes), "offset": self._frame.tell(),
            "length": len(data),
        })
        self._frame.write(data)
        if self._frame.tell() >= FRAME:
            self._end_frame()

    def _end_frame(self) -> None:
        packed = zstandard.ZstdCompressor().compress(self._frame.getvalue())
        self.sizes.append((len(packed), self._frame.tell()))
        self.content.write(packed)
        self._frame = io.BytesIO()

    def row(self) -> dict[str, object]:
        if self._frame.tell():
            self._end_frame()
        content = self.content.getvalue() + seek_table(self.sizes)
        name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"
        return {"name": name, "content": content, "records": self.places}


_BUNDLE_TYPE = pa.schema([
    ("name", pa.string()), ("content", pa.binary()),
    ("records", pa.list_(pa.struct([
        ("record_id", pa.int64()), ("frame", pa.int32()), ("offset", pa.int32()), ("length", pa.int32()),
    ]))),
])


def write_archive(
    pages: DataFrame,
    path: str,
    *,
    date: str,
    least_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    content_col: str = "html",
) -> None:
    """Write every page as one WARC record, in bundles under ``path``; ``date`` (UTC, ISO 8601) is
    when they were fetched.

    Of pages whose content is equal and has ``least_bytes`` or more, the one with the largest id is
    a response and the others revisit it; all other pages are responses. NULL content is empty, a
    NULL URL is left out. Ids should be unique: each of several pages with the largest id is a
    response. A page without an id never answers for others unless none of them has one. Other
    columns are not stored.
    """
    content = F.encode(F.coalesce(F.col(content_col), F.lit("")), "UTF-8")
    rows = pages.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), content.alias("content"),
        F.sha2(content, 256).alias("key"),
    )
    # Copies are told apart and referred to by digest alone; no content moves for that.
    latest = rows.where(F.octet_length("content") >= least_bytes).groupBy("key").agg(
        F.max("id").alias("refers_to"), F.count("*").alias("copies")
    ).where("copies > 1")
    revisits = rows.select("id", "key").join(latest, "key").where(
        ~F.col("id").eqNullSafe(F.col("refers_to"))
    ).select(F.col("id").alias("copy"), F.col("key").alias("same"), "refers_to").distinct()
    marked = rows.join(
        revisits, rows["id"].eqNullSafe(revisits["copy"]) & (rows["key"] == revisits["same"]), "left"
    )
    stored = marked.select(
        "id", "url", F.unhex(F.sha1("content")).alias("digest"), F.octet_length("content").alias("size"),
        "refers_to", F.when(F.col("same").isNull(), F.col("content")).alias("content"),
    )

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Bundle()
        for batch in batches:
            for values in zip(*batch.columns):
                page, url, digest, size, refers_to, payload = (v.as_py() for v in values)
                kind = "response" if payload is not None else "revisit"
                record = Record(page, kind, url, payload_digest(digest), size, refers_to, payload)
                held.add(page, write_record(record, date))
                if held.content.tell() >= BUNDLE:
                    yield pa.RecordBatch.from_pylist([held.row()], _BUNDLE_TYPE)
                    held = _Bundle()
        if held.places:
            yield pa.RecordBatch.from_pylist([held.row()], _BUNDLE_TYPE)

    stored.mapInArrow(bundle, BUNDLES).write.option("parquet.block.row.count.limit", GROUP).option(
        "compression", "none").parquet(path)


def _record_batch(records: list[Record]) -> pa.RecordBatch:
    types = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary())
    columns = zip(*records) if records else [()] * len(types)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types)], names=list(Record._fields)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the bundles under ``path``, with the columns of :class:`Record`."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                bundle = value.as_py()
                for place in frame_places(bundle):
                    data, at, found = read_frame(bundle, place), 0, []
                    while at < len(data):
                        record, at = read_record(data, at)
                        found.append(record)
                    yield _record_batch(found)

    return spark.read.schema(BUNDLES).parquet(path).select("content").mapInArrow(records, RECORDS)


def read_pages(spark: SparkSession, path: str, ids: DataFrame) -> DataFrame:
    """The records with the identifiers in ``ids`` (its one column), with the columns of
    :class:`Record`. Of the bundles that hold any, only the frames with these records are
    decompressed. A revisit comes as it is; look up what it refers to for its content."""
    bundles = spark.read.schema(BUNDLES).parquet(path)
    wanted = ids.toDF("record_id").distinct()
    places = bundles.select("name", F.inline("records")).join(wanted, "record_id").groupBy("name").agg(
        F.collect_list(F.struct("frame", "offset")).alias("places")  # at most those of one bundle
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, listed in zip(*batch.columns):
                bundle, found, last = content.as_py(), [], None
                frames = frame_places(bundle)
                for frame, offset in sorted((p["frame"], p["offset"]) for p in listed.as_py()):
                    if frame != last:
                        data, last = read_frame(bundle, frames[frame]), frame
                    found.append(read_record(data, offset)[0])
                yield _record_batch(found)

    return bundles.join(places, "name").select("content", "places").mapInArrow(records, RECORDS)
