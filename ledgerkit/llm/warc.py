"""WARC records in seekable Zstandard bundles, and reading them back by record.

A bundle is a run of independent Zstandard frames, each holding several records, followed by a
skippable frame with the size of every frame, as in Zstandard's seekable format.  Any Zstandard
tool unpacks the whole file; with the table, a reader fetches one frame and finds a record at its
offset in the unpacked frame.
"""

from __future__ import annotations

import base64
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.storage import stored
from ledgerkit.session import new_work_dir

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "id long, file string, frame int, offset long, length long"


class Bundle:
    """Collects records into frames of about ``frame_bytes`` and writes them as they fill up."""

    def __init__(self, filesystem: fs.FileSystem, file: str, frame_bytes: int) -> None:
        self.out = filesystem.open_output_stream(file, compression=None)
        self.frame_bytes, self.sizes, self.open = frame_bytes, [], bytearray()
        self.written = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """The number of the record's frame and its offset there."""
        if self.open and len(self.open) + len(record) > self.frame_bytes:
            self.flush()
        place = len(self.sizes), len(self.open)
        self.open += record
        return place

    def flush(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.open))
        self.out.write(packed)
        self.sizes.append((len(packed), len(self.open)))
        self.written += len(packed)
        self.open = bytearray()

    def close(self) -> None:
        if self.open:
            self.flush()
        entries = b"".join(struct.pack("<II", *s) for s in self.sizes)
        footer = struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(entries) + len(footer)) + entries + footer)
        self.out.close()


def frame_ranges(source: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and packed size of each frame, from the table at the end of a bundle."""
    end = source.size()
    source.seek(end - 9)
    n, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file does not end in a seek table")
    source.seek(end - 9 - 8 * n)
    sizes = struct.iter_unpack("<II", source.read(8 * n))
    ranges, start = [], 0
    for packed, _ in sizes:
        ranges.append((start, packed))
        start += packed
    return ranges


def _record(page: dict, date: str) -> bytes:
    revisit = page["refers_to"] is not None
    payload = b"" if revisit else page["payload"]
    # Control characters would end the header line.
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "")
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page['id']}>",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {url}"] if url else []),
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{page['refers_to']}>"] if revisit else []),
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(payload)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def write_bundles(
    pages: DataFrame,
    least_bytes: int = 1000,
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 1 << 28,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per row of ``pages`` to a fresh shared folder; return where each is.

    The result has ``id``, ``file``, ``frame``, ``offset`` and ``length`` (in the unpacked frame).
    The payload is the page in UTF-8; a null page is empty.  Of equal payloads of at least
    ``least_bytes``, the page with the largest id is written out and the others only point to it.
    Ids must be whole numbers, each once; a null URL leaves the header out.  A task that is
    repeated writes new files, and the result names only those of tasks that ended well.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    repeated = stored(
        rows.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first"),
        "warc-repeats",
    )
    folder = new_work_dir(spark, "warc")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(root, recursive=True)
        bundle = None
        for b in batches:
            places = []
            for i in range(b.num_rows):
                page = {n: c[i].as_py() for n, c in zip(b.schema.names, b.columns, strict=True)}
                if bundle is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    bundle = Bundle(filesystem, f"{root}/{name}", frame_bytes)
                record = _record(page, date)
                frame, offset = bundle.add(record)
                places.append({"id": page["id"], "file": f"{folder}/{name}", "frame": frame, "offset": offset, "length": len(record)})
                if bundle.written > bundle_bytes:
                    bundle.close()
                    bundle = None
            yield pa.RecordBatch.from_pylist(places, schema)
        if bundle is not None:
            bundle.close()

    schema = pa.schema({"id": pa.int64(), "file": pa.string(), "frame": pa.int32(), "offset": pa.int64(), "length": pa.int64()})
    marked = rows.join(repeated, "digest", "left").withColumn("refers_to", F.when(F.col("first") != F.col("id"), F.col("first")))
    return stored(marked.select("id", "url", "payload", "digest", "refers_to").mapInArrow(run, INDEX), "warc-index")


def read_records(index: DataFrame) -> DataFrame:
    """The records at the places in ``index`` (all or part of what ``write_bundles`` returned).

    Columns: ``id``, ``type``, ``url``, ``digest`` (hex SHA-1 of the payload, from the header),
    ``refers_to`` and ``payload``, which revisits lack.  Each frame is fetched and unpacked once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, source, ranges, frame = (None, None), None, [], b""
        for b in batches:
            out = []
            for place in b.to_pylist():
                if place["file"] != at[0]:
                    filesystem, file = fs.FileSystem.from_uri(place["file"])
                    source = filesystem.open_input_file(file)
                    ranges = frame_ranges(source)
                if (place["file"], place["frame"]) != at:
                    at = place["file"], place["frame"]
                    start, size = ranges[at[1]]
                    source.seek(start)
                    frame = zstandard.ZstdDecompressor().decompress(source.read(size))
                head, _, rest = frame[place["offset"] : place["offset"] + place["length"]].partition(b"\r\n\r\n")
                fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
                number = lambda name: int(fields[name][len("<urn:page:") : -1]) if name in fields else None
                kind = fields["WARC-Type"]
                out.append(
                    {
                        "id": number("WARC-Record-ID"),
                        "type": kind,
                        "url": fields.get("WARC-Target-URI"),
                        "digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(),
                        "refers_to": number("WARC-Refers-To"),
                        "payload": None if kind == "revisit" else rest[: int(fields["Content-Length"])],
                    }
                )
                if len(out) == 200:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out = []
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema(
        {"id": pa.int64(), "type": pa.string(), "url": pa.string(), "digest": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}
    )
    ordered = index.repartition("file", "frame").sortWithinPartitions("file", "frame", "offset")
    return ordered.mapInArrow(run, "id long, type string, url string, digest string, refers_to long, payload binary")
