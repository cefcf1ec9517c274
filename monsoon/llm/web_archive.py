"""Web archives in seekable Zstandard bundles.

Pages are written as WARC records. Each task fills bundles of its own: records are
grouped into independent Zstandard frames, and a skippable frame at the end of a bundle
lists the sizes of all others, so any one frame can be found and unpacked alone. An index
maps every record to its bundle, its frame and the offset inside the unpacked frame.

A payload found on several pages is stored once, with the page of the largest id; the
other pages get revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monsoon.llm.common import few_at_once, rows_of, settled, table
from monsoon.session import run_dir

SHARED_FROM = 1000  # bytes from which an equal payload is stored only once
FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 30
SALTS = 4096

INDEX = "page_id long, bundle string, frame int, start long, length long"
RECORD = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary"
)
# Numbers of the seekable Zstandard format.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind an address; Hadoop's s3a is plain s3 here."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def with_originals(pages: DataFrame, shared_from: int = SHARED_FROM) -> DataFrame:
    """``page_id, url, html`` and ``refers_to``: the page that stores the same payload, if another.

    Rows of a payload are dealt to salted groups, whose few summaries are compared
    instead of the rows, so a payload shared by very many pages is no single task's work.
    Pages without an id refer to one that has one; if none has, each stores its payload.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id",
        "url",
        html.alias("html"),
        F.when(F.octet_length(html) >= shared_from, F.unhex(F.sha2(html, 256))).alias("digest"),
        F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).alias("salt"),
    )
    groups = rows.where(F.col("digest").isNotNull()).groupBy("digest", "salt")
    payload = Window.partitionBy("digest")
    shared = (
        groups.agg(F.max("page_id").alias("newest"), F.count("*").alias("n"))
        .select(
            "digest",
            "salt",
            F.max("newest").over(payload).alias("newest"),
            F.sum("n").over(payload).alias("n"),
        )
        .where("n > 1")
        .drop("n")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("newest")), F.col("newest"))
    return rows.join(shared, ["digest", "salt"], "left").select(
        "page_id", "url", "html", refers_to.alias("refers_to")
    )


def name_of(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def id_of(name: str) -> int | None:
    digits = name.removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers, with the payload's length, alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {name_of(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {name_of(refers_to)}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def parsed(data: bytes) -> tuple:
    """The fields of ``RECORD`` of one WARC record, its payload checked against its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(h.split(b": ")[1]) for h in http.split(b"\r\n") if h.startswith(b"Content-Length: "))
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    page_id = id_of(fields["WARC-Record-ID"])
    refers_to = None
    if fields["WARC-Type"] == "revisit":
        refers_to, payload = id_of(fields["WARC-Refers-To"]), None
    elif len(payload) != size or hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"page {page_id}: the payload read back is not the one written")
    return page_id, fields.get("WARC-Target-URI"), fields["WARC-Type"], refers_to, size, digest, payload


class BundleWriter:
    """Writes records to one bundle, frame by frame, and the seek table at its end."""

    def __init__(self, folder: str, frame_bytes: int):
        files, path = opened(folder)
        files.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.file = files.open_output_stream(f"{path}/{self.name}", compression=None)
        self.packer = zstandard.ZstdCompressor()
        self.frame_bytes = frame_bytes
        self.sizes: list[tuple[int, int]] = []
        self.written = 0
        self.records: list[bytes] = []
        self.waiting = 0

    def add(self, data: bytes) -> tuple[str, int, int, int]:
        """Bundle, frame, start and length of the record just added."""
        place = self.name, len(self.sizes), self.waiting, len(data)
        self.records.append(data)
        self.waiting += len(data)
        if self.waiting >= self.frame_bytes:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        frame = self.packer.compress(b"".join(self.records))
        self.file.write(frame)
        self.sizes.append((len(frame), self.waiting))
        self.written += len(frame)
        self.records, self.waiting = [], 0

    def close(self) -> None:
        if self.records:
            self.end_frame()
        entries = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        footer = struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(entries) + len(footer)) + entries + footer)
        self.file.close()


class BundleReader:
    """Unpacks single frames of a bundle, found through its seek table."""

    def __init__(self, folder: str, name: str):
        files, path = opened(folder)
        self.name = name
        self.file = files.open_input_file(f"{path}/{name}")
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        self.frames = []
        at = 0
        for packed, size in struct.iter_unpack("<II", self.file.read_at(8 * count, end - 9 - 8 * count)):
            self.frames.append((at, packed, size))
            at += packed
        self.unpacker = zstandard.ZstdDecompressor()

    def frame(self, number: int) -> bytes:
        at, packed, size = self.frames[number]
        return self.unpacker.decompress(self.file.read_at(packed, at), max_output_size=size)


def archived(
    pages: DataFrame,
    folder: str,
    date: datetime,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Write ``page_id, url, html, refers_to`` as records under ``folder``; one index row each.

    The bundles are written whenever the result is evaluated, so store it once. A task
    that is run again writes new bundles; those of the lost attempt are in no index and
    are never read. A null html is an empty payload, a null url is left out, and other
    columns are ignored. A frame ends with the record that fills it, a bundle with the frame.
    """
    stamp = date.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = None
        for batch in batches:
            places = []
            columns = (batch[c].astype(object) for c in ("page_id", "url", "html", "refers_to"))
            for page_id, url, html, refers_to in zip(*columns):
                page_id = None if pd.isna(page_id) else int(page_id)
                refers_to = None if pd.isna(refers_to) else int(refers_to)
                if bundle is None:
                    bundle = BundleWriter(folder, frame_bytes)
                data = record(page_id, url, (html or "").encode(), refers_to, stamp)
                places.append((page_id, *bundle.add(data)))
                if bundle.written >= bundle_bytes:
                    bundle.close()
                    bundle = None
            yield rows_of(places, INDEX)
        if bundle is not None:
            bundle.close()

    # Ids travel as text: numbers with nulls among them would lose digits on the way.
    rows = few_at_once(pages).select(
        F.col("page_id").cast("string"), "url", "html", F.col("refers_to").cast("string")
    )
    return rows.mapInPandas(write, INDEX)


def records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that ``index`` names, read back from the bundles under ``folder``.

    ``index`` is what ``archived`` returned or any part of it, such as its join with a
    few page ids: only the frames that hold those records are read. Revisits have no
    payload of their own; ``payloads=False`` leaves it out of all records.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle, number, data = None, None, b""
        for batch in batches:
            found = []
            for name, frame, start, length in batch.itertuples(index=False):
                if bundle is None or bundle.name != name:
                    bundle, number = BundleReader(folder, name), None
                if frame != number:
                    number, data = frame, bundle.frame(frame)
                fields = parsed(data[start : start + length])
                found.append(fields if payloads else (*fields[:-1], None))
            yield rows_of(found, RECORD)

    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = index.select("bundle", "frame", "start", "length").repartition(tasks, "bundle", "frame")
    return few_at_once(places.sortWithinPartitions("bundle", "frame", "start")).mapInPandas(read, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``pages`` to archives in the shared folder and report each as read back."""
    bundles = run_dir(spark, "web-archive")
    pages = with_originals(table(spark, folder, "pages"))
    index = settled(archived(pages, bundles, datetime.now(timezone.utc)), "web-archive-index")
    return records(index, bundles, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
