"""Web archives: exact round trips, stored copies and single records."""

from __future__ import annotations

import hashlib
import io
from datetime import datetime, timezone
from pathlib import Path

import zstandard
from pyspark.sql import functions as F

from monsoon.llm import web_archive

PAGES = "page_id long, url string, html string, digest string, salt int, frame int"
DATE = datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)


def stored(spark, rows, folder, **sizes):
    pages = web_archive.with_originals(spark.createDataFrame(rows, PAGES))
    return web_archive.archived(pages, str(folder / "bundles"), DATE, **sizes).cache()


def pages():
    big = "<p>é</p>" * 200
    texts = [big, "<p>small</p>", None, "", "x" * 999, "x" * 1000, "line\r\n\r\nWARC/1.1\r\n" * 80]
    rows = [(n, f"https://example.org/ü {n}\r\nX: y", texts[n % len(texts)]) for n in range(60)]
    rows += [(None, None, big), (None, "u", "y" * 2000), (2**53 + 1, None, big), rows[0]]
    return [(*r, "d", 1, 2) for r in rows]


def test_pages_come_back_with_equal_payloads_stored_once(spark, tmp_path):
    rows = pages()
    newest = {}
    for i, _, html, *_ in rows:
        if i is not None:
            newest[html] = max(i, newest.get(html, i))
    index = stored(spark, rows, tmp_path, frame_bytes=3000, bundle_bytes=2000)
    got = web_archive.records(index, str(tmp_path / "bundles")).collect()
    want = []
    for i, _, html, *_ in rows:
        data = (html or "").encode()
        other = newest.get(html) if len(data) >= 1000 and newest.get(html) != i else None
        kind = "response" if other is None else "revisit"
        want.append((i, kind, other, len(data), hashlib.sha1(data).hexdigest(), data if other is None else None))
    found = [
        (r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload))
        for r in got
    ]
    found = [(*f[:5], b"" if f[5] is None and f[1] == "response" else f[5]) for f in found]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert {r.url for r in got if r.page_id == 5} == {"https://example.org/%C3%BC%205%0D%0AX:%20y"}


def test_one_record_is_read_through_the_seek_table(spark, tmp_path):
    index = stored(spark, pages(), tmp_path, frame_bytes=3000)
    found = web_archive.records(index.where(F.col("page_id") == 41), str(tmp_path / "bundles")).collect()
    assert [(r.page_id, r.url[:19]) for r in found] == [(41, "https://example.org")]


def test_bundles_are_plain_zstandard_files(spark, tmp_path):
    index = stored(spark, pages(), tmp_path, frame_bytes=3000)
    lengths = {r.bundle: r.bytes for r in index.groupBy("bundle").agg(F.sum("length").alias("bytes")).collect()}
    for name, size in lengths.items():
        packed = io.BytesIO(Path(tmp_path, "bundles", name).read_bytes())
        reader = zstandard.ZstdDecompressor().stream_reader(packed, read_across_frames=True)
        assert len(reader.read()) == size


def test_no_pages_no_records(spark, tmp_path):
    index = stored(spark, [], tmp_path)
    assert web_archive.records(index, str(tmp_path / "bundles")).count() == 0
