"""Tests that WARC archives round-trip exactly, with both a standard decoder and random access."""

import base64
import hashlib
import io
import re
from collections import Counter
from pathlib import Path

import pytest
import zstandard

from lockstep.llm import queries, warc
from lockstep.llm.seekable import FrameReader, FrameWriter
from tests.builders import row_multiset, table

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic pages, including a URL that attempts header injection and a body that looks like a WARC record.
EDGE_CASE_PAGES = [
    (1, "http://a.example/1", "<p>same</p>"),
    (7, "http://a.example/é\r\nWARC-Type: fake", "<p>same</p>"),
    (None, "http://a.example/none", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "http://a.example/4", "é😀\r\n\r\nWARC/1.1\r\n\r\n"),
    (4, "http://a.example/4", "é😀\r\n\r\nWARC/1.1\r\n\r\n"),
    (5, "http://a.example/5", "long " * 300_000),
]


def test_frames_are_seekable_and_file_is_valid_zstandard():
    stream = io.BytesIO()
    contents = [b"first", b"", b"third" * 1000]
    writer = FrameWriter(stream)
    assert [writer.write(content) for content in contents] == [0, 1, 2]
    writer.finish()
    assert stream.getvalue().endswith(bytes.fromhex("03000000 00 b1ea928f"))
    reader = FrameReader(stream)
    assert [reader.read(frame) for frame in reversed(range(len(reader)))] == contents[
        ::-1
    ]
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        stream.getvalue(), read_across_frames=True
    )
    assert zstd_reader.read() == b"".join(contents)
    with pytest.raises(ValueError):
        FrameReader(io.BytesIO(stream.getvalue()[:-1]))


def test_duplicate_payloads_become_revisits_of_largest_page_id(spark, folder, at_scale):
    pages = table(spark, EDGE_CASE_PAGES, PAGES_SCHEMA).selectExpr(
        "*", "1 as payload", "2 as serial"
    )
    pages.write.parquet(f"{folder}/pages.parquet")
    expected = []
    for (page_id, _, html), refers_to in zip(
        EDGE_CASE_PAGES, [7, None, 7, 3, None, None, 4, None]
    ):
        payload = (html or "").encode()
        sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                sha1,
                "revisit" if refers_to else "response",
                refers_to,
            )
        )
    assert row_multiset(queries.archive_pages(spark, folder)) == dict.fromkeys(
        expected, 1
    )


def test_record_lookup_skips_other_frames_and_orphaned_bundles(spark, folder):
    pages = [
        (page_id, f"http://a.example/{page_id}", f"<p>{page_id % 30}</p>")
        for page_id in range(60)
    ]
    warc.write_archive(
        table(spark, pages, PAGES_SCHEMA),
        folder,
        revisit_from=9,
        frame_bytes=1500,
        bundle_bytes=2000,
    )
    records = warc.read_records(spark, folder)
    restored_df = warc.resolve_revisits(records, "payload").selectExpr(
        "page_id", "url", "string(response.payload)"
    )
    assert sorted(row_multiset(restored_df)) == pages
    assert sorted(
        row.page_id for row in records.filter("record_type = 'revisit'").collect()
    ) == list(range(10, 30))

    index = warc.read_index(spark, folder).collect()
    bundles_dir = Path(folder, "bundles")
    entry = next(row for row in index if row.frame and row.offset)
    with open(bundles_dir / entry.bundle, "r+b") as stream:
        record = FrameReader(stream).read(entry.frame)[entry.offset :][: entry.length]
        stream.seek(0)
        stream.write(b"deliberately corrupted")
    header, _, block = record.partition(b"\r\n\r\n")
    assert (
        header.startswith(b"WARC/1.1\r\n")
        and f"WARC-Record-ID: {entry.record_id}".encode() in header
    )
    assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
    assert len({row.bundle for row in index}) > 1

    (bundles_dir / "left-by-a-lost-executor.warc.zst").write_bytes(b"half a frame")
    lookup_df = table(spark, [(entry.record_id,)], "record_id string")
    assert [
        row.page_id for row in warc.read_records(spark, folder, lookup_df).collect()
    ] == [entry.page_id]


def test_revisit_resolves_html_when_its_response_is_not_requested(
    spark, folder, at_scale
):
    warc.write_archive(table(spark, EDGE_CASE_PAGES, PAGES_SCHEMA), folder)
    all_pages = warc.read_pages(spark, folder).select("page_id", "html")
    assert row_multiset(all_pages) == Counter(
        (page_id, html or "") for page_id, _, html in EDGE_CASE_PAGES
    )
    lookup_df = table(spark, [(1,), (1,), (2,), (99,), (None,)], "page_id bigint")
    assert row_multiset(warc.read_pages(spark, folder, lookup_df)) == {
        EDGE_CASE_PAGES[0]: 1,
        (2, "about:blank", ""): 1,
    }


def test_empty_input_writes_empty_archive(spark, folder):
    warc.write_archive(table(spark, [], PAGES_SCHEMA), folder)
    assert (
        warc.read_records(spark, folder).count()
        == warc.read_pages(spark, folder).count()
        == 0
    )
