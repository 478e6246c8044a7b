"""Tests for WARC archives: lossless round trips, the file format, and random access to records."""

import base64
import hashlib
import io
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from palimpsest.llm.queries import archived_pages
from palimpsest.llm.seekable import SeekableReader
from palimpsest.llm.warc import Archive, resolve_revisits
from tests.llm.corpora import sorted_rows, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 6, 12, tzinfo=UTC)

# Synthetic pages, including WARC header and record injection attempts.
PAGES = [(i, f"http://a.test/{i}", f"<p>page {i} é😀</p>" * 20) for i in range(100)] + [
    (
        100,
        "http://a.test/x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00",
    ),
    (101, None, None),
    (102, "", ""),
    (None, "http://b.test/", "shared"),
    (103, "http://b.test/", "shared"),
    (104, "http://b.test/2", "shared"),
    (104, "http://b.test/2", "shared"),
    (105, "http://b.test/long", "long " * 500_000),
]
REFERS_TO = {101: 102, None: 104, 103: 104}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("web archive")
    pages_df = with_conflicting_columns(spark.createDataFrame(PAGES, SCHEMA)).coalesce(
        2
    )
    Archive(spark, str(path)).write(pages_df, NOON, frame_bytes=4000, bundle_bytes=4000)
    return path


def test_round_trip_preserves_pages(spark, folder):
    (folder / "bundles" / "of-a-lost-task.warc.zst").write_bytes(b"half a bundle")
    records = resolve_revisits(
        Archive(spark, str(folder)).records(), "payload"
    ).collect()
    expected = [
        (page_id, (html or "").encode(), REFERS_TO.get(page_id))
        for page_id, _, html in PAGES
    ]
    assert sorted_rows(
        [(row.page_id, row.payload, row.refers_to) for row in records]
    ) == sorted_rows(expected)
    urls = {row.page_id: row.url for row in records}
    assert (urls[100], urls[101], urls[102]) == (
        "http://a.test/x%0D%0AWARC-Type:%20revisit",
        None,
        "",
    )


def test_index_locates_records_in_independent_frames(spark, folder):
    index = Archive(spark, str(folder)).index().collect()
    assert len({row.bundle for row in index}) > 2 and any(
        row.offset and row.frame for row in index
    )
    for row in index:
        content = (folder / "bundles" / row.bundle).read_bytes()
        reader = SeekableReader(pa.BufferReader(content))
        record = reader.frame(row.frame)[row.offset : row.offset + row.length]
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and record.endswith(b"\r\n\r\n")
            and row.record_id.encode() in record
        )
        stream = zstandard.ZstdDecompressor().stream_reader(
            io.BytesIO(content), read_across_frames=True
        )
        assert stream.read() == b"".join(map(reader.frame, range(len(reader))))


def test_fetches_individual_records(spark, folder):
    archive = Archive(spark, str(folder))
    fetched_df = archive.fetch(archive.index().filter("page_id in (7, 8, 90)")).select(
        "page_id", "payload"
    )
    assert sorted_rows(fetched_df) == [
        (page_id, PAGES[page_id][2].encode()) for page_id in (7, 8, 90)
    ]


def test_rejects_bundle_without_seek_table():
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(zstandard.compress(b"no table follows")))


@pytest.mark.parametrize("pages", [PAGES[98:], []])
def test_archived_pages_reports_full_payload_length_and_digest(spark, tmp_path, pages):
    spark.createDataFrame(pages, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in REFERS_TO else "response"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (page_id, len(payload), digest, record_type, REFERS_TO.get(page_id))
        )
    assert sorted_rows(archived_pages(spark, str(tmp_path))) == sorted_rows(expected)
