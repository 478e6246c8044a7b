"""Storage of web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory containing ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record id to
its bundle, frame and offset within the frame. Tasks write uniquely named bundles, and Spark commits the
index. Only bundles referenced by the index are read, so failed or retried tasks are safe.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.llm.frames import map_rows
from palimpsest.llm.seekable import SeekableReader, SeekableWriter
from palimpsest.operators.joins import Dimension, salted_join
from palimpsest.sources.files import qualify_path

# The WARC revisit profile for identical payloads, and the URI characters that need no percent-encoding.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = "%:/?#[]@!$&'()*+,;="

_UNKNOWN_URI = "urn:page:unknown"
_BLANK_LINE = b"\r\n\r\n"

_INDEX_SCHEMA = "record_id string, page_id long, record_type string, bundle string, frame int, offset long, length long"
_RECORDS_SCHEMA = (
    "record_id string, page_id long, url string, record_type string, refers_to_record string, "
    "payload binary, payload_digest string"
)


class Archive:
    """A WARC archive on storage that executors can access through pyarrow: a mounted path, HDFS, S3 or GCS."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._index = spark, f"{path}/index"
        self._bundles = qualify_path(spark, f"{path}/bundles").replace(
            "s3a://", "s3://", 1
        )

    def write(
        self,
        pages: DataFrame,
        fetched_at: datetime,
        frame_bytes: int = 256 << 10,
        bundle_bytes: int = 128 << 20,
    ) -> None:
        """Write a record for each ``page_id, url, html`` row. The archive must not already exist.

        Payloads are deduplicated: the page with the largest id is stored as a response, and the others as
        revisits of it. Rows tied for that id are all responses, and duplicate rows produce identical records.
        Null ids sort first, and null html is treated as empty. Invalid URL characters are percent-encoded;
        null URLs round-trip as null. A page larger than ``frame_bytes`` gets its own frame. Other columns are
        dropped regardless of name, and empty input produces an empty archive.
        """
        payload = F.coalesce("html", F.lit("")).cast("binary")
        df = pages.select(
            F.col("page_id").cast("bigint"), "url", payload.alias("payload")
        )
        df = df.withColumn("content", F.sha2("payload", 256))
        canonical_page = F.max(F.struct("page_id", "url")).alias("last")
        groups = df.groupBy("content").agg(F.count("*").alias("pages"), canonical_page)
        originals = (
            groups.filter("pages > 1")
            .select("content", "last.*")
            .toDF("content", "original_id", "original_url")
        )
        with_originals = Dimension(originals, "content").join(
            df, "left", spread_by=["page_id"]
        )
        date = f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        write_partition = partial(
            _write_bundles, self._bundles, date, frame_bytes, bundle_bytes
        )
        map_rows(with_originals, write_partition, _INDEX_SCHEMA).write.parquet(
            self._index
        )

    def index(self) -> DataFrame:
        """Read the index: each record's bundle, frame, and offset and length in the uncompressed frame."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(self._index)

    def records(self) -> DataFrame:
        """Read all records from the bundles. Revisits have no payload; a digest mismatch raises an error."""
        bundles = self.index().select("bundle").distinct()
        return map_rows(
            bundles.repartition(bundles.count() or 1),
            partial(_read_bundles, self._bundles),
            _RECORDS_SCHEMA,
        )

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Look up records by ``record_id``, reading only the frames that contain them."""
        locations = self.index().join(
            record_ids.select("record_id").distinct(), "record_id", "semi"
        )
        sorted_locations = locations.repartition("bundle").sortWithinPartitions(
            "bundle", "frame"
        )
        return map_rows(
            sorted_locations,
            partial(_read_indexed_records, self._bundles),
            _RECORDS_SCHEMA,
        )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from the referenced response and add the response's page id as ``refers_to``."""
    responses = records.filter("record_type = 'response'")
    originals = responses.select("record_id", "page_id", *columns).toDF(
        "refers_to_record", "refers_to", *columns
    )
    revisits = records.filter("record_type = 'revisit'").drop(*columns)
    resolved = salted_join(
        revisits,
        originals.distinct(),
        ["refers_to_record"],
        "left",
        spread_by=["record_id"],
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _open_folder(uri: str) -> SubTreeFileSystem:
    fs, path = FileSystem.from_uri(uri)
    return SubTreeFileSystem(path, fs)


def _write_bundles(
    uri: str, date: str, frame_bytes: int, bundle_bytes: int, pages: Iterator[dict]
) -> Iterator[dict]:
    for first_page in pages:
        fs = _open_folder(uri)
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        fs.base_fs.create_dir(fs.base_path)
        with fs.open_output_stream(bundle, compression=None) as sink:
            writer = SeekableWriter(sink, frame_bytes)
            for page in chain([first_page], pages):
                headers, record = _format_record(page, date)
                frame, offset = writer.add(record)
                yield {
                    "record_id": headers["WARC-Record-ID"],
                    "page_id": page["page_id"],
                    "record_type": headers["WARC-Type"],
                    "bundle": bundle,
                    "frame": frame,
                    "offset": offset,
                    "length": len(record),
                }
                if sink.tell() >= bundle_bytes:
                    break
            writer.finish()


def _read_bundles(uri: str, bundles: Iterator[dict]) -> Iterator[dict]:
    for row in bundles:
        with _open_folder(uri).open_input_file(row["bundle"]) as source:
            reader = SeekableReader(source)
            for content in map(reader.frame, range(len(reader))):
                offset = 0
                while offset < len(content):
                    record, offset = _parse_record(content, offset)
                    yield record


def _read_indexed_records(uri: str, places: Iterator[dict]) -> Iterator[dict]:
    for bundle, bundle_entries in groupby(places, itemgetter("bundle")):
        with _open_folder(uri).open_input_file(bundle) as source:
            reader = SeekableReader(source)
            for frame, frame_entries in groupby(bundle_entries, itemgetter("frame")):
                content = reader.frame(frame)
                yield from (
                    _parse_record(content, entry["offset"])[0]
                    for entry in frame_entries
                )


def _format_record(page: dict, date: str) -> tuple[dict, bytes]:
    payload = page["payload"]
    is_revisit = page["original_id"] not in (None, page["page_id"])
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    block = http_header + _BLANK_LINE + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(
            page["original_id"], page["original_url"], page["content"]
        )
        headers["WARC-Refers-To-Target-URI"] = _target_uri(page["original_url"])
        headers["WARC-Refers-To-Date"] = date
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return headers, "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_record(content: bytes, offset: int) -> tuple[dict, int]:
    """Parse the record at ``offset`` and return it with the offset of the next record."""
    block_start = content.index(_BLANK_LINE, offset) + len(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1)
        for line in content[offset:block_start].decode().split("\r\n")[1:-2]
    )
    block = content[block_start : block_start + int(headers["Content-Length"])]
    if headers["WARC-Block-Digest"] != f"sha1:{_digest(block)}":
        raise ValueError(f"record {headers['WARC-Record-ID']} doesn't match its digest")
    payload = (
        block.partition(_BLANK_LINE)[2] if headers["WARC-Type"] == "response" else None
    )
    record = {
        "record_id": headers["WARC-Record-ID"],
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": (
            None
            if headers["WARC-Target-URI"] == _UNKNOWN_URI
            else headers["WARC-Target-URI"]
        ),
        "record_type": headers["WARC-Type"],
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload": payload,
        "payload_digest": (
            headers["WARC-Payload-Digest"].removeprefix("sha1:")
            if payload is None
            else _digest(payload)
        ),
    }
    return record, block_start + len(block) + len(_BLANK_LINE)


def _record_id(page_id: int | None, url: str | None, content_hash: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_target_uri(url)} {page_id} {content_hash}').urn}>"


def _target_uri(url: str | None) -> str:
    return _UNKNOWN_URI if url is None else quote(url, safe=_URI_CHARACTERS)


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()
