"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table.

The seek table is stored in a skippable frame, so any Zstandard tool can read the file as a regular stream.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and little-endian struct layouts defined by the format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_SKIPPABLE_HEADER = "<II"
_ENTRY, _ENTRY_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes``. Records are never split across frames."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int) -> None:
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the uncompressed frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        self._frame += record
        return len(self._entries), len(self._frame) - len(record)

    def finish(self) -> None:
        """Flush the last frame and write the seek table."""
        self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._sink.write(
            struct.pack(_SKIPPABLE_HEADER, _SKIPPABLE_MAGIC, len(seek_table))
            + seek_table
        )

    def _end_frame(self) -> None:
        if self._frame:
            compressed_size = self._sink.write(self._compressor.compress(self._frame))
            self._entries.append(struct.pack(_ENTRY, compressed_size, len(self._frame)))
            self._frame.clear()


class SeekableReader:
    """Provides random access to individual frames using the seek table."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer_offset = max(source.size() - _FOOTER_BYTES, 0)
        count, flags, magic = struct.unpack(
            _FOOTER, source.read_at(_FOOTER_BYTES, footer_offset).ljust(_FOOTER_BYTES)
        )
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("the file doesn't end in a plain seek table")
        seek_table = source.read_at(
            count * _ENTRY_BYTES, footer_offset - count * _ENTRY_BYTES
        )
        self._starts = [
            0,
            *accumulate(
                compressed_size
                for compressed_size, _ in struct.iter_unpack(_ENTRY, seek_table)
            ),
        ]
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Decompress a frame and verify its checksum."""
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._source.read_at(end - start, start))
