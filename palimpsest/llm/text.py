"""Vectorized text and word operations on a contiguous byte buffer, avoiding per-word Python loops in tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from palimpsest.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    batch_slices,
    concat_ranges,
    mix64,
)

# Words delimited by ASCII whitespace, defined as a regex and as a lookup table that maps word bytes to 1.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NON_SPACE_TABLE = bytes(byte not in b" \t\n\x0b\x0c\r" for byte in range(256))

# As above, but ASCII punctuation is also a delimiter. The regex expects ASCII-lowercased text.
BARE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NON_PUNCTUATION_TABLE = bytes(
    byte >= 0x80 or chr(byte).isalnum() for byte in range(256)
)

# Processing text in batches of this size keeps temporary arrays in the CPU cache.
_SLICE_BYTES = 1 << 18

# Bit masks that select the first 0 to 8 bytes of a value from ``Texts.octets``.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts stored contiguously: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build from a string or binary column, treating nulls as empty strings."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def slices(self, batch_bytes: int = _SLICE_BYTES) -> Iterator[Texts]:
        """Yield batches of about ``batch_bytes`` bytes without splitting any text."""
        for batch in batch_slices(self.lengths, batch_bytes):
            offsets = self.offsets[batch.start : batch.stop + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def lowered(self) -> Texts:
        """Lowercase ASCII letters, preserving byte offsets."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def words(self, word_bytes: bytes = NON_SPACE_TABLE) -> Words:
        """Tokenize each text into maximal runs of word bytes."""
        is_word_byte = np.frombuffer(
            b"\0" + self.data.tobytes().translate(word_bytes) + b"\0", bool
        )
        same_word = is_word_byte[:-1] & is_word_byte[1:]
        same_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte[1:] > same_word)
        ends = np.flatnonzero(is_word_byte[:-1] > same_word)
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))

    def octets(self) -> np.ndarray:
        """Return the little-endian uint64 starting at each byte offset, zero-padded past the last text."""
        return np.ndarray(
            len(self.data), "<u8", self.data.tobytes() + bytes(8), strides=(1,)
        )

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
        """Extract byte ranges as a binary column. The ranges must be sorted and non-overlapping."""
        bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel()])
        return Texts(self.data, bounds).column().take(np.arange(1, len(bounds) - 1, 2))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Remove byte ranges from the texts. The ranges must be sorted, disjoint and each within a single text."""
        remaining = Texts.of(
            self.pieces(np.append(0, ends), np.append(starts, len(self.data)))
        )
        return Texts(
            remaining.data,
            self.offsets
            - lengths_to_offsets(ends - starts)[np.searchsorted(starts, self.offsets)],
        )

    def characters_before(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions to code point offsets relative to the start of the given texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.offsets[text_indices]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, starts)
            )
        )

    def column(self) -> pa.LargeBinaryArray:
        """Return the texts as a binary column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


@dataclass(frozen=True)
class Words:
    """Byte ranges of words. The words of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        chunks = self.texts.octets()
        lengths = self.ends - self.starts
        salts = lengths.view(np.uint64) * GOLDEN_RATIO_64
        hashes = mix64(
            (chunks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + salts
        )
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_idx = long_words[segment_ids(n_tail_chunks)]
        offsets = 8 * concat_ranges(1, n_tail_chunks)
        tails = (
            chunks[self.starts[word_idx] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(tails + mix64(salts[word_idx] + offsets.view(np.uint64))),
        )
        return hashes

    def column(self) -> pa.LargeBinaryArray:
        """Return all words as a binary column."""
        return self.texts.pieces(self.starts, self.ends)

    def texts_without(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> Texts:
        """Remove the given word ranges from the texts, along with their trailing delimiters."""
        next_word_starts = np.append(self.starts, len(self.texts.data))[end_indices]
        next_text_starts = self.texts.offsets[
            np.searchsorted(self.offsets, start_indices, "right")
        ]
        return self.texts.without(
            self.starts[start_indices], np.minimum(next_word_starts, next_text_starts)
        )

    def joined(self) -> pa.LargeBinaryArray:
        """Join each text's words with single spaces."""
        return pc.binary_join(
            to_list_array(self.column(), self.counts),
            pa.scalar(b" ", pa.large_binary()),
        )


def to_string_array(column: pa.Array) -> pa.Array:
    """Reinterpret a binary column as strings. Like Spark, this doesn't validate UTF-8."""
    return column.cast(pa.binary()).view(pa.string())
