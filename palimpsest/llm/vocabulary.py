"""A byte-level BPE vocabulary broadcast to executors.

Tokens reproduce the input byte for byte, so offsets are exact even when a character spans several tokens.
"""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession

from palimpsest.llm.arrays import lengths_to_offsets
from palimpsest.llm.text import Texts

# Common byte-level BPE pre-tokenization pattern: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# BPE merging is quadratic in word length, so split words and whitespace runs after this many characters.
MAX_RUN_LENGTH = 4096


class Vocabulary:
    """A BPE vocabulary loaded from a ranks file with one base64-encoded token and its id per line.

    ``marks`` are special tokens, assigned the ids after the highest rank.
    The file is read on the driver and broadcast; its size doesn't depend on the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks_file: str,
        marks: Sequence[str],
        split_pattern: str = SPLIT_PATTERN,
    ) -> None:
        lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        special_ids = {
            token: max(ranks.values()) + 1 + i for i, token in enumerate(marks)
        }
        by_id = {rank: token for token, rank in ranks.items()} | {
            i: token.encode() for token, i in special_ids.items()
        }
        token_bytes = pa.array(
            [by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary()
        )

        broadcast = spark.sparkContext.broadcast
        encoding = tiktoken.Encoding(
            ranks_file,
            pat_str=split_pattern,
            mergeable_ranks=ranks,
            special_tokens=special_ids,
        )
        self._encoding = broadcast(encoding)
        self._spellings = broadcast(token_bytes)
        self._lengths = broadcast(pc.binary_length(token_bytes).to_numpy())
        special_re = "|".join(map(re.escape, marks)) or "(?!)"
        self._runs = re.compile(
            rf"{special_re}|\s{{1,{MAX_RUN_LENGTH}}}|(?:(?!{special_re})\S){{1,{MAX_RUN_LENGTH}}}"
        )

    def encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and their start and end UTF-8 byte offsets. Special tokens are never split."""
        encode = self._encoding.value.encode_to_numpy
        chunks = (
            text[start:end]
            for start, end in pairwise([0, *self._forced_ends(text), len(text)])
        )
        ids = np.concatenate(
            [
                encode(chunk, allowed_special="all", disallowed_special=())
                for chunk in chunks
            ]
        )
        offsets = lengths_to_offsets(self._lengths.value[ids])
        return ids.view(np.int32), np.array([offsets[:-1], offsets[1:]]).T

    def spell(self, ids: pa.Array) -> Texts:
        """Decode each token id to its bytes."""
        return Texts.of(self._spellings.value.take(ids))

    def _forced_ends(self, text: str) -> list[int]:
        # Fast path: any overlong run covers one of these windows, so typical text can skip the word-by-word scan.
        step = MAX_RUN_LENGTH // 2
        windows = (
            text[start : start + step] for start in range(0, len(text) - step + 1, step)
        )
        if all(len(window.split(maxsplit=1)) == 2 for window in windows):
            return []
        return [
            run.end()
            for run in self._runs.finditer(text)
            if len(run[0]) == MAX_RUN_LENGTH
        ]
