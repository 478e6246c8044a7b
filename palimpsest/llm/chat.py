"""Convert conversations to training sequences: templated text, token ids, and a loss mask over assistant turns.

Each conversation is rendered in full and tokenised once, so its tokens match what the model will see. Encoding
also returns each token's byte span, and a binary search maps each turn's span to its tokens.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.llm.arrays import (
    to_list_array,
    range_mask,
    lengths_to_offsets,
    segment_ids,
    batch_slices,
    runs,
)
from palimpsest.llm.frames import arrow_schema, map_rows
from palimpsest.llm.text import Texts, to_string_array
from palimpsest.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from palimpsest.operators.joins import Dimension

# A turn is START role SEPARATOR text END and a newline. Each delimiter is one token, so no token crosses a text boundary.
START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"

# Trainers insert this token between conversations. The template does not use it but reserves its standard id.
END_OF_TEXT = "<|endoftext|>"

LOSS_ROLE = "assistant"

_ESCAPED_TEXT_PATTERN = r"([^<]*+(?:<(?!\|)[^<]*+)*+)"
_TURN_PATTERN = re.compile(
    f"{re.escape(START)}{_ESCAPED_TEXT_PATTERN}{re.escape(SEPARATOR)}{_ESCAPED_TEXT_PATTERN}{re.escape(END)}\n"
)
_TURN_OVERHEAD_CHARS = len(START + SEPARATOR + END) + 1

_TOKENS_PER_BATCH = 1 << 17

_PART_SCHEMA = "conv_id long, part long, whole boolean"
_SEQUENCES_SCHEMA = (
    f"{_PART_SCHEMA}, text string, token_ids array<int>, loss_mask array<boolean>"
)
_DECODED_SCHEMA = f"{_PART_SCHEMA}, n_chars long, turns array<struct<role string, text string>>, learned array<string>"
_SUMMARIES_SCHEMA = f"{_PART_SCHEMA}, n_turns long, loss_chars long, formatted_chars long, turns binary, loss binary"
_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """Insert an extra backslash between each ``<`` and ``|`` so input text cannot form a special token."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class ChatFormat:
    """The chat template and a byte-level :class:`Vocabulary` extended with its special tokens."""

    def __init__(
        self, spark: SparkSession, ranks_file: str, split_pattern: str = SPLIT_PATTERN
    ) -> None:
        self._vocabulary = Vocabulary(
            spark, ranks_file, (END_OF_TEXT, START, SEPARATOR, END), split_pattern
        )

    def encode(self, turns: DataFrame, max_chars: int = 1 << 18) -> DataFrame:
        """Encode ``conv_id, turn, role, text`` rows as ``conv_id, part, whole, text, token_ids, loss_mask``.

        Each conversation produces one row with ``whole`` set, unless it exceeds ``max_chars`` characters. Longer ones
        are split at turn boundaries and distributed across tasks; concatenating their rows in ``part`` order gives
        exactly the unsplit result. A single turn is never split, regardless of length.

        A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and then
        text, and duplicate rows become duplicate turns. Rows with a null ``conv_id`` form one conversation.
        Other columns are dropped regardless of name, and empty input produces empty output.
        """
        cleaned_cols = [
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("role", "text")
        ]
        df = turns.select(
            F.col("conv_id").cast("bigint"), "turn", *cleaned_cols
        ).withColumn("key", F.xxhash64("conv_id"))
        n_sections = F.ceil(
            F.sum(F.length("role") + F.length("text") + _TURN_OVERHEAD_CHARS)
            / max_chars
        )
        conv_stats = df.groupBy("key").agg(
            n_sections.alias("sections"),
            F.min("turn").cast("double").alias("first"),
            F.max("turn").alias("last"),
        )
        df = Dimension(conv_stats.filter("sections > 1"), "key").join(
            df, "left", spread_by=["turn"]
        )
        section = F.expr(
            "coalesce(floor(sections * (turn - first) / (last - first + 1)), sections, 0)"
        )
        is_whole = F.col("sections").isNull()
        df = df.select(
            "conv_id",
            section.alias("section"),
            is_whole.alias("whole"),
            "turn",
            "role",
            "text",
        )
        df = df.repartition("conv_id", "section")
        sorted_df = df.sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
        )
        return map_rows(
            sorted_df,
            partial(_encode_conversations, self._vocabulary, max_chars),
            _SEQUENCES_SCHEMA,
        )

    def decode(self, sequences: DataFrame) -> DataFrame:
        """Decode each row's tokens into ``turns``, ``learned`` (texts selected by the loss mask) and ``n_chars``."""
        tokens = sequences.select("conv_id", "part", "whole", "token_ids", "loss_mask")
        return tokens.mapInArrow(
            partial(_decode_batches, self._vocabulary, arrow_schema(_DECODED_SCHEMA)),
            _DECODED_SCHEMA,
        )


def digest_conversations(decoded: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each decoded conversation for validation against its source.

    Unsplit conversations are hashed before the shuffle. Only split ones shuffle their text, which is hashed incrementally.
    """
    summaries = map_rows(decoded, _summarise_parts, _SUMMARIES_SCHEMA)
    return map_rows(
        summaries.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        _digest_parts,
        _DIGESTS_SCHEMA,
    )


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """Render ``(role, text)`` turns, returning the text and the sorted UTF-8 byte spans included in the loss."""
    rendered, spans = bytearray(), []
    for role, text in turns:
        rendered += f"{START}{escape(role)}{SEPARATOR}".encode()
        body = escape(text).encode()
        if role == LOSS_ROLE and body:
            spans.append((len(rendered), len(rendered) + len(body)))
        rendered += body + f"{END}\n".encode()
    return rendered.decode(), np.array(spans, int).reshape(-1, 2)


def loss_mask(token_spans: np.ndarray, loss_spans: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that overlap a loss span. Both inputs are sorted (start, end) pairs."""
    starts = np.searchsorted(token_spans[:, 1], loss_spans[:, 0], "right")
    ends = np.searchsorted(token_spans[:, 0], loss_spans[:, 1], "left")
    return range_mask(len(token_spans), starts, ends)


def _encode_conversations(
    vocabulary: Vocabulary, max_chars: int, rows: Iterator[dict]
) -> Iterator[dict]:
    for (conv_id, section, is_whole), turns in groupby(
        rows, itemgetter("conv_id", "section", "whole")
    ):
        for part_index, part in enumerate(_split_into_parts(turns, max_chars)):
            text, loss_spans = render(part)
            token_ids, token_spans = vocabulary.encode_with_offsets(text)
            yield {
                "conv_id": conv_id,
                "part": (section << 32) + part_index,
                "whole": is_whole,
                "text": text,
                "token_ids": token_ids,
                "loss_mask": loss_mask(token_spans, loss_spans),
            }


def _split_into_parts(
    rows: Iterator[dict], max_chars: int
) -> Iterator[list[tuple[str, str]]]:
    part, part_chars = [], 0
    for row in rows:
        turn_chars = len(row["role"]) + len(row["text"]) + _TURN_OVERHEAD_CHARS
        if part and part_chars + turn_chars > max_chars:
            yield part
            part, part_chars = [], 0
        part.append((row["role"], row["text"]))
        part_chars += turn_chars
    yield part


def _decode_batches(
    vocabulary: Vocabulary, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batch_slices(
            batch["token_ids"].value_lengths().to_numpy(), _TOKENS_PER_BATCH
        ):
            yield pa.record_batch(_decode(vocabulary, batch[rows]), schema=schema)


def _decode(vocabulary: Vocabulary, sequences: pa.RecordBatch) -> dict:
    lengths = sequences["token_ids"].value_lengths().to_numpy()
    tokens = vocabulary.spell(sequences["token_ids"].flatten())
    row_indices = segment_ids(lengths)
    texts = to_string_array(
        Texts(tokens.data, tokens.offsets[lengths_to_offsets(lengths)]).column()
    ).to_pylist()

    mask = sequences["loss_mask"].flatten().to_numpy(zero_copy_only=False)
    starts, counts = runs(mask, row_indices)
    starts, ends = starts[mask[starts]], (starts + counts)[mask[starts]]
    escaped_texts = to_string_array(
        tokens.pieces(tokens.offsets[starts], tokens.offsets[ends])
    ).to_pylist()
    loss_texts = pa.array(map(unescape, escaped_texts), pa.string())
    return {
        **{name: sequences[name] for name in ("conv_id", "part", "whole")},
        "n_chars": [len(text) for text in texts],
        "turns": [
            [
                (unescape(role), unescape(body))
                for role, body in _TURN_PATTERN.findall(text)
            ]
            for text in texts
        ],
        "learned": to_list_array(
            loss_texts, np.bincount(row_indices[starts], minlength=len(texts))
        ),
    }


def _summarise_parts(rows: Iterator[dict]) -> Iterator[dict]:
    """Yield each part's counts with the bytes to hash, or with the final digests if the conversation is unsplit."""
    for row in rows:
        turns_text = "".join(
            f"{turn['role']}\n{turn['text']}\n" for turn in row["turns"]
        )
        loss_text = "".join(row["learned"])
        contents = {"turns": turns_text.encode(), "loss": loss_text.encode()}
        if row["whole"]:
            contents = {
                name: hashlib.sha256(content).digest()
                for name, content in contents.items()
            }
        counts = {
            "n_turns": len(row["turns"]),
            "loss_chars": len(loss_text),
            "formatted_chars": row["n_chars"],
        }
        yield {**row, **counts, **contents}


def _digest_parts(rows: Iterator[dict]) -> Iterator[dict]:
    for (conv_id, is_whole), parts in groupby(rows, itemgetter("conv_id", "whole")):
        hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
        result = {
            "conv_id": conv_id,
            "n_turns": 0,
            "loss_chars": 0,
            "formatted_chars": 0,
        }
        for part in parts:
            for name in ("n_turns", "loss_chars", "formatted_chars"):
                result[name] += part[name]
            for name, hasher in hashers.items():
                hasher.update(part[name])
                result[f"{name}_sha256"] = (
                    part[name].hex() if is_whole else hasher.hexdigest()
                )
        yield result
