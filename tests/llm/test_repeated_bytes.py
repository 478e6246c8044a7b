"""Tests for suffix sorting and repeated byte string removal against brute-force reference implementations."""

import math
import os
import random
from itertools import pairwise

import numpy as np
import pytest

from palimpsest.llm.repeated_bytes import remove_repeated_bytes
from palimpsest.llm.suffix_array import TERMINATOR, compute_lcp_array, sort_suffixes
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    sorted_rows,
    generate_overlapping_docs,
    with_conflicting_columns,
)


def brute_force(docs, width):
    ranked = [
        (math.inf if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    first_seen = {}
    for rank, _, data in ranked:
        for pos in range(len(data) - width + 1):
            first_seen[data[pos : pos + width]] = min(
                (rank, pos), first_seen.get(data[pos : pos + width], (rank, pos))
            )
    for rank, doc_id, data in ranked:
        repeat_starts = [
            pos
            for pos in range(len(data) - width + 1)
            if first_seen[data[pos : pos + width]] < (rank, pos)
        ]
        removed = {pos + i for pos in repeat_starts for i in range(width)}
        boundaries = sorted(removed ^ {pos + 1 for pos in removed})
        spans = zip(boundaries[::2], boundaries[1::2])
        yield doc_id, len(data), len(removed), bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        ), list(spans)


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\x00\x01\xff", bytes(range(256))])
def test_suffix_and_lcp_arrays_match_brute_force(alphabet):
    rng = random.Random(1)
    for _ in range(40):
        text = bytes(rng.choices(alphabet, k=rng.randint(1, 120))) + TERMINATOR
        positions = sorted(
            rng.sample(range(len(text) - 2), rng.randint(1, len(text) - 2))
        )
        depth, data = rng.choice([1, 5, 130]), np.frombuffer(text, np.uint8)
        suffix_array = sort_suffixes(data, np.array(positions), depth)
        prefixes = [text[pos:].ljust(depth, b"\0")[:depth] for pos in suffix_array]
        assert sorted(suffix_array) == positions and prefixes == sorted(prefixes)
        expected_lcp = [len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)]
        assert compute_lcp_array(data, suffix_array, depth).tolist() == [
            0,
            *expected_lcp,
        ]


@pytest.mark.parametrize(
    ("width", "vocabulary", "length"), [(3, 4, 12), (20, 30, 40), (100, 500, 100)]
)
def test_removal_matches_brute_force(spark, width, vocabulary, length):
    docs = generate_overlapping_docs(width, 150, vocabulary, length) + EDGE_CASE_DOCS
    # Boilerplate shared by enough documents to turn its anchors into hot keys.
    docs += [
        (200 + i, f"{i % 40} " * 9 + "all rights reserved, " * 4 + f"{i % 7} " * 9)
        for i in range(120)
    ]
    rows = remove_repeated_bytes(
        documents(spark, docs), width, block_bytes=100 * length
    ).collect()
    actual = [
        (
            r.doc_id,
            r.n_bytes,
            r.n_removed,
            bytes(r.kept_bytes),
            [*map(tuple, r.removed_spans)],
        )
        for r in rows
    ]
    assert sorted_rows(actual) == sorted_rows(list(brute_force(docs, width)))


def test_handles_long_texts_and_conflicting_columns(spark):
    long_text = random.Random(2).randbytes(300_000).hex()
    docs = [(1, long_text), (2, f"<{long_text[1000:-1000]}>"), (3, "z" * 1_200_000)]
    result_df = remove_repeated_bytes(
        with_conflicting_columns(documents(spark, docs)), block_bytes=500_000
    )
    actual = {row.doc_id: (row.kept_bytes, row.block) for row in result_df.collect()}
    assert actual == {
        1: (long_text.encode(), "theirs"),
        2: (b"<>", "theirs"),
        3: (b"z", "theirs"),
    }


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeated_bytes(documents(spark, [])).count() == 0
    assert sorted_rows(remove_repeated_bytes(documents(spark, [(1, None)]))) == [
        (1, None, 0, 0, b"", [])
    ]
