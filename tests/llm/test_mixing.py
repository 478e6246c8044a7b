"""Tests for source mixing: hand-computed targets and word-level checks of the packed blocks."""

import random
from collections import Counter

import numpy as np
import pytest

from palimpsest.llm.mixing import Mix, capped_targets, permute
from tests.llm.corpora import sorted_rows, with_conflicting_columns

SCHEMA = "doc_id long, text string, source string"


def test_source_shortfall_is_redistributed_by_weight():
    assert capped_targets([10, 100, 100, 0], [5, 2, 1, 5], 320, 2) == [20, 200, 100, 0]
    assert capped_targets([10, 60, 100], [5, 2, 1], 255, 2) == [20, 120, 115]
    assert capped_targets([10, 10], [1, 0], 100, 3) == [30, 0]


@pytest.mark.parametrize("count", [1, 2, 5, 64, 1000])
def test_permutation_depends_on_key(count):
    first, second = (
        permute(np.arange(count), np.full(count, count), np.full(count, key, np.uint64))
        for key in (7, 99)
    )
    assert sorted(first) == sorted(second) == list(range(count))
    assert count < 64 or (first != second).mean() > 0.9


def test_block_contents_match_reported_usage(spark):
    rng = random.Random(0)
    sizes = {doc_id: rng.randint(1, 60) for doc_id in range(300)} | {300: 20_000}
    sources = {doc_id: rng.choice(["Z", "a", "a", "a", "é", None]) for doc_id in sizes}
    rows = [
        (i, "\t".join(f"{i}:{word}" for word in range(size)), sources[i])
        for i, size in sizes.items()
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    mix = Mix(docs, (5, 2, 1), share=1.5, max_epochs=2, block_words=16, shard_blocks=20)
    blocks = mix.blocks().collect()
    usage = mix.usage().collect()

    word_counts = Counter(word for block in blocks for word in block.text.split())
    assert max(word_counts.values()) == 2
    assert Counter(
        int(word.split(":")[0]) for word in word_counts.elements()
    ) == Counter({r.doc_id: r.taken for r in usage})
    totals = [
        sum(size for i, size in sizes.items() if sources[i] == name)
        for name in ("Z", "a", "é", None)
    ]
    targets = capped_targets(totals, (5, 2, 1, 5), 1.5 * sum(totals), 2)
    for name, total, target in zip(("Z", "a", "é", None), totals, targets):
        assert {
            (row.source_size, row.target) for row in usage if row.source == name
        } == {(total, float(target))}
        assert sum(block.n_words for block in blocks if block.source == name) == round(
            target
        )

    assert all(len(block.text.split()) == block.n_words for block in blocks)
    assert all(
        [int(line.split(":")[0]) for line in block.text.split("\n")] == block.doc_ids
        for block in blocks
    )
    assert sum(block.n_words < 16 for block in blocks) <= 8
    shard_sizes = Counter(block.shard for block in blocks)
    assert {block[:2] for block in blocks} == {
        (shard, slot) for shard, n in shard_sizes.items() for slot in range(n)
    }
    assert (
        max(shard_sizes.values()) <= 21
        and len({block.source for block in blocks if block.shard < 3}) > 2
    )

    repartitioned_mix = Mix(
        docs.repartition(3),
        (5, 2, 1),
        share=1.5,
        max_epochs=2,
        block_words=16,
        shard_blocks=20,
    )
    assert sorted_rows(repartitioned_mix.blocks()) == sorted_rows(blocks)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "empty"),
        (None, "x y", "a"),
        (3, "p q r", "a"),
        (3, "p q r", "a"),
        (4, "z", "b"),
    ]
    usage_df = Mix(
        spark.createDataFrame(rows, SCHEMA), {"a": 1, "empty": 1}, share=5, max_epochs=2
    ).usage()
    expected = [(1, 0, 0), (2, 0, 0), (3, 3, 6), (3, 3, 6), (4, 1, 0), (None, 2, 4)]
    assert sorted_rows(usage_df.select("doc_id", "size", "taken")) == expected


def test_handles_empty_input(spark):
    mix = Mix(spark.createDataFrame([], SCHEMA), [1])
    assert mix.usage().collect() == mix.blocks().collect() == []
