"""Data skew: many identical rows are distributed across tasks and give the same result as a few duplicates."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from palimpsest.llm.blocks import BlockPartitioner
from palimpsest.llm.jaccard import JaccardJoin
from palimpsest.llm.mixing import Mix, assign_buckets
from palimpsest.llm.passages import remove_repeated_passages
from palimpsest.llm.repeated_bytes import remove_repeated_bytes
from tests.llm.corpora import documents, sorted_rows, with_conflicting_columns

BLOCK_BYTES = 20_000
COPIES = 1500

# Synthetic texts. One duplicate group has the lowest id for its text; the other has a null id, so it sorts last.
FIRST = "aa bb cc dd ee ff"
LAST = "uu vv ww xx yy zz"


@pytest.fixture
def docs(spark):
    rows = (
        [(5, FIRST)] * COPIES
        + [(None, LAST)] * COPIES
        + [(7, f"{FIRST} gg"), (8, LAST), (9, None)]
    )
    return with_conflicting_columns(documents(spark, rows)).withColumns(
        {"serial": F.lit(1), "massed": F.lit("theirs")}
    )


def test_identical_rows_are_distributed_across_blocks(docs):
    partitioner = BlockPartitioner(docs, BLOCK_BYTES)
    sizes_df = partitioner.map(
        lambda block: {"block": [block.number], "rows": [len(block.rows)]},
        "block int, rows long",
    )
    rows_per_block = dict(sizes_df.collect())
    assert sum(rows_per_block.values()) == 2 * COPIES + 3
    assert max(rows_per_block.values()) < COPIES / 3
    assert dict(sizes_df.select("*").collect()) == rows_per_block


def test_passage_removal_handles_identical_rows(docs):
    result_df = remove_repeated_passages(docs, 4, BLOCK_BYTES).select(
        "doc_id", "n_removed", "massed"
    )
    expected = {(5, 0): COPIES, (None, 6): COPIES, (7, 6): 1, (8, 0): 1, (9, 0): 1}
    assert Counter(sorted_rows(result_df)) == {
        (*row, "theirs"): count for row, count in expected.items()
    }


def test_byte_removal_handles_identical_rows(docs):
    result_df = remove_repeated_bytes(docs, 12, BLOCK_BYTES).select(
        "doc_id", "n_removed"
    )
    assert Counter(sorted_rows(result_df)) == {
        (5, 0): COPIES,
        (None, 17): COPIES,
        (7, 17): 1,
        (8, 0): 1,
        (9, 0): 1,
    }


def test_jaccard_join_deduplicates_identical_rows(docs):
    deduplicated_df = JaccardJoin(docs, 2, 0.8, BLOCK_BYTES).representatives()
    assert sorted_rows(deduplicated_df.select("doc_id")) == [(5,), (8,), (9,)]


def test_identical_rows_are_distributed_across_mix_buckets(docs):
    input_df = docs.select(
        "doc_id", "text", F.when(F.col("doc_id") == 5, "web").alias("source")
    )
    bucketed_df, buckets_df = assign_buckets(input_df, seed=0)
    assert sorted_rows(bucketed_df.select(input_df.columns)) == sorted_rows(input_df)
    assert buckets_df.agg(F.max("rows")).first()[0] < COPIES / 10

    usage, repartitioned_usage = (
        sorted_rows(
            Mix(df, [1], 1.5, 2, block_words=64)
            .usage()
            .select("doc_id", "size", "taken")
        )
        for df in (input_df, input_df.repartition(3))
    )
    assert usage == repartitioned_usage
    assert len(usage) == 2 * COPIES + 3
    assert all(taken <= 2 * size for _, size, taken in usage)
    assert sum(taken for *_, taken in usage) == pytest.approx(
        1.5 * sum(size for _, size, _ in usage), abs=1
    )
