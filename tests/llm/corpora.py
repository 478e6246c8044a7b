"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Doc = tuple[int | None, str | None]

EDGE_CASE_DOCS: list[Doc] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "one"),
    (9005, "ONE"),
    (9006, "Ünï çödé glued 😀 \x00 nul \x1c sep   wide"),
    (9007, "ünï çödé glued 😀 \x00 nul \x1c sep   wide"),
    (9008, "the same row comes twice in this table"),
    (9008, "the same row comes twice in this table"),
    (9008, "and the same row comes twice in this table with more"),
    (None, "a row that has no id at all"),
    (None, "the same row comes twice in this table"),
    (None, None),
    (-5, "x" * 700),
    (9009, "ab " * 400),
]

# Column names that the operators use internally or return.
CONFLICTING_COLUMNS = (
    "block",
    "content",
    "shares",
    "node",
    "size",
    "score",
    "n_words",
    "n_removed",
    "offset",
    "_0",
    "_salt",
)


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_overlapping_docs(
    seed: int, num_docs: int, vocab_size: int, length: int = 40
) -> list[Doc]:
    """Generate documents with shuffled IDs, including exact duplicates, near duplicates and shared passages."""
    rng = random.Random(seed)
    vocabulary = [f"{'wé'[i % 2] * (1 + i % 11)}{i}" for i in range(vocab_size)]
    docs: list[list[str]] = []
    for _ in range(num_docs):
        tokens = rng.choices(vocabulary, k=rng.randint(1, length))
        if docs and (draw := rng.random()) < 0.7:
            source_tokens = list(rng.choice(docs))
            if draw < 0.25:
                tokens[rng.randrange(len(tokens)) :] = (
                    source_tokens[rng.randrange(len(source_tokens)) :] + tokens[:3]
                )
            else:
                tokens = source_tokens
                for _ in range(rng.choice([0, 1, 1, 2, 3])):
                    pos = rng.randrange(len(tokens))
                    tokens[pos : pos + rng.randint(0, 1)] = rng.choices(vocabulary, k=1)
        docs.append(tokens)
    separators = [rng.choice([" ", " ", " ", "\n", " \t"]) for _ in docs]
    return list(
        zip(rng.sample(range(num_docs), num_docs), map(str.join, separators, docs))
    )


def documents(spark: SparkSession, rows: Sequence[Doc]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' own or have edge-case names and types."""
    edge_case_columns = {
        "a.b c": F.create_map(F.lit("k"), F.array(F.lit(1))),
        "seen": F.lit(datetime(2020, 1, 2, 3, tzinfo=UTC)),
        "nothing": F.lit(None),
    }
    return df.withColumns(
        {**dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")), **edge_case_columns}
    )


def sorted_rows(rows: DataFrame | Sequence[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
