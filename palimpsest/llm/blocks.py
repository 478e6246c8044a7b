"""Partition a corpus into numbered blocks of a few megabytes for multi-pass processing.

The deduplication operators read each text several times, exchanging results across the corpus between
passes. Rows in a block have a deterministic order, so a position in a block is a stable address, and
results are routed back to a text as message rows keyed by block number. Texts are shuffled only once per query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from palimpsest.llm.frames import Columns, arrow_schema
from palimpsest.llm.text import Texts
from palimpsest.operators.joins import Dimension
from palimpsest.sources.workspace import checkpoint

# A task needs about fifty times this much memory.
BLOCK_BYTES = 4 << 20

_BYTES_PER_ROW = 64
_NULL_ID_SENTINEL = np.iinfo(np.int64).max


class Block:
    """A block's rows sorted by id, and their distinct texts in order of first occurrence.

    Null ids sort last, and null texts are treated as empty.
    """

    def __init__(self, rows: pa.Table) -> None:
        self.number: int = rows["block"][0].as_py()
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.row_ids = pc.fill_null(
            self.rows["doc_id"].cast(pa.int64()), _NULL_ID_SENTINEL
        ).to_numpy()
        encoded = pc.dictionary_encode(
            pc.fill_null(self.rows["text"], "").combine_chunks()
        )
        self.texts = Texts.of(encoded.dictionary)
        self.text_of_row = encoded.indices.to_numpy()
        self.first_rows = np.unique(self.text_of_row, return_index=True)[1]
        self.text_ids = self.row_ids[self.first_rows]

    def later_copies(self) -> np.ndarray:
        """Return a mask of the rows that duplicate the text of a row with a smaller id."""
        return self.row_ids > self.text_ids[self.text_of_row]


class BlockPartitioner:
    """Partition documents (``doc_id``, ``text`` and any other columns) into blocks of about ``block_bytes``.

    Duplicates of a text are co-located in one block so it is processed once. Duplicates that would exceed a
    quarter of a block are salted across as many blocks as needed, by id or, if too many of them share an
    id, by a serial number. ``docs`` is evaluated several times and must be deterministic.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        self._names = {
            name if name in ("doc_id", "text") else f"_{i}": name
            for i, name in enumerate(docs.columns)
        }
        rows = docs.toDF(*self._names).withColumn("content", F.xxhash64("text"))
        size = (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + _BYTES_PER_ROW
        )
        id_stats = rows.groupBy("content", "doc_id").agg(
            F.sum(size).alias("bytes"),
            (4 * (F.sum(size) - F.max(size)) > block_bytes).alias("massed"),
        )
        text_stats = id_stats.groupBy("content").agg(
            F.sum("bytes").alias("bytes"), F.bool_or("massed").alias("massed")
        )
        metrics = Observation()
        text_stats = text_stats.observe(
            metrics, F.sum("bytes").alias("bytes"), F.bool_or("massed").alias("massed")
        )
        salt_counts = text_stats.select(
            "content",
            "massed",
            F.ceil(4 * F.col("bytes") / block_bytes).alias("shares"),
        )
        rows = Dimension(salt_counts.filter("shares > 1"), "content").join(
            rows, "left", spread_by=["doc_id"]
        )
        rows = (
            _number_skewed_rows(rows)
            if metrics.get["massed"]
            else rows.withColumn("serial", F.lit(None))
        )

        self.count: int = (metrics.get["bytes"] or 0) // block_bytes + 1
        salt = F.pmod(F.xxhash64("doc_id", "serial"), F.coalesce("shares", F.lit(1)))
        block = F.pmod(F.xxhash64("content", salt), F.lit(self.count)).cast("int")
        self._rows = rows.select(block.alias("block"), *self._names)

    def map(self, func: Callable[[Block], Columns], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""
        out_schema = arrow_schema(schema)
        return self._by_block().applyInArrow(
            lambda rows: pa.table(func(Block(rows)), schema=out_schema), schema
        )

    def join(
        self,
        messages_df: DataFrame,
        func: Callable[[Block, pa.Table], Columns],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup the blocks with ``messages_df`` on ``block`` and apply ``func`` to each block and its messages."""
        out_schema = arrow_schema(schema)
        cogrouped = self._by_block().cogroup(messages_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, messages: pa.table(
                func(Block(rows), messages), schema=out_schema
            ),
            schema,
        )

    def annotate(
        self,
        messages_df: DataFrame,
        func: Callable[[Block, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Return the documents with the columns ``func`` computes per block, replacing any with the same name."""
        added_schema = StructType.fromDDL(schema)
        passthrough = {
            alias: name
            for alias, name in self._names.items()
            if name.lower() not in added_schema.names
        }

        def add_columns(block: Block, messages: pa.Table) -> Columns:
            return {
                **{alias: block.rows[alias] for alias in passthrough},
                **func(block, messages),
            }

        out_schema = StructType(
            [*(self._rows.schema[alias] for alias in passthrough), *added_schema]
        )
        return self.join(messages_df, add_columns, out_schema).toDF(
            *passthrough.values(), *added_schema.names
        )

    def _by_block(self) -> GroupedData:
        # toDF assigns new expression ids, avoiding ambiguous columns when cogrouping with data derived from the blocks.
        return self._rows.toDF(*self._rows.columns).groupBy("block")


def _number_skewed_rows(rows: DataFrame) -> DataFrame:
    """Add a unique ``serial`` to each skewed (``massed``) row, checkpointed to stay stable across task retries."""
    numbered = checkpoint(
        rows.filter("massed").withColumn("serial", F.monotonically_increasing_id())
    )
    return rows.filter("massed is not true").unionByName(
        numbered, allowMissingColumns=True
    )
