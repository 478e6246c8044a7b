"""Helpers for passing data between Spark DataFrames and the Arrow batches that tasks process."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice
from string import ascii_lowercase, ascii_uppercase
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from palimpsest.llm.arrays import to_list_array, runs
from palimpsest.llm.text import WORD_PATTERN

Columns = Mapping[str, Any]

# Keep batches small: rows can be large, and use even more memory as Python objects.
_ROWS_PER_BATCH = 64


def split_words(text: Column | str) -> Column:
    """Split text into an array of words. Null input returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a name that does not collide with any column of ``df``."""
    return "x" * (1 + max(map(len, df.columns)))


def with_fields(
    df: DataFrame,
    func: Callable[..., pa.StructArray],
    schema: str,
    *inputs: Column | str,
) -> DataFrame:
    """Apply ``func`` as an Arrow UDF and add its struct fields as columns, replacing any with the same name."""
    fields = StructType.fromDDL(schema)
    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on one of its fields.
    result = F.arrow_udf(lambda *batch: func(*batch), fields).asNondeterministic()(
        *inputs
    )
    temp_col = unused_column_name(df)
    unpacked = {name: F.col(temp_col)[name] for name in fields.names}
    return df.withColumn(temp_col, result).withColumns(unpacked).drop(temp_col)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as dictionaries. Best suited to expensive per-row processing."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        results = iter(func(row for batch in chunks for row in batch.to_pylist()))
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, output_schema)

    return df.mapInArrow(process_partition, schema)


def pack_by_destination(
    key_name: str, destination_ids: np.ndarray, **columns: np.ndarray | pa.Array
) -> Columns:
    """Return one row per destination, with its values from each column collected into a list."""
    order = np.argsort(destination_ids, kind="stable")
    starts, lengths = runs(destination_ids[order])
    lists = {
        column: to_list_array(values.take(order), lengths)
        for column, values in columns.items()
    }
    return {key_name: destination_ids[order[starts]], **lists}
