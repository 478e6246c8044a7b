"""Parquet tables with atomic commits, which stay consistent if a job is interrupted mid-write.

Spark's built-in overwrite deletes before it writes, and its append exposes files one at a time. Here each
write goes to a new numbered directory and is committed by creating an empty marker file::

    <table>/rows/write=3/*.parquet     the rows of the third write
    <table>/keys/write=3/*.parquet     for an upsert, the keys whose earlier rows it replaces
    <table>/done/3.upsert.series_id    the commit marker

Files are never modified or deleted, so a DataFrame that was read before a write stays valid after it.
A table supports one writer at a time. Read cost grows with every write since the last full overwrite, until
:meth:`LakeTable.compact` is called.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from palimpsest.concurrency import run_concurrently
from palimpsest.operators.joins import Dimension
from palimpsest.operators.partitions import by_range
from palimpsest.sources import files
from palimpsest.sources.schemas import create_empty_df
from palimpsest.sources.workspace import row_group_options


class VerificationError(RuntimeError):
    """Raised when a table's contents don't match what the job intended to write."""


class _Write(NamedTuple):
    number: int
    mode: str
    detail: str


@dataclass(frozen=True)
class LakeTable:
    """A table at ``path``, sorted by ``order_by`` and partitioned by ``partition_by``.

    With a ``schema``, the table reads as empty until it is written. Otherwise the schema comes from its files.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    order_by: Sequence[str | Column] = ()
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._completed())

    def read(self, near: Dimension | None = None) -> DataFrame:
        """Read the table's committed state, pruning rows that can't match the join keys of ``near``."""
        writes = self._in_force()
        if not writes:
            if not self.schema:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            return create_empty_df(self.spark, self.schema)
        schema = StructType.fromDDL(self.schema) if self.schema else None
        df = self._scan("rows", [write.number for write in writes], schema)
        upserts = [write for write in writes if write.mode == "upsert"]
        for key in sorted({write.detail for write in upserts}):
            df = self._drop_replaced(
                df, key.split("+"), [w.number for w in upserts if w.detail == key], near
            )
        df = near.narrow(df) if near else df
        return df.select(*schema.names) if schema else df.drop("write")

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        write_id = self._write(df)
        self._complete(_Write(write_id, "replace", "all"))
        return self._read_back(write_id, df)

    def append(self, df: DataFrame, once: str | None = None) -> DataFrame:
        """Append ``df`` and return the written rows. Appends that reuse the idempotency key ``once`` are skipped."""
        detail = f"once-{once}" if once else "all"
        write_id = next(
            (
                write.number
                for write in self._completed()
                if once and write.detail == detail
            ),
            None,
        )
        if write_id is None:
            write_id = self._write(df)
            self._complete(_Write(write_id, "append", detail))
        return self._read_back(write_id, df)

    def prepare(
        self,
        df: DataFrame,
        mode: Literal["append", "replace"],
        row_count: int | None = None,
    ) -> Callable[[], None]:
        """Write the data files for an append or a replace, and return a function that commits them.

        If ``row_count`` is given, the rows are sorted in partitions of bounded size.
        """
        return partial(self._complete, _Write(self._write(df, row_count), mode, "all"))

    def upsert(self, df: DataFrame, keys: DataFrame | Sequence[str]) -> DataFrame:
        """Replace all rows that match ``keys`` with ``df`` and return the written rows.

        ``keys`` is either the key column names or a DataFrame of keys. A key in that DataFrame
        that has no new rows is deleted.
        """
        if not self.exists():
            return self.replace(df)
        write_id = self._write(df)
        written_df = self._read_back(write_id, df)
        keys_df = keys if isinstance(keys, DataFrame) else written_df.select(*keys)
        keys_df.write.parquet(f"{self.path}/keys/write={write_id}")
        self._complete(_Write(write_id, "upsert", "+".join(keys_df.columns)))
        return written_df

    def compact(self) -> None:
        """Rewrite the table as a single write if it has more than one active write."""
        if len(self._in_force()) > 1:
            self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """List directories of superseded and uncommitted writes, safe to delete while no job uses the table."""
        active_dirs = {f"write={write.number}" for write in self._in_force()}
        return [
            f"{self.path}/{subdir}/{name}"
            for subdir in ("rows", "keys")
            for name in files.list_directory(self.spark, f"{self.path}/{subdir}")
            if name not in active_dirs
        ]

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema)) if self.schema else df

    def _write(self, df: DataFrame, row_count: int | None = None) -> int:
        existing_dirs = files.list_directory(self.spark, f"{self.path}/rows")
        write_id = 1 + max(
            (int(name.removeprefix("write=")) for name in existing_dirs), default=0
        )
        df = self._conform(df)
        output_df = self._sorted(df, row_count) if self.order_by else df
        output_dir = f"{self.path}/rows/write={write_id}"
        writer = output_df.write.options(**row_group_options(df))
        writer.parquet(
            output_dir, partitionBy=list(self.partition_by), compression="zstd"
        )
        return write_id

    def _sorted(self, df: DataFrame, row_count: int | None) -> DataFrame:
        if row_count is None:
            return df.orderBy(*self.order_by)
        return by_range(df, row_count, *self.order_by).sortWithinPartitions(
            *self.order_by
        )

    def _read_back(self, write_id: int, df: DataFrame) -> DataFrame:
        schema = self._conform(df).schema
        return self._scan("rows", [write_id], schema).select(*schema.names)

    def _complete(self, write: _Write) -> None:
        files.create_empty(
            self.spark, f"{self.path}/done/{write.number}.{write.mode}.{write.detail}"
        )

    def _completed(self) -> list[_Write]:
        markers = (
            name.split(".", 2)
            for name in files.list_directory(self.spark, f"{self.path}/done")
        )
        return sorted(
            _Write(int(write_id), mode, detail) for write_id, mode, detail in markers
        )

    def _in_force(self) -> list[_Write]:
        writes = self._completed()
        last_replace_id = max(
            (write.number for write in writes if write.mode == "replace"), default=0
        )
        return [write for write in writes if write.number >= last_replace_id]

    def _scan(
        self, subdir: str, write_ids: Iterable[int], schema: StructType | None
    ) -> DataFrame:
        reader = self.spark.read.option("basePath", f"{self.path}/{subdir}")
        if schema:
            reader = reader.schema(StructType(list(schema)).add("write", "integer"))
        return reader.parquet(
            *[f"{self.path}/{subdir}/write={write_id}" for write_id in write_ids]
        )

    def _drop_replaced(
        self,
        df: DataFrame,
        key: list[str],
        write_ids: list[int],
        near: Dimension | None,
    ) -> DataFrame:
        keys_df = self._scan("keys", write_ids, df.select(*key).schema)
        keys_df = near.narrow(keys_df) if near else keys_df
        latest_upserts = Dimension(
            keys_df.groupBy(*key).agg(F.max("write").alias("replaced_by")), *key
        )
        spread_by = self.order_by[1:2] if len(key) == 1 else ()
        return (
            latest_upserts.join(df, "left", spread_by=spread_by)
            .filter(F.col("write") >= F.coalesce("replaced_by", F.lit(0)))
            .drop("replaced_by")
        )


def append_in_order(appends: Sequence[tuple[LakeTable, DataFrame, int | None]]) -> None:
    """Write ``(table, df, row_count)`` appends concurrently and commit them in order. ``row_count`` may be None."""
    writes = [
        partial(table.prepare, df, "append", row_count)
        for table, df, row_count in appends
    ]
    for commit in run_concurrently(appends[0][0].spark, writes):
        commit()
