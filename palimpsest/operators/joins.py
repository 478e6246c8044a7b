"""Broadcast and salted joins between large fact tables and dimensions, such as one row per series."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, DateType, LongType, StringType

from palimpsest.sources.workspace import checkpoint

# Maximum estimated in-memory size of a broadcast dimension, unless overridden in the Spark config.
BROADCAST_BYTES = 64 * 1024 * 1024
BROADCAST_CONF_KEY = "spark.palimpsest.broadcastBytes"

# Target rows per salt bucket for each key in a shuffle join, unless overridden in the Spark config.
ROWS_PER_SALT = 100_000
SALT_CONF_KEY = "spark.palimpsest.rowsPerSalt"

# Caps the broadcast list of hot keys. Any key beyond the cap has under 0.01% of the rows.
_MAX_HOT_KEYS = 10_000

# Caps the IN list pushed down to a scan. With more scattered values than this, few row groups can be skipped.
_LISTED_VALUES = 4_000

_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8


class Dimension:
    """A checkpointed table with size statistics, used to choose a safe join strategy.

    The number of series is unbounded, so a per-series table is only broadcast after a size check. Larger
    tables use a shuffle join with salted hot keys, since one series may hold a third of all rows.
    """

    def __init__(self, rows: DataFrame, *keys: str) -> None:
        size_metrics = Observation()
        observed_df = rows.observe(
            size_metrics,
            F.count("*").alias("rows"),
            F.sum(_estimate_row_bytes(rows)).alias("bytes"),
        )
        self.rows = checkpoint(observed_df)
        self.keys = list(keys)
        self.count: int = size_metrics.get["rows"]
        self.bytes: int = size_metrics.get["bytes"] or 0
        self.fits_a_broadcast = self.bytes <= int(
            rows.sparkSession.conf.get(BROADCAST_CONF_KEY, str(BROADCAST_BYTES))
        )

    def join(
        self, facts_df: DataFrame, how: str = "inner", *, spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Join ``facts_df`` (the left side) to this dimension with an inner, left, semi or anti join.

        ``spread_by`` names fact columns that vary within a key and are hashed into the salt. Omit it
        if each key has few fact rows, or only duplicates: since this table is read from its
        checkpoint, both sides are plain shuffles, which adaptive query execution splits if skewed.
        """
        if self.fits_a_broadcast:
            return facts_df.join(F.broadcast(self.rows), self.keys, how)
        if not spread_by:
            return facts_df.join(self.rows.hint("merge"), self.keys, how)
        return salted_join(facts_df, self.rows, self.keys, how, spread_by=spread_by)

    def narrow(self, facts_df: DataFrame) -> DataFrame:
        """Pre-filter ``facts_df`` on the join keys it contains, so Parquet predicate pushdown skips non-matching data."""
        for key in (key for key in self.keys if key in facts_df.columns):
            facts_df = facts_df.filter(self._may_match[key])
        return facts_df

    @cached_property
    def _may_match(self) -> dict[str, Column]:
        """A pushdown filter per key: an IN list of its lowest values, plus one range covering the rest.

        An IN list adds overhead to every plan, task and row group, so it is skipped if most values wouldn't fit.
        """
        filters = {}
        for key in self.keys:
            values_df = self.rows.select(key).dropna().distinct()
            lowest_values = [
                value for (value,) in values_df.orderBy(key).take(2 * _LISTED_VALUES)
            ]
            in_list = lowest_values[
                : _LISTED_VALUES if len(lowest_values) < 2 * _LISTED_VALUES else 1
            ]
            filters[key] = _is_in(key, in_list, values_df.schema[key].dataType)
            if len(in_list) < len(lowest_values):
                filters[key] |= F.col(key).between(
                    in_list[-1], values_df.agg(F.max(key)).first()[0]
                )
        return filters


def salted_join(
    facts_df: DataFrame,
    rows: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting hot keys to distribute them across tasks.

    Fact rows are counted per key first. Only the hot keys in ``rows`` are replicated, in proportion to their
    counts, and each fact row's salt is a hash of its ``spread_by`` columns. Hot null keys are salted too.
    """
    rows_per_salt = int(
        facts_df.sparkSession.conf.get(SALT_CONF_KEY, str(ROWS_PER_SALT))
    )
    key_hash = F.xxhash64(
        *[F.col(key).cast(facts_df.schema[key].dataType) for key in join_keys]
    )
    salt_counts_df = facts_df.groupBy(key_hash.alias("_key")).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_salts")
    )
    hot_keys_df = checkpoint(
        salt_counts_df.filter("_salts > 1")
        .orderBy(F.desc("_salts"), "_key")
        .limit(_MAX_HOT_KEYS)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_key", key_hash).join(
            F.broadcast(hot_keys_df), "_key", "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_key", "_salts")

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_facts_df = add_salt(facts_df, F.pmod(F.xxhash64(*spread_by), num_salts))
    replicated_df = add_salt(rows, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_facts_df.join(
        replicated_df.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _is_in(key: str, values: Sequence, kind: DataType) -> Column:
    """Build an IN predicate, as SQL where possible: that takes one JVM call, while ``isin`` makes several per value."""
    to_literal = {
        StringType(): _string_literal,
        LongType(): "{}L".format,
        DateType(): "DATE'{}'".format,
    }.get(kind)
    if not (to_literal and values):
        return F.col(key).isin(values)
    return F.expr(f"`{key}` in ({', '.join(map(to_literal, values))})")


def _string_literal(text: str) -> str:
    """Format a string as a SQL literal, hex-encoding it if it has special characters to avoid escaping."""
    return (
        f"'{text}'"
        if re.fullmatch(r"[\w .-]*", text, re.ASCII)
        else f"string(X'{text.encode().hex()}')"
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    row_bytes = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(rows.columns)).cast(
        "bigint"
    )
    for field in rows.schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(f"can't measure the nested column {field.name}")
        if isinstance(field.dataType, StringType):
            row_bytes = row_bytes + F.coalesce(F.octet_length(field.name), F.lit(0))
    return row_bytes
