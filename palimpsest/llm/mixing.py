"""Mix sources according to target weights, packed into blocks of a fixed number of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. Every output shard
samples its number of slots per source, and a pseudorandom permutation maps a source's nth slot to a block
index. Slots are then joined to blocks on that index. This avoids a global sort and never sends a whole
source through a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.llm.arrays import GOLDEN_RATIO_64, segment_ids, concat_ranges, mix64
from palimpsest.llm.frames import split_words
from palimpsest.operators.joins import Dimension
from palimpsest.sources.workspace import checkpoint

# The table of sources is collected and broadcast, so it has to be bounded.
MAX_SOURCES = 100_000

# A bucket is skewed if its row count exceeds this multiple of the corpus-wide average per bucket.
_SKEW_FACTOR = 4

_SHARDS_PER_WAVE = 64
_FEISTEL_ROUNDS = 6
_SLOT_COLUMNS = ("shard", "slot", "source_index", "epoch", "block", "n_words")


class Mix:
    """A weighted mix of ``doc_id, text, source`` rows, targeting ``share`` times their total word count.

    ``weights`` maps sources to weights, or is a list that is cycled over the sources in code point order.
    Each source is capped at ``max_epochs`` epochs; any shortfall is redistributed to the others by weight.
    Each source meets its target to the nearest word, and the mix is deterministic for a given ``seed``.

    A null source is treated as its own source and sorts last. Null or empty texts have size 0 and are never
    sampled, null ids are passed through, and duplicate rows count as separate documents. Long texts span
    multiple blocks. All other columns are dropped, regardless of name. Empty input produces empty output,
    and more than ``MAX_SOURCES`` sources raise a ``ValueError``.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Mapping[str | None, float] | Sequence[float],
        share: float = 1.0,
        max_epochs: int = 1,
        block_words: int = 2048,
        shard_blocks: int = 1024,
        seed: int = 0,
    ) -> None:
        self._spark = docs.sparkSession
        self._block_words = block_words
        bucketed_docs, bucket_totals = assign_buckets(
            docs.select("doc_id", "text", "source"), seed
        )
        names, sizes = _source_sizes(bucket_totals)
        if isinstance(weights, Mapping):
            weights = [weights.get(name, 0) for name in names]
        targets = capped_targets(
            sizes,
            list(islice(cycle(weights), len(names))),
            share * sum(sizes),
            max_epochs,
        )
        source_rows = zip(range(len(names)), names, sizes, map(float, targets))
        schema = "source_index long, name string, source_size long, target double"
        self._sources = F.broadcast(
            checkpoint(self._spark.createDataFrame(list(source_rows), schema))
        )
        self._placed = self._place(bucketed_docs, bucket_totals)
        self._draw = _SlotSampler(
            sizes,
            [round(target) for target in targets],
            block_words,
            shard_blocks,
            seed,
        )

    def slots(self) -> DataFrame:
        """Return the source, ``epoch``, ``block`` and ``n_words`` assigned to each ``shard`` and ``slot``."""
        waves = self._spark.range(
            self._draw.n_waves, numPartitions=min(self._draw.n_waves, 10_000)
        )
        return waves.mapInArrow(
            partial(_sample_waves, self._draw),
            ", ".join(f"{name} long" for name in _SLOT_COLUMNS),
        )

    def blocks(self) -> DataFrame:
        """Return the packed blocks as ``shard, slot, source, epoch, n_words, doc_ids, text``.

        ``text`` has one line per document. Only the last block of a source's epoch may be partial.
        """
        chunks = self._pieces(
            self._placed.filter("size > 0").withColumn("words", split_words("text"))
        )
        words = F.slice(
            "words",
            (F.col("start") - F.col("offset") + 1).cast("int"),
            F.col("length").cast("int"),
        )
        chunk = F.struct(
            "start", "doc_id", "length", F.array_join(words, " ").alias("text")
        )
        packed = chunks.groupBy("source_index", "block").agg(
            F.sort_array(F.collect_list(chunk)).alias("pieces")
        )
        with_slots = packed.join(
            self.slots().hint("shuffle_hash"), ["source_index", "block"]
        )

        end = F.col("block") * self._block_words + F.col("n_words")
        used_chunks = F.filter("pieces", lambda part: part["start"] < end)
        line_sql = f"substring_index(part.text, ' ', int(block * {self._block_words} + n_words - part.start))"
        text = F.expr(f"array_join(transform(pieces, part -> {line_sql}), '\\n')")
        joined = with_slots.withColumn("pieces", used_chunks).join(
            self._sources, "source_index"
        )
        columns = {
            "source": F.col("name"),
            "doc_ids": F.col("pieces.doc_id"),
            "text": text,
        }
        return joined.withColumns(columns).select(
            "shard", "slot", "source", "epoch", "n_words", "doc_ids", "text"
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` per row; ``taken`` counts its sampled words."""
        joined = self._pieces(self._placed).join(
            self.slots().hint("merge"), ["source_index", "block"], "left"
        )
        word_limit = (
            F.col("block") * self._block_words
            + F.coalesce("n_words", F.lit(0))
            - F.col("start")
        )
        n_sampled = F.sum(F.greatest(F.lit(0), F.least("length", word_limit))).alias(
            "taken"
        )
        doc_cols = ["doc_id", "size", "source_size", "target"]
        return (
            joined.groupBy("source", "bucket", "place", *doc_cols)
            .agg(n_sampled)
            .select(*doc_cols, "taken", "source")
        )

    def _place(self, docs: DataFrame, bucket_totals: DataFrame) -> DataFrame:
        """Add each document's word ``offset`` in its source: the bucket's offset plus its offset within the bucket."""

        def join_sources(df: DataFrame) -> DataFrame:
            return df.join(self._sources, F.col("source").eqNullSafe(F.col("name")))

        base_offset = F.sum("size").over(
            Window.partitionBy("source_index").orderBy("bucket")
        ) - F.col("size")
        join_keys = ["source_index", "bucket"]
        bucket_offsets = Dimension(
            join_sources(bucket_totals).select(*join_keys, base_offset.alias("base")),
            *join_keys,
        )
        window = Window.partitionBy(*join_keys).orderBy("order", "doc_id")
        offset = (
            F.col("base")
            + F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0))
            - F.col("size")
        )
        joined = bucket_offsets.join(join_sources(docs), spread_by=["order"])
        return joined.withColumns(
            {"offset": offset, "place": F.row_number().over(window)}
        )

    def _pieces(self, docs: DataFrame) -> DataFrame:
        """Explode each document into one row per block it overlaps, with that chunk's ``start`` and ``length``."""
        first, last = (
            F.expr(f"({position}) div {self._block_words}")
            for position in ("offset", "offset + size - 1")
        )
        chunks = docs.withColumn(
            "block", F.explode(F.sequence(first, F.greatest(first, last)))
        )
        start = F.greatest("offset", F.col("block") * self._block_words)
        end = F.least(
            F.col("offset") + F.col("size"), (F.col("block") + 1) * self._block_words
        )
        return chunks.withColumns({"start": start, "length": end - start})


def assign_buckets(docs: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return the documents with ``size``, pseudorandom ``order`` and ``bucket``, and totals per source and bucket.

    Buckets are ranges of ``order``. There are about sqrt(n) of them, which keeps both their number and size
    small. Duplicate rows hash to the same ``order``, so in skewed buckets they are numbered and rehashed.
    """
    n_docs = docs.count()
    bucket_bits = max(n_docs.bit_length() // 2, 1)
    skew_threshold = _SKEW_FACTOR * ((n_docs >> bucket_bits) + 1)

    def hash_into_buckets(numbered: DataFrame) -> tuple[DataFrame, DataFrame]:
        order = F.xxhash64(F.lit(seed), "doc_id", "text", "copy")
        df = numbered.withColumns(
            {"order": order, "size": F.size(split_words("text")).cast("bigint")}
        ).drop("copy")
        df = df.withColumn("bucket", F.shiftright("order", 64 - bucket_bits))
        totals = df.groupBy("source", "bucket").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
        return df, checkpoint(totals)

    bucketed, bucket_totals = hash_into_buckets(docs.withColumn("copy", F.lit(None)))
    key = F.xxhash64("source", "bucket").alias("key")
    hot_keys = Dimension(
        bucket_totals.filter(F.col("rows") > skew_threshold).select(key), "key"
    )
    if not hot_keys.count:
        return bucketed, bucket_totals
    skewed, unskewed = (
        hot_keys.join(bucketed.select(*docs.columns, key), how).drop("key")
        for how in ("semi", "anti")
    )
    return hash_into_buckets(
        unskewed.unionByName(
            _number_duplicates(skewed, skew_threshold), allowMissingColumns=True
        )
    )


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping sources at ``max_epochs`` times their size and redistributing the rest."""
    positive_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight > 0
    }
    targets = [Fraction(0)] * len(sizes)
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for index in sorted(
        positive_weights, key=lambda index: sizes[index] / positive_weights[index]
    ):
        targets[index] = min(
            remaining * positive_weights[index] / remaining_weight,
            Fraction(max_epochs * sizes[index]),
        )
        remaining = remaining - targets[index]
        remaining_weight = remaining_weight - positive_weights[index]
    return targets


def permute(indexes: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(count)`` selected by its key.

    Uses a Feistel network over the next power of four, cycle walking until the result is in range.
    """
    values = indexes.astype(np.uint64)
    counts = counts.astype(np.uint64)
    half_bits = ((np.frexp(counts)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64(right * GOLDEN_RATIO_64 + keys[pending] + np.uint64(round_idx))
                & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= counts[pending]]
    return values.view(np.int64)


class _SlotSampler:
    """Assigns blocks to shard slots in waves: groups of shards that tasks can sample independently.

    Each wave gets an equal share of every source's blocks. Its shards sample multinomial counts in proportion
    to the wave's remaining blocks, so shards vary like independent samples while the totals stay exact.
    """

    def __init__(
        self,
        sizes: list[int],
        quotas: list[int],
        block_words: int,
        shard_blocks: int,
        seed: int,
    ) -> None:
        self._sizes = np.maximum(np.array(sizes, int), 1)
        self._quotas = np.array(quotas, int)
        self._block_words = block_words
        self._shard_blocks = shard_blocks
        self._seed = seed
        self._per_epoch = -(-self._sizes // block_words)
        epochs, remainder = np.divmod(self._quotas, self._sizes)
        self._totals = epochs * self._per_epoch - (-remainder // block_words)
        self.n_waves = int(self._totals.sum()) // (_SHARDS_PER_WAVE * shard_blocks) + 1
        self._shards_per_wave = -(
            -int(self._totals.sum()) // (self.n_waves * shard_blocks)
        )

    def shards(self, wave_id: int) -> Iterator[pa.RecordBatch]:
        phases = np.random.default_rng(self._seed).integers(
            self.n_waves, size=len(self._totals)
        )
        start, end = (
            (self._totals * wave + phases) // self.n_waves
            for wave in (wave_id, wave_id + 1)
        )
        rng = np.random.default_rng([self._seed, wave_id + 1])
        for shard in range(self._shards_per_wave):
            counts = _bounded_multinomial(
                rng, (end - start).sum() // (self._shards_per_wave - shard), end - start
            )
            slots = rng.permutation(counts.sum())
            sources = segment_ids(counts)
            columns = [
                np.full(len(slots), wave_id * self._shards_per_wave + shard),
                slots,
                sources,
            ]
            yield pa.record_batch(
                [*columns, *self._blocks(sources, concat_ranges(start, counts))],
                names=_SLOT_COLUMNS,
            )
            start = start + counts

    def _blocks(
        self, sources: np.ndarray, sample_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each sample's epoch, block and word count. Full blocks are permuted; a partial block comes last."""
        sizes = self._sizes[sources]
        epochs, blocks = np.divmod(sample_idx, self._per_epoch[sources])
        remaining_words = (
            np.minimum(sizes, self._quotas[sources] - epochs * sizes)
            - blocks * self._block_words
        )
        keys = mix64(
            mix64((sources << 32 | epochs).view(np.uint64)) + np.uint64(self._seed)
        )
        is_full = blocks < sizes // self._block_words
        blocks[is_full] = permute(
            blocks[is_full], sizes[is_full] // self._block_words, keys[is_full]
        )
        return epochs, blocks, np.minimum(remaining_words, self._block_words)


def _sample_waves(
    draw: _SlotSampler, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for wave_id in batch["id"].to_pylist():
            yield from draw.shards(wave_id)


def _bounded_multinomial(
    rng: np.random.Generator, count: int, available: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to and capped at ``available``, resampling any excess."""
    sampled = np.zeros_like(available)
    while shortfall := count - sampled.sum():
        remaining = available - sampled
        sampled += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return sampled


def _number_duplicates(df: DataFrame, batch_size: int) -> DataFrame:
    """Number identical rows in a ``copy`` column. Duplicates are shuffled as counts, then exploded in batches."""
    row_counts = df.groupBy(*df.columns).count()
    batch_starts = F.sequence(F.lit(1), "count", F.lit(batch_size))
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    batches = checkpoint(
        row_counts.withColumn("first", F.explode(batch_starts)).repartition(
            n_partitions
        )
    )
    copy_numbers = F.sequence(
        "first", F.least("count", F.col("first") + batch_size - 1)
    )
    return batches.select(*df.columns, F.explode(copy_numbers).alias("copy"))


def _source_sizes(bucket_totals: DataFrame) -> tuple[list[str | None], list[int]]:
    sizes = bucket_totals.groupBy("source").agg(F.sum("size").alias("size"))
    rows = sizes.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"can't weigh more than {MAX_SOURCES} sources; group them first"
        )
    return [row.source for row in rows], [row.size for row in rows]
