"""Exact search for strongly correlated group members, without materializing a row per pair.

Each group is split into blocks, and each pair of blocks forms a tile that one task processes with matrix
products. This distributes a very large group over many tasks of bounded size. Tiles don't emit pairs either,
since a group of near-duplicates has quadratically many. Instead, a tile emits each member's local component
root and bitmaps of its neighbours.

Two members may share several groups, but their link must be counted once. Each member is therefore assigned
one bit in its home block (its block in its largest group), and bitmaps from all tiles are merged before counting.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.functions.headline import TOLERANCE
from palimpsest.operators.joins import Dimension, salted_join
from palimpsest.sources.workspace import checkpoint

BLOCK_SIZE = 512

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def correlation_links(
    series_df: DataFrame,
    memberships_df: DataFrame,
    min_overlap: int,
    min_correlation: float,
) -> DataFrame:
    """Summarise the links within groups as ``member, links, connected_to``, with several rows per member.

    ``series_df`` has one row per ``member`` (string) with the equal-length arrays ``days`` and ``values``, and
    ``memberships_df`` has distinct pairs of ``member`` and ``group`` (string). Two members are linked if they
    share a group and at least ``min_overlap`` days, over which both vary and their correlation is at least
    ``min_correlation``. A member's ``links`` sum to its number of distinct neighbours, and the edges from
    ``member`` to ``connected_to`` have the same connected components as the links.
    """

    def summarise(tile_key: tuple, tile_pdf: pd.DataFrame) -> pd.DataFrame:
        return _summarise_tile(
            tile_pdf.sort_values("member", ignore_index=True),
            *tile_key[1:],
            min_overlap,
            min_correlation,
        )

    tiles_df = _replicate_to_tiles(
        series_df.where(F.size("days") >= min_overlap), checkpoint(memberships_df)
    )
    output_schema = "member string, connected_to string, home string, partners binary"
    summaries_df = checkpoint(
        tiles_df.groupBy("group", "low", "high").applyInPandas(summarise, output_schema)
    )
    counts_df = summaries_df.groupBy("member", "home").agg(
        F.bitmap_count(F.bitmap_or_agg("partners")).alias("links")
    )
    connections_df = summaries_df.select(
        "member", F.lit(0).alias("links"), "connected_to"
    ).distinct()
    return counts_df.select(
        "member", "links", F.col("member").alias("connected_to")
    ).union(connections_df)


def _replicate_to_tiles(series_df: DataFrame, memberships_df: DataFrame) -> DataFrame:
    """Replicate each member, with its ``home`` and ``bit``, to every ``group, low, high`` tile containing its block."""
    group_sizes_dim = Dimension(
        memberships_df.groupBy("group").count().where(F.col("count") > 1), "group"
    )
    member_blocks_df = (
        group_sizes_dim.join(memberships_df, spread_by=["member"])
        .withColumn("blocks", F.ceil(F.col("count") / BLOCK_SIZE))
        .withColumn("block", F.pmod(F.xxhash64("member"), "blocks"))
    )
    home_blocks_df = member_blocks_df.groupBy("member").agg(
        F.to_json(F.max(F.struct("count", "group", "block"))).alias("home")
    )
    bit_positions_df = home_blocks_df.withColumn(
        "bit", F.row_number().over(Window.partitionBy("home").orderBy("member")) - 1
    )
    return (
        salted_join(
            member_blocks_df,
            series_df.join(bit_positions_df, "member"),
            ["member"],
            spread_by=["group"],
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("count", "blocks", "partner")
    )


def _summarise_tile(
    tile_pdf: pd.DataFrame,
    low_block: int,
    high_block: int,
    min_overlap: int,
    min_correlation: float,
) -> pd.DataFrame:
    matrix = _as_matrix(tile_pdf)
    left_idx = np.flatnonzero(tile_pdf["block"] == low_block)
    right_idx = np.flatnonzero(tile_pdf["block"] == high_block)
    candidate_mask = np.less.outer(left_idx, right_idx) | (low_block != high_block)
    adjacency = np.zeros((len(tile_pdf), len(tile_pdf)), dtype=bool)
    adjacency[np.ix_(left_idx, right_idx)] = _find_correlated_pairs(
        matrix[left_idx],
        matrix[right_idx],
        candidate_mask,
        min_overlap,
        min_correlation,
    )
    adjacency = adjacency | adjacency.T

    members = tile_pdf["member"].to_numpy()
    bit_positions = tile_pdf["bit"].to_numpy()
    roots = members[_local_component_roots(adjacency)]
    summaries = []
    for home_block, block_rows in tile_pdf.groupby("home").indices.items():
        bitmaps = np.zeros(
            (len(tile_pdf), bit_positions[block_rows].max() + 1), dtype=bool
        )
        bitmaps[:, bit_positions[block_rows]] = adjacency[:, block_rows]
        for row in np.flatnonzero(bitmaps.any(axis=1)):
            summaries.append(
                (
                    members[row],
                    roots[row],
                    home_block,
                    np.packbits(bitmaps[row]).tobytes(),
                )
            )
    return pd.DataFrame(
        summaries, columns=["member", "connected_to", "home", "partners"]
    )


def _as_matrix(tile_pdf: pd.DataFrame) -> np.ndarray:
    """Pivot to one row per member and one column per day shared by at least two members, with NaN for missing values."""
    days = np.concatenate(tile_pdf["days"].to_list())
    unique_days, counts = np.unique(days, return_counts=True)
    shared_days = unique_days[counts > 1]
    row_idx = np.repeat(np.arange(len(tile_pdf)), tile_pdf["days"].map(len))
    is_shared = np.isin(days, shared_days)
    matrix = np.full((len(tile_pdf), len(shared_days)), np.nan)
    matrix[row_idx[is_shared], np.searchsorted(shared_days, days[is_shared])] = (
        np.concatenate(tile_pdf["values"].to_list())[is_shared]
    )
    return matrix


def _find_correlated_pairs(
    left: np.ndarray,
    right: np.ndarray,
    candidate_mask: np.ndarray,
    min_overlap: int,
    min_correlation: float,
) -> np.ndarray:
    """Return a mask of the candidate row pairs that are correlated, using pairwise-complete observations."""
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    has_x = 1.0 - np.isnan(left)
    has_y = 1.0 - np.isnan(right).T
    overlap = has_x @ has_y
    num_days = np.maximum(overlap, 1)
    mean_x = x @ has_y / num_days
    mean_y = has_x @ y / num_days
    mean_sq_x = x**2 @ has_y / num_days
    mean_sq_y = has_x @ y**2 / num_days
    var_x = mean_sq_x - mean_x**2
    var_y = mean_sq_y - mean_y**2
    std_product = np.sqrt(np.abs(var_x * var_y))
    margin = x @ y / num_days - mean_x * mean_y - min_correlation * std_product
    is_comparable = (
        candidate_mask
        & (overlap >= min_overlap)
        & (np.minimum(mean_sq_x, mean_sq_y) > TOLERANCE**2)
    )
    is_correlated = is_comparable & (margin >= 0)

    # Sums of squares lose precision for near-constant members. Recompute those pairs, and any close to
    # the threshold, on mean-centred values.
    is_near_constant = (var_x < 1e-6 * mean_sq_x + 2 * TOLERANCE**2) | (
        var_y < 1e-6 * mean_sq_y + 2 * TOLERANCE**2
    )
    needs_recheck = is_comparable & (
        is_near_constant | ~(np.abs(margin) > 1e-6 * std_product)
    )
    for row in np.flatnonzero(needs_recheck.any(axis=1)):
        is_correlated[row, needs_recheck[row]] = _centred_links(
            left[row], right[needs_recheck[row]], min_correlation
        )
    return is_correlated


def _centred_links(
    left_row: np.ndarray, right_rows: np.ndarray, min_correlation: float
) -> np.ndarray:
    is_shared = ~np.isnan(left_row) & ~np.isnan(right_rows)
    x = np.where(is_shared, left_row, np.nan)
    y = np.where(is_shared, right_rows, np.nan)
    x = x - np.nanmean(x, axis=1, keepdims=True)
    y = y - np.nanmean(y, axis=1, keepdims=True)
    std_x = np.sqrt(np.nanmean(x * x, axis=1))
    std_y = np.sqrt(np.nanmean(y * y, axis=1))
    meets_threshold = np.nanmean(x * y, axis=1) >= min_correlation * std_x * std_y
    return (std_x > TOLERANCE) & (std_y > TOLERANCE) & meets_threshold


def _local_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each member's connected component within this tile."""
    roots = np.arange(len(adjacency))
    while True:
        new_roots = np.minimum(
            roots, np.where(adjacency, roots, len(adjacency)).min(axis=1)
        )
        if (new_roots == roots).all():
            return roots
        roots = new_roots[new_roots]
