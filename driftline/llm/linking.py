"""Link similar documents within groups of any size, without enumerating all pairs in a group.

A pair is compared only if it is not already connected, and each document emits at most one link
per tile. A group of mutual duplicates therefore costs one comparison per member. A skewed group of
documents that only share a template is first split into smaller groups. The remaining dissimilar
pairs are compared in tiles of bounded size, distributed across the cluster.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from driftline.llm.ragged import lengths_to_offsets, concat_ranges, find_run_offsets
from driftline.operators.joins import salted_join
from driftline.runtime import repartition_by_keys
from driftline.scratch import materialize

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_TILE_KEYS = ["group", "tile"]
_LINK_COLUMN_TYPES = {
    "group": "long",
    "doc_id": "long",
    "weight": "long",
    "pivot": "long",
    "root": "long",
}

# Up to this many outlier blocks per group, tiling them is cheaper than reducing the outliers first.
_MAX_OUTLIER_BLOCKS = 4


@dataclass(frozen=True)
class SimilaritySpec:
    """The features to compare, the similarity predicate, and the per-task size limits.

    ``evidence`` holds the features, one row per ``doc_id``. Given a batch with those columns,
    ``prepare`` returns a predicate over pairs of row indices, whose left indices are in ascending
    order. ``block_weight`` is the total weight of a block's members; a tile has one or two blocks.

    A group is *skewed* if many of its members are not similar to its pivot. If ``only_proposes``
    is set, the similarity only generates candidates and a skewed group is linked as a whole.
    Otherwise the optional ``regroup`` takes the ids in all skewed groups and assigns each
    ``doc_id`` a smaller ``group`` and that group's ``pivot``. It must keep similar documents
    together, and may drop documents that are not similar to any other.
    """

    evidence: DataFrame
    prepare: Callable[[pa.RecordBatch], PairPredicate]
    block_weight: int
    batch_weight: int
    only_proposes: bool = False
    regroup: Callable[[DataFrame], DataFrame] | None = None


def link_within_groups(members_df: DataFrame, similarity: SimilaritySpec) -> DataFrame:
    """Return ``doc_id`` to ``root`` links with the same connectivity as all similar pairs per group.

    ``members_df`` has a ``group``, a ``doc_id`` and a positive ``weight``. A large group is hashed
    into blocks, and one member, the pivot, is replicated to each. Members linked to the pivot in
    their block are already connected, so only the rest, the outliers, are compared with all blocks.
    """
    links_df = _link_around_pivots(
        members_df.withColumn("pivot", col("doc_id")), similarity
    )
    return links_df.filter("root != doc_id").select("doc_id", "root")


def _link_around_pivots(members_df: DataFrame, similarity: SimilaritySpec) -> DataFrame:
    links_df = _link_within_blocks(members_df, similarity)
    blocked_df = links_df.filter("pivot is not null")
    n_outlier_blocks = _max_outlier_blocks(blocked_df, similarity)
    if n_outlier_blocks > _MAX_OUTLIER_BLOCKS:
        counted_df = _join_group_info(
            blocked_df, materialize(_count_blocks(blocked_df, similarity))
        )
        is_skewed = col("n_stray") > _MAX_OUTLIER_BLOCKS
        skewed_df, blocked_df = (
            materialize(counted_df.filter(c).select(*_LINK_COLUMN_TYPES))
            for c in (is_skewed, ~is_skewed)
        )
        links_df = links_df.unionByName(_link_skewed_groups(skewed_df, similarity))
    return (
        links_df.unionByName(_link_across_blocks(blocked_df, similarity))
        if n_outlier_blocks
        else links_df
    )


def _link_skewed_groups(skewed_df: DataFrame, similarity: SimilaritySpec) -> DataFrame:
    """Link skewed groups, falling back to a more representative pivot and blockwise comparison."""
    if similarity.only_proposes:
        return skewed_df.withColumn("root", col("pivot"))
    if similarity.regroup:
        members_df = skewed_df.select("doc_id", "weight").distinct()
        regrouped_df = similarity.regroup(members_df.select("doc_id")).join(
            members_df, "doc_id"
        )
        return _link_around_pivots(
            materialize(regrouped_df), replace(similarity, regroup=None)
        )
    blocked_df = _link_within_blocks(
        _reselect_pivots(skewed_df, similarity), similarity
    )
    return blocked_df.unionByName(_link_across_blocks(blocked_df, similarity))


def _link_within_blocks(members_df: DataFrame, similarity: SimilaritySpec) -> DataFrame:
    """Link within blocks using each group's smallest ``pivot``; single-block groups need no pivot."""
    sizes_df = members_df.groupBy("group").agg(
        count("*").alias("size"),
        F.min("pivot").alias("pivot"),
        ceil(F.sum("weight") / similarity.block_weight).alias("n_blocks"),
    )
    features_df = _join_features(
        members_df.drop("pivot"), materialize(sizes_df.filter("size > 1")), similarity
    )
    n_blocks = col("n_blocks")
    is_pivot = col("doc_id") == col("pivot")
    block_ids = when(is_pivot, _index_range(n_blocks)).otherwise(
        array(_assign_block(n_blocks))
    )
    tiles = (
        features_df.withColumn("tile", explode(block_ids))
        .withColumns({"root": col("doc_id"), "side": col("doc_id")})
        .withColumn("pivot", when(n_blocks > 1, col("pivot")))
    )
    links_df = _link_tiles(tiles, similarity).filter(
        "root != doc_id or pivot is not null"
    )
    return materialize(links_df)


def _count_blocks(blocked_df: DataFrame, similarity: SimilaritySpec) -> DataFrame:
    """Return each group's ``size`` and the block counts for its outliers and its core members."""

    def count_blocks_where(condition: Column) -> Column:
        return ceil(
            F.sum(col("weight") * condition.cast("long")) / similarity.block_weight
        )

    return blocked_df.groupBy("group").agg(
        count("*").alias("size"),
        count_blocks_where(_is_outlier()).alias("n_stray"),
        count_blocks_where(~_is_outlier()).alias("n_core"),
    )


def _max_outlier_blocks(blocked_df: DataFrame, similarity: SimilaritySpec) -> int:
    return (
        _count_blocks(blocked_df.filter(_is_outlier()), similarity)
        .agg(F.max("n_stray"))
        .first()[0]
        or 0
    )


def _reselect_pivots(blocked_df: DataFrame, similarity: SimilaritySpec) -> DataFrame:
    """Return the members with a ``pivot`` from the component with the largest share of a block."""
    members_df = blocked_df.distinct()
    weight = col("weight")
    components_df = members_df.groupBy("group", "pivot", "root").agg(
        count("*").alias("size"), F.sum(weight).alias("weight")
    )
    candidate = F.max(when(_is_outlier(), struct(weight, "root")))
    core_share = F.sum(when(~_is_outlier(), weight)) / F.sum(weight)
    new_pivot = when(
        candidate["weight"] / similarity.block_weight > core_share, candidate["root"]
    )
    pivots_df = components_df.groupBy("group").agg(
        F.sum("size").alias("size"), new_pivot.otherwise(F.min("pivot")).alias("pivot")
    )
    return _join_group_info(members_df.drop("pivot", "root"), materialize(pivots_df))


def _link_across_blocks(blocked_df: DataFrame, similarity: SimilaritySpec) -> DataFrame:
    """Assign the outliers to separate blocks and compare those with every block in the group."""
    blocked_df = blocked_df.filter("doc_id != pivot")
    sizes_df = _count_blocks(blocked_df, similarity)
    is_outlier = _is_outlier()
    features_df = _join_features(
        blocked_df, materialize(sizes_df.filter("n_stray > 0")), similarity
    )
    n_outlier_blocks, n_core_blocks, own_block, other_block = map(
        col, ("n_stray", "n_core", "own", "other")
    )
    tiles = (
        features_df.withColumn(
            "own",
            when(is_outlier, _assign_block(n_outlier_blocks)).otherwise(
                n_outlier_blocks + _assign_block(n_core_blocks)
            ),
        )
        .withColumn(
            "other",
            explode(
                _index_range(n_outlier_blocks + n_core_blocks * is_outlier.cast("long"))
            ),
        )
        .withColumn(
            "tile",
            least(own_block, other_block) * (n_outlier_blocks + n_core_blocks)
            + greatest(own_block, other_block),
        )
        .withColumn(
            "side", when(own_block == other_block, col("doc_id")).otherwise(own_block)
        )
    )
    return _link_tiles(tiles, similarity)


def _join_group_info(members_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Join members to their group's row, using its ``size`` to decide whether to salt the key."""
    joined_df = salted_join(
        members_df, groups_df, ["group"], spread_by=["doc_id"], counted_in="size"
    )
    return joined_df.drop("size")


def _join_features(
    members_df: DataFrame, groups_df: DataFrame, similarity: SimilaritySpec
) -> DataFrame:
    return _join_group_info(members_df, groups_df).join(similarity.evidence, "doc_id")


def _is_outlier() -> Column:
    return col("root") != col("pivot")


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _index_range(stop: Column) -> Column:
    return sequence(lit(0), stop - 1)


def _link_tiles(tiles: DataFrame, similarity: SimilaritySpec) -> DataFrame:
    """Merge similar rows whose ``side`` differs, under the pivot or else the smallest ``root``."""
    make_predicate = similarity.prepare
    batch_weight = similarity.batch_weight

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches, batch_weight):
            roots = pa.array(_link_similar_rows(batch, make_predicate(batch)))
            yield batch.drop_columns("root").append_column("root", roots).select(
                list(_LINK_COLUMN_TYPES)
            )

    required_cols = dict.fromkeys(
        [*_TILE_KEYS, *_LINK_COLUMN_TYPES, "side", *similarity.evidence.columns]
    )
    sorted_df = repartition_by_keys(
        tiles.select(*required_cols), _TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS, "root")
    return sorted_df.mapInArrow(
        link_batches,
        ", ".join(f"`{name}` {dtype}" for name, dtype in _LINK_COLUMN_TYPES.items()),
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], weight: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of roughly the given weight, aligned to tile boundaries."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        tile_starts = find_run_offsets(
            *[pending[name].to_numpy() for name in _TILE_KEYS]
        )[:-1]
        batch_ids = (
            lengths_to_offsets(pending["weight"].to_numpy())[tile_starts[:-1]] // weight
        )
        for start, stop in pairwise(tile_starts[find_run_offsets(batch_ids)]):
            yield pending[start:stop]
        pending = pending[tile_starts[-1] :]
    if pending is not None:
        yield pending


def _link_similar_rows(batch: pa.RecordBatch, is_similar: PairPredicate) -> np.ndarray:
    """Return each row's root, using union-find within each tile.

    Iteration n compares the n-th row of every tile with the later rows not yet linked to it.
    """
    group, tile, root, side = (
        batch[name].to_numpy() for name in (*_TILE_KEYS, "root", "side")
    )
    tile_offsets = find_run_offsets(group, tile)
    component_offsets = find_run_offsets(group, tile, root)
    parent = np.repeat(component_offsets[:-1], np.diff(component_offsets))
    rows, stops = tile_offsets[:-1], tile_offsets[1:]
    while len(rows):
        n_later = stops - rows - 1
        later_rows = concat_ranges(rows + 1, n_later)
        tile_idx = np.repeat(np.arange(len(rows)), n_later)
        unlinked = np.flatnonzero(parent[later_rows] != parent[rows][tile_idx])
        left = rows[tile_idx[unlinked]]
        right = later_rows[unlinked]
        candidates = np.flatnonzero(side[left] != side[right])
        matches = candidates[is_similar(left[candidates], right[candidates])]
        if len(matches):
            parent[parent[right[matches]]] = parent[left[matches]]
            parent[later_rows] = parent[parent[later_rows]]
        is_active = (
            np.bincount(np.delete(tile_idx[unlinked], matches), minlength=len(rows)) > 0
        )
        rows = rows[is_active] + 1
        stops = stops[is_active]
    while (parent != parent[parent]).any():
        parent = parent[parent]
    component_root = root.copy()
    np.minimum.at(component_root, parent, root)
    core_rows = np.flatnonzero(pc.equal(batch["root"], batch["pivot"]).fill_null(False))
    component_root[parent[core_rows]] = root[core_rows]
    return component_root[parent]
