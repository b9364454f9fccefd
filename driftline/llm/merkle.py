"""Build a Merkle manifest: one root digest for a dataset, and an inclusion proof for every row.

Each source has a tree over its rows, and a top-level tree combines the sources' *subroots*. At each
level, consecutive nodes form sibling groups that are hashed into one parent. A node reads its
siblings with lag and lead at fixed offsets, and the first node's row computes the parent hash.

Each tree is partitioned into *tiles*: whole subtrees a few levels deep. No window is larger than a
tile, regardless of the source's size, and one shuffle covers all levels of a tile. The tile roots
are the leaves of the next, much smaller step, whose proofs are joined back on the tile key.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lag,
    last,
    lead,
    least,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from driftline.operators.joins import salted_join
from driftline.operators.ranking import with_position
from driftline.scratch import materialize, scratch_scope

_TILE_KEYS = ["tree", "tile"]


@dataclass(frozen=True, kw_only=True)
class ManifestSpec:
    """The columns hashed into each leaf, and the shape of the trees.

    Attributes:
        fields: Comma-separated columns to hash into a leaf, in order.
        arity: Maximum number of children per node.
        tile_levels: Number of levels per tile. Bounds the window size without affecting digests.
    """

    fields: str = "doc_id,source,lang,n_chars,text"
    arity: int = 3
    tile_levels: int = 6

    def __post_init__(self):
        if self.arity < 2 or self.tile_levels < 1:
            raise ValueError("a run needs room for two nodes, and a tile for one level")

    @property
    def tile_size(self) -> int:
        """The number of leaves in a full tile."""
        return self.arity**self.tile_levels


def leaf_digest(spec: ManifestSpec = ManifestSpec()) -> Column:
    """Return the hex SHA-256 of a row's fields, each as ``<byte length>:<value>`` or ``-`` if null.

    The length prefix makes field boundaries unambiguous and distinguishes null from empty.
    """
    parts = []
    for name in spec.fields.split(","):
        value = col(name).cast("string")
        length_prefix = concat(octet_length(value).cast("string"), lit(":"))
        parts += [coalesce(length_prefix, lit("-")), value]
    return _sha256_concat(*parts)


def build_manifest(docs: DataFrame, spec: ManifestSpec = ManifestSpec()) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    The proof has one step per level from the leaf up: the sibling digests ``before`` and ``after``
    the node. A level's last sibling group is hashed even if it has a single node, but a node that
    is the only one on its level is the root.

    Every row becomes a leaf, including duplicates and rows with nulls, and its full text is hashed.
    Sources are sorted in byte order and leaves by ``doc_id``, nulls first, with ties broken by leaf
    digest. Empty input gives empty output. Only the leaf fields, the id and the source are read.
    """
    spark = docs.sparkSession
    leaf = leaf_digest(spec).alias("node")

    def combine_subroots(subroots_df: DataFrame) -> DataFrame:
        ranked_df = with_position(
            subroots_df.toDF("first_row", "node"), ["first_row"], "position"
        )
        nodes_df = ranked_df.withColumns(
            {"tree": lit(0), "size": lit(ranked_df.count())}
        )
        proofs_df = _build_proofs(materialize(nodes_df), spec, _to_root_rows)
        return proofs_df.selectExpr(
            "first_row as tree", "node as subroot", "root", "proof"
        )

    with scratch_scope(spark) as keep:
        leaves_df = keep(
            _assign_leaf_positions(materialize(docs.select("doc_id", "source", leaf)))
        )
    proofs_df = _build_proofs(leaves_df, spec, combine_subroots)
    return proofs_df.selectExpr(
        "doc_id", "source", "node as leaf", "subroot", "root", "proof"
    )


def proof_sha256(proof: Column | str) -> Column:
    """Return the digest of all siblings in a proof, level by level and from left to right."""
    return _sha256_concat(
        transform(proof, lambda step: concat(step["before"], step["after"]))
    )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof. Return null for a null leaf."""

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(concat(step["before"], node, step["after"]), 256)

    return aggregate(proof, leaf, hash_parent)


def verify_manifest(
    docs: DataFrame, manifest: DataFrame, spec: ManifestSpec = ManifestSpec()
) -> DataFrame:
    """Verify a copy of the documents against each entry of a stored manifest.

    Each entry gets a ``folded_root``, recomputed from its proof and the document in ``docs``, and
    is ``verified`` if that equals the root. If several rows share its id, one with a matching leaf
    is used, or else the smallest leaf. An entry with no matching row has a null ``folded_root``
    and is not verified. No text is shuffled.
    """
    join_key = struct("doc_id").alias("key")
    with scratch_scope(docs.sparkSession) as keep:
        leaves_df = materialize(docs.select(join_key, leaf_digest(spec).alias("leaf")))
        by_id_df = keep(
            leaves_df.groupBy("key").agg(expr("min(leaf) found"), expr("count(*) n"))
        )
        duplicates_df = leaves_df.join(by_id_df.filter("n > 1"), "key", "left_semi")
        duplicates_df = keep(duplicates_df.selectExpr("leaf", "leaf as own").distinct())
    entries_df = manifest.join(duplicates_df, "leaf", "left").select("*", join_key)
    computed_root = compute_root_from_proof(coalesce("own", "found"), "proof").alias(
        "folded_root"
    )
    return (
        salted_join(entries_df, by_id_df, ["key"], "left", spread_by=["proof"])
        .select(*manifest.columns, computed_root)
        .withColumn("verified", col("folded_root").eqNullSafe(col("root")))
    )


def find_unlisted_documents(
    docs: DataFrame, manifest: DataFrame, spec: ManifestSpec = ManifestSpec()
) -> DataFrame:
    """Return the ``doc_id`` and ``leaf`` of the distinct rows that are missing from the manifest."""
    leaves_df = docs.select(leaf_digest(spec).alias("leaf"), "doc_id").distinct()
    return leaves_df.join(manifest.select("leaf").distinct(), "leaf", "left_anti")


def _sha256_concat(*parts: Column) -> Column:
    """Return the hex SHA-256 of the concatenated non-null parts."""
    return sha2(concat_ws("", *parts), 256)


def _assign_leaf_positions(leaves_df: DataFrame) -> DataFrame:
    """Add each leaf's ``position`` in its source, and the source's ``size`` and ``tree`` id.

    The ``tree`` id is the source's first row number.
    """
    ranked_df = with_position(leaves_df, ["source", "doc_id", "node"], "row_no")
    # Wrap the source in a struct to make the join key null-safe.
    ranked_df = ranked_df.withColumn("key", struct("source"))
    trees_df = ranked_df.groupBy("key").agg(
        F.min("row_no").alias("tree"), count("*").alias("size")
    )
    joined_df = salted_join(
        ranked_df,
        materialize(trees_df),
        ["key"],
        spread_by=["row_no"],
        counted_in="size",
    )
    return joined_df.selectExpr(
        *leaves_df.columns, "tree", "size", "row_no - tree as position"
    )


def _to_root_rows(tops: DataFrame) -> DataFrame:
    empty_proof = array().cast("array<struct<before: string, after: string>>")
    return tops.select("tree", col("node").alias("root"), empty_proof.alias("proof"))


def _build_proofs(
    nodes_df: DataFrame, spec: ManifestSpec, finalize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add a ``proof`` to every ``node``, given its ``position``, its ``tree`` and the tree ``size``.

    ``finalize`` receives the root ``node`` of each ``tree``. It returns the rest of that tree's
    ``proof``, plus any other columns to attach to all of its nodes.
    """
    n_tiles = _int_div(col("size") + spec.tile_size - 1, spec.tile_size).alias("size")
    tile_roots_df = _build_tile_proofs(nodes_df, spec, tops_only=True)
    tops = tile_roots_df.select(
        "tree", col("tile").alias("position"), n_tiles, expr("top as node")
    )
    tops = materialize(tops)
    if tops.filter("size > 1").isEmpty():
        upper_proofs_df = finalize(tops.select("tree", "node")).withColumn(
            "tile", lit(0).cast("long")
        )
    else:
        upper_proofs_df = _build_proofs(tops, spec, finalize).drop("size", "node")
        upper_proofs_df = upper_proofs_df.withColumnRenamed("position", "tile")
    joined_df = _build_tile_proofs(nodes_df, spec).join(
        materialize(upper_proofs_df), _TILE_KEYS
    )
    return joined_df.withColumn("proof", concat("steps", "proof")).drop(
        "tile", "top", "steps"
    )


def _build_tile_proofs(
    nodes_df: DataFrame, spec: ManifestSpec, tops_only: bool = False
) -> DataFrame:
    """Add each node's ``tile`` and its proof ``steps`` within that tile.

    The first row of a tile holds the tile root in ``top``. A node at any level is stored in the row
    of its first leaf, so its siblings are at fixed row offsets. Its step is forward-filled to the
    rows of its other leaves, or those rows are dropped if ``tops_only`` is set.
    """
    tile_window = Window.partitionBy(*_TILE_KEYS).orderBy("position")
    position, size, top = map(col, ("position", "size", "top"))
    df = nodes_df.withColumns(
        {"tile": _int_div(position, spec.tile_size), "top": "node"}
    )
    step_cols = [f"step_{i}" for i in range(spec.tile_levels)]
    for level, name in enumerate(step_cols):
        span = spec.arity**level
        offsets = {d: d if tops_only else d * span for d in range(1, spec.arity)}
        node_idx = _int_div(position, span)
        child_idx = node_idx % spec.arity
        group_size = least(
            _int_div(size + span - 1, span) - node_idx + child_idx, lit(spec.arity)
        )
        before = [
            when(child_idx >= d, lag(top, offsets[d]).over(tile_window))
            for d in reversed(offsets)
        ]
        after = [
            when(child_idx + d < group_size, lead(top, offsets[d]).over(tile_window))
            for d in offsets
        ]
        siblings = concat_ws("", *before).alias("before"), concat_ws("", *after).alias(
            "after"
        )
        has_step = (size > span) & (position % span == 0)
        step = col(name)
        parent = _sha256_concat(step["before"], top, step["after"])
        df = df.withColumn(name, when(has_step, struct(*siblings)))
        df = df.withColumn(
            "top", when(size <= span, top).when(has_step & (child_idx == 0), parent)
        )
        df = df.filter(child_idx == 0) if tops_only else df
    fill_window = tile_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = array(
        *[last(name, ignorenulls=True).over(fill_window) for name in step_cols]
    )
    return df.withColumn("steps", array_compact(steps)).drop(*step_cols)


def _int_div(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
