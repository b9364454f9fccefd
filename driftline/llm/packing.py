"""Pack documents into training sequences using vector best-fit decreasing.

A sequence has three capacities: tokens, document pieces, and attention cost, which is the sum of
the squared piece lengths when attention does not cross piece boundaries. The rules for choosing
among feasible sequences follow Panigrahy et al., *Heuristics for Vector Bin Packing* (2011).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from driftline.llm.tokens import TOKEN_ID_DTYPE, count_token_ids
from driftline.runtime import repartition_by_keys
from driftline.scratch import materialize

PIECES_PER_POOL = 8192

_FIT_RULES = ("norm", "dot")


@dataclass(frozen=True, kw_only=True)
class PackingSpec:
    """Sequence capacities and the rule for choosing among the sequences a piece fits into.

    An unset capacity defaults to the maximum that ``max_tokens`` allows. Each dimension is
    normalised by its limit and weighted. The ``norm`` rule picks the sequence with the smallest
    weighted residual norm after placement; ``dot`` picks the one whose residual has the largest
    weighted dot product with the piece. Ties go to the sequence that was opened first.
    """

    max_tokens: int = 2048
    max_pieces: int | None = None
    max_attention: int | None = None
    rule: str = "norm"
    piece_weight: float = 1e-6
    attention_weight: float = 1e-7

    def __post_init__(self):
        if self.rule not in _FIT_RULES:
            raise ValueError(f"the rule must be one of {_FIT_RULES}")
        if self.capacities.min() < 1:
            raise ValueError("every capacity must be positive")

    @property
    def capacities(self) -> np.ndarray:
        """The limits on tokens, pieces and attention cost."""
        max_pieces = self.max_tokens if self.max_pieces is None else self.max_pieces
        max_attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return np.array([self.max_tokens, max_pieces, max_attention])

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits into an empty sequence."""
        return min(self.max_tokens, math.isqrt(self.capacities[2]))


def split_into_pieces(
    tokens_df: DataFrame, spec: PackingSpec = PackingSpec()
) -> DataFrame:
    """Split each document's ``ids`` into maximum-length pieces plus any shorter remainder.

    Returns ``doc_id``, ``piece`` (index), ``start`` (offset in the document), ``length`` and
    ``ids``. A document that fits is not split, and null or empty ids produce no pieces. Rows are
    split independently, so duplicate rows produce duplicate pieces, which :func:`pack_pieces`
    deduplicates.
    """
    max_length = spec.longest_piece
    bytes_per_id = TOKEN_ID_DTYPE.itemsize
    last_index = floor((count_token_ids("ids") - 1) / max_length).cast("int")
    start = col("piece").cast("long") * max_length
    ids = substring(
        "ids", (start * bytes_per_id + 1).cast("int"), max_length * bytes_per_id
    )
    return (
        tokens_df.select("doc_id", "ids")
        .withColumn(
            "piece", explode(when(last_index >= 0, sequence(lit(0), last_index)))
        )
        .select("doc_id", "piece", start.alias("start"), ids.alias("ids"))
        .select(
            "doc_id", "piece", "start", count_token_ids("ids").alias("length"), "ids"
        )
    )


def pack_pieces(
    pieces_df: DataFrame,
    spec: PackingSpec = PackingSpec(),
    *,
    pool_size: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each piece from :func:`split_into_pieces` a ``sequence_id`` and contiguous ``offset``.

    Pieces are hash-partitioned into pools of about ``pool_size`` and packed in parallel, so neither
    a hot source nor a huge document skews a single task. Packing uses only the lengths, not the
    token ids. Pieces of equal length are placed in ``doc_id`` and ``piece`` order, and the result
    does not depend on the input partitioning.

    Existing ``sequence_id`` and ``offset`` columns are replaced; other columns are preserved. Empty
    input returns no rows, and a piece too long for any sequence raises an error. Pieces with a null
    ``doc_id`` are dropped, and duplicates on ``doc_id`` and ``piece`` resolve to the longest.
    """
    key_cols = ["doc_id", "piece"]
    valid_df = materialize(
        pieces_df.drop("sequence_id", "offset").dropna(subset=key_cols)
    )
    n_pieces, n_rows = valid_df.agg(count_distinct(*key_cols), count("*")).first()
    if n_pieces < n_rows:
        rows_df = valid_df.select(*key_cols, "length", struct("*").alias("row"))
        longest_row = max_by("row", struct("length", to_json("row"))).alias("row")
        valid_df = rows_df.groupBy(*key_cols).agg(longest_row).select("row.*")
    n_pools = max(math.ceil(n_pieces / pool_size), 1)
    lengths_df = valid_df.select(
        *key_cols, "length", pmod(xxhash64(*key_cols), lit(n_pools)).alias("pool")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("length", "descending"), *[(name, "ascending") for name in key_cols]]
        )
        local_ids, offsets = best_fit(pool["length"].to_numpy(), spec)
        sequence_ids = pa.array(local_ids * n_pools + pool["pool"].to_numpy())
        assignments = pool.select(key_cols).append_column("sequence_id", sequence_ids)
        return assignments.append_column("offset", pa.array(offsets))

    pools = repartition_by_keys(lengths_df, ["pool"]).groupBy("pool")
    assignments_df = pools.applyInArrow(
        pack_pool, "doc_id long, piece int, sequence_id long, offset long"
    )
    return valid_df.join(assignments_df, key_cols)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return ``doc_ids``, ``lengths`` and concatenated ``ids`` per sequence, in offset order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            concatenated_ids.alias("ids"),
        )
    )


def best_fit(lengths: np.ndarray, spec: PackingSpec) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return each piece's sequence id and offset."""
    if lengths.max(initial=0) > spec.longest_piece:
        raise ValueError(f"a piece is longer than {spec.longest_piece} tokens")
    capacities = spec.capacities
    weights = np.array([1, spec.piece_weight, spec.attention_weight]) / capacities**2.0
    demands = np.column_stack([lengths, np.ones(len(lengths)), lengths**2.0])
    residuals = np.tile(capacities[:, None].astype(float), len(lengths))
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    n_open = 0
    for i, demand in enumerate(demands):
        candidates = np.flatnonzero(
            (residuals[:, :n_open] >= demand[:, None]).all(axis=0)
        )
        if not len(candidates):
            chosen, n_open = n_open, n_open + 1
        elif spec.rule == "norm":
            new_residuals = residuals.take(candidates, axis=1) - demand[:, None]
            chosen = candidates[np.argmin(weights @ (new_residuals * new_residuals))]
        else:
            chosen = candidates[
                np.argmax(weights * demand @ residuals.take(candidates, axis=1))
            ]
        sequence_ids[i], offsets[i] = chosen, capacities[0] - residuals[0, chosen]
        residuals[:, chosen] -= demand
    return sequence_ids, offsets
