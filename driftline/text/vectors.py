"""Load pretrained word vectors and average them over token arrays."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    greatest,
    lit,
    min_by,
    octet_length,
    posexplode_outer,
    regexp_extract,
    size,
    split,
    transform,
    when,
)

from driftline.functions.numeric import flush_to_zero, is_finite
from driftline.operators.joins import salted_join
from driftline.scratch import materialize
from driftline.text.batches import matrix_to_lists, lists_to_matrix, parent_row_indices

VECTORS_SCHEMA = "token string, vector array<double>"

# Default vector dimensionality, unless a job overrides it or infers it from the vector file.
DIMENSIONS = 16

# Up to this many dimensions, one scalar sum per dimension is faster than a single vector sum.
_MAX_SCALAR_SUMS = 64

# Broadcast threshold for vector tables, counting the bytes of both tokens and values.
MAX_BROADCAST_BYTES = 64 << 20

_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_HEADER_PATTERN = r"\A *[0-9]+ +([0-9]+) *\z"


def infer_vector_dimensions(lines_df: DataFrame) -> int:
    """Return the dimensionality in the header if any line matches it, else the most common one."""
    header_width = regexp_extract("line_text", _HEADER_PATTERN, 1).try_cast("int")
    header_width = when((col("line_no") == 0) & (header_width > 0), header_width)
    width = coalesce(header_width, size(array_remove(split("line_text", " "), "")) - 1)
    n_lines = count_if(header_width.isNull())
    widths_df = lines_df.groupBy(width.alias("width")).agg(
        ((count(header_width) > 0) & (n_lines > 0)).alias("confirmed"),
        n_lines.alias("n_lines"),
    )
    (best,) = (
        widths_df.filter("width > 0")
        .selectExpr("max(struct(confirmed, n_lines, width))")
        .first()
    )
    return best.width if best else DIMENSIONS


def parse_vectors(lines_df: DataFrame, dimensions: int) -> tuple[DataFrame, DataFrame]:
    """Parse space-delimited lines containing a token followed by finite decimal values.

    Returns one ``vector`` per ``token``, taken from its first valid line, and the rejected lines
    with a ``reason``. Blank lines and a first-line header giving the table's size are skipped.
    """
    fields = array_remove(split("line_text", " "), "")
    values = transform(
        F.slice(fields, 2, dimensions),
        lambda x: when(x.rlike(_DECIMAL_PATTERN), x.try_cast("double")),
    )
    reason = when(size(fields) != dimensions + 1, "wrong number of values").when(
        size(F.filter(values, lambda x: is_finite(x))) != dimensions,
        "not a finite number",
    )
    vectors_df = (
        lines_df.filter(reason.isNull())
        .select("line_no", fields[0].alias("token"), values.alias("vector"))
        .groupBy("token")
        .agg(min_by("vector", "line_no").alias("vector"))
    )
    is_header = (col("line_no") == 0) & col("line_text").rlike(_HEADER_PATTERN)
    rejected_df = lines_df.filter(reason.isNotNull() & (size(fields) > 0) & ~is_header)
    return vectors_df, rejected_df.withColumn("reason", reason)


def vector_sum(vector_col: str, dimensions: int) -> Column:
    """Aggregate an array column by element-wise sum, returning zeros if there are no arrays."""
    if dimensions > _MAX_SCALAR_SUMS:
        zero_filled = coalesce(vector_col, array_repeat(lit(0.0), dimensions))
        return vector_to_array(Summarizer.sum(array_to_vector(zero_filled)))
    sums_sql = ", ".join(
        f"coalesce(sum({vector_col}[{i}]), 0d)" for i in range(dimensions)
    )
    return expr(f"array({sums_sql})").cast("array<double>")


def divide_vector(vector_col: Column | str, divisor: Column) -> Column:
    """Divide each element by a count, leaving the vector unchanged if the count is zero."""
    return transform(vector_col, lambda x: flush_to_zero(x / greatest(divisor, lit(1))))


@dataclass(frozen=True)
class WordVectors:
    """A lookup table from ``token`` to ``vector``, which should be cheap to scan."""

    table: DataFrame
    dimensions: int
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES

    @classmethod
    def from_lines(cls, lines_df: DataFrame, dimensions: int = 0) -> "WordVectors":
        """Parse and materialise a file's valid vectors, inferring ``dimensions`` if it is 0."""
        dimensions = dimensions or infer_vector_dimensions(lines_df)
        return cls(materialize(parse_vectors(lines_df, dimensions)[0]), dimensions)

    @cached_property
    def fits_broadcast(self) -> bool:
        """Whether the measured table size is within the broadcast threshold."""
        size_bytes = self.table.agg(
            F.sum(octet_length("token") + 8 * self.dimensions)
        ).first()[0]
        return (size_bytes or 0) <= self.max_broadcast_bytes

    def with_sums(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Add ``n_known`` and ``vector_sum`` for each row's in-vocabulary ``tokens``, with repeats.

        A table within the broadcast threshold is broadcast to avoid a shuffle. A larger one is
        first filtered to the tokens in ``df``. If it is still too large, it is joined to the
        tokens with frequent keys salted, which requires ``id_cols`` to identify each row. Vectors
        are summed in token order, so identical texts get exactly equal sums.
        """
        lookup = self if self.fits_broadcast else self._occurring_in(df)
        if lookup.fits_broadcast:
            result_df = df.withColumn("_sums", lookup._broadcast_sums())
            return result_df.select(*df.columns, "_sums.*")
        tokens_df = df.select(
            *id_cols, posexplode_outer("tokens").alias("_place", "token")
        )
        joined_df = salted_join(
            tokens_df, lookup.table, ["token"], "left", spread_by=id_cols
        )
        sorted_df = joined_df.repartition(*id_cols).sortWithinPartitions(
            *id_cols, "_place"
        )
        sums_df = sorted_df.groupBy(*id_cols).agg(
            count("vector").cast("int").alias("n_known"),
            vector_sum("vector", self.dimensions).alias("vector_sum"),
        )
        return df.join(sums_df, list(id_cols)).select(
            *df.columns, "n_known", "vector_sum"
        )

    def with_means(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Add ``embedding``, the mean vector of each row's ``n_known`` tokens, or zeros if none."""
        mean = divide_vector("vector_sum", col("n_known"))
        return (
            self.with_sums(df, id_cols).withColumn("embedding", mean).drop("vector_sum")
        )

    def projected(self, projection_matrix: np.ndarray) -> "WordVectors":
        """Multiply ``projection_matrix`` by each vector and materialise the resulting vectors."""

        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            return matrix_to_lists(
                np.matvec(projection_matrix, lists_to_matrix(vectors))
            )

        projected_df = materialize(self.table.withColumn("vector", project("vector")))
        return replace(self, table=projected_df, dimensions=len(projection_matrix))

    def _occurring_in(self, df: DataFrame) -> "WordVectors":
        # Materialise the tokens so the planner knows their size and can broadcast a small set
        # instead of shuffling the vectors.
        tokens_df = materialize(
            df.select(explode_outer("tokens").alias("token")).distinct()
        )
        return replace(
            self, table=materialize(self.table.join(tokens_df, "token", "left_semi"))
        )

    def _broadcast_sums(self) -> Column:
        table = self.table.toArrow()
        token_to_index = {
            token: i for i, token in enumerate(table["token"].to_pylist())
        }
        values_by_dimension = (
            lists_to_matrix(table["vector"])
            .reshape(len(table), self.dimensions)
            .T.copy()
        )
        broadcast_lookup = self.table.sparkSession.sparkContext.broadcast(
            (token_to_index, values_by_dimension)
        )

        @arrow_udf("n_known int, vector_sum array<double>")
        def sum_vectors(tokens: pa.Array) -> pa.Array:
            vocab, components = broadcast_lookup.value
            encoded = tokens.flatten().dictionary_encode()
            dictionary_to_vocab = [
                vocab.get(token, -1) for token in encoded.dictionary.to_pylist()
            ]
            token_ids = np.array(dictionary_to_vocab, int)[encoded.indices.to_numpy()]
            row_indices, token_ids = (
                parent_row_indices(tokens)[token_ids >= 0],
                token_ids[token_ids >= 0],
            )
            sums = np.array(
                [
                    np.bincount(row_indices, c[token_ids], len(tokens))
                    for c in components
                ],
                float,
            )
            sums = sums.reshape(len(components), len(tokens))
            counts = np.bincount(row_indices, minlength=len(tokens)).astype(np.int32)
            return pa.StructArray.from_arrays(
                [counts, matrix_to_lists(sums.T)], ["n_known", "vector_sum"]
            )

        return sum_vectors("tokens")
