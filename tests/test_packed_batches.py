"""Tests for aggregating and unpacking tables of packed Arrow batches."""

import numpy as np
import pyarrow as pa
import pytest

from driftline.scratch import temporary_table
from driftline.text.batches import (
    matrix_to_lists,
    lists_to_matrix,
    pack_rows,
    sum_batches,
    unpack_rows,
)


@pytest.mark.parametrize("n_sums", [7, 100_003])
def test_packing_reduces_row_count_and_preserves_sums(spark, n_sums):
    numbers = np.random.default_rng(0).integers(0, n_sums, (30_000, 5))
    df = spark.createDataFrame(pa.table({"numbers": matrix_to_lists(numbers)}))

    def count_values(batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(lists_to_matrix(batch["numbers"]).ravel(), minlength=n_sums)

    with temporary_table(pack_rows(df)) as packed_df:
        assert packed_df.count() < 30
        expected = np.bincount(numbers.ravel(), minlength=n_sums)
        assert np.array_equal(sum_batches(packed_df, count_values, (n_sums,)), expected)
        assert not sum_batches(packed_df.limit(0), count_values, (n_sums,)).any()
        unpacked = unpack_rows(packed_df, "numbers array<bigint>").toArrow()["numbers"]
    assert sorted(unpacked.to_pylist()) == sorted(numbers.tolist())
