"""Tests for cross-series operators: exact percentiles and imputation from peer series."""

import math
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.testing import assert_allclose

from driftline.operators import quantiles
from driftline.runtime import create_local_df


def test_percentiles_match_numpy_without_full_sort(spark, monkeypatch):
    rng = np.random.default_rng(0)
    percentiles = (0, 1, 5, 50, 95, 100)
    groups = {
        "heavy tails": rng.standard_cauchy(200_000),
        "mostly zero": rng.normal(size=50_000) * (rng.random(50_000) < 0.2),
        "ascending": np.arange(2001.0),
        "constant": np.full(5000, 0.1),
        "few": np.array([1.0, 2, 3, 10]),
        None: np.array([7.0]),
    }
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 13)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = pd.concat(
        pd.DataFrame({"key": key, "v": values}) for key, values in groups.items()
    )
    values_df = session.createDataFrame(
        pa.Table.from_pandas(rows, preserve_index=False)
    )
    missing_df = create_local_df(
        session, [("few", None), ("few", math.nan), ("none", None)], values_df.schema
    )

    def look_up_with_size_check(counts_df, brackets, original=quantiles._look_up):
        assert counts_df.count() < len(rows) / 40
        return original(counts_df, brackets)

    monkeypatch.setattr(
        quantiles, "_look_up", lookup_spy := Mock(wraps=look_up_with_size_check)
    )
    result = quantiles.compute_percentiles(
        values_df.union(missing_df), ["key"], "v", percentiles
    )
    actual = {row.key: row for row in result.collect()}
    assert actual.keys() == groups.keys() and lookup_spy.called
    for key, values in groups.items():
        assert actual[key].n == len(values)
        assert_allclose(actual[key][2:], np.percentile(values, percentiles), rtol=1e-11)
    assert set(actual["constant"][2:]) == {0.1}
