"""Conformal prediction intervals, calibrated on a forecaster's past errors.

If the next error is exchangeable with n past errors, the k-th smallest of them bounds it with
probability k / (n + 1). This makes no assumption about the error distribution, so it also holds for
a rate that follows a random walk.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, datediff, expr

from driftline.forecast.chunks import map_series, append_columns, extend_schema
from driftline.forecast.metrics import coverage
from driftline.forecast.spec import INTERVAL_WIDTH


def calibrate_intervals(
    forecasts: DataFrame,
    keys: Sequence[str],
    width: float = INTERVAL_WIDTH,
    *,
    adjacent: bool = False,
) -> DataFrame:
    """Add a prediction interval with target coverage ``width`` to each backtest forecast.

    Each interval uses the ``n_errors`` errors of the same series and ``horizon_days`` that were
    known at the row's ``cutoff``, so there is no look-ahead bias. The bounds are null if there are
    too few errors for that coverage. Rows without a ``y`` get an interval but contribute no error.
    The size of each group is bounded by its date range.

    Set ``adjacent`` to skip the shuffle when the rows of each series are contiguous within one
    partition, as in the direct output of a backtest run without ``cutoffs_per_task``.
    """
    if not 0 < width < 1:
        raise ValueError("the width of an interval lies between 0 and 1")
    quantile = Fraction(width).limit_denominator()

    def calibrate_chunk(rows: pa.Table, series_ids: np.ndarray) -> Iterator[pa.Table]:
        horizon = pc.days_between(rows["cutoff"], rows["ds"]).cast(pa.int32())
        errors = pc.abs(pc.subtract(rows["yhat"], rows["y"])).cast(pa.float64())
        group_ids = pc.dictionary_encode(
            _encode_sort_key(series_ids, horizon)
        ).indices.to_numpy()
        ds_keys, cutoff_keys = (
            _encode_sort_key(group_ids, rows[date_col]) for date_col in ("ds", "cutoff")
        )
        error_indices = np.flatnonzero(errors.is_valid())
        error_indices = error_indices[np.argsort(ds_keys[error_indices])]
        group_sizes = np.bincount(
            group_ids[error_indices], minlength=group_ids.max() + 1
        )
        starts = (group_sizes.cumsum() - group_sizes)[group_ids]
        stops = np.searchsorted(ds_keys[error_indices], cutoff_keys, "right")
        ranks = np.ceil(
            (stops - starts + 1) * quantile.numerator / quantile.denominator
        ).astype(int)
        has_enough_errors = ranks <= stops - starts
        half_width = np.zeros(len(rows))
        range_queries = (
            starts[has_enough_errors],
            stops[has_enough_errors],
            ranks[has_enough_errors] - 1,
        )
        half_width[has_enough_errors] = _range_kth_smallest(
            errors.to_numpy()[error_indices], *range_queries
        )
        new_columns = {
            "n_errors": stops - starts,
            "_reach": pa.array(half_width, mask=~has_enough_errors),
        }
        yield append_columns(rows, horizon_days=horizon, **new_columns)

    bounds = {"yhat_lower": expr("yhat - _reach"), "yhat_upper": expr("yhat + _reach")}
    derived_cols = ["horizon_days", "n_errors", *bounds]
    input_df = forecasts.drop(*derived_cols)
    schema = extend_schema(
        input_df, input_df.columns, "horizon_days int, n_errors bigint, _reach double"
    )
    if not adjacent:
        input_df = input_df.withColumn("horizon_days", datediff("ds", "cutoff"))
        keys = [*keys, "horizon_days"]
    calibrated_df = map_series(
        input_df, keys, calibrate_chunk, schema, adjacent=adjacent
    )
    return calibrated_df.withColumns(bounds).select(
        *dict.fromkeys(forecasts.columns + derived_cols)
    )


def _encode_sort_key(group_ids: np.ndarray, days: pa.ChunkedArray) -> np.ndarray:
    """Encode each row as an int64 key that sorts by group and then by day, with nulls first."""
    days = days.cast(pa.int32()).fill_null(np.iinfo(np.int32).min).to_numpy()
    return (group_ids.astype(np.int64) << 32) + days


def _range_kth_smallest(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, k: np.ndarray
) -> np.ndarray:
    """Return ``sorted(values[starts[i]:stops[i]])[k[i]]`` for every ``i``, using a single sort.

    As in a wavelet matrix, the ranks are stably partitioned one bit at a time, starting from the
    most significant. Each range narrows to the half containing its answer until only that remains.
    """
    order = np.argsort(values)
    ranks = np.empty(len(values), int)
    ranks[order] = np.arange(len(values))
    for bit in reversed(range(len(values).bit_length())):
        is_low = ranks & (1 << bit) == 0
        n_low = np.cumulative_sum(is_low, include_initial=True)
        low_starts = n_low[starts]
        low_stops = n_low[stops]
        is_high = k >= low_stops - low_starts
        k = k - is_high * (low_stops - low_starts)
        starts = low_starts + is_high * (n_low[-1] + starts - 2 * low_starts)
        stops = low_stops + is_high * (n_low[-1] + stops - 2 * low_stops)
        ranks = np.concatenate([ranks.compress(is_low), ranks.compress(~is_low)])
    return values[order[ranks[starts]]]


def coverage_by_horizon(calibrated_df: DataFrame) -> DataFrame:
    """Return the number of intervals with an actual value, and their coverage, per horizon."""
    by_horizon = calibrated_df.dropna(subset=["y", "yhat_lower"]).groupBy(
        "horizon_days"
    )
    return by_horizon.agg(count("*").alias("n_intervals"), coverage().alias("coverage"))
