"""Window operators for time series. Frames are row-based unless specified in days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    row_number,
    try_divide,
    when,
)

from driftline.functions.numeric import is_rise


def date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date."""
    return Window.partitionBy(*keys).orderBy("ds")


def full_series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over the whole series that reuses the sort of :func:`date_ordered_window`."""
    return date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def expanding_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window from the start of the series up to and including the current row."""
    return date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def aggregate_over_days(
    agg_expr: str, keys: Sequence[str], start_offset: int, end_offset: int
) -> Column:
    """Apply a SQL aggregate over rows ``start_offset`` to ``end_offset`` days after the current row.

    Only SQL can define this range frame directly on a date column, which lets it reuse the sort of
    :func:`date_ordered_window`.
    """
    partition_by = ", ".join(f"`{key}`" for key in keys)
    start, end = (
        f"{abs(n)} {'preceding' if n < 0 else 'following'}"
        for n in (start_offset, end_offset)
    )
    window_spec = (
        f"partition by {partition_by} order by ds range between {start} and {end}"
    )
    return expr(f"{agg_expr} over ({window_spec})")


def row_position(keys: Sequence[str]) -> Column:
    """Return the row's 0-based position in its series."""
    return row_number().over(date_ordered_window(keys)).cast("bigint") - 1


def series_length(keys: Sequence[str]) -> Column:
    """Return the number of rows in the row's series."""
    return count("*").over(full_series_window(keys))


def in_slice(keys: Sequence[str], start: int = 0, stop: int | None = None) -> Column:
    """Return whether the row is in ``[start:stop]`` of its series, using Python slice semantics."""

    def resolve_index(index: int) -> Column:
        return series_length(keys) + index if index < 0 else lit(index)

    at_or_after_start = row_position(keys) >= resolve_index(start)
    return (
        at_or_after_start
        if stop is None
        else at_or_after_start & (row_position(keys) < resolve_index(stop))
    )


def pct_change(keys: Sequence[str], value_column: str = "y") -> Column:
    """Return the relative change from the previous row; null on the first row and after a zero."""
    return (
        try_divide(value_column, F.lag(value_column).over(date_ordered_window(keys)))
        - 1
    )


def rolling_mean(
    keys: Sequence[str],
    window_size: int = 7,
    *,
    include_current: bool = True,
    value_column: str = "y",
) -> Column:
    """Return the mean of the last ``window_size`` values; null if any of them is missing.

    Averaging the differences from the latest value avoids floating-point error on constant values.
    """
    latest, *previous = (
        (
            F.lag(value_column, lag).over(date_ordered_window(keys))
            if lag
            else col(value_column)
        )
        for lag in (
            range(window_size) if include_current else range(1, window_size + 1)
        )
    )
    return latest + sum((value - latest for value in previous), lit(0.0)) / window_size


def value_at_day_offset(
    keys: Sequence[str], days: int, value_column: str = "y"
) -> Column:
    """Return the value exactly ``days`` calendar days later (earlier if negative), or null."""
    return aggregate_over_days(f"first(`{value_column}`)", keys, days, days)


def add_direction_label(
    series: DataFrame, keys: Sequence[str], steps: int = 5
) -> DataFrame:
    """Label whether ``y`` is higher ``steps`` rows later, dropping rows with no future value."""
    with_future = series.withColumns(
        {
            f"future_{name}": lead(name, steps).over(date_ordered_window(keys))
            for name in ("ds", "y")
        }
    )
    difference = col("future_y") - col("y")
    return with_future.filter(col("future_y").isNotNull()).withColumns(
        {"difference": difference, "rise": is_rise(difference)}
    )


def head_tail(series: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows of each series, labelled head or tail in ``side``."""
    numbered = series.withColumns(
        {"row_no": row_position(keys), "n_rows": series_length(keys)}
    )
    is_head = col("row_no") < n
    is_tail = col("row_no") >= col("n_rows") - n
    sides = array_compact(array(when(is_head, "head"), when(is_tail, "tail")))
    return numbered.filter(is_head | is_tail).withColumn("side", explode(sides))
