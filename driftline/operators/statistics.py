"""Column profiles, summary statistics, histograms and correlations, each computed in one pass."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    inline,
    isnan,
    least,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    regr_count,
    stack,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from driftline.functions.numeric import pearson, sample_std

# Default percentiles for summarizing a distribution of errors or returns.
PERCENTILES = (5, 25, 50, 75, 95)


def _is_missing(field: StructField) -> Column:
    value = col(f"`{field.name.replace('`', '``')}`")
    can_be_nan = isinstance(field.dataType, DoubleType | FloatType)
    return value.isNull() | isnan(value) if can_be_nan else value.isNull()


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count and missing-value (null or NaN) statistics."""
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString().removesuffix("_ntz")).alias("data_type"),
            count("*").alias("n_rows"),
            count_if(~_is_missing(field)).alias("n_present"),
        )
        for field in df.schema
    ]
    n_missing = col("n_rows") - col("n_present")
    profile = df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
    return profile.withColumns(
        {"missing_share": try_divide(n_missing, "n_rows"), "any_missing": n_missing > 0}
    )


def find_rows_with_missing(df: DataFrame) -> DataFrame:
    """Return the rows with missing values, listing the affected columns in ``missing_columns``."""
    missing_columns = concat_ws(
        ",", *[when(_is_missing(field), field.name) for field in df.schema]
    )
    return df.withColumn("missing_columns", missing_columns).filter(
        col("missing_columns") != ""
    )


def unpack_percentiles(values: Column, percents: Sequence[int]) -> list[Column]:
    """Unpack an array of percentiles into the columns ``p05``, ``p25``, etc."""
    return [values[i].alias(f"p{percent:02d}") for i, percent in enumerate(percents)]


def exact_percentiles(
    value: Column | str, percents: Sequence[int] = PERCENTILES
) -> list[Column]:
    """Return linearly interpolated percentile aggregates, for bounded groups such as one series."""
    return unpack_percentiles(percentile(value, [p / 100 for p in percents]), percents)


def approx_percentiles(
    value: Column | str,
    percents: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0005,
) -> list[Column]:
    """Return approximate percentile aggregates from a mergeable sketch, for groups of any size."""
    sketch = percentile_approx(value, [p / 100 for p in percents], int(1 / rank_error))
    return unpack_percentiles(sketch, percents)


def describe(
    series: DataFrame, keys: Sequence[str], value_column: str = "y"
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per series."""
    return series.groupBy(*keys).agg(
        count(value_column).alias("n"),
        avg(value_column).alias(f"mean_{value_column}"),
        sample_std(value_column).alias(f"std_{value_column}"),
        F.min(value_column).alias(f"min_{value_column}"),
        *exact_percentiles(value_column, (25, 50, 75)),
        F.max(value_column).alias(f"max_{value_column}"),
    )


def compute_histogram(
    series: DataFrame, keys: Sequence[str], value: Column, bins: int = 30
) -> DataFrame:
    """Count the values of each series in equal-width bins, including empty bins.

    The maximum falls into the last bin. A constant series has its range padded by 0.5 on each side.
    """
    series_window = Window.partitionBy(*keys)
    low = F.min("value").over(series_window)
    high = F.max("value").over(series_window)
    margin = when(low == high, 0.5).otherwise(0.0)
    with_bounds = (
        series.select(*keys, value.alias("value"))
        .filter(col("value").isNotNull())
        .withColumns({"range_low": low - margin, "range_high": high + margin})
    )
    range_width = col("range_high") - col("range_low")
    bin_index = floor(try_divide(col("value") - col("range_low"), range_width) * bins)
    counts = (
        with_bounds.withColumn("bin", least(bin_index, lit(bins - 1)))
        .groupBy(*keys, "range_low", "range_high")
        .agg(array(*[count_if(col("bin") == i) for i in range(bins)]).alias("counts"))
    )
    exploded = counts.select("*", posexplode("counts").alias("bin", "n"))
    return exploded.select(*keys, "bin", "range_low", "range_high", "n")


def compute_correlation_matrix(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each group's upper-triangle correlations as ``col_a, col_b, n, correlation``.

    Each pair uses the ``n`` rows where both columns are non-null. ``extra_aggs`` are additional
    per-group aggregates, computed in the same pass.

    Column pairs are unpivoted into rows before aggregating. In wide format the aggregation would
    be too large for code generation and several times slower.
    """
    pairs = list(combinations(columns, 2))
    stack_args = [arg for i, (a, b) in enumerate(pairs) for arg in (lit(i), a, b)]
    unpivoted = df.select(
        "*", stack(lit(len(pairs)), *stack_args).alias("_pair", "_a", "_b")
    )
    a, b = col("_a"), col("_b")
    pair_stats = unpivoted.groupBy(*keys, "_pair").agg(
        *extra_aggs, regr_count(a, b).alias("n"), pearson(a, b).alias("correlation")
    )
    pair_names = lit(list(map(list, pairs)))[col("_pair")]
    metric_columns = pair_stats.columns[len(keys) + 1 :]
    return pair_stats.select(
        *keys,
        pair_names[0].alias("col_a"),
        pair_names[1].alias("col_b"),
        *metric_columns,
    )
