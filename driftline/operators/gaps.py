"""Calendar alignment and gap filling for time series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    lead,
    mode,
    percentile,
    posexplode,
    regr_avgx,
    regr_slope,
    row_number,
    sequence,
    size,
    sort_array,
    unix_date,
    when,
)

from driftline.operators.windows import date_ordered_window
from driftline.runtime import repartition_by_keys


def build_calendar(df: DataFrame) -> DataFrame:
    """Return the distinct ``ds`` values with a 0-based ``day_no`` and the total count ``n_days``.

    The calendar has one row per date, so it stays small regardless of the size of ``df``.
    """
    days = df.select("ds").distinct().agg(sort_array(collect_list("ds")).alias("days"))
    days_with_count = days.select("days", size("days").alias("n_days"))
    return days_with_count.select(posexplode("days").alias("day_no", "ds"), "n_days")


def align_to_calendar(
    series: DataFrame,
    keys: Sequence[str],
    *,
    extend: bool = True,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Return one row per series and calendar day, with the previous and next observations.

    The calendar is the distinct ``ds`` of ``calendar``, which defaults to ``series``. If ``extend``
    is false, each series only spans its own first to last value. The result has ``observed``;
    ``y``, null in gaps; ``prev_ds`` and ``prev_y``, on or before the day; ``next_ds`` and
    ``next_y``, after it; and ``progress``, the elapsed fraction of the calendar rows between the
    two. Other columns are copied from the adjacent observation.

    Each observation is exploded over the gap that follows it, avoiding a key-by-day cross join.
    """
    days = broadcast(build_calendar(series if calendar is None else calendar))
    other_cols = [name for name in series.columns if name not in (*keys, "ds", "y")]
    window = date_ordered_window(keys)
    observed = repartition_by_keys(series.filter(col("y").isNotNull()), keys).join(
        days, "ds"
    )
    observed = observed.select(
        *keys,
        *other_cols,
        "n_days",
        (row_number().over(window) == 1).alias("is_first"),
        *[col(name).alias(f"own_{name}") for name in ("day_no", "ds", "y")],
        *[
            lead(name).over(window).alias(f"lead_{name}")
            for name in ("day_no", "ds", "y")
        ],
    )
    obs_day = col("own_day_no")
    lead_day = col("lead_day_no")
    day = col("day_no")
    first_day = when(col("is_first"), 0).otherwise(obs_day) if extend else obs_day
    last_day = coalesce(lead_day - 1, col("n_days") - 1 if extend else obs_day)
    exploded = observed.withColumn("day_no", explode(sequence(first_day, last_day)))
    return exploded.join(days, "day_no").select(
        *keys,
        "ds",
        (day == obs_day).alias("observed"),
        when(day == obs_day, col("own_y")).alias("y"),
        *[
            when(day >= obs_day, col(f"own_{name}")).alias(f"prev_{name}")
            for name in ("ds", "y")
        ],
        *[
            when(day < obs_day, col(f"own_{name}"))
            .otherwise(col(f"lead_{name}"))
            .alias(f"next_{name}")
            for name in ("ds", "y")
        ],
        when(day >= obs_day, (day - obs_day) / (lead_day - obs_day)).alias("progress"),
        *other_cols,
    )


def forward_fill(aligned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Carry the last value forward, recording its date as ``source_ds``. Never looks ahead."""
    return aligned.select(
        *keys,
        "ds",
        "observed",
        col("prev_y").alias("y"),
        col("prev_ds").alias("source_ds"),
    )


def interpolate(aligned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill linearly by row position. Leading gaps stay null; trailing gaps are forward-filled."""
    linear_y = col("prev_y") + (col("next_y") - col("prev_y")) * col("progress")
    return aligned.select(
        *keys, "ds", "observed", coalesce("y", linear_y, "prev_y").alias("y")
    )


def compute_statistical_imputations(
    series: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Impute each missing day with its series' mean, median and mode (the smallest on ties)."""
    series_window = Window.partitionBy(*keys)
    imputed = align_to_calendar(series, keys).select(
        *keys,
        "ds",
        "observed",
        avg("y").over(series_window).alias("by_mean"),
        percentile("y", 0.5).over(series_window).alias("by_median"),
        # Adding zero normalises -0.0 to 0.0, so both count as the same value.
        mode(col("y") + 0.0, deterministic=True).over(series_window).alias("by_mode"),
    )
    return imputed.filter(~col("observed")).drop("observed")


def compute_temporal_imputations(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Impute each missing day by backward fill, nearest value in days, and least-squares line."""
    day = unix_date("ds")
    series_window = Window.partitionBy(*keys)
    slope = regr_slope("y", day).over(series_window)
    mean_day = regr_avgx("y", day).over(series_window)
    next_is_nearer = datediff("next_ds", "ds") < datediff("ds", "prev_ds")
    nearest = when(next_is_nearer, col("next_y")).otherwise(
        coalesce("prev_y", "next_y")
    )
    imputed = align_to_calendar(series, keys).select(
        *keys,
        "ds",
        "observed",
        col("next_y").alias("by_next"),
        nearest.alias("by_nearest"),
        (avg("y").over(series_window) + slope * (day - mean_day)).alias("by_line"),
    )
    return imputed.filter(~col("observed")).drop("observed")


def count_gaps(
    filled: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count the ``n_missing`` calendar days in each series' date range, plus any ``extra_aggs``."""
    grouped = filled.join(broadcast(build_calendar(filled)), "ds").groupBy(*keys)
    n_missing = F.max("day_no") - F.min("day_no") + 1 - count("y")
    return grouped.agg(n_missing.alias("n_missing"), *extra_aggs)


def pivot_to_wide(series: DataFrame, key: str, columns: Mapping[str, str]) -> DataFrame:
    """Pivot the series named in ``columns`` to one column each, over the union of their dates."""
    selected = series.filter(col(key).isin(*columns))
    return selected.groupBy("ds").agg(
        *[
            F.max(when(col(key) == k, col("y"))).alias(name)
            for k, name in columns.items()
        ]
    )
