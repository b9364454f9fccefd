"""Generate backtest cutoffs at regular calendar intervals and compute their fold sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from driftline.functions.dates import is_weekday
from driftline.operators.windows import (
    date_ordered_window,
    expanding_window,
    aggregate_over_days,
    row_position,
    full_series_window,
)


def mark_calendar_cutoffs(
    series: DataFrame,
    keys: Sequence[str],
    *,
    initial_days: int,
    horizon_days: int,
    period_days: int = 1,
    latest: int | None = None,
) -> DataFrame:
    """Set ``is_cutoff`` every ``period_days``, counting back from the last possible cutoff.

    A cutoff requires ``initial_days`` of history before it and a full horizon with at least one row
    after it. ``latest`` keeps only that many of the most recent cutoffs. A cutoff on a date missing
    from the series is inserted as a row with a null ``y``. ``n_train`` and ``train_end`` give the
    row count and last date of the training data as of each day.
    """
    if min(horizon_days, period_days) < 1:
        raise ValueError("the horizon and the period must be at least one day")
    window = date_ordered_window(keys)
    day = col("ds")
    bounds_df = series.select(
        *keys,
        "y",
        day.alias("train_end"),
        (row_position(keys) + 1).alias("n_train"),
        lead("ds").over(window).alias("next_ds"),
        date_add(F.min("ds").over(full_series_window(keys)), initial_days).alias(
            "earliest"
        ),
        date_sub(F.max("ds").over(full_series_window(keys)), horizon_days).alias(
            "final"
        ),
    )
    # A missing date can only be a cutoff if it is within one horizon of the next row.
    n_missing = zeroifnull(datediff("next_ds", "train_end") - 1)
    day_offsets = explode(sequence(lit(0), least(n_missing, lit(horizon_days))))
    is_original_row = col("back") == 0
    missing_day = date_sub("next_ds", "back")
    is_cutoff = (
        day.between(col("earliest"), col("final"))
        & (datediff("next_ds", day) <= horizon_days)
        & (datediff("final", day) % period_days == 0)
    )
    marked_df = (
        bounds_df.withColumn("back", day_offsets)
        .withColumn(
            "ds", when(is_original_row, col("train_end")).otherwise(missing_day)
        )
        .withColumns({"is_cutoff": is_cutoff, "y": when(is_original_row, col("y"))})
        .filter(col("is_cutoff") | is_original_row)
    )
    if latest is not None:
        cutoff_count = count_if("is_cutoff")
        n_later_cutoffs = cutoff_count.over(
            full_series_window(keys)
        ) - cutoff_count.over(expanding_window(keys))
        marked_df = marked_df.withColumn(
            "is_cutoff", col("is_cutoff") & (n_later_cutoffs < latest)
        )
    return marked_df.select(*keys, "ds", "y", "is_cutoff", "n_train", "train_end")


def add_final_cutoff(
    marked_df: DataFrame, keys: Sequence[str], horizon_days: int
) -> DataFrame:
    """Mark each series' last day as a cutoff and append its horizon's weekdays as ``is_future``."""
    is_last = col("ds") == F.max("ds").over(full_series_window(keys))
    days_ahead = col("_ahead")
    max_days_ahead = when(col("_is_last"), horizon_days).otherwise(0)
    output_cols = {
        "ds": date_add("ds", days_ahead),
        "y": when(days_ahead == 0, col("y")),
        "is_cutoff": (days_ahead == 0) & (col("_is_last") | col("is_cutoff")),
        "is_future": days_ahead > 0,
    }
    extended_df = marked_df.withColumn("_is_last", is_last)
    extended_df = extended_df.withColumn(
        "_ahead", explode(sequence(lit(0), max_days_ahead))
    )
    return (
        extended_df.withColumns(output_cols)
        .filter((days_ahead == 0) | is_weekday("ds"))
        .select(*keys, *output_cols)
    )


def describe_folds(
    marked_df: DataFrame, keys: Sequence[str], horizon_days: int
) -> DataFrame:
    """Return the train and test sizes of each fold from :func:`mark_calendar_cutoffs`.

    Uses a sliding window frame to avoid a range join.
    """
    test_aggregates = {"n_test": "count(y)", "test_mean": "avg(y)"}
    stats_df = marked_df.withColumns(
        {
            name: aggregate_over_days(aggregate, keys, 1, horizon_days)
            for name, aggregate in test_aggregates.items()
        }
    )
    folds_df = stats_df.filter("is_cutoff").withColumnsRenamed(
        {"ds": "cutoff", "y": "y_cutoff"}
    )
    return folds_df.select(
        *keys, "cutoff", "n_train", "train_end", *test_aggregates, "y_cutoff"
    )
