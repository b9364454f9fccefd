"""Train/test/dev split strategies. Each adds a ``split_name`` column."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, floor, lead, lit, when, xxhash64

from driftline.operators.gaps import build_calendar
from driftline.operators.ranking import HashQuantileSelector
from driftline.operators.windows import date_ordered_window, row_position, series_length
from driftline.runtime import run_concurrently

# Fraction of all rows used for training, and fraction of the remaining rows used for testing.
TRAIN_FRACTION = 0.7
TEST_FRACTION_OF_HOLDOUT = 2 / 3

DateRange = tuple[str, str]


def in_split(*names: str) -> Column:
    """Return whether the row belongs to one of the named splits."""
    return col("split_name").isin(*names)


def is_last_train_row(keys: Sequence[str]) -> Column:
    """Return whether the row is the last training row of its series and precedes a test row."""
    return in_split("train") & lead(in_split("test")).over(date_ordered_window(keys))


def split_by_ratio(
    series: DataFrame, keys: Sequence[str], ratio: float = TRAIN_FRACTION
) -> DataFrame:
    """Assign the first ``floor(n * ratio)`` rows of each series to train and the rest to test."""
    is_train = row_position(keys) < floor(series_length(keys) * ratio)
    return series.withColumn("split_name", when(is_train, "train").otherwise("test"))


def split_by_dates(series: DataFrame, train: DateRange, test: DateRange) -> DataFrame:
    """Split by two inclusive date ranges, dropping rows outside both."""
    if date.fromisoformat(train[1]) >= date.fromisoformat(test[0]):
        raise ValueError("the training period must end before the test period begins")
    is_train = col("ds").between(*train)
    is_test = col("ds").between(*test)
    split_name = when(is_train, "train").otherwise("test")
    return series.filter(is_train | is_test).withColumn("split_name", split_name)


def shuffle_key(id_column: str, seed: int) -> Column:
    """Return a deterministic pseudorandom sort key. Distinct 64-bit IDs never collide per seed."""
    return xxhash64(lit(seed), id_column)


def split_shuffled(df: DataFrame, id_column: str, seed: int = 0) -> DataFrame:
    """Randomly split into 70% train, 20% test and 10% dev, with exact sizes.

    Assignment depends only on the IDs and the seed. Rows are not repartitioned: the two thresholds
    are computed from the IDs alone in a few passes, so ``df`` should be cheap to scan.
    """
    key = shuffle_key(id_column, seed)
    selector = HashQuantileSelector(df, key)
    if selector.size == 0:
        return df.withColumn("split_name", lit("dev"))
    n_train = int(selector.size * TRAIN_FRACTION)
    n_test = int((selector.size - n_train) * TEST_FRACTION_OF_HOLDOUT)
    threshold_lookups = [
        partial(selector.key_at, position) for position in (n_train, n_train + n_test)
    ]
    return df.withColumn(
        "split_name",
        _assign_split_name(key, *run_concurrently(df.sparkSession, *threshold_lookups)),
    )


def split_by_day(df: DataFrame, date_column: str) -> DataFrame:
    """Split chronologically by distinct day, so that no day appears in more than one split."""
    n_train = floor(col("n_days") * TRAIN_FRACTION)
    n_test = floor((col("n_days") - n_train) * TEST_FRACTION_OF_HOLDOUT)
    day_splits = build_calendar(df.select(col(date_column).alias("ds"))).select(
        col("ds").alias(date_column),
        _assign_split_name(col("day_no"), n_train, n_train + n_test).alias(
            "split_name"
        ),
    )
    return df.join(broadcast(day_splits), date_column).select(*df.columns, "split_name")


def _assign_split_name(
    key: Column, test_start: Column | int, dev_start: Column | int
) -> Column:
    return (
        when(key < test_start, "train").when(key < dev_start, "test").otherwise("dev")
    )
