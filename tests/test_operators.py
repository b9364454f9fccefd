"""Tests for expressions and operators on small inputs, against plain Python, NumPy and pandas."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from driftline.functions.dates import add_weekdays
from driftline.functions.labels import encode_sentiment, parse_labels
from driftline.operators import gaps, splits, windows
from driftline.operators.joins import salted_join
from driftline.operators.keywords import match_keywords
from driftline.operators.ranking import HashQuantileSelector, with_position
from driftline.plans import quotes
from driftline.runtime import create_local_df
from tests.support import assert_same_rows, collect_sorted_rows, weekdays

KEYS = ["id"]


def make_series(spark, values):
    rows = [
        ("s", *row)
        for row in zip(weekdays("2024-01-03", len(values)), values, strict=True)
    ]
    return create_local_df(spark, rows, "id string, ds date, y double")


def evaluate_column(df, expr, order_by="ds") -> list:
    return [
        row.value for row in df.withColumn("value", expr).orderBy(order_by).collect()
    ]


@pytest.fixture
def unmerged(spark):
    """A session with AQE partition coalescing and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def test_add_weekdays_matches_pandas_business_days(spark):
    rows = [
        (date(2024, 1, 1) + timedelta(day), step)
        for day in range(7)
        for step in range(1, 12)
    ]
    shifted_df = create_local_df(spark, rows, "day date, step int").withColumn(
        "later", add_weekdays(col("day"), col("step"))
    )
    assert collect_sorted_rows(shifted_df) == [
        (day, n, (day + pd.offsets.BDay(n)).date()) for day, n in rows
    ]


def test_label_expressions(spark):
    texts = ["negative", "neutral", "7,13", "", "1,", None]
    df = create_local_df(spark, list(enumerate(texts)), "id int, text string")
    assert evaluate_column(df, encode_sentiment(col("text")), "id") == [
        0,
        1,
        2,
        2,
        2,
        2,
    ]
    assert evaluate_column(df, parse_labels("text"), "id") == [
        [None],
        [None],
        [7, 13],
        [],
        [1],
        None,
    ]


def test_gaps_are_filled_by_row_position_across_a_weekend(spark):
    aligned_df = gaps.align_to_calendar(
        make_series(spark, [None, 1, None, None, 7, None]), KEYS
    )
    assert evaluate_column(gaps.interpolate(aligned_df, KEYS), col("y")) == [
        None,
        1,
        3,
        5,
        7,
        7,
    ]
    assert evaluate_column(gaps.forward_fill(aligned_df, KEYS), col("y")) == [
        None,
        1,
        1,
        1,
        7,
        7,
    ]
    assert collect_sorted_rows(
        gaps.count_gaps(aligned_df, KEYS).where("n_missing > 0")
    ) == [("s", 4)]


def test_window_functions_handle_zeros_and_nulls(spark):
    series = make_series(spark, [0, 1, 0, 0])
    assert evaluate_column(series, windows.pct_change(KEYS)) == [None, None, -1, None]
    series = make_series(spark, [1, 2, 3, None, 5, 6, 7])
    assert evaluate_column(series, windows.rolling_mean(KEYS, 3)) == [
        None,
        None,
        2,
        None,
        None,
        None,
        6,
    ]


@pytest.mark.parametrize("bounds", [(2, 4), (-5, -1), (-20, -6), (3, None)])
def test_in_slice_matches_python_slicing(spark, bounds):
    mask = evaluate_column(
        make_series(spark, range(7)), windows.in_slice(KEYS, *bounds)
    )
    assert list(np.flatnonzero(mask)) == list(range(7)[slice(*bounds)])


def test_split_by_ratio_uses_double_arithmetic(spark):
    split_df = splits.split_by_ratio(make_series(spark, range(90)), KEYS)
    assert (
        evaluate_column(split_df, col("split_name")) == ["train"] * 62 + ["test"] * 28
    )


def test_split_by_dates_rejects_overlapping_periods(spark):
    with pytest.raises(ValueError, match="must end before"):
        splits.split_by_dates(
            make_series(spark, [1]),
            ("2024-01-01", "2024-02-01"),
            ("2024-02-01", "2024-03-01"),
        )


@pytest.mark.parametrize(
    ("n", "sizes"), [(1, [1]), (10, [1, 2, 7]), (2264, [227, 453, 1584])]
)
def test_shuffled_split_sizes(spark, n, sizes):
    counts = splits.split_shuffled(spark.range(n), "id").groupBy("split_name").count()
    assert evaluate_column(counts, col("count"), "split_name") == sizes


def test_shuffled_split_depends_on_seed_not_row_position(spark):
    def get_train_mask(seed: int, n_partitions: int) -> np.ndarray:
        split_df = splits.split_shuffled(
            spark.range(0, 5000, 1, n_partitions), "id", seed
        )
        return np.array(evaluate_column(split_df, splits.in_split("train"), "id"))

    train_mask = get_train_mask(0, 1)
    assert (train_mask == get_train_mask(0, 7)).all()
    for uncorrelated in (np.arange(5000), np.roll(train_mask, 1), get_train_mask(1, 1)):
        assert abs(np.corrcoef(train_mask, uncorrelated)[0, 1]) < 0.05


def test_hash_quantile_selector_resolves_adjacent_keys(spark):
    selector = HashQuantileSelector(spark.range(-300, 30_000), col("id"))
    assert [selector.key_at(position) for position in (0, 299, 417, 20_300)] == [
        -300,
        -1,
        117,
        20_000,
    ]


def test_positions_are_contiguous_across_partitions(unmerged):
    indexed_df = with_position(
        unmerged.range(0, 3000, 3).orderBy(F.hash("id")), ["id"], "position"
    )
    assert len(indexed_df.inputFiles()) > 1
    assert collect_sorted_rows(indexed_df) == [(i, 3 * i) for i in range(1000)]


@pytest.mark.parametrize("how", ["inner", "left", "right"])
@pytest.mark.parametrize("spread_by", ["id", "key"])
def test_salted_join_matches_unsalted_join(spark, how, spread_by):
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 20)
    skewed_df = spark.range(600).withColumn("key", join_key)
    right_rows = [(0, "a"), (0, "b"), (1, "c"), (99, "unmatched"), (None, "null")]
    right_df = create_local_df(spark, right_rows, "key bigint, name string")
    joined_df = salted_join(
        skewed_df, right_df, ["key"], how, spread_by=[spread_by], min_rows_per_salt=20
    )
    assert_same_rows(joined_df, skewed_df.join(right_df, "key", how))


@pytest.mark.parametrize("hot", [0, None])
def test_salted_join_distributes_hot_key_across_partitions(unmerged, hot):
    join_key = when(col("id") % 2 == 0, hot).otherwise(col("id"))
    skewed_df = unmerged.range(8000).withColumn("key", join_key)
    right_df = unmerged.range(8000).toDF("key")
    joined_df = salted_join(
        skewed_df, right_df, ["key"], "left", spread_by=["id"], min_rows_per_salt=20
    )
    partition_sizes = dict(joined_df.groupBy(spark_partition_id()).count().collect())
    assert max(partition_sizes.values()) < 2000


@pytest.mark.parametrize("limit", [0, 10_000], ids=["joined", "broadcast"])
def test_keywords_match_as_substrings(spark, limit):
    texts = ["abcabc", "xbcd", "ABC", "a.c\nb", "🙂é🙂", "", None]
    keywords = ["abc", "bcd", "b", "b", "a.c", "c\nb", "é🙂", "", "abcabcabc"]
    keyword_rows = [(keyword, str(i)) for i, keyword in enumerate(keywords)]
    matched_df = match_keywords(
        create_local_df(spark, list(enumerate(texts)), "id int, txt string"),
        create_local_df(spark, keyword_rows, "keyword string, owner string"),
        text_id="id",
        keyword_id="owner",
        max_broadcast_characters=limit,
    )
    assert collect_sorted_rows(matched_df) == [
        (i, text, str(j))
        for i, text in enumerate(texts)
        for j, keyword in enumerate(keywords)
        if keyword and text and keyword in text
    ]


def test_load_daily_closes_filters_by_ticker_and_exclusive_end_date(awkward, tmp_path):
    options = {
        "tickers": ["BACK=X", "VOID=X"],
        "start": "2024-01-02",
        "end": "2024-01-03",
    }
    closes_df = quotes.load_daily_closes(
        awkward.spark, awkward.input_dir, str(tmp_path), **options
    )
    assert collect_sorted_rows(closes_df) == [
        ("BACK=X", date(2024, 1, 2), "back_close", 1.0)
    ]
    missing_df = awkward.spark.read.parquet(str(tmp_path / "missing_closes"))
    assert collect_sorted_rows(missing_df) == [("VOID=X", date(2024, 1, 2), 1)]
