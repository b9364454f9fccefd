"""Classify headline sentiment and aggregate it into a daily signal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if

from driftline.functions.labels import SENTIMENTS, score_columns, top_label, argmax
from driftline.text.classifier import Classifier


def label_sentiment(headlines_df: DataFrame, model: Classifier) -> DataFrame:
    """Add a score column per sentiment, and the top label as ``sentiment`` and ``sentiment_id``."""
    if model.labels != SENTIMENTS:
        raise ValueError(
            f"a sentiment model has the labels {SENTIMENTS}, not {model.labels}"
        )
    return model.score_texts(headlines_df).select(
        *headlines_df.columns,
        *score_columns(col("scores"), SENTIMENTS),
        top_label("scores", SENTIMENTS).alias("sentiment"),
        argmax("scores").alias("sentiment_id"),
    )


def daily_sentiment(labelled_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count headlines by label and average ``sentiment_id`` (0 to 2) per key and ``news_date``.

    Aggregating to one row per day first avoids fan-out when joining to a time series.
    """
    sentiment_id = col("sentiment_id")
    return labelled_df.groupBy(*keys, "news_date").agg(
        F.count("*").alias("n_headlines"),
        *[
            count_if(sentiment_id == i).alias(f"n_{name}")
            for i, name in enumerate(SENTIMENTS)
        ],
        avg(sentiment_id).alias("sentiment"),
    )


def merge_daily_sentiment(daily_df: DataFrame) -> DataFrame:
    """Merge partial :func:`daily_sentiment` aggregates over disjoint headlines of the same day."""
    counts = {f"n_{name}": F.sum(f"n_{name}") for name in ("headlines", *SENTIMENTS)}
    sentiment_sum = sum(i * counts[f"n_{name}"] for i, name in enumerate(SENTIMENTS))
    return daily_df.groupBy("news_date").agg(
        *[count.alias(name) for name, count in counts.items()],
        (sentiment_sum / counts["n_headlines"]).alias("sentiment"),
    )


def sentiment_variance() -> Column:
    """Compute the variance of ``sentiment_id`` from the counts in a :func:`daily_sentiment` row."""
    squared_deviations = [
        col(f"n_{name}") * (i - col("sentiment")) ** 2
        for i, name in enumerate(SENTIMENTS)
    ]
    return sum(squared_deviations) / col("n_headlines")
