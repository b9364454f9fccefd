"""Expressions over labels and scores.

Targets and scores are arrays with one entry per category, in the order of the category list.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_max,
    array_position,
    array_remove,
    coalesce,
    get,
    lit,
    nullifzero,
    split,
    transform,
    when,
    zip_with,
)

from driftline.runtime import array_literal

# Sentiment and price direction labels. Each label is encoded as its index.
SENTIMENTS = ("negative", "neutral", "positive")
DIRECTIONS = ("fall", "rise")

# Minimum score for a label to be predicted.
THRESHOLD = 0.5


def label_array(labels: Sequence[str]) -> Column:
    """Return the label names as an array literal."""
    return array_literal(labels, "string")


def encode_sentiment(label: Column, default: int = 2) -> Column:
    """Encode a sentiment label as its index, using ``default`` for null or unrecognised labels."""
    position = nullifzero(array_position(label_array(SENTIMENTS), label))
    return coalesce(position - 1, lit(default)).cast("int")


def parse_labels(text: Column | str) -> Column:
    """Parse ``"7,13"`` into ``[7, 13]``. Empty items are skipped; other non-numbers become null."""
    items = array_remove(split(text, ","), "")
    return transform(
        items, lambda item: when(~item.rlike("[^0-9]"), item.try_cast("bigint"))
    )


def multi_hot(labels: Column | str, category_ids: Sequence[int]) -> Column:
    """Multi-hot encode ``labels``: 1 for each category that is present and 0 for the others."""
    categories = array_literal(category_ids, "bigint")
    return transform(
        categories, lambda category: array_contains(labels, category).cast("int")
    )


def score_columns(scores: Column, labels: Sequence[str]) -> list[Column]:
    """Expand a score array into one ``score_<label>`` column per label."""
    return [scores[i].alias(f"score_{label}") for i, label in enumerate(labels)]


def argmax(scores: Column | str) -> Column:
    """Return the 0-based index of the highest score, or the first such index on a tie."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def top_label(scores: Column | str, labels: Sequence[str]) -> Column:
    """Return the label with the highest score, or the first such label on a tie."""
    return get(label_array(labels), argmax(scores))


def labels_meeting_threshold(
    scores: Column | str, labels: Sequence[str], threshold: float = THRESHOLD
) -> Column:
    """Return the labels whose score is at least ``threshold``, in category order."""
    selected = zip_with(
        scores, label_array(labels), lambda s, name: when(s >= threshold, name)
    )
    return array_compact(selected)
