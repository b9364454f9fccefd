"""Parse labelled lines into documents.

A *document* has an id, a ``split_name``, ``tokens`` and multi-hot ``targets`` (one per category).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    explode,
    get,
    lit,
    size,
    split,
    when,
)

from driftline.functions.labels import encode_sentiment, multi_hot, parse_labels
from driftline.functions.strings import first_token, split_at_last
from driftline.functions.tokens import tokenize
from driftline.operators.joins import salted_join
from driftline.operators.ranking import assign_ids
from driftline.operators.splits import split_shuffled
from driftline.runtime import array_literal

# Validate labels against an array literal up to this many categories; above that, use a join.
MAX_LISTED_CATEGORIES = 10_000

SPLIT_FILE_SUFFIX = ".tsv"


@dataclass(frozen=True)
class Categories:
    """A task's ordered labels: the ids used in labelled lines and the corresponding names."""

    ids: tuple[int, ...]
    names: tuple[str, ...]

    @classmethod
    def from_names(cls, names: Sequence[str]) -> "Categories":
        """Create categories using each name's index as its id."""
        return cls(tuple(range(len(names))), tuple(names))

    @classmethod
    def from_table(cls, df: DataFrame) -> "Categories":
        """Create categories from a DataFrame with ``line_no`` and ``label_name`` columns.

        Collects one row per category, which is only the length of one document's ``targets``.
        """
        rows = sorted(df.select("line_no", "label_name").collect())
        return cls(
            tuple(row.line_no for row in rows), tuple(row.label_name for row in rows)
        )


def parse_phrases(
    lines: DataFrame, separator: str = "@"
) -> tuple[DataFrame, DataFrame]:
    """Split ``text@label`` lines at the last separator without trimming whitespace.

    Returns the parsed phrases, with ``txt``, ``raw_label`` and ``sentiment_id``, and the rejected
    non-blank lines, with a ``reason``.
    """
    text, label = split_at_last(col("line_text"), separator)
    reason = when(label.isNull(), "no separator").when(text == "", "no text")
    phrases = lines.filter(reason.isNull()).select(
        "line_id",
        text.alias("txt"),
        label.alias("raw_label"),
        encode_sentiment(label).alias("sentiment_id"),
    )
    rejected = lines.filter(reason.isNotNull() & (first_token("line_text") != ""))
    return phrases, rejected.withColumn("reason", reason)


def parse_labelled_lines(
    lines: DataFrame, categories: Categories
) -> tuple[DataFrame, DataFrame]:
    """Parse unquoted, tab-separated lines of text, labels and id into documents.

    Only lines from ``.tsv`` files are parsed, and the file stem becomes the split name. Returns the
    documents, and the rejected lines with a ``reason``.
    """
    valid, rejected = _split_fields(lines, _has_unknown_label(categories.ids))
    return to_documents(valid, categories), rejected


def tokenise_labelled_lines(
    lines: DataFrame, categories: DataFrame, max_listed: int = MAX_LISTED_CATEGORIES
) -> DataFrame:
    """Parse like :func:`parse_labelled_lines`, without ``targets``, for any number of categories."""
    id_rows = categories.select("line_no").take(max_listed + 1)
    if len(id_rows) <= max_listed:
        valid, _ = _split_fields(
            lines, _has_unknown_label([row.line_no for row in id_rows])
        )
    else:
        valid, _ = _split_fields(lines, lit(False))
        line_labels = valid.select(
            "line_id", explode(parse_labels("labels")).alias("line_no")
        )
        known_labels = categories.select("line_no", lit(True).alias("known"))
        joined = salted_join(
            line_labels, known_labels, ["line_no"], "left", spread_by=["line_id"]
        )
        valid = valid.join(joined.filter("known is null"), "line_id", "left_anti")
    return valid.withColumn("tokens", tokenize("txt")).drop("txt", "labels")


def _has_unknown_label(category_ids: Sequence[int]) -> Column:
    labels = parse_labels(get(split("line_text", "\t"), 1))
    return size(array_except(labels, array_literal(category_ids, "bigint"))) > 0


def _split_fields(
    lines: DataFrame, has_unknown_label: Column
) -> tuple[DataFrame, DataFrame]:
    stem, _ = split_at_last(col("file_name"), SPLIT_FILE_SUFFIX)
    fields = split("line_text", "\t")
    malformed_reason = when(size(fields) != 3, "not three fields")
    reason = malformed_reason.when(has_unknown_label, "unknown label")
    tsv_lines = lines.filter(col("file_name").endswith(SPLIT_FILE_SUFFIX))
    valid = tsv_lines.filter(reason.isNull()).select(
        "line_id",
        stem.alias("split_name"),
        fields[2].alias("text_id"),
        fields[0].alias("txt"),
        fields[1].alias("labels"),
    )
    return valid, tsv_lines.withColumn("reason", reason).filter(
        col("reason").isNotNull()
    )


def to_documents(labelled: DataFrame, categories: Categories) -> DataFrame:
    """Replace ``txt`` with ``tokens`` and comma-separated ``labels`` with multi-hot ``targets``."""
    parsed = labelled.withColumn("labels", parse_labels(col("labels").cast("string")))
    return parsed.withColumns(
        {
            "tokens": tokenize("txt"),
            "targets": multi_hot("labels", categories.ids),
        }
    ).drop("txt", "labels")


def number_and_split(labelled: DataFrame, id_column: str, seed: int = 0) -> DataFrame:
    """Assign sequential text ids ordered by ``id_column``, then randomly assign splits."""
    return split_shuffled(assign_ids(labelled, [id_column]), id_column, seed)


def within_token_limit(
    max_tokens: int, splits: Sequence[str] = ("train", "dev")
) -> Column:
    """Return false for documents in ``splits`` with at least ``max_tokens`` tokens (0: no limit)."""
    too_long = col("split_name").isin(*splits) & (size("tokens") >= max_tokens)
    return ~too_long if max_tokens else lit(True)
