"""CSV and TSV I/O that round-trips quotes, line breaks, whitespace, nulls and empty strings."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, replace
from pyspark.sql.types import StructType

from driftline.runtime import run_concurrently

SPLITS = ("train", "test", "dev")

# Escape quotes by doubling them, as spreadsheets and pandas expect.
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The writer quotes a first field that starts with the comment character. Using the byte order mark
# (BOM) as that character prevents readers from stripping a BOM in the data at the start of a file.
_WRITE_OPTIONS = {**_DIALECT, "lineSep": "\n", "comment": "\ufeff"}

READ_OPTIONS = {
    **_DIALECT,
    "mode": "FAILFAST",
    # With a sentinel that matches no field, an unquoted empty field is null and a quoted one is "".
    "nullValue": uuid.uuid4().hex,
    # Accept the pandas and Arrow spellings. Spark's own spellings are still recognised.
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}


def write_csv(df: DataFrame, path: str, *, append: bool = False) -> None:
    """Write a directory of CSV files, each with a header."""
    mode = "append" if append else "errorifexists"
    df.write.options(**_WRITE_OPTIONS).csv(path, mode=mode, header=True)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    *,
    multi_line: bool = True,
    infer_types: bool = False,
) -> DataFrame:
    """Read CSV files, validating their headers against ``schema``.

    Without a schema, all columns are strings unless ``infer_types`` enables an extra pass for type
    inference. ``multi_line`` allows line breaks inside fields, but makes files non-splittable, so
    each is read by a single task.
    """
    options = {**READ_OPTIONS, "header": True, "multiLine": multi_line}
    has_unnamed_column = False
    if schema is None:
        schema = spark.read.csv(path, inferSchema=infer_types, **options).schema
        # Spark cannot validate a header that has an unnamed column, such as a leading row index.
        has_unnamed_column = any(
            name == f"_c{i}" for i, name in enumerate(schema.names)
        )
    return spark.read.csv(path, schema, enforceSchema=has_unnamed_column, **options)


def read_splittable_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Call :func:`read_csv` with splittable reads, unless a field contains a line break.

    An initial pass detects multiline fields by looking for lines with an odd number of quotes.
    """
    n_quotes = length("value") - length(replace("value", lit('"')))
    has_line_breaks = spark.read.text(path).where(n_quotes % 2 == 1).count() > 0
    return read_csv(spark, path, schema, multi_line=has_line_breaks)


def select_and_cast(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns in ``schema`` by name and cast them to their declared types."""
    fields = StructType.fromDDL(schema)
    return df.select(
        [col(field.name).cast(field.dataType).alias(field.name) for field in fields]
    )


def write_splits(corpus: DataFrame, label: str, folder: str) -> None:
    """Write ``train.tsv``, ``test.tsv`` and ``dev.tsv``: text, label and text id, with no header.

    Each is a directory of part files, so no single task has to write a whole split.
    """

    def write_split(split: str) -> None:
        split_df = corpus.where(col("split_name") == split).select(
            "txt", label, "text_id"
        )
        split_df.write.options(**_WRITE_OPTIONS).csv(f"{folder}/{split}.tsv", sep="\t")

    run_concurrently(
        corpus.sparkSession, *[partial(write_split, split) for split in SPLITS]
    )


def read_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Read the train, test and dev splits as ``txt, labels, text_id, split_name``."""
    reader = spark.read.schema("txt string, labels string, text_id string")
    # Set lineSep: with no header, a carriage return in the first text would be detected as one.
    reader = reader.options(**READ_OPTIONS, sep="\t", lineSep="\n", multiLine=True)
    train_df, test_df, dev_df = (
        reader.csv(f"{folder}/{split}.tsv").withColumn("split_name", lit(split))
        for split in SPLITS
    )
    return train_df.unionByName(test_df).unionByName(dev_df)
