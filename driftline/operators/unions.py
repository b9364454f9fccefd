"""DataFrame union helpers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def stack(frames: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames by name, keeping duplicates, with each one's key in a leading column."""
    labelled = [
        df.select(lit(key).alias(label_column), "*") for key, df in frames.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
