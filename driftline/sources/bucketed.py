"""Bucketed, sorted Parquet tables that support shuffle-free operations on the bucket keys.

Spark reads bucketing metadata from the catalog, but an in-memory catalog is lost when its session
ends. The layout is therefore also saved with the data, so later sessions can register the table.
"""

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from driftline.runtime import BUCKETS_TAG
from driftline.sources import files

_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class Layout:
    """Storage layout of a bucketed table.

    Attributes:
        schema: Table schema as a DDL string.
        keys: Bucketing columns. Rows with equal keys go to the same one of the ``n_buckets`` files.
        order: Columns by which the rows of each key are sorted.
        source: Fingerprint of the source data, used to detect a stale table.
    """

    schema: str
    keys: Sequence[str]
    order: Sequence[str]
    n_buckets: int
    source: str = ""

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> "Layout | None":
        """Return the layout of the table at ``path``, or None if it is missing or incomplete."""
        if not files.exists(spark, layout_path := f"{path}/{_LAYOUT_FILE}"):
            return None
        return cls(**json.loads(files.read_text(spark, layout_path)))


def write_bucketed(df: DataFrame, layout: Layout, path: str) -> None:
    """Write one sorted file per bucket, then the layout file, which marks the table as complete."""
    spark = df.sparkSession
    table_name = f"driftline_{uuid.uuid4().hex}"
    writer = df.repartition(layout.n_buckets, *layout.keys).write
    writer = writer.bucketBy(layout.n_buckets, *layout.keys).sortBy(
        *layout.keys, *layout.order
    )
    writer.saveAsTable(table_name, "parquet", path=files.qualify_path(spark, path))
    # The table is external, so this drops the catalog entry and keeps the data files.
    spark.sql(f"DROP TABLE {table_name}")
    files.write_text(spark, f"{path}/{_LAYOUT_FILE}", json.dumps(asdict(layout)))


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Register the data at ``path`` as an external table in the session catalog and read it.

    Window functions, aggregations and model fits on the bucket keys then run without a shuffle,
    and filters on the key benefit from bucket pruning.
    """
    layout = Layout.find(spark, path)
    location = files.qualify_path(spark, path)
    if layout is None:
        raise ValueError(f"{path} does not hold a complete bucketed table")
    bucket_cols, sort_cols = (
        ", ".join(f"`{c}`" for c in cols) for cols in (layout.keys, layout.order)
    )
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    table_ddl = f"""({layout.schema}) USING parquet
        CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}, {sort_cols}) INTO {layout.n_buckets:d} BUCKETS
        LOCATION '{escaped_location}'"""
    table_name = f"driftline_{hashlib.sha256(table_ddl.encode()).hexdigest()[:16]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
    spark.catalog.refreshTable(table_name)
    df = spark.table(table_name)
    for key in layout.keys:
        df = df.withMetadata(key, {BUCKETS_TAG: layout.n_buckets})
    return df
