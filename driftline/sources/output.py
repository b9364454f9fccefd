"""Management of a job's output directory."""

import hashlib
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from driftline.runtime import run_concurrently
from driftline.scratch import new_scratch_path
from driftline.sources import delimited, files

log = logging.getLogger(__name__)


def compute_fingerprint(
    spark: SparkSession, paths: Sequence[str], *settings: object
) -> str:
    """Return a hash that changes when ``settings`` or any file under ``paths`` changes.

    Only file paths, sizes and modification times are hashed; file contents are not read.
    """
    files_df = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    checksum_df = files_df.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    )
    return hashlib.sha256(
        repr((tuple(checksum_df.first()), settings)).encode()
    ).hexdigest()


class Output:
    """Store named outputs under one directory, which defaults to a new scratch directory.

    A rerun replaces an output only after the new one is fully written. Nothing is deleted: the
    previous output is moved to ``_replaced`` as a backup.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.folder}/{name}"

    def write(self, name: str, writer: Callable[[str], object]) -> str:
        """Call ``writer`` on an unused path, publish it as ``name``, and return the final path."""
        path = self.path(name)
        if not files.exists(self.spark, path):
            writer(path)
            return path
        timestamped_name = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        staging_path = self.path(f"_incoming/{timestamped_name}")
        backup_path = self.path(f"_replaced/{timestamped_name}")
        writer(staging_path)
        log.info("replacing %s; the earlier result is kept as %s", path, backup_path)
        files.move_path(self.spark, path, backup_path)
        files.move_path(self.spark, staging_path, path)
        return path

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and read it back."""
        path = self.write(name, partial(df.write.parquet, partitionBy=partition_by))
        return self.spark.read.schema(df.schema).parquet(path).select(df.columns)

    def tables(self, **frames: DataFrame) -> list[DataFrame]:
        """Write independent tables concurrently and read each one back."""
        return run_concurrently(
            self.spark, *[partial(self.table, *item) for item in frames.items()]
        )

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write CSV files with a header and read them back with the schema of ``df``."""
        path = self.write(name, partial(delimited.write_csv, df))
        return delimited.read_csv(self.spark, path, df.schema)

    def figures_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Like :meth:`csv`, but with splittable reads, for tables without free-text columns."""
        path = self.write(name, partial(delimited.write_csv, df))
        return delimited.read_splittable_csv(self.spark, path, df.schema)

    def json(self, name: str, df: DataFrame) -> DataFrame:
        """Write JSON Lines files and read them back."""
        path = self.write(name, partial(df.write.json, ignoreNullFields=False))
        return self.spark.read.schema(df.schema).json(path)

    def splits(self, name: str, corpus: DataFrame, label: str) -> None:
        """Write a corpus as train, test and dev TSV files."""
        self.write(name, partial(delimited.write_splits, corpus, label))

    def summary(self, name: str, metrics: Mapping[str, object]) -> None:
        """Log summary metrics and write them to ``name.json``."""
        log.info("%s: %s", name, metrics)
        text = json.dumps(metrics, indent=2)
        self.write(f"{name}.json", partial(files.write_text, self.spark, text=text))

    def stage(
        self, name: str, fingerprint: str, build_fn: Callable[[], object]
    ) -> None:
        """Call ``build_fn`` unless this stage already completed with the same ``fingerprint``.

        The completion marker is cleared first and written last, so an interrupted stage is rebuilt.
        """
        marker_path = self.path(f"_stages/{name}")
        if (
            files.exists(self.spark, marker_path)
            and files.read_text(self.spark, marker_path) == fingerprint
        ):
            log.info("reusing stage %s in %s", name, self.folder)
            return
        files.write_text(self.spark, marker_path, "")
        build_fn()
        files.write_text(self.spark, marker_path, fingerprint)
