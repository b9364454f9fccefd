"""Merge-on-read upserts on plain Parquet, for incrementally updated tables."""

import json
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from driftline.runtime import create_local_df
from driftline.sources import files

BUCKET_BYTES = 32 << 20

_VERSION_FOLDER_PATTERN = re.compile(r"([0-9]+)-since-([0-9]+)(?:-in-([0-9]+))?")


class _VersionFolder(NamedTuple):
    """A folder covering versions ``since`` through ``version``. ``n_buckets`` is a power of two."""

    version: int
    since: int
    n_buckets: int


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Concurrent writers are not supported.

    Each upsert writes only its own rows to a new version folder, and reads deduplicate by key. The
    cost of an upsert therefore scales with the batch size, not the table size. A folder is visible
    only once committed with a ``_SUCCESS`` marker, so an interrupted upsert has no effect.

    The row with the highest ``precedence`` (SQL expressions) is kept, with ties going to the latest
    upsert. Upserts are idempotent. Once there are ``max_folders`` active folders, the newer ones
    are compacted into one. The superseded folders are no longer read or listed, but not deleted.

    A folder larger than ``bucket_bytes`` is hash-partitioned on the first key column, so a lookup
    reads only the buckets it needs, regardless of table size.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    max_folders: int = 32
    bucket_bytes: int = BUCKET_BYTES

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._current_folders())

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return its rows read back from storage.

        Columns are matched by name.
        """
        active_folders = self._write(df)
        if len(active_folders) >= self.max_folders:
            self._compact(active_folders, max(len(active_folders) // 2, 2))
        elif files.size(self.spark, self._path(active_folders[0])) > self.bucket_bytes:
            self._compact(active_folders, 1)
        return self._merge(active_folders[:1])

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later upserts.

        If given, ``among`` filters the rows by semi join and must include the first key column.
        """
        return self._merge(self._current_folders(), among)

    def obsolete_folders(self) -> list[str]:
        """List superseded and uncommitted folders, safe to delete while no job uses the table."""
        return sorted(
            map(self._path, {*self._all_folders()} - {*self._current_folders()})
        )

    def _path(self, folder: _VersionFolder) -> str:
        bucket_suffix = f"-in-{folder.n_buckets}" * (folder.n_buckets > 1)
        return f"{self.path}/{folder.version:010d}-since-{folder.since:010d}{bucket_suffix}"

    def _all_folders(self) -> list[_VersionFolder]:
        matches = filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                files.list_names(self.spark, self.path),
            ),
        )
        return sorted(
            (_VersionFolder(*map(int, match.groups(1))) for match in matches),
            reverse=True,
        )

    def _recent_folders(self) -> list[_VersionFolder]:
        """Return the manifest's folders, newest first, or all folders if it is unreadable."""
        try:
            manifest = json.loads(
                files.read_text(self.spark, f"{self.path}/_manifest.json")
            )
        except (Py4JJavaError, json.JSONDecodeError):
            return self._all_folders()
        return [_VersionFolder(*entry) for entry in manifest]

    def _current_folders(self) -> list[_VersionFolder]:
        """Return the committed folders that compaction has not superseded, newest first."""
        active_folders, min_covered_version = [], math.inf
        for folder in self._recent_folders():
            marker_path = f"{self._path(folder)}/_SUCCESS"
            if folder.version < min_covered_version and files.exists(
                self.spark, marker_path
            ):
                active_folders.append(folder)
                min_covered_version = folder.since
        return active_folders

    def _bucket(self, n_buckets: int) -> Column:
        key_field = StructType.fromDDL(self.schema)[self.keys[0]]
        return pmod(
            xxhash64(col(key_field.name).cast(key_field.dataType)), lit(n_buckets)
        )

    def _scan(
        self, folders: Sequence[_VersionFolder], among: DataFrame | None
    ) -> DataFrame:
        schema = f"{self.schema}, _version bigint"
        if not folders:
            return create_local_df(self.spark, [], schema)
        max_buckets, lookup_buckets = max(folder.n_buckets for folder in folders), None
        if among is not None and max_buckets > 1:
            lookup_buckets = [
                row[0]
                for row in among.select(self._bucket(max_buckets)).distinct().collect()
            ]

        def build_glob(folder: _VersionFolder) -> str:
            bucket_ids = (
                ["*"]
                if lookup_buckets is None
                else {bucket % folder.n_buckets for bucket in lookup_buckets}
            )
            # Include _SUCCESS so the glob always matches something. Spark does not read it as data.
            names = ",".join(
                ["_SUCCESS", *(f"_bucket={bucket_id}" for bucket_id in bucket_ids)]
            )
            return self._path(folder) + f"/{{{names}}}" * (folder.n_buckets > 1)

        return self.spark.read.schema(schema).parquet(*map(build_glob, folders))

    def _merge(
        self, folders: Sequence[_VersionFolder], among: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(folders, among)
        columns = df.columns[:-1]
        if among is not None:
            df = df.join(among, among.columns, "left_semi")
        if len(folders) > 1:
            values = struct(*[name for name in columns if name not in self.keys]).alias(
                "values"
            )
            precedence_cols = [
                F.expr(expr).alias(f"rank_{i}")
                for i, expr in enumerate(self.precedence)
            ]
            resolved_values = F.max(struct(*precedence_cols, "_version", values))[
                "values"
            ].alias("winner")
            df = (
                df.groupBy(*self.keys)
                .agg(resolved_values)
                .select(*self.keys, "winner.*")
            )
        return df.select(columns)

    def _compact(
        self, active_folders: Sequence[_VersionFolder], n_folders: int
    ) -> None:
        """Compact the newest ``n_folders``, adding older ones until one exceeds the total size."""
        sizes = [
            files.size(self.spark, self._path(folder)) for folder in active_folders
        ]
        while n_folders < len(active_folders) and sizes[n_folders] <= sum(
            sizes[:n_folders]
        ):
            n_folders += 1
        n_buckets = 1 << int(sum(sizes[:n_folders]) / self.bucket_bytes).bit_length()
        self._write(
            self._merge(active_folders[:n_folders]),
            active_folders[n_folders - 1].since,
            n_buckets,
        )

    def _write(
        self, df: DataFrame, since: float = math.inf, n_buckets: int = 1
    ) -> list[_VersionFolder]:
        """Add a folder to the manifest, write it, and return it followed by the active folders."""
        version = max(
            (folder.version + 1 for folder in self._recent_folders()), default=0
        )
        folders = [
            _VersionFolder(version, min(since, version), n_buckets),
            *self._current_folders(),
        ]
        files.write_text(self.spark, f"{self.path}/_manifest.json", json.dumps(folders))
        conformed_df = df.to(StructType.fromDDL(self.schema))
        path = self._path(folders[0])
        versioned_df = conformed_df.withColumn("_version", lit(version).cast("bigint"))
        if n_buckets == 1:
            versioned_df.write.parquet(path)
        else:
            bucketed_df = versioned_df.withColumn("_bucket", self._bucket(n_buckets))
            bucketed_df.hint("rebalance", "_bucket").write.parquet(
                path, partitionBy="_bucket"
            )
        # The cluster may be configured not to write _SUCCESS markers.
        if not files.exists(self.spark, f"{path}/_SUCCESS"):
            files.write_text(self.spark, f"{path}/_SUCCESS", "")
        return folders
