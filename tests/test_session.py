"""Tests for Spark session configuration, parallelism and scratch space."""

from unittest.mock import Mock

import pytest

from driftline.runtime import get_parallelism, run_concurrently, repartition_small_scan
from driftline.scratch import materialize, get_scratch_root, scratch_scope
from driftline.session import build_session
from driftline.sources.files import list_names


def mock_session_without_shared_folder(master: str) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    return session


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_session_without_shared_folder(master))


def test_local_mode_does_not_require_checkpoint_dir():
    assert "driftline-" in get_scratch_root(
        mock_session_without_shared_folder("local[2]")
    )


def test_explicit_config_overrides_defaults(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    assert build_session("tests").conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    spark.conf.unset("spark.sql.session.timeZone")
    assert build_session("tests").conf.get("spark.sql.session.timeZone") == "UTC"


def test_parallelism_uses_aqe_initial_partition_num(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", 5000)
    assert get_parallelism(session) == 5000


def test_only_small_scans_are_repartitioned(spark):
    large_df = spark.range(10**9)
    assert repartition_small_scan(large_df) is large_df
    small_df = repartition_small_scan(spark.range(0, 100, 1, 1))
    assert small_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_scratch_scope_deletes_all_but_retained_tables(spark):
    def list_scratch_tables() -> set[str]:
        return set(list_names(spark, get_scratch_root(spark)))

    initial_tables = list_scratch_tables()
    with scratch_scope(spark):
        with scratch_scope(spark) as retain:
            dfs = run_concurrently(spark, *[lambda: materialize(spark.range(3))] * 2)
            retained_df = retain(dfs[0].union(dfs[1]))
        assert (
            retained_df.count() == 6
            and len(list_scratch_tables() - initial_tables) == 1
        )
    assert list_scratch_tables() == initial_tables
