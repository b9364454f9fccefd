"""Tests for file I/O, the output store, keyed tables and scratch space."""

import os
from dataclasses import replace
from datetime import date
from math import inf
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, raise_error

from driftline.runtime import create_local_df
from driftline.scratch import (
    cleanup_scratch,
    materialize,
    get_scratch_root,
    temporary_table,
)
from driftline.sources import files
from driftline.sources.delimited import (
    read_csv,
    read_splittable_csv,
    read_splits,
    select_and_cast,
    write_csv,
    write_splits,
)
from driftline.sources.keyed_table import KeyedTable
from driftline.sources.lines import read_categories, read_lines, write_categories
from driftline.sources.output import Output, compute_fingerprint
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import collect_sorted_rows


def with_injected_failure(df):
    return df.filter(raise_error(lit("stopped on purpose")).isNull())


@pytest.fixture
def prices(spark, tmp_path):
    schema = "name string, fetch int, price double"
    return KeyedTable(
        spark, str(tmp_path / "prices"), schema, ["name"], ["fetch"], max_folders=4
    )


def test_csv_round_trips_edge_case_text_in_any_column(spark, tmp_path):
    rows = [(text, i, text) for i, text in enumerate([None, "", *EDGE_CASE_TEXTS])]
    df = create_local_df(spark, rows, "first string, id int, last string")
    write_csv(df, str(tmp_path / "texts"))
    assert (
        collect_sorted_rows(read_csv(spark, str(tmp_path / "texts"), df.schema), "id")
        == rows
    )


def test_split_files_preserve_leading_special_characters(spark, tmp_path):
    first_texts = {"dev": "\ufeffmarked", "test": "#hashed", "train": "\rreturned"}
    rows = [(text, "1", "T0", split) for split, text in first_texts.items()]
    df = create_local_df(
        spark, rows, "txt string, label string, text_id string, split_name string"
    )
    write_splits(df, "label", str(tmp_path))
    assert collect_sorted_rows(read_splits(spark, str(tmp_path)), "split_name") == rows


def test_csv_headers_are_validated_or_matched_by_name(spark, tmp_path):
    path = tmp_path / "signal.csv"
    path.write_text("b,extra,a\r\n-inf,x,1\r\n", newline="")
    assert collect_sorted_rows(
        select_and_cast(read_csv(spark, str(path)), "a int, b double")
    ) == [(1, -inf)]
    assert collect_sorted_rows(
        read_csv(spark, str(path), "b double, extra string, a int")
    ) == [(-inf, "x", 1)]
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(path), "a double, extra string, b double").collect()


def test_csv_types_can_be_inferred(spark, tmp_path):
    (path := tmp_path / "typed.csv").write_text(
        "day,n,rate,label\n2024-01-02,1,0.5,up\n"
    )
    df = read_csv(spark, str(path), infer_types=True)
    assert collect_sorted_rows(df) == [(date(2024, 1, 2), 1, 0.5, "up")]


@pytest.mark.parametrize(("last", "is_split"), [('"a ""b"', True), ('"a\nb"', False)])
def test_csv_is_splittable_unless_a_field_is_multiline(spark, tmp_path, last, is_split):
    (path := tmp_path / "figures.csv").write_text(
        "n,name\n" + "1,x\n" * 5000 + f"2,{last}\n"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    df = read_splittable_csv(session, str(path), "n int, name string")
    assert df.count() == 5001 and (df.rdd.getNumPartitions() > 1) == is_split


def test_read_lines_preserves_order_across_partitions(spark, tmp_path):
    texts = [f"line {i}" for i in range(3000)]
    (tmp_path / "a.txt").write_text("\n".join(texts[:500]))
    (tmp_path / "b.txt").write_text("\n".join(texts[500:]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    lines_df = read_lines(session, str(tmp_path)).select("line_id", "line_text")
    assert collect_sorted_rows(lines_df) == list(enumerate(texts))


@pytest.mark.parametrize("names", [[], [""], ["", " süß ", "a,b"]])
def test_categories_round_trip_in_order(spark, tmp_path, names):
    write_categories(spark, names, str(tmp_path / "categories.txt"))
    assert read_categories(spark, str(tmp_path / "categories.txt")) == names


def test_rerun_replaces_output_only_on_success_and_keeps_backup(spark, tmp_path):
    store = Output(spark, str(tmp_path))
    original_df = store.table("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped on purpose"):
        store.table("numbers", with_injected_failure(original_df))
    assert store.table("numbers", original_df.filter("id = 0")).count() == 1
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 3


def test_stage_is_rebuilt_after_input_change_or_failure(spark, tmp_path):
    store, builds = Output(spark, str(tmp_path)), []
    for inputs in ("a", "a", "b"):
        store.stage("train", inputs, lambda inputs=inputs: builds.append(inputs))
    with pytest.raises(ZeroDivisionError):
        store.stage("train", "c", lambda: 1 / 0)
    store.stage("train", "b", lambda: builds.append("b"))
    assert builds == ["a", "b", "b"]


def test_fingerprint_changes_with_files_and_settings(spark, tmp_path):
    (tmp_path / "input").write_text("one")
    original = compute_fingerprint(spark, [str(tmp_path)], 0)
    assert (
        original
        == compute_fingerprint(spark, [str(tmp_path)], 0)
        != compute_fingerprint(spark, [str(tmp_path)], 1)
    )
    os.utime(tmp_path / "input", (0, 0))
    assert compute_fingerprint(spark, [str(tmp_path)], 0) != original


def test_upserts_keep_highest_precedence_row_after_compaction(spark, prices):
    assert not prices.exists() and prices.read().isEmpty()
    batches = [
        [("a", 2, 1.0), (None, 1, 5.0)],
        [("a", 1, 9.0)],
        [(None, 1, 6.0), ("b", 1, 2.0)],
    ]
    for rows in batches * 2:
        prices.upsert(
            create_local_df(spark, rows, prices.schema).select("price", "name", "fetch")
        )
    assert collect_sorted_rows(prices.read()) == [
        (None, 1, 6.0),
        ("a", 2, 1.0),
        ("b", 1, 2.0),
    ]
    assert collect_sorted_rows(prices.read(among=spark.sql("select 'a' as name"))) == [
        ("a", 2, 1.0)
    ]
    assert len(prices.obsolete_folders()) == 4


def test_small_upserts_do_not_rewrite_a_large_table(spark, prices):
    df = spark.range(20_000).selectExpr(
        "string(id) as name", "0 as fetch", "rand(0) as price"
    )
    large_df = prices.upsert(df)
    for fetch in (1, 2, 3):
        prices.upsert(create_local_df(spark, [("7", fetch, 9.0)], prices.schema))
    assert len(prices.obsolete_folders()) == 3
    assert set(large_df.inputFiles()) < set(prices.read().inputFiles())
    assert collect_sorted_rows(prices.read().groupBy("fetch").count()) == [
        (0, 19_999),
        (3, 1),
    ]


def test_directories_are_listed_only_if_manifest_is_corrupt(spark, prices, monkeypatch):
    def upsert_and_verify(fetch: int) -> None:
        prices.upsert(create_local_df(spark, [("a", fetch, 1.0)], prices.schema))
        assert collect_sorted_rows(prices.read()) == [("a", fetch, 1.0)]

    upsert_and_verify(0)
    monkeypatch.setattr(
        files, "list_names", list_names_spy := Mock(wraps=files.list_names)
    )
    for fetch in range(1, 5):
        upsert_and_verify(fetch)
    assert not list_names_spy.called
    Path(prices.path, "_manifest.json").write_text("[[5, ")
    upsert_and_verify(5)
    assert list_names_spy.called


def test_single_key_lookup_reads_one_bucket(spark, prices):
    table = replace(prices, bucket_bytes=50_000)
    input_df = spark.range(20_000).selectExpr(
        "string(id) as name", "0 as fetch", "rand(0) as price"
    )
    table.upsert(input_df)
    table.upsert(create_local_df(spark, [("7", 1, 9.0)], table.schema))

    def get_scanned_buckets(df) -> set[str]:
        return {
            Path(file).parent.name for file in df.inputFiles() if "_bucket=" in file
        }

    result_df = table.read(among=spark.sql("select '7' as name"))
    assert collect_sorted_rows(result_df) == [("7", 1, 9.0)]
    assert (
        len(get_scanned_buckets(result_df)) == 1
        and len(get_scanned_buckets(table.read())) >= 4
    )
    assert (
        table.read(among=input_df.select("name").filter("name like '1%5'")).count()
        == 1111
    )
    assert table.read(among=input_df.select("name").limit(0)).isEmpty()


def test_failed_upsert_leaves_table_unchanged(spark, prices):
    prices.upsert(create_local_df(spark, [("a", 1, 1.0)], prices.schema))
    updates_df = spark.range(1).selectExpr("'a' as name", "2 as fetch", "2d as price")
    with pytest.raises(Exception, match="stopped on purpose"):
        prices.upsert(with_injected_failure(updates_df))
    assert collect_sorted_rows(prices.read()) == [("a", 1, 1.0)]
    prices.upsert(updates_df)
    assert collect_sorted_rows(prices.read()) == [("a", 2, 2.0)]


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_unrelated_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "someone else's").write_text("keep")
    scratch_root = Path(get_scratch_root(session))
    with temporary_table(session.range(3)) as df:
        assert df.count() == 3 and len(list(scratch_root.iterdir())) == 1
    assert scratch_root.parent == tmp_path and not list(scratch_root.iterdir())
    assert materialize(session.range(2)).count() == 2
    cleanup_scratch(session)
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]
