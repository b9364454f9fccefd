"""Tests that incremental table updates are idempotent and order-independent."""

import pandas as pd
import pyarrow.parquet as pq

from driftline.plans import updates
from driftline.sources.output import Output
from driftline.sources.tables import read_table
from tests.support import assert_same_rows, write_input_tables


def test_merge_rerun_with_only_new_quotes_is_idempotent(awkward, tmp_path):
    job = updates.merge_new_quotes
    quotes = pq.read_table(f"{awkward.input_dir}/fx_quotes.parquet").to_pylist()
    new_quotes = [
        tuple(row.values()) for row in quotes if row["fetched_at"].year >= 2024
    ]
    rerun_df = job(
        awkward.spark,
        write_input_tables(tmp_path, fx_quotes=new_quotes),
        awkward.path(job, ""),
    )
    expected = awkward.table(job).select(["ticker", "ds", "y"])
    assert_same_rows(
        rerun_df.where("outcome = 'unchanged'").select("ticker", "ds", "y"), expected
    )
    stored_df = updates.get_closes_table(
        Output(awkward.spark, awkward.path(job, ""))
    ).read()
    assert_same_rows(stored_df.drop("fetched_at"), expected)


def test_news_ingestion_is_order_independent_and_idempotent(awkward, tmp_path):
    job = updates.append_news_files
    store = Output(awkward.spark, str(tmp_path))
    raw_df = read_table(awkward.spark, awkward.input_dir, "news_raw")
    updates.ingest_news_files(
        store, raw_df.where("scrape_file = 'odd1.csv'").select(raw_df.columns[::-1])
    )
    report_df = job(awkward.spark, awkward.input_dir, store.folder, batches=3)
    assert_same_rows(report_df, awkward.table(job))
    dedup_sql = "FROM news_raw QUALIFY news_id = min(news_id) OVER (PARTITION BY txt, date_text)"
    assert_same_rows(updates.get_story_archive(store).read(), awkward.sql(dedup_sql))


def test_refresh_fits_only_new_or_changed_series(awkward):
    job = updates.refresh_forecasts
    outcomes = awkward.frame(job)
    assert set(outcomes.outcome) == {"created", "kept", "refitted"}
    upserted = pd.read_parquet(awkward.path(job, "models/0000000001-since-0000000001"))
    assert set(upserted.ticker[upserted.n > 1]) == set(
        outcomes.ticker[outcomes.outcome != "kept"]
    )

    rerun_df = job(awkward.spark, awkward.input_dir, awkward.path(job, ""))
    unchanged_df = rerun_df.where("outcome = 'kept' and n_old = n_new").select(
        "ticker", "yhat"
    )
    assert_same_rows(
        unchanged_df, awkward.table(job).select(["ticker", "yhat"]), rtol=0
    )
