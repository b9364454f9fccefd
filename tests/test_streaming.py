"""Tests that streaming jobs match their batch results regardless of arrival order or restarts."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
import regex

from driftline.forecast.metrics import forecast_metrics
from driftline.forecast.predict import load_models, predict
from driftline.functions.labels import SENTIMENTS
from driftline.functions.strings import clean_text
from driftline.plans import baselines, forecasts, news, quotes, regressors
from driftline.plans.inputs import read_closes
from driftline.runtime import create_local_df
from driftline.sources.keyed_table import KeyedTable
from driftline.streaming import cases as case_streams
from driftline.streaming import news as news_streams
from driftline.streaming import quotes as quote_streams
from driftline.streaming.arrivals import TriggerConfig
from driftline.text.classifier import Classifier, Weights
from driftline.text.embedding import Embedder
from driftline.text.vectors import VECTORS_SCHEMA, WordVectors
from tests.support import assert_same_rows


@pytest.fixture
def deliver(awkward, tmp_path):
    """Stream a table as three randomly split files: two on the first run, one after a restart."""

    def run_stream(table_name: str, job, suffix: str = "parquet"):
        table = pq.read_table(f"{awkward.input_dir}/{table_name}.parquet")
        source_dir = Path(tmp_path, "in", f"{table_name}.{suffix}")
        source_dir.mkdir(parents=True)
        write = pyarrow.csv.write_csv if suffix == "csv" else pq.write_table
        split_indices = np.array_split(
            np.random.default_rng(0).permutation(len(table)), 3
        )
        for file_ids in ([0, 1], [2]):
            for i in file_ids:
                write(table.take(split_indices[i]), source_dir / f"{i}.{suffix}")
            job_dirs = str(source_dir.parent), str(tmp_path / "out")
            result_df = job(
                awkward.spark, *job_dirs, pace=TriggerConfig(files_per_batch=1)
            )
        return result_df

    return run_stream


@pytest.fixture
def interrupted(monkeypatch):
    """Run a job, fail it after a batch is upserted but before the commit, then restart it."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        raise RuntimeError("stopped on purpose")

    def fail_and_restart(job, *args, **kwargs):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="USER_FUNCTION_ERROR"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            job(*args, **kwargs)
        return job(*args, **kwargs)

    return fail_and_restart


@pytest.fixture(scope="module")
def large_model(awkward, tmp_path_factory) -> tuple[str, pyarrow.Table]:
    """Save a synthetic model with over 30,000 word vectors of 300 dimensions.

    Return its directory and the expected headline predictions, computed with NumPy.
    """
    headlines = awkward.frame(news.prepare_news)
    rng = np.random.default_rng(0)
    tokens = [
        regex.findall(r"[\p{L}\p{M}\p{N}]+|\P{White_Space}", text)
        for text in headlines.txt
    ]
    words = sorted(set().union(*tokens))[::2]
    vectors = dict(zip(words, rng.normal(size=(len(words), 300)), strict=True))
    rows = [(word, vector.tolist()) for word, vector in vectors.items()]
    padding_df = awkward.spark.range(30_000).selectExpr(
        "'no word ' || id", "array_repeat(1d, 300)"
    )
    word_vectors = WordVectors(
        create_local_df(awkward.spark, rows, VECTORS_SCHEMA).union(padding_df), 300
    )
    weights = Weights(
        rng.normal(size=3), np.zeros((3, 0)), rng.normal(0, 0.1, (3, 300))
    )
    model_dir = str(tmp_path_factory.mktemp("large") / "model")
    Classifier(SENTIMENTS, [lambda: weights], Embedder(word_vectors)).save(
        awkward.spark, model_dir
    )
    assert not word_vectors.fits_broadcast

    known_vectors = [
        [vectors[token] for token in doc if token in vectors] for doc in tokens
    ]
    embeddings = np.array(
        [np.mean(vecs or [np.zeros(300)], axis=0) for vecs in known_vectors]
    )
    scores = 1 / (1 + np.exp(-embeddings @ weights.embedding.T - weights.intercepts))
    expected = headlines[["txt", "news_date"]].assign(
        n_tokens=np.int32(list(map(len, tokens))),
        n_known=np.int32(list(map(len, known_vectors))),
        mood=np.take(SENTIMENTS, scores.argmax(axis=1)),
        mood_score=scores.max(axis=1),
    )
    return model_dir, pyarrow.table(expected)


def test_daily_closes(awkward, deliver):
    expected = awkward.table(quotes.load_daily_closes).drop_columns("series_name")
    assert_same_rows(deliver("fx_quotes", quote_streams.stream_daily_closes), expected)


def test_rolling_mean(awkward, deliver):
    pdf = awkward.frame(baselines.baseline_forecasts).sort_values("ds")
    pdf["last_return"] = pdf.y / pdf.groupby("ticker").y.shift().replace(0, np.nan) - 1
    expected = (
        pdf.groupby("ticker").tail(1).rename(columns={"ds": "last_ds", "y": "last_y"})
    )
    result_df = deliver("fx_quotes", quote_streams.stream_rolling_mean)
    assert_same_rows(
        result_df, pyarrow.table(expected.reset_index()[result_df.columns])
    )


def test_forecast_errors(awkward, deliver):
    spark, start = awkward.spark, "2024-01-01"
    model_dir = awkward.path(forecasts.forecast_model_fit, "forecast_models")
    closes_df = read_closes(spark, awkward.input_dir, start)
    predictions_df = predict(load_models(spark, model_dir), closes_df, ["ticker"])
    job = partial(
        quote_streams.stream_forecast_errors, model_dir=model_dir, start=start
    )
    assert_same_rows(
        deliver("fx_quotes", job), forecast_metrics(predictions_df, ["ticker"])
    )


def test_scraped_headlines(awkward, deliver):
    headlines_df = deliver("crawl_pages", news_streams.stream_scrape_news)
    assert_same_rows(headlines_df, awkward.table(news.scrape_news_archive))


def test_prepared_headlines(awkward, deliver, tmp_path):
    stories_df = deliver("news_raw", news_streams.stream_prepare_news)
    expected = awkward.table(news.prepare_news).drop_columns("news_id")
    assert_same_rows(stories_df.select("txt", "news_date"), expected)
    read_parquet = awkward.spark.read.parquet
    rejected_df = read_parquet(awkward.path(news.prepare_news, "quarantine"))
    assert_same_rows(read_parquet(str(tmp_path / "out/quarantine")), rejected_df)


def test_stories_are_scored_with_vectors_too_large_to_broadcast(
    awkward, deliver, interrupted, large_model, tmp_path
):
    model_dir, expected = large_model
    job = partial(interrupted, news_streams.stream_vector_scoring, model_dir=model_dir)
    stories_df = deliver("news_raw", job).withColumn("txt", clean_text("raw_txt"))
    assert_same_rows(stories_df.select(expected.column_names), expected)
    batch_dir = next(tmp_path.glob("out/scored_stories/0*"))
    story = awkward.spark.read.parquet(str(batch_dir)).first()
    assert [label for label, _ in story.scores] == list(SENTIMENTS)
    assert dict(story.scores)[story.mood] == story.mood_score


def test_daily_sentiment_runs_without_broadcast_and_is_idempotent_on_replay(
    deliver, interrupted, large_model, monkeypatch
):
    model_dir, expected = large_model
    monkeypatch.setattr(WordVectors, "fits_broadcast", False)
    job = partial(interrupted, news_streams.stream_daily_sentiment, model_dir=model_dir)
    daily_pdf = deliver("news_raw", job).toPandas().set_index("news_date").sort_index()
    expected = expected.to_pandas()
    codes_by_date = expected.mood.map(SENTIMENTS.index).groupby(expected.news_date)
    assert daily_pdf.n_headlines.to_dict() == codes_by_date.size().to_dict()
    assert list(daily_pdf.sentiment) == pytest.approx(list(codes_by_date.mean()))


def test_case_totals_recover_from_failure_between_write_and_commit(
    awkward, deliver, interrupted
):
    job = partial(interrupted, case_streams.stream_continent_cases)
    totals_df = deliver("case_counts", job, "csv")
    assert_same_rows(totals_df, awkward.table(regressors.continent_case_totals))
