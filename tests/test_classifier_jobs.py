"""Tests for classifier training and inference jobs: held-out quality and cross-job consistency."""

import json
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from driftline.functions.labels import SENTIMENTS
from driftline.plans import corpora, features, news, quotes, signals, training
from tests.support import assert_same_rows, pairwise_auc

SENTIMENT_SCORES = [f"score_{name}" for name in SENTIMENTS]


def read_json_output(run_cache, job, name: str) -> pd.DataFrame:
    return run_cache.spark.read.json(run_cache.path(job, name)).toPandas()


def macro_auc(predictions: pd.DataFrame) -> float:
    label_groups = [
        rows
        for _, rows in predictions.groupby("label_name")
        if rows.gold.nunique() == 2
    ]
    return np.mean([pairwise_auc(rows.gold, rows.score) for rows in label_groups])


def count_sentiments(labelled: pd.DataFrame, group_cols: list[str]) -> pd.DataFrame:
    sentiment_ids = labelled.groupby(group_cols).sentiment_id
    counts = {
        f"n_{name}": lambda ids, i=i: (ids == i).sum()
        for i, name in enumerate(SENTIMENTS)
    }
    return sentiment_ids.agg(n_headlines="size", **counts, sentiment="mean")


def test_sentiment_classifier_is_accurate_on_held_out_phrases(sample):
    job = training.sentiment_train_evaluate
    preserved_cols = ["line_id", "sentiment_id", "split_name"]
    corpus = sample.table(corpora.sentiment_corpus)
    assert_same_rows(
        sample.table(job).select(preserved_cols), corpus.select(preserved_cols)
    )
    scored = sample.frame(job)
    assert (
        scored.predicted_id == scored[SENTIMENT_SCORES].to_numpy().argmax(axis=1)
    ).all()
    test = scored[scored.split_name == "test"]
    assert (test.predicted_id == test.sentiment_id).mean() >= 0.8

    metrics = read_json_output(sample, job, "metrics").set_index("label_name")
    gold = test.sentiment_id == 0
    predicted = test.score_negative >= 0.5
    assert metrics.auc["negative"] == pytest.approx(
        pairwise_auc(gold, test.score_negative)
    )
    assert metrics.precision["negative"] == pytest.approx(gold[predicted].mean())
    assert metrics.recall["negative"] == pytest.approx(predicted[gold].mean())


def test_saved_model_has_best_dev_auc(sample):
    job = training.sentiment_train_evaluate
    candidates = json.loads(Path(sample.path(job, "dev_scores.json")).read_text())[
        "candidates"
    ]
    dev = sample.frame(job).query("split_name == 'dev'")
    aucs = [
        pairwise_auc(dev.sentiment_id == i, dev[c])
        for i, c in enumerate(SENTIMENT_SCORES)
    ]
    assert np.mean(aucs) == pytest.approx(
        max(candidate["macro_auc"] for candidate in candidates)
    )


def test_direction_classifier_beats_chance(sample):
    scored = sample.frame(training.direction_train_evaluate)
    assert len(
        scored.merge(sample.frame(corpora.direction_corpus), how="outer")
    ) == len(scored)
    assert (scored.predicted_rise == (scored.score_rise > scored.score_fall)).all()
    test = scored[scored.split_name == "test"]
    assert pairwise_auc(test.rise, test.score_rise) >= 0.55


@pytest.mark.parametrize("job", [training.mood_train_evaluate])
def test_mood_classifiers_meet_auc_threshold_on_held_out_posts(sample, job):
    predictions = sample.frame(job)
    documents = sample.frame(corpora.mood_corpus_convert).query("split_name == 'test'")
    assert len(predictions) == documents.cats.str.len().sum()
    assert predictions.gold.sum() == documents.cats.str.count("1").sum()
    assert (predictions.predicted == (predictions.score >= 0.5)).all()
    assert macro_auc(predictions) >= 0.8
    metrics = read_json_output(sample, job, "metrics").set_index("scope")
    assert metrics.auc["macro"] == pytest.approx(macro_auc(predictions))


def test_labels_each_headline_with_highest_scoring_sentiment(sample):
    scored = sample.frame(signals.score_news_sentiment)
    labelled = scored.merge(sample.frame(news.prepare_news), how="outer")
    assert len(labelled) == len(scored)
    assert labelled[SENTIMENT_SCORES].stack().between(0, 1).all()
    assert (labelled.groupby("txt")[SENTIMENT_SCORES].nunique() == 1).all(axis=None)
    assert (
        scored.sentiment_id == scored[SENTIMENT_SCORES].to_numpy().argmax(axis=1)
    ).all()
    assert list(scored.sentiment) == [
        SENTIMENTS[label_id] for label_id in scored.sentiment_id
    ]
    assert scored.sentiment.value_counts(normalize=True)[list(SENTIMENTS)].min() >= 0.05


def test_daily_signals_aggregate_scored_headlines(sample):
    scored = sample.frame(signals.score_news_sentiment)
    ticker_headlines = sample.frame(news.headline_ticker_relevance).merge(scored)
    cases = [
        (signals.daily_market_sentiment, scored, ["news_date"]),
        (signals.daily_ticker_sentiment, ticker_headlines, ["ticker", "news_date"]),
    ]
    for job, rows, group_cols in cases:
        daily = sample.frame(job).set_index(group_cols).sort_index()
        pd.testing.assert_frame_equal(
            daily, count_sentiments(rows, group_cols), check_dtype=False
        )


def test_sentiment_correlates_with_forward_price_direction(sample):
    daily = sample.frame(signals.daily_ticker_sentiment).rename(
        columns={"news_date": "ds"}
    )
    by_ticker = daily.merge(sample.frame(quotes.forward_direction_labels)).groupby(
        "ticker"
    )
    expected = by_ticker.agg(
        n_days=("ds", "size"),
        n_headlines=("n_headlines", "sum"),
        n_rises=("rise", "sum"),
    )
    expected["correlation"] = (
        by_ticker[["sentiment", "rise"]].corr().rise.xs("sentiment", level=1)
    )
    actual = (
        sample.frame(signals.sentiment_vs_direction).set_index("ticker").sort_index()
    )
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False)
    assert actual.correlation[actual.n_days >= 30].mean() > 0.1


def test_relevant_rows_are_exported_without_cleaning(awkward):
    job = signals.relevant_sentiment
    relevant = awkward.frame(job)
    raw = pd.read_parquet(f"{awkward.input_dir}/news_raw.parquet").set_index("news_id")
    texts = raw.txt[relevant.news_id]
    assert texts.str.contains("EURUSD").all() and (relevant.relevant == 1).all()
    assert (texts == "EURUSD joined by cleaning").sum() == 2
    assert (texts == "EURUSD dated oddly").sum() == 8

    exported_df = awkward.spark.read.csv(
        awkward.path(job, "relevant_sentiment.csv"), header=True
    )
    assert exported_df.columns == ["date", "sentiment", "relevant"]
    assert exported_df.count() == len(relevant)
    assert (
        read_json_output(awkward, job, "sentiment_counts")["count"].sum()
        == raw.txt.count()
    )


def test_combined_classifiers_match_standalone_predictions(sample):
    jobs = {
        "sentiment_dir": training.sentiment_train_evaluate,
        "mood_dir": training.mood_train_evaluate,
        "direction_dir": training.direction_train_evaluate,
    }
    model_dirs = {option: sample.path(job, "model") for option, job in jobs.items()}
    annotated = signals.annotate_news(
        sample.spark, sample.input_dir, **model_dirs
    ).toPandas()
    annotated = annotated.set_index("news_id")

    standalone = (
        sample.frame(signals.score_news_sentiment)
        .set_index("news_id")
        .loc[annotated.index]
    )
    assert (annotated.sentiment == standalone.sentiment).all()
    assert_allclose(annotated.sentiment_score, standalone[SENTIMENT_SCORES].max(axis=1))
    direction = sample.frame(training.direction_train_evaluate)
    assert_allclose(annotated.score_rise[direction.news_id], direction.score_rise)
    assert set(annotated.mood) <= set(
        sample.frame(training.mood_train_evaluate).label_name
    )


def test_saved_model_classifies_lines_of_text_file(sample, tmp_path):
    (tmp_path / "examples.txt").write_text(
        "EURUSD tumbles on weak exports\nprofit surges\n"
    )
    model_dir = sample.path(training.sentiment_train_evaluate, "model")
    predictions_df = signals.classify_lines(
        sample.spark, str(tmp_path), model_dir=model_dir
    )
    negative_row, positive_row = predictions_df.orderBy("line_id").collect()
    assert (negative_row.top_label, positive_row.top_label) == ("negative", "positive")
    assert negative_row.scores["negative"] == negative_row.top_score


@pytest.mark.parametrize(
    "job",
    [
        signals.annotate_news,
        signals.crawl_to_sentiment,
        training.mood_train_evaluate,
    ],
)
def test_empty_input_returns_no_rows(empty, job):
    assert empty.table(job).num_rows == 0
