"""Jobs that preprocess a corpus, then train, select and evaluate a classifier.

Each job writes the tokenised ``corpus``, the ``model`` with the best macro AUC on the dev split,
``dev_scores.json``, ``scores`` and the test ``metrics``. A rerun with the same output directory
reuses every stage whose input files and settings are unchanged.
"""

import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftline.functions.labels import DIRECTIONS, SENTIMENTS, score_columns, argmax
from driftline.plans import corpora
from driftline.plans.parameters import TARGET_TICKER
from driftline.runtime import repartition_small_scan
from driftline.scratch import get_scratch_root
from driftline.sources.delimited import read_splits
from driftline.sources.output import Output
from driftline.sources.tables import table_path
from driftline.text.classifier import Classifier
from driftline.text.corpus import Categories, parse_labelled_lines, to_documents
from driftline.text.evaluation import explode_label_predictions
from driftline.text.workflow import TrainingTask, TrainingRun

_training_locks: dict[str, threading.Lock] = defaultdict(threading.Lock)


def sentiment_task(input_dir: str, seed: int = 0) -> TrainingTask:
    """Build the training task for sentence-level sentiment, using the labelled phrases."""
    job = partial(corpora.sentiment_corpus, input_dir=input_dir, seed=seed)
    preprocess = partial(_build_and_read_splits, job, "line_id", SENTIMENTS)
    source_paths = [table_path(input_dir, "phrase_lines")]
    return TrainingTask(
        "sentiment", source_paths, preprocess, {"seed": seed}, "line_id bigint"
    )


def direction_task(
    input_dir: str, seed: int = 0, ticker: str = TARGET_TICKER
) -> TrainingTask:
    """Build the training task for predicting from a headline whether an exchange rate will rise."""
    options = {"seed": seed, "ticker": ticker}
    job = partial(corpora.direction_corpus, input_dir=input_dir, **options)
    source_paths = [table_path(input_dir, name) for name in ("news_raw", "fx_quotes")]
    preprocess = partial(_build_and_read_splits, job, "news_id", DIRECTIONS)
    return TrainingTask(
        "direction", source_paths, preprocess, options, "news_id bigint"
    )


def mood_task(input_dir: str, assets_dir: str | None = None) -> TrainingTask:
    """Build the training task for multi-label mood classification, using a pre-split corpus."""

    def preprocess(out: Output) -> tuple[DataFrame, Sequence[str]]:
        lines, categories = corpora.read_labelled_lines(
            out.spark, input_dir, assets_dir
        )
        documents, rejected = parse_labelled_lines(
            repartition_small_scan(lines), categories
        )
        out.table("quarantine", rejected)
        return documents, categories.names

    table_paths = [
        table_path(input_dir, name) for name in ("mood_lines", "mood_categories")
    ]
    return TrainingTask(
        "mood",
        [assets_dir] if assets_dir else table_paths,
        preprocess,
        {},
        "line_id bigint",
    )


def _build_and_read_splits(
    job: Callable[..., DataFrame], id_column: str, labels: Sequence[str], out: Output
) -> tuple[DataFrame, Sequence[str]]:
    """Run a single-label corpus job, read its TSV splits and join the source IDs back on."""
    source_ids = job(out.spark, output_dir=out.folder).select("text_id", id_column)
    texts = repartition_small_scan(
        read_splits(out.spark, out.path(corpora.SPLITS_FOLDER))
    )
    return (
        to_documents(
            texts.join(source_ids, "text_id", "left"), Categories.from_names(labels)
        ),
        labels,
    )


def stored_classifier(
    spark: SparkSession, task: TrainingTask, model_dir: str | None = None
) -> Classifier:
    """Load the classifier from ``model_dir``, or train one if no directory is given.

    Training runs on first use and saves the model to the scratch directory. All jobs in this
    process reuse that model until its input files change.
    """
    if model_dir:
        return Classifier.load(spark, model_dir)
    cache_key = uuid.uuid5(uuid.NAMESPACE_URL, repr((task.sources, task.options)))
    cache_dir = f"{get_scratch_root(spark)}/{task.name}-{cache_key.hex}"
    with _training_locks[cache_dir]:
        return TrainingRun(task, Output(spark, cache_dir)).train()


def _single_label_scores(
    run: TrainingRun, id_column: str, label_column: str, prediction_column: str
) -> DataFrame:
    return run.evaluate().select(
        id_column,
        argmax("targets").alias(label_column),
        "split_name",
        *score_columns(col("scores"), run.labels()),
        argmax("scores").alias(prediction_column),
    )


def sentiment_train_evaluate(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Train the three-class sentiment classifier on the labelled phrases and score every phrase."""
    run = TrainingRun(sentiment_task(input_dir, seed), Output(spark, output_dir))
    return _single_label_scores(run, "line_id", "sentiment_id", "predicted_id")


def direction_train_evaluate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = 0,
    ticker: str = TARGET_TICKER,
) -> DataFrame:
    """Train a classifier that predicts price direction from a headline and score all splits."""
    run = TrainingRun(
        direction_task(input_dir, seed, ticker), Output(spark, output_dir)
    )
    return _single_label_scores(run, "news_id", "rise", "predicted_rise")


def mood_train_evaluate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    assets_dir: str | None = None,
) -> DataFrame:
    """Train the multi-label mood classifier and score every test document for every label.

    To use a custom corpus, point ``assets_dir`` at its ``.tsv`` files and ``categories.txt``.
    """
    run = TrainingRun(mood_task(input_dir, assets_dir), Output(spark, output_dir))
    return explode_label_predictions(run.evaluate(["test"]), run.labels(), "line_id")
