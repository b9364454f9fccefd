"""Jobs that score news headlines with saved classifiers.

``model_dir`` is the ``model`` directory written by a training job. If it is omitted, the model is
trained from the input tables, once per process.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    greatest,
    map_from_arrays,
    when,
)

from driftline.functions.labels import encode_sentiment, label_array, top_label
from driftline.functions.numeric import pearson
from driftline.operators.news import clean_headlines, deduplicate_stories, news_date
from driftline.operators.pages import DEFAULT_LAYOUT, Layout
from driftline.operators.quotes import STUDY_START, TICKER_KEY
from driftline.operators.windows import add_direction_label
from driftline.plans.annotation import store_annotator
from driftline.plans.inputs import read_closes, read_headlines, with_mentioned_tickers
from driftline.plans.news import read_scraped_csv, report_repeats, scrape_to_csv
from driftline.plans.training import (
    direction_task,
    mood_task,
    sentiment_task,
    stored_classifier,
)
from driftline.runtime import run_concurrently, repartition_small_scan
from driftline.scratch import materialize
from driftline.sources.delimited import read_csv, select_and_cast
from driftline.sources.lines import read_lines
from driftline.sources.output import Output
from driftline.sources.tables import read_table
from driftline.text.annotator import parts_of, scores_column
from driftline.text.classifier import Classifier
from driftline.text.evaluation import predict_labels
from driftline.text.sentiment import daily_sentiment, label_sentiment

KEYWORD_SENTIMENT_FILE = "relevant_sentiment.csv"


def _read_labelled_headlines(
    spark: SparkSession, input_dir: str, model_dir: str | None
) -> DataFrame:
    model = stored_classifier(spark, sentiment_task(input_dir), model_dir)
    return label_sentiment(read_headlines(spark, input_dir), model)


def read_market_sentiment(
    spark: SparkSession, input_dir: str, model_dir: str | None
) -> DataFrame:
    """Return ``n_headlines`` and the mean ``sentiment`` for each ``ds`` that has news."""
    daily_df = daily_market_sentiment(spark, input_dir, model_dir=model_dir)
    return daily_df.select(col("news_date").alias("ds"), "n_headlines", "sentiment")


def read_ticker_sentiment(
    spark: SparkSession, input_dir: str, model_dir: str | None
) -> DataFrame:
    """Return the daily sentiment per ticker, based on the headlines that mention it."""
    mentions = with_mentioned_tickers(
        spark, input_dir, _read_labelled_headlines(spark, input_dir, model_dir)
    )
    return daily_sentiment(mentions, TICKER_KEY)


def read_keyword_sentiment(spark: SparkSession, path: str) -> DataFrame:
    """Compute the :func:`read_market_sentiment` aggregates from a CSV of labelled headlines."""
    labelled = select_and_cast(
        read_csv(spark, path, infer_types=True), "date date, sentiment string"
    )
    return labelled.groupBy(col("date").alias("ds")).agg(
        count("*").alias("n_headlines"),
        avg(encode_sentiment(col("sentiment"))).alias("sentiment"),
    )


def score_news_sentiment(
    spark: SparkSession, input_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Score every cleaned headline with the saved sentiment classifier and pick its top label."""
    return _read_labelled_headlines(spark, input_dir, model_dir).drop("txt")


def relevant_sentiment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    keyword: str = "EURUSD",
    model_dir: str | None = None,
) -> DataFrame:
    """Export the date and sentiment of every raw (uncleaned) headline that contains ``keyword``.

    Writes ``relevant_sentiment.csv``, and ``sentiment_counts`` over all headlines for comparison.
    """
    out = Output(spark, output_dir)
    model = stored_classifier(spark, sentiment_task(input_dir), model_dir)
    raw_news = repartition_small_scan(read_table(spark, input_dir, "news_raw")).dropna(
        subset="txt"
    )
    has_keyword = col("txt").contains(keyword)
    labelled = materialize(
        label_sentiment(raw_news, model).select(
            "news_id",
            when(has_keyword, news_date()).alias("news_date"),
            has_keyword.cast("int").alias("relevant"),
            "sentiment",
        )
    )
    relevant_df = labelled.dropna(subset="news_date")
    export_df = relevant_df.select(
        col("news_date").alias("date"), "sentiment", "relevant"
    )
    run_concurrently(
        spark,
        partial(out.csv, KEYWORD_SENTIMENT_FILE, export_df),
        partial(out.json, "sentiment_counts", labelled.groupBy("sentiment").count()),
    )
    return relevant_df


def daily_market_sentiment(
    spark: SparkSession, input_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Count each day's headlines by sentiment and average the encoded labels into one regressor."""
    return daily_sentiment(_read_labelled_headlines(spark, input_dir, model_dir))


def crawl_to_sentiment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Build daily sentiment from fetched pages: scrape, deduplicate, clean, parse dates and score.

    Deduplication keeps the first story in listing and cell order. Writes ``headlines``,
    ``daily_sentiment`` and ``row_counts.json`` alongside the :func:`scrape_news_archive` outputs.
    """
    out = Output(spark, output_dir)
    links, model = run_concurrently(
        spark,
        partial(scrape_to_csv, out, input_dir, layout),
        partial(stored_classifier, spark, sentiment_task(input_dir), model_dir),
    )
    stories = materialize(deduplicate_stories(read_scraped_csv(out)))
    labelled = label_sentiment(clean_headlines(repartition_small_scan(stories)), model)
    link_metadata = links.select(
        col("row_no").alias("news_id"), "listing_url", "cell_no", "url"
    )
    top_score = greatest(*[f"score_{label}" for label in model.labels]).alias(
        "sentiment_score"
    )
    enriched = labelled.join(link_metadata, "news_id").select(
        *link_metadata.columns[1:],
        "txt",
        "news_date",
        "sentiment",
        top_score,
        "sentiment_id",
    )
    headlines, _ = run_concurrently(
        spark,
        partial(out.table, "headlines", enriched),
        partial(report_repeats, out, stories),
    )
    out.table("daily_sentiment", daily_sentiment(headlines))
    return headlines.drop("sentiment_id")


def daily_ticker_sentiment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Build a daily sentiment regressor for every ticker from the headlines that mention it.

    Writes ``daily_ticker_sentiment``.
    """
    sentiment_df = read_ticker_sentiment(spark, input_dir, model_dir)
    return Output(spark, output_dir).table("daily_ticker_sentiment", sentiment_df)


def sentiment_vs_direction(
    spark: SparkSession, input_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Correlate each ticker's daily sentiment with whether it closes higher five rows later."""
    sentiment_df = read_ticker_sentiment(spark, input_dir, model_dir).withColumnRenamed(
        "news_date", "ds"
    )
    direction_df = add_direction_label(
        read_closes(spark, input_dir, STUDY_START), TICKER_KEY
    )
    return (
        sentiment_df.join(direction_df, ["ticker", "ds"])
        .groupBy("ticker")
        .agg(
            count("*").alias("n_days"),
            F.sum("n_headlines").alias("n_headlines"),
            F.sum("rise").alias("n_rises"),
            pearson(col("sentiment"), col("rise")).alias("correlation"),
        )
    )


def annotate_news(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    sentiment_dir: str | None = None,
    mood_dir: str | None = None,
    direction_dir: str | None = None,
) -> DataFrame:
    """Annotate every headline with sentiment, mood and price direction in a single pass.

    The three saved classifiers, of any type, are combined unchanged and written as ``annotator``.
    """
    out = Output(spark, output_dir)
    tasks = [
        make_task(input_dir)
        for make_task in (sentiment_task, mood_task, direction_task)
    ]
    model_args = zip(tasks, (sentiment_dir, mood_dir, direction_dir), strict=True)
    models = run_concurrently(
        spark, *[partial(stored_classifier, spark, *args) for args in model_args]
    )
    models_by_task = {
        task.name: model for task, model in zip(tasks, models, strict=True)
    }
    annotator = store_annotator(out, models_by_task)

    labels = {name: model.labels for name, model in parts_of(annotator).items()}
    annotation_cols = []
    for name in ("sentiment", "mood"):
        annotation_cols.append(top_label(scores_column(name), labels[name]).alias(name))
        annotation_cols.append(array_max(scores_column(name)).alias(f"{name}_score"))
    rise_score = col(scores_column("direction"))[labels["direction"].index("rise")]
    scored = annotator.transform(read_headlines(spark, input_dir))
    return scored.select(
        "news_id", "news_date", *annotation_cols, rise_score.alias("score_rise")
    )


def classify_lines(spark: SparkSession, input_dir: str, *, model_dir: str) -> DataFrame:
    """Apply a saved classifier to every line of a directory's text files, for ad hoc testing."""
    model = Classifier.load(spark, model_dir)
    lines = read_lines(spark, input_dir).withColumnRenamed("line_text", "txt")
    predictions = predict_labels(model.score_texts(lines), model.labels)
    return predictions.withColumn(
        "scores", map_from_arrays(label_array(model.labels), "scores")
    )
