"""Jobs that build labelled corpora and split them for training."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    size,
)

from driftline.operators.joins import join_daily, salted_join
from driftline.operators.news import clean_headlines
from driftline.operators.quotes import STUDY_START, TICKER_KEY
from driftline.operators.ranking import assign_ids
from driftline.operators.splits import split_by_day
from driftline.operators.windows import add_direction_label
from driftline.plans.inputs import (
    read_closes,
    read_headlines,
    read_mood_categories,
    build_panel,
    with_mentioned_tickers,
)
from driftline.plans.parameters import TARGET_TICKER
from driftline.plans.regressors import PANEL_FILE, export_panel, read_exported_panel
from driftline.runtime import run_concurrently, repartition_small_scan
from driftline.scratch import materialize
from driftline.sources.lines import read_categories, read_lines, write_categories
from driftline.sources.output import Output
from driftline.sources.tables import read_table
from driftline.text.corpus import (
    SPLIT_FILE_SUFFIX,
    Categories,
    number_and_split,
    parse_labelled_lines,
    parse_phrases,
)
from driftline.text.workflow import CATEGORIES_FILE, CORPUS_TABLE

SPLITS_FOLDER = "assets"

_DIRECTION_COLUMNS = ("text_id", "txt", "news_date", "rise", "split_name")


def phrase_label_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count lines and distinct texts per raw label to reveal class imbalance and misspellings."""
    phrases, _ = parse_phrases(read_table(spark, input_dir, "phrase_lines"))
    return phrases.groupBy("raw_label", "sentiment_id").agg(
        count("*").alias("n_lines"), count_distinct("txt").alias("n_texts")
    )


def sentiment_corpus(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = 0,
    text_file: str | None = None,
) -> DataFrame:
    """Parse ``text@label`` lines into a corpus with sequential IDs and random train/test/dev splits.

    Reads the lines from ``text_file`` if given. Writes the three TSV files under ``assets`` and the
    invalid lines to ``quarantine``.
    """
    out = Output(spark, output_dir)
    phrases, rejected = parse_phrases(
        read_lines(spark, text_file)
        if text_file
        else read_table(spark, input_dir, "phrase_lines")
    )
    corpus, _ = run_concurrently(
        spark,
        partial(number_and_split, phrases.drop("raw_label"), "line_id", seed),
        partial(out.table, "quarantine", rejected),
    )
    out.splits(SPLITS_FOLDER, corpus, "sentiment_id")
    return corpus.select("line_id", "text_id", "txt", "sentiment_id", "split_name")


def read_labelled_lines(
    spark: SparkSession, input_dir: str, assets_dir: str | None
) -> tuple[DataFrame, Categories]:
    """Read a multi-label corpus's lines and categories from ``assets_dir`` or the input tables."""
    if assets_dir is None:
        return read_table(spark, input_dir, "mood_lines"), read_mood_categories(
            spark, input_dir
        )
    lines = read_lines(spark, assets_dir, pattern=f"*{SPLIT_FILE_SUFFIX}")
    return lines, Categories.from_names(
        read_categories(spark, f"{assets_dir}/{CATEGORIES_FILE}")
    )


def mood_corpus_convert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    assets_dir: str | None = None,
) -> DataFrame:
    """Convert multi-label TSV lines and their category list into a tokenised corpus per split.

    If given, ``assets_dir`` holds the ``.tsv`` files and ``categories.txt``. Writes ``corpus``
    partitioned by split, ``categories.txt``, and the invalid lines to ``quarantine``. The result
    has space-separated tokens, and targets as a multi-hot string with one digit per category.
    """
    out = Output(spark, output_dir)
    lines, source_categories = read_labelled_lines(spark, input_dir, assets_dir)
    categories_path = out.write(
        CATEGORIES_FILE, partial(write_categories, spark, source_categories.names)
    )
    categories = Categories(
        source_categories.ids, tuple(read_categories(spark, categories_path))
    )
    documents, rejected = parse_labelled_lines(
        repartition_small_scan(lines), categories
    )
    corpus, _ = run_concurrently(
        spark,
        partial(out.table, CORPUS_TABLE, documents, partition_by="split_name"),
        partial(out.table, "quarantine", rejected),
    )
    return corpus.select(
        "line_id",
        # An empty partition value is read back as null.
        coalesce("split_name", lit("")).alias("split_name"),
        "text_id",
        array_join("tokens", " ").alias("tokens"),
        size("tokens").alias("n_tokens"),
        array_join(col("targets").cast("array<string>"), "").alias("cats"),
    )


def _write_direction_corpus(
    out: Output, headlines: DataFrame, ticker_series: DataFrame, seed: int
) -> DataFrame:
    labels = add_direction_label(ticker_series, TICKER_KEY).select("ds", "rise")
    corpus = number_and_split(
        join_daily(headlines, labels, on="news_date"), "news_id", seed
    )
    out.splits(SPLITS_FOLDER, corpus, "rise")
    return corpus.select("news_id", *_DIRECTION_COLUMNS)


def direction_corpus(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = 0,
    ticker: str = TARGET_TICKER,
) -> DataFrame:
    """Label headlines by whether ``ticker`` closes higher five rows later, and split at random.

    Headlines on days without a close are dropped. Writes the three TSV files under ``assets``.
    """
    closes = read_closes(spark, input_dir, STUDY_START, tickers=[ticker])
    headlines = read_headlines(spark, input_dir)
    return _write_direction_corpus(Output(spark, output_dir), headlines, closes, seed)


def panel_direction_corpus(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = 0,
    ticker: str = TARGET_TICKER,
    panel_csv: str | None = None,
) -> DataFrame:
    """Build the direction corpus from an exported regressor panel and all scraped news rows.

    Stories are not deduplicated. If ``panel_csv`` is omitted, the ticker's panel is exported first.
    Writes the three TSV files under ``assets``.
    """
    out = Output(spark, output_dir)
    if panel_csv is None:
        closes = read_closes(spark, input_dir, tickers=[ticker])
        export_panel(out, build_panel(spark, input_dir, closes))
    panel = read_exported_panel(spark, panel_csv or out.path(PANEL_FILE))
    headlines = clean_headlines(
        repartition_small_scan(read_table(spark, input_dir, "news_raw")), since=None
    )
    return _write_direction_corpus(
        out, headlines, panel.filter(col("ticker") == ticker), seed
    )


def ticker_direction_corpus(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label headlines with the direction of the ticker they mention, and split by date.

    Same-day headlines share a label, so a random split would leak labels into the test set.
    Writes the three TSV files under ``assets``.
    """
    mentions = materialize(
        with_mentioned_tickers(spark, input_dir, read_headlines(spark, input_dir))
    )
    # Labels are forward-looking, so closes from before the first headline are not needed.
    labels = add_direction_label(read_closes(spark, input_dir, STUDY_START), TICKER_KEY)
    labels = labels.select("ticker", col("ds").alias("news_date"), "rise")
    labelled = salted_join(
        mentions, labels, ["ticker", "news_date"], spread_by=["news_id"]
    )
    corpus = split_by_day(assign_ids(labelled, ["news_id", "ticker"]), "news_date")
    Output(spark, output_dir).splits(SPLITS_FOLDER, corpus, "rise")
    return corpus.select("news_id", "ticker", *_DIRECTION_COLUMNS)
