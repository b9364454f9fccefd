"""Jobs that update stored tables incrementally instead of rebuilding them.

Each table is a :class:`~driftline.sources.keyed_table.KeyedTable`: upserts are idempotent, and an
interrupted run leaves the table readable and is safe to retry.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from driftline.forecast.models import MODEL_SCHEMA, fit_models
from driftline.forecast.predict import forecast_weekdays
from driftline.forecast.spec import MIN_TRAINING_ROWS
from driftline.operators.news import STORY_KEY
from driftline.operators.quotes import TICKER_KEY, latest_closes, select_quotes
from driftline.operators.windows import full_series_window
from driftline.runtime import repartition_by_keys, run_concurrently
from driftline.sources.keyed_table import KeyedTable
from driftline.sources.output import Output
from driftline.sources.tables import SCHEMAS, read_table


def get_closes_table(out: Output) -> KeyedTable:
    """Return the daily closes table, which keeps the latest fetch regardless of merge order."""
    schema = "ticker string, ds date, fetched_at timestamp_ntz, y double"
    return KeyedTable(
        out.spark, out.path("closes"), schema, ["ticker", "ds"], ["fetched_at", "y"]
    )


def get_story_archive(out: Output) -> KeyedTable:
    """Return the news archive, which keeps the row with the lowest ``news_id`` for each story."""
    return KeyedTable(
        out.spark, out.path("archive"), SCHEMAS["news_raw"], STORY_KEY, ["~news_id"]
    )


def get_file_manifest(out: Output) -> KeyedTable:
    """Return the manifest of ingested scrape files, with their row and distinct story counts."""
    schema = "scrape_file string, n_rows bigint, n_stories bigint"
    return KeyedTable(out.spark, out.path("files"), schema, ["scrape_file"])


def get_models_table(out: Output) -> KeyedTable:
    """Return the forecast models table, where ``digest`` is a hash of each training series."""
    schema = f"ticker string, digest bigint, {MODEL_SCHEMA}"
    return KeyedTable(out.spark, out.path("models"), schema, TICKER_KEY)


def _read_old_and_new_closes(
    spark: SparkSession, input_dir: str, new_from: str
) -> tuple[DataFrame, DataFrame]:
    quotes = select_quotes(read_table(spark, input_dir, "fx_quotes"))
    is_new = col("fetched_at") >= lit(new_from).cast("timestamp_ntz")
    return latest_closes(quotes.filter(~is_new)), latest_closes(quotes.filter(is_new))


def merge_new_quotes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    new_from: str = "2024-01-01",
) -> DataFrame:
    """Upsert the quotes fetched on or after ``new_from`` into the daily ``closes`` table.

    Earlier quotes are read only if the table does not exist yet. Returns every row of the merged
    table with its ``old_y`` and whether it was inserted, updated or unchanged.
    """
    table = get_closes_table(Output(spark, output_dir))
    old_closes, new_closes = _read_old_and_new_closes(spark, input_dir, new_from)
    if not table.exists():
        table.upsert(old_closes)
    versioned_close = struct("fetched_at", "y")
    existing = table.read().select("ticker", "ds", versioned_close.alias("old"))
    upserted = table.upsert(new_closes).select(
        "ticker", "ds", versioned_close.alias("new")
    )
    merged = existing.join(upserted, ["ticker", "ds"], "full").select(
        "ticker",
        "ds",
        greatest("old", "new")["y"].alias("y"),
        col("old.y").alias("old_y"),
    )
    outcome = (
        when(col("old_y").isNull(), "inserted")
        .when(col("y") != col("old_y"), "updated")
        .otherwise("unchanged")
    )
    return merged.withColumn("outcome", outcome)


def ingest_news_files(out: Output, raw_news: DataFrame) -> None:
    """Upsert the rows of complete scrape files into the archive. Columns are matched by name."""
    first_row = F.min(struct("news_id", "scrape_file", "url")).alias("first")
    stories = raw_news.groupBy(*STORY_KEY).agg(first_row).select(*STORY_KEY, "first.*")
    file_counts = raw_news.groupBy("scrape_file").agg(
        count("*").alias("n_rows"),
        count_distinct(struct(*STORY_KEY)).alias("n_stories"),
    )
    run_concurrently(
        out.spark,
        partial(get_story_archive(out).upsert, stories),
        partial(get_file_manifest(out).upsert, file_counts),
    )


def append_news_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 2,
) -> DataFrame:
    """Ingest all scrape files into ``archive`` and report archived and duplicate rows per file.

    Whole files are hash-partitioned into ``batches``, so a failure loses only one batch of work.
    """
    if batches < 1:
        raise ValueError("there must be at least one batch")
    out = Output(spark, output_dir)
    raw_news = read_table(spark, input_dir, "news_raw")
    for batch in range(batches):
        ingest_news_files(
            out, raw_news.filter(pmod(F.hash("scrape_file"), lit(batches)) == batch)
        )
    archived_counts = (
        get_story_archive(out)
        .read()
        .groupBy("scrape_file")
        .agg(count("*").alias("n_archived"))
    )
    file_stats = (
        get_file_manifest(out)
        .read()
        .join(archived_counts, "scrape_file", "left")
        .fillna({"n_archived": 0})
    )
    return file_stats.withColumn("n_repeats", col("n_rows") - col("n_archived"))


def refit_changed_models(models_table: KeyedTable, closes: DataFrame) -> None:
    """Fit and upsert a model for each full series whose digest differs from the stored one."""
    digest = bit_xor(xxhash64("ds", "y")).over(full_series_window(TICKER_KEY))
    stored_digests = models_table.read().select(
        "ticker", col("digest").alias("stored_digest")
    )
    joined = repartition_by_keys(closes, TICKER_KEY).join(
        stored_digests, "ticker", "left"
    )
    changed_series = joined.withColumn("digest", digest).filter(
        "not digest <=> stored_digest"
    )
    models_table.upsert(fit_models(changed_series, TICKER_KEY, carry=["digest"]))


def refresh_forecasts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    new_from: str = "2024-06-01",
) -> DataFrame:
    """Upsert quotes fetched on or after ``new_from`` and refit only tickers whose history changed.

    If the ``closes`` and ``models`` tables do not exist yet, they are initialised from the earlier
    quotes. Returns each ticker's outcome (created, kept or refitted) and its next-weekday forecast.
    """
    out = Output(spark, output_dir)
    closes_table = get_closes_table(out)
    models_table = get_models_table(out)
    old_closes, new_closes = _read_old_and_new_closes(spark, input_dir, new_from)
    if not closes_table.exists():
        closes_table.upsert(old_closes)
    if not models_table.exists():
        refit_changed_models(models_table, closes_table.read())
    old_models = (
        models_table.read()
        .select("ticker", "n", "digest")
        .toDF("ticker", "n_old", "old_digest")
    )
    refit_changed_models(
        models_table,
        closes_table.read(
            among=closes_table.upsert(new_closes).select("ticker").distinct()
        ),
    )

    forecasts = forecast_weekdays(
        models_table.read(), ["ticker", "n", "digest"], periods=1
    )
    outcome = (
        when(col("n_old") < MIN_TRAINING_ROWS, "created")
        .when(col("digest") == col("old_digest"), "kept")
        .otherwise("refitted")
    )
    joined = forecasts.join(old_models, "ticker", "left").fillna({"n_old": 0})
    return joined.withColumnsRenamed({"n": "n_new", "ds": "next_ds"}).select(
        "ticker", "n_old", "n_new", outcome.alias("outcome"), "next_ds", "yhat"
    )
