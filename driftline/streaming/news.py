"""Streaming jobs for crawled pages and scraped headlines.

Duplicate stories can arrive at any time, so the headline streams keep every story's SHA-256 hash in
Spark's state store. Use the RocksDB provider, as the CLI does, to keep this state off-heap.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    collect_list,
    concat_ws,
    inline,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    unhex,
)

from driftline.functions.labels import label_array, top_label
from driftline.functions.strings import clean_text
from driftline.functions.tokens import tokenize
from driftline.operators import pages
from driftline.operators.news import (
    STORY_KEY,
    filter_dated_headlines,
    get_rejected_headlines,
)
from driftline.scratch import materialize, temporary_table
from driftline.sources.keyed_table import KeyedTable
from driftline.sources.output import Output
from driftline.streaming.arrivals import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    foreach_batch,
    foreach_batch_with_id,
    run,
    read_parquet_stream,
)
from driftline.text.classifier import Classifier
from driftline.text.sentiment import (
    daily_sentiment,
    label_sentiment,
    merge_daily_sentiment,
)

_LINK_KEYS = ("url", "listing_url")
_LISTING_SCHEMA = """listing_url string,
    headlines array<struct<cell_no: int, txt: string, url: string, date_text: string>>"""
_SENTIMENT_SCHEMA = """news_date date, n_headlines bigint,
    n_negative bigint, n_neutral bigint, n_positive bigint, sentiment double, batch_no bigint"""
_SCORED_SCHEMA = """raw_txt string, date_text string, news_date date, n_tokens int, n_known int,
    mood string, mood_score double, scores array<struct<label_name: string, score: double>>"""


def stream_scrape_news(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    layout: pages.Layout = pages.DEFAULT_LAYOUT,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Join headlines to their article dates as listings and articles arrive in any order.

    Each page is parsed once and upserted into ``pages``. A micro-batch then rebuilds, in
    ``headlines``, the listings that it contains or that link to its articles. A listing's headlines
    are stored in one row, so a newer fetch replaces or removes them atomically. The reverse index
    ``links`` maps an article to all listings that ever linked to it, so every read is a key lookup.
    """
    out = Output(spark, output_dir)
    precedence = ["fetched_at", "fetch_id"]
    pages_table = KeyedTable(
        spark, out.path("pages"), pages.CONTENT_SCHEMA, ["url"], precedence
    )
    listings_table = KeyedTable(
        spark, out.path("headlines"), _LISTING_SCHEMA, ["listing_url"]
    )
    links_table = KeyedTable(
        spark, out.path("links"), "url string, listing_url string", _LINK_KEYS
    )
    if pages_table.exists() and not links_table.exists():
        links_table.upsert(
            pages.extract_listing_links(pages_table.read(), layout)
            .select(*_LINK_KEYS)
            .distinct()
        )

    def process_batch(batch_df: DataFrame) -> None:
        fetched_df = pages_table.upsert(pages.extract_latest_content(batch_df, layout))
        links_table.upsert(
            pages.extract_listing_links(fetched_df, layout)
            .select(*_LINK_KEYS)
            .distinct()
        )
        fetched_urls_df = fetched_df.select("url")
        referrer_urls_df = links_table.read(among=fetched_urls_df).select("listing_url")
        affected_urls_df = fetched_urls_df.filter(layout.is_listing()).union(
            referrer_urls_df
        )
        with temporary_table(
            pages_table.read(among=affected_urls_df.distinct())
        ) as content_df:
            listings_table.upsert(_rebuild_listings(content_df, pages_table, layout))

    run(
        out,
        pace,
        headlines=foreach_batch(
            read_parquet_stream(spark, input_dir, "crawl_pages", pace), process_batch
        ),
    )
    return listings_table.read().select("listing_url", inline("headlines"))


def _rebuild_listings(
    content_df: DataFrame, pages_table: KeyedTable, layout: pages.Layout
) -> DataFrame:
    """Return one row per listing in ``content_df``, with headline dates from ``pages_table``."""
    links_df = pages.extract_listing_links(content_df, layout)
    dated_df = pages.join_article_dates(
        links_df, pages_table.read(among=links_df.select("url").distinct())
    )
    headlines = collect_list(struct("cell_no", "txt", "url", "date_text")).alias(
        "headlines"
    )
    listings_df = dated_df.groupBy("listing_url").agg(headlines)
    return content_df.select(col("url").alias("listing_url")).join(
        listings_df, "listing_url", "left"
    )


def _deduplicate_stories(raw_df: DataFrame) -> DataFrame:
    """Return the valid stories, deduplicated, as ``raw_txt, date_text, txt, news_date``."""

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    # Deduplicate map-side first to limit skew: streaming deduplication has no partial aggregation.
    valid_df = filter_dated_headlines(raw_df).select(*STORY_KEY, "news_date")
    digest = unhex(sha2(concat_ws(":", octet_length("txt"), *STORY_KEY), 256))
    hashed_df = valid_df.mapInArrow(
        deduplicate_within_batches, valid_df.schema
    ).withColumn("digest", digest)
    stories_df = hashed_df.dropDuplicates(["digest"])
    return stories_df.select(
        col("txt").alias("raw_txt"),
        "date_text",
        clean_text("txt").alias("txt"),
        "news_date",
    )


def stream_prepare_news(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Clean headlines, parse their dates and deduplicate them as overlapping scrape files arrive.

    New ``stories`` are appended exactly once, and rows without text or date go to ``quarantine``.
    """
    out = Output(spark, output_dir)
    raw_df = read_parquet_stream(spark, input_dir, "news_raw", pace)
    streams = {
        "stories": _deduplicate_stories(raw_df),
        "quarantine": get_rejected_headlines(raw_df),
    }
    writers = {
        name: stream_df.writeStream.format("parquet").option("path", out.path(name))
        for name, stream_df in streams.items()
    }
    run(out, pace, **writers)
    return spark.read.schema(streams["stories"].schema).parquet(out.path("stories"))


def stream_daily_sentiment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    model_dir: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Label incoming headlines with any saved classifier and update ``daily_sentiment``.

    Each day's row records the ID of the last batch applied to it, so batch replays are idempotent.
    """
    out = Output(spark, output_dir)
    model = Classifier.load(spark, model_dir).narrowed()
    sentiment_table = KeyedTable(
        spark, out.path("daily_sentiment"), _SENTIMENT_SCHEMA, ["news_date"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delta_df = materialize(
            daily_sentiment(label_sentiment(materialize(batch_df), model))
        )
        existing_df = sentiment_table.read(among=delta_df.select("news_date"))
        applied_dates_df = existing_df.filter(col("batch_no") == batch_id).select(
            "news_date"
        )
        combined_df = delta_df.unionByName(existing_df.drop("batch_no")).join(
            applied_dates_df, "news_date", "left_anti"
        )
        sentiment_table.upsert(
            merge_daily_sentiment(combined_df).withColumn("batch_no", lit(batch_id))
        )

    stories_df = _deduplicate_stories(
        read_parquet_stream(spark, input_dir, "news_raw", pace)
    )
    run(out, pace, daily_sentiment=foreach_batch_with_id(stories_df, process_batch))
    return sentiment_table.read().drop("batch_no")


def stream_vector_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    model_dir: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Score each incoming story once with a saved word-vector classifier of any size.

    Large vectors are projected once to per-label scores, and each micro-batch is joined to that
    materialized table, so neither has to fit in executor memory. Each new story is upserted into
    ``scored_stories`` with its token count (``n_tokens``), in-vocabulary token count (``n_known``)
    and all label scores. Returns each story with its top label.
    """
    out, model = Output(spark, output_dir), Classifier.load(spark, model_dir)
    if not model.embedder or model.embedder.encoder or model.embedder.features:
        raise ValueError(f"{model_dir} does not hold a classifier on mean word vectors")
    model = model.narrowed()
    scored_table = KeyedTable(
        spark, out.path("scored_stories"), _SCORED_SCHEMA, ["raw_txt", "date_text"]
    )

    def score_batch(batch_df: DataFrame) -> None:
        scored_df = model.score_tokens(
            materialize(batch_df).withColumn("tokens", tokenize("txt"))
        )
        label_score_cols = label_array(model.labels).alias("label_name"), col(
            "scores"
        ).alias("score")
        output_cols = {
            "n_tokens": size("tokens"),
            "mood": top_label("scores", model.labels),
            "mood_score": array_max("scores"),
            "scores": arrays_zip(*label_score_cols),
        }
        scored_table.upsert(scored_df.withColumns(output_cols))

    stories_df = _deduplicate_stories(
        read_parquet_stream(spark, input_dir, "news_raw", pace)
    )
    run(out, pace, scored_stories=foreach_batch(stories_df, score_batch))
    return scored_table.read().drop("scores")
