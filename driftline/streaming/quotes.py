"""Streaming jobs for downloaded quotes.

A close can be revised at any time, so no watermark could safely evict its state. The output tables
hold the state instead, and each micro-batch is pre-aggregated before it is upserted.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    get,
    inline,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from driftline.forecast.metrics import forecast_metrics
from driftline.forecast.predict import load_models, predict
from driftline.operators.quotes import TICKER_KEY, latest_closes, select_quotes
from driftline.plans.updates import get_closes_table
from driftline.sources.keyed_table import KeyedTable
from driftline.sources.output import Output
from driftline.streaming.arrivals import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    foreach_batch,
    run,
    read_parquet_stream,
)

_TAIL_SCHEMA = """ticker string, last_ds date, last_y double, last_return double,
    rolling_mean double, tail array<struct<ds: date, fetched_at: timestamp_ntz, y: double>>"""
_SCORED_SCHEMA = (
    "ticker string, ds date, fetched_at timestamp_ntz, y double, yhat double"
)
_ERRORS_SCHEMA = """ticker string, n_scored bigint, mean_y double,
    mae double, pct_mae double, rmse double, bias double"""


def stream_daily_closes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert new, revised and late-arriving quotes into the daily ``closes`` table."""
    out = Output(spark, output_dir)
    closes_table = get_closes_table(out)
    quotes_df = select_quotes(read_parquet_stream(spark, input_dir, "fx_quotes", pace))
    run(
        out,
        pace,
        closes=foreach_batch(
            quotes_df, lambda batch_df: closes_table.upsert(latest_closes(batch_df))
        ),
    )
    return closes_table.read().drop("fetched_at")


def stream_rolling_mean(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    rows: int = 7,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each ticker's latest close, return and rolling mean in the ``latest`` table.

    Days are never deleted, so a day that leaves the trailing window of ``rows`` cannot re-enter it.
    That window is the only state a ticker needs, and a batch rewrites only the tickers it contains.
    """
    out = Output(spark, output_dir)
    latest_table = KeyedTable(spark, out.path("latest"), _TAIL_SCHEMA, TICKER_KEY)

    def process_batch(batch_df: DataFrame) -> None:
        existing_df = latest_table.read(among=batch_df.select("ticker").distinct())
        combined_df = batch_df.unionByName(existing_df.select("ticker", inline("tail")))
        latest_table.upsert(
            _summarise_trailing_windows(latest_closes(combined_df), rows)
        )

    quotes_df = select_quotes(read_parquet_stream(spark, input_dir, "fx_quotes", pace))
    run(out, pace, latest=foreach_batch(quotes_df, process_batch))
    return latest_table.read().drop("tail")


def _summarise_trailing_windows(closes_df: DataFrame, rows: int) -> DataFrame:
    recency_rank = row_number().over(Window.partitionBy("ticker").orderBy(desc("ds")))
    recent_df = closes_df.withColumn("age", recency_rank).filter(
        col("age") <= max(rows, 2)
    )
    newest_first = sort_array(collect_list(struct("ds", "fetched_at", "y")), asc=False)
    windows_df = recent_df.groupBy("ticker").agg(newest_first.alias("tail"))
    values = col("tail.y")
    window_sum = aggregate(F.slice(values, 1, rows), lit(0.0), lambda acc, y: acc + y)
    return windows_df.withColumns(
        {
            "last_ds": col("tail.ds")[0],
            "last_y": values[0],
            "last_return": try_divide(values[0], get(values, 1)) - 1,
            "rolling_mean": when(size(values) >= rows, window_sum / rows),
        }
    )


def stream_forecast_errors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    model_dir: str,
    start: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Evaluate saved models on incoming closes from ``start`` onward, without refitting.

    Maintains ``scored``, with ``y`` and ``yhat`` per ticker and day, and ``errors``, with running
    error metrics per ticker. A revised close replaces the error for its day.
    """
    out = Output(spark, output_dir)
    models = load_models(spark, model_dir)
    scored_table = KeyedTable(
        spark, out.path("scored"), _SCORED_SCHEMA, ["ticker", "ds"], ["fetched_at", "y"]
    )
    errors_table = KeyedTable(spark, out.path("errors"), _ERRORS_SCHEMA, TICKER_KEY)

    def process_batch(batch_df: DataFrame) -> None:
        updated_tickers_df = scored_table.upsert(
            predict(models, latest_closes(batch_df), TICKER_KEY)
        ).select("ticker")
        errors_table.upsert(
            forecast_metrics(
                scored_table.read(among=updated_tickers_df.distinct()), TICKER_KEY
            )
        )

    quotes_df = select_quotes(
        read_parquet_stream(spark, input_dir, "fx_quotes", pace), start=start
    )
    run(out, pace, errors=foreach_batch(quotes_df, process_batch))
    return errors_table.read()
