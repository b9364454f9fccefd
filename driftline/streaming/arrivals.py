"""Helpers for reading file streams and running streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from driftline.scratch import scratch_scope
from driftline.sources.delimited import READ_OPTIONS
from driftline.sources.output import Output
from driftline.sources.tables import SCHEMAS, table_path

_POLL_SECONDS = 5


@dataclass(frozen=True, kw_only=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: Maximum files per micro-batch. The rest are deferred to later batches.
        interval: Processing-time trigger interval, such as "1 minute". If unset, the query stops
            after processing all available files.
    """

    files_per_batch: int = 1000
    interval: str | None = None


CATCH_UP_TRIGGER = TriggerConfig()


def _build_stream_reader(
    spark: SparkSession, table_name: str, pace: TriggerConfig
) -> DataStreamReader:
    return spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", pace.files_per_batch
    )


def read_parquet_stream(
    spark: SparkSession, input_dir: str, table_name: str, pace: TriggerConfig
) -> DataFrame:
    """Stream Parquet files from an input table's directory."""
    return _build_stream_reader(spark, table_name, pace).parquet(
        table_path(input_dir, table_name)
    )


def read_csv_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    pace: TriggerConfig,
    *,
    multi_line: bool,
) -> DataFrame:
    """Stream CSV files, each with a header, from the directory ``<table_name>.csv``."""
    reader = _build_stream_reader(spark, table_name, pace).options(
        **READ_OPTIONS, multiLine=multi_line
    )
    return reader.csv(f"{input_dir}/{table_name}.csv", header=True, enforceSchema=False)


def foreach_batch(
    stream_df: DataFrame, batch_fn: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Pass each micro-batch's new or updated rows to ``batch_fn``, which must be idempotent."""
    return foreach_batch_with_id(stream_df, lambda batch_df, _: batch_fn(batch_df))


def foreach_batch_with_id(
    stream_df: DataFrame, batch_fn: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Like :func:`foreach_batch`, with the batch ID. Scratch tables are deleted after each batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_fn(batch_df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


def run(out: Output, pace: TriggerConfig, **writers: DataStreamWriter) -> None:
    """Run streaming queries, each checkpointed under its name, until all terminate or one fails."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    active_queries = []
    try:
        for name, writer in writers.items():
            checkpoint_path = out.path(f"checkpoints/{name}")
            active_queries.append(
                writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
            )
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
