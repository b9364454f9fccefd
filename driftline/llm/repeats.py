"""Exact substring deduplication using suffix sorting, following Lee et al. (2022).

A corpus-wide suffix array would not fit on one machine, but it is not needed: two byte windows can
only be equal if they have the same anchor (minimiser hash). Anchors, about one per 35 bytes, are
counted first, and text with a unique anchor is filtered out. The rest is shuffled to the task that
sorts the suffixes for its anchor, as *segments*: the bytes of the windows from ``start`` up to
``stop``. Hashes only determine partitioning; repeats are always detected by comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lag,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from driftline.llm.batches import byte_slices, split_batches_by_bytes
from driftline.llm.documents import (
    select_unique_id_texts,
    deduplicate_by_id,
    null_to_empty,
)
from driftline.llm.ragged import (
    from_binary_array,
    concat_ranges,
    find_run_offsets,
    offsets_to_segment_ids,
)
from driftline.llm.suffix_sort import (
    DIGIT_BYTES,
    find_anchor_runs,
    find_repeated_windows,
)
from driftline.runtime import get_parallelism, repartition_by_keys, create_local_df

# Fraction of documents sampled to detect hot anchors. Affects the query plan, never the result.
_SKEW_SAMPLE_FRACTION = 1 / 64
_HOT_ANCHORS_PER_PARTITION = 16

# Rare anchors that first occur in the same region of a text share a sort group, so a duplicate of
# that region is shuffled as a single segment.
_REGION_BYTES = 2048
_ANCHORS_PER_REGION = 64

_WINDOWS_PER_STEP = 1 << 15
_BYTES_PER_SORT = 1 << 17

_ANCHOR_SCHEMA = "anchor long, doc_id long, start long, n_windows long, recurs boolean"
_SEGMENT_SCHEMA = (
    "start long, stop long, `group` long, salted boolean, doc_id long, bytes binary"
)
_SPANS_TYPE = "array<struct<start: long, stop: long>>"


@dataclass(frozen=True, kw_only=True)
class RepeatSpec:
    """The minimum repeat length in bytes, and the approximate per-task limit on buffered windows."""

    min_bytes: int = 100
    group_windows: int = 1 << 20

    def __post_init__(self):
        if self.min_bytes < DIGIT_BYTES or self.group_windows < 1:
            raise ValueError(
                f"need min_bytes of {DIGIT_BYTES} or more, and room for a window"
            )


def remove_repeats(docs: DataFrame, spec: RepeatSpec = RepeatSpec()) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    An earlier occurrence has a smaller ``doc_id`` or a lower offset in the same text, and may
    overlap the later one. Substrings never cross document boundaries and are matched against the
    original input. The result has one row per ``doc_id`` with ``n_bytes``, the maximal removed
    ``spans`` (``start`` and exclusive ``stop``), and the ``kept`` bytes. A span may split a
    multi-byte character; use :func:`without_repeats` to get valid UTF-8.

    ``docs`` follows the identity rules of :mod:`driftline.llm.documents`, so duplicate rows do not
    count as repeats of each other. Null, empty and short texts have no spans. Empty input produces
    empty output.
    """
    texts = select_unique_id_texts(docs)
    spans = coalesce("spans", array().cast(_SPANS_TYPE))
    return texts.join(_find_repeated_spans(texts, spec), "doc_id", "left").select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        _bytes_outside_spans(col("text"), spans, whole_characters=False).alias("kept"),
    )


def without_repeats(docs: DataFrame, spec: RepeatSpec = RepeatSpec()) -> DataFrame:
    """Strip the spans found by :func:`remove_repeats` from each text, preserving all columns.

    Characters partially covered by a span are removed too. Null text stays null.
    """
    rows = deduplicate_by_id(docs).select(
        col("doc_id").cast("long"), struct("*").alias("row")
    )
    spans = _find_repeated_spans(
        rows.select("doc_id", null_to_empty("row.text").alias("text")), spec
    )
    text = _bytes_outside_spans(
        col("row.text"), col("spans"), whole_characters=True
    ).cast("string")
    updated_row = col("row").withField("text", text).alias("row")
    return rows.join(spans, "doc_id", "left").select(updated_row).select("row.*")


def _find_repeated_spans(texts: DataFrame, spec: RepeatSpec) -> DataFrame:
    """Return the repeated ``spans`` per ``doc_id``, omitting documents with no repeats."""
    width = spec.min_bytes
    start = col("start")
    stop = col("stop")
    is_repeat = col("bytes").isNull()
    candidates = texts.join(
        _merge_adjacent_runs(_assign_sort_groups(texts, spec), "group", "salted"),
        "doc_id",
    )
    segments = candidates.mapInArrow(partial(_extract_segments, width), _SEGMENT_SCHEMA)
    # Regroup each salted group's first occurrences by window hash to deduplicate across salts.
    position = col("at")
    window_bytes = substring("bytes", position - start + 1, width)
    windows = (
        _find_repeats_by_group(segments, width)
        .withColumn(
            "at", explode(sequence(start, when(is_repeat, start).otherwise(stop - 1)))
        )
        .withColumns(
            {
                "group": when(is_repeat, xxhash64("doc_id", position)).otherwise(
                    xxhash64(window_bytes)
                ),
                "salted": lit(False),
                "start": position,
                "stop": when(is_repeat, stop).otherwise(position + 1),
                "bytes": window_bytes,
            }
        )
    )
    return _merge_adjacent_runs(
        _find_repeats_by_group(windows, width).withColumn("stop", stop + width - 1)
    )


def _assign_sort_groups(texts: DataFrame, spec: RepeatSpec) -> DataFrame:
    """Return the runs of candidate duplicate windows, each assigned to a sort ``group``."""
    extract_anchors = partial(find_anchors, spec.min_bytes)
    sample = texts.sample(_SKEW_SAMPLE_FRACTION, seed=0).mapInArrow(
        extract_anchors, _ANCHOR_SCHEMA
    )
    anchors = texts.mapInArrow(extract_anchors, _ANCHOR_SCHEMA)
    anchors = anchors.join(broadcast(_find_hot_anchors(sample, spec)), "anchor", "left")

    # Hot anchors already have a size estimate, so spread their runs across partitions to avoid skew.
    position_hash = xxhash64("doc_id", "start")
    is_hot = col("estimate").isNotNull()
    anchor_window = Window.partitionBy("anchor", when(is_hot, position_hash))
    region = struct("doc_id", floor(col("start") / _REGION_BYTES))
    sized_anchors = anchors.withColumns(
        {
            "size": coalesce("estimate", F.sum("n_windows").over(anchor_window)),
            "region": F.min(region).over(anchor_window),
        }
    )
    size = col("size")
    n_salts = ceil(col("size") / spec.group_windows)
    region_group = when(
        size * _ANCHORS_PER_REGION <= spec.group_windows, xxhash64("region")
    )
    return sized_anchors.filter(
        is_hot | col("recurs") | (size > col("n_windows"))
    ).select(
        "doc_id",
        "start",
        (col("start") + col("n_windows")).alias("stop"),
        region_group.otherwise(xxhash64("anchor", pmod(position_hash, n_salts))).alias(
            "group"
        ),
        (n_salts > 1).alias("salted"),
    )


def _find_hot_anchors(sample: DataFrame, spec: RepeatSpec) -> DataFrame:
    """Return the most frequent anchors with an ``estimate`` of their window counts.

    The remaining anchors are too small to fill a task on their own.
    """
    spark = sample.sparkSession
    estimate = (
        (F.sum("n_windows") / _SKEW_SAMPLE_FRACTION).cast("long").alias("estimate")
    )
    sizes = (
        sample.groupBy("anchor")
        .agg(estimate)
        .filter(col("estimate") > spec.group_windows)
    )
    hot_anchors = sizes.orderBy(desc("estimate")).take(
        _HOT_ANCHORS_PER_PARTITION * get_parallelism(spark)
    )
    return create_local_df(spark, hot_anchors, sizes.schema)


def find_anchors(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share an anchor, flagging whether it ``recurs`` within the run.

    Long texts are processed in chunks. Chunk boundaries are relative to the start of each text, so
    a retried task produces the same runs regardless of input order.
    """
    for batch in split_batches_by_bytes(batches):
        (data, offsets), results = from_binary_array(batch["text"]), []
        n_windows = np.maximum(np.diff(offsets) - width + 1, 0)
        n_chunks = -(-n_windows // _WINDOWS_PER_STEP)
        offsets_in_text = (
            concat_ranges(np.zeros_like(n_chunks), n_chunks) * _WINDOWS_PER_STEP
        )
        chunk_starts = np.repeat(offsets[:-1], n_chunks) + offsets_in_text
        lengths = np.minimum(
            np.repeat(n_windows, n_chunks) - offsets_in_text, _WINDOWS_PER_STEP
        )
        for first, stop in pairwise(
            find_run_offsets(chunk_starts // _WINDOWS_PER_STEP)
        ):
            base_offset = chunk_starts[first]
            starts = concat_ranges(
                chunk_starts[first:stop] - base_offset, lengths[first:stop]
            )
            step_data = data[base_offset : base_offset + starts[-1] + width]
            anchors, run_starts, sizes, n_occurrences = find_anchor_runs(
                step_data, starts, width
            )
            results.append(
                (anchors, run_starts + base_offset, sizes, n_occurrences > 1)
            )
        if results:
            anchors, run_starts, sizes, recurs = map(
                np.concatenate, zip(*results, strict=True)
            )
            row_indices = np.searchsorted(offsets, run_starts, "right") - 1
            columns = [
                anchors,
                batch["doc_id"].take(row_indices),
                run_starts - offsets[row_indices],
                sizes,
                recurs,
            ]
            yield pa.record_batch(
                columns, ["anchor", "doc_id", "start", "n_windows", "recurs"]
            )


def _merge_adjacent_runs(runs: DataFrame, *keys: str) -> DataFrame:
    """Merge adjacent or overlapping runs with equal ``keys`` into sorted ``spans`` per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    continues_span = col("start") <= lag("stop", 1, -1).over(doc_window)
    for key in keys:
        continues_span &= col(key) == lag(key).over(doc_window)
    cumulative_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        runs.withColumn("opens", (~continues_span).cast("int"))
        .withColumn("span", F.sum("opens").over(cumulative_window))
        .groupBy("doc_id", "span", *keys)
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "stop", *keys))).alias("spans"))
    )


def _extract_segments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per span with its ``bytes``. Spark SQL would copy the full text per span."""
    for batch in split_batches_by_bytes(batches):
        (data, offsets), spans = from_binary_array(batch["text"]), batch["spans"]
        row_indices = offsets_to_segment_ids(spans.offsets.to_numpy())
        segments = pa.RecordBatch.from_struct_array(spans.flatten())
        starts, stops = (
            offsets[row_indices] + segments[field].to_numpy()
            for field in ("start", "stop")
        )
        contents = [
            data[start : stop + width - 1].tobytes()
            for start, stop in zip(starts, stops, strict=True)
        ]
        segments = segments.append_column("doc_id", batch["doc_id"].take(row_indices))
        yield segments.append_column("bytes", pa.array(contents, pa.binary()))


def _find_repeats_by_group(segments: DataFrame, width: int) -> DataFrame:
    """Find windows that repeat an earlier one in their ``group``, returned with null ``bytes``.

    First occurrences in ``salted`` groups are also returned, with their bytes. Each group is
    streamed in corpus order and only first occurrences are carried over between batches, so memory
    use does not grow with the number of duplicates.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in split_batches_by_bytes(batches, "bytes", _BYTES_PER_SORT):
            yield batch.filter(batch["bytes"].is_null())
            buffered.append(batch.filter(batch["bytes"].is_valid()))
            # Amortise the cost of re-sorting by waiting until the buffer is twice the carryover.
            if (
                sum(buffered_batch.nbytes for buffered_batch in buffered)
                >= 2 * buffered[0].nbytes
            ):
                completed, carryover = _find_repeats_in_segments(
                    buffered, width, batch["group"][-1].as_py()
                )
                buffered = [carryover]
                yield completed
        if buffered:
            yield _find_repeats_in_segments(buffered, width, None)[0]

    rows = segments.select("group", "salted", "doc_id", "start", "stop", "bytes")
    sorted_rows = repartition_by_keys(rows, ["group"]).sortWithinPartitions(
        "group", "doc_id", "start"
    )
    return sorted_rows.mapInArrow(process_partition, rows.schema.toNullable())


def _find_repeats_in_segments(
    batches: list[pa.RecordBatch], width: int, open_group: int | None
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the completed runs for :func:`_find_repeats_by_group` and the runs to carry over.

    The carryover holds the first occurrences in ``open_group``, which may continue in later batches.
    """
    rows = pa.concat_batches(batches).sort_by(
        [("doc_id", "ascending"), ("start", "ascending")]
    )
    data, offsets = from_binary_array(rows["bytes"])
    starts = concat_ranges(offsets[:-1], np.diff(offsets) - width + 1)
    is_repeat = find_repeated_windows(data, starts, width)
    runs = find_run_offsets(is_repeat[starts], starts - np.arange(len(starts)))
    run_starts = starts[runs[:-1]]
    sizes = np.diff(runs)
    row_indices = np.searchsorted(offsets, run_starts, "right") - 1

    run_batch = rows.select(["group", "salted", "doc_id"]).take(row_indices)
    is_carryover = ~is_repeat[run_starts] & (
        run_batch["group"].to_numpy() == open_group
    )
    has_bytes = is_carryover | ~is_repeat[run_starts] & run_batch["salted"].to_numpy(
        zero_copy_only=False
    )
    contents = [None] * len(run_starts)
    for run in np.flatnonzero(has_bytes):
        contents[run] = data[
            run_starts[run] : run_starts[run] + sizes[run] + width - 1
        ].tobytes()
    starts_in_text = (
        rows["start"].to_numpy()[row_indices] + run_starts - offsets[row_indices]
    )
    columns = [
        *run_batch.columns,
        starts_in_text,
        starts_in_text + sizes,
        pa.array(contents, rows["bytes"].type),
    ]
    run_batch = pa.record_batch(columns, schema=rows.schema)
    return run_batch.filter(
        (is_repeat[run_starts] | has_bytes) & ~is_carryover
    ), run_batch.filter(is_carryover)


def _bytes_outside_spans(
    text: Column, spans: Column, *, whole_characters: bool
) -> Column:
    """Return the bytes of the text that are not covered by any span."""

    def remove_spans(data: bytes, spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(span[field] for span in spans for field in ("start", "stop")),
            len(data),
        ]
        parts = (
            data[start:stop]
            for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
        )
        if whole_characters:
            return "".join(part.decode(errors="ignore") for part in parts).encode()
        return b"".join(parts)

    @arrow_udf("binary")
    def outside_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for row_slice in byte_slices(texts):
                pairs = zip(
                    texts[row_slice].to_pylist(),
                    spans[row_slice].to_pylist(),
                    strict=True,
                )
                yield pa.array(
                    [
                        remove_spans(data, row_spans) if row_spans else data
                        for data, row_spans in pairs
                    ],
                    pa.binary(),
                )

    # Mark as nondeterministic so the optimiser does not re-evaluate the UDF in filters.
    return outside_spans.asNondeterministic()(text.cast("binary"), spans)
