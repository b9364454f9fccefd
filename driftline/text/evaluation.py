"""Evaluation metrics for multi-label classifiers.

All public functions take *scored* documents: ``targets`` (0 or 1) and ``scores`` are arrays with
one entry per label, in the same order as ``labels``.
"""

import zlib
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    length,
    lit,
    percentile_approx,
    posexplode,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from driftline.functions.labels import (
    THRESHOLD,
    label_array,
    labels_meeting_threshold,
    top_label,
)
from driftline.runtime import create_local_df
from driftline.scratch import temporary_table
from driftline.text.batches import coalesce_batches

_CONFUSION_COLUMNS = ("tp", "fp", "fn")
_CLASS_SIZE_COLUMNS = ("n_positive", "n_negative")

# A sorted run is a chunk of one label's distinct scores, ascending, with per-class document counts.
_SCORE_COUNTS_DTYPE = np.dtype(
    [("score", "<f8"), ("n_positive", "<i4"), ("n_negative", "<i4")]
)
_SCORES_PER_RUN = 1 << 12
_SCORES_PER_RANGE = 1 << 19
_BYTES_PER_SORT = 16 << 20

# Sentinel for null scores, which rank lowest and are excluded from the confusion counts.
_MISSING_SCORE = float(np.finfo(float).min)


def predict_labels(
    scored: DataFrame, labels: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Add the labels meeting the threshold (``chosen``) and the top label. Targets are optional."""
    predicted_labels = labels_meeting_threshold("scores", labels, threshold)
    return scored.withColumns(
        {
            "chosen": array_join(predicted_labels, ","),
            "n_chosen": size(predicted_labels),
            "top_label": top_label("scores", labels),
            "top_score": array_max("scores"),
        }
    )


def explode_label_predictions(
    scored: DataFrame,
    labels: Sequence[str],
    id_column: str,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``gold`` (ground truth), ``score`` and ``predicted`` per document and label."""
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return _explode_outcomes(scored, id_column).select(
        id_column, _label_name_column(labels), "gold", "score", predicted
    )


def classification_report(
    scored: DataFrame,
    labels: Sequence[str],
    threshold: float = THRESHOLD,
    with_auc: bool = False,
) -> DataFrame:
    """Return confusion counts, precision, recall and F1 by ``scope``: label, micro and macro.

    Undefined ratios are 0. The micro row pools the counts; the macro row takes unweighted means.
    ``auc`` is opt-in because it requires sorting the scores.
    """
    if with_auc:
        return _with_averages(label_metrics(scored, labels, threshold))
    counts = _confusion_counts(col("gold"), 1 - col("gold"), threshold)
    per_label = (
        _explode_outcomes_for_all_labels(scored, labels)
        .groupBy("label_no")
        .agg(*counts)
    )
    return _with_averages(_with_precision_recall_f(per_label, labels))


def roc_auc(scored: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return each label's class sizes and ``auc``, plus the macro average of the non-null AUCs."""
    rows = collect_list(struct("label_name", "n_positive", "n_negative", "auc")).alias(
        "rows"
    )
    summary = label_metrics(scored, labels).agg(rows, avg("auc").alias("macro_auc"))
    return summary.select(inline("rows"), "macro_auc")


def label_metrics(
    scored: DataFrame, labels: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Compute class sizes, confusion counts, precision, recall, F1 and exact ``auc`` per label.

    AUC is the fraction of concordant positive-negative pairs, with ties counting as half, and is
    null if only one class is present. Each task sorts its scores into runs, which are split by
    score range and shuffled as one binary value per segment. Pairs are counted with cumulative
    sums, first within each range and then across range totals, which bounds the number of scores
    any task sorts. One row per label is collected to the driver.
    """
    positives = col("n_positive")
    negatives = col("n_negative")
    negatives_below = col("below")
    score = coalesce(col("score").cast("double"), lit(_MISSING_SCORE)).alias("score")
    outcomes = (
        _explode_outcomes(scored)
        .filter("gold in (0, 1)")
        .select("label_no", score, "gold")
    )
    count_fields = ", ".join(
        f"{name} bigint" for name in (*_CLASS_SIZE_COLUMNS, *_CONFUSION_COLUMNS)
    )
    run_schema = "label_no int, sample double, run binary"
    with temporary_table(outcomes.mapInArrow(_sort_into_runs, run_schema)) as runs:
        segments = runs.select("label_no", lit(0).alias("range_no"), "run")
        if bounds := _range_bounds(runs):
            segments = runs.mapInArrow(
                partial(_split_runs_by_range, bounds), segments.schema
            )
        range_counts = segments.groupBy("label_no", "range_no").applyInArrow(
            lambda group: _compute_range_counts(group, threshold),
            f"label_no int, range_no int, {count_fields}, ordered double",
        )
        concordant_pairs = F.sum(
            col("ordered") + positives * negatives_below.cast("double")
        )
        auc = try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        )
        cumulative_window = Window.partitionBy("label_no").orderBy("range_no")
        per_label = (
            range_counts.withColumn(
                "below", F.sum(negatives).over(cumulative_window) - negatives
            )
            .groupBy("label_no")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in (*_CLASS_SIZE_COLUMNS, *_CONFUSION_COLUMNS)
                ],
                auc.alias("auc"),
            )
        )
        rows_by_label = {row.label_no: row for row in per_label.collect()}
    defaults = {
        i: (i, *[0] * len(_CLASS_SIZE_COLUMNS + _CONFUSION_COLUMNS), None)
        for i in range(len(labels))
    }
    rows = list((defaults | rows_by_label).values())
    return _with_precision_recall_f(
        create_local_df(scored.sparkSession, rows, per_label.schema), labels
    )


def _sum_counts_by_score(scores: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """Return the distinct scores in ascending order, then each count array summed by score."""
    distinct, inverse = np.unique(scores, return_inverse=True)
    return [
        distinct,
        *[np.bincount(inverse, weights).astype(np.int64) for weights in counts],
    ]


def _sort_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sorted runs, each with a ``sample`` score for choosing range bounds."""
    for batch in coalesce_batches(batches, _BYTES_PER_SORT):
        labels, scores, gold = (
            column.to_numpy() for column in batch.sort_by("label_no").columns
        )
        starts, run_labels, runs = np.flatnonzero(np.diff(labels, prepend=-1)), [], []
        for group in map(slice, starts, [*starts[1:], None]):
            counts = np.rec.fromarrays(
                _sum_counts_by_score(scores[group], gold[group], 1 - gold[group]),
                _SCORE_COUNTS_DTYPE,
            )
            runs += np.split(
                counts, range(_SCORES_PER_RUN, len(counts), _SCORES_PER_RUN)
            )
            run_labels += [labels[group.start]] * (len(runs) - len(run_labels))
        samples = [run["score"][zlib.crc32(run) % len(run)] for run in runs]
        packed = [run.tobytes() for run in runs]
        yield pa.record_batch(
            {"label_no": np.int32(run_labels), "sample": samples, "run": packed}
        )


def _range_bounds(runs: DataFrame) -> dict[int, list[float]]:
    """Return per-label bounds for similarly sized score ranges, or ``{}`` if one range suffices."""
    sizes = runs.groupBy("label_no").agg(F.sum(length("run")).alias("size"))
    max_bytes = max((row.size for row in sizes.collect()), default=0)
    n_ranges = max_bytes // (_SCORES_PER_RANGE * _SCORE_COUNTS_DTYPE.itemsize) + 1
    if n_ranges == 1:
        return {}
    bounds = percentile_approx("sample", [i / n_ranges for i in range(1, n_ranges)])
    return dict(runs.groupBy("label_no").agg(bounds).collect())


def _split_runs_by_range(
    bounds: Mapping[int, Sequence[float]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        rows = []
        for label, run in zip(batch["label_no"].to_pylist(), batch["run"], strict=True):
            counts = np.frombuffer(run.as_py(), _SCORE_COUNTS_DTYPE)
            segments = np.split(
                counts, counts["score"].searchsorted(bounds.get(label, []))
            )
            rows += [
                (label, i, seg.tobytes()) for i, seg in enumerate(segments) if len(seg)
            ]
        *keys, segments = zip(*rows, strict=True)
        yield pa.record_batch(
            [*np.int32(keys), segments], ["label_no", "range_no", "run"]
        )


def _compute_range_counts(runs: pa.Table, threshold: float) -> pa.Table:
    """Compute class sizes, confusion counts and concordant pairs (``ordered``) for one range."""
    counts = np.frombuffer(b"".join(runs["run"].to_pylist()), _SCORE_COUNTS_DTYPE)
    scores, positives, negatives = _sum_counts_by_score(
        *[counts[name] for name in _SCORE_COUNTS_DTYPE.names]
    )
    has_score = scores != _MISSING_SCORE
    below_threshold = scores < threshold
    per_score = {
        "n_positive": positives,
        "n_negative": negatives,
        "tp": positives[has_score & ~below_threshold],
        "fp": negatives[has_score & ~below_threshold],
        "fn": positives[has_score & below_threshold],
        "ordered": positives * (negatives.cumsum() - negatives / 2),
    }
    keys = {name: runs[name][:1] for name in ("label_no", "range_no")}
    return pa.table(keys | {name: [values.sum()] for name, values in per_score.items()})


def _explode_outcomes(scored: DataFrame, *keep_columns: str) -> DataFrame:
    pairs = arrays_zip(col("targets").alias("gold"), col("scores").alias("score"))
    exploded = scored.select(
        *keep_columns, posexplode(pairs).alias("label_no", "outcome")
    )
    return exploded.select(*keep_columns, "label_no", "outcome.*")


def _explode_outcomes_for_all_labels(
    scored: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Explode outcomes, adding uncounted null rows so even an empty corpus reports every label."""
    placeholders = create_local_df(
        scored.sparkSession, [(i,) for i in range(len(labels))], "label_no int"
    )
    return _explode_outcomes(scored).unionByName(placeholders, allowMissingColumns=True)


def _label_name_column(labels: Sequence[str]) -> Column:
    return label_array(labels)[col("label_no")].alias("label_name")


def _confusion_counts(
    positives: Column, negatives: Column, threshold: float
) -> list[Column]:
    predicted = col("score") >= threshold
    cases = {
        "tp": when(predicted, positives),
        "fp": when(predicted, negatives),
        "fn": when(~predicted, positives),
    }
    return [zeroifnull(F.sum(case)).alias(name) for name, case in cases.items()]


def _precision_recall_f_columns(
    tp: Column, fp: Column, fn: Column
) -> dict[str, Column]:
    ratios = {
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f_score": (2 * tp, 2 * tp + fp + fn),
    }
    return {name: zeroifnull(try_divide(*ratio)) for name, ratio in ratios.items()}


def _with_precision_recall_f(per_label: DataFrame, labels: Sequence[str]) -> DataFrame:
    return per_label.withColumns(
        {
            "label_name": _label_name_column(labels),
            **_precision_recall_f_columns(*map(col, _CONFUSION_COLUMNS)),
        }
    )


def _with_averages(per_label: DataFrame) -> DataFrame:
    counts = {name: zeroifnull(F.sum(name)) for name in _CONFUSION_COLUMNS}
    micro = _precision_recall_f_columns(**counts)
    macro = {name: zeroifnull(avg(name)) for name in micro}
    if "auc" in per_label.columns:
        micro["auc"], macro["auc"] = lit(None).cast("double"), avg("auc")

    def build_row(scope: str, label: Column, metrics: dict[str, Column]) -> Column:
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        return struct(
            lit(scope).alias("scope"), label.alias("label_name"), *metric_columns
        )

    label_row = build_row(
        "label", col("label_name"), {name: col(name) for name in counts | micro}
    )
    averages = array(
        build_row("micro", lit("all"), counts | micro),
        build_row("macro", lit("all"), counts | macro),
    )
    report = per_label.agg(concat(collect_list(label_row), averages).alias("lines"))
    return report.select(inline("lines"))
