"""Tests for computing the exact AUC from sorted runs of scores."""

import numpy as np
import pyarrow as pa
import pytest

from driftline.text import evaluation
from driftline.text.batches import matrix_to_lists


@pytest.mark.parametrize("per_range", [1 << 19, 300])
def test_metrics_from_sorted_runs_match_pairwise_reference(
    spark, monkeypatch, per_range
):
    rng = np.random.default_rng(0)
    labels = ["plain", "tied", "crowded", "odd"]
    captured_bounds = []
    targets = (rng.random((2000, 4)) < 0.3).astype(np.int32)
    scores = (rng.random(targets.shape) + 0.3 * targets) / 1.3
    scores[:, 1], scores[:, 2] = scores[:, 1].round(1), 0.5 + 1e-9 * scores[:, 2]
    scores[:50, 3], scores[50:100, 3] = -1, 2
    # Nulls sort below every number, and NaN sorts above.
    values = pa.array(
        np.where(scores == 2, np.nan, scores).ravel(), mask=scores.ravel() == -1
    )
    score_lists = pa.ListArray.from_arrays(np.arange(2001) * 4, values)
    scored_df = spark.createDataFrame(
        pa.table({"targets": matrix_to_lists(targets), "scores": score_lists})
    )

    def capture_bounds(runs, original=evaluation._range_bounds):
        assert runs.count() <= 5 * len(labels)
        captured_bounds.append(original(runs))
        return captured_bounds[-1]

    monkeypatch.setattr(evaluation, "_range_bounds", capture_bounds)
    monkeypatch.setattr(evaluation, "_SCORES_PER_RANGE", per_range)
    rows = sorted(evaluation.label_metrics(scored_df.repartition(5), labels).collect())
    assert bool(captured_bounds[0]) == (per_range < 2000)
    for row, y_score, y_true in zip(rows, scores.T, targets.T, strict=True):
        pos = y_score[y_true == 1]
        neg = y_score[y_true == 0]
        assert row.auc == pytest.approx(
            np.sign(pos[:, None] - neg).mean() / 2 + 0.5, abs=1e-12
        )
        assert (row.n_positive, row.n_negative) == (len(pos), len(neg))
        assert (row.tp, row.fp) == ((pos >= 0.5).sum(), (neg >= 0.5).sum())
        assert row.fn == ((pos >= 0) & (pos < 0.5)).sum()
