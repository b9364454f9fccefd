"""Tests for the table that the second training stage reads on each iteration."""

from driftline.runtime import create_local_df
from driftline.text import training
from tests.support import collect_sorted_rows


def test_second_stage_reads_batched_examples(spark, monkeypatch):
    rows = [([i % 2, 2 + i % 7], [i % 2]) for i in range(2000)]
    train_df = create_local_df(spark, rows, "buckets array<int>, targets array<int>")
    row_counts = []

    def fit_spy(examples, *args, original=training.fit_logistic):
        row_counts.append(examples.count())
        return original(examples, *args)

    monkeypatch.setattr(training, "fit_logistic", fit_spy)
    (model,) = training.train_on_tokens(
        train_df.coalesce(1), ["odd"], [training.CandidateConfig()]
    )
    assert row_counts == [1]
    scored_rows = collect_sorted_rows(model.score(train_df).select("targets", "scores"))
    assert all(round(score) == target for (target,), (score,) in scored_rows)
