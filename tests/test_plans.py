"""Tests for the physical plan properties that determine performance at scale."""

import inspect
import re

import pytest

from driftline.catalog import JOBS
from driftline.plans import (
    backtests,
    baselines,
    features,
    forecasts,
    quotes,
    regressors,
)

# Jobs that write no output and need no trained model, so explain() shows their full plan.
DIRECT_JOBS = [
    job
    for job in JOBS.values()
    if not {"output_dir", "model_dir"} & {*inspect.signature(job).parameters}
]


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(job, mode: str = "simple") -> str:
        job(spark, small_dir).explain(mode)
        return capsys.readouterr().out

    return explain


def shuffle_keys(plan: str) -> list[str]:
    """Return the partitioning keys of each hash shuffle, in execution order."""
    matches = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    return [re.sub(r"#\w+", "", keys) for keys in reversed(matches)]


@pytest.mark.parametrize("job", DIRECT_JOBS)
def test_plan_has_no_cross_join_row_udf_or_global_window(plan_of, job):
    plan = plan_of(job)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    "job",
    [
        baselines.baseline_comparison,
        baselines.linear_backtest_direction,
        backtests.backtest_folds,
        forecasts.forecast_components,
    ],
)
def test_quotes_are_aggregated_by_day_before_single_shuffle_by_ticker(plan_of, job):
    plan = plan_of(job)
    assert shuffle_keys(plan) == ["ticker, ds", "ticker"]
    assert "partial_max" in plan


def test_regressors_use_broadcast_joins(plan_of):
    plan = plan_of(regressors.regressor_correlations)
    assert sorted(shuffle_keys(plan)) == ["report_date", "ticker", "ticker, ds"]
    assert plan.count("BroadcastHashJoin") == 2


@pytest.mark.parametrize(
    "job",
    [
        features.hashed_token_features,
        features.context_ngrams,
        features.pooled_word_vectors,
    ],
)
def test_document_features_avoid_hash_shuffle_and_tokenise_once(plan_of, job):
    plan = plan_of(job)
    assert not shuffle_keys(plan)
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (quotes.quote_panel_wide, "In(ticker"),
        (quotes.closes_on_dates, "In(quote_date"),
        (baselines.baseline_comparison, "GreaterThanOrEqual(quote_date,2020-01-01)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, job, pushed):
    (filters,) = re.findall("PushedFilters: .*", plan_of(job, "formatted"))
    assert pushed in filters
