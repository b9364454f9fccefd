"""Rolling-origin backtests: refit each series at every cutoff and forecast the following days.

Cutoffs are boolean flags on the series' rows, so cutoff selection, fitting and forecasting share
one partitioning by series key, and history is never replicated per fold. A series with too many
cutoffs for one task is replicated once per batch of cutoffs.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    floor,
    lit,
    sequence,
)

from driftline.forecast.additive import fit_folds
from driftline.forecast.chunks import map_series, append_columns, extend_schema
from driftline.forecast.design import Observations
from driftline.forecast.intervals import Residuals
from driftline.forecast.models import expand_ranges, fit_in_batches
from driftline.forecast.spec import DEFAULT_SPEC, ForecastSpec
from driftline.functions.numeric import is_rise
from driftline.operators.windows import (
    expanding_window,
    aggregate_over_days,
    full_series_window,
)

HORIZON_DAYS = 14

_FLAG_NAMES = ("cutoff", "future")
_FOLD_SCHEMA = """trial int, cutoff date, y_cutoff double, n_train bigint,
    yhat double, yhat_lower double, yhat_upper double, converged boolean"""

# Exceeds the number of days between any two dates, so (series, day) can be encoded as one sort key.
_SERIES_KEY_STRIDE = 2.0**33


@dataclass(frozen=True, eq=False)
class Trial:
    """Backtest configuration: a model to refit wherever ``is_cutoff`` is true, and its horizon.

    Rows where ``is_future`` is true are forecast even though they have no ``y``.
    """

    is_cutoff: Column
    spec: ForecastSpec = DEFAULT_SPEC
    horizon_days: float = HORIZON_DAYS
    is_future: Column | bool = False

    @classmethod
    def holdout(
        cls, is_last_train_row: Column, spec: ForecastSpec = DEFAULT_SPEC
    ) -> "Trial":
        """Create a trial that fits once, up to the last training row, and forecasts the rest."""
        return cls(is_last_train_row, spec, math.inf)


def backtest(
    series: DataFrame,
    keys: Sequence[str],
    trial: Trial,
    carry: Sequence[str] = (),
    **options,
) -> DataFrame:
    """For each cutoff, fit on the ``n_train`` rows up to it and forecast those within the horizon.

    Rows missing ``y`` or a regressor can be cutoffs but are excluded from fitting and forecasting.
    Folds with too few training rows are skipped. The result contains the keys, ``ds``, ``y`` and
    ``carry`` columns of the forecast row; the ``cutoff`` and its ``y_cutoff``; the forecast; and
    the fit's ``converged`` flag. ``options`` are passed to :func:`run_trials`.
    """
    return run_trials(series, keys, {"": trial}, carry, **options).drop("trial")


def run_trials(
    series: DataFrame,
    keys: Sequence[str],
    trials: Mapping[str, Trial],
    carry: Sequence[str] = (),
    *,
    cutoffs_per_task: int | None = None,
    with_weights: bool = False,
    also_without: str | None = None,
) -> DataFrame:
    """Run several backtests in one pass over the series, labelled by name in the ``trial`` column.

    ``cutoffs_per_task`` splits a series across tasks without changing the forecasts. It adds a
    shuffle, and is worthwhile when series have many cutoffs or there are fewer series than cores.
    ``with_weights`` adds each fit's ``regressor_weights``, in units of ``y`` per regressor unit.
    ``also_without`` names a regressor to ablate. Each fold is refitted on the same rows without
    it, and that forecast is added as ``yhat_without``; ``converged`` then covers both fits.
    """
    passthrough_cols = [*keys, "ds", "y", *carry]
    input_cols = {
        name: None for trial in trials.values() for name in trial.spec.columns
    }
    cutoff_flags = {
        f"_cutoff_{i}": trial.is_cutoff for i, trial in enumerate(trials.values())
    }
    future_flags = {
        f"_future_{i}": lit(trial.is_future) for i, trial in enumerate(trials.values())
    }
    trial_configs = [(trial.spec, trial.horizon_days) for trial in trials.values()]

    def backtest_chunk(table: pa.Table, series_ids: np.ndarray) -> Iterator[pa.Table]:
        for i, config in enumerate(trial_configs):
            flags = [
                table[f"_{flag_name}_{i}"].fill_null(False).to_numpy()
                for flag_name in _FLAG_NAMES
            ]
            for row_indices, columns in _forecast_folds(
                table, series_ids, *flags, *config, also_without
            ):
                trial_ids = np.full(len(row_indices), i, np.int32)
                yield append_columns(
                    table.select(passthrough_cols).take(row_indices),
                    trial=trial_ids,
                    **columns,
                )

    input_df = series.withColumn("y", col("y").cast("double")).withColumns(
        cutoff_flags | future_flags
    )
    input_df = input_df.select(
        *(dict.fromkeys(passthrough_cols) | input_cols | cutoff_flags | future_flags)
    )
    if cutoffs_per_task:
        max_horizon = max(horizon for _, horizon in trial_configs)
        input_df = _explode_cutoff_batches(
            input_df, keys, list(cutoff_flags), max_horizon, cutoffs_per_task
        )
        keys = [*keys, "_batch"]
    forecast_ddl = _FOLD_SCHEMA + ", regressor_weights array<double>" * with_weights
    forecast_ddl += ", yhat_without double" * bool(also_without)
    forecasts = map_series(
        input_df,
        keys,
        backtest_chunk,
        extend_schema(input_df, passthrough_cols, forecast_ddl),
    )
    return forecasts.withColumn("trial", lit(list(trials))[col("trial")])


def _explode_cutoff_batches(
    series: DataFrame,
    keys: Sequence[str],
    flag_cols: Sequence[str],
    horizon: float,
    batch_size: int,
) -> DataFrame:
    """Replicate each row to every ``_batch`` of consecutive cutoffs that trains on or forecasts it.

    A row keeps its cutoff flags only in its own batch.
    """
    is_any_cutoff = coalesce(array_contains(array(*flag_cols), True), lit(False))
    running_count = count_if("_any").over(expanding_window(keys))
    is_bounded = math.isfinite(horizon)
    recent_count = (
        aggregate_over_days("count_if(_any)", keys, -int(horizon), 0)
        if is_bounded
        else running_count
    )
    cutoff_indices = {
        "_own": running_count - 1,
        "_first": running_count - recent_count,
        "_last": count_if("_any").over(full_series_window(keys)) - 1,
    }
    own_batch, first_batch, last_batch = (
        floor(col(name) / batch_size) for name in cutoff_indices
    )
    indexed_df = (
        series.withColumn("_any", is_any_cutoff)
        .withColumns(cutoff_indices)
        .filter("_first <= _last")
    )
    exploded_df = indexed_df.withColumn(
        "_batch", explode(sequence(first_batch, last_batch))
    )
    masked_flags = {
        name: col(name) & (col("_batch") == own_batch) for name in flag_cols
    }
    return exploded_df.withColumns(masked_flags).drop("_any", *cutoff_indices)


def _forecast_folds(
    table: pa.Table,
    series_ids: np.ndarray,
    is_cutoff: np.ndarray,
    is_future: np.ndarray,
    spec: ForecastSpec,
    horizon: float,
    also_without: str | None = None,
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield the forecast rows' indices and the columns to append, for each batch of folds."""
    all_rows = Observations.of(table, spec)
    cutoffs = np.flatnonzero(is_cutoff)
    sort_keys = series_ids * _SERIES_KEY_STRIDE + all_rows.days
    is_complete = all_rows.complete()
    target_indices = np.flatnonzero(
        is_complete | is_future & np.isfinite(all_rows.x).all(axis=1)
    )
    horizon = min(horizon, _SERIES_KEY_STRIDE / 2)
    starts = np.searchsorted(series_ids[is_complete], series_ids[cutoffs])
    stops = np.searchsorted(sort_keys[is_complete], sort_keys[cutoffs], "right")
    test_starts, test_stops = np.searchsorted(
        sort_keys[target_indices], sort_keys[cutoffs] + [[0], [horizon]], "right"
    )
    is_valid_fold = (stops - starts >= spec.min_rows) & (test_stops > test_starts)
    starts, stops, test_starts, test_stops = (
        bounds[is_valid_fold] for bounds in (starts, stops, test_starts, test_stops)
    )
    train_rows = all_rows.take(is_complete)
    cutoffs = cutoffs[is_valid_fold]
    n_before, (ablated_rows, ablated_spec) = train_rows.n_before(), _without(
        also_without, train_rows, spec
    )
    for batch, models in fit_in_batches(train_rows, starts, stops, spec):
        folds, test_positions = expand_ranges(test_starts[batch], test_stops[batch])
        origins = cutoffs[batch][folds]
        targets = all_rows.take(target_indices[test_positions])
        yhat = models.components(folds, targets).sum(axis=0)
        residuals = Residuals.of(models, train_rows, starts[batch], stops[batch])
        half_width = residuals.reach(models, folds, targets.days)
        columns = {
            "cutoff": table["ds"].take(origins),
            "y_cutoff": table["y"].take(origins),
            "n_train": (n_before[stops[batch]] - n_before[starts[batch]])[folds],
            "yhat": yhat,
            "yhat_lower": yhat - half_width,
            "yhat_upper": yhat + half_width,
            "converged": models.converged[folds],
            "regressor_weights": pa.ListArray.from_arrays(
                np.arange(len(folds) + 1) * len(spec.regressors),
                models.weights[folds].ravel(),
            ),
        }
        if also_without:
            ablated_models = fit_folds(
                ablated_rows, starts[batch], stops[batch], ablated_spec
            )
            targets, _ = _without(also_without, targets, spec)
            columns["yhat_without"] = ablated_models.components(folds, targets).sum(
                axis=0
            )
            columns["converged"] &= ablated_models.converged[folds]
        yield target_indices[test_positions], columns


def _without(
    regressor: str | None, rows: Observations, spec: ForecastSpec
) -> tuple[Observations, ForecastSpec]:
    """Return the observations and spec with ``regressor`` removed, if present."""
    if regressor not in spec.regressors:
        return rows, spec
    remaining_indices = [
        i for i, name in enumerate(spec.regressors) if name != regressor
    ]
    variances = (
        None
        if rows.variances is None
        else rows.variances.take(remaining_indices, axis=1)
    )
    varying = None if spec.varying and spec.varying[0] == regressor else spec.varying
    ablated_spec = replace(
        spec,
        regressors=tuple(spec.regressors[i] for i in remaining_indices),
        varying=varying,
    )
    return (
        rows._replace(x=rows.x.take(remaining_indices, axis=1), variances=variances),
        ablated_spec,
    )


def add_direction_flags(forecasts: DataFrame) -> DataFrame:
    """Flag whether the actual and predicted values each rose above the value at the cutoff."""
    return forecasts.withColumns(
        {
            "actual_rise": is_rise(col("y") - col("y_cutoff")),
            "predicted_rise": is_rise(col("yhat") - col("y_cutoff")),
        }
    )


def get_directions_at_horizon(
    forecasts: DataFrame, days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the forecasts exactly ``days`` after their cutoff, with direction flags added."""
    return add_direction_flags(forecasts.filter(datediff("ds", "cutoff") == days))
