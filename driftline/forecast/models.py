"""Fit one additive model per series, producing a table with one row per model.

The table holds plain data in the units of ``y``. It can be stored as Parquet and joined like any
other table, and :mod:`driftline.forecast.predict` applies it without Python UDFs.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from driftline.forecast.additive import FittedModels, fit_folds
from driftline.forecast.chunks import map_series, append_columns, extend_schema
from driftline.forecast.design import Observations
from driftline.forecast.intervals import Residuals
from driftline.forecast.spec import COMPONENT_COLUMNS, DEFAULT_SPEC, ForecastSpec

# ``level`` and ``slope`` (per day) describe the trend on ``last_ds``. ``yearly_waves`` has one
# entry per harmonic and ``weekday_effects`` one per day, starting on Thursday; each is empty if
# its seasonality is disabled. ``sigma`` is the noise standard deviation, and
# ``drift * days ** 1.5`` is the uncertainty of the future trend.
# The last three columns are documented in :mod:`driftline.forecast.intervals`.
MODEL_SCHEMA = """
    n bigint, first_ds date, last_ds date, status string, rmse double, level double, slope double,
    changepoints array<struct<ds: date, change: double>>,
    yearly_waves array<struct<sine: double, cosine: double>>,
    weekday_effects array<double>,
    regressors array<struct<name: string, mean: double, std: double, weight: double>>,
    sigma double, drift double, converged boolean,
    noise double, walk_start double, walk_step double"""

# Caps task memory (about 70 KB per fold) regardless of the number of folds in a chunk.
_FOLDS_PER_BATCH = 2048


def fit_models(
    series_df: DataFrame,
    keys: Sequence[str],
    spec: ForecastSpec = DEFAULT_SPEC,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Fit a model to each series, using only rows with a finite ``y`` and finite regressors.

    Series with too few rows get the ``status`` "too_short" and are never forecast. The rest get
    "ok" and an in-sample ``rmse``. ``carry`` lists columns to copy from the first row. If the
    solver stops early, the fit is still usable, but ``converged`` is false.
    """
    passthrough_cols = [*keys, *carry]

    def fit_chunk(table: pa.Table, series_ids: np.ndarray) -> Iterator[pa.Table]:
        observations = Observations.of(table, spec)
        complete_idx = np.flatnonzero(observations.complete())
        observations, (starts, stops) = observations.take(
            complete_idx
        ), _get_series_bounds(series_ids[complete_idx])
        for batch, models in fit_in_batches(
            observations, starts, stops, spec, expand=False
        ):
            columns = _build_model_columns(
                models, observations, starts[batch], stops[batch], spec
            )
            yield append_columns(
                table.select(passthrough_cols).take(complete_idx[starts[batch]]),
                **columns,
            )

    input_df = series_df.select(*passthrough_cols, "ds", "y", *spec.columns)
    return map_series(
        input_df,
        keys,
        fit_chunk,
        extend_schema(series_df, passthrough_cols, MODEL_SCHEMA),
    )


def decompose(
    series_df: DataFrame, keys: Sequence[str], spec: ForecastSpec = DEFAULT_SPEC
) -> DataFrame:
    """Fit each series that has enough rows, and add the model components and ``yhat``.

    Rows without a ``y``, such as future dates, are excluded from the fit but still get components.
    """

    def decompose_chunk(table: pa.Table, series_ids: np.ndarray) -> Iterator[pa.Table]:
        observations = Observations.of(table, spec)
        train_mask = observations.complete()
        train_mask &= np.bincount(series_ids, train_mask)[series_ids] >= spec.min_rows
        starts, stops = _get_series_bounds(series_ids[train_mask])
        table_starts, table_stops = _get_series_bounds(
            series_ids, series_ids[train_mask][starts]
        )
        for batch, models in fit_in_batches(
            observations.take(train_mask), starts, stops, spec, expand=False
        ):
            folds, row_idx = expand_ranges(table_starts[batch], table_stops[batch])
            components = models.components(folds, observations.take(row_idx))
            columns = dict(zip(COMPONENT_COLUMNS, components, strict=True))
            yield append_columns(
                table.take(row_idx), **columns, yhat=components.sum(axis=0)
            )

    extra_schema = ", ".join(f"{name} double" for name in (*COMPONENT_COLUMNS, "yhat"))
    return map_series(
        series_df,
        keys,
        decompose_chunk,
        extend_schema(series_df, series_df.columns, extra_schema),
    )


def fit_in_batches(
    observations: Observations,
    starts: np.ndarray,
    stops: np.ndarray,
    spec: ForecastSpec,
    **options,
) -> Iterator[tuple[slice, FittedModels]]:
    """Fit folds in batches of bounded size, forwarding ``options`` to :func:`fit_folds`."""
    for batch_start in range(0, len(starts), _FOLDS_PER_BATCH):
        batch = slice(batch_start, batch_start + _FOLDS_PER_BATCH)
        yield batch, fit_folds(
            observations, starts[batch], stops[batch], spec, **options
        )


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ranges ``starts[i]:stops[i]`` into arrays of range index ``i`` and position."""
    lengths = stops - starts
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (stops - np.cumsum(lengths))[range_ids],
    )


def _get_series_bounds(
    series_ids: np.ndarray, selected_ids: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the start and stop indices of the selected series, or of all series by default."""
    selected_ids = np.unique(series_ids) if selected_ids is None else selected_ids
    return [
        np.searchsorted(series_ids, selected_ids, side) for side in ("left", "right")
    ]


def _build_model_columns(
    models: FittedModels,
    observations: Observations,
    starts: np.ndarray,
    stops: np.ndarray,
    spec: ForecastSpec,
) -> dict[str, np.ndarray | pa.Array]:
    """Build the ``MODEL_SCHEMA`` columns for series that are contiguous in ``observations``."""
    n_before, (folds, row_idx) = observations.n_before(), expand_ranges(starts, stops)
    sizes = n_before[stops] - n_before[starts]
    too_short = stops - starts < spec.min_rows
    errors = np.abs(
        models.components(folds, observations.take(row_idx)).sum(axis=0)
        - observations.y[row_idx]
    )
    if spec.weight:
        within_row_errors = np.vecdot(
            np.sqrt(observations.variances[row_idx]), models.weights[folds]
        )
        errors = np.hypot(errors, within_row_errors) * np.sqrt(
            observations.counts[row_idx]
        )
    rmse = np.hypot.reduceat(errors, starts - starts[0]) / np.sqrt(sizes)
    sine, cosine = np.hsplit(models.yearly, 2)
    return {
        "n": sizes,
        "first_ds": pa.array(observations.days[starts], pa.date32()),
        "last_ds": pa.array(models.last_day, pa.date32()),
        "status": np.where(too_short, "too_short", "ok"),
        "rmse": pa.array(rmse, mask=too_short),
        "level": models.level,
        "slope": models.slope,
        "changepoints": _to_list_array(
            models.n_changepoints,
            ds=models.changepoints.astype("datetime64[D]"),
            change=models.slope_changes,
        ),
        "yearly_waves": _to_list_array(
            models.has_yearly * sine.shape[1], sine=sine, cosine=cosine
        ),
        "weekday_effects": _to_list_array(models.has_weekly * 7, effect=models.weekly),
        "regressors": _to_list_array(
            np.full(len(sizes), len(spec.regressors)),
            name=np.broadcast_to(
                np.array(spec.regressors, dtype=str), models.means.shape
            ),
            mean=models.means,
            std=models.stds,
            weight=models.weights,
        ),
        "sigma": models.sigma,
        "drift": models.drift,
        "converged": models.converged,
        **Residuals.of(models, observations, starts, stops)._asdict(),
    }


def _to_list_array(lengths: np.ndarray, **matrices: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from the first ``lengths[i]`` entries of each row ``i``.

    With multiple matrices, the list items are structs with one field per matrix.
    """
    fields = [
        pa.array(m[np.arange(m.shape[1]) < lengths[:, None]]) for m in matrices.values()
    ]
    items = (
        pa.StructArray.from_arrays(fields, list(matrices))
        if len(fields) > 1
        else fields[0]
    )
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(lengths)], items)
