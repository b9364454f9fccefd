"""Compute the Gram matrices (inner products) used to fit each fold of a time series.

A *fold* is a prefix of a series. Folds of the same series share cumulative sums over its rows, so
additional folds need no extra pass over the data, and no fold uses rows after its cutoff.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from driftline.forecast.spec import WEEKLY, YEARLY, ForecastSpec, Seasonality

# Column indices in the design matrix. The regressors come next, followed by the target.
OFFSET, SLOPE = 0, 1
YEARLY_FOURIER_COLUMNS = slice(2, 2 + 2 * YEARLY.harmonics)
WEEKLY_FOURIER_COLUMNS = slice(
    YEARLY_FOURIER_COLUMNS.stop, YEARLY_FOURIER_COLUMNS.stop + 2 * WEEKLY.harmonics
)
FIRST_REGRESSOR_INDEX = WEEKLY_FOURIER_COLUMNS.stop

_REGRESSOR_COLUMNS = slice(FIRST_REGRESSOR_INDEX, -1)

# Regressor variation below this is only rounding error, e.g. in a mean of constant values.
_MIN_RELATIVE_STD = 1e-13

# Number of folds scaled per block, chosen so that their matrices fit in the CPU cache.
_BLOCK_SIZE = 16


class Observations(NamedTuple):
    """Rows as NumPy arrays: epoch ``days``, the target ``y``, and one ``x`` column per regressor.

    Weighted rows also have observation ``counts`` and within-row ``variances``, which have the
    same shape as ``x``.
    """

    days: np.ndarray
    y: np.ndarray
    x: np.ndarray
    counts: np.ndarray | None = None
    variances: np.ndarray | None = None

    @classmethod
    def of(cls, table: pa.Table, spec: ForecastSpec) -> "Observations":
        """Extract the columns required by ``spec`` from an Arrow table. Nulls become NaN."""
        values = np.column_stack(
            [table[name].to_numpy() for name in ("y", *spec.regressors)]
        )
        values = values.astype(float, copy=False)
        unweighted = cls(
            table["ds"].cast(pa.int32()).to_numpy(), values[:, 0], values[:, 1:]
        )
        if not spec.weight:
            return unweighted
        variances = np.zeros_like(unweighted.x)
        if spec.varying:
            variances[:, spec.regressors.index(spec.varying[0])] = table[
                spec.varying[1]
            ].to_numpy()
        return unweighted._replace(
            counts=table[spec.weight].to_numpy(), variances=variances
        )

    def take(self, indices: np.ndarray | slice) -> "Observations":
        """Return the selected rows."""
        return Observations(
            *[array if array is None else array[indices] for array in self]
        )

    def complete(self) -> np.ndarray:
        """Return a mask of rows that are finite in every column and have a count of at least 1."""
        is_finite = np.isfinite(self.y) & np.isfinite(self.x).all(axis=1)
        if self.counts is None:
            return is_finite
        return is_finite & (self.counts >= 1) & np.isfinite(self.variances).all(axis=1)

    def n_before(self) -> np.ndarray:
        """Return the observation count before each row, then the total. Rows must be complete."""
        if self.counts is None:
            return np.arange(len(self.y) + 1)
        return np.cumulative_sum(self.counts, dtype=np.int64, include_initial=True)


@dataclass(frozen=True)
class Design:
    """Regression inputs, with each fold scaled by its own rows. Arrays have one entry per fold.

    Attributes:
        sizes: Number of observations.
        span: Number of days over which scaled time runs from 0 to 1.
        peak: Maximum ``|y|``. The target is the change in ``y`` since the first row, divided by it.
        n_changepoints: Number of active entries in ``changepoints``, which holds epoch days.
        means: Mean of each regressor. ``stds`` holds the sample standard deviations.
        factors: Scale factor for each column. Zero disables the column.
        mixing: Linear transform from the offset and raw regressors to standardized regressors.
        knot_times: Days from the first row to each changepoint.
        products: Unscaled Gram matrix of the model columns and the target.
        across: Inner products of each hinge ``max(t - changepoint, 0)`` with those columns.
    """

    sizes: np.ndarray
    span: np.ndarray
    peak: np.ndarray
    n_changepoints: np.ndarray
    changepoints: np.ndarray
    means: np.ndarray
    stds: np.ndarray
    factors: np.ndarray
    mixing: np.ndarray
    knot_times: np.ndarray
    products: np.ndarray
    across: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Design":
        """Return the selected folds."""
        return Design(*[array[indices] for array in vars(self).values()])

    def scaled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the scaled Gram matrix blocks: hinge-hinge, hinge-column and column-column."""
        rescale = partial(_rescale_columns, factors=self.factors, mixing=self.mixing)
        hinge_gram = _hinge_gram(self.across, self.knot_times)
        cross_gram = rescale(self.across)
        hinge_gram /= self.span[:, None, None] ** 2
        cross_gram /= self.span[:, None, None]
        return hinge_gram, cross_gram, rescale(rescale(self.products.mT).mT)

    @property
    def gram(self) -> np.ndarray:
        """The full scaled Gram matrix of the hinges, the model columns and the target."""
        n_folds, k, n_columns = self.across.shape
        gram = np.empty((n_folds, k + n_columns, k + n_columns))
        for block in (
            slice(i, i + _BLOCK_SIZE) for i in range(0, n_folds, _BLOCK_SIZE)
        ):
            gram[block, :k, :k], cross_gram, gram[block, k:, k:] = self.take(
                block
            ).scaled()
            gram[block, :k, k:], gram[block, k:, :k] = cross_gram, cross_gram.mT
        return gram

    @property
    def line_gram(self) -> np.ndarray:
        """The submatrix of :attr:`gram` for the offset, the slope and the target."""
        indices = np.array([OFFSET, SLOPE, -1])
        factors = self.factors[:, indices]
        return (
            self.products[:, indices[:, None], indices]
            * factors[..., None]
            * factors[:, None]
        )


def build_fold_design(
    observations: Observations,
    starts: np.ndarray,
    stops: np.ndarray,
    spec: ForecastSpec,
) -> Design:
    """Build the design for each fold ``observations[starts[i]:stops[i]]``.

    All rows must be complete, and the bounds must be in ascending order.
    """
    lengths = stops - starts
    first_rows = observations.take(starts)
    n_before = observations.n_before()
    sizes = n_before[stops] - n_before[starts]
    span = np.maximum(observations.days[stops - 1] - first_rows.days, 1.0)
    n_changepoints, knots = _place_changepoints(sizes, spec)
    if observations.counts is not None:
        knot_rows = (
            np.searchsorted(n_before, n_before[starts, None] + knots, "right") - 1
        )
        n_changepoints, knots = _deduplicate_knots(
            knot_rows - starts[:, None], lengths[:, None] - 1
        )
    changepoints = observations.days[starts[:, None] + knots]

    k = knots.shape[1]
    n_columns = FIRST_REGRESSOR_INDEX + observations.x.shape[1] + 1
    gram, cross_gram = (
        np.empty((len(starts), n_rows, n_columns)) for n_rows in (n_columns, k)
    )
    y_scale, peak = np.empty((2, len(starts)))
    for folds in starmap(
        slice, pairwise([0, *np.flatnonzero(np.diff(starts)) + 1, len(starts)])
    ):
        series = observations.take(slice(starts[folds][0], stops[folds][-1]))
        peak[folds] = _accumulate_inner_products(
            series, lengths[folds], knots[folds], gram[folds], cross_gram[folds]
        )
        y_scale[folds] = peak[folds][0]
    mean_shifts = gram[:, OFFSET, _REGRESSOR_COLUMNS] / sizes[:, None]
    sum_squares = (
        np.einsum("fii->fi", gram)[:, _REGRESSOR_COLUMNS]
        - sizes[:, None] * mean_shifts**2
    )
    stds = np.sqrt(np.maximum(sum_squares, 0) / np.maximum(sizes - 1, 1)[:, None])

    factors = np.ones(gram.shape[:2])
    factors[:, SLOPE], factors[:, -1] = 1 / span, y_scale / peak
    factors[:, YEARLY_FOURIER_COLUMNS] = spec.seasonal & (
        span[:, None] >= YEARLY.min_days
    )
    factors[:, WEEKLY_FOURIER_COLUMNS] = spec.seasonal & (
        span[:, None] >= WEEKLY.min_days
    )
    factors[:, _REGRESSOR_COLUMNS] = 1 / np.where(
        stds > _MIN_RELATIVE_STD * np.abs(first_rows.x), stds, np.inf
    )

    mixing = np.eye(mean_shifts.shape[1] + 1) * np.insert(
        factors[:, None, _REGRESSOR_COLUMNS], 0, 1, axis=2
    )
    mixing[:, 0, 1:] = -mean_shifts * factors[:, _REGRESSOR_COLUMNS]
    gram_fields = (
        mixing,
        (changepoints - first_rows.days[:, None]).astype(float),
        gram,
        cross_gram,
    )
    means = first_rows.x + mean_shifts
    return Design(
        sizes,
        span,
        peak,
        n_changepoints,
        changepoints,
        means,
        stds,
        factors,
        *gram_fields
    )


def fourier_features(days: np.ndarray, season: Seasonality) -> np.ndarray:
    """Return the seasonality's Fourier terms for each day: all sines, then all cosines."""
    table = _build_fourier_table(season)
    return table.take(days % len(table), axis=0)


@cache
def _build_fourier_table(season: Seasonality) -> np.ndarray:
    """Precompute daily Fourier terms until they repeat exactly, as powers of the first harmonic."""
    days = np.arange(Fraction(season.period).limit_denominator(100).numerator)
    fundamental = np.exp(2j * np.pi / season.period * (days % season.period))
    harmonics = np.cumprod(
        np.broadcast_to(fundamental, (season.harmonics, len(days))), axis=0
    )
    return np.vstack([harmonics.imag, harmonics.real]).T.copy()


def _place_changepoints(
    sizes: np.ndarray, spec: ForecastSpec
) -> tuple[np.ndarray, np.ndarray]:
    """Space changepoints evenly. Unused slots point to the last row, where they have no effect."""
    max_index = np.maximum((sizes * spec.changepoint_range).astype(int) - 1, 0)[:, None]
    count = np.minimum(max_index, spec.max_changepoints)
    slots = np.arange(1, max(spec.max_changepoints, 1) + 1)
    knots = np.where(
        slots <= count, slots * max_index // np.maximum(count, 1), sizes[:, None] - 1
    )
    return count[:, 0], knots


def _deduplicate_knots(
    knots: np.ndarray, last_row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep one changepoint per row and turn the duplicates into unused slots.

    Under a Laplace prior, several changepoints on the same row are equivalent to a single one.
    """
    knots = np.sort(np.where(np.diff(knots, prepend=-1) > 0, knots, last_row))
    return (knots < last_row).sum(axis=1), knots


def _accumulate_inner_products(
    series: Observations,
    lengths: np.ndarray,
    knots: np.ndarray,
    gram: np.ndarray,
    cross_gram: np.ndarray,
) -> np.ndarray:
    """Compute the inner products for each fold of one series and return its maximum ``|y|``.

    Writes the inner products of the unscaled columns to ``gram``, and those of the hinges with the
    same columns to ``cross_gram``. In both, ``y`` is divided by the first fold's maximum ``|y|``.
    """
    days, y, x, counts, variances = series
    peak = np.maximum.accumulate(np.abs(y))[lengths - 1]
    peak[peak == 0] = 1
    # Subtracting the first row keeps the sums small, and exactly zero for a constant column.
    elapsed = days - days[0]
    fourier_terms = [fourier_features(days, season).T for season in (YEARLY, WEEKLY)]
    columns = np.vstack(
        [np.ones(len(y)), elapsed, *fourier_terms, (x - x[0]).T, (y - y[0]) / peak[0]]
    )
    weighted = columns if counts is None else columns * counts
    _accumulate_gram_matrices(weighted, columns, lengths, gram)
    if counts is not None:
        within_row_squares = np.cumsum(variances * counts[:, None], axis=0)[lengths - 1]
        np.einsum("fii->fi", gram)[:, _REGRESSOR_COLUMNS] += within_row_squares
    # Pack the plain and time-weighted values into complex numbers to sum both in a single pass.
    prefix_sums = np.empty(weighted.shape[::-1], complex)
    prefix_sums.real, prefix_sums.imag = weighted.T, (weighted * columns[SLOPE]).T
    np.cumsum(prefix_sums, axis=0, out=prefix_sums)
    suffix_sums = prefix_sums.take(knots, axis=0)
    np.subtract(prefix_sums[lengths - 1, None], suffix_sums, out=suffix_sums)
    np.multiply(suffix_sums.real, columns[SLOPE, knots, None], out=cross_gram)
    np.subtract(suffix_sums.imag, cross_gram, out=cross_gram)
    return peak


def _accumulate_gram_matrices(
    weighted: np.ndarray, columns: np.ndarray, lengths: np.ndarray, gram: np.ndarray
) -> None:
    """Fill ``gram`` incrementally, adding each fold's new rows to the previous fold's matrix."""
    adds_one_row = np.diff(lengths, prepend=0) == 1
    if adds_one_row.any():
        np.einsum(
            "fi,fj->fij", weighted.T[lengths - 1], columns.T[lengths - 1], out=gram
        )
    bounds = [0, *lengths.tolist()]
    for fold in np.flatnonzero(~adds_one_row).tolist():
        new_rows = slice(bounds[fold], bounds[fold + 1])
        np.dot(weighted[:, new_rows], columns[:, new_rows].T, out=gram[fold])
    for previous, current in pairwise(gram):
        current += previous


def _rescale_columns(
    matrices: np.ndarray, factors: np.ndarray, mixing: np.ndarray
) -> np.ndarray:
    """Scale the columns by ``factors`` and standardize the regressor columns with ``mixing``."""
    scaled = np.einsum("fij,fj->fij", matrices, factors)
    raw = np.concatenate(
        [matrices[..., OFFSET, None], matrices[..., _REGRESSOR_COLUMNS]], axis=2
    )
    scaled[..., _REGRESSOR_COLUMNS] = (raw @ mixing)[..., 1:]
    return scaled


def _hinge_gram(cross_gram: np.ndarray, knot_times: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix of the hinges.

    An earlier hinge is linear wherever a later one is nonzero, so their inner product follows from
    the later hinge's inner products with the offset and slope columns.
    """
    lower = np.einsum("fi,fj->fij", cross_gram[..., OFFSET], knot_times)
    np.subtract(cross_gram[..., SLOPE, None], lower, out=lower)
    indices = np.arange(lower[0].size).reshape(lower.shape[1:])
    return lower.reshape(len(lower), -1).take(
        np.maximum(indices, indices.T), axis=1, mode="clip"
    )
