"""Batched maximum a posteriori (MAP) estimation of many small regressions from their Gram matrices.

The first axis of every array indexes independent problems. The leading columns have a Laplace
prior, the following ones have a normal prior, and the last column is the target.
"""

from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from numpy.polynomial.polynomial import polyval

from driftline.forecast.cholesky import ActiveSetCholesky, solve_active_set
from driftline.forecast.design import Design
from driftline.forecast.elimination import (
    PowerSeriesExpansion,
    EigenDecomposition,
    residual_weights,
)

# Per-row rounding error in the inner product of two columns of roughly unit scale.
_ROUNDING_ERROR_PER_ROW = 1e-14

# A diagonal entry large enough to pin a coefficient to zero without affecting the others.
_PINNING_PRECISION = 1e100

_MIN_NOISE = 1e-12
_NOISE_TOLERANCE = 1e-4
_MAX_STEPS_PER_COLUMN = 20

# Number of full Newton steps. They solve nearly every lasso but can cycle, so later iterations use
# monotone descent steps.
_LEAPS = 8

# Below this ratio of penalty to rounding error, many points are numerically optimal. Such problems
# take only descent steps, which stay close to the previous solution.
_MIN_PENALTY_TO_ROUNDING_RATIO = 1e5

# Smaller batches are faster to solve one system at a time.
_MIN_BATCH_SIZE = 32

# While the noise is falling quickly, a neighbouring problem's solution is a better warm start than
# a problem's own previous one. In those iterations, one seed problem per group is solved first.
_SCOUTED_ROUNDS, _PER_SCOUT = 2, 5

# With fixed signs, the solution is a power series in the noise. It is truncated at this degree and
# accepted where the gradient matches the penalty within this relative tolerance.
_PATH_DEGREE, _PATH_TOLERANCE = 2, 1e-8

# First iteration and minimum batch size for fixed-sign updates. Too many signs change in earlier
# iterations, and for smaller batches one lasso solve per update is faster.
_FIRST_COASTING_ROUND, _MIN_COASTING = 4, 48


def residual_variance(
    gram: np.ndarray, sizes: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the mean squared residual of an ordinary least squares fit on the given columns."""
    jitter = _ROUNDING_ERROR_PER_ROW * sizes[:, None, None] * np.eye(len(columns))
    xty = gram[:, columns, -1:]
    explained = xty.mT @ np.linalg.solve(
        gram[:, columns[:, None], columns] + jitter, xty
    )
    return np.maximum(gram[:, -1, -1] - explained[:, 0, 0], 0) / sizes


def solve_map_estimate(
    design: Design,
    noise: np.ndarray,
    *,
    laplace_scale: float,
    normal_scales: np.ndarray,
    normal_centres: np.ndarray,
    refine_noise: bool,
    expand: bool = True,
) -> tuple[np.ndarray, ...]:
    """Return each problem's Laplace and normal coefficients, noise variance and convergence flag.

    For a given ``noise`` the normal coefficients have a closed form, which leaves a small lasso.
    With ``refine_noise``, the coefficients and the residual variance are updated alternately until
    convergence. For well-determined problems, a truncated power series gives the closed form at all
    noise levels. The others, and all problems if ``expand`` is false, use an eigendecomposition.
    """
    sizes, (n_problems, k) = design.sizes, design.changepoints.shape
    rounding = _ROUNDING_ERROR_PER_ROW * sizes
    solved = np.zeros(n_problems, bool)
    results = (
        np.zeros((n_problems, k)),
        np.zeros_like(normal_centres),
        noise.copy(),
        solved.copy(),
    )
    n_columns = design.n_changepoints + np.count_nonzero(design.factors, axis=1)
    well_posed = (sizes > n_columns) & _penalty_dominates_rounding(
        noise / laplace_scale, rounding
    )
    if expand and refine_noise and well_posed.any():
        series = PowerSeriesExpansion(
            design, rounding, normal_scales, normal_centres, noise
        )
        with np.errstate(all="ignore"):
            results = _alternate_series_updates(
                series, well_posed & series.holds, sizes, noise, k, laplace_scale
            )
        *_, new_noise, converged = results
        solved = (
            converged
            & (new_noise <= 2 * noise)
            & _penalty_dominates_rounding(new_noise / laplace_scale, rounding)
        )
    if (unsolved := ~solved).any():
        gram = design.take(unsolved).gram
        eigen = EigenDecomposition(
            gram, rounding[unsolved], normal_scales, normal_centres[unsolved]
        )
        fallback_results = _alternate_updates(
            eigen, sizes[unsolved], noise[unsolved], k, laplace_scale, refine_noise
        )
        for result, fallback in zip(results, fallback_results, strict=True):
            result[unsolved] = fallback
    laplace_coef, normal_coef, noise, converged = results
    return laplace_coef, normal_coef * normal_scales, noise, converged


def _alternate_updates(
    eigen: EigenDecomposition,
    sizes: np.ndarray,
    noise: np.ndarray,
    k: int,
    laplace_scale: float,
    refine_noise: bool,
) -> tuple[np.ndarray, ...]:
    """Alternately update the ``k`` Laplace coefficients and the noise variance.

    No iteration limit is needed: the residual variance is non-decreasing in the noise, so the
    updates are monotone and only rounding error can reverse their direction.
    """
    rounding = _ROUNDING_ERROR_PER_ROW * sizes
    running = np.ones(len(noise), bool)
    noise, fit_variance, indices = (
        noise.copy(),
        noise[:, None].copy(),
        np.arange(len(noise)),
    )
    coef = np.zeros((len(noise), k))
    prev_delta = np.zeros(len(noise))
    converged = np.zeros(len(noise), bool)
    while running.any():
        if not running.all():
            indices = indices[running]
            eigen.keep(running)
        fit_variance[indices] = variance = noise[indices, None]
        (hessian, linear_term), tolerance = (
            eigen.lasso(variance),
            rounding[indices, None],
        )
        _diagonal_view(hessian)[:] += tolerance
        penalty = variance / laplace_scale
        coef[indices], converged[indices] = _lasso(
            hessian, linear_term, penalty, coef[indices], tolerance
        )
        if not refine_noise:
            break
        noise[indices] = np.maximum(
            eigen.squares(variance, coef[indices]) / sizes[indices], _MIN_NOISE
        )
        delta = noise[indices] - variance[:, 0]
        running, prev_delta[indices] = (
            _should_continue(delta, prev_delta[indices], variance[:, 0]),
            delta,
        )
    return coef, eigen.normal(fit_variance, coef), noise, converged


def _alternate_series_updates(
    series: PowerSeriesExpansion,
    wanted: np.ndarray,
    sizes: np.ndarray,
    noise: np.ndarray,
    k: int,
    laplace_scale: float,
) -> tuple[np.ndarray, ...]:
    """Run the updates of :func:`_alternate_updates` on the well-determined problems in ``wanted``.

    Once the noise falls slowly, signs rarely change, and :func:`_iterate_with_fixed_signs` performs
    the remaining updates without another lasso solve. A problem is left unconverged if its noise
    approaches the rounding error.
    """
    n_problems, indices, running = len(noise), np.arange(len(noise)), wanted
    variance, fit_variance, noise = noise[:, None], noise[:, None].copy(), noise.copy()
    (coef, x), prev_delta = np.zeros((2, n_problems, k)), np.zeros(n_problems)
    converged = np.zeros(n_problems, bool)
    iteration = 0

    def record_converged(done: np.ndarray, *results: np.ndarray) -> None:
        coef[indices[done]], fit_variance[indices[done]], noise[indices[done]] = (
            arr[done] for arr in results
        )
        converged[indices[done]], running[done] = True, False

    while running.any():
        if 2 * np.count_nonzero(running) <= len(indices):
            series.keep(running)
            state = indices, sizes, variance, x, prev_delta, running
            indices, sizes, variance, x, prev_delta, running = [
                arr[running] for arr in state
            ]
        bordered = series.lasso(variance)
        tolerance = _ROUNDING_ERROR_PER_ROW * sizes[:, None]
        _diagonal_view(bordered)[:] += tolerance
        solve_lasso = partial(
            _batched_lasso, bordered, variance / laplace_scale, tolerance
        )
        pending = np.flatnonzero(running)
        if (iteration := iteration + 1) <= _SCOUTED_ROUNDS:
            seeds = pending.take(
                np.arange(0, len(pending), _PER_SCOUT) + _PER_SCOUT // 2, mode="clip"
            )
            x[pending] = solve_lasso(x, seeds)[0][
                seeds.repeat(_PER_SCOUT)[: len(pending)]
            ]
        x, running = solve_lasso(x, pending)
        terms = series.along(residual_weights(x))
        rss = series.squares(
            variance, np.einsum("fti,fi->tf", terms, residual_weights(x))
        )
        new_noise = np.maximum(rss / sizes, _MIN_NOISE)
        delta = new_noise - variance[:, 0]
        running &= _penalty_dominates_rounding(
            new_noise / laplace_scale, tolerance[:, 0]
        )
        record_converged(
            running & ~_should_continue(delta, prev_delta, variance[:, 0]),
            x,
            variance,
            new_noise,
        )
        if (
            iteration >= _FIRST_COASTING_ROUND
            and np.count_nonzero(running) >= _MIN_COASTING
        ):
            is_optimal, *solution = _iterate_with_fixed_signs(
                series, bordered, x, terms, variance, sizes, laplace_scale
            )
            record_converged(running & is_optimal, *solution)
        variance = np.where(running[:, None], new_noise[:, None], variance)
        prev_delta = delta
    return coef, series.normal(fit_variance, coef), noise, converged


def _iterate_with_fixed_signs(
    series: PowerSeriesExpansion,
    bordered: np.ndarray,
    x: np.ndarray,
    terms: np.ndarray,
    variance: np.ndarray,
    sizes: np.ndarray,
    laplace_scale: float,
) -> tuple[np.ndarray, ...]:
    """Run the remaining updates of the solutions ``x``, assuming that their signs do not change.

    The residual sum of squares is then a polynomial in the noise, so each update takes only a few
    multiplications. Returns a mask of the results that satisfy the optimality conditions, the
    coefficients, the variance they were fitted with, and the residual noise.
    """
    sign = np.sign(x)
    tolerance = _ROUNDING_ERROR_PER_ROW * sizes[:, None]
    cholesky = ActiveSetCholesky(bordered, sign != 0, tolerance[:, 0])
    path = np.zeros((_PATH_DEGREE + 1, *terms[:, 0].shape))
    path_terms = [terms]
    path[0], gradient = residual_weights(x), np.zeros((_PATH_DEGREE + 3, *x.shape))
    gradient[:3] -= series.powers(variance, terms)
    for power in range(1, _PATH_DEGREE + 1):
        path[power, :, :-1] = cholesky.solve(
            gradient[power] - sign * ((power == 1) / laplace_scale)
        )
        path_terms.append(series.along(path[power]))
        gradient[power : power + 3] -= series.powers(variance, path_terms[power])
    poly_coef = np.zeros((2 * _PATH_DEGREE + 1, terms.shape[1], len(x)))
    for i, j in combinations_with_replacement(range(_PATH_DEGREE + 1), 2):
        poly_coef[i + j] += np.einsum("fti,fi->tf", path_terms[j], path[i]) * (
            1 + (i != j)
        )

    fit_variance = variance.copy()
    prev_delta = np.zeros(len(x))
    running = np.ones(len(x), bool)
    while running.any():
        step = fit_variance - variance
        noise = (
            series.squares(fit_variance, polyval(step[:, 0], poly_coef, tensor=False))
            / sizes
        )
        in_range = np.abs(noise - variance[:, 0]) < variance[:, 0] / 2
        delta = noise - fit_variance[:, 0]
        running &= in_range & _should_continue(delta, prev_delta, fit_variance[:, 0])
        fit_variance[running, 0], prev_delta = noise[running], delta

    x = polyval(step, path, tensor=False)[:, :-1]
    gradient = polyval(step, gradient, tensor=False) - tolerance * x
    penalty = fit_variance / laplace_scale
    stays_active = (x * sign > 0) & (
        np.abs(gradient - penalty * sign) <= _PATH_TOLERANCE * penalty
    )
    stays_zero = (sign == 0) & (np.abs(gradient) - penalty <= tolerance)
    return in_range & (stays_active | stays_zero).all(axis=1), x, fit_variance, noise


def _batched_lasso(
    bordered: np.ndarray,
    penalty: np.ndarray,
    tolerance: np.ndarray,
    start: np.ndarray,
    wanted: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the lasso for the ``wanted`` problems, whose penalty must dominate the rounding error.

    Takes batched Newton steps while many problems remain, then falls back to :func:`_lasso` to
    solve the rest individually.
    """
    result = np.zeros_like(start)
    converged = np.zeros(len(start), bool)
    indices, sign, pending = np.arange(len(start)), np.sign(start), wanted
    linear_term = bordered[:, -1, :-1].copy()
    for iteration in range(_MAX_STEPS_PER_COLUMN * start.shape[1]):
        if len(pending) < _MIN_BATCH_SIZE or iteration == _LEAPS:
            problems = (
                v[pending]
                for v in (bordered[:, :-1, :-1], linear_term, penalty, start, tolerance)
            )
            result[indices[pending]], converged[indices[pending]] = _lasso(*problems)
            break
        is_pending = np.bincount(pending, minlength=len(indices)) > 0
        if 2 * len(pending) <= len(indices):
            state = indices, is_pending, sign, bordered, linear_term, penalty, tolerance
            indices, is_pending, sign, bordered, linear_term, penalty, tolerance = (
                v[pending] for v in state
            )
        active = (sign != 0) & is_pending[:, None]
        x = solve_active_set(
            bordered, linear_term - penalty * sign, active, tolerance[:, 0]
        )
        gradient = (
            linear_term - (bordered[:, :-1, :-1] @ x[..., None])[..., 0]
        ) * ~active
        changed = (x * sign < 0) | _select_entering_coefficients(
            np.abs(gradient) - penalty, tolerance
        )
        if iteration >= _LEAPS:
            changed &= changed.cumsum(axis=1) == 1
        violates_kkt = changed.any(axis=1)
        (done,), (pending,) = (is_pending & ~violates_kkt).nonzero(), (
            is_pending & violates_kkt
        ).nonzero()
        result[indices[done]], converged[indices[done]] = x[done], True
        if not pending.size:
            break
        sign[changed], start = np.sign(gradient[changed]), x * ~changed
    return result, converged


def _select_entering_coefficients(
    violation: np.ndarray, tolerance: np.ndarray
) -> np.ndarray:
    """Flag the coefficients whose KKT violation exceeds the tolerance and is a local maximum."""
    entering = violation > tolerance
    increasing = violation[:, 1:] > violation[:, :-1]
    entering[:, 1:] &= increasing
    entering[:, :-1] &= ~increasing
    return entering


def _should_continue(
    delta: np.ndarray, prev_delta: np.ndarray, variance: np.ndarray
) -> np.ndarray:
    return (np.abs(delta) > _NOISE_TOLERANCE * variance) & (delta * prev_delta >= 0)


def _penalty_dominates_rounding(
    penalty: np.ndarray, rounding: np.ndarray
) -> np.ndarray:
    return penalty > _MIN_PENALTY_TO_ROUNDING_RATIO * rounding


def _diagonal_view(matrices: np.ndarray) -> np.ndarray:
    """Return a writable view of each matrix's diagonal."""
    return np.einsum("fii->fi", matrices)


def _lasso(
    curvature: np.ndarray,
    pull: np.ndarray,
    penalty: np.ndarray,
    start: np.ndarray,
    tolerance: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise ``x'Cx/2 - p'x + penalty*|x|`` exactly with an active-set method.

    ``C`` is ``curvature`` and ``p`` is ``pull``. Each iteration moves towards the optimum for the
    current signs. Early iterations take the full Newton step, drop all coefficients that changed
    sign, and add those whose KKT violation is a local maximum. Later iterations either stop at the
    first zero crossing and drop only that coefficient, or reach the optimum and add coefficients.

    Returns the solutions and a convergence mask. The diagonal of ``curvature`` is overwritten.
    """
    result = start.copy()
    indices = np.arange(len(start))
    x = start
    sign = np.sign(start)
    diagonal = _diagonal_view(curvature).copy()
    for iteration in range(_MAX_STEPS_PER_COLUMN * start.shape[1]):
        active = sign != 0
        _diagonal_view(curvature)[:] = np.where(active, diagonal, _PINNING_PRECISION)
        x_new = (
            np.linalg.solve(curvature, (pull - penalty * sign)[..., None])[..., 0]
            * active
        )
        leaving, can_enter = x_new * sign < 0, True
        use_full_step = _penalty_dominates_rounding(penalty, tolerance) & (
            iteration < _LEAPS
        )
        if not use_full_step.all():
            step_to_zero = np.divide(
                x, x - x_new, out=np.full_like(x, np.inf), where=leaving
            )
            step = np.where(
                use_full_step, 1, np.minimum(step_to_zero.min(axis=1, keepdims=True), 1)
            )
            leaving = step_to_zero <= step
            x_new = np.where(
                use_full_step, x_new, np.where(leaving, 0.0, x + step * (x_new - x))
            )
            can_enter = use_full_step | ~leaving.any(axis=1, keepdims=True)
        gradient = pull - np.matvec(curvature, x_new)
        entering = (
            _select_entering_coefficients(
                np.abs(gradient) * ~active - penalty, tolerance
            )
            & can_enter
        )
        result[indices] = x = np.where(leaving, 0.0, x_new)
        sign[leaving], sign[entering] = 0, np.sign(gradient[entering])
        (pending,) = (leaving | entering).any(axis=1).nonzero()
        if len(pending) < len(indices):
            state = indices, x, sign, diagonal, curvature, pull, penalty, tolerance
            indices, x, sign, diagonal, curvature, pull, penalty, tolerance = (
                v[pending] for v in state
            )
        if not indices.size:
            break
    return result, np.bincount(indices, minlength=len(start)) == 0
