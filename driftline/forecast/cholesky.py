"""Batched Cholesky factorization of many small positive definite matrices.

LAPACK processes one matrix at a time, and for very small matrices the call overhead dominates.
Here such matrices are stacked along the last axis, so each step is a single vectorized operation.

``pivot_floor`` is the regularization added to a matrix's diagonal. A pivot can only fall below it
through rounding error.
"""

import numpy as np


class ActiveSetCholesky:
    """Cholesky factors of linear systems in which only the ``active`` variables may be nonzero.

    The systems are sorted by active set size and eliminated starting from their last variable, so
    the cost of each depends only on its own active set. The matrices may have extra trailing rows
    and columns beyond the variables.
    """

    def __init__(
        self, matrices: np.ndarray, active: np.ndarray, pivot_floor: np.ndarray
    ):
        (n_systems, n_vars), active_indices = active.shape, np.flatnonzero(active)
        sizes = np.bincount(active_indices // n_vars, minlength=n_systems)
        order = np.argsort(-sizes)
        self._reaching = systems_per_step = (
            n_systems - np.bincount(sizes).cumsum()[:-1]
        ).tolist()
        max_size = len(systems_per_step)
        pivot_floor = pivot_floor[order]
        entries = matrices.ravel()
        positions = (sizes.cumsum() - sizes)[order] + np.arange(max_size)[:, None]
        self._places = flat_indices = active_indices.take(positions, mode="clip")
        self._factor = factor = np.empty((max_size, max_size, n_systems))
        columns = flat_indices - n_vars * order
        matrix_dim = matrices.shape[1]
        n_larger = 0
        row_offsets = (columns + matrix_dim * order) * matrix_dim
        for i, n in reversed(list(enumerate(systems_per_step))):
            row = entries.take(row_offsets[i, :n] + columns[: i + 1, :n], mode="clip")
            factored_rows = factor[i + 1 :, : i + 1, :n_larger]
            row[:, :n_larger] -= np.einsum(
                "kif,kf->if", factored_rows, factored_rows[:, -1]
            )
            scale = np.divide(
                1, np.sqrt(np.maximum(row[-1], pivot_floor[:n])), out=factor[i, i, :n]
            )
            np.multiply(row[:-1], scale, out=factor[i, :i, :n])
            factor[i + 1 :, : i + 1, n_larger:n], n_larger = 0, n

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve each system for its right-hand side by backward and forward substitution."""
        x = rhs.take(self._places)
        factor = self._factor
        solution = np.zeros(rhs.size)
        for i, n in reversed(list(enumerate(self._reaching))):
            x_i, x_preceding = x[i, :n], x[:i, :n]
            x_i *= factor[i, i, :n]
            x_preceding -= factor[i, :i, :n] * x_i
        for i, n in enumerate(self._reaching):
            x_i = x[i, :n]
            x_i -= np.einsum("kf,kf->f", factor[i, :i, :n], x[:i, :n])
            x_i *= factor[i, i, :n]
            solution[self._places[i, :n]] = x_i
        return solution.reshape(rhs.shape)


def solve_active_set(
    matrices: np.ndarray, rhs: np.ndarray, active: np.ndarray, pivot_floor: np.ndarray
) -> np.ndarray:
    """Solve each system for its ``active`` variables, with the others fixed at zero."""
    return ActiveSetCholesky(matrices, active, pivot_floor).solve(rhs)


def inverse_cholesky(matrices: np.ndarray, pivot_floor: np.ndarray) -> np.ndarray:
    """For each matrix ``A``, return ``R`` such that ``R'R = inv(A + diag(pivot_floor))``."""
    regularized = matrices.copy()
    np.einsum("fii->fi", regularized)[:] += pivot_floor
    try:
        factor = np.linalg.cholesky(regularized)
    except np.linalg.LinAlgError:
        return _floored_inverse_cholesky(matrices, pivot_floor)
    diagonal = np.einsum("fii->fi", factor)
    scales = -np.reciprocal(diagonal, out=diagonal)
    scaled_rows = factor * scales[..., None]
    for i in range(1, pivot_floor.shape[1]):
        factor[:, i, None, :i] = scaled_rows[:, i, None, :i] @ factor[:, :i, :i]
    return factor


def _floored_inverse_cholesky(
    matrices: np.ndarray, pivot_floor: np.ndarray
) -> np.ndarray:
    """Fallback for :func:`inverse_cholesky` when rounding may have made a matrix indefinite."""
    n_matrices, size = pivot_floor.shape
    # Augmented matrix: row i holds the upper triangle of the input, then the lower triangle of the
    # identity.
    factor = np.zeros((size, 2 * size, n_matrices))
    for i in range(size):
        factor[i, i:size], factor[i, size + i] = matrices[:, i, i:].T, 1
        factor[i, i] += pivot_floor[:, i]
        _eliminate_pivot(
            factor[: i + 1, i : size + i + 1], np.ones(n_matrices), pivot_floor[:, i]
        )
    return factor[:, size:].transpose(2, 0, 1).copy()


def _eliminate_pivot(
    rows: np.ndarray, scale: np.ndarray, pivot_floor: np.ndarray
) -> None:
    """Factorize the last row in place and divide ``scale`` by the square root of its pivot.

    ``rows`` must start at the pivot column.
    """
    row, factored_rows = rows[-1], rows[:-1]
    row -= np.einsum("kif,kf->if", factored_rows, factored_rows[:, 0])
    scale /= np.sqrt(np.maximum(row[0], pivot_floor))
    row *= scale
