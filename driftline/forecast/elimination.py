"""Two methods for eliminating normal-prior coefficients from a regression, at any noise variance.

The reduced problem is a small lasso. Array layouts follow :mod:`driftline.forecast.solver`.
``variance`` is a column vector, and normal-prior coefficients are in units of their prior scale.
"""

import numpy as np

from driftline.forecast.cholesky import inverse_cholesky
from driftline.forecast.design import Design

# The noise variance typically converges to about this fraction of its initial estimate.
_TYPICAL_SHARE = 1 / 8

# Maximum ratio of successive terms for the power series to be used. Truncation error is its cube.
_MAX_RATIO = 1e-3

# Number of problems factorized per block, chosen so that their matrices fit in the CPU cache.
_BLOCK_SIZE = 104


class EigenDecomposition:
    """Elimination by eigendecomposition: expensive, but valid even for underdetermined problems."""

    def __init__(
        self,
        gram: np.ndarray,
        jitter: np.ndarray,
        prior_scales: np.ndarray,
        prior_means: np.ndarray,
    ):
        k = gram.shape[1] - len(prior_scales) - 1
        retained = np.r_[:k, -1]
        ridge = jitter[:, None, None] * np.eye(len(prior_scales))
        eigvals, eigvecs = np.linalg.eigh(
            (gram[:, k:-1, k:-1] + ridge) * np.outer(prior_scales, prior_scales)
        )
        self._axes = eigvecs
        self._outer = gram.take(retained, axis=1).take(retained, axis=2)
        self._all = self._kept = (
            eigvecs.mT @ (gram[:, k:-1].take(retained, axis=2) * prior_scales[:, None]),
            np.maximum(eigvals, jitter[:, None] * prior_scales.min() ** 2),
            np.vecmat(prior_means / prior_scales, eigvecs),
        )

    def keep(self, active: np.ndarray) -> None:
        """Restrict :meth:`lasso` and :meth:`squares` to a subset of their current problems."""
        self._outer, *self._kept = (
            array[active] for array in (self._outer, *self._kept)
        )

    def lasso(self, variance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the Hessian and linear term of the reduced lasso problem."""
        reduced = self._outer - self._kept[0].mT @ self._response(variance, *self._kept)
        return reduced[:, :-1, :-1], reduced[:, :-1, -1]

    def squares(self, variance: np.ndarray, laplace_coefs: np.ndarray) -> np.ndarray:
        """Return the residual sum of squares, given the Laplace-prior coefficients."""
        (coupling, eigvals, _), weights = self._kept, residual_weights(laplace_coefs)
        normal_coefs = -np.matvec(self._response(variance, *self._kept), weights)
        cross_term = 2 * np.matvec(coupling, weights)
        sum_squares = np.vecdot(weights, np.matvec(self._outer, weights))
        return sum_squares + np.vecdot(
            normal_coefs, cross_term + eigvals * normal_coefs
        )

    def normal(self, variance: np.ndarray, laplace_coefs: np.ndarray) -> np.ndarray:
        """Recover the normal-prior coefficients of all problems from the Laplace-prior ones."""
        rotated = -np.matvec(
            self._response(variance, *self._all), residual_weights(laplace_coefs)
        )
        return np.matvec(self._axes, rotated)

    @staticmethod
    def _response(
        variance: np.ndarray,
        coupling: np.ndarray,
        eigvals: np.ndarray,
        prior_means: np.ndarray,
    ) -> np.ndarray:
        damping = 1 / (eigvals + variance)
        response = coupling * damping[..., None]
        response[..., -1] += variance * prior_means * damping
        return response


class PowerSeriesExpansion:
    """Elimination by a power series in the noise variance, using a single Cholesky factorization.

    Terms decay by the ratio of prior precision to data precision, which is tiny for long histories.
    ``holds`` flags the problems where three terms suffice for any variance up to ``max_variance``.
    """

    def __init__(
        self,
        design: Design,
        jitter: np.ndarray,
        prior_scales: np.ndarray,
        prior_means: np.ndarray,
        max_variance: np.ndarray,
    ):
        (n_problems, k), n_normal = design.changepoints.shape, len(prior_scales)
        self._anchor = max_variance[:, None] * _TYPICAL_SHARE
        self._centres = prior_means / prior_scales
        self._root = np.empty((n_problems, n_normal, n_normal))
        self._response = np.empty((n_problems, n_normal, k + 1))
        self._terms = np.empty((n_problems, 3, k + 1, k + 1))
        ridge = jitter[:, None] + self._anchor / prior_scales**2
        for block in (
            slice(start, start + _BLOCK_SIZE)
            for start in range(0, n_problems, _BLOCK_SIZE)
        ):
            self._expand(block, design.take(block), ridge[block], prior_scales)
        _, first_order, second_order = np.einsum("ftii->tf", self._terms)
        self.holds = max_variance * second_order <= _MAX_RATIO * first_order
        self._kept_anchor = self._anchor

    def _expand(
        self, block: slice, design: Design, ridge: np.ndarray, prior_scales: np.ndarray
    ) -> None:
        anchor = self._anchor[block]
        prior_means = self._centres[block]
        terms = self._terms[block]
        hinge_gram, cross_gram, column_gram = design.scaled()
        coupling = np.concatenate([cross_gram, column_gram[:, -1:]], axis=1)
        coupling[:, -1, :-1] += anchor * prior_means / prior_scales
        coupling[:, -1, -1] += np.vecdot(anchor * prior_means, prior_means)
        inv_chol = inverse_cholesky(column_gram[:, :-1, :-1], ridge)
        whitened = inv_chol @ coupling[..., :-1].mT
        inv_chol = np.multiply(
            inv_chol,
            np.tile(1 / prior_scales, (len(prior_scales), 1)),
            out=self._root[block],
        )
        response = np.matmul(inv_chol.mT, whitened, out=self._response[block])
        response[..., -1] -= prior_means
        for power, factor in enumerate([whitened, response, inv_chol @ response]):
            np.matmul(factor.mT, factor, out=terms[:, power])
        np.subtract(hinge_gram, terms[:, 0, :-1, :-1], out=terms[:, 0, :-1, :-1])
        terms[:, 0, -1] = terms[:, 0, :, -1] = coupling[..., -1] - terms[:, 0, -1]

    def keep(self, active: np.ndarray) -> None:
        """Restrict all methods except :meth:`normal` to a subset of their current problems."""
        self._kept_anchor, self._terms = self._kept_anchor[active], self._terms[active]

    def lasso(self, variance: np.ndarray) -> np.ndarray:
        """Return the reduced lasso Hessian, with the linear term as an extra row and column."""
        delta, (n_problems, n_terms, size, _) = (
            variance - self._kept_anchor,
            self._terms.shape,
        )
        weights = np.stack([np.ones_like(delta), delta, -(delta**2)], axis=2)
        return (weights @ self._terms.reshape(n_problems, n_terms, -1)).reshape(
            n_problems, size, size
        )

    def along(self, path: np.ndarray) -> np.ndarray:
        """Multiply each term by ``path``, whose rows weight the hinge columns and the target."""
        n_problems, n_terms, size, _ = self._terms.shape
        stacked = self._terms.reshape(n_problems, n_terms * size, size)
        return (stacked @ path[..., None]).reshape(n_problems, n_terms, size)

    def powers(self, variance: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Convert the result of :meth:`along` to Taylor coefficients around ``variance``."""
        delta, (constant, first_order, second_order) = (
            variance - self._kept_anchor,
            terms.swapaxes(0, 1),
        )
        correction = delta * second_order
        return np.array(
            [
                constant + delta * (first_order - correction),
                first_order - 2 * correction,
                -second_order,
            ]
        )[..., :-1]

    def squares(self, variance: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the residual sum of squares: the terms' ``values`` minus the prior penalty."""
        anchor, (constant, first_order, second_order) = self._kept_anchor[:, 0], values
        return (
            constant
            - anchor * first_order
            + (variance[:, 0] ** 2 - anchor**2) * second_order
        )

    def normal(self, variance: np.ndarray, laplace_coefs: np.ndarray) -> np.ndarray:
        """Recover the normal-prior coefficients of all problems from the Laplace-prior ones."""
        term = -np.matvec(self._response, residual_weights(laplace_coefs))
        normal_coefs = self._centres + term
        for _ in range(2):
            term = (self._anchor - variance) * np.vecmat(
                np.matvec(self._root, term), self._root
            )
            normal_coefs += term
        return normal_coefs


def residual_weights(laplace_coefs: np.ndarray) -> np.ndarray:
    """Append a -1 to the Laplace-prior coefficients, giving weights that subtract the target."""
    return np.hstack([laplace_coefs, np.full((len(laplace_coefs), 1), -1.0)])
