"""Fit multiple logistic regressions on a single DataFrame.

Spark ML fits one label at a time and needs dozens of passes for each. With few features, Newton's
method converges in under ten, and all labels and candidates share each pass. Its cost is quadratic
in the number of features, so high-dimensional problems fall back to Spark ML with the same loss.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from driftline.runtime import array_literal, run_concurrently
from driftline.text.batches import lists_to_matrix, sum_batches, unpack_rows

MAX_NEWTON_FEATURES = 64
MAX_PASSES = 100
MAX_WIDE_PASSES = 2000

# Maximum number of sums collected to the driver per pass. Remaining problems run in later passes.
MAX_SUMS_PER_PASS = 4_000_000


@dataclass(frozen=True)
class LogisticProblem:
    """A binary problem: predict ``targets[target]`` from the given ``columns`` of ``features``.

    The penalty is ``l2`` times half the sum of squared weights. The intercept is not regularised.
    """

    target: int
    columns: Sequence[int]
    l2: float


class _NewtonSolver:
    """Newton's method for one problem, halving any step that increases the loss."""

    def __init__(self, problem: LogisticProblem):
        self.problem = problem
        self.point = self.step = np.zeros(len(problem.columns) + 1)
        self.n_sums = 3 + len(self.point) * (1 + len(self.point))
        self.best_loss = np.inf
        self.done = False

    def advance(self, sums: np.ndarray, tolerance: float) -> None:
        n_params = len(self.point)
        (n_rows, n_positive, loss), gradient_sum, hessian_sum = np.split(
            sums, [3, 3 + n_params]
        )
        if n_positive in (0, n_rows):
            self.point = np.r_[
                np.zeros(n_params - 1), np.inf if n_positive else -np.inf
            ]
            self.done = True
            return
        ridge = np.r_[np.full(n_params - 1, self.problem.l2), 0]
        loss = loss / n_rows + ridge @ self.point**2 / 2
        if loss > self.best_loss * (1 + 1e-12):
            self.step = self.step / 2
            self.point = self.point - self.step
            return
        gradient = gradient_sum / n_rows + ridge * self.point
        newton_step = -np.linalg.lstsq(
            hessian_sum.reshape(n_params, n_params) / n_rows + np.diag(ridge), gradient
        )[0]
        relative_decrease = -gradient @ newton_step / 2 / loss
        # Far from the optimum the logistic loss flattens out, so an unscaled step would undershoot.
        self.step = newton_step * (1 + 2 * relative_decrease)
        self.point, self.best_loss = self.point + self.step, loss
        self.done = relative_decrease < tolerance


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    examples: DataFrame, problems: Sequence[LogisticProblem], tolerance: float = 1e-10
) -> list[np.ndarray]:
    """Minimise each problem's regularised mean loss and return its weights, with the intercept last.

    A solver stops after a step whose predicted relative decrease in loss is below ``tolerance``,
    and raises an error if it does not converge. A target with a single class or no rows gets an
    infinite intercept and therefore a constant score. ``examples`` has the array columns
    ``features`` and ``targets``. It is scanned once per iteration, so it should be materialised
    and ideally packed.
    """
    is_wide = [len(problem.columns) > MAX_NEWTON_FEATURES for problem in problems]
    wide, narrow = (
        list(compress(problems, mask)) for mask in (is_wide, np.logical_not(is_wide))
    )
    mllib_tasks = [
        partial(_fit_with_mllib, examples, problem, tolerance) for problem in wide
    ]
    mllib_results = iter(run_concurrently(examples.sparkSession, *mllib_tasks))
    newton_results = iter(_fit_with_newton(examples, narrow, tolerance))
    return [
        next(mllib_results if use_mllib else newton_results) for use_mllib in is_wide
    ]


def _fit_with_mllib(
    examples: DataFrame, problem: LogisticProblem, tolerance: float
) -> np.ndarray:
    feature_indices = array_literal(map(int, problem.columns), "int")
    train_df = unpack_rows(
        examples, "features array<double>, targets array<int>"
    ).select(
        array_to_vector(transform(feature_indices, lambda i: col("features")[i])).alias(
            "features"
        ),
        col("targets")[problem.target].cast("double").alias("label"),
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return np.r_[np.zeros(len(problem.columns)), np.inf if min_label else -np.inf]
    model = LogisticRegression(
        regParam=problem.l2,
        standardization=False,
        tol=tolerance,
        maxIter=MAX_WIDE_PASSES,
    ).fit(train_df)
    if model.summary.totalIterations >= MAX_WIDE_PASSES:
        raise RuntimeError(
            f"a regression has not converged in {MAX_WIDE_PASSES} passes"
        )
    return np.r_[model.coefficients.toArray(), model.intercept]


def _fit_with_newton(
    examples: DataFrame, problems: Sequence[LogisticProblem], tolerance: float
) -> list[np.ndarray]:
    solvers = [_NewtonSolver(problem) for problem in problems]
    solvers_per_pass = max(
        MAX_SUMS_PER_PASS // max((s.n_sums for s in solvers), default=1), 1
    )
    for start in range(0, len(solvers), solvers_per_pass):
        active = solvers[start : start + solvers_per_pass]
        for _ in range(MAX_PASSES):
            for solver, sums in zip(
                active, _sum_derivatives(examples, active), strict=True
            ):
                solver.advance(sums, tolerance)
            active = [solver for solver in active if not solver.done]
            if not active:
                break
        else:
            raise RuntimeError(f"a regression has not converged in {MAX_PASSES} passes")
    return [solver.point for solver in solvers]


def _compute_batch_derivatives(
    x: np.ndarray, y: np.ndarray, coefs: np.ndarray
) -> np.ndarray:
    """Return a batch's row and positive counts, followed by its summed loss, gradient and Hessian.

    ``x`` has one row per feature, plus a final row of ones for the intercept.
    """
    margins = coefs @ x
    neg_log_p = np.log1p(np.exp(-np.abs(margins))) - np.minimum(margins, 0)
    p = np.exp(-neg_log_p)
    totals = len(y), y.sum(), (neg_log_p + (1 - y) * margins).sum()
    return np.concatenate([totals, x @ (p - y), (x * (p * (1 - p)) @ x.T).ravel()])


def _sum_derivatives(
    examples: DataFrame, solvers: Sequence[_NewtonSolver]
) -> list[np.ndarray]:
    """Aggregate counts, loss and derivatives at each solver's current coefficients in one pass."""
    states = [(s.problem.target, [*s.problem.columns, -1], s.point) for s in solvers]
    end_offsets = np.cumsum([solver.n_sums for solver in solvers])

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        features = lists_to_matrix(batch["features"])
        y = lists_to_matrix(batch["targets"]).T.astype(float, "C")
        x = np.ones((features.shape[1] + 1, len(batch)))
        x[:-1] = features.T
        return np.concatenate(
            [
                _compute_batch_derivatives(x[cols], y[target], coefs)
                for target, cols, coefs in states
            ]
        )

    input_df = (
        examples.select("features", "targets")
        if "targets" in examples.columns
        else examples
    )
    totals = sum_batches(input_df, aggregate_batch, (end_offsets[-1],))
    return np.split(totals, end_offsets[:-1])
