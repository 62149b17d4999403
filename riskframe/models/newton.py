"""Newton solver for L2-regularized logistic regression on data with many rows and few columns.

Each pass aggregates the loss, gradient and Hessian for every class weighting, and convergence takes
about seven passes. Only these aggregates are collected to the driver, and their size is independent
of the row count.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.errors import UnusableDataError

# A fit has converged once a step's predicted decrease is at most this fraction of the objective.
_TOLERANCE = 1e-10
_BLOCK_ROWS = 1024


@dataclass
class LogisticFit:
    """Solver state for one pair of class weights. The last coefficient is the intercept."""

    weights: tuple[float, float]
    coefficients: np.ndarray
    step: np.ndarray | float = 0.0
    objective: float = np.inf
    iterations: int = 0
    has_converged: bool = False

    def advance(self, totals: np.ndarray, l2_penalty: np.ndarray) -> None:
        """Take a Newton step, or backtrack by half the last step if the objective increased."""
        if not np.isfinite(totals).all():
            raise UnusableDataError("the features of a logistic fit must be finite")
        dim = len(l2_penalty)
        self.iterations += 1
        objective = totals[0] + l2_penalty @ self.coefficients**2 / 2
        if objective > self.objective:
            self.step /= 2
            self.coefficients -= self.step
            return
        gradient = totals[1 : dim + 1] + l2_penalty * self.coefficients
        upper_triangle = totals[dim + 1 :].reshape(dim, dim)
        hessian = (
            np.triu(upper_triangle) + np.triu(upper_triangle, 1).T + np.diag(l2_penalty)
        )
        self.objective, self.step = (
            objective,
            -np.linalg.lstsq(hessian, gradient, rcond=None)[0],
        )
        self.coefficients += self.step
        self.has_converged = -gradient @ self.step <= _TOLERANCE * objective


def minimize(
    df: DataFrame,
    num_features: int,
    weightings: Sequence[tuple[float, float]],
    penalty: float,
    max_iterations: int,
) -> list[LogisticFit]:
    """Fit one model per class weighting. The intercept is not regularized.

    `df` must be materialized and contain `label`, the numeric features that start the vector as
    doubles, and the active one-hot indices as ascending ints (-1 if no category is active).
    """
    l2_penalty = np.append(np.full(num_features, penalty), 0.0)
    fits = [LogisticFit(weights, np.zeros(num_features + 1)) for weights in weightings]
    for _ in range(max_iterations):
        active_fits = [fit for fit in fits if not fit.has_converged]
        if not active_fits:
            break
        for fit, totals in zip(
            active_fits, _aggregate_loss_and_derivatives(df, active_fits)
        ):
            fit.advance(totals, l2_penalty)
    return fits


def _aggregate_loss_and_derivatives(
    df: DataFrame, fits: Sequence[LogisticFit]
) -> np.ndarray:
    """Return the weighted log loss, gradient and upper triangle of the Hessian for each fit."""
    numeric_cols = [
        name for name, dtype in df.drop("label").dtypes if dtype == "double"
    ]
    index_cols = df.drop("label", *numeric_cols).columns
    fit_params = [(np.array(fit.weights, float), fit.coefficients) for fit in fits]
    dim = len(fits[0].coefficients)
    triu_rows, triu_cols = np.triu_indices(len(index_cols) + 1)

    def accumulate_block(totals: np.ndarray, block: pa.RecordBatch) -> None:
        numeric_values, indices = (
            block[name].flatten().to_numpy().reshape(len(block), -1).T
            for name in ("values", "ones")
        )
        # The intercept is a final, always-on indicator. Index -1 wraps to a padding slot after it.
        indices = [*indices, np.full(len(block), dim - 1)]
        indices = np.array(indices) % (dim + 1)
        features = np.zeros((dim + 1, len(block)))
        features[indices, np.arange(len(block))] = 1
        features[: len(numeric_cols)] = numeric_values
        label = block["label"].to_numpy().astype(int)
        features = features[:dim]
        flat_indices = (indices[triu_rows] * (dim + 1) + indices[triu_cols]).T.ravel()
        for total, (class_weights, coefficients) in zip(totals, fit_params):
            sample_weight = class_weights[label]
            margin = coefficients @ features
            softplus = np.logaddexp(0, margin)
            curvature = sample_weight * np.exp(margin - 2 * softplus)
            hessian = np.bincount(
                flat_indices, curvature.repeat(len(triu_rows)), (dim + 1) ** 2
            )
            hessian = hessian.reshape(dim + 1, -1)[:dim, :dim]
            hessian[: len(numeric_cols)] = (
                features[: len(numeric_cols)] * curvature
            ) @ features.T
            total[0] += sample_weight @ (softplus - label * margin)
            total[1 : dim + 1] += features @ (
                sample_weight * (np.exp(margin - softplus) - label)
            )
            total[dim + 1 :] += hessian.ravel()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(fit_params), 1 + dim + dim * dim))
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                accumulate_block(totals, batch.slice(start, _BLOCK_ROWS))
        yield pa.record_batch(
            [np.arange(totals.size), totals.ravel()], names=["cell", "part"]
        )

    # Spark transfers two array columns to Python much faster than one column per feature.
    packed_df = df.select(
        "label",
        F.array(*numeric_cols).cast("array<double>").alias("values"),
        F.array(*index_cols).cast("array<int>").alias("ones"),
    )
    partials_df = packed_df.mapInArrow(aggregate_partition, "cell long, part double")
    sums = (
        partials_df.groupBy("cell")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    return sums["total"].to_numpy().reshape(len(fits), -1)
