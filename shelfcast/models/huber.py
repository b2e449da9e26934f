"""Linear regression with Huber loss, which is robust to outliers in the labels.

Spark ML's Huber regression estimates the error scale jointly with the model. Here the loss becomes
linear at a fixed threshold in units, so a damped Newton method is used instead. Each iteration is
one Spark pass that aggregates the loss, gradient and Hessian for all horizons.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.functions.literals import create_small_df
from shelfcast.models import matrices
from shelfcast.sources.workspace import cached

# Outliers have zero curvature. A small amount keeps steps finite when most rows are outliers.
_OUTLIER_CURVATURE = 0.05
_RELATIVE_TOLERANCE = 1e-5
_MAX_PASSES = 200


def _compute_loss_terms(
    weights: dict[int, np.ndarray], threshold: float, key: tuple, rows: np.ndarray
) -> np.ndarray:
    """Return a batch's row count, loss, gradient and Hessian, concatenated into one vector."""
    x = np.column_stack([np.ones(len(rows)), rows[:, :-1]])
    y = rows[:, -1]
    residual = y - x @ weights[key[0]]
    clipped = np.clip(residual, -threshold, threshold)
    loss = clipped * (residual - clipped / 2)
    magnitude = np.maximum(np.abs(residual), threshold)
    curvature = np.where(
        magnitude > threshold, _OUTLIER_CURVATURE * threshold / magnitude, 1.0
    )
    weighted_x = x * np.sqrt(curvature)[:, None]
    return np.concatenate(
        [[len(y), loss.sum()], -clipped @ x, (weighted_x.T @ weighted_x).ravel()]
    )


@dataclass
class _DescentState:
    """Optimiser state for one horizon: the best weights so far (intercept first) and next step."""

    weights: np.ndarray
    step: np.ndarray
    objective: float = np.inf
    count: int = 0
    converged: bool = False

    @property
    def trial(self) -> np.ndarray:
        return self.weights + self.step

    def advance(self, loss_terms: np.ndarray, penalty: float) -> None:
        """Accept the trial weights, or halve the step if they increase the objective."""
        n_params, trial = len(self.weights), self.trial
        (loss,), gradient, hessian = np.split(
            loss_terms[1:] / loss_terms[0], [1, 1 + n_params]
        )
        l2_penalties = np.r_[0.0, np.full(n_params - 1, penalty)]
        objective = loss + l2_penalties @ trial**2
        if objective > self.objective:
            self.step = self.step / 2
            return
        gradient = gradient + 2 * l2_penalties * trial
        hessian = hessian.reshape(n_params, n_params) + 2 * np.diag(l2_penalties)
        self.weights, self.objective, self.count = (
            trial,
            float(objective),
            int(loss_terms[0]),
        )
        self.step = -np.linalg.lstsq(hessian, gradient)[0]
        self.converged = (
            -gradient @ self.step / 2 <= _RELATIVE_TOLERANCE * objective + 1e-15
        )


def fit_horizons(
    rows: DataFrame,
    n_features: int,
    label_col: str,
    threshold: float,
    penalty: float,
    n_bytes: int = 0,
) -> DataFrame:
    """Fit a model per horizon in ``rows``; return ``horizon, n_skus, intercept, coef, objective``.

    The objective is the mean Huber loss plus ``penalty`` times the sum of squared coefficients.
    ``n_bytes`` is the total size of the features and determines the number of partitions.
    """
    packed = matrices.pack_blocks(
        rows.select("horizon", "features", label_col), ["horizon"]
    )
    with cached(packed, n_bytes) as blocks:
        horizons = [
            row.horizon for row in blocks.select("horizon").distinct().collect()
        ]
        zeros = np.zeros(1 + n_features)
        states = {horizon: _DescentState(zeros, zeros) for horizon in horizons}
        for _ in range(_MAX_PASSES):
            trial_weights = {
                horizon: s.trial for horizon, s in states.items() if not s.converged
            }
            if not trial_weights:
                break
            unconverged = blocks.filter(col("horizon").isin(*trial_weights))
            loss_fn = partial(_compute_loss_terms, trial_weights, threshold)
            for (horizon,), loss_terms in matrices.totals(
                unconverged, ["horizon"], loss_fn
            ).items():
                states[horizon].advance(loss_terms, penalty)
        else:
            raise RuntimeError(
                f"the robust fit did not converge in {_MAX_PASSES} passes"
            )
    return create_small_df(
        rows.sparkSession,
        (
            (h, s.count, s.weights[0], s.weights[1:], s.objective)
            for h, s in states.items()
        ),
        "horizon int, n_skus bigint, intercept double, coef array<double>, objective double",
    )
