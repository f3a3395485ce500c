"""Elastic-net regression (Zou and Hastie, 2005), solved exactly from sufficient statistics.

The objective is MSE / 2 + alpha * (l1_ratio * |w|_1 + (1 - l1_ratio) * |w|_2^2 / 2), with an
unpenalised intercept. It depends on the data only through means and covariances, so Spark scans
the data once, and the cost of each penalty and fold then depends only on the number of features.

The five prices are almost collinear, which stalls gradient and coordinate descent well short of
the optimum. An active-set method reaches it in a few linear solves.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pricestrata.models.linear import LinearModel
from pricestrata.operators.moments import Moments
from pricestrata.schemas import FEATURES

log = logging.getLogger(__name__)

# Tolerances on KKT violations, relative to the label's standard deviation: the minimum for a
# feature to enter the active set, and the maximum allowed in a converged fit.
_ENTRY_TOLERANCE = 1e-12
CONVERGENCE_TOLERANCE = 1e-7

# Added to the unit diagonal so that a pure lasso stays solvable with duplicate features.
_JITTER = 1e-15


@dataclass(frozen=True)
class ElasticNetPenalty:
    """Regularisation strength (``alpha``) and L1/L2 mixing ratio (``l1_ratio``)."""

    alpha: float = 0.01
    l1_ratio: float = 0.5

    def __post_init__(self) -> None:
        if self.alpha < 0 or not 0 <= self.l1_ratio <= 1:
            raise ValueError(f"need alpha >= 0 and l1_ratio in [0, 1], got {self}")

    @property
    def l1(self) -> float:
        """Coefficient of the L1 term, the sum of absolute weights."""
        return self.alpha * self.l1_ratio

    @property
    def l2(self) -> float:
        """Coefficient of the L2 term, half the sum of squared weights."""
        return self.alpha * (1 - self.l1_ratio)


@dataclass(frozen=True)
class LinearFit:
    """Weights fitted with ``penalty`` on the training data summarised by ``moments``."""

    penalty: ElasticNetPenalty
    moments: Moments
    weights: np.ndarray
    converged: bool

    @property
    def intercept(self) -> float:
        """The intercept that makes the mean prediction equal the mean label."""
        return float(self.moments.mean[-1] - self.moments.mean[:-1] @ self.weights)

    @property
    def coefficients(self) -> list[float]:
        """The intercept followed by the weights."""
        return [self.intercept, *self.weights.tolist()]

    @property
    def train_mse(self) -> float:
        """The mean squared error on the training data."""
        return self.mse(self.moments)

    @property
    def objective(self) -> float:
        """The value of the objective at the fitted weights."""
        l1_term = self.penalty.l1 * np.abs(self.weights).sum()
        l2_term = self.penalty.l2 * np.square(self.weights).sum() / 2
        return float(self.train_mse / 2 + l1_term + l2_term)

    def mse(self, moments: Moments) -> float:
        """Compute the mean squared error from ``moments`` as error variance plus squared bias."""
        error_coefs = np.append(self.weights, -1.0)
        bias = self.intercept + moments.mean @ error_coefs
        return float(max(error_coefs @ moments.covariance @ error_coefs, 0.0) + bias**2)

    def r2(self, moments: Moments) -> float:
        """Compute R squared from ``moments``. A constant label gives 1 if the MSE is 0, else 0."""
        mse = self.mse(moments)
        variance = moments.covariance[-1, -1]
        return float(1 - mse / variance if variance > 0 else mse == 0)

    def model(self, features: Sequence[str] = FEATURES) -> LinearModel:
        """Convert the fit to a :class:`LinearModel` for scoring."""
        return LinearModel(
            self.intercept, dict(zip(features, self.weights.tolist(), strict=True))
        )


def fit_constant(moments: Moments) -> LinearFit:
    """Fit the baseline model, which always predicts the mean label."""
    return LinearFit(
        ElasticNetPenalty(0.0, 0.0),
        moments,
        np.zeros(len(moments.mean) - 1),
        converged=True,
    )


def fit_elastic_net(
    moments: Moments,
    penalty: ElasticNetPenalty = ElasticNetPenalty(),
    max_steps: int = 1000,
) -> LinearFit:
    """Minimise the elastic-net objective. The last column of ``moments`` is the label."""
    n_features = len(moments.mean) - 1
    hessian = moments.covariance[:-1, :-1] + penalty.l2 * np.eye(n_features)
    # Volumes and returns differ by many orders of magnitude, so rescale to a unit diagonal.
    scale = np.sqrt(np.where(np.diag(hessian) > 0, np.diag(hessian), 1.0))
    scaled_hessian = hessian / np.outer(scale, scale) + _JITTER * np.eye(n_features)
    xy_cov = moments.covariance[:-1, -1] / scale
    l1_penalty = penalty.l1 / scale
    label_std = np.sqrt(moments.covariance[-1, -1])

    weights = np.zeros(n_features)
    for _ in range(max_steps):
        neg_gradient = xy_cov - scaled_hessian @ weights
        entry_violation = np.where(
            weights == 0, np.abs(neg_gradient) - l1_penalty, -np.inf
        )
        entering_idx = entry_violation.argmax()
        if entry_violation[entering_idx] <= _ENTRY_TOLERANCE * label_std:
            break
        signs = np.sign(weights)
        signs[entering_idx] = np.sign(neg_gradient[entering_idx])
        weights = _minimise_with_signs(
            scaled_hessian, xy_cov - l1_penalty * signs, weights, signs
        )

    neg_gradient = xy_cov - scaled_hessian @ weights
    violation = np.abs(neg_gradient - l1_penalty * np.sign(weights)) - l1_penalty * (
        weights == 0
    )
    converged = bool(violation.max() <= CONVERGENCE_TOLERANCE * label_std)
    if not converged:
        log.warning(
            "the fit for %s has not converged; its weights are not optimal", penalty
        )
    return LinearFit(penalty, moments, weights / scale, converged)


def _minimise_with_signs(
    hessian: np.ndarray, rhs: np.ndarray, weights: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Minimise with fixed ``signs``, removing weights from the active set as they reach zero."""
    active = signs != 0
    while True:
        solution = np.zeros_like(weights)
        solution[active] = np.linalg.solve(hessian[np.ix_(active, active)], rhs[active])
        sign_flips = np.flatnonzero(solution * signs < 0)
        if not sign_flips.size:
            return solution
        step_sizes = weights[sign_flips] / (weights[sign_flips] - solution[sign_flips])
        weights = weights + step_sizes.min() * (solution - weights)
        active[sign_flips[step_sizes.argmin()]] = False
