"""Platt scaling: calibrate raw log-odds to probabilities matching observed rates (Platt, 1999)."""

from dataclasses import dataclass

import numpy as np

# Weak L2 regularization toward the identity calibration, which dominates when data is scarce.
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class Calibration:
    """A logistic calibration curve over log-odds."""

    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, log_odds: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit the curve by maximum likelihood, using Newton's method with step halving."""
        n_positive = labels.sum()
        targets = np.where(
            labels,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        features = np.column_stack([log_odds, np.ones(len(labels))])
        identity_params = np.array([1.0, 0.0])

        def loss(params: np.ndarray) -> float:
            margins = features @ params
            penalty = _RIDGE_PENALTY / 2 * np.square(params - identity_params).sum()
            return (np.logaddexp(0, margins) - targets * margins).sum() + penalty

        params, step = identity_params, np.ones(2)
        while np.abs(step).max() > 1e-8:
            probs = cls(*params).probability(log_odds)
            gradient = features.T @ (probs - targets) + _RIDGE_PENALTY * (
                params - identity_params
            )
            hessian = (
                features.T * probs * (1 - probs)
            ) @ features + _RIDGE_PENALTY * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            while loss(params - step) > loss(params):
                step /= 2
            params = params - step
        return cls(*params.tolist())

    def probability(self, log_odds: np.ndarray) -> np.ndarray:
        """Convert log-odds to calibrated probabilities."""
        return np.exp(-np.logaddexp(0, -(self.slope * log_odds + self.intercept)))
