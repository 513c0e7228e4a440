"""L2-regularized logistic regression for the classifiers' small, bounded training samples."""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 50
_TOLERANCE = 1e-4
_BIAS_PENALTY = 0.01
_ROW_BATCH_SIZE = 2048


@dataclass(frozen=True, eq=False)
class LogisticModel:
    """A binary classifier whose log odds for label 1 are ``features @ weights + bias``."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float | np.ndarray = 1.0,
    prior: LogisticModel | None = None,
) -> tuple[LogisticModel, np.ndarray]:
    """Fit with Newton's method, shrinking each weight towards ``prior`` (or 0) by its ``penalty``.

    Returns:
        The fitted model (the prior if there are no rows) and each row's approximate leave-one-out
        log odds (Rad and Maleki 2020), which are suitable for calibration.
    """
    design = np.column_stack((features, np.ones(len(features))))
    ridge = np.append(np.broadcast_to(penalty, features.shape[1]), _BIAS_PENALTY)
    prior_mean = (
        np.append(prior.weights, prior.bias) if prior else np.zeros(design.shape[1])
    )

    def loss(theta: np.ndarray) -> float:
        logits = design @ theta
        return (
            np.logaddexp(0, logits).sum()
            - labels @ logits
            + ridge @ (theta - prior_mean) ** 2 / 2
        )

    batches = [
        slice(start, start + _ROW_BATCH_SIZE)
        for start in range(0, len(design), _ROW_BATCH_SIZE)
    ]
    theta = prior_mean
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(design @ theta)
        curvature = probs * (1 - probs)
        weighted = (design[rows] * np.sqrt(curvature[rows, None]) for rows in batches)
        hessian = sum((block.T @ block for block in weighted), np.diag(ridge))
        gradient = design.T @ (probs - labels) + ridge * (theta - prior_mean)
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(theta)
        if gradient @ step < _TOLERANCE:
            break
        while loss(theta - step) > current_loss:
            step /= 2
        theta = theta - step

    inverse_hessian = np.linalg.inv(hessian)
    leverage = np.empty(len(design))
    for rows in batches:
        leverage[rows] = np.einsum(
            "ij,ij->i", design[rows] @ inverse_hessian, design[rows]
        )
    loo_log_odds = design @ theta + (probs - labels) * leverage / (
        1 - curvature * leverage
    )
    return LogisticModel(theta[:-1], float(theta[-1])), loo_log_odds
