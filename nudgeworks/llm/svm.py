"""Linear SVM training and probability calibration on a bounded sample of feature rows."""

from collections.abc import Callable

import numpy as np

MAX_ITERATIONS = 50
_ROWS_PER_BATCH = 4096


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimizing |weights|^2 / 2 + `cost` * total squared hinge loss."""
    signs = np.where(is_positive, 1.0, -1.0)

    def squared_hinge_loss(margins: np.ndarray) -> tuple[np.ndarray, ...]:
        slack = np.maximum(1 - signs * margins, 0)
        return cost * slack**2, -2 * cost * signs * slack, 2 * cost * (slack > 0)

    return _fit_newton(features, squared_hinge_loss, ridge=1.0)


def fit_sigmoid(
    inputs: np.ndarray, is_positive: np.ndarray, positive_rate: float
) -> tuple[np.ndarray, float]:
    """Fit Platt scaling slopes and intercept, reweighting the classes to match `positive_rate`."""
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    targets = np.where(
        is_positive, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    weights = len(inputs) * np.where(
        is_positive, positive_rate / num_positives, (1 - positive_rate) / num_negatives
    )

    def log_loss(logits: np.ndarray) -> tuple[np.ndarray, ...]:
        probs = sigmoid(logits)
        loss = np.logaddexp(0, logits) - targets * logits
        return (
            weights * loss,
            weights * (probs - targets),
            weights * probs * (1 - probs),
        )

    return _fit_newton(inputs, log_loss, ridge=0.1)


def _fit_newton(
    features: np.ndarray, loss_fn: Callable, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit a linear model using the damped Newton method.

    `loss_fn` returns the per-row loss and its first and second derivatives.
    """
    design_matrix = np.column_stack([features, np.ones(len(features), features.dtype)])
    split_indices = range(_ROWS_PER_BATCH, len(design_matrix), _ROWS_PER_BATCH)
    batches = np.split(design_matrix, split_indices)
    penalty = np.r_[np.full(features.shape[1], ridge), 1e-6]

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        losses, slopes, curvatures = loss_fn(
            np.concatenate([batch @ weights for batch in batches])
        )
        return losses.sum() + penalty @ weights**2 / 2, slopes, curvatures

    weights = np.zeros(len(penalty))
    objective, slopes, curvatures = evaluate(weights)
    for _ in range(MAX_ITERATIONS):
        gradient = penalty * weights
        hessian = np.diag(penalty)
        for batch, slope, curvature in zip(
            batches,
            np.split(slopes, split_indices),
            np.split(curvatures, split_indices),
        ):
            gradient += slope @ batch
            active = batch[curvature > 0] * np.sqrt(curvature[curvature > 0, None])
            hessian += active.T @ active
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-9 * objective:
            break
        while (trial := evaluate(weights - step))[0] > objective:
            step /= 2
        weights, (objective, slopes, curvatures) = weights - step, trial
    return weights[:-1], float(weights[-1])
