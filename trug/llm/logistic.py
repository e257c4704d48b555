"""Logistic regression on soft labels, for a bounded sample of sparse rows."""

import numpy as np

_STEPS = 600
_LEARNING_RATE = 1.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    width: int,
    penalty: float = 0.0,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias to ``targets`` between 0 and 1 using AdaGrad.

    The features are a sparse matrix in COO format with ``width`` columns. Each weight ``w`` incurs
    an elastic net penalty of ``penalty * (w + w^2 / 2)``, which zeroes out uninformative features
    and spreads weight across correlated ones.
    """
    base_rate = (targets.sum() + 0.5) / (len(targets) + 1)
    parameters = np.append(np.zeros(width), np.log(base_rate / (1 - base_rate)))
    squared_gradients = np.ones(width + 1)
    for _ in range(_STEPS):
        logits = (
            np.bincount(rows, values * parameters[columns], len(targets))
            + parameters[-1]
        )
        errors = sigmoid(logits) - targets
        weight_gradient = np.bincount(columns, values * errors[rows], width)
        gradient = np.append(
            weight_gradient + penalty * (1 + parameters[:-1]), errors.sum()
        )
        squared_gradients += gradient**2
        parameters -= _LEARNING_RATE * gradient / np.sqrt(squared_gradients)
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])
