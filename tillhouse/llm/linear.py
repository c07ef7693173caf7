"""Sparse multinomial logistic regression for hashed features."""

from __future__ import annotations

import numpy as np

#: A document's features: distinct indices and their values.
Features = tuple[np.ndarray, np.ndarray]


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_ftrl(
    rows: list[Features], targets: np.ndarray, size: int, passes: int = 4, rate: float = 0.5, l1: float = 1e-4, l2: float = 1e-4
) -> np.ndarray:
    """Weights (``size`` + 1 by classes, the last row a bias) by follow-the-regularised-leader with elastic net.

    ``targets`` holds a probability for each row and class. ``l1`` leaves weights of uninformative
    features at exactly zero.
    """
    classes = targets.shape[1]
    lead, squares = np.zeros((size + 1, classes)), np.zeros((size + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = lead[at]
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(squares[at])) / rate + l2)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, x = np.append(rows[i][0], size), np.append(rows[i][1], 1.0)
            w = weights(at)
            step = np.outer(x, softmax(x @ w) - targets[i])
            grown = squares[at] + step**2
            lead[at] += step - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
            squares[at] = grown
    return weights(slice(None))


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels of held-back rows are likeliest."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.05, 20, 60)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])
