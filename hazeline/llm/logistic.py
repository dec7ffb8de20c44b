"""Sparse multinomial logistic regression for training sets of bounded size."""

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple, Self

import numpy as np

_STEPS = 300
_LEARNING_RATE = 0.3


class Examples(NamedTuple):
    """A ``dense`` matrix with one row per example, plus binary sparse features in COO format (``rows``, ``columns``)."""

    dense: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, dense: np.ndarray, features: Sequence[Sequence[int]]) -> Self:
        rows = np.repeat(
            np.arange(len(features)), [len(indices) for indices in features]
        )
        return cls(dense, rows, np.fromiter(chain.from_iterable(features), np.int64))


class LinearModel(NamedTuple):
    """Weight matrices with one row per class. A constant dense feature serves as the intercept."""

    dense: np.ndarray
    sparse: np.ndarray

    def logits(self, examples: Examples) -> np.ndarray:
        """Return logits with one row per class and one column per example."""
        sparse_logits = [
            np.bincount(examples.rows, weights[examples.columns], len(examples.dense))
            for weights in self.sparse
        ]
        return self.dense @ examples.dense.T + sparse_logits


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def fit(
    examples: Examples,
    labels: np.ndarray,
    classes: int,
    features: int,
    l1: float,
    l2: float,
) -> LinearModel:
    """Minimise the summed log loss with full-batch Adam; the ``l1`` penalty zeroes uninformative sparse weights."""
    num_dense = examples.dense.shape[1]
    weights, first_moment, second_moment = np.zeros((3, classes, num_dense + features))
    model = LinearModel(weights[:, :num_dense], weights[:, num_dense:])
    one_hot = labels == np.arange(classes)[:, None]
    for step in range(1, _STEPS + 1):
        errors = softmax(model.logits(examples)) - one_hot
        sparse_gradient = [
            np.bincount(examples.columns, error[examples.rows], features)
            for error in errors
        ]
        gradient = np.hstack([errors @ examples.dense, sparse_gradient]) + l2 * weights
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / _STEPS)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + l1 + 1e-9)
        )
        weights -= step_size * first_moment / (1 - 0.9**step)
        l1_threshold = l1 * step_size[:, num_dense:]
        weights[:, num_dense:] -= np.clip(model.sparse, -l1_threshold, l1_threshold)
    return model
