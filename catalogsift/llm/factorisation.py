"""A second-order factorisation machine (Rendle, 2010) with a logistic loss."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from catalogsift.llm.arrays import counts_to_offsets, owners, concat_ranges

_BATCH_SIZE = 64
_MIN_STEPS = 400
_LEARNING_RATE = 0.03
_PENALTY = 1e-4


class Examples(NamedTuple):
    """Non-empty sparse feature vectors in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        """Return the examples at the given indices."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], sizes)
        return Examples(
            counts_to_offsets(sizes), self.features[entries], self.values[entries]
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with linear feature weights and latent factors for pairwise interactions."""

    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Examples,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        epochs: int,
    ) -> Self:
        """Train with mini-batch AdaGrad and a fixed seed. Unseen features have no effect."""
        rng = np.random.default_rng(0)
        model = cls(
            np.zeros(n_features, np.float32), np.zeros((rank, n_features), np.float32)
        )
        seen_features = np.flatnonzero(np.bincount(examples.features))
        model.factors[:, seen_features] = rng.normal(
            0, 0.01, (rank, len(seen_features))
        )
        grad_sq_sum = np.full((1 + rank, n_features), 1e-3)
        n_steps = (
            max(epochs * len(labels) // _BATCH_SIZE, _MIN_STEPS) if len(labels) else 0
        )
        for _ in range(n_steps):
            batch = rng.integers(len(labels), size=_BATCH_SIZE)
            features, gradient = model.gradient(examples.take(batch), labels[batch])
            gradient += _PENALTY * np.vstack(
                [model.weights[features], model.factors[:, features]]
            )
            grad_sq_sum[:, features] += gradient**2
            update = _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[:, features])
            model.weights[features] -= update[0]
            model.factors[:, features] -= update[1:]
        return model

    def margins(self, examples: Examples) -> np.ndarray:
        """Return the log-odds of each example.

        The pairwise interaction term equals (square of the sum - sum of the squares) / 2, so it
        can be computed in time linear in the number of features.
        """
        starts = examples.offsets[:-1]
        values = examples.values.astype(np.float64)
        margins = np.add.reduceat(self.weights[examples.features] * values, starts)
        for factor in self.factors:
            terms = factor[examples.features] * values
            margins += (
                np.add.reduceat(terms, starts) ** 2 - np.add.reduceat(terms**2, starts)
            ) / 2
        return margins

    def probabilities(self, examples: Examples) -> np.ndarray:
        """Return the positive-class probability of each example."""
        return (1 + np.tanh(self.margins(examples) / 2)) / 2

    def gradient(
        self, examples: Examples, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active features and the mean loss gradient (weights, then each factor)."""
        row_ids = owners(np.diff(examples.offsets))
        errors = (
            (self.probabilities(examples) - labels)[row_ids]
            * examples.values
            / len(labels)
        )
        terms = self.factors[:, examples.features] * examples.values
        other_sums = (
            np.add.reduceat(terms, examples.offsets[:-1], axis=1)[:, row_ids] - terms
        )
        features, idx = np.unique(examples.features, return_inverse=True)
        return features, np.array(
            [np.bincount(idx, row) for row in (errors, *errors * other_sums)]
        )
