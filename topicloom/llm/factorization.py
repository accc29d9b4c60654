"""A second-order factorization machine (Rendle, ICDM 2010) for rows of binary features."""

from typing import NamedTuple

import numpy as np

from topicloom.llm.ragged import run_ids, expand_ranges
from topicloom.operators.arrays import starts_of, sum_rows_by


class FactorizationMachine(NamedTuple):
    """Model parameters: a global ``bias``, plus per-feature linear ``weights`` and latent ``factors``.

    Each pair of co-occurring features adds the dot product of their factors to the log-odds.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Predict the probability of label 1 for each row, given distinct (row, feature) pairs."""
        return self._forward(rows, features, n_rows)[0]

    def gradient(
        self, rows: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> "FactorizationMachine":
        """Compute the gradient of the mean logistic loss."""
        probabilities, factor_sums = self._forward(rows, features, len(labels))
        errors = (probabilities - labels) / len(labels)
        grad_w = np.bincount(features, errors[rows], len(self.weights))
        grad_v = sum_rows_by(
            features, (errors[:, None] * factor_sums)[rows], len(self.weights)
        )
        return FactorizationMachine(
            errors.sum(keepdims=True), grad_w, grad_v - grad_w[:, None] * self.factors
        )

    def _forward(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        # The pairwise interaction term equals (square of the factor sum - sum of the squared factors) / 2.
        factor_sums = sum_rows_by(rows, self.factors[features], n_rows)
        unary_terms = self.weights - np.square(self.factors).sum(axis=1) / 2
        log_odds = (
            self.bias
            + np.bincount(rows, unary_terms[features], n_rows)
            + np.square(factor_sums).sum(axis=1) / 2
        )
        return (1 + np.tanh(log_odds / 2)) / 2, factor_sums


def fit_factorization_machine(
    features: np.ndarray,
    row_lengths: np.ndarray,
    labels: np.ndarray,
    penalties: np.ndarray,
    *,
    n_factors: int = 4,
    n_steps: int = 800,
    batch_size: int = 256,
    learning_rate: float = 0.1,
    dropout: float = 0.3,
    factor_penalty_scale: float = 10,
    seed: int = 0,
) -> FactorizationMachine:
    """Minimise the logistic loss using proximal Adam with per-feature L1 regularisation.

    The L1 penalties drive most features' parameters to exactly zero, so the thousands of uninformative terms in a
    long document, and their millions of interactions, do not affect its score. Penalties on factors are multiplied
    by ``factor_penalty_scale``, so factors only capture what the linear weights cannot. Each step masks a ``dropout``
    fraction of the features, so that features that always co-occur also become predictive on their own.
    """
    rng = np.random.default_rng(seed)
    base_rate = (labels.sum() + 0.1) / (len(labels) + 1)
    factors = rng.normal(0, 0.05, (len(penalties), n_factors))
    model = FactorizationMachine(
        np.log([base_rate / (1 - base_rate)]), np.zeros(len(penalties)), factors
    )
    if not len(features):
        return model
    l1_coeffs = [
        0,
        penalties / len(labels),
        factor_penalty_scale * penalties[:, None] / len(labels),
    ]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    row_starts = starts_of(row_lengths)
    for step in range(1, n_steps + 1):
        batch = rng.choice(len(labels), min(batch_size, len(labels)), replace=False)
        batch_features = features[expand_ranges(row_starts[batch], row_lengths[batch])]
        keep_mask = rng.random(len(batch_features)) >= dropout
        grads = model.gradient(
            run_ids(row_lengths[batch])[keep_mask],
            batch_features[keep_mask],
            labels[batch],
        )
        current_lr = learning_rate * min(1, 2 * (1 - step / n_steps))
        # All-zero factors have no gradient, so warm up the L1 penalty to give the factors time to grow.
        warmup = min(1, 4 * step / n_steps)
        for param, grad, m, v, l1_coeff in zip(
            model, grads, first_moments, second_moments, l1_coeffs
        ):
            m += 0.1 * (grad - m)
            v += max(0.01, 1 / step) * (np.square(grad) - v)
            step_size = current_lr / (np.sqrt(v) + 1e-4)
            param -= step_size * m
            param -= np.clip(
                param, -warmup * step_size * l1_coeff, warmup * step_size * l1_coeff
            )
    return model
