"""A hashed maximum-entropy model for next-token prediction, with a class-factored softmax.

Each token maps to one of 256 *slots*, arranged as 16 classes of 16. One softmax predicts the class and
a second the slot within it (Goodman, 2001), so a prediction takes 32 logits regardless of vocabulary size.
A logit is the outcome's log prior plus one weight per history feature. Features are not stored:
each is hashed to a row of weights (Mikolov et al., 2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from boardpress.llm.words import HASH_MULTIPLIER

WIDTH = 16
N_SLOTS = WIDTH * WIDTH
# Token lags for each feature: the bigram, the trigram and two skip bigrams.
FEATURE_TEMPLATES = ((1,), (1, 2), (2,), (3,))

_TOKENS_PER_BATCH = 2048
# History features overlap, so each weight's Newton step is damped by this factor.
_STEP_SIZE = 0.5
# Pseudo-count added to each weight's curvature, so a single observation cannot cause a large update.
_PRIOR_CURVATURE = 3.0
# Weights are clipped so that exponentiating their sum for one prediction cannot overflow.
_MAX_WEIGHT = 40 / len(FEATURE_TEMPLATES)


def hash_history_features(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash each token's history under every feature template. History resets at the text offsets in ``starts``."""
    lagged_hashes = [hashes]
    for _ in range(max(map(max, FEATURE_TEMPLATES))):
        lagged_hashes.append(np.roll(lagged_hashes[-1], 1))
        lagged_hashes[-1][starts] = 0
    features = np.empty((len(FEATURE_TEMPLATES), len(hashes)), np.uint64)
    for template_id, (feature, lags) in enumerate(zip(features, FEATURE_TEMPLATES), 1):
        feature[:] = template_id << 32
        for lag in lags:
            feature += lagged_hashes[lag]
            feature *= HASH_MULTIPLIER
    return features


@dataclass(frozen=True)
class MaxEntModel:
    """``weights`` has a row per hash bucket. ``priors`` has a row of class priors, then slot priors for each class."""

    weights: np.ndarray
    priors: np.ndarray

    @classmethod
    def untrained(cls, slot_masses: np.ndarray, n_rows: int) -> MaxEntModel:
        """Create a zero-weight model that predicts each slot in proportion to its mass, regardless of history."""
        by_class = slot_masses.reshape(WIDTH, WIDTH) / slot_masses.sum()
        priors = np.vstack([by_class.sum(axis=1), by_class]).astype(np.float32)
        return cls(np.zeros((n_rows, WIDTH), np.float32), priors)

    def log10_probabilities(
        self, features: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each slot given its history."""
        log_probs = np.zeros(len(slots))
        for batch, _, outcomes, probabilities in self._predictions(features, slots):
            log_probs[batch] += np.log10(
                probabilities[np.arange(len(outcomes)), outcomes], dtype=float
            )
        return log_probs

    def add_counts(
        self, counts: np.ndarray, features: np.ndarray, slots: np.ndarray
    ) -> None:
        """Accumulate each weight's observed count into ``counts[0]`` and its expected count into ``counts[1]``.

        Their difference is the gradient of the log-likelihood.
        """
        # A complex64 view adds two floats at a time, which halves the cost of the slowest training step.
        observed = counts[0].reshape(-1)
        expected = counts[1].reshape(-1).view(np.complex64)
        pair_indices = np.arange(WIDTH // 2)
        for _, rows, outcomes, probabilities in self._predictions(features, slots):
            np.add.at(observed, (rows * WIDTH + outcomes).ravel(), np.float32(1))
            paired_probs = probabilities.view(np.complex64).ravel()
            columns = np.tile(pair_indices, len(outcomes))
            for row_offsets in rows * len(pair_indices):
                np.add.at(
                    expected,
                    row_offsets.repeat(len(pair_indices)) + columns,
                    paired_probs,
                )

    def updated(self, counts: np.ndarray, curvature: np.ndarray) -> MaxEntModel:
        """Return the model after one gradient step from ``counts``, scaled per weight by accumulated ``curvature``."""
        step = _STEP_SIZE * (counts[0] - counts[1]) / (_PRIOR_CURVATURE + curvature)
        return replace(
            self,
            weights=np.clip(self.weights + step, -_MAX_WEIGHT, _MAX_WEIGHT).astype(
                np.float32
            ),
        )

    def _predictions(
        self, features: np.ndarray, slots: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the batch slice, weight row indices, outcomes and probabilities for each token batch and softmax."""
        for start in range(0, len(slots), _TOKENS_PER_BATCH):
            batch = slice(start, start + _TOKENS_PER_BATCH)
            classes, slots_in_class = np.divmod(slots[batch], WIDTH)
            for softmax_ids, outcomes in (
                (np.zeros_like(classes), classes),
                (classes + 1, slots_in_class),
            ):
                hashes = (
                    features[:, batch] + softmax_ids.astype(np.uint64)
                ) * HASH_MULTIPLIER >> np.uint64(32)
                rows = hashes.view(np.int64) * len(self.weights) >> 32
                scores = self.weights.take(rows[0], axis=0)
                for feature_rows in rows[1:]:
                    scores += self.weights.take(feature_rows, axis=0)
                np.exp(scores, out=scores)
                scores *= self.priors.take(softmax_ids, axis=0)
                scores /= np.einsum("ij->i", scores)[:, None]
                yield batch, rows, outcomes, scores
