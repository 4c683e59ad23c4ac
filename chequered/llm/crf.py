"""A linear-chain conditional random field (CRF), vectorised over a batch of sequences.

Tokens of all sequences are stored in one flat array. Each recursion step advances every sequence by one timestep, so
the number of Python loop iterations is the maximum sequence length rather than the total token count.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


def _indices_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the flat token indices of the sequences still active at each timestep, longest sequence first."""
    longest_first = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    return [
        starts[:count] + timestep
        for timestep, count in enumerate(active_counts.tolist())
    ]


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with feature-by-tag emission ``weights`` and tag-to-tag ``transitions`` scores.

    Every sequence starts with an implicit transition from tag 0.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(
        self, features: Iterable[np.ndarray], lengths: np.ndarray
    ) -> np.ndarray:
        """Decode the most likely tag sequences. ``features`` has one array of per-token feature ids per template."""
        emissions = np.zeros((lengths.sum(), len(self.transitions)), self.weights.dtype)
        for feature_ids in features:
            emissions += self.weights.take(feature_ids, axis=0)
        timesteps = _indices_by_timestep(lengths)
        path_scores = []
        for tokens in timesteps:
            if path_scores:
                incoming = (
                    path_scores[-1][:, None, : len(tokens)]
                    + self.transitions[:, :, None]
                ).max(axis=0)
            else:
                incoming = self.transitions[0][:, None]
            path_scores.append(
                np.add(incoming, emissions.take(tokens, axis=0).T, order="C")
            )
        tags = np.zeros(len(emissions), np.int8)
        next_tags = np.zeros(0, np.intp)
        for tokens, scores in zip(reversed(timesteps), reversed(path_scores)):
            scores[:, : len(next_tags)] += self.transitions.take(next_tags, axis=1)
            tags[tokens] = next_tags = scores.argmax(axis=0)
        return tags

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        lengths: np.ndarray,
        tags: np.ndarray,
        n_features: int,
        allowed: np.ndarray,
        l2_penalty: float = 0.3,
        epochs: int = 60,
        learning_rate: float = 0.7,
    ) -> ChainCrf:
        """Fit the model with AdaGrad, maximising the L2-regularised conditional log-likelihood of ``tags``.

        ``features`` has one row per template, and ``allowed`` is a mask of valid tag transitions.
        """
        seen_features, feature_ids = np.unique(features, return_inverse=True)
        timesteps = _indices_by_timestep(lengths)
        targets = np.eye(len(allowed))[tags]
        prev_targets = np.roll(targets, 1, axis=0)
        prev_targets[timesteps[0]] = np.eye(len(allowed))[0]
        observed_transitions = prev_targets.T @ targets
        parameters = np.zeros((len(seen_features) + len(allowed), len(allowed)))
        weights = parameters[: len(seen_features)]
        transitions = parameters[len(seen_features) :]
        squared_grad_sum = np.ones_like(parameters)
        for _ in range(epochs):
            emissions = sum(weights.take(ids, axis=0) for ids in feature_ids)
            marginals, expected_transitions = _forward_backward(
                emissions, np.exp(transitions) * allowed, timesteps
            )
            weight_grad = [
                np.bincount(feature_ids.ravel(), np.tile(residual, len(feature_ids)))
                for residual in (targets - marginals).T
            ]
            gradient = np.vstack(
                [np.transpose(weight_grad), observed_transitions - expected_transitions]
            )
            gradient -= l2_penalty * parameters
            squared_grad_sum += gradient**2
            parameters += learning_rate * gradient / np.sqrt(squared_grad_sum)
        all_weights = np.zeros((n_features, len(allowed)), np.float32)
        all_weights[seen_features] = weights
        return cls(all_weights, np.where(allowed, transitions, -np.inf))


def _forward_backward(
    emissions: np.ndarray, transition_factors: np.ndarray, timesteps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag marginals and expected transition counts."""
    factors = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    prev_forward = np.zeros_like(factors)
    forward = np.empty_like(factors)
    backward = np.ones_like(factors)
    prev_forward[timesteps[0], 0] = 1
    for timestep, tokens in enumerate(timesteps):
        if timestep:
            prev_forward[tokens] = forward[tokens - 1]
        unscaled = prev_forward[tokens] @ transition_factors * factors[tokens]
        scale = unscaled.sum(axis=1, keepdims=True)
        forward[tokens] = unscaled / scale
        factors[tokens] /= scale
    for tokens in reversed(timesteps[1:]):
        backward[tokens - 1] = (
            factors[tokens] * backward[tokens]
        ) @ transition_factors.T
    return (
        forward * backward,
        prev_forward.T @ (factors * backward) * transition_factors,
    )
