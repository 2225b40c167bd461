"""A linear-chain conditional random field (CRF), vectorized over batches of chains."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from orderstrata.llm.texts import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class Observations:
    """Sparse features for each position in a batch of chains.

    Positions with the same features share a type. Type ``owners[i]`` has feature ``features[i]``.
    """

    chain_lengths: np.ndarray
    types: np.ndarray
    owners: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class ChainModel:
    """Emission weights by label and feature, and transition weights between adjacent labels."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, labels: int, num_features: int) -> "ChainModel":
        """Return a zero-initialized model, under which all label sequences are equally likely."""
        return cls(
            np.zeros((labels, num_features), np.float32), np.zeros((labels, labels))
        )

    def marginals(self, batch: Observations) -> np.ndarray:
        """Return the marginal probability of each label (rows) at each position (columns)."""
        return forward_backward(
            self._scores(batch), self.transitions, batch.chain_lengths
        )[0]

    def gradients(
        self, batch: Observations, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for ``labels``: observed minus expected counts."""
        scores = self._scores(batch)
        marginals, expected_transitions = forward_backward(
            scores, self.transitions, batch.chain_lengths
        )
        observed = (labels == np.arange(len(scores))[:, None]).astype(float)
        feature_gradients = [
            np.bincount(
                batch.features,
                np.bincount(batch.types, errors)[batch.owners],
                len(weights),
            )
            for errors, weights in zip(observed - marginals, self.weights, strict=True)
        ]
        successors = np.delete(
            np.arange(len(labels)), lengths_to_offsets(batch.chain_lengths)[:-1]
        )
        observed_transitions = observed[:, successors - 1] @ observed[:, successors].T
        return (
            np.array(feature_gradients, np.float32),
            observed_transitions - expected_transitions,
        )

    def _scores(self, batch: Observations) -> np.ndarray:
        type_scores = [
            np.bincount(batch.owners, row.take(batch.features)) for row in self.weights
        ]
        return np.array(type_scores).take(batch.types, axis=1)


class AdaGrad:
    """Gradient ascent with per-weight learning rates that decay as squared gradients accumulate."""

    def __init__(self, model: ChainModel, feature_rate: float, transition_rate: float):
        self._model = model
        self._rates = feature_rate, transition_rate
        self._squares = np.ones_like(model.weights), np.ones_like(model.transitions)

    def step(self, batch: Observations, labels: np.ndarray) -> None:
        """Update the model's weights in place with one gradient step on ``labels``."""
        parameters = self._model.weights, self._model.transitions
        gradients = self._model.gradients(batch, labels)
        for parameter, gradient, sum_squares, rate in zip(
            parameters, gradients, self._squares, self._rates, strict=True
        ):
            sum_squares += gradient * gradient
            parameter += rate * gradient / np.sqrt(sum_squares)


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, chain_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginals and expected transition counts for ``scores`` (labels by positions).

    Positions are packed in time-major order, longest chain first, so each forward or backward step
    is a single matrix product over all active chains. Chains must be non-empty.
    """
    longest_first = np.argsort(-chain_lengths, kind="stable")
    batch_sizes = len(chain_lengths) - np.cumsum(np.bincount(chain_lengths))[:-1]
    chain_indices = longest_first[
        concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
    ]
    packed_indices = lengths_to_offsets(chain_lengths)[chain_indices] + np.repeat(
        np.arange(len(batch_sizes)), batch_sizes
    )
    step_bounds = pairwise(pairwise(lengths_to_offsets(batch_sizes).tolist()))
    steps = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for (prev_start, _), (start, end) in step_bounds
    ]

    exp_transitions = np.exp(transitions)
    emissions = np.exp(scores - scores.max(axis=0)).take(packed_indices, axis=1)
    forward = emissions.copy()
    for prev, curr in steps:
        unnormalized = emissions[:, curr] * (exp_transitions.T @ forward[:, prev])
        forward[:, curr] = unnormalized / unnormalized.sum(axis=0)
    backward = np.ones_like(emissions)
    expected_transitions = np.zeros_like(exp_transitions)
    for prev, curr in reversed(steps):
        weighted_backward = emissions[:, curr] * backward[:, curr]
        message = exp_transitions @ weighted_backward
        normalizer = (forward[:, prev] * message).sum(axis=0)
        backward[:, prev] = message / normalizer
        expected_transitions += forward[:, prev] @ (weighted_backward / normalizer).T

    forward *= backward
    marginals = np.empty_like(forward)
    marginals[:, packed_indices] = forward / forward.sum(axis=0)
    return marginals, expected_transitions * exp_transitions
