"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

Each item in a sequence has named features and a link type relating it to the previous item.
Feature weights add to the score of label 1, and each link type has its own transition weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np

from cohortwise.llm.optimizer import minimize
from cohortwise.workspace import pickle_module_by_value

NUM_LINK_TYPES = 2


class SequenceItem(NamedTuple):
    features: Sequence[str]
    link: int


@dataclass(frozen=True)
class CrfModel:
    """CRF parameters: per-feature ``weights`` and ``transitions[link][previous_label][label]``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def viterbi(self, sequence: Sequence[SequenceItem]) -> list[bool]:
        """Return the most probable label sequence, breaking ties in favor of label 0."""
        best_0, best_1, backpointers = 0.0, 0.0, []
        for features, link in sequence:
            transitions = self.transitions[link] if backpointers else ((0, 0), (0, 0))
            scores_0 = best_0 + transitions[0][0], best_1 + transitions[1][0]
            scores_1 = best_0 + transitions[0][1], best_1 + transitions[1][1]
            backpointers.append((scores_0[1] > scores_0[0], scores_1[1] > scores_1[0]))
            best_0 = max(scores_0)
            best_1 = max(scores_1) + sum(map(self.weights.get, features, repeat(0.0)))
        labels = [best_1 > best_0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[:-1][::-1]


class _SequenceBatch:
    """Sequences concatenated so that forward-backward can be vectorized across them."""

    def __init__(self, sequences: Sequence[Sequence[SequenceItem]]):
        items = [item for seq in sequences for item in seq]
        self.names = sorted({name for item in items for name in item.features})
        feature_ids = {name: index for index, name in enumerate(self.names)}
        self.features = np.array(
            [feature_ids[name] for item in items for name in item.features], int
        )
        self.owners = np.repeat(
            np.arange(len(items)), [len(item.features) for item in items]
        )
        self.links = np.array([item.link for item in items], int)
        positions = np.array(
            [position for seq in sequences for position in range(len(seq))], int
        )
        self.followers = np.flatnonzero(positions)
        self.by_place = [
            np.flatnonzero(positions == p)
            for p in range(1, positions.max(initial=0) + 1)
        ]

    def marginals(self, weights: np.ndarray, transitions: np.ndarray):
        """Return the marginals of label 1 per item and of each label pair per transition."""
        emissions = np.zeros((len(self.links), 2))
        emissions[:, 1] = np.bincount(
            self.owners, weights[self.features], len(emissions)
        )
        log_potentials = transitions[self.links] + emissions[:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in self.by_place:
            path_scores = forward[idx - 1][:, :, None] + log_potentials[idx]
            forward[idx] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for idx in reversed(self.by_place):
            path_scores = log_potentials[idx] + backward[idx][:, None, :]
            backward[idx - 1] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])
        label_scores = forward + backward
        idx = self.followers
        log_z = np.logaddexp(label_scores[:, 0], label_scores[:, 1])
        pair_scores = (
            forward[idx - 1][:, :, None]
            + log_potentials[idx]
            + backward[idx][:, None, :]
        )
        return np.exp(label_scores[:, 1] - log_z), np.exp(
            pair_scores - log_z[idx][:, None, None]
        )


def fit_crf(
    sequences: Sequence[Sequence[SequenceItem]],
    labels: Sequence[Sequence[bool]],
    l2_penalty: float = 0.2,
    num_steps: int = 150,
) -> CrfModel:
    """Fit a CRF to labeled sequences by maximizing the L2-regularized log-likelihood."""
    batch = _SequenceBatch(sequences)
    targets = np.array([label for seq_labels in labels for label in seq_labels], int)
    idx = batch.followers
    observed = np.zeros((NUM_LINK_TYPES, 2, 2))
    np.add.at(observed, (batch.links[idx], targets[idx - 1], targets[idx]), 1)
    link_one_hot = np.eye(NUM_LINK_TYPES)[batch.links[idx]]

    def compute_gradients(weights: np.ndarray, transitions: np.ndarray):
        positive_probs, pair_probs = batch.marginals(weights, transitions)
        weight_grad = np.bincount(
            batch.features, (positive_probs - targets)[batch.owners], len(weights)
        )
        expected = np.tensordot(link_one_hot, pair_probs, (0, 0))
        return (
            weight_grad + l2_penalty * weights,
            expected - observed + l2_penalty * transitions,
        )

    initial_params = np.zeros(len(batch.names)), np.zeros_like(observed)
    weights, transitions = minimize(
        compute_gradients, initial_params, num_steps, rate=0.3
    )
    return CrfModel(dict(zip(batch.names, weights.tolist())), transitions.tolist())


pickle_module_by_value(__name__)
