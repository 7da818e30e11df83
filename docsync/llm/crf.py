"""A linear-chain conditional random field (CRF) with binary labels."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from docsync.llm.batches import concat_ranges

TRAINING_STEPS = 60
TRAINING_CHAIN_LENGTH = 32


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF with emission score `features @ weights` for each item labelled 1, and
    transition score `transitions[a, b]` wherever label `b` follows label `a`.

    Chains are batched: chain `c` spans the items from `offsets[c]` to `offsets[c + 1]`.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        emission_bias: np.ndarray | float = 0.0,
    ) -> np.ndarray:
        """Viterbi-decode the labels, adding `emission_bias` to label 1 scores. Ties go to 0."""
        emissions = (features @ self.weights + emission_bias).tolist()
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        labels = [False] * len(emissions)
        for start, end in pairwise(offsets.tolist()):
            if start == end:
                continue
            best_0 = 0.0
            best_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                scores_0 = best_0 + trans_00, best_1 + trans_10
                scores_1 = best_0 + trans_01, best_1 + trans_11
                backpointers.append(
                    (scores_0[1] > scores_0[0], scores_1[1] > scores_1[0])
                )
                best_0 = max(scores_0)
                best_1 = max(scores_1) + emission
            labels[end - 1] = best_1 > best_0
            for index in range(end - 1, start, -1):
                labels[index - 1] = backpointers.pop()[labels[index]]
        return np.array(labels, bool)

    def expectations(
        self, features: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute label 1 marginals and expected transition counts using forward-backward.

        `positions` holds each item's zero-based position within its chain.
        """
        emissions = np.outer(features @ self.weights, [0, 1])
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        step_indices = [
            np.flatnonzero(positions == pos) for pos in range(1, positions.max() + 1)
        ]
        for indices in step_indices:
            incoming = forward[indices - 1, :, None] + self.transitions
            forward[indices] += np.logaddexp(incoming[:, 0], incoming[:, 1])
        for indices in reversed(step_indices):
            outgoing = (
                self.transitions + (emissions[indices] + backward[indices])[:, None]
            )
            backward[indices - 1] = np.logaddexp(outgoing[:, :, 0], outgoing[:, :, 1])
        log_joint = forward + backward
        log_z = np.logaddexp(log_joint[:, 0], log_joint[:, 1])
        indices = np.flatnonzero(positions)
        suffix_scores = (emissions + backward - log_z[:, None])[indices, None]
        expected_transitions = np.exp(
            forward[indices - 1, :, None] + self.transitions + suffix_scores
        ).sum(axis=0)
        return np.exp(log_joint[:, 1] - log_z), expected_transitions

    def fit(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        stiffness: float,
    ) -> ChainCrf:
        """Maximize the labels' conditional likelihood, with a Gaussian prior around this model.

        `stiffness` is the L2 regularization strength. Chains are split every
        `TRAINING_CHAIN_LENGTH` items so that one long chain cannot slow down every iteration.
        """
        if not len(labels):
            return self
        lengths = np.diff(offsets)
        positions = concat_ranges(0 * lengths, lengths) % TRAINING_CHAIN_LENGTH
        non_initial = np.flatnonzero(positions)
        observed_transitions = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial], minlength=4
        )
        prior = np.append(self.weights, self.transitions)
        model = self
        params = prior
        step_sizes = np.full(len(prior), 0.1)
        signs = np.zeros(len(prior))
        for _ in range(TRAINING_STEPS):
            marginals, expected_transitions = model.expectations(features, positions)
            gradient = np.append(
                (labels - marginals) @ features,
                observed_transitions - expected_transitions.ravel(),
            )
            prev_signs = signs
            signs = np.sign(gradient - stiffness * (params - prior))
            # Rprop: increase each step size until its gradient changes sign, then reduce it.
            step_sizes = step_sizes * np.where(signs * prev_signs < 0, 0.5, 1.2)
            params = params + step_sizes * signs
            model = ChainCrf(params[:-4], params[-4:].reshape(2, 2))
        return model
