"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainCrf:
    """Binary linear-chain CRF.

    ``features @ weights`` is the emission score of label 1 relative to label 0, and ``transitions[i, j]``
    is the score of a transition from label i to label j.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        l2_penalty: float = 1.0,
        n_steps: int = 150,
    ) -> ChainCrf:
        """Maximize the L2-regularized log-likelihood with Adam, given concatenated sequences and their lengths."""
        mask = np.arange(lengths.max())[:, None] < lengths
        feature_scale = np.sqrt(np.mean(features**2, axis=0)) + 0.05
        scaled_features = features / feature_scale
        successor_idx = np.flatnonzero(np.nonzero(mask.T)[1])
        observed = np.append(
            labels @ scaled_features,
            np.bincount(
                2 * labels[successor_idx - 1] + labels[successor_idx], minlength=4
            ),
        )

        params, first_moment, second_moment = np.zeros((3, len(observed)))
        scores = np.zeros(mask.shape)
        for step in range(1, n_steps + 1):
            scores.T[mask.T] = scaled_features @ params[:-4]
            marginals, transition_counts = _forward_backward(
                scores, mask, params[-4:].reshape(2, 2)
            )
            gradient = (
                observed
                - np.append(marginals.T[mask.T] @ scaled_features, transition_counts)
                - l2_penalty * params
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            learning_rate = 0.3 * (1 - step / (n_steps + 1))
            params += (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
            )
        return cls(params[:-4] / feature_scale, params[-4:].reshape(2, 2))

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the most likely labels for one sequence using Viterbi decoding. Ties resolve to label 1."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        scores = (features @ self.weights).tolist()
        if not scores:
            return []
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            backpointers.append(
                (
                    best_1 + trans_10 >= best_0 + trans_00,
                    best_1 + trans_11 >= best_0 + trans_01,
                )
            )
            best_0, best_1 = (
                max(best_1 + trans_10, best_0 + trans_00),
                max(best_1 + trans_11, best_0 + trans_01) + score,
            )
        labels = [best_1 >= best_0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]


def _forward_backward(
    scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label 1 marginals and expected transition counts for arrays of shape (position, sequence)."""
    probs = np.exp(-np.logaddexp(0, -scores))
    emissions = np.stack([1 - probs, probs], axis=1)
    potentials = np.exp(transitions)
    forward = emissions.copy()
    for t in range(1, len(scores)):
        forward[t] *= potentials.T @ forward[t - 1]
        forward[t] /= forward[t].sum(axis=0)

    smoothed = forward.copy()
    transition_counts = np.zeros((2, 2))
    for t in range(len(scores) - 1, 0, -1):
        posterior_ratio = smoothed[t] / (potentials.T @ forward[t - 1]) * mask[t]
        transition_counts += potentials * (forward[t - 1] @ posterior_ratio.T)
        smoothed[t - 1] *= np.where(mask[t], potentials @ posterior_ratio, 1)
    return smoothed[:, 1], transition_counts
