"""A binary linear-chain conditional random field with forward-backward training and Viterbi decoding.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001).
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Number of resilient backpropagation (Rprop) iterations, and the standard step size increase and decrease factors.
N_STEPS = 120
FASTER, SLOWER = 1.2, 0.5


class Crf(NamedTuple):
    """A label sequence scores `features @ weights` per item labelled 1, plus `transitions[a, b]` per adjacent pair."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Viterbi labels for each sequence of feature rows. Ties resolve to label 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        scores = (features @ self.weights).tolist()
        labels = [False] * len(scores)
        for start, end in pairwise(np.unique(offsets).tolist()):
            best_0 = 0.0
            best_1 = scores[start]
            backpointers = []
            for score in scores[start + 1 : end]:
                backpointers.append(
                    (
                        best_1 + trans_10 > best_0 + trans_00,
                        best_1 + trans_11 > best_0 + trans_01,
                    )
                )
                best_0, best_1 = (
                    max(best_0 + trans_00, best_1 + trans_10),
                    max(best_0 + trans_01, best_1 + trans_11) + score,
                )
            labels[end - 1] = best_1 > best_0
            for t in range(end - 1, start, -1):
                labels[t - 1] = backpointers.pop()[labels[t]]
        return np.array(labels, bool)

    def expectations(
        self, features: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's marginal probability of label 1, and the expected transition counts.

        Inputs are indexed by (position, sequence). `mask` is false for the padding at the end of shorter sequences.
        """
        scores = features @ self.weights
        emissions = np.exp(
            np.stack([-np.maximum(scores, 0), np.minimum(scores, 0)], axis=1)
        )
        transition_potentials = np.exp(self.transitions - self.transitions.max())
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for t in range(1, len(emissions)):
            forward[t] *= _normalize_columns(transition_potentials.T @ forward[t - 1])
            backward_message = _normalize_columns(
                transition_potentials @ (emissions[-t] * backward[-t])
            )
            np.copyto(backward[-t - 1], backward_message, where=mask[-t])
        edge_marginals = (
            forward[:-1, :, None]
            * transition_potentials[:, :, None]
            * (emissions * backward)[1:, None]
        )
        edge_marginals *= mask[1:, None, None] / edge_marginals.sum(
            axis=(1, 2), keepdims=True
        )
        node_beliefs = forward * backward
        return mask * node_beliefs[:, 1] / node_beliefs.sum(axis=1), edge_marginals.sum(
            axis=(0, 3)
        )


def fit(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, penalty: float
) -> Crf:
    """Fit a CRF to the sequences delimited by `offsets`, maximising the log-likelihood with an L2 `penalty`."""
    indices = offsets[:-1] + np.arange(np.diff(offsets).max(initial=0))[:, None]
    mask = indices < offsets[1:]
    features = features[indices * mask]
    labels = labels[indices * mask] * mask
    observed_counts = np.bincount((2 * labels[:-1] + labels[1:])[mask[1:]], minlength=4)
    parameters = np.zeros(features.shape[-1] + 4)
    model = Crf(parameters[:-4], parameters[-4:].reshape(2, 2))
    step_sizes = np.full_like(parameters, 0.05)
    direction = np.zeros_like(parameters)
    for _ in range(N_STEPS):
        marginals, expected_counts = model.expectations(features, mask)
        gradient = np.append(
            np.tensordot(labels - marginals, features),
            observed_counts - expected_counts.ravel(),
        )
        prev_direction = direction
        direction = np.sign(gradient - penalty * parameters)
        step_sizes *= np.where(prev_direction * direction < 0, SLOWER, FASTER)
        parameters += direction * np.minimum(step_sizes, 1, out=step_sizes)
    return model


def _normalize_columns(columns: np.ndarray) -> np.ndarray:
    return columns / columns.sum(axis=0)
