"""Cluster one bounded block of weighted vectors with missing values by bisecting along principal directions.

See Boley, "Principal Direction Divisive Partitioning" (1998).
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curvematch.studies.kernels.packed import GridSamples

POWER_STEPS = 30

# A change is accepted only if it reduces the error by more than this fraction of the block's sum of squares.
MIN_GAIN = 1e-9


def cluster_block(n_clusters: int, block: pa.Table) -> np.ndarray:
    """Return a cluster label in [0, `n_clusters`) for each row, given its `totals` and `weights` at its `xs`."""
    grid = np.unique(pc.list_flatten(block["xs"]).to_numpy())
    totals, weights = (
        np.nan_to_num(GridSamples(block, grid, name).matrix())
        for name in ("totals", "weights")
    )
    # Round to float32 to mask differences caused by Spark's nondeterministic summation order.
    scaled = (
        np.ldexp(totals, -np.frexp(np.abs(totals).max())[1])
        .astype(np.float32)
        .astype(float)
    )
    return _Vectors(scaled, weights).cluster(n_clusters)


class _Vectors:
    """Weighted vectors to cluster. The error is a constant minus the sum of squares explained by the centroids."""

    def __init__(self, totals: np.ndarray, weights: np.ndarray):
        self._totals, self._weights = totals, weights
        self._min_gain = MIN_GAIN * _explained_sum_of_squares(totals, weights).sum()

    def cluster(self, n_clusters: int) -> np.ndarray:
        """Split greedily up to `n_clusters`, then alternate splits and merges while the error decreases."""
        labels = np.zeros(len(self._totals), int)
        while True:
            new_labels = self._settled(self._with_best_split(labels))
            if new_labels.max() == n_clusters:
                new_labels = self._settled(self._with_cheapest_merge(new_labels))
            if not self._is_better(new_labels, labels):
                return labels
            labels = new_labels

    def _sums(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        membership = np.eye(labels.max() + 1)[:, labels]
        return membership @ self._totals, membership @ self._weights

    def _is_better(self, labels: np.ndarray, baseline: np.ndarray) -> bool:
        return (
            _explained_sum_of_squares(*self._sums(labels)).sum()
            > _explained_sum_of_squares(*self._sums(baseline)).sum() + self._min_gain
        )

    def _settled(self, labels: np.ndarray) -> np.ndarray:
        """Reassign all vectors to their nearest centroids until convergence (Lloyd's algorithm)."""
        while True:
            labels = np.unique(labels, return_inverse=True)[1]
            totals, weights = self._sums(labels)
            centroids = totals / np.maximum(weights, 1)
            nearest = (
                self._weights @ (centroids * centroids).T
                - 2 * self._totals @ centroids.T
            ).argmin(axis=1)
            if not self._is_better(nearest, labels):
                return labels
            labels = nearest

    def _with_best_split(self, labels: np.ndarray) -> np.ndarray:
        splits = (
            self._bisect(np.flatnonzero(labels == label))
            for label in range(labels.max() + 1)
        )
        _, new_cluster_rows = max(splits, key=lambda split: split[0])
        return np.where(
            np.isin(np.arange(len(labels)), new_cluster_rows), labels.max() + 1, labels
        )

    def _bisect(self, rows: np.ndarray) -> tuple[float, np.ndarray]:
        """Find the best split along the principal direction, and return its gain and the rows on one side."""
        totals = self._totals[rows]
        weights = self._weights[rows]
        total = totals.sum(axis=0)
        weight = weights.sum(axis=0)
        deviations = (totals - weights * total / np.maximum(weight, 1)) / np.sqrt(
            np.maximum(weights, 1)
        )
        direction = deviations[(deviations * deviations).sum(axis=1).argmax()]
        for _ in range(POWER_STEPS):
            direction = deviations @ direction @ deviations
            direction /= np.abs(direction).max() or 1
        order = np.argsort(
            deviations @ direction / np.sqrt(weights.sum(axis=1)), kind="stable"
        )
        totals = totals[order].cumsum(axis=0)
        weights = weights[order].cumsum(axis=0)
        gains = (
            _explained_sum_of_squares(totals, weights)
            + _explained_sum_of_squares(total - totals, weight - weights)
            - _explained_sum_of_squares(total, weight)
        )
        return gains.max(), rows[order[gains.argmax() + 1 :]]

    def _with_cheapest_merge(self, labels: np.ndarray) -> np.ndarray:
        totals, weights = self._sums(labels)
        pairs = np.array(list(combinations(range(len(totals)), 2)))
        merged_ess = _explained_sum_of_squares(
            totals[pairs].sum(axis=1), weights[pairs].sum(axis=1)
        )
        target, source = pairs[
            (
                _explained_sum_of_squares(totals, weights)[pairs].sum(axis=1)
                - merged_ess
            ).argmin()
        ]
        return np.where(labels == source, target, labels)


def _explained_sum_of_squares(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (totals * totals / np.maximum(weights, 1)).sum(axis=-1)
