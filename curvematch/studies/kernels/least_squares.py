"""Sums of squared residuals (SSE) between a block of series and a block of candidates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from curvematch.studies.kernels.packed import (
    MAX_CELLS,
    GridSamples,
    split_into_blocks,
    take_metadata_columns,
    lengths,
)

# Bounds the rounding error of a matrix product over a few thousand positions, relative to its terms.
PRODUCT_ERROR = 1e-11


class PairScores:
    """Lower and upper SSE bounds (`low`, `high`) for every pair, with exact scores computed on demand.

    Matrix products compute all sums at once but lose precision to cancellation, so they are only used for pruning.
    An infinite `low` guarantees that a pair is ineligible, and a finite `high` guarantees that it is eligible.
    """

    def __init__(self, series: pa.Table, candidates: pa.Table, grid: np.ndarray):
        self._samples = samples = GridSamples(series, grid)
        self._curves = curves = GridSamples(candidates, grid).matrix()
        y_finite = np.isfinite(samples.y)
        curve_finite = np.isfinite(curves)
        y = np.where(y_finite, samples.y, 0)
        values = np.where(curve_finite, curves, 0)
        present = curve_finite.T.astype(float)
        counts = samples.total(y_finite)
        self.overlap = counts @ present
        magnitude = samples.total(y * y) @ present + counts @ (values * values).T
        estimate = magnitude - samples.total(2 * y) @ values.T
        error = magnitude * PRODUCT_ERROR + np.finfo(float).tiny
        # Overflow invalidates the estimate: NaN becomes 0 in the lower bound and infinity in the upper bound.
        self.low = np.fmax(estimate - error, 0)
        self.high = np.fmin(estimate + error, np.inf)
        self.rule_out((self.overlap == 0) | self._has_infinite_residual())

    def rule_out(self, mask: np.ndarray) -> None:
        """Mark the pairs in a boolean mask as ineligible. A single-row mask excludes candidates for all series."""
        for bound in (self.low, self.high):
            np.copyto(bound, np.inf, where=mask)

    def earlier_copies(self, ids: np.ndarray) -> np.ndarray:
        """Count each candidate's duplicates that have a lower id."""
        _, group_ids = np.unique(
            self._curves.view(f"V{self._curves[0].nbytes}").ravel(), return_inverse=True
        )
        order = np.lexsort((ids, group_ids))
        return _rank_within_groups(group_ids[order])[np.argsort(order)]

    def exact(
        self, series: np.ndarray, candidates: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Score the given pairs term by term in series sample order, so identical curves tie exactly."""
        samples = self._samples
        counts = np.bincount(samples.row, minlength=samples.shape[0])
        series_offsets = np.cumsum(counts) - counts
        sse = np.zeros(len(series))
        max_dev = np.zeros(len(series))
        n_overlap = np.zeros(len(series), np.int64)
        batch_size = MAX_CELLS // counts.max()
        for start in range(0, len(series), batch_size):
            batch = slice(start, start + batch_size)
            sizes = counts[series[batch]]
            pair_offsets = np.cumsum(sizes) - sizes
            pair_idx = np.repeat(np.arange(len(sizes)), sizes)
            sample_idx = (
                np.arange(len(pair_idx))
                + (series_offsets[series[batch]] - pair_offsets)[pair_idx]
            )
            residual = (
                samples.y[sample_idx]
                - self._curves[candidates[batch][pair_idx], samples.column[sample_idx]]
            )
            abs_residual = np.fmax(np.abs(residual), 0)
            sse[batch] = np.bincount(pair_idx, abs_residual * abs_residual)
            max_dev[batch] = np.maximum.reduceat(abs_residual, pair_offsets)
            n_overlap[batch] = np.bincount(pair_idx, ~np.isnan(residual))
        return {"sse": sse, "max_dev": max_dev, "n_overlap": n_overlap}

    def _has_infinite_residual(self) -> np.ndarray:
        """Flag pairs where an infinity aligns with anything other than a missing value or the same infinity."""
        samples = self._samples
        columns = np.union1d(
            samples.column[np.isinf(samples.y)], np.nonzero(np.isinf(self._curves))[1]
        )
        curves = self._curves[:, columns]
        predicates = (np.isfinite, np.isposinf, np.isneginf)
        observed = np.hstack(
            [
                samples.total(predicate(samples.y))[:, columns]
                for predicate in predicates
            ]
        )
        mismatched = np.hstack(
            [~np.isnan(curves) & ~predicate(curves) for predicate in predicates]
        )
        return observed @ mismatched.T.astype(float) > 0


def best_pairs(
    all_series: pa.Table, all_candidates: pa.Table, keep: int, covering: bool
) -> Iterator[dict]:
    """Yield the top `keep` eligible candidates per series and block, breaking ties by lowest id."""
    for series, candidates, grid in split_into_blocks(all_series, all_candidates):
        scores = PairScores(series, candidates, grid)
        ids = candidates["candidate_id"].to_numpy()
        scores.rule_out(scores.earlier_copies(ids) >= keep)
        if covering:
            scores.rule_out(scores.overlap < lengths(series)[:, None])
        kth = min(keep, candidates.num_rows) - 1
        threshold = np.partition(scores.high, kth, axis=1)[:, kth, None]
        i, j = np.nonzero(scores.low <= np.minimum(threshold, np.finfo(float).max))
        exact = scores.exact(i, j)
        order = np.lexsort((ids[j], exact["sse"], i))
        best = order[(_rank_within_groups(i) < keep) & np.isfinite(exact["sse"][order])]
        metrics = {name: values[best] for name, values in exact.items()}
        yield take_metadata_columns(candidates, j[best]) | take_metadata_columns(
            series, i[best]
        ) | metrics


def count_within(all_series: pa.Table, all_candidates: pa.Table) -> Iterator[dict]:
    """Count each candidate's eligible series, and those for which its SSE is within the series' `limit`.

    Each series row is weighted by `n_series`.
    """
    for series, candidates, grid in split_into_blocks(all_series, all_candidates):
        eligible, within_limit = _compute_eligibility_and_limit_masks(
            series, candidates, grid
        )
        weights = series["n_series"].to_numpy()
        counts = {"n_eligible": weights @ eligible, "n_within": weights @ within_limit}
        yield take_metadata_columns(candidates, np.arange(candidates.num_rows)) | counts


def pairs_within(all_series: pa.Table, all_candidates: pa.Table) -> Iterator[dict]:
    """Yield the pairs within their series' `limit`. Callers should first check that the pair count is small."""
    for series, candidates, grid in split_into_blocks(all_series, all_candidates):
        rows, columns = np.nonzero(
            _compute_eligibility_and_limit_masks(series, candidates, grid)[1]
        )
        yield take_metadata_columns(candidates, columns) | take_metadata_columns(
            series, rows
        )


def favourites(all_series: pa.Table, all_candidates: pa.Table) -> Iterator[dict]:
    """Per series and block, yield the candidate within `limit` with the highest `n_served`, then the lowest id."""
    ranked = all_candidates.sort_by(
        [("n_served", "descending"), ("candidate_id", "ascending")]
    )
    for series, candidates, grid in split_into_blocks(all_series, ranked):
        _, within_limit = _compute_eligibility_and_limit_masks(series, candidates, grid)
        rows = np.flatnonzero(within_limit.any(axis=1))
        yield take_metadata_columns(
            candidates, within_limit[rows].argmax(axis=1)
        ) | take_metadata_columns(series, rows)


def _compute_eligibility_and_limit_masks(
    series: pa.Table, candidates: pa.Table, grid: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the eligible pairs and those within `limit`. Score exactly only where bounds are inconclusive."""
    scores = PairScores(series, candidates, grid)
    limit = series["limit"].to_numpy()[:, None]
    straddles_limit = (scores.low <= limit) & (limit < scores.high)
    needs_exact_score = np.isfinite(scores.low) & (
        np.isinf(scores.high) | straddles_limit
    )
    sse = scores.high
    sse[needs_exact_score] = scores.exact(*np.nonzero(needs_exact_score))["sse"]
    return np.isfinite(sse), np.isfinite(sse) & (sse <= limit)


def _rank_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group of equal keys. Keys must be in ascending order."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
