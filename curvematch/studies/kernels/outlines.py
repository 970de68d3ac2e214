"""Compute lower bounds on the SSE between long curves from summary statistics per segment of x."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from curvematch.studies.kernels.packed import (
    GridSamples,
    split_into_blocks,
    take_metadata_columns,
)

# Allows for rounding error in a mean (relative to its input values) and in a sum of squares.
ROUNDING_TOLERANCE = 1e-9


def likeliest_pairs(
    all_series: pa.Table, all_candidates: pa.Table, keep: int, covering: bool
) -> Iterator[dict]:
    """Yield the `keep` candidates with the lowest `estimate` per series and block, fewest gaps first if `covering`."""
    for series, candidates, segments in split_into_blocks(all_series, all_candidates):
        _, estimates, n_unmatched = _estimate_pair_errors(series, candidates, segments)
        n_unmatched *= covering
        top_k = np.lexsort((estimates, n_unmatched))[:, :keep]
        rows = np.repeat(np.arange(len(top_k)), top_k.shape[1])
        top_k = top_k.ravel()
        metrics = {
            "unmet": n_unmatched[rows, top_k],
            "estimate": estimates[rows, top_k],
        }
        yield take_metadata_columns(candidates, top_k) | take_metadata_columns(
            series, rows
        ) | metrics


def pairs_within_reach(
    all_series: pa.Table, all_candidates: pa.Table
) -> Iterator[dict]:
    """Yield every pair whose SSE lower bound is within the series' `limit`."""
    for series, candidates, segments in split_into_blocks(all_series, all_candidates):
        bounds, _, _ = _estimate_pair_errors(series, candidates, segments)
        rows, columns = np.nonzero(
            bounds * (1 - ROUNDING_TOLERANCE) <= series["limit"].to_numpy()[:, None]
        )
        yield take_metadata_columns(candidates, columns) | take_metadata_columns(
            series, rows
        )


def _estimate_pair_errors(
    series: pa.Table, candidates: pa.Table, segments: np.ndarray
) -> np.ndarray:
    """Return each pair's SSE lower bound, SSE estimate and number of series positions the candidate may be missing.

    In a segment with no candidate gaps, the mean absolute residual is at least the distance from the series mean to the
    candidate's range. Otherwise, all but at most `n_gaps` positions match, each off by at least the ranges' distance.
    """
    left = [
        GridSamples(series, segments, name).matrix().T
        for name in ("lows", "highs", "means", "n_rows", "n_positions")
    ]
    right = [
        GridSamples(candidates, segments, name).matrix().T
        for name in ("lows", "highs", "means", "n_gaps")
    ]
    bounds, estimates, n_unmatched = metrics = np.zeros(
        (3, series.num_rows, candidates.num_rows)
    )
    n_unmatched += np.array(
        [sum(counts) for counts in series["n_positions"].to_pylist()]
    )[:, None]
    for segment in range(len(segments)):
        low, high, mean, n_rows, n_positions = (
            matrix[segment, :, None] for matrix in left
        )
        cand_low, cand_high, cand_mean, n_gaps = (matrix[segment] for matrix in right)
        n_matched = np.fmax(n_positions - n_gaps, 0)
        range_distance = np.fmax(np.fmax(cand_low - high, low - cand_high), 0)
        mean_distance = np.fmax(
            np.fmax(cand_low - mean, mean - cand_high)
            - ROUNDING_TOLERANCE * np.fmax(-low, high),
            0,
        )
        mean_bound = np.where(
            (n_gaps == 0) & np.isfinite(mean), n_rows * mean_distance**2, 0
        )
        bounds += np.fmax(mean_bound, n_matched * range_distance**2)
        estimates += np.fmax(n_rows * (mean - cand_mean) ** 2, 0)
        n_unmatched -= n_matched
    return metrics
