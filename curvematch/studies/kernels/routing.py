"""Cluster similar candidates into cells and select the cells to probe for each series."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from curvematch.studies.kernels.least_squares import PairScores
from curvematch.studies.kernels.packed import (
    GridSamples,
    split_into_blocks,
    take_metadata_columns,
    lengths,
)

# Weight of the position mismatch penalty, which is added to a pivot's log mean squared distance.
MISMATCH_WEIGHT = 20.0

# Keeps a lower bound below the true SSE despite rounding error.
SAFETY_FACTOR = 1 - 1e-9


def nearest_pivots(all_candidates: pa.Table, all_pivots: pa.Table) -> Iterator[dict]:
    """Yield the nearest pivot per candidate and block, based on both values and position overlap."""
    for candidates, pivots, grid in split_into_blocks(all_candidates, all_pivots):
        scores = PairScores(candidates, pivots, grid)
        mismatch = 1 - 2 * scores.overlap / (
            lengths(candidates)[:, None] + lengths(pivots)
        )
        distance = (
            np.log(scores.high / np.maximum(scores.overlap, 1))
            + MISMATCH_WEIGHT * mismatch
        )
        nearest = distance.argmin(axis=1)
        rows = np.arange(candidates.num_rows)
        matches = {
            "pivot": pivots["pivot"].take(nearest),
            "distance": distance[rows, nearest],
        }
        yield take_metadata_columns(candidates, rows) | matches


def likeliest_cells(
    series: pa.Table, boxes: pa.Table, covering: bool, width: int
) -> Iterator[dict]:
    """Yield the `width` cells with the nearest centres per series and block, among those that can contain a match."""
    for series_block, box_block, grid in split_into_blocks(series, boxes):
        centres = box_block.select(["xs", "middles"]).rename_columns(["xs", "ys"])
        scores = PairScores(series_block, centres, grid)
        distance = scores.high / np.maximum(scores.overlap, 1)
        if covering:
            distance[scores.overlap < lengths(series_block)[:, None]] = np.inf
        ranking = distance.argsort(axis=1)[:, :width]
        rows, ranks = np.nonzero(
            np.isfinite(np.take_along_axis(distance, ranking, axis=1))
        )
        nearest = ranking[rows, ranks]
        matches = {
            "cell": box_block["cell"].take(nearest),
            "distance": distance[rows, nearest],
        }
        yield take_metadata_columns(series_block, rows) | matches


def cells_within_reach(
    series: pa.Table, boxes: pa.Table, covering: bool
) -> Iterator[dict]:
    """Yield every (series, cell) pair where some member's SSE may be within the series' `limit`.

    A sample's distance to the cell's bounding box is a lower bound for every member. Terms at positions shared by all
    members are always included. Of the rest, the `n_gaps` largest are dropped unless `covering` is set.
    """
    for series_block, box_block, grid in split_into_blocks(series, boxes):
        samples = GridSamples(series_block, grid)
        finite = np.isfinite(samples.y)
        counts = samples.total(finite)
        # When samples share a position, use the one closest to the bounding box for all of them.
        y_min = np.full(samples.shape, np.nan)
        y_max = np.full(samples.shape, np.nan)
        np.fmin.at(
            y_min, (samples.row[finite], samples.column[finite]), samples.y[finite]
        )
        np.fmax.at(
            y_max, (samples.row[finite], samples.column[finite]), samples.y[finite]
        )
        lows, highs, coverage = (
            GridSamples(box_block, grid, name).matrix()
            for name in ("lows", "highs", "shares")
        )
        overlap = counts @ np.isfinite(lows).T.astype(float)
        may_match = overlap >= (lengths(series_block)[:, None] if covering else 1)
        limit = series_block["limit"].to_numpy()
        for box, n_gaps in enumerate(box_block["n_gaps"].to_numpy()):
            rows = np.flatnonzero(may_match[:, box])
            box_distance = np.fmax(
                np.fmax(lows[box] - y_max[rows], y_min[rows] - highs[box]), 0
            )
            terms = counts[rows] * box_distance * box_distance
            if n_gaps and not covering:
                optional_terms = np.sort(terms[:, coverage[box] < 1], axis=1)
                terms = np.hstack(
                    [terms[:, coverage[box] == 1], optional_terms[:, :-n_gaps]]
                )
            may_match[rows, box] = terms.sum(axis=1) * SAFETY_FACTOR <= limit[rows]
        rows, columns = np.nonzero(may_match)
        yield take_metadata_columns(series_block, rows) | {
            "cell": box_block["cell"].take(columns)
        }
