"""Find the nearest tolerance band containing each point, in logarithmic time per point."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from curvematch.studies.kernels.packed import take_metadata_columns

# Widen bands by this fraction during the search so that rounding cannot hide a match; matches are then verified.
TOLERANCE_MARGIN = 1e-12


def nearest_bands(points: pa.Table, bands: pa.Table) -> Iterator[dict]:
    """Yield the nearest band containing each point at its x, if any, breaking ties by lowest series id."""
    y = points["y"].to_numpy()
    value = bands["value"].to_numpy()
    threshold = bands["threshold"].to_numpy()
    series = bands["series_id"].to_numpy()
    _, x_ranks = np.unique(
        np.concatenate([points["x"].to_numpy(), bands["x"].to_numpy()]),
        return_inverse=True,
    )
    point_x_rank = x_ranks[: len(y)]
    band_x_rank = x_ranks[len(y) :]

    best = np.full(len(y), -1)
    min_dist = np.full(len(y), np.inf)
    # Negating the values lets the same downward search find the bands above each point.
    for sign in (1, -1):
        for point, band, dist in _find_matches_below(
            point_x_rank, sign * y, band_x_rank, sign * value, threshold, series
        ):
            is_better = (dist < min_dist[point]) | (dist == min_dist[point]) & (
                series[band] < series[best[point]]
            )
            best[point[is_better]], min_dist[point[is_better]] = (
                band[is_better],
                dist[is_better],
            )
    matched = np.flatnonzero(best >= 0)
    yield take_metadata_columns(bands, best[matched]) | take_metadata_columns(
        points, matched
    ) | {"distance": min_dist[matched]}


def _find_matches_below(
    point_x_rank, y, band_x_rank, value, threshold, series
) -> Iterator[tuple[np.ndarray, ...]]:
    """Search downwards from each point, yielding the first band that contains it and any equidistant matches."""
    # Complex keys sort by x first, then by value. Among equal values, the lowest series id sorts last.
    keys = band_x_rank + 1j * value
    order = np.lexsort((~series, value, band_x_rank))
    keys = keys[order]
    value = value[order]
    threshold = threshold[order]
    upper_bounds = _RangeMaxima(
        value + threshold + (np.abs(value) + threshold) * TOLERANCE_MARGIN,
        np.bincount(band_x_rank).max(),
    )

    point = np.arange(len(y))
    first = np.searchsorted(band_x_rank[order], point_x_rank)
    end = np.searchsorted(keys, point_x_rank + 1j * y, side="right")
    min_dist = np.full(len(y), np.inf)
    while len(point):
        band = upper_bounds.last_reaching(y[point], first[point], end)
        dist = y[point] - value[band]
        is_active = (band >= first[point]) & (dist <= min_dist[point])
        point = point[is_active]
        band = band[is_active]
        dist = dist[is_active]
        is_match = dist <= threshold[band]
        min_dist[point[is_match]] = dist[is_match]
        yield point[is_match], order[band[is_match]], dist[is_match]
        end = np.where(is_match, np.searchsorted(keys, keys[band]), band)


class _RangeMaxima:
    """A sparse table of range maxima over all power-of-two window sizes up to `max_window`."""

    def __init__(self, values: np.ndarray, max_window: int):
        self._levels = [values]
        for level in range(int(max_window).bit_length() - 1):
            prev_level = self._levels[-1]
            self._levels.append(
                np.maximum(prev_level[: -(1 << level)], prev_level[1 << level :])
            )

    def last_reaching(
        self, target: np.ndarray, first: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return the last index in [`first`, `end`) whose value is at least `target`, or `first` - 1 if none is."""
        for level, maxima in reversed(list(enumerate(self._levels))):
            start = end - (1 << level)
            end = np.where(
                (start >= first) & (maxima[np.maximum(start, 0)] < target), start, end
            )
        return end - 1
