"""Extract scale- and offset-invariant features that measure how well each shape template fits a series."""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa

from curvematch.studies.kernels.packed import GridSamples

# Number of bins across each series' x range.
N_BINS = 192
SERIES_PER_BATCH = 1000


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map series packed by bin to one feature per shape: 1 for the best fit, near 0 for a much worse fit."""
    templates = _build_templates(np.linspace(-1, 1, N_BINS))
    for batch in batches:
        for chunk in pa.Table.from_batches([batch]).to_batches(SERIES_PER_BATCH):
            profiles = GridSamples(
                pa.Table.from_batches([chunk]), np.arange(N_BINS, dtype=float)
            ).matrix()
            unexplained = np.column_stack(
                [
                    _min_unexplained_variance(profiles, variants)
                    for variants in templates
                ]
            )
            features = unexplained.min(axis=1, keepdims=True) / unexplained
            vectors = pa.FixedSizeListArray.from_arrays(
                features.ravel(), len(templates)
            ).cast(pa.list_(pa.float64()))
            yield pa.record_batch({"series_id": chunk["series_id"], "shape": vectors})


def _build_templates(t: np.ndarray) -> list[np.ndarray]:
    """Build a matrix for each shape, with one row per variant over a grid of centres, widths and rates."""
    centres = np.linspace(-0.8, 0.8, 33)
    widths = np.geomspace(0.08, 0.7, 10)
    shapes = [
        [t],
        [(t - centre) ** 2 for centre in np.linspace(-1, 1, 81)],
        [
            (t - centre) ** 3 - slope * t
            for centre, slope in product(centres, np.linspace(-0.2, 1, 13))
        ],
        [np.abs(t - centre) for centre in np.linspace(-0.8, 0.8, 65)],
        [
            np.sin(rate * t + phase)
            for rate, phase in product(
                np.arange(3.5, 20, 0.4), np.arange(12) * np.pi / 12
            )
        ],
        [
            np.exp(-(((t - centre) / width) ** 2))
            for centre, width in product(centres, widths)
        ],
        [np.tanh((t - centre) / width) for centre, width in product(centres, widths)],
        [
            np.exp(sign * rate * t)
            for sign, rate in product((1, -1), np.geomspace(0.8, 6, 24))
        ],
    ]
    return [np.array(variants) for variants in shapes]


def _min_unexplained_variance(profiles: np.ndarray, variants: np.ndarray) -> np.ndarray:
    """Return 1 - R^2 for each profile's best-fitting variant, computed over the bins with finite values."""
    finite = np.isfinite(profiles)
    weights = finite.astype(float)
    n = np.maximum(finite.sum(axis=1, keepdims=True), 1)
    values = np.where(finite, profiles, 0)
    values /= np.maximum(np.abs(values).max(axis=1, keepdims=True), 1e-300)
    values = weights * (values - values.sum(axis=1, keepdims=True) / n)
    sum_squares = weights @ (variants * variants).T - (weights @ variants.T) ** 2 / n
    explained = ((values @ variants.T) ** 2 / np.maximum(sum_squares, 1e-9)).max(axis=1)
    return np.maximum(
        1 - explained / np.maximum((values * values).sum(axis=1), 1e-300), 1e-6
    )
