"""Compare two blocks of shingle sets pairwise by matrix multiplication, emitting only edges that merge components."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curvematch.llm.kernels.arrays import factorize, is_first_occurrence

# The set-by-shingle incidence matrix is built this many cells at a time. Counts are exact in float32 at this size.
CELLS_PER_STEP = 1 << 21


def link_tile(percent: int, tile: pa.Table) -> pa.Table:
    """Return the fewest root-to-root edges that merge components with sets of at least `percent` Jaccard similarity.

    Each row of `tile` holds one set's `shingles`, its `root`, the root's hash as `component`, and its `block`,
    which equals the tile's `first` block, its `second`, or both.
    """
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    left_rows, right_rows = (
        np.flatnonzero(pc.equal(tile["block"], tile[side]))
        for side in ("first", "second")
    )
    n_shared = _count_shared_shingles(
        pc.list_flatten(tile["shingles"]).to_numpy(), sizes, left_rows, right_rows
    )
    src, dst = np.nonzero(
        (100 + percent) * n_shared
        >= percent * np.add.outer(sizes[left_rows], sizes[right_rows])
    )
    distinct, components = factorize(tile["component"].to_numpy())
    labels = _connected_components(
        components[left_rows][src], components[right_rows][dst], len(distinct)
    )
    roots = tile["root"].filter(is_first_occurrence(components))
    merged = np.flatnonzero(labels != np.arange(len(labels)))
    return pa.table({"node": roots.take(merged), "other": roots.take(labels[merged])})


def _count_shared_shingles(
    shingles: np.ndarray,
    sizes: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
) -> np.ndarray:
    """Return the intersection size of each left set with each right set. Self-pairs may be undercounted."""
    _, codes = factorize(shingles)
    is_shared = np.bincount(codes) > 1
    entries = np.flatnonzero(is_shared[codes])
    entries = entries[np.argsort(codes[entries])]
    rows = np.repeat(np.arange(len(sizes)), sizes)[entries]
    columns = (np.cumsum(is_shared) - 1)[codes[entries]]
    width = max(min(CELLS_PER_STEP // len(sizes), is_shared.sum()), 1)
    overlaps = np.zeros((len(left_rows), len(right_rows)), np.int64)
    for start, end in pairwise(
        np.searchsorted(columns, np.arange(0, is_shared.sum() + width, width))
    ):
        incidence = np.zeros((len(sizes), width), np.float32)
        incidence[rows[start:end], columns[start:end] % width] = 1
        overlaps += (incidence[left_rows] @ incidence[right_rows].T).astype(np.int32)
    return overlaps


def _connected_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component, given the edges (`src`, `dst`)."""
    parents = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    return parents
