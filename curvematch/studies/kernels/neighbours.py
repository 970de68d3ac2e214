"""Neighbour counts and connected components for curves within a Chebyshev distance of each other."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curvematch.studies.kernels.packed import take_metadata_columns


def link_neighbours(
    curves: pa.Table, partners: pa.Table, within: float
) -> Iterator[dict]:
    """Yield each candidate's component root (lowest connected id) in this tile and its neighbour count, with duplicates.

    All curves must have the same positions. Partners are split at the position with the widest value range until each
    curve is near all or none of a partition, so clusters of near-duplicates are resolved without enumerating pairs.
    """
    left, right = (
        pc.list_flatten(side["ys"]).to_numpy().reshape(side.num_rows, -1)
        for side in (curves, partners)
    )
    all_ids = np.concatenate(
        [side["candidate_id"].to_numpy() for side in (curves, partners)]
    )
    ids, nodes = np.unique(all_ids, return_inverse=True)
    left_node = nodes[: len(left)]
    right_node = nodes[len(left) :]
    n_copies = partners["n_copies"].to_numpy()
    root = np.arange(len(ids))
    n_near = np.zeros(len(ids), np.int64)

    stack = [(np.arange(len(left)), np.arange(len(right)))]
    while stack:
        left_idx, right_idx = stack.pop()
        left_values = left[left_idx]
        right_values = right[right_idx]
        low = right_values.min(axis=0)
        high = right_values.max(axis=0)
        near_all = (
            np.maximum(left_values - low, high - left_values).max(axis=1) <= within
        )
        near_box = (
            np.maximum(low - left_values, left_values - high).max(axis=1) <= within
        )
        if near_all.any():
            n_near[left_node[left_idx[near_all]]] += n_copies[right_idx].sum()
            roots_to_merge = np.union1d(
                root[left_node[left_idx[near_all]]], root[right_node[right_idx]]
            )
            if len(roots_to_merge) > 1:
                root[np.isin(root, roots_to_merge)] = roots_to_merge[0]
        unresolved_idx = left_idx[near_box & ~near_all]
        if len(unresolved_idx):
            dim = np.argmax(high - low)
            is_lower = (right_values[:, dim] <= low[dim] / 2 + high[dim] / 2) & (
                right_values[:, dim] < high[dim]
            )
            stack += [
                (unresolved_idx, right_idx[is_lower]),
                (unresolved_idx, right_idx[~is_lower]),
            ]

    keys = take_metadata_columns(curves, np.zeros(len(ids), int))
    yield keys | {"candidate_id": ids, "root": ids[root], "n_near": n_near}
