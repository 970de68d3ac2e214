"""Greedy set cover on a bounded list of series-candidate links."""

import heapq

import numpy as np
import pyarrow as pa


def greedy_cover(links: pa.Table) -> pa.Table:
    """Run greedy set cover on one study's links, returning each selected candidate and its count of newly covered series.

    A candidate's marginal gain never increases, so it is recomputed lazily when the candidate is popped from the heap.
    """
    links = links.sort_by("candidate_id")
    ids, offsets = np.unique(links["candidate_id"].to_numpy(), return_index=True)
    series_ids, series_idx = np.unique(
        links["series_id"].to_numpy(), return_inverse=True
    )
    cover_sets = np.split(series_idx, offsets[1:])
    is_uncovered = np.ones(len(series_ids), bool)
    heap = sorted((-len(members), idx) for idx, members in enumerate(cover_sets))
    selected = []
    while heap:
        neg_gain, idx = heapq.heappop(heap)
        cover_sets[idx] = members = cover_sets[idx][is_uncovered[cover_sets[idx]]]
        if len(members) == -neg_gain:
            is_uncovered[members] = False
            selected.append(idx)
        elif len(members):
            heapq.heappush(heap, (-len(members), idx))
    n_served = [len(cover_sets[idx]) for idx in selected]
    return pa.table(
        {
            "study_id": links["study_id"][: len(selected)],
            "candidate_id": ids[selected],
            "n_served": n_served,
        }
    )
