"""Streaming matching statistics over a run-length compressed Burrows-Wheeler transform (BWT).

Suffix array samples are stored only at run boundaries (Gagie, Navarro and Prezza, "Fully Functional Suffix
Trees and Optimal Text Searching in BWT-Runs Bounded Space", 2020). Patterns are read once, from right to left, as in
Boucher et al., "PHONI: Streamed Matching Statistics with Multi-Genome References" (2021).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from curvematch.llm.kernels.arrays import (
    lengths_to_offsets,
    ranges,
    run_start_mask,
    runs,
)
from curvematch.llm.kernels.texts import Texts

END_OF_TEXT, END_OF_GROUP = 256, 257
SYMBOL_BITS = 9

# Long patterns are split into overlapping lanes of this many positions, which are processed in lockstep.
LANE_LENGTH = 384


def suffix_array(symbols: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Sort suffixes by group, then content, using prefix doubling. Each group must end in a sentinel unique within it."""
    size = len(symbols)
    prefix_length = (63 - int(groups[-1]).bit_length()) // SYMBOL_BITS
    keys = groups
    for shifted in sliding_window_view(np.pad(symbols, (0, prefix_length - 1)), size):
        keys = keys << SYMBOL_BITS | shifted
    order = np.arange(size)
    ranks = np.empty(size, np.int64)
    rows = np.arange(size)
    while len(rows):
        key_order = np.argsort(keys)
        order[rows] = suffixes = order[rows[key_order]]
        is_run_start = run_start_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(rows * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order


class SubstringIndex:
    """An index of texts in ascending group order. Each group has its own alphabet, so matches never cross groups."""

    def __init__(self, texts: Texts, groups: np.ndarray):
        is_last_in_group = np.append(groups[1:] != groups[:-1], True)
        sentinels = np.where(is_last_in_group, END_OF_GROUP, END_OF_TEXT)
        self._letters = np.insert(
            texts.data.astype(np.uint16), texts.offsets[1:], sentinels
        )
        groups = np.repeat(groups, texts.lengths + 1)
        suffixes = suffix_array(self._letters, groups)
        bwt = (groups << SYMBOL_BITS | self._letters)[suffixes - 1]
        run_starts, run_lengths = runs(bwt)
        symbol_order = np.argsort(bwt[run_starts], kind="stable")
        run_starts = run_starts[symbol_order]
        run_lengths = run_lengths[symbol_order]

        # One entry per run, sorted by symbol and row. A trailing sentinel run keeps every search in bounds.
        self._symbols = np.append(bwt[run_starts], -1)
        self._first_rows = np.append(run_starts, 0)
        self._last_keys = (
            self._symbols[:-1] * len(suffixes) + run_starts + run_lengths - 1
        )
        self._stepped_rows = lengths_to_offsets(run_lengths)
        self._first_samples = suffixes[self._first_rows]
        self._last_samples = suffixes[run_starts + run_lengths - 1]

    @property
    def n_runs(self) -> int:
        return len(self._last_keys)

    def matching_statistics(
        self, patterns: Texts, groups: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the length of the longest same-group match starting at each pattern byte, capped at `max_length`."""
        n_lanes = -(-patterns.lengths // LANE_LENGTH)
        starts = (
            np.repeat(patterns.offsets[:-1], n_lanes) + ranges(0, n_lanes) * LANE_LENGTH
        )
        lane_lengths = np.minimum(
            np.repeat(patterns.offsets[1:], n_lanes) - starts,
            LANE_LENGTH + max_length - 1,
        )
        longest_first = np.argsort(-lane_lengths, kind="stable")
        starts = starts[longest_first]
        group_prefixes = np.repeat(groups, n_lanes)[longest_first] << SYMBOL_BITS
        n_active_lanes = len(lane_lengths) - np.cumsum(np.bincount(lane_lengths))

        contexts = sliding_window_view(
            np.pad(self._letters, (0, max_length)), max_length
        )
        match_lengths = np.zeros(len(patterns.data), np.int32)
        # Per-lane state: the BWT row, its suffix array value, and the current match length.
        state = np.zeros((3, len(starts)), np.int64)
        state[1] = self._first_samples[-1]
        for offset in reversed(range(lane_lengths.max(initial=0))):
            lanes = slice(n_active_lanes[offset])
            positions = starts[lanes] + offset
            self._prepend(
                group_prefixes[lanes] | patterns.data[positions],
                state[:, lanes],
                contexts,
            )
            if offset < LANE_LENGTH:
                match_lengths[positions] = state[2, lanes]
        return np.minimum(match_lengths, max_length)

    def _prepend(
        self, symbols: np.ndarray, state: np.ndarray, contexts: np.ndarray
    ) -> None:
        """Extend every match by one symbol to the left, in place."""
        rows, samples, lengths = state
        run_indices = np.searchsorted(
            self._last_keys, symbols * len(self._letters) + rows
        )
        offset_in_run = rows - self._first_rows[run_indices]
        mismatches = np.flatnonzero(
            (self._symbols[run_indices] != symbols) | (offset_in_run < 0)
        )
        restart_state = self._restart(
            symbols[mismatches], run_indices[mismatches], state[:, mismatches], contexts
        )
        rows[:] = self._stepped_rows[run_indices] + offset_in_run
        samples -= 1
        lengths += 1
        state[:, mismatches] = restart_state

    def _restart(
        self,
        symbols: np.ndarray,
        next_run: np.ndarray,
        state: np.ndarray,
        contexts: np.ndarray,
    ) -> np.ndarray:
        """Resume after a mismatch from the symbol's previous or next run, whichever preserves the longer match."""
        rows, samples, lengths = state
        current_contexts = contexts[samples]

        def extended_length(run: np.ndarray, sample: np.ndarray) -> np.ndarray:
            is_mismatch = current_contexts != contexts[sample]
            is_mismatch[:, -1] = True
            return np.where(
                self._symbols[run] == symbols,
                np.minimum(is_mismatch.argmax(axis=1), lengths) + 1,
                0,
            )

        prev_sample = self._last_samples[next_run - 1]
        next_sample = self._first_samples[next_run]
        boundary = self._stepped_rows[next_run]
        prev_run_state = np.stack(
            [boundary - 1, prev_sample - 1, extended_length(next_run - 1, prev_sample)]
        )
        next_run_state = np.stack(
            [boundary, next_sample - 1, extended_length(next_run, next_sample)]
        )
        best_state = np.where(
            prev_run_state[2] > next_run_state[2], prev_run_state, next_run_state
        )
        return np.where(best_state[2] > 0, best_state, [rows, samples, best_state[2]])
