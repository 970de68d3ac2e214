"""Utilities for hashing, grouping and ragged arrays (flat values plus segment start offsets)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
MIX_MULTIPLIER_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate pseudo-random odd 64-bit multipliers. Odd multipliers are bijective on integers of any width."""
    return (
        mix64((np.arange(1, count + 1, dtype=np.uint64) + (seed << 32)) * GOLDEN_GAMMA)
        | 1
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    run_starts = np.flatnonzero(run_start_mask(*columns))
    return run_starts, np.diff(run_starts, append=len(columns[0]))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each code produced by `factorize`."""
    return run_start_mask(np.maximum.accumulate(codes))


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rows_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_varints(lists: pa.Array | pa.ChunkedArray) -> pa.ListArray:
    """Encode lists of counts as varints: seven bits per byte, with the sign bit set on each count's first byte."""
    values = pc.list_flatten(lists).to_numpy()
    widths = np.searchsorted(1 << np.arange(7, 63, 7), values, "right") + 1
    offsets = lengths_to_offsets(widths)
    encoded = ((np.repeat(values, widths) >> 7 * ranges(0, widths)) & 0x7F).astype(
        np.int8
    )
    encoded[offsets[:-1]] |= -0x80
    return to_lists(
        encoded, offsets[lengths_to_offsets(pc.list_value_length(lists).to_numpy())]
    )


def from_varints(encoded: np.ndarray) -> np.ndarray:
    """Decode the flattened output of `to_varints` into a flat array of counts."""
    offsets = np.append(np.flatnonzero(encoded < 0), len(encoded))
    return segment_sums(
        (encoded & 0x7F).astype(np.int64) << 7 * ranges(0, np.diff(offsets)), offsets
    )


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
