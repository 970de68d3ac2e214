"""Compute word shingle sets, their min-max hash signatures, and their intersection sizes.

See Ji et al., "Min-Max Hash for Jaccard Similarity" (2013).
"""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa

from curvematch.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    mix64,
    odd_multipliers,
    lengths_to_offsets,
    ranges,
    rows_to_lists,
    run_start_mask,
    offsets_to_segment_ids,
    segment_sums,
    to_lists,
    to_struct,
)
from curvematch.llm.kernels.texts import find_words, lower_ascii, read_texts

# Permute this many shingles at a time so that the permuted hashes stay in the CPU cache.
SHINGLES_PER_STEP = 1024


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets."""
    words = find_words(lower_ascii(read_texts(column)))
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    # Zero-pad each text so that a non-empty text shorter than `width` words still yields one shingle.
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], width), 0)
    rolling_hashes = padded[: len(padded) - width + 1]
    for shift in range(1, width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded[shift : shift + len(rolling_hashes)]
        )
    hashes = mix64(
        rolling_hashes[ranges(lengths_to_offsets(n_words + width)[:-1], counts)]
    )
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = run_start_mask(hashes, offsets_to_segment_ids(offsets))
    return hashes[is_first], lengths_to_offsets(segment_sums(is_first, offsets))


def min_max_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return the minimum and maximum permuted shingle hash for each set and permutation."""
    multipliers = odd_multipliers(n_permutations).astype(np.uint32)[:, None]
    shingles = hashes.astype(np.uint32)
    signatures = np.zeros((len(offsets) - 1, n_permutations, 2), np.uint32)
    signatures[:, :, 0] = np.iinfo(np.uint32).max
    for signature, (start, end) in zip(
        signatures, pairwise(offsets.tolist()), strict=True
    ):
        min_hashes, max_hashes = signature.T
        for chunk_start in range(start, end, SHINGLES_PER_STEP):
            permuted = (
                multipliers
                * shingles[chunk_start : min(chunk_start + SHINGLES_PER_STEP, end)]
            )
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
    return signatures


def sketch(
    width: int, n_bands: int, permutations_per_band: int, column: pa.Array
) -> pa.StructArray:
    """Return each text's shingle set size, a 128-bit digest of the set (null if empty), and its LSH bucket per band."""
    hashes, offsets = shingle_sets(column, width)
    n_permutations = n_bands * permutations_per_band
    signatures = min_max_signatures(hashes, offsets, n_permutations).view(np.uint64)[
        :, :, 0
    ]
    buckets = (
        mix64(signatures + odd_multipliers(n_permutations, seed=1))
        .reshape(len(column), n_bands, -1)
        .sum(axis=2)
    )
    digests = [
        hashlib.sha256(shingles).digest()[:16] if len(shingles) else None
        for shingles in np.split(hashes, offsets[1:-1])
    ]
    return to_struct(
        n_shingles=np.diff(offsets),
        digest=pa.array(digests, pa.binary()),
        buckets=rows_to_lists(buckets.view(np.int64)),
    )


def list_shingles(width: int, column: pa.Array) -> pa.ListArray:
    hashes, offsets = shingle_sets(column, width)
    return to_lists(hashes.view(np.int64), offsets)


def compare(width: int, firsts: pa.Array, seconds: pa.Array) -> pa.StructArray:
    """Return the intersection and union sizes of the full shingle sets for each pair of texts."""
    encoded = pa.concat_arrays([firsts, seconds]).dictionary_encode()
    hashes, offsets = shingle_sets(encoded.dictionary, width)
    sets = np.split(hashes, offsets[1:-1])
    pairs = encoded.indices.to_numpy().reshape(2, -1)
    n_shared = np.array(
        [
            len(np.intersect1d(sets[left], sets[right], assume_unique=True))
            for left, right in pairs.T
        ]
    )
    return to_struct(
        n_shared=n_shared, n_together=np.diff(offsets)[pairs].sum(axis=0) - n_shared
    )
