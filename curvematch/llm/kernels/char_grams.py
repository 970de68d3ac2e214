"""Extract character n-gram sets from a batch of texts, using feature hashing with a fixed number of buckets."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curvematch.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIER_1,
    run_start_mask,
    to_lists,
)
from curvematch.llm.kernels.memory import release_free_memory
from curvematch.llm.kernels.texts import char_windows, read_texts, iter_batch_slices

BUCKET_BITS = 22
N_BUCKETS = 1 << BUCKET_BITS

# Training texts are processed in slices of about this many bytes.
BYTES_PER_STEP = 1 << 17


def extract_ngram_sets(
    column: pa.Array, lengths: Sequence[int], bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram buckets as (values, offsets), optionally filtered by `bucket_mask`.

    Texts are lowercased and padded with a space at both ends, and control characters are replaced with spaces.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(column.cast(pa.string()).fill_null("")), " ", ""
    )
    chars = np.zeros(0, np.uint64)
    text_ids = np.zeros(0, np.int64)
    entries = np.zeros(0, np.int64)
    for new_chars, new_text_ids in char_windows(read_texts(padded)):
        chars = np.append(chars[-max(lengths) :], np.maximum(new_chars, ord(" ")))
        text_ids = np.append(text_ids[-max(lengths) :], new_text_ids)
        for packed_ngrams in _iter_packed_ngrams(chars, text_ids, lengths, bucket_mask):
            entries = np.sort(np.append(entries, packed_ngrams))
            entries = entries[run_start_mask(entries)]
    return entries & (N_BUCKETS - 1), np.searchsorted(
        entries, np.arange(len(column) + 1) << BUCKET_BITS
    )


def count_texts(
    lengths: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each observed bucket's document frequency for labels 0 and 1, from batches of `text` and `label`."""
    counts = np.zeros((2, N_BUCKETS), np.int32)
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], BYTES_PER_STEP):
            buckets, offsets = extract_ngram_sets(batch["text"][batch_slice], lengths)
            labels = np.repeat(batch["label"][batch_slice].to_numpy(), np.diff(offsets))
            np.add.at(counts.ravel(), labels * N_BUCKETS + buckets, np.int32(1))
    seen = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    yield from pa.table(
        {"bucket": seen, "n_0": counts[0, seen], "n_1": counts[1, seen]}
    ).to_batches(1 << 16)
    release_free_memory()


def extract_feature_sets(
    lengths: Sequence[int], features: np.ndarray, column: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's features as indices into the sorted bucket array `features`, with per-text offsets."""
    bucket_mask = np.zeros(N_BUCKETS, bool)
    bucket_mask[features] = True
    buckets, offsets = extract_ngram_sets(column, lengths, bucket_mask)
    return np.searchsorted(features, buckets).astype(np.int32), offsets


def list_features(
    lengths: Sequence[int], features: np.ndarray, column: pa.Array
) -> pa.ListArray:
    return to_lists(*extract_feature_sets(lengths, features, column))


def _iter_packed_ngrams(
    chars: np.ndarray,
    text_ids: np.ndarray,
    lengths: Sequence[int],
    bucket_mask: np.ndarray | None,
) -> Iterator[np.ndarray]:
    """For each length, yield the n-grams that lie within a single text, packed as `text_id << BUCKET_BITS | bucket`."""
    hashes = np.ones(len(chars) + 1, np.uint64)
    for length in range(1, min(max(lengths), len(chars)) + 1):
        hashes = hashes[:-1] * GOLDEN_GAMMA + chars[length - 1 :]
        if length in lengths:
            buckets = (hashes * MIX_MULTIPLIER_1 >> 64 - BUCKET_BITS).view(np.int64)
            is_valid = text_ids[: len(buckets)] == text_ids[length - 1 :]
            if bucket_mask is not None:
                is_valid &= bucket_mask.take(buckets)
            yield text_ids[length - 1 :][is_valid] << BUCKET_BITS | buckets[is_valid]
