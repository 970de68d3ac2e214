"""Represent a batch of texts as one contiguous UTF-8 buffer and tokenize it into words."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curvematch.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    offsets_to_segment_ids,
    segment_sums,
)

# Approximate number of bytes decoded at a time, regardless of text length.
BYTES_PER_WINDOW = 1 << 20


class Texts(NamedTuple):
    """A batch of texts in one byte buffer. Text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        """Return copies of the given byte ranges of `data`. The ranges may overlap."""
        return (
            Texts(self.data[ranges(starts, lengths)], lengths_to_offsets(lengths))
            .to_arrow()
            .cast(pa.binary())
        )


class Words(NamedTuple):
    """The byte offset and 64-bit hash of each word, and the index of each text's first word."""

    starts: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def read_texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """Convert a string or binary column to `Texts`, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return Texts(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_batch_slices(column: pa.Array, size: int) -> Iterator[slice]:
    """Yield consecutive slices of a text or token list column, each at most `size` bytes or tokens plus one row."""
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_nested(column.type)
        else pc.binary_length(column)
    )
    starts = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
    for start_row, end_row in pairwise(
        [*np.flatnonzero(run_start_mask(starts // size)), len(column)]
    ):
        yield slice(start_row, end_row)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    n_chunks = (ends - starts + 7) >> 3
    positions = np.repeat(starts, n_chunks) + (ranges(0, n_chunks) << 3)
    remaining = (np.repeat(ends, n_chunks) - positions).view(np.uint64)
    chunks = sliding_uint64(data)[positions] << ((8 - np.minimum(remaining, 8)) << 3)
    return segment_sums(
        mix64(chunks + remaining * GOLDEN_GAMMA),
        lengths_to_offsets(n_chunks),
        np.uint64,
    )


def lower_ascii(texts: Texts) -> Texts:
    is_upper = texts.data - np.uint8(ord("A")) < 26
    return Texts(texts.data | (is_upper.view(np.uint8) * np.uint8(0x20)), texts.offsets)


def find_words(texts: Texts) -> Words:
    """Split each text into words on ASCII whitespace (space and bytes 9 to 13)."""
    is_word_byte = (texts.data != 0x20) & (texts.data - np.uint8(9) > 4)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(
        starts,
        span_hashes(texts.data, starts, ends),
        np.searchsorted(starts, texts.offsets),
    )


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode valid UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def char_windows(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Decode the concatenated texts in bounded windows, yielding the code points and the text index of each."""
    start = 0
    while start < len(texts.data):
        end = min(start + BYTES_PER_WINDOW, len(texts.data))
        while end < len(texts.data) and _is_continuation(texts.data[end]):
            end += 1
        data = texts.data[start:end]
        yield code_points(data), offsets_to_segment_ids(texts.offsets.clip(start, end))[
            ~_is_continuation(data)
        ]
        start = end


def _is_continuation(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80
