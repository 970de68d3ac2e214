"""Match passages against an index of their owner's passages, and remove the matched spans from texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curvematch.llm.kernels.arrays import (
    factorize,
    is_first_occurrence,
    mix64,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    runs,
    offsets_to_segment_ids,
    to_lists,
    to_struct,
)
from curvematch.llm.kernels.run_index import SubstringIndex
from curvematch.llm.kernels.texts import (
    Texts,
    sliding_uint64,
    read_texts,
    iter_batch_slices,
)

# Passages are indexed and matched about this many bytes at a time.
BYTES_PER_STEP = 1 << 21

# Bit width of the window hashes used to prefilter passages before indexing.
PREFILTER_BITS = 24


def match_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split passages into spans duplicated from an earlier document (null `content`) and unresolved spans.

    Rows must be sorted by `group`, sources first. Groups can be of any size, since only their sources are buffered.
    """
    buffered_sources = []
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["content"], BYTES_PER_STEP):
            passages = pa.concat_batches([*buffered_sources, batch[batch_slice]])
            groups = np.cumsum(run_start_mask(passages["group"].to_numpy())) - 1
            is_source = passages["is_source"].to_numpy(zero_copy_only=False)
            buffered_sources = [passages.filter(is_source & (groups == groups[-1]))]
            if not is_source.all():
                grouped = _Passages(passages["content"], groups)
                is_match = _matching_windows(
                    grouped.filter(is_source), grouped.filter(~is_source), window
                )
                yield _split_by_matches(passages.filter(~is_source), is_match, window)


class _Passages(NamedTuple):
    content: pa.Array
    groups: np.ndarray

    def filter(self, mask: np.ndarray) -> "_Passages":
        return _Passages(self.content.filter(mask), self.groups[mask])


def _matching_windows(
    sources: _Passages, patterns: _Passages, window: int
) -> np.ndarray:
    """Flag each pattern window that occurs in a source of the same group. Patterns are deduplicated before matching."""
    _, codes = factorize(
        patterns.groups << 32 | patterns.content.dictionary_encode().indices.to_numpy()
    )
    distinct = patterns.filter(is_first_occurrence(codes))
    n_windows = pc.binary_length(distinct.content).to_numpy() - (window - 1)
    is_match = np.zeros(n_windows.sum(), bool)
    source_mask, may_match = _prefilter_passages(sources, distinct, window)
    if may_match.any():
        sources = sources.filter(source_mask)
        candidates = distinct.filter(may_match)
        index = SubstringIndex(read_texts(sources.content), sources.groups)
        texts = read_texts(candidates.content)
        lengths = index.matching_statistics(texts, candidates.groups, window)
        is_match[np.repeat(may_match, n_windows)] = (
            lengths[ranges(texts.offsets[:-1], n_windows[may_match])] == window
        )
    return is_match[ranges(lengths_to_offsets(n_windows)[codes], n_windows[codes])]


def _prefilter_passages(
    sources: _Passages, patterns: _Passages, window: int
) -> Iterator[np.ndarray]:
    """Flag each side's passages that may share a window with the other side. Most others share at most an anchor."""
    sides = [_window_hashes(side, window) for side in (sources, patterns)]
    for (hashes, starts), (other_hashes, _) in zip(sides, reversed(sides), strict=True):
        seen = np.zeros(1 << PREFILTER_BITS, bool)
        seen[other_hashes] = True
        yield np.logical_or.reduceat(seen[hashes], starts)


def _window_hashes(passages: _Passages, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each window's group, prefix and suffix, and the index of each passage's first window."""
    texts = read_texts(passages.content)
    width = min(window, 8)
    n_windows = texts.lengths - window + 1
    packed_bytes = sliding_uint64(texts.data)
    unused_bits = 64 - 8 * width
    starts = ranges(texts.offsets[:-1], n_windows)
    hashes = np.repeat(passages.groups.astype(np.uint64), n_windows)
    for shift in (0, window - width):
        hashes = mix64(hashes + (packed_bytes[shift:][starts] << unused_bits))
    return (hashes >> 64 - PREFILTER_BITS).astype(np.int32), lengths_to_offsets(
        n_windows
    )[:-1]


def _split_by_matches(
    passages: pa.RecordBatch, is_match: np.ndarray, window: int
) -> pa.RecordBatch:
    texts = read_texts(passages["content"])
    n_windows = texts.lengths - window + 1
    positions, rows = ranges(texts.offsets[:-1], n_windows), offsets_to_segment_ids(
        lengths_to_offsets(n_windows)
    )
    starts, counts = runs(rows, is_match)
    positions, rows, is_match, lengths = (
        positions[starts],
        rows[starts],
        is_match[starts],
        counts + window - 1,
    )
    spans = pa.record_batch(
        {
            **{
                name: passages[name].take(rows)
                for name in ("doc_id", "text_hash", "section")
            },
            "start": passages["start"].to_numpy()[rows]
            + positions
            - texts.offsets[rows],
            "content": pc.if_else(
                is_match, None, texts.excerpts(positions, lengths * ~is_match)
            ),
            "length": lengths,
        }
    )
    is_owner_doc = (passages["doc_id"].to_numpy() == passages["owner"].to_numpy())[rows]
    return spans.filter(~(is_match & is_owner_doc))


def cut_spans(column: pa.Array, span_lists: pa.ListArray) -> pa.StructArray:
    """Merge each text's sorted byte spans where they are adjacent or overlap, and remove them from the text."""
    texts = read_texts(column)
    spans = span_lists.flatten()
    rows = offsets_to_segment_ids(
        lengths_to_offsets(pc.list_value_length(span_lists).fill_null(0).to_numpy())
    )
    starts = spans.field("start").to_numpy()
    ends = spans.field("end").to_numpy()
    # Leave a gap after each text so that a single running maximum never merges spans across texts.
    base_offsets = texts.offsets[rows] + rows
    max_ends = np.maximum.accumulate(base_offsets + ends)
    run_starts, counts = runs(
        np.cumsum(base_offsets + starts > np.append(-1, max_ends)[:-1])
    )
    rows = rows[run_starts]
    starts = starts[run_starts]
    ends = (max_ends - base_offsets)[run_starts + counts - 1]

    span_offsets = np.searchsorted(rows, np.arange(len(texts.offsets)))
    remaining_bytes = np.delete(
        texts.data, ranges(texts.offsets[rows] + starts, ends - starts)
    )
    cleaned_texts = Texts(
        remaining_bytes, texts.offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    return to_struct(
        removed_spans=to_lists(to_struct(start=starts, end=ends), span_offsets),
        kept_bytes=cleaned_texts.to_arrow().cast(pa.binary()),
    )
