"""Find candidate duplicate passages across documents and co-locate the occurrences of each.

A window is a substring of the minimum duplicate length. Its anchor (minimizer) is the minimum hash of its k-grams,
so equal windows have equal anchors and adjacent windows usually share one. An anchor's owner is the first section
of the first document that contains it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curvematch.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    factorize,
    is_first_occurrence,
    odd_multipliers,
    run_start_mask,
    runs,
)
from curvematch.llm.kernels.parcels import ShuffleStage, build_replies, unpack_messages
from curvematch.llm.kernels.texts import Texts, sliding_uint64, read_texts

# Hash this many positions at a time so the hashes fit in the CPU cache.
POSITIONS_PER_STEP = 1 << 15


@dataclass(frozen=True)
class AnchorSelector:
    """Anchors each window of `window` bytes by the minimum hash of its `choices` equal-length substrings."""

    window: int
    choices: int
    seed: int
    hop: ShuffleStage

    def claim(self, block: pa.Table) -> pa.Table:
        """Emit one claim per anchor: its first location in the block, and 1 plus its uses in other documents there."""
        block = _deduplicate_and_sort(block)
        rows, _, _, anchors = self._stretches(read_texts(block["content"]))
        keys, codes = factorize(anchors)
        doc_ids = block["doc_id"].to_numpy()
        first_rows = rows[is_first_occurrence(codes)]
        owners = doc_ids[first_rows]
        counts = 1 + np.bincount(
            codes[doc_ids[rows] != owners[codes]], minlength=len(keys)
        )
        sections = block["section"].to_numpy()[first_rows]
        return self.hop.pack(
            block["block"],
            keys,
            owners=owners,
            sections=sections,
            uses=counts.astype(np.int32),
        )

    def cut_passages(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        """Extract each maximal run of windows whose anchors are shared and have the same owner."""
        block = _deduplicate_and_sort(block)
        texts = read_texts(block["content"])
        rows, starts, ends, anchors = self._stretches(texts)
        shared, owners, sections, n_parts = _lookup_shared_anchors(anchors, replies)
        run_starts, run_lengths = runs(
            rows[shared], shared - np.arange(len(shared)), owners, sections, n_parts
        )
        rows, starts, ends = (
            rows[shared[run_starts]],
            starts[shared[run_starts]],
            ends[shared[run_starts + run_lengths - 1]],
        )
        return pa.table(
            {
                **{
                    name: block[name].take(rows)
                    for name in ("doc_id", "text_hash", "section")
                },
                "start": block["start"].to_numpy()[rows] + starts - texts.offsets[rows],
                "content": texts.excerpts(starts, ends - starts + self.window - 1),
                "owner": owners[run_starts],
                "owner_section": sections[run_starts],
                "n_parts": n_parts[run_starts],
            }
        )

    def _stretches(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """Return the text index, start, exclusive end and anchor of each run of windows with the same anchor."""
        n_windows = len(texts.data) - self.window + 1
        is_text_start = np.zeros(len(texts.data), bool)
        is_text_start[texts.offsets[:-1]] = True
        starts, anchors = [], []
        for offset in range(0, n_windows, POSITIONS_PER_STEP):
            min_hashes = self._anchors(
                texts.data[offset : offset + POSITIONS_PER_STEP + self.window - 1]
            )
            run_starts = np.flatnonzero(
                run_start_mask(min_hashes)
                | is_text_start[offset : offset + len(min_hashes)]
            )
            starts.append(offset + run_starts)
            anchors.append(min_hashes[run_starts])
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors).view(np.int64)
        rows = np.cumsum(is_text_start[starts]) - 1
        ends = np.minimum(
            np.append(starts[1:], n_windows), texts.offsets[rows + 1] - self.window + 1
        )
        in_bounds = starts < ends
        return rows[in_bounds], starts[in_bounds], ends[in_bounds], anchors[in_bounds]

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        gram_length = self.window - self.choices + 1
        gram_count = len(data) - gram_length + 1
        chunk_hashes = sliding_uint64(data) * (
            (GOLDEN_GAMMA << 8 * max(8 - gram_length, 0)) % 2**64
        )
        chunk_hashes ^= chunk_hashes >> 29
        shifts = [*range(0, gram_length - 8, 8), max(gram_length - 8, 0)]
        hashes = np.zeros(gram_count, np.uint64)
        for shift, multiplier in zip(
            shifts, odd_multipliers(len(shifts), self.seed), strict=True
        ):
            hashes += chunk_hashes[shift : shift + gram_count] * multiplier
        covered = 1
        while step := min(covered, self.choices - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered += step
        return hashes


class AnchorClaimReducer:
    """Resolves the owner of each anchor used more than once, and the number of tasks needed for its occurrences."""

    def settle(self, claims: pa.Table) -> pa.Table:
        keys, owners, sections, counts = unpack_messages(
            claims, "keys", "owners", "sections", "uses"
        )
        unique_keys, codes = factorize(keys)
        totals = np.bincount(codes, counts)
        shared = np.flatnonzero(totals[codes] > 1)
        codes = codes[shared]
        owners = owners[shared]
        sections = sections[shared]
        earliest_claims = _find_earliest_claims(codes, owners, sections)
        earliest_by_code = np.zeros(len(unique_keys), np.int64)
        earliest_by_code[codes[earliest_claims]] = earliest_claims
        # The owner's passage is replicated to every partition; the square root balances that against partition size.
        n_parts = 1 << np.maximum(np.log2(totals[codes]).astype(np.int32) // 2 - 3, 0)
        owner_indices = earliest_by_code[codes]
        return build_replies(
            claims,
            shared,
            keys=keys[shared],
            owners=owners[owner_indices],
            sections=sections[owner_indices],
            n_parts=n_parts,
        )

    def combine(self, stage: ShuffleStage, claims: pa.Table) -> pa.Table:
        keys, owners, sections, counts = unpack_messages(
            claims, "keys", "owners", "sections", "uses"
        )
        unique_keys, codes = factorize(keys)
        owner_indices = _find_earliest_claims(codes, owners, sections)
        totals = np.minimum(np.bincount(codes, counts), np.iinfo(np.int32).max).astype(
            np.int32
        )
        return stage.pack(
            claims["bucket"],
            unique_keys,
            owners=owners[owner_indices],
            sections=sections[owner_indices],
            uses=totals,
        )

    def relay(
        self, stage: ShuffleStage, claims: pa.Table, replies: pa.Table
    ) -> pa.Table:
        (keys,) = unpack_messages(claims, "keys")
        shared, owners, sections, n_parts = _lookup_shared_anchors(keys, replies)
        return build_replies(
            claims,
            shared,
            keys=keys[shared],
            owners=owners,
            sections=sections,
            n_parts=n_parts,
        )


def _find_earliest_claims(
    codes: np.ndarray, owners: np.ndarray, sections: np.ndarray
) -> np.ndarray:
    """Return the index of the claim with the lowest (owner, section) for each code, in ascending code order."""
    order = np.lexsort((sections, owners, codes))
    return order[run_start_mask(codes[order])]


def _lookup_shared_anchors(
    anchors: np.ndarray, replies: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return the indices of the `anchors` found in `replies`, with the owner, section and partition count of each."""
    keys, *routing_columns = unpack_messages(
        replies, "keys", "owners", "sections", "n_parts"
    )
    reply_indices = (
        pc.index_in(pa.array(anchors), pa.array(keys)).fill_null(-1).to_numpy()
    )
    shared = np.flatnonzero(reply_indices >= 0)
    return shared, *(column[reply_indices[shared]] for column in routing_columns)


def _deduplicate_and_sort(block: pa.Table) -> pa.Table:
    """Return the block's distinct rows, sorted by document and position."""
    sort_keys = ["doc_id", "start", "text_hash"]
    block = block.sort_by([(name, "ascending") for name in sort_keys])
    return block.filter(run_start_mask(*(block[name].to_numpy() for name in sort_keys)))
