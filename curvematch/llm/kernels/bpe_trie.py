"""Byte-pair encoding of a batch of words in a single trie traversal.

Dropping the last token of an encoding leaves the encoding of a shorter prefix, and a token sequence is a valid
encoding if and only if every adjacent pair is (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). Storing the last token of each trie node's prefix therefore determines all encodings, and that token can be
derived from the tokens of the node's ancestors.
"""

import hashlib
import sys
from collections.abc import Callable, Hashable, Iterator
from functools import cached_property, partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curvematch.llm.kernels.arrays import (
    lengths_to_offsets,
    ranges,
    to_lists,
    to_struct,
)
from curvematch.llm.kernels.bpe_words import split_words
from curvematch.llm.kernels.texts import Texts, read_texts

N_BYTES = 256
NO_TOKEN = -1


class Vocabulary(NamedTuple):
    """BPE vocabulary indexed by rank: single bytes, then one token per merge. `ids` maps ranks to model token ids."""

    spellings: list[bytes]
    merges: list[tuple[int, int]]
    ids: list[int]
    special_ids: dict[bytes, int]
    character_kinds: np.ndarray


class Trie:
    """A trie of distinct words, stored in depth-first order.

    Words are inserted in sorted order, so each one diverges from the previous word at some depth and adds a
    branch of new nodes, one per remaining byte. Word i ends at the last node of branch `branch_of[i]`.
    """

    def __init__(self, words: pa.Array):
        order = pc.sort_indices(words).to_numpy()
        self.branch_of = np.empty(len(order), np.int64)
        self.branch_of[order] = np.arange(len(order))
        sorted_words = read_texts(words.take(order))
        starts = sorted_words.offsets[:-1]
        lengths = sorted_words.lengths
        prev_lengths = np.diff(starts, prepend=0)
        is_mismatch = (
            sorted_words.data
            != sorted_words.data[ranges(starts - prev_lengths, lengths)]
        )
        mismatches = np.flatnonzero(np.append(is_mismatch, True))
        self._fork_depths = np.minimum(
            mismatches[np.searchsorted(mismatches, starts)] - starts, prev_lengths
        )
        self._labels = sorted_words.excerpts(
            starts + self._fork_depths, lengths - self._fork_depths
        )
        self.height = lengths.max(initial=0)

    def branches(self) -> Iterator[tuple[int, bytes]]:
        """Iterate over the branches as (parent node depth, edge labels) pairs."""
        return zip(
            self._fork_depths.tolist(),
            self._labels.to_numpy(zero_copy_only=False),
            strict=True,
        )


class MemoCache(dict):
    """A dict that memoizes a function, computing each value on first access."""

    __slots__ = ("_function",)

    def __init__(self, function: Callable[[Any], Any]):
        self._function = function

    def __missing__(self, key: Hashable) -> Any:
        self[key] = value = self._function(key)
        return value


class Encoder:
    """Encodes batches of texts as token ids, caching vocabulary lookups across batches."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def __call__(self, column: pa.Array) -> pa.ListArray:
        texts = read_texts(column)
        words = split_words(
            texts, self._vocabulary.character_kinds, self._vocabulary.special_ids
        )
        dict_encoded = words.to_arrow().dictionary_encode()
        encodings = self._encode_distinct(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        word_offsets = np.searchsorted(words.offsets, texts.offsets)
        return to_lists(encodings.values, encodings.offsets.to_numpy()[word_offsets])

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        trie = Trie(words)
        special_ids = self._vocabulary.special_ids
        special_indices = (
            pc.index_in(words, pa.array(special_ids.keys(), words.type))
            .fill_null(-1)
            .to_numpy()
        )
        special_encodings = pa.array(
            [[special_id] for special_id in special_ids.values()], pa.list_(pa.int32())
        )
        encodings = pa.concat_arrays([special_encodings, self._walk(trie)])
        return encodings.take(
            np.where(
                special_indices < 0,
                len(special_encodings) + trie.branch_of,
                special_indices,
            )
        )

    def _walk(self, trie: Trie) -> pa.ListArray:
        """Encode each branch's word, keeping state only for the nodes on the current path."""
        ids = self._vocabulary.ids
        token_bytes = self._vocabulary.spellings
        last_tokens = [NO_TOKEN] * (trie.height + 1)
        matchers = [self._matchers[b""][0]] * (trie.height + 1)
        reversed_ids, ends = [], [0]
        for depth, labels in trie.branches():
            matcher = matchers[depth]
            for byte in labels:
                depth += 1
                matcher, candidates = matcher[byte]
                matchers[depth] = matcher
                for token, length, can_follow in candidates:
                    if can_follow[last_tokens[depth - length]]:
                        last_tokens[depth] = token
                        break
            while depth:
                token = last_tokens[depth]
                reversed_ids.append(ids[token])
                depth -= len(token_bytes[token])
            ends.append(len(reversed_ids))
        offsets = np.array(ends)
        return to_lists(
            np.array(reversed_ids, np.int32)[
                -ranges(1 - offsets[1:], np.diff(offsets))
            ],
            offsets,
        )

    def _stay_apart(self, left: int, right: int, rank_limit: int = sys.maxsize) -> bool:
        """Return True if no merge with rank below `rank_limit` crosses the boundary as the two tokens are built."""
        if left == NO_TOKEN:
            return True
        merges = self._vocabulary.merges
        merge_ranks = self._merged
        while merge_ranks.get((left, right), rank_limit) >= rank_limit:
            if left < N_BYTES and right < N_BYTES:
                return True
            # Undo the later merge. Merges of equal rank are applied left to right.
            if left > right:
                rank_limit, left = left, merges[left - N_BYTES][1]
            else:
                rank_limit = right + 1
                right = merges[right - N_BYTES][0]
        return False

    @cached_property
    def _merged(self) -> dict[tuple[int, int], int]:
        return {
            pair: token for token, pair in enumerate(self._vocabulary.merges, N_BYTES)
        }

    def _is_own_encoding(self, token: int) -> bool:
        if token < N_BYTES:
            return True
        left, right = self._vocabulary.merges[token - N_BYTES]
        return (
            self._is_own_encoding(left)
            and self._is_own_encoding(right)
            and self._stay_apart(left, right, token)
        )

    @cached_property
    def _matchers(self) -> MemoCache:
        """A lazily built Aho-Corasick automaton. Each state holds its byte transitions and the tokens ending there."""
        token_bytes = self._vocabulary.spellings
        ranks = {piece: token for token, piece in enumerate(token_bytes)}
        prefixes = {
            piece[:length] for piece in token_bytes for length in range(len(piece) + 1)
        }
        candidates = MemoCache(
            lambda token: (
                token,
                len(token_bytes[token]),
                MemoCache(partial(self._stay_apart, right=token)),
            )
        )

        def get_next_state(matched: bytes, byte: int) -> tuple:
            matched += bytes([byte])
            while matched not in prefixes:
                matched = matched[1:]
            return states[matched]

        def build_state(matched: bytes) -> tuple:
            suffix_tokens = [
                ranks[matched[start:]]
                for start in range(len(matched))
                if matched[start:] in ranks
            ]
            return MemoCache(partial(get_next_state, matched)), [
                candidates[token]
                for token in filter(self._is_own_encoding, suffix_tokens)
            ]

        states = MemoCache(build_state)
        return states


def decode(spellings_by_id: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    """Decode each list of token ids to text. Unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = read_texts(
        spellings_by_id.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(spellings_by_id)))
        )
    )
    token_offsets = lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    joined = Texts(tokens.data, tokens.offsets[token_offsets]).to_arrow()
    return pa.array(
        [
            text.decode(errors="replace")
            for text in joined.to_numpy(zero_copy_only=False)
        ],
        pa.string(),
    )


def round_trip(
    encode: Encoder, decode_lists: Callable[[pa.Array], pa.Array], column: pa.Array
) -> pa.StructArray:
    id_lists = encode(column)
    return to_struct(
        token_ids=id_lists,
        ids_sha256=_hash_segments(
            id_lists.values.to_numpy().astype("<u4"), id_lists.offsets.to_numpy()
        ),
        decoded_sha256=_hash_segments(*read_texts(decode_lists(id_lists))),
    )


def _hash_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(segment).hexdigest()
            for segment in np.split(values, offsets[1:-1])
        ]
    )
