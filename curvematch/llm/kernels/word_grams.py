"""Count the word n-grams in a block of texts, and score the texts using corpus-wide counts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curvematch.llm.kernels.arrays import (
    factorize,
    from_varints,
    mix64,
    lengths_to_offsets,
    ranges,
    segment_sums,
    to_varints,
)
from curvematch.llm.kernels.parcels import ShuffleStage, build_replies, unpack_messages
from curvematch.llm.kernels.texts import find_words, lower_ascii, read_texts

# Reserved sentinel keys. Words are keyed by their 64-bit hash, and n-grams by a hash of their token keys.
NO_GRAM, START, END, UNKNOWN = -1, 1, 2, 3

# Words that occur only once in the target are used to estimate its out-of-vocabulary probability.
MIN_WORD_COUNT = 2


def count_words(block: pa.Table, stage: ShuffleStage) -> pa.Table:
    """Emit every distinct word in a block with its count in the block's target texts."""
    docs = _extract_documents(block)
    keys, codes, n_words = _encode_words(docs)
    counts = np.bincount(
        codes[np.repeat(docs["in_target"].to_numpy(), n_words)], minlength=len(keys)
    )
    return stage.pack(block["block"], keys, target=counts.astype(np.int32))


class WordCountReducer:
    """Replies to each word count with a `known` flag. Summing `n_known` over all replies gives the vocabulary size."""

    def settle(self, messages: pa.Table) -> pa.Table:
        keys, counts = unpack_messages(messages, "keys", "target")
        _, codes = factorize(keys)
        is_known = np.bincount(codes, counts) >= MIN_WORD_COUNT
        return self._reply(messages, is_known[codes], is_known.sum())

    def combine(self, stage: ShuffleStage, messages: pa.Table) -> pa.Table:
        keys, counts = unpack_messages(messages, "keys", "target")
        keys, codes = _factorize_sorted(keys)
        capped_counts = np.minimum(np.bincount(codes, counts), MIN_WORD_COUNT)
        return stage.pack(
            messages["bucket"], keys, target=capped_counts.astype(np.int32)
        )

    def relay(
        self, stage: ShuffleStage, messages: pa.Table, replies: pa.Table
    ) -> pa.Table:
        (is_known,) = unpack_messages(replies.sort_by("bucket"), "known")
        return self._reply(
            messages,
            is_known[_reply_indices(stage, messages)],
            replies["n_known"].to_numpy().sum(),
        )

    def _reply(
        self, messages: pa.Table, is_known: np.ndarray, n_known: int
    ) -> pa.Table:
        replies = build_replies(messages, known=is_known)
        return replies.append_column(
            "n_known", pa.array(n_known * (np.arange(len(replies)) == 0))
        )


class NgramCountReducer:
    """Replies to each partial n-gram count with its total. Replies preserve input order, so they need no keys."""

    def settle(self, messages: pa.Table) -> pa.Table:
        _, codes = factorize(*unpack_messages(messages, "keys"))
        target, background = self._totals(messages, codes)
        return _narrowed(
            build_replies(messages, target=target[codes], background=background[codes])
        )

    def combine(self, stage: ShuffleStage, messages: pa.Table) -> pa.Table:
        keys, codes = _factorize_sorted(*unpack_messages(messages, "keys"))
        target, background = self._totals(messages, codes)
        return _narrowed(
            stage.pack(messages["bucket"], keys, target=target, background=background)
        )

    def relay(
        self, stage: ShuffleStage, messages: pa.Table, replies: pa.Table
    ) -> pa.Table:
        indices = _reply_indices(stage, messages)
        target, background = _unpack_counts(replies.sort_by("bucket"))
        return _narrowed(
            build_replies(
                messages, target=target[indices], background=background[indices]
            )
        )

    def _totals(self, messages: pa.Table, codes: np.ndarray) -> list[np.ndarray]:
        return [
            np.bincount(codes, counts).astype(np.int64)
            for counts in _unpack_counts(messages)
        ]


def _reply_indices(stage: ShuffleStage, messages: pa.Table) -> np.ndarray:
    """Map each record in `messages` to its index in the replies to the combined records."""
    keys, codes = _factorize_sorted(*unpack_messages(messages, "keys"))
    return stage.places(keys)[codes]


def _encode_words(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct word keys, each word's index into them, and the word count per text."""
    words = find_words(lower_ascii(read_texts(block["text"])))
    return *_factorize_sorted(words.hashes.view(np.int64)), np.diff(words.offsets)


def _factorize_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like `factorize`, but with sorted keys, so the encoding does not depend on a block's row order."""
    keys, codes = factorize(values)
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.arange(len(keys))
    return keys[order], ranks[codes]


def _narrowed(messages: pa.Table) -> pa.Table:
    """Encode the count columns as varints. Most counts are small, so this greatly reduces shuffle size."""
    counts = {name: to_varints(messages[name]) for name in ("target", "background")}
    return pa.table({name: messages[name] for name in messages.column_names} | counts)


def _unpack_counts(messages: pa.Table) -> list[np.ndarray]:
    return [
        from_varints(encoded)
        for encoded in unpack_messages(messages, "target", "background")
    ]


def _extract_documents(block: pa.Table) -> pa.Table:
    """Drop the marker rows and add `in_target`, which is true if a document's id has a marker row."""
    target_ids = block["doc_id"].filter(block["is_mark"]).combine_chunks()
    docs = block.filter(pc.invert(block["is_mark"]))
    return docs.append_column("in_target", pc.is_in(docs["doc_id"], target_ids))


@dataclass(frozen=True)
class NgramModelPair:
    """Settings shared by the target and background models.

    A block's `replies` include those from `WordCountReducer`, so it never needs the full vocabulary.
    """

    n_known_words: int
    order: int
    prior_weight: float
    hop: ShuffleStage

    def count(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        """Count the n-grams of length 0 to `order`, both in all of a block's texts and in its target texts."""
        docs = _extract_documents(block)
        keys, codes, offsets = self._grams(docs, replies)
        in_target = np.repeat(docs["in_target"].to_numpy(), np.diff(offsets))
        background = np.bincount(codes.ravel())
        target = np.bincount(codes[:, in_target].ravel(), minlength=len(keys))
        return _narrowed(
            self.hop.pack(block["block"], keys, target=target, background=background)
        )

    def score(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        """Compute each text's mean loss under both models, in bits per token."""
        block = _extract_documents(block)
        keys, codes, offsets = self._grams(block, replies)
        codes = self.hop.places(keys)[codes]
        target, background = _unpack_counts(replies.sort_by("bucket"))
        in_target = np.repeat(block["in_target"].to_numpy(), np.diff(offsets))
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_tokens": np.diff(offsets) - 1,
                "target_bits": self._mean_losses(target, in_target, codes, offsets),
                "background_bits": self._mean_losses(background, 1, codes, offsets),
            }
        )

    def _mean_losses(
        self,
        totals: np.ndarray,
        own_counts: np.ndarray | int,
        codes: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Compute each text's mean leave-one-out loss. `own_counts` is each position's contribution to `totals`."""
        history_lengths = ranges(0, np.diff(offsets))
        probabilities = np.where(
            history_lengths > 0, 1 / (self.n_known_words + len([END, UNKNOWN])), 1.0
        )
        for length, (contexts, ngrams) in enumerate(pairwise(codes), 1):
            n_contexts = (
                totals[np.roll(contexts, 1) if length > 1 else contexts] - own_counts
            )
            smoothed = (
                totals[ngrams] - own_counts + self.prior_weight * probabilities
            ) / (n_contexts + self.prior_weight)
            np.copyto(
                probabilities, smoothed, where=history_lengths >= max(length - 1, 1)
            )
        return segment_sums(-np.log2(probabilities), offsets, np.float64) / (
            np.diff(offsets) - 1
        )

    def _tokens(
        self, block: pa.Table, replies: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the key of every token and the text offsets."""
        keys, codes, n_words = _encode_words(block)
        (is_known,) = unpack_messages(replies.sort_by("bucket"), "known")
        offsets = lengths_to_offsets(n_words + 2)
        tokens = np.full(offsets[-1], END)
        tokens[offsets[:-1]] = START
        tokens[ranges(offsets[:-1] + 1, n_words)] = np.where(
            is_known[self.hop.places(keys)], keys, UNKNOWN
        )[codes]
        return tokens, offsets

    def _grams(
        self, block: pa.Table, replies: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted n-gram keys, indices into them by n-gram length and end position, and the text offsets.

        The key is 0 for the empty n-gram at a predicted token, and `NO_GRAM` where there is no n-gram.
        """
        tokens, offsets = self._tokens(block, replies)
        starts = offsets[:-1]
        ngrams = np.zeros((self.order + 1, len(tokens)), np.int64)
        ngrams[0, starts], ngrams[1] = NO_GRAM, tokens
        for shorter, longer in pairwise(ngrams[1:]):
            hashes = mix64(
                mix64(shorter[:-1].view(np.uint64)) + tokens[1:].view(np.uint64)
            )
            longer[1:] = np.where(
                shorter[:-1] == NO_GRAM, NO_GRAM, hashes.view(np.int64)
            )
            longer[starts] = NO_GRAM
        keys, codes = _factorize_sorted(ngrams.ravel())
        return keys, codes.reshape(ngrams.shape), offsets
